"""Split large delimited files into record-aligned byte ranges, so that multiple tasks can read one file.

A quoted field may contain a newline, so a task cannot tell where its first record starts. However, every
line starts either inside or outside quotes. Each slice is therefore scanned for both initial states, and a
window over the file's slices then resolves the actual state.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    when,
)

from axlemart.sources.blobs import open_file
from axlemart.sources.framing import build_record_pattern
from axlemart.sources.spec import PLAIN_TYPES, SourceSpec
from axlemart.sources.tasks import flat_map_files

# Encodings in which a byte in the ASCII range always represents that ASCII character.
_SPLITTABLE_ENCODINGS = ("utf-8", "ascii", "iso8859-1", "cp1252")

_SLICE_SCAN_SCHEMA = (
    "file_id bigint, dataset_key string, landing_path string, byte_count bigint, offset bigint, "
    "first_line bigint, first_record_if_inside bigint, opens boolean, stays_open boolean"
)


def is_splittable(specs: Sequence[SourceSpec], slice_bytes: int) -> Column:
    """Return a predicate matching the manifest rows of plain delimited files larger than one slice."""
    dataset_keys = [
        spec.dataset_key
        for spec in specs
        if spec.source_type in PLAIN_TYPES
        and not spec.problem()
        and spec.field_delimiter.isascii()
        and codecs.lookup(spec.text_encoding).name in _SPLITTABLE_ENCODINGS
    ]
    return col("dataset_key").isin(dataset_keys) & (
        coalesce("byte_count", lit(0)) > slice_bytes
    )


def _scan_slice(path: str, start: int, size: int, delimiter: str) -> dict:
    """Return the candidate record offsets and quote state transitions for the lines that begin in a slice.

    ``opens`` is true if the lines end inside quotes when they start outside quotes. ``stays_open`` is true
    if they end inside quotes when they start inside quotes.
    """
    with open_file(path) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        first_line_offset = stream.tell()
        remaining_bytes = start + size - first_line_offset
        data = (
            stream.read(remaining_bytes - 1) + stream.readline()
            if remaining_bytes > 0
            else b""
        )
    text = (data if start else data.removeprefix(codecs.BOM_UTF8)).decode("latin-1")
    record_pattern = build_record_pattern(delimiter)
    complete_records_regex = re.compile(f"(?:{record_pattern})*+")
    text_in_quotes = '"' + text
    continuation_match = re.match(record_pattern, text_in_quotes)
    return {
        "first_line": first_line_offset,
        "first_record_if_inside": continuation_match
        and first_line_offset + continuation_match.end() - 1,
        "opens": not complete_records_regex.fullmatch(text),
        "stays_open": not complete_records_regex.fullmatch(text_in_quotes),
    }


def compute_record_ranges(
    files: DataFrame, specs: Sequence[SourceSpec], slice_bytes: int, num_tasks: int
) -> DataFrame:
    """Return one row per record-aligned byte range (``start`` to ``end``) of each file."""
    delimiters = {spec.dataset_key: spec.field_delimiter for spec in specs}
    slices = files.withColumn(
        "offset", expr(f"explode(sequence(0L, byte_count - 1, {slice_bytes}L))")
    )

    def scan(row: dict) -> list[dict]:
        delimiter = delimiters[row["dataset_key"]]
        return [
            row
            | _scan_slice(row["landing_path"], row["offset"], slice_bytes, delimiter)
        ]

    # A slice either sets the quote state regardless of its previous value, toggles it, or leaves it unchanged.
    # The state after a slice is therefore the last state set, inverted once for each toggle since then.
    file_window = Window.partitionBy("file_id").orderBy("offset")
    known_state = when(
        col("opens") == col("stays_open"), col("opens").cast("int") + col("flips")
    )
    return (
        flat_map_files(slices.repartition(num_tasks), scan, _SLICE_SCAN_SCHEMA)
        .withColumn(
            "flips", count_if(col("opens") & ~col("stays_open")).over(file_window)
        )
        .withColumn("settled", last(known_state, ignorenulls=True).over(file_window))
        .withColumn("ends_inside", expr("(coalesce(settled, 0) + flips) % 2 = 1"))
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn(
            "start", expr("IF(starts_inside, first_record_if_inside, first_line)")
        )
        .filter("start IS NOT NULL")
        .withColumn("end", coalesce(lead("start").over(file_window), "byte_count"))
        .select("file_id", "dataset_key", "landing_path", "start", "end")
    )
