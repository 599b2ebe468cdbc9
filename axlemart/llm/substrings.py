"""Deduplicate substrings by removing long spans that already occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from axlemart.functions.names import unused_name
from axlemart.llm.arrays import compute_text_slices
from axlemart.llm.banding import LshBanding
from axlemart.llm.paragraphs import find_repeated_paragraphs
from axlemart.llm.passages import find_repeated_passages
from axlemart.llm.tables import stored_steps
from axlemart.operators.joins import lookup

_EDIT_SCHEMA = "text string, removed_words bigint, removed_spans array<struct<start: int, stop: int>>"


def _document_key() -> Column:
    """Build a key from the document id (nulls last) and a hash that distinguishes texts with the same id."""
    doc = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(doc.alias("doc"), F.hash("text").alias("variant"))


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 96,
) -> DataFrame:
    """Materialize the ranges to remove so that each duplicate span remains only in the lowest-id document.

    Two kinds of span of at least ``min_words`` words are detected. Near-duplicates are paragraphs, or runs of
    shorter ones, that each match another with a shingle similarity of at least ``threshold``. MinHash LSH finds
    these with probability ``recall`` or higher. Exact duplicates can occur anywhere and are always found.
    Shorter spans, such as headings, repeat naturally and are kept. Whitespace and ASCII case are ignored.

    Rows with the same id are never duplicates of each other, and null ids sort last.
    """
    if min_words < 1:
        raise ValueError("A repeat must have at least one word")
    banding = LshBanding.tuned(threshold, recall, max_hashes)
    texts = docs.select(_document_key().alias("document"), "text").select(
        "document.*", "text"
    )
    with stored_steps(docs.sparkSession) as save_result:
        paragraphs = find_repeated_paragraphs(
            texts, min_words, shingle_words, threshold, banding
        )
        ranges = paragraphs.union(find_repeated_passages(texts, min_words))
        packed = shiftleft(col("start").cast("long"), 32) + col("stop")
        per_document = ranges.groupBy(struct("doc", "variant").alias("document"))
        return save_result(
            per_document.agg(sort_array(collect_set(packed)).alias("cuts")), "cuts"
        )


def _remove_byte_ranges(text: bytes, ranges: Iterable[tuple[int, int]]) -> dict:
    """Remove sorted, possibly overlapping byte ranges. Inner gaps become a newline if they had one, else a space."""
    boundaries = [0]
    for start, stop in ranges:
        if len(boundaries) > 1 and not text[boundaries[-1] : start].strip():
            boundaries[-1] = max(boundaries[-1], stop)
        else:
            boundaries += [start, stop]
    parts = [text[a:b] for a, b in pairwise([*boundaries, len(text)])]
    output_parts = [parts[0]]
    spans = []
    position = len(parts[0].decode())
    for removed, after in zip(parts[1::2], parts[2::2], strict=True):
        spans.append({"start": position, "stop": position + len(removed.decode())})
        position = spans[-1]["stop"] + len(after.decode())
        before = output_parts.pop()
        left, right = before.rstrip(), after.lstrip()
        gap = before[len(left) :] + removed + after[: len(after) - len(right)]
        output_parts += [
            left,
            (b"\n" if b"\n" in gap else b" ") if left and right else b"",
            right,
        ]
    removed_words = sum(len(removed.split()) for removed in parts[1::2])
    return {
        "text": b"".join(output_parts).decode(),
        "removed_words": removed_words,
        "removed_spans": spans,
    }


def _with_edits(docs: DataFrame, spans: DataFrame, edit_col: str) -> DataFrame:
    """Add the result of removing each text's spans as ``edit_col``, which is null for texts without spans."""
    edit_type = to_arrow_type(StructType.fromDDL(_EDIT_SCHEMA))

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        edits = []
        for rows in compute_text_slices(texts):
            pairs = zip(
                texts[rows].to_pylist(),
                ranges[rows].to_numpy(zero_copy_only=False),
                strict=True,
            )
            slice_edits = [
                text
                and _remove_byte_ranges(
                    text, (divmod(packed, 2**32) for packed in text_ranges.tolist())
                )
                for text, text_ranges in pairs
            ]
            edits.append(pa.array(slice_edits, edit_type))
        return pa.concat_arrays(edits)

    join_key = unused_name("document", docs)
    joined = lookup(
        docs.withColumn(join_key, _document_key()),
        spans.toDF(join_key, edit_col),
        [join_key],
    ).drop(join_key)
    affected_text = when(col(edit_col).isNotNull(), col("text").cast("binary"))
    return joined.withColumn(
        edit_col,
        arrow_udf(remove_spans, _EDIT_SCHEMA).asNondeterministic()(
            affected_text, edit_col
        ),
    )


def build_repeat_report(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``has_repeats``, ``removed_words``, ``removed_spans`` and the remaining ``text`` per row.

    Reported spans are zero-based code point offsets into the original text, with an exclusive ``stop``.
    """
    return _with_edits(docs.select("doc_id", "text"), spans, "edit").selectExpr(
        "doc_id",
        "edit IS NOT NULL AS has_repeats",
        "coalesce(edit.removed_words, 0) AS removed_words",
        "coalesce(edit.removed_spans, array()) AS removed_spans",
        "coalesce(edit.text, text) AS text",
    )


def remove_repeated_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from ``text`` and drop documents that lose every word. Null and empty inputs are kept."""
    edit_col = unused_name("edit", docs)
    remaining_text = col(edit_col)["text"]
    edited = _with_edits(docs, spans, edit_col).where(~remaining_text.eqNullSafe(""))
    return edited.withColumn("text", coalesce(remaining_text, "text")).drop(edit_col)
