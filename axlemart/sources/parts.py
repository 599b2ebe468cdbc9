"""Read a file, or one byte range of it, within a single task."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

from axlemart.sources import cells, framing
from axlemart.sources.blobs import open_file
from axlemart.sources.spec import ARCHIVE_TYPES, DELIMITED_TYPES, SourceSpec

BLOCK_CHARS = 128 << 10

# Buffer this many blocks so that all but large files are fully validated before any block is emitted.
MAX_BUFFERED_BLOCKS = 64


@dataclass(frozen=True)
class FilePart:
    """A file, given by ``payload`` or ``landing_path``, or a split of it from byte ``start`` to ``end``."""

    file_id: int
    dataset_key: str
    error: str | None
    payload: bytes | None = None
    landing_path: str | None = None
    byte_count: int | None = None
    start: int | None = None
    end: int | None = None

    def open(self, memory_limit: int) -> BinaryIO:
        """Open the part, fetching it in one request. Whole files above ``memory_limit`` are streamed instead."""
        if self.payload is not None:
            return io.BytesIO(self.payload)
        if self.end is None and self.byte_count > memory_limit:
            return open_file(self.landing_path)
        with open_file(self.landing_path) as stream:
            start = stream.seek(self.start or 0)
            return io.BytesIO(stream.read((self.end or self.byte_count) - start))


class _ParsedContent(NamedTuple):
    records: Iterable[str] | Iterable[dict]
    header: str | None = None
    member_name: str | None = None


def read_part(
    part: FilePart, spec: SourceSpec | None, memory_limit: int
) -> Iterator[dict]:
    """Yield one row per block of delimited ``records`` or decoded ``objects``, then an ``outcome`` row.

    On failure, ``withdraws`` indicates whether blocks from the file may already have been emitted.
    """
    metadata = {"file_id": part.file_id, "dataset_key": part.dataset_key}
    spec_error = spec.problem() if spec else "the dataset is not in the catalog"
    if spec_error or part.error is not None:
        outcome = "unsupported" if spec_error else "download_failed"
        yield {**metadata, "outcome": outcome, "reason": spec_error or part.error}
        return
    column, size_fn = (
        ("records", len)
        if spec.source_type in DELIMITED_TYPES
        else ("objects", cells.object_chars)
    )
    failure_row = {**metadata, "withdraws": part.start is not None}
    with part.open(memory_limit) as stream:
        try:
            content = _parse_content(stream, part, spec)
            blocks = _batch_records(content.records, size_fn)
            for block in chain(list(islice(blocks, MAX_BUFFERED_BLOCKS)), blocks):
                failure_row["withdraws"] = True
                yield {**metadata, "header": content.header, column: block}
        except framing.NoDataError as error:
            yield {**failure_row, "outcome": "no_data", "reason": str(error)}
        except framing.CORRUPT_CONTENT_ERRORS as error:
            yield {
                **failure_row,
                "outcome": "unreadable",
                "reason": f"{type(error).__name__}: {error}",
            }
        else:
            yield {
                **metadata,
                "outcome": "ok",
                "header": content.header,
                "member_name": content.member_name,
            }


def _parse_content(
    stream: BinaryIO, part: FilePart, spec: SourceSpec
) -> _ParsedContent:
    if spec.source_type == "json_api":
        records = framing.iter_json_records(stream, spec.json_record_path)
        return _ParsedContent(
            cells.encode_json_record(record, standardize=not spec.columns)
            for record in records
        )
    if spec.source_type == "xml":
        return _ParsedContent(map(cells.xml_object, framing.iter_xml_records(stream)))
    if spec.source_type in ARCHIVE_TYPES:
        archive = zipfile.ZipFile(stream)
        member = framing.select_archive_member(archive, spec.inner_file)
        return _parse_delimited(archive.open(member), spec)._replace(
            member_name=member.filename
        )
    if not part.start:
        return _parse_delimited(stream, spec)
    with open_file(part.landing_path) as whole_file:
        header = _parse_delimited(whole_file, spec).header
    records = framing.iter_delimited_records(
        stream, spec.field_delimiter, spec.text_encoding, file_start=False
    )
    return _ParsedContent(records, header)


def _parse_delimited(stream: BinaryIO, spec: SourceSpec) -> _ParsedContent:
    records = framing.iter_delimited_records(
        stream, spec.field_delimiter, spec.text_encoding
    )
    first_record = next(records, None)
    if first_record is None:
        raise ValueError("the file has no record")
    return _ParsedContent(
        records if spec.has_header else chain([first_record], records), first_record
    )


def _batch_records(records: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    block, size = [], 0
    for record in records:
        block.append(record)
        size += size_fn(record)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
