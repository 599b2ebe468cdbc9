"""Split a file into records. This is the only read step that must run sequentially.

All parsers are streaming, so a task holds one chunk of its file in memory at a time.
"""

from __future__ import annotations

import io
import json
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, TextIO
from xml.etree.ElementTree import ParseError, iterparse

from axlemart.sources.cells import RawJsonNumber

CHUNK_CHARS = 1 << 20

# File extensions (case-insensitive) of archive members that may contain data.
DATA_SUFFIXES = (".txt", ".csv")

# Exceptions that standard library decoders raise for corrupt, encrypted or incorrectly encoded content.
CORRUPT_CONTENT_ERRORS = (
    ValueError,
    LookupError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ParseError,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
)


class NoDataError(Exception):
    """The file is well-formed but lacks the archive member or JSON array that should contain its records."""


def select_archive_member(
    archive: zipfile.ZipFile, name_hint: str | None
) -> zipfile.ZipInfo:
    """Return the first data member whose name contains ``name_hint``, falling back to the first data member."""
    candidates = [
        member
        for member in archive.infolist()
        if member.filename.lower().endswith(DATA_SUFFIXES)
    ]
    if not candidates:
        raise NoDataError("the archive has no .txt or .csv member")
    return min(candidates, key=lambda member: (name_hint or "") not in member.filename)


def build_record_pattern(delimiter: str) -> str:
    """Build a regex for one record and its line feed. Quoting can only begin at a field's first character."""
    literal_quote = rf'(?<=[^{re.escape(delimiter)}\n])"'
    return rf'(?:[^"\n]++|{literal_quote}|"[^"]*+(?:""[^"]*+)*+")*+\n'


def iter_delimited_records(
    stream: BinaryIO, delimiter: str, encoding: str, file_start: bool = True
) -> Iterator[str]:
    """Yield each non-empty record without its line terminator."""
    record_pattern = re.compile(build_record_pattern(delimiter))
    text = io.TextIOWrapper(stream, encoding, newline="")
    buffer = text.read(1).removeprefix("\N{BYTE ORDER MARK}") if file_start else ""
    while True:
        chunk = text.read(max(CHUNK_CHARS, len(buffer)))
        buffer += chunk or "\r\n"
        position = 0
        while match := record_pattern.match(buffer, position):
            position = match.end()
            if record := match[0][:-1].removesuffix("\r"):
                yield record
        buffer = buffer[position:]
        if not chunk:
            break
    if buffer:
        raise ValueError("the file ends inside a quoted field")


class _JsonCursor:
    """Streaming parser for the outer levels of a JSON document. Inner values are parsed by ``JSONDecoder``."""

    def __init__(self, text: TextIO):
        self._text = text
        self._buffer = ""
        self._position = 0
        self._decoder = json.JSONDecoder(
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=lambda _: None,
        )
        self._blanks = re.compile(r"[ \t\r\n]*")

    def _refill(self) -> bool:
        remaining = self._buffer[self._position :]
        self._buffer, self._position = (
            remaining + self._text.read(max(CHUNK_CHARS, len(remaining))),
            0,
        )
        return len(self._buffer) > len(remaining)

    def peek(self) -> str:
        while True:
            self._position = self._blanks.match(self._buffer, self._position).end()
            if self._position < len(self._buffer) or not self._refill():
                return self._buffer[self._position : self._position + 1]

    def expect(self, *tokens: str) -> str:
        if (token := self.peek()) not in tokens:
            raise ValueError(f"malformed JSON: unexpected {token or 'end'!r}")
        self._position += len(token)
        return token

    def value(self) -> object:
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._buffer, self._position)
            except json.JSONDecodeError:
                if self._refill():
                    continue
                raise
            length = end - self._position
            # A number ending at the buffer boundary, or at a trailing "e+", may continue in the next chunk.
            if end + 2 < len(self._buffer) or not self._refill():
                self._position += length
                return value

    def entries(self, open_token: str, close_token: str) -> Iterator[object]:
        """Yield an array's elements or an object's keys. The caller must consume the value after each key."""
        self.expect(open_token)
        token = self.expect(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield self.value()
            token = self.expect(",", close_token)


def _iter_json_values(cursor: _JsonCursor, record_key: str | None) -> Iterator[object]:
    found_records = not record_key
    if record_key and cursor.peek() == "{":
        for key in cursor.entries("{", "}"):
            if type(key) is not str:
                raise ValueError("malformed JSON: a key is not text")
            cursor.expect(":")
            if key == record_key and cursor.peek() == "[":
                found_records = True
                yield from cursor.entries("[", "]")
            else:
                cursor.value()
    else:
        for value in (
            cursor.entries("[", "]") if cursor.peek() == "[" else [cursor.value()]
        ):
            if found_records:
                yield value
    cursor.expect("")
    if not found_records:
        raise NoDataError(f"the document has no array under {record_key!r}")


def iter_json_records(stream: BinaryIO, record_key: str | None) -> Iterator[dict]:
    """Iterate over decoded JSON records, preserving numbers as ``RawJsonNumber``."""
    values = _iter_json_values(
        _JsonCursor(io.TextIOWrapper(stream, "utf-8-sig", newline="")), record_key
    )
    return (value for value in values if isinstance(value, dict))


def iter_xml_records(stream: BinaryIO) -> Iterator[dict[str, str | None]]:
    """Yield one record per child of the root. Its child elements override attributes of the same name."""
    element_stack = []
    for event, element in iterparse(stream, events=("start", "end")):
        if event == "start":
            element_stack.append(element)
            continue
        element_stack.pop()
        if len(element_stack) == 1:
            fields = [
                *element.attrib.items(),
                *((child.tag, child.text) for child in element),
            ]
            yield {name.rpartition("}")[2].lower(): text for name, text in fields}
            element_stack[0].clear()
