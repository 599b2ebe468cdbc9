"""In-memory, pure-Python reference reader for source files. It shares no code with the library."""

from __future__ import annotations

import io
import json
import re
import zipfile
from dataclasses import dataclass, field
from xml.etree import ElementTree

from pandas._libs.parsers import STR_NA_VALUES


@dataclass
class ParsedFile:
    file_id: int
    dataset_key: str
    outcome: str = "ok"
    member_name: str | None = None
    header: list[str] = field(default_factory=list)
    lines: list[list[str]] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)


def number(text: str | None) -> float | None:
    text = (text or "").strip()
    try:
        return (
            float(text)
            if text.isascii() and "_" not in text and "nan" not in text.lower()
            else None
        )
    except ValueError:
        return None


def integer(text: str | None) -> int | None:
    text = (text or "").strip()
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def boolean(text: str | None) -> bool | None:
    return {"true": True, "false": False}.get((text or "").lower())


PARSERS = {
    "bigint": integer,
    "double": number,
    "boolean": boolean,
    "string": lambda text: text,
}


def standard(name: str) -> str:
    return re.sub("[ /-]", "_", name.strip().lower())


def split_lines(text: str, delimiter: str) -> list[list[str]]:
    text = text.removeprefix("\N{BYTE ORDER MARK}") + "\r\n"
    lines = []
    fields = []
    value = ""
    in_quotes = False
    field_start = 0
    pos = 0
    while pos < len(text):
        step = 2 if text.startswith('""' if in_quotes else "\r\n", pos) else 1
        token = text[pos : pos + step]
        if in_quotes:
            in_quotes = token != '"'
            value += token[0] if in_quotes else ""
        elif token == '"' and pos == field_start:
            in_quotes = True
        elif token == delimiter:
            fields = [*fields, value]
            value = ""
            field_start = pos + step
        elif token in ("\n", "\r\n"):
            if fields or pos > field_start:
                lines.append([*fields, value])
            fields, value, field_start = [], "", pos + step
        else:
            value += token
        pos += step
    if in_quotes or not lines:
        raise ValueError("unreadable")
    return lines


def read(download: dict, catalog_entry: dict | None) -> ParsedFile:
    def reject(outcome: str) -> ParsedFile:
        return ParsedFile(download["file_id"], download["dataset_key"], outcome)

    options = {
        "has_header": True,
        "field_delimiter": ",",
        "text_encoding": "utf-8",
        "inner_file": "",
    }
    options |= {
        key: value for key, value in (catalog_entry or {}).items() if value is not None
    }
    readers = dict.fromkeys(["csv", "txt", "zip_txt", "zip_csv"], _read_delimited)
    reader = {**readers, "json_api": _read_json, "xml": _read_xml}.get(
        options.get("source_type")
    )
    if (
        not reader
        or len(options["field_delimiter"]) != 1
        or options["text_encoding"] not in ("utf-8", "latin1")
    ):
        return reject("unsupported")
    if (
        download["payload"] is None
        or download["http_status"] is None
        or download["http_status"] >= 400
    ):
        return reject("download_failed")
    file = ParsedFile(download["file_id"], download["dataset_key"])
    try:
        return file if reader(download["payload"], options, file) else reject("no_data")
    except (ValueError, zipfile.BadZipFile, ElementTree.ParseError):
        return reject("unreadable")


def _normalize_null(text: str | None) -> str | None:
    return None if text in STR_NA_VALUES else text


def _read_delimited(payload: bytes, options: dict, file: ParsedFile) -> bool:
    if options["source_type"].startswith("zip"):
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members = [
            name for name in archive.namelist() if re.search(r"(?i)\.(txt|csv)$", name)
        ]
        file.member_name = next(
            iter([name for name in members if options["inner_file"] in name] + members),
            None,
        )
        if not file.member_name:
            return False
        payload = archive.read(file.member_name)
    file.lines = split_lines(
        payload.decode(options["text_encoding"]), options["field_delimiter"]
    )
    file.header = (
        file.lines.pop(0)
        if options["has_header"]
        else list(map(str, range(len(file.lines[0]))))
    )
    columns = [standard(name) for name in file.header]
    for line in file.lines:
        if len(line) <= len(columns):
            padded = line + [None] * len(columns)
            file.records.append(
                {name: _normalize_null(padded[columns.index(name)]) for name in columns}
            )
    return True


def _read_json(payload: bytes, options: dict, file: ParsedFile) -> bool:
    document = json.loads(payload.decode("utf-8-sig"))
    if key := options.get("json_record_path"):
        document = document.get(key) if isinstance(document, dict) else None
        if not isinstance(document, list):
            return False
    values = document if isinstance(document, list) else [document]
    file.records = [value for value in values if isinstance(value, dict)]
    return True


def _read_xml(payload: bytes, options: dict, file: ParsedFile) -> bool:
    for element in ElementTree.fromstring(payload):
        record = {
            name.lower(): _normalize_null(text) for name, text in element.attrib.items()
        }
        file.records.append(
            record
            | {child.tag.lower(): _normalize_null(child.text) for child in element}
        )
    return True
