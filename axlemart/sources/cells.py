"""Encode parsed JSON and XML records as Spark maps to avoid parsing them twice.

Each JSON value is encoded as a *cell*: its JSON text with numbers preserved verbatim. A string value is
left unescaped and keeps only its opening quote. The first character of a cell thus identifies its type.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from axlemart.functions.text import standardize_name

# An encoded record: one cell per field, plus one cell per element for list fields.
JSON_OBJECT_SCHEMA = (
    "struct<fields: map<string, string>, lists: map<string, array<string>>>"
)


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def json_text(value: object) -> str:
    """Serialize a decoded value as compact JSON."""
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _encode_cell(value: object) -> str | None:
    if value is None or type(value) is RawJsonNumber:
        return value
    return _sanitize_surrogates(f'"{value}' if type(value) is str else json_text(value))


def _flatten_record(record: dict, prefix: str = "") -> Iterator[tuple[str, object]]:
    for key, value in record.items():
        if isinstance(value, dict):
            yield from _flatten_record(value, f"{prefix}{key}.")
        else:
            yield _sanitize_surrogates(prefix + key), value


def encode_json_record(record: dict, standardize: bool) -> dict:
    """Flatten a record into cells with dotted names, optionally standardizing names that would not collide."""
    flat_fields = dict(_flatten_record(record))
    if standardize:
        original_fields, flat_fields = flat_fields, {}
        for name, value in original_fields.items():
            std_name = standardize_name(name)
            flat_fields[
                (
                    name
                    if std_name in original_fields or std_name in flat_fields
                    else std_name
                )
            ] = value
    return {
        "fields": [(name, _encode_cell(value)) for name, value in flat_fields.items()],
        "lists": [
            (name, list(map(_encode_cell, value)))
            for name, value in flat_fields.items()
            if type(value) is list
        ],
    }


def xml_object(record: dict[str, str | None]) -> dict:
    """Encode an XML record, keeping all field values as plain strings."""
    return {"fields": list(record.items())}


def object_chars(record: dict) -> int:
    """Estimate the size of an encoded record in characters."""
    return 1 + sum(len(name) + len(cell or "") for name, cell in record["fields"])
