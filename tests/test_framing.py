"""Tests for splitting streams into records, using tiny chunks to exercise every chunk boundary."""

from __future__ import annotations

import io
import json
import zipfile
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from axlemart.sources import framing
from axlemart.sources.cells import json_text
from tests.support.odd_data import build_zip_archive
from tests.support.plain_reader import split_lines

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
flat_records = st.dictionaries(
    st.text(max_size=3), scalars | st.lists(scalars, max_size=2), max_size=3
)


def patch_chunk_size():
    return mock.patch.object(framing, "CHUNK_CHARS", 1)


@property_test_settings
@given(st.text('a,"\n\ré', max_size=25))
def test_delimited_record_boundaries_match_reference_parser(text):
    try:
        expected = split_lines(text, ",")
    except ValueError:
        expected = []
    try:
        with patch_chunk_size():
            records = list(
                framing.iter_delimited_records(io.BytesIO(text.encode()), ",", "utf-8")
            )
    except ValueError:
        records = []
    assert [split_lines(record, ",") for record in records] == [
        [line] for line in expected
    ]


@property_test_settings
@given(
    st.lists(flat_records | scalars, max_size=4),
    scalars,
    st.sampled_from([None, 2]),
    st.booleans(),
)
def test_json_records_are_independent_of_formatting(
    values, sibling, indent, ensure_ascii
):
    document = json.dumps(
        {"a": sibling, "rows": values, "z": sibling},
        indent=indent,
        ensure_ascii=ensure_ascii,
    )
    with patch_chunk_size():
        records = list(
            map(
                json_text,
                framing.iter_json_records(io.BytesIO(document.encode()), "rows"),
            )
        )
    assert list(map(json.loads, records)) == [
        value for value in values if isinstance(value, dict)
    ]


@pytest.mark.parametrize(
    "document",
    [
        "",
        "[",
        "[{},]",
        "[{} {}]",
        '{"rows": []} x',
        '{"rows" []}',
        '{1: 2, "rows": []}',
        '{"rows": [],}',
    ],
)
@pytest.mark.parametrize("record_key", [None, "rows"])
def test_raises_on_malformed_json(document, record_key):
    with pytest.raises(ValueError):
        list(framing.iter_json_records(io.BytesIO(document.encode()), record_key))


@pytest.mark.parametrize(
    "hint, expected",
    [("data", "in/data.txt"), ("DATA", "README.TXT"), (None, "README.TXT")],
)
def test_archive_member_hint_is_case_sensitive(hint, expected):
    archive = zipfile.ZipFile(
        io.BytesIO(
            build_zip_archive(
                dict.fromkeys(
                    ["data.pdf", "README.TXT", "in/data.txt", "data.csv"], b""
                )
            )
        )
    )
    assert framing.select_archive_member(archive, hint).filename == expected
