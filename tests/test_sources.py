"""Tests for landing and reading source files. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import hashlib
import io
import json
import random
import zipfile
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col

from axlemart.operators.cleaning import clean
from axlemart.operators.sets import create_local_table
from axlemart.sources import delimited, landing, parts, unpacking
from axlemart.sources.blobs import StorageError
from axlemart.sources.reader import read_records, read_source
from axlemart.sources.spec import SourceSpec
from tests.support import odd_data
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_raw_df
from tests.support.plain_reader import split_lines


def feed(source_type: str, **options) -> SourceSpec:
    return SourceSpec("feed", source_type, "feed.parquet", **options)


@pytest.fixture
def read(spark):
    def read_payloads(spec: SourceSpec, *payloads: bytes):
        return read_source(
            create_raw_df(
                spark, "source_files", odd_data.downloads({"feed": payloads})
            ),
            spec,
        ).drop("file_id")

    return read_payloads


@pytest.fixture
def landed(spark, tmp_path):
    def land_payloads(*payloads: bytes):
        (tmp_path / "feed").mkdir()
        for index, payload in enumerate(payloads):
            (tmp_path / "feed" / f"file {index} 100%.dat").write_bytes(payload)
        return landing.list_landed_files(
            spark, [feed("csv"), SourceSpec("absent", "csv", "absent")], str(tmp_path)
        )

    return land_payloads


@pytest.mark.parametrize(
    "spec",
    [
        feed("excel"),
        feed("csv", field_delimiter=""),
        feed("csv", text_encoding="base64"),
    ],
)
def test_rejects_invalid_source_spec(read, spec):
    with pytest.raises(ValueError, match="Cannot read feed"):
        read(spec, b"a\n1\n")


def test_output_name_is_sanitized_against_path_traversal():
    table_names = [
        SourceSpec("feed", "csv", name).table
        for name in ("../curated/x.parquet", "/curated/x", "..", "")
    ]
    assert len(set(table_names)) == 4 and not any(
        "/" in name or name.startswith((".", "_")) for name in table_names
    )


def test_drops_rows_with_extra_fields_and_pads_short_rows(read):
    assert_same_rows(
        read(feed("csv"), b"a,b,c\n1,2,3\n4,5\n6,7,8,9\n\n1,2,3,\n"),
        [(1, 2, 3), (4, 5, None)],
    )


def test_infers_schema_from_all_values_across_files(read):
    df = read(
        feed("csv"),
        b"i,d,b,s,day,none\n1,1,TRUE,1,2020-01-01,NA\n",
        b"S,D,B,I\nx,1.5,false,null\n",
    )
    assert dict(df.dtypes) == {
        "i": "bigint",
        "d": "double",
        "b": "boolean",
        "s": "string",
        "day": "string",
        "none": "double",
    }


def test_type_inference_ignores_whitespace_for_numbers_but_not_booleans(read):
    assert collect_rows(read(feed("csv"), b"i,d,b\n 1 ,\t.5, true\n")) == [
        (1, 0.5, " true")
    ]


def test_handles_reserved_empty_and_duplicate_column_names(read):
    df = read(feed("csv"), b"file_id,,a.b,`,A.B\n1,2,3,4,5\n")
    assert df.first().asDict() == {"file_id_2": 1, "unnamed": 2, "a.b": 3, "`": 4}


@pytest.mark.parametrize("encoding", ["latin1", "utf-16"])
def test_reads_headerless_text_with_custom_encoding(read, encoding):
    spec = feed("txt", has_header=False, field_delimiter="\t", text_encoding=encoding)
    assert read(spec, "1\tCITROËN".encode(encoding)).first().asDict() == {
        "0": 1,
        "1": "CITROËN",
    }


@pytest.mark.parametrize("delimiter", [",", "\t", "|", "\\", "^", "]", "d", "§"])
def test_split_fields_matches_reference_parser(spark, delimiter):
    rng = random.Random(0)
    tokens = [
        "",
        "a",
        'a"',
        '""',
        '""""',
        f'"{delimiter}"',
        '"a\n""b"',
        '"a"b"c',
        " ",
        "a\rb",
    ]
    records = [
        delimiter.join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(200)
    ]
    fields_df = create_local_table(spark, zip(records), "record string").select(
        delimited.split_fields(col("record"), delimiter)
    )
    assert [list(row) for row in fields_df.collect()] == [
        split_lines(record, delimiter) for record in records
    ]


def test_json_fields_are_flattened_and_typed(read):
    nested_record = {
        "id": 1,
        "g": {"a": {"c": 2}},
        "l": ["x", 1, {"k": None}],
        "n": 1,
        "mixed": True,
        "ok": True,
        "it's": "a",
    }
    df = read(
        feed("json_api"),
        json.dumps(
            [nested_record, {"ID": 2, "g": None, "n": 0.5, "mixed": "x"}]
        ).encode(),
    )
    assert dict(df.dtypes)["n"] == "double" and "g" not in df.columns
    assert_same_rows(df.select("id"), [(1,), (2,)])
    row = df.filter("ok").drop("id").first().asDict()
    assert row == {
        "g.a.c": 2,
        "l": ["x", "1", '{"k":null}'],
        "n": 1.0,
        "mixed": "true",
        "ok": True,
        "it's": "a",
    }


def test_xml_attributes_and_elements_become_typed_columns(read):
    document = '<?xml version="1.0" encoding="ISO-8859-1"?><r xmlns="urn:x"><v id="1"><M>Ä</M></v><w id="2"/></r>'
    assert_same_rows(
        read(feed("xml"), document.encode("latin-1")).select("id", "m"),
        [(1, "Ä"), (2, None)],
    )


@pytest.mark.parametrize("blocks", [8, 2 * parts.MAX_BUFFERED_BLOCKS])
def test_parse_error_discards_earlier_blocks_from_same_file(read, blocks):
    valid_prefix = b"n\n" + (b"x" * parts.BLOCK_CHARS + b"\n") * blocks
    assert collect_rows(
        read(feed("csv"), valid_prefix + b'"never closed', b"n\n5\n")
    ) == [(5,)]


@pytest.mark.parametrize("has_header", [True, False])
def test_reads_large_file_in_splits_without_data_loss(landed, has_header):
    rng = random.Random(0)
    values = [
        "plain",
        "é" * 9,
        'a"',
        '"',
        '"\n"',
        "\n,\n",
        ',"\n',
        "one\r\ntwo",
        "long\n" * 40,
        "x" * 150,
    ]
    lines = [
        ["a\nb", "c", "d"],
        *[[str(index), *rng.choices(values, k=2)] for index in range(300)],
    ]
    content = (
        ("\N{BYTE ORDER MARK}" + odd_data.format_delimited(lines))
        .removesuffix("\n")
        .encode()
    )
    spec = feed("csv", has_header=has_header)
    unpacked = unpacking.unpack(
        landed(content, content + b'\n"open', content + b"\n\xff\n" + content),
        [spec],
        slice_bytes=64,
    )
    assert sorted(row.outcome for row in unpacked.files.collect()) == [
        "ok",
        "unreadable",
        "unreadable",
    ]
    assert unpacked.blocks.count() > 100
    assert_same_rows(
        delimited.split_records(unpacked, spec).select("fields"),
        zip(lines[has_header:]),
    )


@pytest.mark.parametrize(
    "source_type, content",
    [
        ("zip_csv", odd_data.build_zip_archive({"rows.csv": b"n\n1\n2\n"})),
        ("json_api", b'[{"n": 1}, {"n": 2}]'),
        ("xml", b'<r><v n="1"/><v n="2"/></r>'),
    ],
    ids=["zip", "json", "xml"],
)
def test_streams_large_non_splittable_file(landed, source_type, content):
    spec = feed(source_type)
    unpacked = unpacking.unpack(
        landed(content, content[:-4], content[:12]), [spec], slice_bytes=8
    )
    assert_same_rows(read_records(unpacked, spec).select("n"), [(1,), (2,)])
    assert [row.outcome for row in unpacked.rejected.collect()] == ["unreadable"] * 2


def test_fetch_urls_is_idempotent_and_reports_failures(spark, tmp_path):
    contents = {1: bytes(range(256)) * 9000, 2: b""}
    urls = {
        3: (tmp_path / "missing").as_uri(),
        4: "gopher://data.example/x",
        5: "http://[broken",
        6: tmp_path.as_uri(),
    }
    for file_id, content in contents.items():
        (tmp_path / f"{file_id}.zip").write_bytes(content)
        urls[file_id] = (tmp_path / f"{file_id}.zip").as_uri()
    urls_df = create_local_table(
        spark,
        [(key, "../feed", url) for key, url in urls.items()],
        "file_id bigint, dataset_key string, url string",
    )
    landing_dir = tmp_path / "landing zone"
    landing.fetch_urls(urls_df, str(landing_dir))
    manifest_df = landing.fetch_urls(urls_df, str(landing_dir))

    fetched_df = manifest_df.filter("error IS NULL").select(
        "file_id", "byte_count", "sha256"
    )
    assert_same_rows(
        fetched_df,
        [
            (key, len(content), hashlib.sha256(content).hexdigest())
            for key, content in contents.items()
        ],
    )
    assert manifest_df.filter("error IS NOT NULL AND landing_path IS NULL").count() == 4
    files = {
        path.name: path.read_bytes()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }
    assert files == {f"{key}.zip": content for key, content in contents.items()}


@pytest.mark.parametrize("source_type", ["csv", "json_api", "xml"])
def test_records_are_not_shuffled_or_reparsed(read, as_if_large, source_type):
    valid_payload = {
        "csv": b"n\n1\n",
        "json_api": b'[{"n": 1}]',
        "xml": b'<r><v n="1"/></r>',
    }[source_type]
    df = read(feed(source_type), valid_payload, None, valid_payload + b'"')
    assert collect_rows(df) == [(1,)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "from_json" not in plan


def test_preserves_numeric_literals_in_string_columns(read):
    spec = feed(
        "json_api",
        columns="text string, items array<string>, whole bigint, real double",
    )
    literals = ["12345678.5", "0.0001", "1.50", "2.0", "-1E+2", "9" * 30]
    records = ",".join(
        f'{{"text": {n}, "items": [{n}, "a", true], "whole": {n}, "real": {n}}}'
        for n in literals
    )
    edge_case_record = (
        '{"text": "\\ud800\\"", "items": "a", "whole": "1", "real": true}'
    )
    assert_same_rows(
        read(spec, f"[{records},{edge_case_record}]".encode()),
        [(n, [n, "a", None], None, float(n)) for n in literals]
        + [('?"', None, None, None)],
    )


@pytest.mark.parametrize("source_type", ["csv", "json_api", "xml"])
def test_preserves_all_fields_of_wide_records(read, source_type):
    def serialize_record(record: dict) -> bytes:
        elements = "".join(f"<{name}>{text}</{name}>" for name, text in record.items())
        payloads = {
            "csv": odd_data.format_delimited([record, record.values()]),
            "xml": f"<r><v>{elements}</v></r>",
        }
        return payloads.get(source_type, json.dumps(record)).encode()

    wide_record = {f"f{index}": f"v{index}" for index in range(5001)} | {"usual": "x"}
    records = [
        wide_record,
        wide_record | {"f5000": " v5000 "},
        wide_record | {"f5000": "other"},
        {"usual": "y"},
    ]
    df = read(feed(source_type, own_columns=5), *map(serialize_record, records))
    assert df.columns == ["f0", "usual", "f1", "f2", "f3", "other_fields"]
    rows = [
        {name: text for name, text in row.asDict().items() if text}
        for row in df.collect()
    ]
    actual_records = [
        sorted((row.pop("other_fields", {}) | row).items()) for row in rows
    ]
    assert sorted(actual_records) == sorted(
        sorted(record.items()) for record in records
    )
    assert clean(df).count() == 3


@pytest.mark.parametrize("slice_bytes", [8, unpacking.SLICE_BYTES])
def test_corrupt_archive_is_unreadable_regardless_of_split_size(landed, slice_bytes):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_BZIP2) as archive:
        archive.writestr("rows.csv", "n\n" + "1\n" * 500)
    valid_zip = buffer.getvalue()
    corrupt_zips = [valid_zip[:50] + bytes(10) + valid_zip[60:], valid_zip[40:], b""]
    unpacked = unpacking.unpack(
        landed(valid_zip, *corrupt_zips), [feed("zip_csv")], slice_bytes
    )
    assert sorted(row.outcome for row in unpacked.files.collect()) == [
        "ok",
        *["unreadable"] * 3,
    ]


def test_storage_error_propagates_instead_of_rejecting_file(tmp_path):
    part = parts.FilePart(
        1, "feed", None, landing_path=f"file:{tmp_path}/gone", byte_count=9
    )
    with pytest.raises(StorageError):
        list(parts.read_part(part, feed("csv"), memory_limit=4))


def test_fetch_sources_handles_timeouts_http_errors_and_index_pages(
    spark, tmp_path, monkeypatch
):
    def fake_urlopen(url: str, timeout: int) -> addinfourl:
        """Simulate HTTP responses without opening a network connection."""
        headers, name = Message(), url.rpartition("/")[2]
        headers["Content-Type"] = "text/plain" if name else "text/html"
        if "slow" in url:
            raise TimeoutError(f"timed out after {timeout}")
        if "broken" in url:
            raise HTTPError(url, 500, "Server Error", headers, None)
        links = [
            "a.zip",
            "/feed/slow.zip",
            "broken.zip",
            "a.zip",
            "../other.zip",
            "?C=N",
            "old/",
            "file:///x",
        ]
        page = "".join(f'<a href="{link}">' for link in links)
        return addinfourl(io.BytesIO((name or page).encode()), headers, url)

    monkeypatch.setattr(landing, "urlopen", fake_urlopen)
    specs = [
        feed("zip_csv", url="https://data.example/feed/"),
        SourceSpec("service", "json_api", "service", url="https://data.example/slow"),
        SourceSpec("listing", "csv", "listing", url="https://data.example/broken/"),
    ]
    assert_same_rows(
        landing.fetch_sources(spark, specs, str(tmp_path)).select(
            "dataset_key", "error"
        ),
        [
            ("feed", None),
            ("feed", "timed out after 120"),
            ("feed", "HTTP Error 500: Server Error"),
            ("service", "timed out after 60"),
            ("listing", "HTTP Error 500: Server Error"),
        ],
    )
    assert [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()] == [
        b"a.zip"
    ]
