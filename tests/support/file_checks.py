"""Output assertions for the jobs that read source files. Each check is named after its job."""

from __future__ import annotations

from collections import Counter
from copy import copy

import pyarrow as pa

from axlemart.operators.star import Dimension, Fact
from axlemart.vehicles.recipe import PIPELINE_SPEC
from tests.support.compare import assert_same_rows
from tests.support.dataset import Dataset
from tests.support.odd_data import SCHEMAS
from tests.support.plain_reader import PARSERS, integer, number, standard

_STATION_JSON_FIELDS = [
    *SCHEMAS["fuel_stations"].names[:10],
    "network.id",
    "network.name",
    "network.site.code",
    "open_date",
    "updated_at",
]
_RAW_TABLE_BY_DATASET = {
    "complaint_archives": "complaints",
    "economy_csv": "fuel_economy",
    "station_responses": "fuel_stations",
}


def _flatten_record(record: dict, prefix: str = "") -> dict:
    flat = {}
    for key, value in record.items():
        flat |= (
            _flatten_record(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {prefix + key: value}
        )
    return flat


def _coerce_json_value(name: str, value: object) -> object:
    if name in ("id", "network.id"):
        return value if type(value) is int else None
    if name == "longitude":
        return float(value) if type(value) in (int, float) else None
    if name == "connectors":
        return value if isinstance(value, list) else None
    return str(value) if type(value) in (str, int, float) else None


def _cast_record(dataset_key: str, record: dict) -> dict:
    """Cast the declared columns in schema order, then append any non-null extra fields."""
    if dataset_key.startswith("station"):
        record = _flatten_record(record)
        declared = {
            name: _coerce_json_value(name, record.get(name))
            for name in _STATION_JSON_FIELDS
        }
    else:
        schema = SCHEMAS[
            "complaints" if dataset_key == "complaint_archives" else "fuel_economy"
        ]
        name_by_position = {
            str(position): name for position, name in enumerate(schema.names)
        }
        record = {
            name_by_position.get(name, name): value for name, value in record.items()
        }
        parsers = {
            pa.int64(): integer,
            pa.float64(): number,
            pa.string(): PARSERS["string"],
        }
        declared = {
            column.name: parsers[column.type](record.get(column.name))
            for column in schema
        }
    return declared | {
        name: record[name]
        for name in sorted(record)
        if name not in declared and record[name] is not None
    }


def _get_raw_rows(dataset: Dataset, dataset_key: str) -> list[dict]:
    return [
        _cast_record(dataset_key, record)
        for file in dataset.readable(dataset_key)
        for record in file.records
    ]


def _make_declared_schema_check(dataset_key: str):
    def check(rows, dataset):
        columns = list(_cast_record(dataset_key, {}))
        expected = [
            (file.file_id, *map(_cast_record(dataset_key, record).get, columns))
            for file in dataset.readable(dataset_key)
            for record in file.records
        ]
        assert_same_rows(rows, expected)

    return check


def _infer_column_stats(
    dataset: Dataset, dataset_key: str
) -> dict[str, tuple[str, int]]:
    files = dataset.readable(dataset_key)
    records = [record for file in files for record in file.records]
    columns = {standard(name) for file in files for name in file.header} | {
        name for record in records for name in record
    }
    stats = {}
    for name in columns:
        values = [record[name] for record in records if record.get(name) is not None]
        compatible_types = (
            dtype for dtype, parse in PARSERS.items() if None not in map(parse, values)
        )
        stats[name] = next(compatible_types) if values else "double", len(values)
    return stats


def _make_inferred_schema_check(dataset_key: str):
    def check(rows, dataset):
        dtypes = {
            name: dtype
            for name, (dtype, _) in _infer_column_stats(dataset, dataset_key).items()
        }
        expected = [
            (
                file.file_id,
                *[PARSERS[dtype](record.get(name)) for name, dtype in dtypes.items()],
            )
            for file in dataset.readable(dataset_key)
            for record in file.records
        ]
        assert all(len(row) == len(dtypes) + 1 for row in rows)
        assert_same_rows(
            [[row[name] for name in ("file_id", *dtypes)] for row in rows], expected
        )

    return check


ingest_complaint_archives = _make_declared_schema_check("complaint_archives")
ingest_economy_csv = _make_declared_schema_check("economy_csv")
ingest_station_responses = _make_declared_schema_check("station_responses")
scan_json_document = _make_declared_schema_check("station_lookups")
scan_xml = _make_declared_schema_check("economy_xml")
scan_delimited = _make_inferred_schema_check("economy_txt")
scan_zip_delimited = _make_inferred_schema_check("station_dumps")
scan_headerless_encoded = _make_inferred_schema_check("complaint_archives")


def _count_non_null_json_fields(dataset: Dataset, dataset_key: str) -> Counter:
    records = [
        _flatten_record(record)
        for file in dataset.readable(dataset_key)
        for record in file.records
    ]
    return Counter(
        name
        for record in records
        for name, value in record.items()
        if value is not None
    )


def get_non_null_fields(dataset: Dataset, entry: dict) -> list[dict]:
    """Return the typed records for a catalog entry, omitting null fields."""
    key = entry["dataset_key"]
    records = [record for file in dataset.readable(key) for record in file.records]
    if key in _RAW_TABLE_BY_DATASET:
        records = _get_raw_rows(dataset, key)
    elif entry["source_type"] == "json_api":
        records = map(_flatten_record, records)
    else:
        stats = _infer_column_stats(dataset, key)
        records = [
            {name: PARSERS[stats[name][0]](text) for name, text in record.items()}
            for record in records
        ]
    return [
        {name: value for name, value in record.items() if value is not None}
        for record in records
    ]


def scan_json_records(rows, dataset):
    non_null_counts = Counter(
        name
        for row in rows
        for name, value in row.asDict().items()
        if value is not None and name != "file_id"
    )
    assert sorted(non_null_counts.values()) == sorted(
        _count_non_null_json_fields(dataset, "station_responses").values()
    )
    expected = [
        (row["open_date"], row["network.id"])
        for row in _get_raw_rows(dataset, "station_responses")
    ]
    assert_same_rows([(row.open_date, row.network_id) for row in rows], expected)


def scan_source(rows, dataset):
    for entry in dataset.records("source_catalog"):
        key = entry["dataset_key"]
        actual = {
            row.column_name: (row.data_type, row.filled_count)
            for row in rows
            if row.dataset_key == key
        }
        if entry["source_type"] == "json_api":
            assert Counter(
                {name: count for name, (_, count) in actual.items()}
            ) == _count_non_null_json_fields(dataset, key)
        else:
            assert actual == _infer_column_stats(dataset, key)


def scan_skip_bad_lines(rows, dataset):
    lines = [
        (file.file_id, line, len(file.header) - len(line))
        for file in dataset.readable("economy_csv")
        for line in file.lines
    ]
    assert_same_rows(rows, [line for line in lines if line[2] >= 0])


def overlong_records(rows, dataset):
    lines = [
        (file.dataset_key, file.file_id, len(file.header), line)
        for file in dataset.files
        for line in file.lines
    ]
    assert_same_rows(rows, [line for line in lines if len(line[3]) > line[2]])


def standardize_names(rows, dataset):
    header_counts = Counter(
        name for file in dataset.readable("economy_csv") for name in file.header
    )
    assert_same_rows(
        rows, [(name, standard(name), count) for name, count in header_counts.items()]
    )


def infer_column_types(rows, dataset):
    keys = ("economy_txt", "station_dumps")
    assert_same_rows(
        rows,
        [
            (key, name, *stats)
            for key in keys
            for name, stats in _infer_column_stats(dataset, key).items()
        ],
    )


def audit_source_files(rows, dataset):
    def build_audit_row(file):
        width_diffs = [len(line) - len(file.header) for line in file.lines]
        counts = (
            len(file.records),
            sum(diff > 0 for diff in width_diffs),
            sum(diff < 0 for diff in width_diffs),
        )
        return file.file_id, file.dataset_key, file.outcome, file.member_name, *counts

    assert_same_rows(rows, map(build_audit_row, dataset.files))


def csv_schema_drift(rows, dataset):
    def detect_drift(file):
        expected_cols = SCHEMAS["fuel_economy"].names
        actual_cols = list(dict.fromkeys(map(standard, file.header)))
        positions = [
            expected_cols.index(name) for name in actual_cols if name in expected_cols
        ]
        missing = [name for name in expected_cols if name not in actual_cols]
        extra = [name for name in actual_cols if name not in expected_cols]
        return (
            file.file_id,
            ",".join(missing),
            ",".join(extra),
            positions != sorted(positions),
        )

    assert_same_rows(rows, map(detect_drift, dataset.readable("economy_csv")))


def ingest_sources(rows, dataset):
    def summarize_source(entry):
        key = entry["dataset_key"]
        readable_files = dataset.readable(key)
        all_files = [file for file in dataset.files if file.dataset_key == key]
        counts = (
            len(readable_files),
            len(all_files) - len(readable_files),
            sum(len(file.records) for file in readable_files),
        )
        return (
            key,
            entry["output_name"],
            entry["source_name"],
            entry["source_provider"],
            *counts,
        )

    assert_same_rows(rows, map(summarize_source, dataset.records("source_catalog")))


def stream_ingest_archives(rows, dataset):
    def summarize_file(file):
        ids = {integer(record["0"]) for record in file.records} - {None}
        return (
            file.file_id,
            len(file.records),
            len(ids),
            sum(len(record.get("19") or "") for record in file.records),
        )

    assert_same_rows(
        rows,
        [
            summarize_file(file)
            for file in dataset.readable("complaint_archives")
            if file.records
        ],
    )


def build_dataset_from_files(dataset: Dataset, files: list | None = None) -> Dataset:
    """Return a dataset whose raw tables are built from ``files`` (all source files by default).

    The SQL definitions do not support extra columns. Since these only affect deduplication, they are
    serialized into a column that nothing else depends on.
    """
    tables, dataset = {}, copy(dataset)
    dataset.files = dataset.files if files is None else files
    for (key, name), overflow_col in zip(
        _RAW_TABLE_BY_DATASET.items(), ("channel", "vclass", "open_date")
    ):
        rows = _get_raw_rows(dataset, key)
        for row in rows:
            extra_cols = [
                column
                for column in row
                if column not in _cast_record(key, {})
                or column in (overflow_col, "updated_at")
            ]
            extra_fields = [(column, str(row[column]).strip()) for column in extra_cols]
            row[overflow_col] = repr(
                [pair for pair in extra_fields if pair[1] not in ("", "nan", "None")]
            )
            site = {"code": row.get("network.site.code")}
            row |= {
                "updated_at": None,
                "network": {
                    "id": row.get("network.id"),
                    "name": row.get("network.name"),
                    "site": site,
                },
            }
        tables[name] = pa.Table.from_pylist(rows, SCHEMAS[name])
    return Dataset(dataset.folder, **tables)


def refresh_warehouse(rows, dataset):
    assert_same_rows(
        rows,
        [
            row.values()
            for row in build_dataset_from_files(dataset).records("build_star")
        ],
    )


def resume_refresh(rows, dataset):
    assert_same_rows(
        rows,
        [
            row.values()
            for row in build_dataset_from_files(dataset).records("fact_complaints")
        ],
    )


def refresh_to_processed(rows, dataset):
    processed_counts = {
        row["table_name"]: row["processed_rows"]
        for row in build_dataset_from_files(dataset).records("clean_layer")
    }
    raw = {
        key: list(map(repr, _get_raw_rows(dataset, key)))
        for key in _RAW_TABLE_BY_DATASET
    }
    expected = [
        (key, len(raw[key]), len(raw[key]) - len(set(raw[key])), processed_counts[name])
        for key, name in _RAW_TABLE_BY_DATASET.items()
    ]
    assert_same_rows(rows, expected)


def _count_rows_per_group(dataset: Dataset, fact: Fact, files: list) -> Counter:
    def get_natural_key(row: dict, dimension: Dimension) -> tuple | None:
        return (
            None
            if None in map(row.get, dimension.required)
            else tuple(map(row.get, dimension.columns))
        )

    def get_group_key(row: dict) -> tuple:
        return *(
            get_natural_key(row, dimension) for dimension in fact.dimensions
        ), *map(row.get, fact.attributes)

    staging_query = (
        "stage_stations" if fact.source == "fuel_stations" else f"stage_{fact.source}"
    )
    return Counter(
        map(
            get_group_key,
            build_dataset_from_files(dataset, files).records(staging_query),
        )
    )


def trace_fact_lineage(rows, dataset):
    """Check how many rows each file contributes to a fact row, and how many come only from that file."""
    urls = {row["file_id"]: row["url"] for row in dataset.records("source_files")}
    star = build_dataset_from_files(dataset).star
    expected = []
    for fact, dataset_key in zip(PIPELINE_SPEC.facts, _RAW_TABLE_BY_DATASET):
        files = dataset.readable(dataset_key)
        total_counts = _count_rows_per_group(dataset, fact, files)
        for file in files:
            exclusive_counts = total_counts - _count_rows_per_group(
                dataset, fact, [other for other in files if other is not file]
            )
            expected += [
                (
                    fact.name,
                    star[fact.name][group][fact.key],
                    file.file_id,
                    urls[file.file_id],
                    count,
                    exclusive_counts[group],
                )
                for group, count in _count_rows_per_group(dataset, fact, [file]).items()
            ]
    assert_same_rows(rows, expected)
