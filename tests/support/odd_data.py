"""Generate small input tables of dirty and edge-case rows. All data, including corrupt files, is synthetic."""

from __future__ import annotations

import io
import json
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq


def _schema(names: str, **types: pa.DataType) -> pa.Schema:
    return pa.schema([(name, types.get(name, pa.string())) for name in names.split()])


_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_NETWORK_TYPE = pa.struct(
    {"id": _LONG, "name": pa.string(), "site": pa.struct({"code": pa.string()})}
)
_STATION_SCHEMA = _schema(
    "id station_name fuel_type_code city state status_code access_code latitude longitude connectors network "
    "open_date updated_at",
    id=_LONG,
    longitude=_DOUBLE,
    connectors=pa.list_(pa.string()),
    network=_NETWORK_TYPE,
    updated_at=_TIME,
)
SCHEMAS = {
    "complaints": _schema(
        "record_id complaint_id manufacturer make model model_year crash_flag failure_date fire_flag "
        "injuries deaths component city state vin date_received date_added mileage occurrences "
        "complaint_description channel",
        record_id=_LONG,
        complaint_id=_LONG,
    ),
    "fuel_economy": _schema(
        "id make model year fueltype trany drive vclass cylinders displ city08 highway08 comb08 co2 "
        "fuelcost08",
        id=_LONG,
        cylinders=_LONG,
        displ=_DOUBLE,
        co2=_DOUBLE,
    ),
    "fuel_stations": _STATION_SCHEMA,
    "station_updates": _STATION_SCHEMA.append(pa.field("fetched_at", _TIME)),
    "source_files": _schema(
        "file_id dataset_key url http_status fetched_at payload",
        file_id=_LONG,
        http_status=pa.int32(),
        fetched_at=_TIME,
        payload=pa.binary(),
    ),
    "source_catalog": _schema(
        "dataset_key source_type url has_header field_delimiter text_encoding inner_file json_record_path "
        "output_name source_name source_provider source_file source_format description",
        has_header=pa.bool_(),
    ),
}


def _make_catalog_entry(dataset_key: str, source_type: str, **options) -> dict:
    location = {
        "url": f"https://data.example/{dataset_key}/",
        "output_name": f"{dataset_key}.parquet",
    }
    return {
        "dataset_key": dataset_key,
        "source_type": source_type,
        **location,
        **options,
    }


_HEADERLESS_LATIN1_OPTIONS = {
    "has_header": False,
    "field_delimiter": "\t",
    "text_encoding": "latin1",
}
CATALOG = [
    _make_catalog_entry(
        "complaint_archives",
        "zip_txt",
        inner_file="CASE_ROWS",
        **_HEADERLESS_LATIN1_OPTIONS,
    ),
    _make_catalog_entry("economy_csv", "csv", source_name="Ratings"),
    _make_catalog_entry("economy_txt", "txt", field_delimiter="|"),
    _make_catalog_entry("economy_xml", "xml"),
    _make_catalog_entry(
        "station_responses", "json_api", json_record_path="fuel_stations"
    ),
    _make_catalog_entry("station_lookups", "json_api"),
    _make_catalog_entry("station_dumps", "zip_csv"),
    _make_catalog_entry("workbooks", "excel"),
    _make_catalog_entry("runes", "csv", text_encoding="futhark"),
    _make_catalog_entry("double_bars", "txt", field_delimiter="||"),
]

NULL_LIKE_VALUES = [
    None,
    None,
    "",
    " ",
    "nan",
    "None",
    "none",
    "NaN",
    "null",
    "UNKNOWN",
    "\N{IDEOGRAPHIC SPACE}nan\t",
]
WHITESPACE_PADDING = [" ", "\t", "\x1f", "\x85", "\xa0", "\N{EM SPACE}", "\r\n"]
EDGE_CASE_NUMBERS = [
    "2020.0",
    "+3",
    "2e0",
    "7.",
    ".5",
    "1d",
    "0x1F",
    "1,000",
    "unk",
    "-1",
    "-0",
    "inf",
    "1e30",
    "٣",
]
EDGE_CASE_DATES = [
    "20230229",
    "20240229",
    "18991231",
    "21000101",
    "2023-01-05",
    "202301011",
    "00000000",
    "19000101",
]
EDGE_CASE_TEXTS = [
    'It said "stop", then stalled.',
    "Two\nlines,\r\nthen a lone\rreturn",
    'Back\\slash\\" and\ttab\\',
    "#Café 🚗",
    '"',
    "The brake pedal sank. " * 500,
]
EDGE_CASE_COORDINATES = [
    (0, 0),
    (90, 10),
    (89.9999, -170),
    (10, 179.9999),
    (10, -179.9999),
    (40, -90),
    (40.5, -90.3),
    (-95, 40),
]


def write_tables(folder: Path, **rows_by_table: list[dict]) -> Path:
    """Write the six input tables as Parquet. Omitted tables are empty; the catalog defaults to ``CATALOG``."""
    for name, schema in SCHEMAS.items():
        records = rows_by_table.get(name, CATALOG if name == "source_catalog" else [])
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return folder


def build_zip_archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def format_delimited(
    lines: list[list], delimiter: str = ",", line_end: str = "\n"
) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = text.startswith('"') or any(
            char in text for char in (delimiter, "\n", "\r")
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return "".join(delimiter.join(map(format_field, line)) + line_end for line in lines)


def downloads(payloads_by_dataset: dict[str, list[bytes | None]]) -> list[dict]:
    files = [
        (key, payload)
        for key, payloads in payloads_by_dataset.items()
        for payload in payloads
    ]
    metadata = {
        "url": "https://data.example/file",
        "http_status": 200,
        "fetched_at": datetime(2025, 1, 1),
    }
    return [
        {"file_id": file_id, "dataset_key": key, "payload": payload, **metadata}
        for file_id, (key, payload) in enumerate(files, 1)
    ]


class DirtyRowGenerator(random.Random):
    """Generates rows with low-cardinality values to force key collisions, and corrupts some values."""

    def spoil(
        self, value: object, edge_cases: list[str] = NULL_LIKE_VALUES
    ) -> str | None:
        text = str(value)
        variants = [
            text,
            text.lower(),
            self.choice(WHITESPACE_PADDING) + text + self.choice(WHITESPACE_PADDING),
            self.choice(NULL_LIKE_VALUES),
            self.choice(edge_cases),
        ]
        return self.choices(variants, [16, 2, 2, 1, 1])[0]

    def pick(self, *values: object) -> str | None:
        return self.spoil(self.choice(values))

    def number(self, low: int, high: int) -> str | None:
        return self.spoil(self.randint(low, high), EDGE_CASE_NUMBERS)

    def day(self) -> str | None:
        offset = self.choice([self.randrange(1826), 1450 + self.randrange(40)])
        return self.spoil(
            f"{datetime(2020, 1, 1) + timedelta(offset):%Y%m%d}", EDGE_CASE_DATES
        )

    def vehicle(self, year_column: str) -> dict:
        if self.random() < 0.4:
            return {"make": "Velmora", "model": "Tarn", year_column: "2019"}
        models = [
            "Tarn",
            "Tran",
            "Tarn GT",
            "T",
            "Weiß-5",
            "WEISS 5",
            "Ｚ",
            "🚗",
            f"Lynx {self.randrange(40)}",
        ]
        return {
            "make": self.pick("Velmora", "Zéphane", "Nan"),
            "model": self.pick(*models),
            year_column: self.number(2017, 2021),
        }

    def place(self) -> dict:
        return {
            "city": self.pick("Reno", "Großau", "GROSSAU", "Nan", "x" * 300),
            "state": self.pick("QA", "Qa", "ZM"),
        }

    def complaint(self, record_id: int) -> dict:
        return {
            "record_id": record_id,
            "complaint_id": self.choices(
                [record_id // 2, None, 2**40, -7], [30, 1, 1, 1]
            )[0],
            **self.vehicle("model_year"),
            **self.place(),
            **{
                name: self.pick("Y", "N", "N", "yes")
                for name in ("crash_flag", "fire_flag")
            },
            **{
                name: self.day()
                for name in ("failure_date", "date_received", "date_added")
            },
            **{
                name: self.number(0, 1)
                for name in ("injuries", "deaths", "occurrences")
            },
            "component": self.pick(
                "Brakes", "Brakes", "Engine", "Fuel system, gasoline", "Air bags"
            ),
            "vin": self.pick(f"VIN{self.randrange(150):08d}", "HOTVINßß1", "0000"),
            "mileage": self.number(0, 90000),
            "complaint_description": self.pick(*EDGE_CASE_TEXTS),
            "channel": self.pick("WEB"),
        }

    def rating(self, rating_id: int) -> dict:
        return {
            "id": rating_id,
            **self.vehicle("year"),
            "fueltype": self.pick("Regular", "CNG", "Electricity"),
            "trany": self.pick("Automatic (variable, stepless)", "Manual"),
            "drive": self.pick("Front"),
            "vclass": self.pick("Vans, Cargo", 'The "big"\none'),
            "cylinders": self.choice([None, 4, 6]),
            "displ": self.choice([None, math.nan, 0.0, 2.5]),
            **{
                name: self.number(0, 40)
                for name in ("city08", "highway08", "comb08", "fuelcost08")
            },
            "co2": self.choice([None, math.nan, -1.0, 300.0, 412.0]),
        }

    def station(self, station_id: int) -> dict:
        latitude, longitude = self.choice(EDGE_CASE_COORDINATES)
        jitter = self.choice([0, 0.002, 1.5])
        site = self.choice([None, {"code": None}, {"code": " S-1"}])
        return {
            "id": station_id,
            "station_name": self.pick("Depot", "Café #2"),
            "fuel_type_code": self.pick(
                "ELEC", "ELEC", "CNG", "HY", f"RARE{station_id}"
            ),
            **self.place(),
            "city": self.pick(f"Town {station_id % 60}", "Reno"),
            "status_code": self.pick("E", "E", "E", "T", "X"),
            "access_code": self.pick("public", "private"),
            "latitude": self.spoil(
                f"{latitude - self.random() * jitter:.6f}", EDGE_CASE_NUMBERS
            ),
            "longitude": self.choices(
                [longitude * (1 - self.random() * jitter / 90), None, math.nan],
                [20, 1, 1],
            )[0],
            "connectors": self.choice(
                [None, [], ["AC2", None, "ac2 "], ["DCFAST", "none"], ['a "b"', "é"]]
            ),
            "network": self.choice(
                [
                    None,
                    {
                        "id": self.choice([1, None]),
                        "name": self.pick("Volt", "Amp"),
                        "site": site,
                    },
                ]
            ),
            "open_date": self.pick("2020-01-05"),
            "updated_at": self.choice(
                [None, *[datetime(2024, month, 1) for month in range(1, 6)]]
            ),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        """Add exact duplicates, near-duplicates that differ in one field, and many duplicates of one row."""
        near_duplicates = []
        for row in self.sample(rows, len(rows) // 4):
            name = self.choice(
                [name for name, value in row.items() if isinstance(value, str)]
            )
            near_duplicates.append(
                {
                    **row,
                    name: self.choice([row[name] + " ", row[name].swapcase(), None]),
                }
            )
        all_rows = (
            rows
            + near_duplicates
            + self.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.sample(all_rows, len(all_rows))

    def updates(self) -> list[dict]:
        update_rows = [
            {
                **self.station(station_id),
                "updated_at": datetime(2024, self.randint(1, 8), 1),
                "fetched_at": datetime(2024, month, 8),
            }
            for month in (2, 5, 9, 11)
            for station_id in self.sample(range(200), 70)
        ]
        return update_rows + self.sample(update_rows, 20)

    def ragged(self, lines: list[list]) -> list[list]:
        """Return the lines followed by one with an extra field, an empty one and a truncated one."""
        return [*lines, [*lines[-1], None], [], lines[-1][:4]]

    def table_text(
        self,
        rows: list[dict],
        header: list[str],
        delimiter: str = ",",
        line_end: str = "\n",
    ) -> str:
        lines = [
            [
                row.get(name.strip().lower(), self.choice(["TRUE", "false", "NA"]))
                for name in header
            ]
            for row in rows
        ]
        return format_delimited([header, *self.ragged(lines)], delimiter, line_end)

    def complaint_file(self, *extra_fields: str) -> bytes:
        columns = SCHEMAS["complaints"].names
        lines = [
            [*map(self.complaint(self.randrange(99)).get, columns), *extra_fields]
            for _ in range(25)
        ]
        return format_delimited(
            self.ragged([*lines, ["x1", " 7 ", *lines[0][2:]]]), "\t"
        ).encode("latin-1", "replace")

    def json_stations(self) -> list:
        records = [
            self.station(self.randrange(99))
            | {"updated_at": "2024-01-01T00:00:00Z", "longitude": -90.25}
            for _ in range(15)
        ]
        type_mismatch_record = {
            "id": "7",
            "latitude": 30.0,
            "longitude": "-90",
            "city": True,
            "state": ["QA"],
            "connectors": "AC2",
            "network": 3,
        }
        return [
            *records,
            {"id": 1, "longitude": 5, "station_name": {"en": "Depot"}},
            type_mismatch_record,
            {},
            None,
            4,
            [records[0]],
        ]

    def xml_file(self) -> bytes:
        def format_element(row: dict) -> str:
            fields = {
                name.title(): value
                for name, value in row.items()
                if name != "id" and value is not None
            }
            children = "".join(
                f"<{tag}>{escape(str(value))}</{tag}>" for tag, value in fields.items()
            )
            return f'<vehicle id="{row["id"]}">{children}</vehicle>'.replace("\x1f", "")

        ratings_xml = "".join(
            format_element(self.rating(rating_id)) for rating_id in range(15)
        )
        edge_case_xml = (
            '<other ID="5" make="A" model="B"><make>1</make><Make><![CDATA[<2>]]> &#233;<!-- c -->x</Make>'
            '<model/></other><v id="6"/>'
        )
        return f"<root>{ratings_xml}{edge_case_xml}</root>".encode()

    def files(self) -> list[dict]:
        ratings = [self.rating(rating_id) for rating_id in range(40)]
        columns = SCHEMAS["fuel_economy"].names
        drifted_header = [
            " Make ",
            *reversed(columns[2:6]),
            "ID",
            "MAKE",
            "Range City/Hwy",
            *columns[7:],
        ]
        archive = build_zip_archive(
            {
                "README.TXT": b"notes",
                "a.pdf": b"",
                "in/CASE_ROWS.TXT": self.complaint_file(),
            }
        )
        csv_file = self.table_text(ratings[:20], columns).encode()
        response = json.dumps(
            {
                "query": {"fuel_stations": [{"id": 0}]},
                "fuel_stations": self.json_stations(),
                "n": 1e3,
            }
        ).encode()
        stations_csv = self.table_text(
            [self.station(station_id) for station_id in range(20)],
            _STATION_SCHEMA.names[:9],
        ).encode()
        rows = downloads(
            {
                "complaint_archives": [
                    archive,
                    archive,
                    build_zip_archive(
                        {
                            "first.csv": self.complaint_file("more", "fields"),
                            "case_rows.txt": b"notes",
                        }
                    ),
                    build_zip_archive({"a.pdf": b""}),
                    build_zip_archive({"CASE_ROWS.txt": b'1\t"never closed\n'}),
                    archive[:-30],
                    None,
                ],
                "economy_csv": [
                    csv_file,
                    csv_file,
                    (
                        "\N{BYTE ORDER MARK}\r\n"
                        + self.table_text(ratings[20:], drifted_header, line_end="\r\n")
                    ).encode(),
                    b"id,make,Only-Here",
                    b'id,make\n1,a"b\n2,"a"b"c\n3,a\rb\n""\n ',
                    csv_file + b"\xff",
                    b"\n\n",
                    b"",
                ],
                "economy_txt": [
                    self.table_text(ratings, [*columns, "Lab Tested"], "|").encode(),
                    b"id|Unused\n",
                ],
                "economy_xml": [self.xml_file(), self.xml_file()[:-3], b"<root/>", b""],
                "station_responses": [
                    response,
                    response,
                    json.dumps(
                        {"fuel_stations": self.json_stations()},
                        indent=2,
                        ensure_ascii=False,
                    ).encode(),
                    response[:-2],
                    response + b"x",
                    b'{"fuel_stations": []}',
                    b'{"fuel_stations": "all"}',
                    b'[{"id": 1}]',
                ],
                "station_lookups": [
                    json.dumps(self.json_stations()).encode(),
                    b' {"id": 1, "id": 2} ',
                    b"[]",
                    b"7",
                    b"[{},]",
                ],
                "station_dumps": [
                    build_zip_archive(
                        {"stations.CSV": stations_csv, "README.txt": b"notes"}
                    ),
                    b"PK",
                ],
                **dict.fromkeys(
                    ["workbooks", "runes", "double_bars", "../unlisted"], [csv_file]
                ),
            }
        )
        failures = [
            {**rows[0], "file_id": -status, "http_status": status}
            for status in (400, 503)
        ]
        return [*rows, *failures, {**rows[0], "file_id": 0, "http_status": None}]


def write_dirty_tables(folder: Path, seed: int = 1) -> Path:
    generator = DirtyRowGenerator(seed)
    complaints = [generator.complaint(record_id) for record_id in range(600)]
    refiled_complaints = [
        {
            **row,
            "record_id": row["record_id"] + 1000,
            "complaint_id": row["record_id"] + 1000,
            "vin": None,
        }
        for row in complaints[:40]
    ]
    return write_tables(
        folder,
        complaints=generator.with_repeats(complaints + refiled_complaints),
        fuel_economy=generator.with_repeats(
            [generator.rating(rating_id) for rating_id in range(200)]
        ),
        fuel_stations=generator.with_repeats(
            [generator.station(station_id) for station_id in range(180)]
        ),
        station_updates=generator.updates(),
        source_files=generator.files(),
    )
