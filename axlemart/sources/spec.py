"""Source configuration. To add a source, define a spec or add a row to a catalog table."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from axlemart.storage.layer import TABLE_SUFFIX
from axlemart.storage.paths import to_safe_path_segment

PLAIN_TYPES = ("csv", "txt")
ARCHIVE_TYPES = ("zip_txt", "zip_csv")
DELIMITED_TYPES = (*PLAIN_TYPES, *ARCHIVE_TYPES)
SOURCE_TYPES = (*DELIMITED_TYPES, "json_api", "xml")


@dataclass(frozen=True)
class SourceSpec:
    """Configuration for one dataset: its file format, raw table and provenance.

    ``inner_file`` is a hint for selecting an archive member. ``json_record_path`` is the top-level key that
    contains a document's records. ``columns`` is an optional DDL schema whose columns always exist with the
    declared types and are matched by position in headerless files. Undeclared fields are also retained: the
    ``own_columns`` most populated get dedicated columns, and the rest go into the ``other_fields`` overflow map.
    """

    dataset_key: str
    source_type: str
    output_name: str
    url: str | None = None
    has_header: bool = True
    field_delimiter: str = ","
    text_encoding: str = "utf-8"
    inner_file: str | None = None
    json_record_path: str | None = None
    columns: str | None = None
    own_columns: int = 500
    source_name: str | None = None
    source_provider: str | None = None
    source_file: str | None = None
    source_format: str | None = None
    description: str | None = None

    @property
    def table(self) -> str:
        """The raw table name, sanitized to prevent path traversal outside the raw layer."""
        return to_safe_path_segment(self.output_name.removesuffix(TABLE_SUFFIX))

    @property
    def provenance(self) -> str:
        """The dataset key and any available source metadata, separated by semicolons."""
        details = (
            self.source_name,
            self.source_provider,
            self.source_file,
            self.source_format,
            self.description,
        )
        return "; ".join(filter(None, (self.dataset_key, *details)))

    def declared_types(self) -> dict[str, str]:
        """Return the SQL type of each declared column, in declaration order."""
        declared_fields = (
            StructType.fromDDL(self.columns).fields if self.columns else []
        )
        return {field.name: field.dataType.simpleString() for field in declared_fields}

    def problem(self) -> str | None:
        """Return a validation error message, or ``None`` if the spec is valid."""
        if self.source_type not in SOURCE_TYPES:
            return f"unknown source type {self.source_type!r}"
        if len(self.field_delimiter) != 1:
            return f"the delimiter {self.field_delimiter!r} is not one character"
        try:
            "a".encode(self.text_encoding)
        except (LookupError, ValueError):
            return f"unknown encoding {self.text_encoding!r}"
        return None


def read_catalog(catalog_df: DataFrame) -> list[SourceSpec]:
    """Load specs from a catalog table with one row per source. Null options fall back to their defaults."""
    spec_columns = [
        field.name for field in fields(SourceSpec) if field.name in catalog_df.columns
    ]
    entries = [row.asDict() for row in catalog_df.select(*spec_columns).collect()]
    specs = [
        SourceSpec(**{key: value for key, value in entry.items() if value is not None})
        for entry in entries
    ]
    return sorted(specs, key=lambda spec: spec.dataset_key)
