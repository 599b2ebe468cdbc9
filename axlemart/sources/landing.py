"""Ingest source files into a shared landing folder, as ``<folder>/<dataset_key>/<file>``.

The landing functions return a *manifest*: one row per file, with ``file_id``, ``dataset_key``,
``landing_path`` and ``byte_count``. A failed download has a null path and an ``error``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from http.client import HTTPException
from pathlib import Path
from urllib.parse import urljoin, urlsplit
from urllib.request import url2pathname, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnull, when, xxhash64

from axlemart.operators.sets import create_local_table
from axlemart.operators.tuning import repartition_small_scan
from axlemart.sources.blobs import CHUNK_BYTES, list_files, store_file
from axlemart.sources.spec import SourceSpec
from axlemart.sources.tasks import flat_map_files
from axlemart.storage import paths
from axlemart.storage.scratch import materialize

MANIFEST_SCHEMA = "file_id bigint, dataset_key string, landing_path string, byte_count bigint, sha256 string, error string"

# Request timeouts in seconds, for JSON APIs and for archives or other files.
JSON_TIMEOUT = 60
FILE_TIMEOUT = 120

URL_SCHEMES = ("http", "https", "file")

_NETWORK_ERRORS = (OSError, ValueError, HTTPException)


class DownloadError(Exception):
    """A download failed. Not raised for landing folder errors, which fail the task instead."""


def add_download_errors(downloads: DataFrame) -> DataFrame:
    """Add an ``error`` column with the failure reason, if any, based on ``http_status`` and ``payload``."""
    status = col("http_status")
    http_error = when(status >= 400, format_string("HTTP status %d", status))
    error = http_error.when(status.isNull() | isnull("payload"), "nothing was received")
    return repartition_small_scan(downloads).withColumn("error", error)


def fetch_urls(
    urls_df: DataFrame, folder: str, specs: Sequence[SourceSpec] = ()
) -> DataFrame:
    """Download the ``url`` for each ``file_id`` and ``dataset_key``, streaming each response body to a file.

    A failed URL is reported in the manifest and does not affect the others.
    """
    json_datasets = [
        spec.dataset_key for spec in specs if spec.source_type == "json_api"
    ]
    is_json = col("dataset_key").isin(json_datasets) | col("url").rlike(
        r"(?i)\.json([?#]|$)"
    )
    timeout = when(is_json, JSON_TIMEOUT).otherwise(FILE_TIMEOUT).alias("timeout")
    # The URL list is tiny relative to the data it references, so repartition it to parallelize the downloads.
    num_partitions = urls_df.sparkSession.sparkContext.defaultParallelism
    requests_df = urls_df.select("file_id", "dataset_key", "url", timeout).repartition(
        num_partitions
    )
    return _land_files(requests_df, folder, _stream_response_body)


def fetch_sources(
    spark: SparkSession, specs: Sequence[SourceSpec], folder: str
) -> DataFrame:
    """Download the files for each spec that has a ``url``.

    A ``file:`` directory expands to the files it contains. A web page whose URL ends in ``/`` expands to
    the linked files under that URL prefix. Any other URL is treated as a single file.
    """

    def expand_source_url(source: dict) -> Iterator[dict]:
        try:
            return (source | {"url": url} for url in _list_file_urls(source["url"]))
        except _NETWORK_ERRORS as error:
            return iter([source | {"error": str(error)}])

    urls = [(spec.dataset_key, spec.url) for spec in specs if spec.url]
    sources_df = create_local_table(spark, urls, "dataset_key string, url string")
    listing_df = flat_map_files(
        sources_df, expand_source_url, "dataset_key string, url string, error string"
    ).distinct()
    listing_df = materialize(
        listing_df.withColumn("file_id", xxhash64("dataset_key", "url")), "urls"
    )
    manifest_df = fetch_urls(listing_df.filter("error IS NULL"), folder, specs)
    return manifest_df.unionByName(
        listing_df.filter("error IS NOT NULL").drop("url"), allowMissingColumns=True
    )


def _list_file_urls(url: str) -> list[str]:
    url_parts = urlsplit(url)
    if (
        url_parts.scheme == "file"
        and (local_path := Path(url2pathname(url_parts.path))).is_dir()
    ):
        return [
            (local_path / name).as_uri() for name, _ in list_files(f"file:{local_path}")
        ]
    if url_parts.scheme in ("http", "https") and url.endswith("/"):
        with urlopen(url, timeout=FILE_TIMEOUT) as response:
            if response.headers.get_content_type() == "text/html":
                links = re.findall(
                    r"""(?i)href=["']([^"'?#]*[^"'?#/])["']""",
                    response.read().decode("latin-1"),
                )
                targets = (urljoin(url, html.unescape(link)) for link in links)
                return [target for target in targets if target.startswith(url)]
    return [url]


def land_downloads(downloads: DataFrame, folder: str) -> DataFrame:
    """Write completed downloads, given as rows with ``payload`` and ``http_status``, to the landing folder."""
    files_df = add_download_errors(downloads).select(
        "file_id", "dataset_key", "url", "payload", "error"
    )
    return _land_files(files_df, folder, _get_stored_payload)


def list_landed_files(
    spark: SparkSession, specs: Sequence[SourceSpec], folder: str
) -> DataFrame:
    """Build a manifest of externally delivered files in the landing folder, including empty files.

    Listing runs in one task per source and does not open any files.
    """
    root = paths.qualify_path(spark, folder)

    def list_source_files(source: dict) -> Iterator[dict]:
        source_folder = paths.join(
            root, paths.to_safe_path_segment(source["dataset_key"])
        )
        for name, size in list_files(source_folder):
            yield source | {
                "landing_path": paths.join(source_folder, name),
                "byte_count": size,
            }

    sources_df = create_local_table(
        spark, [(spec.dataset_key,) for spec in specs], "dataset_key string"
    )
    listing_df = flat_map_files(sources_df, list_source_files, MANIFEST_SCHEMA)
    return materialize(
        listing_df.withColumn("file_id", xxhash64("landing_path")), "manifest"
    )


def _stream_response_body(request: dict) -> Iterator[bytes]:
    try:
        if urlsplit(request["url"]).scheme not in URL_SCHEMES:
            raise ValueError("unsupported URL scheme")
        with urlopen(request["url"], timeout=request["timeout"]) as response:
            bytes_received = 0
            while chunk := response.read(CHUNK_BYTES):
                bytes_received += len(chunk)
                yield chunk
            if bytes_received < int(response.headers.get("Content-Length", 0)):
                raise ValueError("the response was cut short")
    except _NETWORK_ERRORS as error:
        raise DownloadError(str(error)) from error


def _get_stored_payload(download: dict) -> list[bytes]:
    if download["error"]:
        raise DownloadError(download["error"])
    return [download["payload"]]


def _land_files(
    files_df: DataFrame, folder: str, read_chunks: Callable[[dict], Iterable[bytes]]
) -> DataFrame:
    root = paths.qualify_path(files_df.sparkSession, folder)

    def land_file(file: dict) -> Iterator[dict]:
        suffix = re.search(r"(\.[A-Za-z0-9]{1,5})?$", file["url"].partition("?")[0])[0]
        path = paths.join(
            root,
            paths.to_safe_path_segment(file["dataset_key"]),
            f"{file['file_id']}{suffix}",
        )
        metadata = {"file_id": file["file_id"], "dataset_key": file["dataset_key"]}
        try:
            size, digest = store_file(path, read_chunks(file))
        except DownloadError as error:
            yield {**metadata, "error": str(error)}
        else:
            yield {
                **metadata,
                "landing_path": path,
                "byte_count": size,
                "sha256": digest,
            }

    return materialize(flat_map_files(files_df, land_file, MANIFEST_SCHEMA), "manifest")
