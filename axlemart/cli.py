"""Refresh the vehicle warehouse, or run one job on it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from axlemart.jobs import discover_jobs
from axlemart.operators.star_diff import diff_star_schemas
from axlemart.plans.ingestion import RefreshRejectedError
from axlemart.plans.warehouse import STAGES, Warehouse
from axlemart.session import build_session
from axlemart.sources.landing import land_downloads
from axlemart.sources.reader import filter_files_by_source
from axlemart.sources.spec import read_catalog
from axlemart.storage.scratch import drop_scratch
from axlemart.vehicles.recipe import PIPELINE_SPEC

MAX_DISPLAY_ROWS = 60


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Subcommands set ``action`` to a handler that takes ``(spark, arguments)``."""
    parser = argparse.ArgumentParser(prog="axlemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser(
        "refresh", help="run the stages from source files to exports"
    )
    refresh.set_defaults(action=_refresh)
    refresh.add_argument(
        "root", help="the warehouse folder; files are read from its landing folder"
    )
    refresh.add_argument(
        "--catalog",
        metavar="TABLE",
        help="fetch and load the sources in this Parquet table",
    )
    source_group = refresh.add_mutually_exclusive_group()
    source_group.add_argument(
        "--downloads",
        metavar="TABLE",
        help="first land the payloads in this Parquet table",
    )
    source_group.add_argument(
        "--url",
        action="append",
        type=_parse_dataset_url,
        metavar="DATASET=URL",
        help="first fetch this URL",
    )
    refresh.add_argument(
        "--first", choices=STAGES, default=STAGES[0], help="the stage to start with"
    )
    refresh.add_argument(
        "--last", choices=STAGES, default=STAGES[-1], help="the stage to end with"
    )

    resume = subparsers.add_parser("resume", help="finish a refresh that was cut short")
    resume.set_defaults(action=_resume)
    resume.add_argument("root", help="the warehouse folder")

    diff = subparsers.add_parser(
        "diff", help="compare the published star with the release before it"
    )
    diff.set_defaults(action=_diff)
    diff.add_argument("root", help="the warehouse folder")
    diff.add_argument(
        "--save",
        metavar="FOLDER",
        help="write every compared row to this new Parquet folder",
    )

    run = subparsers.add_parser("run", help="run one job")
    run.set_defaults(action=_run)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the jobs command"
    )
    run.add_argument("data_dir", help="a warehouse folder, or a folder of raw tables")
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    if arguments.action is None:
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("axlemart").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            arguments.action(spark, arguments)
        except RefreshRejectedError as exc:
            raise SystemExit(f"axlemart: {exc}") from None
        finally:
            drop_scratch(spark)


def _parse_dataset_url(text: str) -> tuple[str, str]:
    dataset_key, _, url = text.partition("=")
    if not url:
        raise argparse.ArgumentTypeError("expected DATASET=URL")
    return dataset_key, url


def _show_results(results: dict[str, DataFrame]) -> None:
    for title, df in results.items():
        print(title)
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catalog = (
        read_catalog(spark.read.parquet(arguments.catalog))
        if arguments.catalog
        else None
    )
    warehouse = Warehouse(spark, arguments.root, PIPELINE_SPEC, catalog=catalog)
    files = None
    if arguments.downloads:
        downloads_df = filter_files_by_source(
            spark.read.parquet(arguments.downloads), warehouse.recipe.sources
        )
        files = land_downloads(downloads_df, warehouse.landing)
    elif arguments.url or arguments.catalog:
        files = warehouse.fetch(arguments.url or ())
    _show_results(warehouse.refresh(files, arguments.first, arguments.last))


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if summaries := Warehouse(spark, arguments.root, PIPELINE_SPEC).resume():
        _show_results(summaries)
    else:
        print("The last refresh is complete.")


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> None:
    releases = Warehouse(spark, arguments.root, PIPELINE_SPEC).stars
    if (latest := releases.latest_number()) < 2:
        raise SystemExit("axlemart: The warehouse has fewer than two releases.")
    diff_df = diff_star_schemas(
        PIPELINE_SPEC.dimensions,
        PIPELINE_SPEC.facts,
        releases.numbered(latest - 1).read,
        releases.numbered(latest).read,
    )
    if arguments.save:
        diff_df.write.parquet(arguments.save)
    else:
        _show_results(
            {
                "changes": diff_df.groupBy("table_name", "change_type")
                .count()
                .sort("table_name", "change_type")
            }
        )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = discover_jobs()[arguments.job](spark, arguments.data_dir)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        _show_results({arguments.job: result_df})
