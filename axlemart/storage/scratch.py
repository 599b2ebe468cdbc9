"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor. Unlike an RDD checkpoint it is also columnar and has
a known size, so later steps read only the columns they need and can tell whether it may be broadcast.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from axlemart.storage import paths

OUTPUT_SETTING = "spark.axlemart.output.dir"

_RUN_FOLDER = f"axlemart-{uuid.uuid4().hex}"

# Parent folder for new scratch tables, relative to the shared folder.
_CURRENT_FOLDER = ContextVar("scratch_folder", default=_RUN_FOLDER)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="axlemart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return paths.join(
        _get_shared_folder(spark),
        _CURRENT_FOLDER.get(),
        f"{label}-{uuid.uuid4().hex[:12]}",
    )


def get_output_folder(spark: SparkSession, name: str) -> str:
    """Return an entry point's output path under ``spark.axlemart.output.dir``, or a scratch path if unset."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    return paths.join(root, name) if root else scratch_folder(spark, name)


def materialize(
    df: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating its lineage."""
    path = scratch_folder(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_context = copy_context()
    step_folder = paths.join(_RUN_FOLDER, f"step-{uuid.uuid4().hex[:12]}")
    file_system, step_path = paths.resolve_hadoop_path(
        spark, paths.join(_get_shared_folder(spark), step_folder)
    )
    token = _CURRENT_FOLDER.set(step_folder)
    try:
        yield lambda df, label: outer_context.copy().run(materialize, df, label)
    finally:
        _CURRENT_FOLDER.reset(token)
        file_system.delete(step_path, True)


def drop_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder. DataFrames that read its tables become invalid."""
    file_system, run_path = paths.resolve_hadoop_path(
        spark, paths.join(_get_shared_folder(spark), _RUN_FOLDER)
    )
    file_system.delete(run_path, True)
