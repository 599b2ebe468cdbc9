"""Tests for storage layers, scratch tables and keyed tables."""

from __future__ import annotations

import random
from pathlib import Path
from unittest import mock

import pytest

from axlemart.concurrency import map_concurrently
from axlemart.incremental.keyed import KeyedTable
from axlemart.operators.sets import create_local_table
from axlemart.storage import scratch
from axlemart.storage.layer import Layer
from axlemart.vehicles.jobs.tables import clean_stations
from tests.support.compare import assert_same_rows, collect_rows


def test_layer_lists_overwrites_and_registers_tables(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "layer"))
    assert layer.names() == []
    for name, size in [("beta", 5), ("alpha", 1), ("beta", 2)]:
        layer.write(name, spark.range(size))
    (tmp_path / "layer" / "notes.txt").touch()
    (tmp_path / "layer" / "old" / "gamma.parquet").mkdir(parents=True)
    assert layer.register_views() == ["alpha", "beta"]
    assert collect_rows(spark.sql("SELECT count(*) FROM beta")) == [(2,)]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "of-another-job").touch()
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        materialized_df = scratch.materialize(spark.range(3), "numbers")
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
        scratch.drop_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(session, "anything")


def test_local_session_creates_checkpoint_dir_when_unset(tmp_path):
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "local[2]"}
    )
    session.sparkContext.getCheckpointDir.side_effect = [None, str(tmp_path)]
    with mock.patch("tempfile.tempdir", str(tmp_path)):
        assert scratch.scratch_folder(session, "anything").startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_job_writes_to_output_dir_and_overwrites_on_rerun(
    spark, configure, sample_data, tmp_path
):
    configure({scratch.OUTPUT_SETTING: str(tmp_path)})
    first_run_rows = collect_rows(clean_stations(spark, str(sample_data / "sf0.001")))
    clean_stations(spark, str(sample_data / "sf0.001"))
    assert_same_rows(
        Layer(spark, str(tmp_path / "processed")).read("fuel_stations_processed"),
        first_run_rows,
    )


def pairs(spark, values: dict):
    return create_local_table(spark, values.items(), "key string, value int")


def test_keyed_table_upserts_match_dict_across_snapshots_and_reruns(spark, tmp_path):
    rng = random.Random(0)
    keys = [None, *"abcdef"]
    expected_states = [{}]
    for batch_id in range(7):
        affected_keys = rng.sample(keys, 4)
        changes = dict.fromkeys(affected_keys[:3], batch_id)
        expected_states.append(
            {
                key: value
                for key, value in expected_states[-1].items()
                if key not in affected_keys
            }
            | changes
        )
        for _ in range(1 + (batch_id % 3 == 0)):
            table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
            table.upsert(
                batch_id,
                pairs(spark, changes),
                replacing=create_local_table(spark, zip(affected_keys), "key string"),
            )
        assert_same_rows(table.read(), expected_states[-1].items())
    assert_same_rows(table.read(before=3), expected_states[3].items())
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "0000000006-snapshot"
    }


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert table.read() is None
    table.upsert(0, pairs(spark, {"a": 0}))
    table.upsert(1, pairs(spark, {"a": 1}))
    (tmp_path / "0000000001-changes" / "_COMPLETE").unlink()
    assert collect_rows(table.read()) == [("a", 0)]


def test_temporary_tables_are_deleted_unless_retained(spark):
    with scratch.temporary_tables(spark) as retain:
        temp_dfs = map_concurrently(
            spark, lambda size: scratch.materialize(spark.range(size), "step"), [1, 2]
        )
        retained_df = retain(temp_dfs[0].union(temp_dfs[1]), "result")
        temp_files = temp_dfs[0].inputFiles() + temp_dfs[1].inputFiles()
    assert retained_df.count() == 3 and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
