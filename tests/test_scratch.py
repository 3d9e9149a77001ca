"""Intermediate results are staged in the shared folder and survive executor loss."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, run_sql
from tests.test_jobs_match_sql import JOBS, SQL_QUERIES
from tillstream.sources import scratch


def make_fake_session(master, settings):
    """Return a stub SparkSession. The cluster addresses in these tests are placeholders."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def simulate_executor_loss(spark):
    """Drop every cached block and shuffle output to simulate losing all executors."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def is_on_disk(table) -> bool:
    return any(Path.from_uri(file).exists() for file in table.inputFiles())


def test_output_folder_defaults_to_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {scratch.CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert scratch.resolve_output_folder(cluster_session, None).startswith(
        "hdfs:///shared/tillstream-run-"
    )
    assert (
        scratch.resolve_output_folder(cluster_session, "hdfs:///mine") == "hdfs:///mine"
    )


def test_only_local_session_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    assert scratch.get_shared_folder(local_session) == scratch.get_shared_folder(
        local_session
    )


def test_staged_tables_are_written_to_shared_folder(spark):
    folder = scratch.get_shared_folder(spark).removeprefix("file:")
    files = scratch.stage(spark.range(3)).inputFiles()
    assert files and all(folder in file for file in files)


def test_cleanup_scope_removes_only_its_own_tables_even_on_failure(spark):
    existing_df = scratch.stage(spark.range(3))
    with pytest.raises(RuntimeError, match="made-up"), scratch.tidy(spark):
        outer_df = scratch.stage(existing_df)
        with scratch.tidy(spark):
            inner_df = scratch.stage(outer_df)
            output_df = scratch.stage_at(
                inner_df, scratch.resolve_output_folder(spark, None)
            )
        assert is_on_disk(outer_df) and not is_on_disk(inner_df)
        raise RuntimeError("made-up failure")
    assert not is_on_disk(outer_df)
    assert existing_df.count() == output_df.count() == 3
    assert scratch.new_scratch_path(spark).rpartition("/")[
        0
    ] == scratch.get_shared_folder(spark)


def test_rolling_stage_retains_only_latest_table(spark):
    rolling_stage = scratch.make_rolling_stage(spark)
    tables = [rolling_stage(spark.range(1))]
    for _ in range(2):
        tables.append(rolling_stage(tables[-1].selectExpr("id + 1 AS id")))
    assert list(map(is_on_disk, tables)) == [False, False, True]
    simulate_executor_loss(spark)
    assert tables[-1].first().id == 2


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(
    "name", ["purchase_velocity", "adaptive_thresholds", "linked_accounts"]
)
def test_result_with_truncated_lineage_survives_executor_loss(spark, messy_shop, name):
    result_df = JOBS[name](spark, messy_shop)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, run_sql(messy_shop, SQL_QUERIES[name]))
