"""Test scratch storage, concurrent actions, periods and thresholds."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from pagepulse import Period, Thresholds
from pagepulse.plans import pages, wars
from pagepulse.runtime import (
    run_concurrently,
    materialize,
    scratch_tables,
    get_shared_folder,
)
from pagepulse.sources.filesystem import FileSystem
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    time_at,
    run_sql,
    collect_column_values,
)


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_is_read_from_session_config():
    assert (
        get_shared_folder(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master))


def test_local_mode_falls_back_to_temporary_checkpoint_dir():
    spark = make_session("local[2]")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    df = materialize(spark.range(3))
    assert collect_column_values(df, "id") == [0, 1, 2]
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert df.inputFiles() and all(shared_folder in path for path in df.inputFiles())


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch_table:
        scratch_df = write_scratch_table(spark.range(3))
        files = [Path(path.removeprefix("file:")) for path in scratch_df.inputFiles()]
        materialized_df = materialize(scratch_df)
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and collect_column_values(
        materialized_df, "id"
    ) == [0, 1, 2]


def test_cleanup_skips_folders_not_created_by_library(spark, tmp_path):
    FileSystem(spark, str(tmp_path)).remove_temporary_folder(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (wars.edit_war_groups, wars.EDIT_WAR_GROUPS_SQL),
        (pages.revision_chains, pages.REVISION_CHAINS_SQL),
    ],
    ids=["groups", "chains"],
)
def test_iterative_result_survives_loss_of_shuffle_and_cached_data(
    spark, odd_dir, query, sql
):
    result_df = query(spark, odd_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df, run_sql(odd_dir, sql))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 1, 2, 3])
    assert sorted(results) == [2, 3, 6]


def test_period_touches_only_overlapping_days():
    period = Period(time_at(hours=23), time_at(days=2))
    assert [period.touches(time_at(days=n).date()) for n in (-1, 0, 1, 2)] == [
        False,
        True,
        True,
        False,
    ]


def test_period_widens_to_window_boundaries():
    hour = timedelta(hours=1)
    assert Period(time_at(minutes=5), time_at(hours=2)).widened_to(hour) == Period(
        BASE_TIME, time_at(hours=2)
    )
    assert Period(until=time_at(minutes=5)).widened_to(hour) == Period(
        until=time_at(hours=1)
    )


@pytest.mark.parametrize(
    "ends", [(datetime(2025, 3, 3), None), (time_at(days=1), BASE_TIME)]
)
def test_period_rejects_naive_or_reversed_bounds(ends):
    with pytest.raises(ValueError):
        Period(*ends)


@pytest.mark.parametrize("values", [{"war_window": timedelta(0)}, {"user_clusters": 1}])
def test_invalid_thresholds_are_rejected(values):
    with pytest.raises(ValueError):
        Thresholds(**values)
