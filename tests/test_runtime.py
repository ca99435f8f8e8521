from types import SimpleNamespace

import pytest

from clickweir.runtime import (
    collect_bounded,
    materialize,
    release_materialized,
    scratch_dir,
    settings,
    tracked_tables,
)
from clickweir.storage.paths import Location
from tests.support import collect_sorted_rows


def fake_session(master, checkpoint_dir):
    spark_context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_is_under_configured_checkpoint_dir():
    assert scratch_dir(fake_session("yarn", "hdfs://shared/"), "work").startswith(
        "hdfs://shared/clickweir-app/work-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(fake_session(master, None), "work")


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert materialized_df.inputFiles()


def test_only_tables_materialized_in_context_are_tracked_and_released(spark):
    untracked_df = materialize(spark.range(3), "numbers")
    with tracked_tables() as tables:
        tracked_df = materialize(untracked_df, "copy")
    release_materialized(*tables, tracked_df)
    assert [
        Location(spark, df.inputFiles()[0]).exists()
        for df in (untracked_df, tracked_df)
    ] == [True, False]


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        raise ZeroDivisionError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")
