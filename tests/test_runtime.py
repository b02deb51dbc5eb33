from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from framelytics import runtime


def test_temp_folder_is_under_session_shared_folder(spark):
    assert str(runtime.temp_folder(spark, "rows")).startswith(
        runtime.shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.shared_folder(configured_session) == "hdfs:///shared"


def test_materialized_df_is_stable_and_cleaned_up_on_exit(spark):
    with runtime.materialized(
        spark.range(5).selectExpr("current_timestamp() AS time")
    ) as df:
        assert df.collect() == df.collect()
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_repartitions_only_scans_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=4 * parallelism)
    assert runtime.ensure_image_parallelism(partitioned_df) is partitioned_df
    assert (
        runtime.ensure_image_parallelism(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_session_settings_are_restored(spark):
    with runtime.session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "framelytics.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("framelytics.unset", None),
    ) == ("8", None)
