from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedwright import scratch, session
from feedwright.concurrency import run_concurrently


def test_configure_preserves_caller_settings(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.openCostInBytes", "8m")
    session.configure(new_session)
    assert new_session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_staged_data_is_written_under_scratch_root(spark):
    staged_df, metrics = scratch.stage_with_metrics(
        spark.range(3), "numbers", rows=F.count("*")
    )
    assert metrics == {"rows": 3}
    assert all(
        scratch.get_scratch_root(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
