from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from freightlens.concurrency import map_concurrently
from freightlens.workspace import (
    CHECKPOINT_CONFIG_KEY,
    LOCAL_SCRATCH_ENV_VAR,
    cached,
    matching_paths,
    materialize,
    scratch_scope,
    get_scratch_root,
)


def test_materialize_writes_to_configured_scratch_dir(spark):
    materialized_df = materialize(spark.range(5).withColumn("draw", F.uuid()))
    assert all(get_scratch_root(spark) in file for file in materialized_df.inputFiles())
    assert get_scratch_root(spark).startswith(
        spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or ""
    )
    assert materialized_df.collect() == materialized_df.select("*").collect()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_CONFIG_KEY):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "/warehouse"}
    )
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/named")
    assert get_scratch_root(session) == "/named"
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR)
    assert get_scratch_root(session) == "/warehouse"


def test_scratch_scope_removes_only_its_own_tables_on_failure(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError), scratch_scope(spark):
        [scoped_df] = map_concurrently(spark, materialize, [spark.range(1)])
        assert matching_paths(spark, scoped_df.inputFiles()[0])
        raise RuntimeError
    assert not matching_paths(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 1


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(RuntimeError), cached(df):
        assert df.storageLevel.useMemory
        raise RuntimeError
    assert not df.storageLevel.useMemory


def test_map_concurrently_preserves_order_and_job_description(spark):
    context = spark.sparkContext
    context.setJobDescription("nightly")
    try:
        results = map_concurrently(
            spark,
            lambda n: (n, context.getLocalProperty("spark.job.description")),
            range(12),
        )
    finally:
        context.setJobDescription(None)
    assert results == [(n, "nightly") for n in range(12)]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
