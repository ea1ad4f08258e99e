"""Test that sliced windows match a Python reference and distribute skewed groups across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from freightlens.operators.ordered import (
    SLICE_ROWS_SETTING,
    with_row_index,
    with_lag,
    with_rank,
    with_exclusive_prefix_sum,
)
from tests.builders import collect_by_key, get_executed_plan, create_df

SCHEMA = "id long, key string, time int, value int"


@pytest.fixture(params=["whole groups", "sliced groups"])
def session(request, spark, strained_spark):
    return strained_spark if request.param == "sliced groups" else spark


def generate_random_rows(seed):
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None] * 3 + ["", "é", *"abcdefgh"]
    times = [0] * 10 + [None] * 2 + list(range(-5, 15))
    return [
        (row_id, rng.choice(keys), rng.choice(times), rng.choice([None, 1, 2, 30]))
        for row_id in rng.sample(range(10_000), 600)
    ]


def sorted_groups(rows):
    def nulls_first_key(row):
        return [(value is not None, value) for value in (row[1], row[2], row[0])]

    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_first_key), lambda row: row[1])
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_lag_handles_duplicates_ties_and_nulls(session, seed):
    rows = generate_random_rows(seed)
    duplicates = rows[:100] + [rows[0]] * 300
    result = with_lag(
        create_df(session, SCHEMA, rows + duplicates),
        ["key"],
        ["time", "id"],
        {"prev_id": "id", "prev_value": "value"},
    )
    expected = {
        row[0]: (prev_row[0], prev_row[3])
        for group in sorted_groups(rows)
        for prev_row, row in zip([(None,) * 4, *group], group)
    }
    assert collect_by_key(result, "id", "prev_id", "prev_value") == expected


def test_row_index_has_no_gaps(session):
    rows = generate_random_rows(3)
    result = with_row_index(
        create_df(session, SCHEMA, rows), ["key"], ["time", "id"], "place"
    )
    expected = {
        row[0]: index
        for group in sorted_groups(rows)
        for index, row in enumerate(group)
    }
    assert collect_by_key(result, "id", "place") == expected


def test_exclusive_prefix_sum(session):
    rows = generate_random_rows(4)
    result = with_exclusive_prefix_sum(
        create_df(session, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        F.zeroifnull("value"),
        "total",
    )
    expected = {
        row[0]: sum(prev_row[3] or 0 for prev_row in group[:index])
        for group in sorted_groups(rows)
        for index, row in enumerate(group)
    }
    assert collect_by_key(result, "id", "total") == expected


def test_ties_share_a_rank(session):
    rows = [
        (row_id, None, None if row_id < 5 else row_id * 7 % 150, 0)
        for row_id in range(400)
    ]
    times = {row[0]: -1 if row[2] is None else row[2] for row in rows}
    expected = {
        row_id: 1 + sum(other < time for other in times.values())
        for row_id, time in times.items()
    }
    ranked_df = with_rank(create_df(session, SCHEMA, rows), ["time"], "rank")
    assert collect_by_key(ranked_df, "id", "rank") == expected


@pytest.mark.parametrize(
    "row_id", ["id", "if(id % 2 = 0, 0, id)"], ids=["ties", "copies"]
)
def test_skewed_group_is_distributed_across_tasks(spark, row_id):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(40_000).selectExpr(
        f"{row_id} AS id", "'hot' AS key", "0 AS time"
    )
    result = with_lag(df, ["key"], ["time", "id"], {"prev_id": "id"})
    rows_per_task = collect_by_key(
        result.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert sum(rows_per_task.values()) == df.distinct().count()
    assert max(rows_per_task.values()) < 0.3 * sum(rows_per_task.values())


def test_query_planning_scales_to_large_cluster_slice_counts(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "2")
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(40_000).withColumn("key", F.expr("id % 2"))
    indexed_df = with_row_index(df, ["key"], ["id"], "place")
    assert indexed_df.filter("place = id div 2").count() == 40_000


def test_sliced_window_uses_single_shuffle(strained_spark):
    df = strained_spark.range(2_000).selectExpr("id", "'hot' AS key")
    plan = get_executed_plan(with_lag(df, ["key"], ["id"], {"prev_id": "id"}))
    assert "shufflepartitionidpassthrough" in plan and "hashpartitioning" not in plan
