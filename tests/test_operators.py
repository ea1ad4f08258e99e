import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.operators.joins import join_skewed, join_group_aggregates
from freightlens.operators.ranking import top_n_rows
from freightlens.operators.sections import aggregate_by_sections
from freightlens.operators.statistics import (
    compute_box_plot_statistics,
    compute_correlations,
    with_z_scores,
)
from freightlens.operators.versions import get_latest_records
from tests.builders import collect_by_key, get_executed_plan, create_df, records


def test_get_latest_records_keeps_whole_row_and_prunes_versions_before_shuffle(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        ("a", None, "odd"),
        (None, 5, "x"),
    ]
    versions_df = create_df(spark, "key string, version int, value string", rows)
    result = get_latest_records(versions_df, ["key"], ["version"])
    assert collect_by_key(result, "key", "version", "value") == {
        "a": (2, None),
        None: (5, "x"),
    }
    pre_shuffle_plan = get_executed_plan(result).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(("nulls_match", "for_null"), [(False, None), (True, "none")])
def test_join_skewed_is_null_safe_only_when_requested(spark, nulls_match, for_null):
    facts_df = create_df(spark, "key string, id int", [("a", 1), (None, 2), ("", 3)])
    lookup_df = create_df(
        spark, "key string, name string", [("a", "first"), (None, "none")]
    )
    result = join_skewed(facts_df, lookup_df, ["key"], nulls_match=nulls_match)
    assert result.columns == ["key", "id", "name"]
    assert collect_by_key(result, "id", "name") == {1: "first", 2: for_null, 3: None}


def create_skewed_facts(session):
    return session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_join_skewed_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    facts_df = create_skewed_facts(session)
    result = join_skewed(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert result.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(result)


def test_small_group_aggregates_are_broadcast_without_shuffling_facts(spark):
    facts_df = create_skewed_facts(spark)
    plan = get_executed_plan(
        join_group_aggregates(facts_df, facts_df.groupBy("key").count(), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_top_n_rows_breaks_ties_by_code_point_with_nulls_last(spark):
    rows = [("b", 1), (None, 1), ("Z", 1), ("a", None), ("c", 2)]
    result = top_n_rows(
        create_df(spark, "name string, score int", rows), "score", ["name"], 4
    )
    assert [row["name"] for row in records(result)] == ["c", "Z", "b", None]


def test_aggregate_by_sections_distinguishes_null_group_from_grand_total(spark):
    df = create_df(spark, "a string, b string", [("x", "p"), (None, "p"), (None, None)])
    sections = {"all": (), "by_a": ("a",), "by_b": ("b",)}
    result = aggregate_by_sections(df, sections, [F.count("*").alias("n")])
    assert sorted(map(tuple, result.collect()), key=str) == [
        ("all", None, None, 3),
        ("by_a", "x", None, 1),
        ("by_a", None, None, 2),
        ("by_b", None, "p", 2),
        ("by_b", None, None, 1),
    ]


def test_box_plot_statistics_match_exact_percentiles(strained_spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.lognormvariate(0, 1) for _ in range(500)] + [1.0] * 250,
        "pair": [1.0, 2.0],
        "flat": [3.0] * 9 + [50.0],
        None: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(
        strained_spark, "key string, amount double", [*rows, ("unknown", None)]
    )
    result = {
        row.pop("key"): row
        for row in records(compute_box_plot_statistics(df, ["key"], "amount"))
    }
    assert result.keys() == groups.keys()
    for key, values in groups.items():
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inliers = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        outlier_count = len(values) - len(inliers)
        expected = [
            len(values),
            q1,
            median,
            q3,
            min(inliers),
            max(inliers),
            outlier_count,
        ]
        assert list(result[key].values()) == pytest.approx(expected)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2, 0.1),
        (2.0, 1, 0.1),
        (4.0, 7, 0.1),
        (9.0, None, 5.0),
        (None, 3, None),
    ]
    result = compute_correlations(
        create_df(spark, "x double, y int, z double", rows), ["x", "y", "z"]
    )
    stats_by_pair = {
        row[:2]: (row.pair_count, row.correlation) for row in result.collect()
    }
    assert len(stats_by_pair) == 9
    assert stats_by_pair["x", "x"] == pytest.approx((4, 1))
    assert stats_by_pair["x", "y"] == pytest.approx(
        (3, np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])
    )
    assert stats_by_pair["y", "x"] == stats_by_pair["x", "y"]
    assert stats_by_pair["y", "z"] == (3, None)


def test_z_scores_exclude_incomplete_rows(spark):
    rows = [(1, 1.0, 0.1), (2, 2.0, 0.1), (3, 3.0, 0.1), (4, 99.0, None)]
    result = with_z_scores(
        create_df(spark, "id int, x double, flat double", rows), ["x", "flat"]
    )
    expected = {1: (-1, 0), 2: (0, 0), 3: (1, 0), 4: (None, None)}
    assert collect_by_key(result, "id", "z_x", "z_flat") == expected
