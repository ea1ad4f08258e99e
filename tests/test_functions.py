import math
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.functions.geo import (
    Point,
    great_circle_miles,
    mean_coordinate,
    sweep_angle,
)
from freightlens.functions.rules import first_match, lookup, assign_tier
from freightlens.functions.text import (
    address_part,
    parse_json_object,
    format_one_decimal,
)
from freightlens.functions.time import (
    hours_between,
    iso_week,
    utc_day,
    utc_hour,
    parse_zoned_timestamp,
)
from tests.builders import at, collect_by_key, get_executed_plan, create_df, records


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["y"]
        for row in records(create_df(spark, schema, rows).select(expression.alias("y")))
    ]


def test_hours_between_is_signed_with_second_precision(spark):
    rows = [
        (at(0), at(1.5)),
        (at(2), at(0)),
        (at(seconds=0.9), at(seconds=3600.1)),
        (at(0), None),
    ]
    hours = evaluate(spark, hours_between("a", "b"), "a timestamp, b timestamp", rows)
    assert hours == [1.5, -2, 1, None]


def test_utc_day_and_hour_ignore_session_time_zone(strained_spark):
    timestamps = [
        datetime(2025, 1, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    days = evaluate(strained_spark, utc_day("x"), "x timestamp", timestamps)
    assert days == [date(2025, 1, 1), date(1969, 12, 31)]
    assert evaluate(strained_spark, utc_hour("x"), "x timestamp", timestamps) == [2, 23]


def test_iso_week_uses_week_based_year(spark):
    days = [date(2024, 12, 30), date(2021, 1, 3), None]
    assert evaluate(spark, iso_week("x"), "x date", days) == [
        "2025-01",
        "2020-53",
        None,
    ]


def test_parse_zoned_timestamp_requires_iso_format_with_offset(strained_spark):
    noon = datetime(2025, 3, 2, 12, tzinfo=UTC)
    expected = {
        "2025-03-02T12:00:00Z": noon,
        "2025-03-02T07:00:00-05:00": noon,
        "2025-03-02T17:30:00+0530": noon,
        "2025-03-02T13:00:00+01": noon,
        "2025-03-02T12:00Z": noon,
        "2025-03-02T12:00:00.25Z": noon.replace(microsecond=250_000),
        "2025-03-02T12:00:00": None,
        "2025-03-02": None,
        "2025-02-30T12:00:00Z": None,
        "2025-03-02T12:00:00 Europe/Paris": None,
        "n/a": None,
    }
    parsed = evaluate(
        strained_spark, parse_zoned_timestamp(F.col("x")), "x string", list(expected)
    )
    assert dict(zip(expected, parsed)) == expected


def test_address_part_is_trimmed_and_null_when_missing(spark):
    addresses = ["A, B", " A ,, C , note, more", "", None]
    parts = F.array(*(address_part("x", index) for index in range(3)))
    assert evaluate(spark, parts, "x string", addresses) == [
        ["A", "B", None],
        ["A", "", "C"],
        ["", None, None],
        [None, None, None],
    ]


def test_format_one_decimal_uses_fixed_point_notation(spark):
    formatted = evaluate(
        spark, format_one_decimal(F.col("x")), "x double", [3.0, 0.25, -0.04, 1e7, None]
    )
    assert formatted == ["3.0", "0.3", "0.0", "10000000.0", None]


def test_parse_json_object_accepts_exactly_one_complete_object(spark):
    valid = {'{"a": "x"}': "x", ' {"b": [1], "a": "\\u00e9"}\n': "é", "{}": None}
    valid['{"a": null}'] = None
    # These invalid payloads are synthetic.
    invalid = [
        '{"a": "x"',
        '{"a": "x"} tail',
        '{"a": "x"}{}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "null",
        "",
    ]
    invalid += ['{"a": "x"},"b":1', '{"a": "x"},"closed":true} junk']
    invalid += ["{},{}", "{}]", "{},{}] x", '""', "7"]
    parse_expr = parse_json_object("x", StructType().add("a", "string"))
    parsed = evaluate(spark, parse_expr, "x string", [*valid, *invalid, None])
    assert parsed == [{"a": value} for value in valid.values()] + [None] * (
        len(invalid) + 1
    )


def test_rules_return_first_match_and_treat_null_as_false(spark):
    x = F.col("x")
    rules = first_match([(x > 1, "big"), (x > 0, "small")], "other")
    assert evaluate(spark, rules, "x int", [2, 1, 0, None]) == [
        "big",
        "small",
        "other",
        "other",
    ]
    assert evaluate(spark, lookup(x, {}, 7), "x int", [1]) == [7]


def test_assign_tier_uses_exclusive_thresholds_and_preserves_null(spark):
    tier_expr = assign_tier(F.col("x"), {0.4: "Medium", 0.7: "High"}, "Low")
    scores = [0.4, 0.7, 0.71, None]
    assert evaluate(spark, tier_expr, "x double", scores) == [
        "Low",
        "Medium",
        "High",
        None,
    ]


POINT_PAIR_SCHEMA = "a_lat double, a_lon double, b_lat double, b_lon double"


def test_great_circle_miles(spark):
    rows = [(0, 0, 0, 1), (12, 34, 12, 34), (10, 20, -10, -160), (None, 0, 0, 1)]
    distance = great_circle_miles(Point.named("a"), Point.named("b"))
    miles = evaluate(spark, distance, POINT_PAIR_SCHEMA, rows)
    assert miles == pytest.approx([69.0934, 0, math.pi * 3958.7613, None], abs=1e-3)


def test_sweep_angle_is_pi_due_west_and_zero_at_centre(spark):
    rows = [(0, 0, -1, 0), (0, 0, -0.0, -1), (0, 0, -0.0, -0.0)]
    angles = evaluate(
        spark, sweep_angle(Point.named("a"), Point.named("b")), POINT_PAIR_SCHEMA, rows
    )
    assert angles == [-math.pi / 2, math.pi, 0]


def test_mean_coordinate_is_exact_for_identical_values(spark):
    assert evaluate(spark, mean_coordinate(F.col("x")), "x double", [40.1] * 1_000) == [
        40.1
    ]


def test_address_part_matches_python_split_without_split_in_plan(spark):
    addresses = [
        "".join(chars) for length in range(7) for chars in product("é, ", repeat=length)
    ]
    parts = F.array(*(address_part("x", index) for index in range(4))).alias("parts")
    result = (
        create_df(spark, "x string", [(address,) for address in addresses])
        .repartition(2)
        .select("x", parts)
    )
    expected = {
        address: [token.strip(" ") for token in address.split(",")]
        for address in addresses
    }
    assert collect_by_key(result, "x", "parts") == {
        x: (tokens + [None] * 3)[:4] for x, tokens in expected.items()
    }
    assert "split(" not in get_executed_plan(result)
