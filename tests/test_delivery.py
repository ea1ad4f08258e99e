import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from freightlens.delivery import performance, queries, tracking, weather
from freightlens.ml.supervised import Model
from freightlens.shipments.prepare import CITY_LANE_KEYS
from freightlens.shipments.queries import prepared_shipments_job
from tests.builders import (
    assert_is_quantile,
    at,
    collect_by_key,
    create_df,
    records,
    shipments,
    table,
)


def test_summary_omits_weather_section_when_column_is_missing(spark):
    prepared = shipments(spark, {"service_level": "Express"}).drop("weather_condition")
    summary = performance.summarize_performance(prepared)
    groups = collect_by_key(summary, "section", "group_value")
    assert groups == {"overall": None, "service_level": "Express"}


def test_top_lanes_uses_given_metric_and_limit(spark):
    def make_shipment(origin, hours):
        addresses = {"origin_address": origin, "destination_address": "Z"}
        return {**addresses, "shipment_date": at(), "delivery_date": at(hours)}

    prepared = shipments(
        spark,
        make_shipment("A", 1),
        make_shipment("A", 1),
        make_shipment(None, 9),
        make_shipment("B,x", 9),
    )
    lanes = performance.aggregate_performance(prepared, *CITY_LANE_KEYS)
    slowest = performance.get_top_lanes(lanes, "avg_transit_time", 2)
    assert collect_by_key(slowest, "lane_rank", "route") == {1: "B to Z", 2: None}


def test_worst_lanes_includes_lane_at_minimum_volume_share(spark):
    schema = "origin_city string, destination_city string, shipment_count long, on_time_rate double"
    lanes = create_df(
        spark, schema, [("A", "Z", 1997, 0.9), ("B", "Z", 2, 0.5), ("C", "Z", 1, 0.0)]
    )
    assert collect_by_key(
        performance.worst_lanes(lanes), "origin_city", "lane_rank"
    ) == {"B": 1, "A": 2}


def test_performance_report_exports_every_section_as_json(spark, tiny_tables, tmp_path):
    prepared_shipments_job(spark, tiny_tables, str(tmp_path / "stored"))
    summary = queries.performance_report(
        spark, "unused", str(tmp_path), str(tmp_path / "stored")
    )
    overall = summary.filter("section = 'overall'")

    def read_section(section):
        files = (tmp_path / section).glob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    total = overall.first().shipment_count
    assert (
        sum(month["shipment_volume"] for month in read_section("monthly_trend"))
        == total
    )
    assert (
        sum(vehicle["trips_count"] for vehicle in read_section("vehicle_utilization"))
        == total
    )
    assert sum(lane["shipment_count"] for lane in read_section("worst_lanes")) == total
    assert len(read_section("busiest_lanes")) == 10


def test_null_weather_correction_falls_back_to_pickup_condition(spark):
    day = date(2025, 1, 6)
    reports = [(1, "A", day, "snow"), (2, "A", day, "fog"), (3, "B", day, "snow")]
    reports += [(4, "B", day, None), (5, None, day, "storm")]
    pickup = {"shipment_date": at(23), "weather_condition": "clear"}
    prepared = shipments(
        spark, *({**pickup, "origin_address": c} for c in ("A", "B", "a", None))
    )
    joined = weather.with_observed_weather(
        prepared, table(spark, "city_weather", reports)
    )
    conditions = collect_by_key(joined, "origin_city", "weather_condition")
    assert conditions == {"A": "fog", "B": "clear", "a": "clear", None: "clear"}


@pytest.mark.parametrize(
    ("condition", "prediction", "advice"),
    [
        ("storm", 15.1, "Delay shipment or upgrade service level"),
        ("snow", 15.0, "Proceed as normal"),
        ("rain", 12.1, "Add weather protection to packages"),
        ("Snow", 99.0, "Proceed as normal"),
        (None, 99.0, "Proceed as normal"),
    ],
)
def test_weather_contingencies(spark, condition, prediction, advice):
    df = create_df(
        spark, "weather_condition string, transit_time_hours double", [(condition, 10)]
    )
    assert (
        df.select(weather.recommend_contingency(F.lit(prediction))).first()[0] == advice
    )


def test_tracking_anomalies(spark):
    scans = [
        (1, "P", at(0), "At facility", "nowhere"),
        (2, "P", at(24), "Out for delivery", "F1"),
        (3, "P", at(24), "In transit", "F2"),
        (3, "P", at(24), "In transit", "F2"),
        (4, "P", at(48, seconds=1), "Delivered", "F2"),
        (5, "P", at(49), "Delivered", None),
        (6, "P", None, "In transit", "F9"),
    ]
    valid_transitions = [
        ("nowhere", "F1", "Out for delivery"),
        ("F1", "F2", "In transit"),
        ("F1", "F2", "In transit"),
        ("F2", "F2", "Delivered"),
        ("F2", None, "Delivered"),
    ]
    flagged = tracking.anomalies(
        tracking.build_timeline(table(spark, "tracking_events", scans)),
        create_df(
            spark,
            "from_location string, to_location string, status string",
            valid_transitions,
        ),
    )
    assert collect_by_key(
        flagged, "event_id", "is_delay", "is_location_issue", "is_status_regression"
    ) == {
        3: (False, False, True),
        4: (True, False, False),
        5: (False, True, False),
    }


def test_active_shipments_use_latest_scan(spark):
    scans = [
        (1, "just in time", at(5), "At facility", "F1", 24.0, 6.0, at(5)),
        (2, "late", at(9), "In transit", "F1", 24.0, 6.0, at(8)),
        (3, "unpromised", at(1), "Held", "F1"),
        (5, "done", at(1), "Delivered", "F1"),
        (4, "done", at(1), "In transit", "F1"),
        (6, "unknown", at(1), None, "F1"),
    ]
    active = tracking.active_shipments(table(spark, "tracking_events", scans))
    assert collect_by_key(active, "shipment_id", "on_time", "at_risk", "delayed") == {
        "just in time": (True, False, False),
        "late": (False, True, True),
        "unpromised": (False, False, False),
    }


def test_customer_messages(spark):
    scans = [
        (1, "S0", at(), "Out for delivery", "F7"),
        (2, "S1", at(), None, "F7"),
        (3, "X", at()),
    ]
    updates = tracking.customer_updates(
        table(spark, "tracking_events", scans), shipments(spark, {}, {}, {})
    )
    assert collect_by_key(updates, "shipment_id", "customer_message") == {
        "S0": "Your package is currently out for delivery at F7. Estimated delivery in 3.0 hours.",
        "S1": None,
    }


def test_approximate_scan_gap_quantiles_are_within_one_percent_rank_error(
    spark, small_tables
):
    timeline = queries.tracking_timeline(spark, small_tables).dropna(
        subset="time_since_last_event"
    )
    gaps = timeline.groupBy("location_id").agg(
        F.collect_list("time_since_last_event").alias("gaps")
    )
    gaps_by_location = collect_by_key(gaps, "location_id", "gaps")
    result = records(queries.facility_scan_gaps_approx(spark, small_tables))
    assert len(result) == len(gaps_by_location)
    for row in result:
        values = gaps_by_location[row["location_id"]]
        assert (row["gap_count"], row["max_gap_hours"]) == (len(values), max(values))
        assert row["delay_count"] == sum(value > 24 for value in values)
        assert_is_quantile(row["median_gap_hours"], 0.5, values)
        assert_is_quantile(row["p95_gap_hours"], 0.95, values)
