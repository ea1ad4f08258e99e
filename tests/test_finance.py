from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from freightlens.finance import contracts, cost, pricing, queries, revenue
from freightlens.tables import TableCatalog
from tests.builders import (
    assert_is_quantile,
    at,
    collect_by_key,
    create_df,
    records,
    shipments,
    table,
)


def test_costs_use_default_rate_card(spark):
    snowy_express = {"service_level": "Express", "weather_condition": "Snow"}
    prepared = shipments(
        spark,
        {"distance_miles": 100, "weight": 20, **snowy_express},
        {"distance_miles": 100, "weight": 10, "service_level": "Standard"},
        {
            "distance_miles": -10,
            "service_level": "Priority Express",
            "weather_condition": " fog",
        },
        snowy_express,
    )
    totals = collect_by_key(cost.with_costs(prepared), "shipment_id", "total_cost")
    assert totals == pytest.approx({"S0": 37.2, "S1": 20, "S2": 3.5, "S3": None})


def test_costs_use_custom_rate_card(spark):
    rates = cost.RateCard(base=1.0, per_mile=1.0, service={}, weather={"hail": 4.0})
    prepared = shipments(spark, {"distance_miles": 2, "weather_condition": "HAIL"})
    assert cost.with_costs(prepared, rates).first().total_cost == 7


def test_shipment_can_count_toward_both_service_and_vehicle_savings(spark):
    express = {
        "service_level": "Express",
        "distance_miles": 100,
        "promised_delivery_date": at(),
    }
    prepared = shipments(
        spark,
        {**express, "delivery_date": at(1), "weight": 4, "vehicle_max_weight": 10},
        {**express, "delivery_date": at(2), "weight": 5, "vehicle_max_weight": 10},
    )
    report = cost.build_cost_report(prepared)
    summary = report["summary"].first()
    assert summary.service_downgrade_opportunities == 1
    assert summary.vehicle_optimization_opportunities == 1
    assert summary.potential_savings == pytest.approx(10 + 0.15 * 30)
    assert summary.savings_percentage == pytest.approx(100 * 14.5 / 60)
    for section in ("by_service_level", "by_vehicle_type", "costliest_lanes"):
        assert [row["total_cost"] for row in records(report[section])] == [60]
    assert collect_by_key(report["actions"], "type", "impact") == pytest.approx(
        {"service_level": 0, "vehicle_utilization": 0.45, "route_optimization": 60}
    )


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, small_tables):
    costs = queries.shipment_costs(spark, small_tables).join(
        TableCatalog(spark, small_tables).shipments(), "shipment_id"
    )
    grouped_costs = costs.groupBy("service_level").agg(
        F.collect_list("total_cost").alias("costs")
    )
    costs_by_service = collect_by_key(grouped_costs, "service_level", "costs")
    result = records(queries.cost_quartiles_approx(spark, small_tables))
    assert len(result) == len(costs_by_service)
    for row in result:
        values = costs_by_service[row["service_level"]]
        assert row["shipment_count"] == len(values)
        assert (row["min_cost"], row["max_cost"]) == (min(values), max(values))
        for column, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_is_quantile(row[column], probability, values)


def test_lane_margin_is_mean_of_shipment_margins(spark):
    prepared = shipments(
        spark,
        {"revenue": 10, "cost": 1},
        {"revenue": 1000, "cost": 1000},
        {"revenue": 0, "cost": 5},
        {"revenue": 77},
    )
    lane = revenue.high_value_lanes(revenue.with_profit(prepared)).first()
    assert lane[2:] == (3, 1010, 4, 0.45)


def test_cost_table_overrides_booked_cost(spark):
    prepared = shipments(spark, {"revenue": 10, "cost": 1}, {"revenue": 10, "cost": 1})
    costs = create_df(spark, "shipment_id string, total_cost double", [("S0", 8)])
    profits = revenue.with_profit(prepared, costs)
    assert collect_by_key(profits, "shipment_id", "profit", "profit_margin") == {
        "S0": (2, 0.2)
    }


def test_latest_week_filter_uses_iso_week_year(spark):
    days = [(2025, 1, 2), (2024, 12, 30), (2024, 12, 29), (2024, 1, 2)]
    dated_rows = ({"shipment_date": datetime(*day, tzinfo=UTC)} for day in days)
    latest_week = pricing.filter_latest_week(shipments(spark, *dated_rows, {}))
    assert {row.shipment_id for row in latest_week.collect()} == {"S0", "S1"}


def test_price_multiplier_load_thresholds_are_exclusive(spark):
    factors = {0.91: 1.2, 0.9: 1.0, 0.5: 1.0, 0.49: 0.9, None: 1.0}
    loads = create_df(spark, "load double", [(load,) for load in factors])
    result = loads.withColumn("factor", pricing.price_multiplier(F.col("load")))
    assert collect_by_key(result, "load", "factor") == factors


def test_contract_discounts_and_recommendations(spark):
    def make_shipment_history(customer_id, on_time_count, express_count):
        return [
            {
                "customer_id": customer_id,
                "service_level": "Express" if n < express_count else None,
                "promised_delivery_date": at(),
                "delivery_date": at() if n < on_time_count else None,
                "revenue": 1.0,
            }
            for n in range(10)
        ]

    terms = [
        (1, "good", 10, 0.1, "Express"),
        (2, "good", 11, 0.1, "Express"),
        (3, "good", None, 0.1, "Express"),
        (4, "good", 1, 0.1, None),
        (5, "late", 1, 0.1, "Express"),
        (6, "idle", 0, 0.1, "Express"),
    ]
    report = contracts.build_contract_report(
        shipments(
            spark,
            *make_shipment_history("good", 9, 7),
            *make_shipment_history("late", 7, 10)
        ),
        table(spark, "customer_contracts", terms),
    )
    assert collect_by_key(
        report["contracts"], "contract_id", "earned_discount", "recommendation"
    ) == {
        1: (0.1, None),
        2: (0, "Renegotiate minimum shipment requirement"),
        3: (0, "Renegotiate minimum shipment requirement"),
        4: (0, "Revise pricing for preferred service"),
        5: (0, "Adjust service level expectations"),
    }
    assert tuple(report["summary"].first()) == (5, 1, 0.1)
    assert [row["contract_id"] for row in records(report["top_underperformers"])] == [
        2,
        3,
        4,
        5,
    ]
