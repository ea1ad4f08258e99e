"""Test report rankings, totals and simple aggregates against hand-computed values.

Each top-ten case has twelve groups. Group n has weight n, except that G01 ties with G02 for tenth
place (the tie is broken by name) and the group with the highest weight has a null name.
"""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from freightlens.customers import satisfaction, segments
from freightlens.delivery import performance, weather
from freightlens.finance import pricing, revenue
from freightlens.fleet import fuel, maintenance
from freightlens.network import emissions, hubs, routes
from freightlens.planning import inventory, workforce
from freightlens.risk import assessment, incidents, insurance
from freightlens.shipments.quality import count_invalid_dates
from tests.builders import at, collect_by_key, create_df, shipments, table

TODAY = date(2025, 3, 3)
WEIGHTS = {"G00": 1, "G01": 2, **{f"G{n:02}": n for n in range(2, 11)}, None: 11}
TOP_TEN = [(None, 11), *((f"G{n:02}", n) for n in range(10, 2, -1)), ("G01", 2)]
ONE_PER_WEIGHT = [name for name, weight in WEIGHTS.items() for _ in range(weight)]


def listed(df, *columns):
    """Collect rows as tuples, preserving order and rounding floats to six decimal places."""
    rows = df.select(*columns or df.columns).collect()
    return [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    ]


@pytest.fixture
def predicting(monkeypatch):
    """Return a helper that stubs a module's model to predict a SQL expression without training."""

    def patch_model(module, expression):
        class StubModel:
            def score(self, df, output):
                return df.withColumn(output, F.expr(expression).cast("double"))

        monkeypatch.setattr(module, "train", lambda *_: StubModel())

    return patch_model


def test_revenue_report_ranks_high_value_lanes_by_revenue(spark):
    lanes = [
        {"origin_region": g, "revenue": 10.0 * w, "cost": 5.0 * w}
        for g, w in WEIGHTS.items()
    ]
    low_margin = {
        "origin_region": "thin",
        "revenue": 1_000.0,
        "cost": 900.0,
        "service_level": "Express",
    }
    missing_cost = {
        "origin_region": "G00",
        "revenue": 500.0,
        "service_level": "Express",
    }
    shipments_df = shipments(
        spark, *lanes, low_margin | {"shipment_date": at()}, missing_cost
    )
    report = revenue.revenue_report(shipments_df)
    top_lanes_df = report["high_value_lanes"]
    actual = listed(top_lanes_df, "origin_region", "total_revenue", "avg_profit_margin")
    assert actual == [(name, 10 * weight, 0.5) for name, weight in TOP_TEN]

    metric_columns = (
        "shipment_count",
        "total_revenue",
        "avg_revenue",
        "avg_profit_margin",
    )
    summary_df = report["summary"]
    assert listed(summary_df.filter("service_level = 'Express'"), *metric_columns) == [
        (2, 1_500, 750, 0.1)
    ]
    assert listed(summary_df.filter("month = 1"), *metric_columns) == [
        (1, 1_000, 1_000, 0.1)
    ]
    assert listed(summary_df.filter("origin_region = 'G00'"), *metric_columns) == [
        (2, 510, 255, 0.5)
    ]


def test_pricing_report_ranks_elasticities_and_lane_week_utilization(spark, predicting):
    predicting(pricing, "1")
    quote = {"destination_region": "D", "shipment_date": at(), "price": 4.0}
    shipments_df = shipments(
        spark, *({"origin_region": name, **quote} for name in ONE_PER_WEIGHT)
    )
    capacity_plan_df = create_df(
        spark,
        "origin_region string, destination_region string, week_of_year int, capacity double, "
        "forecasted_shipments double",
        [(name, "D", 2, 0.05 if name == "G00" else 2.0) for name in WEIGHTS],
    )
    report = pricing.build_pricing_report(shipments_df, capacity_plan_df)
    actual = listed(
        report["highest_elasticities"], "origin_region", "avg_price", "elasticity"
    )
    assert actual == [(name, 4, weight / 4) for name, weight in TOP_TEN]
    # A null join key matches no capacity plan, and the lowest-volume lane has the least capacity.
    expected_utilization = [
        ("G00", 20),
        *((name, weight / 2) for name, weight in TOP_TEN[1:]),
    ]
    assert (
        listed(report["most_utilized"], "origin_region", "utilization")
        == expected_utilization
    )


def test_customer_metrics_and_segment_profiles(spark):
    on_time = {"delivery_date": at(), "promised_delivery_date": at(1)}
    shipments_df = shipments(
        spark,
        {
            "customer_id": "A",
            "revenue": 10.0,
            "weight": 2.0,
            "service_level": "X",
            **on_time,
        },
        {"customer_id": "A", "revenue": 30.0, "weight": None, "service_level": "Y"},
        {"customer_id": "B", "revenue": 40.0, "weight": 7.0, "service_level": None},
        {"customer_id": "C", "revenue": None, "weight": 9.0, "service_level": "X"},
    )
    metrics_df = segments.compute_customer_metrics(shipments_df)
    assert collect_by_key(metrics_df, "customer_id", *segments.METRIC_COLUMNS) == {
        "A": (2, 40, 20, 1, 2, 0.5),
        "B": (1, 40, 40, 7, 0, 0),
        "C": (1, None, None, 9, 1, 0),
    }
    clustered_df = metrics_df.withColumn(
        "cluster", F.when(F.col("customer_id") != "C", 0)
    )
    assert listed(segments.summarize_segments(clustered_df)) == [
        (0, 2, 1.5, 40, 30, 4, 1, 0.25)
    ]


def test_satisfaction_report_aggregates_feedback(spark):
    responses = [
        ("X", 5.0, True, 2.0),
        ("X", 2.0, None, None),
        (None, None, False, 1.0),
    ]
    columns = ("service_level", "rating", "complaint", "delivery_time_vs_expected")
    feedback_df = table(
        spark,
        "feedback",
        [dict(zip(columns, row)) for row in [*responses, responses[1]]],
    )
    report = satisfaction.build_satisfaction_report(feedback_df, shipments(spark))
    assert listed(report["summary"]) == [(3, 0.25)]
    assert set(listed(report["by_service_level"])) == {
        ("X", 3, 1, 3, 2),
        (None, 1, 0, None, 1),
    }


def test_network_report_ranks_flows_by_shipment_count(spark):
    rows = (
        {"origin_region": name, "distance_miles": 8.0, "weight": 6.0 / WEIGHTS[name]}
        for name in ONE_PER_WEIGHT
    )
    facilities_df = table(spark, "facilities", [("F1", "hub", "City", 0.0, 0.0)])
    flows_df = hubs.build_network_report(facilities_df, shipments(spark, *rows))[
        "busiest_flows"
    ]
    assert listed(flows_df) == [(name, None, weight, 8, 6) for name, weight in TOP_TEN]


def test_sustainability_report_totals_emissions_and_ranks_lanes_and_measures(spark):
    # Emission factors in kg per ton-mile: unknown vehicle 0.2, air freight 0.6, medium truck 0.18.
    one_ton_rows = [
        {"origin_region": name, "weight": 2_000.0, "distance_miles": 5.0 * weight}
        for name, weight in WEIGHTS.items()
    ]
    air_freight = {
        "weight": 2_000.0,
        "distance_miles": 5.0,
        "vehicle_type": "Air Freight",
    }
    shipments_df = shipments(
        spark,
        *one_ton_rows,
        {"origin_region": "G04", **air_freight},
        {"origin_region": "G10"},
    )
    report = emissions.sustainability_report(shipments_df)
    assert listed(report["summary"].drop("section")) == [
        (14, 71, round(71 / 13, 6), 2.1)
    ]
    lanes = listed(report["highest_emission_lanes"], "origin_region", "total_emissions")
    assert lanes == [*TOP_TEN[:4], ("G04", 7)]
    measures_df = report["measures"].filter(
        "type != 'route_optimization' OR origin_region = 'G10'"
    )
    assert set(listed(measures_df, "type", "vehicle_type", "saving_kg")) == {
        ("route_optimization", None, 1.5),
        ("vehicle_upgrade", None, round(68 / 12 * 13 * 0.1, 6)),
        ("vehicle_upgrade", "Air Freight", 0.3),
        ("mode_shift", None, 2.1),
    }


def test_maintenance_report_sorts_urgent_vehicles_by_service_date(spark, predicting):
    predicting(maintenance, "miles_until_next_service")
    miles_until_service = {
        "late": 800.0,
        "b": 300.0,
        "a": 300.0,
        "overdue": -100.0,
        "unknown": None,
    }
    rows = [
        {
            "trip_id": days_ago,
            "vehicle_id": vehicle_id,
            "trip_date": TODAY - timedelta(days_ago),
        }
        | {"odometer": 1_000.0 - 100 * days_ago, "miles_until_next_service": miles}
        for vehicle_id, miles in miles_until_service.items()
        for days_ago in (0, 2)
    ]
    trips_df = table(spark, "trips", rows)
    usage_df = maintenance.daily_usage(trips_df).filter("vehicle_id = 'a'")
    metric_columns = (
        "miles_since_previous",
        "days_since_previous",
        "avg_daily_mileage",
    )
    assert collect_by_key(usage_df, "is_latest", *metric_columns) == {
        False: (None, None, None),
        True: (200, 2, 100),
    }
    urgent_df = maintenance.build_maintenance_report(trips_df, TODAY)["urgent"]
    assert listed(urgent_df, "vehicle_id", "recommended_service_date") == [
        ("overdue", date(2025, 3, 2)),
        ("a", date(2025, 3, 6)),
        ("b", date(2025, 3, 6)),
    ]


def test_workforce_report_ranks_employees_by_workload(spark):
    yesterday = TODAY - timedelta(1)
    employee_hours = [
        *enumerate(map(float, WEIGHTS.values())),
        (0, None),
        (None, 99.0),
        (11, 1.0),
    ]
    shift_rows = [
        {"employee_id": n, "shift_date": yesterday, "estimated_hours": h}
        for n, h in employee_hours
    ]
    shift_rows.append({"employee_id": 0, "shift_date": TODAY, "estimated_hours": 99.0})
    report = workforce.build_workforce_report(
        table(spark, "work_shifts", shift_rows), TODAY
    )
    middle_rows = [(n, 1, n, n) for n in range(10, 2, -1)]
    assert listed(report["heaviest_workloads"]) == [
        (11, 2, 12, 6),
        *middle_rows,
        (1, 1, 2, 2),
    ]


def test_weather_report_aggregates_performance_by_observed_weather(spark, predicting):
    predicting(weather, "1")
    trip = {
        "shipment_date": at(),
        "promised_delivery_date": at(10),
        "origin_address": "Oslo",
    }
    shipments_df = shipments(
        spark,
        trip | {"delivery_date": at(10), "weather_condition": "clear"},
        trip | {"delivery_date": at(14)},
        trip | {"origin_address": "Bergen"},
    )
    city_weather_df = table(spark, "city_weather", [(1, "Oslo", at().date(), "snow")])
    impact_df = weather.build_weather_report(shipments_df, city_weather_df)["impact"]
    assert set(listed(impact_df)) == {("snow", 2, 0.5, 12, 2), (None, 1, 0, None, None)}


def test_risk_report_ranks_lanes_by_risk(spark, predicting):
    predicting(assessment, "distance_miles / 100")
    lanes = [
        {"origin_region": name, "distance_miles": float(w)}
        for name, w in WEIGHTS.items()
    ]
    shipments_df = shipments(
        spark, *lanes, {"origin_region": "G10"}, {"origin_region": "unscored"}
    )
    actual = listed(
        assessment.build_risk_report(shipments_df, table(spark, "incidents", []))[
            "riskiest_lanes"
        ]
    )
    assert actual == [
        (name, None, weight / 100, 1 + (name == "G10")) for name, weight in TOP_TEN
    ]


def test_incident_report_lists_frequent_types_and_totals(spark, predicting):
    predicting(incidents, "0")
    rows = [
        {"incident_type": name, "severity": 2.0, "cost": 3.0} for name in ONE_PER_WEIGHT
    ]
    rows[0] = {"incident_type": "G00", "severity": None, "cost": 799.0}
    report = incidents.build_incident_report(
        shipments(spark), table(spark, "incidents", rows)
    )
    assert listed(report["most_frequent"]) == [
        (name, None, w, 2, 3 * w) for name, w in TOP_TEN
    ]
    assert listed(report["summary"]) == [(68, 2, 1_000)]


def test_insurance_report_lists_costly_patterns_and_totals(spark, predicting):
    predicting(insurance, "distance_miles")
    amounts = [
        (name, amount)
        for name, w in WEIGHTS.items()
        for amount in (w * 3.0, w * 1.0, None)
    ]
    rows = [
        {"claim_type": "loss", "root_cause": name, "claim_amount": a}
        for name, a in amounts
    ]
    shipments_df = shipments(
        spark, *({"distance_miles": miles} for miles in (2e3, 1e3, 500.0, None))
    )
    report = insurance.build_insurance_report(
        shipments_df, table(spark, "incidents", rows)
    )
    expected_patterns = [
        ("loss", name, 3, 2 * weight, 4 * weight) for name, weight in TOP_TEN
    ]
    assert listed(report["costliest_patterns"]) == expected_patterns
    assert listed(report["summary"]) == [(36, 272, 250)]


def test_delivery_trends_vehicle_utilization_and_invalid_dates(spark):
    new_years_eve = datetime(2024, 12, 31, tzinfo=UTC)
    dimensions = {
        "length": 12.0,
        "width": 12.0,
        "height": 12.0,
        "vehicle_max_volume": 4.0,
    }
    shipments_df = shipments(
        spark,
        {
            "shipment_date": new_years_eve,
            "weight": 1.0,
            "vehicle_max_weight": 4.0,
            **dimensions,
        },
        {
            "shipment_date": at(-1),
            "weight": 3.0,
            "vehicle_max_weight": 4.0,
            "delivery_date": at(5),
        },
        {"shipment_date": at(), "vehicle_type": "Van", "vehicle_max_weight": 0.0},
    )
    trends_df = performance.compute_delivery_trends(shipments_df, ["month", "week"])
    assert set(
        listed(trends_df, "grain", "period", "shipment_volume", "avg_transit_time")
    ) == {
        ("month", "2024-12", 1, None),
        ("month", "2025-01", 2, 6),
        ("week", "2025-01", 2, 6),
        ("week", "2025-02", 1, None),
    }
    utilization_df = performance.vehicle_utilization(shipments_df)
    assert set(listed(utilization_df)) == {(None, 2, 0.5, 0.25), ("Van", 1, None, None)}

    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    before_epoch = epoch - timedelta(seconds=1)
    timestamps_df = create_df(
        spark, "t timestamp", [(epoch,), (before_epoch,), (None,), (None,)]
    )
    assert listed(count_invalid_dates(timestamps_df, ["t"])) == [("t", 2, 1, 3)]


def test_fuel_factors_and_usage_statistics(spark):
    fuel_readings = [(10.0, 1.0), (40.0, 2.0), (90.0, 3.0), (5.0, 0.0), (5.0, None)]
    trips = [
        {"miles": miles, "fuel_used": gallons, "fuel_price_per_gallon": 2.0}
        for miles, gallons in fuel_readings
    ]
    factors_df = fuel.efficiency_factors(table(spark, "trips", trips))
    assert listed(factors_df) == [(None, None, None, 5, 20, 10, 12)]
    usage_rows = [
        {"product_id": 1, "daily_usage": usage} for usage in (-1.0, 3.0, 7.0, None)
    ]
    statistics_df = inventory.compute_usage_statistics(
        table(spark, "inventory_usage", usage_rows)
    )
    assert listed(statistics_df) == [(1, None, 4, 3, 4)]


def test_sweep_route_around_square_avoids_both_diagonals(spark):
    corners = [(0.0, 0.0), (0.01, 0.01), (0.0, 0.01), (0.01, 0.0)]
    shipments_df = shipments(
        spark,
        *({"destination_lat": lat, "destination_lon": lon} for lat, lon in corners),
    )
    stops_df = routes.get_delivery_stops(shipments_df, "destination_region")
    actual = routes.route_efficiency(stops_df, "destination_region").first()
    assert (actual.destination_region, actual.stop_count) == (None, 4)
    assert actual.sweep_miles == pytest.approx(3 * 0.691, rel=1e-3)
    assert actual.distance_reduction == pytest.approx(
        1 - 3 / (1 + 2 * 2**0.5), rel=1e-3
    )
