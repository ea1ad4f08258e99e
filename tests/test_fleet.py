from datetime import date

import pytest

from freightlens.fleet import compliance, drivers, maintenance
from freightlens.tables import RULE_KINDS
from tests.builders import at, collect_by_key, create_df, records, shipments, table


def create_trips_df(spark, *intervals):
    trips = [
        {
            "trip_id": trip_id,
            "driver_id": 1,
            "trip_date": at(start).date(),
            "drive_start_time": at(start),
            "drive_end_time": at(end),
        }
        for trip_id, (start, end) in enumerate(intervals)
    ]
    return table(spark, "trips", trips)


def rules(spark, kind, *rows):
    columns = (*RULE_KINDS[kind].keys, *RULE_KINDS[kind].terms)
    return table(
        spark, "operating_rules", [dict(zip(columns, row)) for row in rows]
    ).select(*columns)


def test_driver_report_scores_ranks_and_training_needs(spark):
    unsafe = {
        "hard_brakes": 5,
        "hard_accels": 5,
        "speeding_events": 0,
        "route_efficiency": 0.8,
        "idle_time": 30,
        "delivery_time_vs_estimate": 0,
    }
    borderline = {**unsafe, "hard_brakes": 0, "hard_accels": 10}
    trips = [
        {**trip, "driver_id": n}
        for n, trip in enumerate([unsafe, unsafe, borderline, {}, {}])
    ]
    report = drivers.build_driver_report(table(spark, "trips", [*trips, unsafe]))
    ranking = report["ranking"]
    scores = collect_by_key(
        ranking, "driver_id", "safety_score", "efficiency_score", "composite_score"
    )
    assert scores[0] == pytest.approx((0.65, 0.75, 0.69))
    assert collect_by_key(ranking, "driver_id", "driver_rank") == {
        2: 1,
        0: 2,
        1: 2,
        3: 4,
        4: 4,
    }
    assert [row["driver_id"] for row in records(report["training_needs"])] == [0, 1]


def test_six_days_at_daily_limit_violate_only_weekly_limit(spark):
    days = [0, 1, 2, 3, 4, 5, 8]
    checked = compliance.hours_of_service(
        create_trips_df(spark, *((24 * d, 24 * d + 11) for d in days))
    )
    actual = collect_by_key(checked, "trip_id", "weekly_drive_hours", "violation")
    assert [actual[n] for n in (4, 5, 6)] == [
        (55, None),
        (66, "Weekly limit exceeded"),
        (55, None),
    ]


def test_daily_and_rest_limits(spark):
    checked = compliance.hours_of_service(
        create_trips_df(spark, (0, 1), (11, 12), (21.5, 22), (23, 34.5))
    )
    assert collect_by_key(checked, "trip_id", "violation") == {
        0: None,
        1: None,
        2: "Rest period violation",
        3: "Daily limit exceeded",
    }


def test_excess_weight_is_truncated(spark):
    loads = [(2010.9, 2000), (2000.5, 2000), (2000, 2000), (5, None), (12_345_678, 0)]
    prepared = shipments(
        spark, *({"weight": w, "vehicle_max_weight": limit} for w, limit in loads)
    )
    assert collect_by_key(
        compliance.with_weight_check(prepared), "shipment_id", "weight_violation"
    ) == {
        "S0": "Over weight limit by 10 lbs",
        "S1": "Over weight limit by 0 lbs",
        "S2": None,
        "S3": None,
        "S4": "Over weight limit by 12345678 lbs",
    }


def test_hazmat_check_handles_null_and_empty_arrays_and_null_elements(spark):
    hazmat_rules = rules(
        spark,
        "hazmat",
        ("listed", ["Van", None], ["R1"]),
        ("unlisted", ["Truck", None], []),
        ("no routes", None, []),
    )
    classes = ["listed", "unlisted", "no routes", "no rule", None]
    loads = (
        {"hazmat_class": name, "vehicle_type": "Van", "route_id": "R1"}
        for name in classes
    )
    prepared = shipments(spark, *loads, {"hazmat_class": "unlisted"})
    checked = compliance.with_hazmat_check(prepared, hazmat_rules)
    assert collect_by_key(checked, "shipment_id", "has_rule", "hazmat_violation") == {
        "S0": (True, None),
        "S1": (True, "Vehicle not approved for hazmat"),
        "S2": (True, "Route not approved for hazmat"),
        "S3": (False, None),
        "S4": (False, None),
        "S5": (True, None),
    }


def test_trade_rules_apply_in_one_direction(spark):
    outbound = {
        "origin_address": "x,y, A",
        "destination_address": "x,y,B",
        "commodity_code": "07",
    }
    prepared = shipments(
        spark,
        {**outbound, "has_export_license": False},
        {**outbound, "commodity_code": "7"},
        {**outbound, "origin_address": "x,y,B", "destination_address": "x,y,A"},
        {**outbound, "destination_address": "x,y,A"},
        {**outbound, "destination_address": "x,y,"},
    )
    trade_rules = rules(
        spark, "trade", *(("A", dest, True, "some", ["07"]) for dest in ("B", "A", ""))
    )
    checked = compliance.with_trade_check(prepared, trade_rules)
    assert collect_by_key(
        checked, "shipment_id", "export_violation", "import_violation"
    ) == {
        "S0": ("Missing export license", "Import restriction violation"),
        **dict.fromkeys(["S1", "S2", "S3", "S4"], (None, None)),
    }


def test_count_violations_skips_checks_with_missing_inputs(spark):
    trips = create_trips_df(spark, (0, 12))
    trade_rules = rules(spark, "trade")
    counts = compliance.count_violations(trips=trips, trade_rules=trade_rules)
    assert list(map(tuple, counts.collect())) == [
        ("hours_of_service", "Daily limit exceeded", 1)
    ]
    with pytest.raises(ValueError, match="trips or shipments"):
        compliance.count_violations()


def test_maintenance_schedule_dates_and_urgency(spark):
    today = date(2025, 3, 3)
    cases = {
        "due in a week": (799, 100, date(2025, 3, 10), True),
        "due later": (800, 100, date(2025, 3, 11), False),
        "overdue": (-150, 100, date(2025, 3, 2), True),
        "crawling": (800, 1e-12, None, False),
        "crawling and overdue": (-800, 1e-12, None, True),
        "parked": (800, 0, None, False),
        "odometer typo": (800, -5, None, False),
        "unscored": (None, 100, None, False),
    }
    schema = (
        "vehicle_id string, trip_date date, prediction double, avg_daily_mileage double, "
        "odometer double, is_latest boolean, vehicle_type string, last_service_date date"
    )
    predictions = create_df(
        spark, schema, [(name, today, *case[:2]) for name, case in cases.items()]
    )
    schedule = maintenance.schedule(predictions, today)
    actual = collect_by_key(
        schedule, "vehicle_id", "recommended_service_date", "is_urgent"
    )
    assert actual == {name: case[2:] for name, case in cases.items()}
