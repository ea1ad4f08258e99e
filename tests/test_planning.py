from datetime import date, timedelta

import numpy as np
import pytest

from freightlens.planning import demand, inventory, queries, workforce
from freightlens.tables import TableCatalog
from tests.builders import at, collect_by_key, create_df, records, shipments, table

TODAY = date(2025, 3, 3)


def line(facility_id, days_from_today=0, **values):
    return {
        "facility_id": facility_id,
        "shift_date": TODAY + timedelta(days_from_today),
        **values,
    }


def test_labor_requirements_use_same_weekday_productivity(spark):
    shift_rows = [
        line("new", forecasted_units=17),
        line("known", forecasted_units=160, units_processed=999, labor_hours=1),
        line("known", -7, units_processed=30, labor_hours=1),
        line("known", -14, labor_hours=2),
        line("known", -1, units_processed=999, labor_hours=1),
        line("stalled", forecasted_units=5),
        line("stalled", -7, units_processed=0, labor_hours=8),
    ]
    requirements_df = workforce.estimate_labor_requirements(
        table(spark, "work_shifts", shift_rows), TODAY
    )
    assert collect_by_key(
        requirements_df, "facility_id", "required_labor_hours", "recommended_staffing"
    ) == {
        "new": (17, 3),
        "known": (16, 2),
        "stalled": (None, None),
    }


def test_employees_with_highest_preference_score_are_assigned_first(spark):
    availability = [
        (1, None),
        (4, "Available"),
        (3, "Available"),
        (9, "On call"),
        (9, "Preferred"),
    ]
    shift_rows = [
        line("F", employee_id=employee_id, availability_type=status)
        for employee_id, status in availability
    ]
    shift_rows += [line("F", forecasted_units=16), line("unplanned", employee_id=5)]
    report = workforce.build_workforce_report(
        table(spark, "work_shifts", shift_rows), TODAY
    )
    assigned_df = report["schedule"].where("shift_assignment = 'Assigned'")
    assert collect_by_key(assigned_df, "employee_id", "preference_score") == {
        9: 1,
        3: 0.5,
    }
    staffing_needs = collect_by_key(
        report["staffing_needs"], "facility_id", "staff_needed"
    )
    assert staffing_needs == {"F": 2, "unplanned": None}


def test_overtime_likelihood_compares_exact_tenths(spark):
    scores_by_employee = {1: [0.1] * 6, 2: [0.1] * 10 + [0.5] * 4, 3: [0.1] * 5}
    rows = [
        (employee_id, score, "Assigned")
        for employee_id, scores in scores_by_employee.items()
        for score in scores
    ]
    schema = "employee_id long, preference_score double, shift_assignment string"
    schedule_df = create_df(spark, schema, rows)
    risk = collect_by_key(
        workforce.overtime_risk(schedule_df), "employee_id", "overtime_likelihood"
    )
    assert risk == {1: "High", 2: "Medium", 3: "Low"}


def test_replenishment_orders_match_independent_least_squares_fit(
    spark, awkward_tables
):
    stock_keys = list(inventory.STOCK_KEYS)
    raw_usage = TableCatalog(spark, awkward_tables).raw("inventory_usage").toPandas()
    usage = raw_usage.sort_values(["usage_date", "entry_id"]).drop_duplicates(
        [*stock_keys, "usage_date"], keep="last"
    )
    lags = [
        usage.groupby(stock_keys).daily_usage.shift(offset).fillna(0)
        for offset in (1, 2, 3)
    ]
    weekday = [day.isoweekday() % 7 + 1 for day in usage.usage_date]
    design_matrix = np.column_stack([np.ones(len(usage)), *lags, weekday])
    has_label = usage.daily_usage.notna()
    coefficients = np.linalg.lstsq(
        design_matrix[has_label], usage.daily_usage[has_label]
    )[0]
    usage["order"] = design_matrix @ coefficients * 7 * 1.5 - usage.current_quantity
    expected = (
        usage.groupby(stock_keys)
        .tail(1)
        .query("order > 0")
        .set_index(stock_keys)
        .order.to_dict()
    )

    orders = queries.replenishment_orders(spark, awkward_tables).collect()
    assert expected
    assert {row[:2]: row.order_quantity for row in orders} == pytest.approx(expected)


def test_forecast_lags_use_history_or_fall_back_to_region_mean(spark):
    departures = [("A", 0), ("A", 48), ("A", 49), ("B", 24), (None, 999)]
    dated_rows = (
        {"origin_region": region, "shipment_date": at(hours)}
        for region, hours in departures
    )
    history_df = demand.compute_daily_demand(
        shipments(spark, *dated_rows, {"origin_region": "A"}), lag_days=[1]
    )
    horizon_df = demand.build_forecast_horizon(
        history_df, days=2, lag_days=[1, 4]
    ).orderBy(*demand.REGION_DAY_KEYS)
    assert [
        (row["shipments_lag_1"], row["shipments_lag_4"]) for row in records(horizon_df)
    ] == [
        (2, 1),
        (1, 1),
        (0, 1 / 3),
        (1 / 3, 0),
    ]
    assert {row["shipment_day"] for row in records(horizon_df)} == {
        date(2025, 1, 9),
        date(2025, 1, 10),
    }
