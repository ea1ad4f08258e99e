"""Workforce planning: build next week's schedule from roster history and forecasts.

Roster rows dated before ``today`` are completed shifts. The rest are planned: each records an
employee's availability for a day and a share of the facility's forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.rules import (
    all_not_null,
    first_match,
    lookup,
    round_for_comparison,
)
from freightlens.operators.joins import join_skewed
from freightlens.operators.ordered import with_row_index
from freightlens.operators.ranking import top_n_rows
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

SHIFT_KEYS = ("facility_id", "shift_date")
HOURS_PER_SHIFT = 8

# Shift preference score by the employee's stated availability type.
PREFERENCE_SCORES = {"Preferred": 1.0, "Available": 0.5}
DEFAULT_PREFERENCE_SCORE = 0.1

# Overtime risk is medium above REGULAR_SHIFTS, and high if total preference is also low.
REGULAR_SHIFTS = 5
LOW_TOTAL_PREFERENCE = 3


def compute_employee_workload(roster: DataFrame, today: date) -> DataFrame:
    """Return the past assignment count and estimated hours per employee."""
    return (
        roster.filter(F.col("shift_date") < F.lit(today))
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("assignment_count"),
            F.sum("estimated_hours").alias("total_hours"),
            F.avg("estimated_hours").alias("avg_hours_per_assignment"),
        )
    )


def estimate_labor_requirements(roster: DataFrame, today: date) -> DataFrame:
    """Estimate the required labor hours and headcount per facility and planned day.

    Uses the facility's historical productivity on the same weekday, defaulting to one unit per
    hour. The roster is aggregated to one row per facility and day in a single scan, which keeps
    the window partitions small.
    """
    daily_totals = (
        roster.filter(all_not_null(SHIFT_KEYS))
        .groupBy(*SHIFT_KEYS)
        .agg(
            F.sum("forecasted_units").alias("forecasted_units"),
            F.sum("units_processed").alias("units"),
            F.sum("labor_hours").alias("hours"),
            F.sum("overtime_hours").alias("overtime"),
            F.count("overtime_hours").alias("overtime_lines"),
        )
    )
    is_historical = F.col("shift_date") < F.lit(today)
    weekday_window = Window.partitionBy("facility_id", F.dayofweek("shift_date"))

    def sum_historical(column: str) -> Column:
        return F.sum(F.when(is_historical, F.col(column))).over(weekday_window)

    required_hours = F.try_divide(
        "forecasted_units", F.coalesce("productivity", F.lit(1.0))
    )
    return (
        daily_totals.select(
            *SHIFT_KEYS,
            "forecasted_units",
            F.try_divide(sum_historical("units"), sum_historical("hours")).alias(
                "productivity"
            ),
            F.try_divide(
                sum_historical("overtime"), sum_historical("overtime_lines")
            ).alias("avg_overtime"),
        )
        .filter(~is_historical)
        .withColumn("required_labor_hours", required_hours)
        .withColumn(
            "recommended_staffing",
            F.ceil(round_for_comparison(required_hours / HOURS_PER_SHIFT)),
        )
    )


def build_shift_schedule(
    roster: DataFrame, requirements: DataFrame, today: date
) -> DataFrame:
    """Assign employees to planned shifts by highest preference, breaking ties by lowest ID.

    Facilities are scheduled independently, so an employee may be double-booked on the same day.
    """
    preference = lookup(
        F.col("availability_type"), PREFERENCE_SCORES, DEFAULT_PREFERENCE_SCORE
    )
    candidates = materialize(
        roster.filter(
            all_not_null(["employee_id", *SHIFT_KEYS])
            & (F.col("shift_date") >= F.lit(today))
        )
        .groupBy("employee_id", *SHIFT_KEYS)
        .agg(F.max(preference).alias("preference_score"))
    )
    with_sort_key = candidates.withColumn("reluctance", -F.col("preference_score"))
    ranked = with_row_index(
        with_sort_key, SHIFT_KEYS, ["reluctance", "employee_id"], "place"
    )
    is_assigned = F.col("place") < F.col("recommended_staffing")
    return join_skewed(ranked, requirements, SHIFT_KEYS).select(
        *candidates.columns,
        "recommended_staffing",
        F.when(is_assigned, "Assigned")
        .otherwise("Not assigned")
        .alias("shift_assignment"),
    )


def overtime_risk(schedule: DataFrame) -> DataFrame:
    """Return the assigned shift count, total preference and overtime likelihood per employee."""
    exceeds_regular_shifts = F.col("assigned_shifts") > REGULAR_SHIFTS
    has_low_preference = F.col("total_preference") < LOW_TOTAL_PREFERENCE
    likelihood = first_match(
        [
            (exceeds_regular_shifts & has_low_preference, "High"),
            (exceeds_regular_shifts, "Medium"),
        ],
        "Low",
    )
    return (
        schedule.groupBy("employee_id")
        .agg(
            F.count_if(F.col("shift_assignment") == "Assigned").alias(
                "assigned_shifts"
            ),
            F.round(F.sum("preference_score"), 1).alias("total_preference"),
        )
        .withColumn("overtime_likelihood", likelihood)
    )


def build_workforce_report(roster: DataFrame, today: date) -> Report:
    """Build a report of the schedule, overtime risk, top workloads and daily staffing needs."""
    requirements = materialize(estimate_labor_requirements(roster, today))
    schedule = build_shift_schedule(roster, requirements, today)
    return {
        "schedule": schedule,
        "overtime_risk": overtime_risk(schedule),
        "heaviest_workloads": top_n_rows(
            compute_employee_workload(roster.filter(F.isnotnull("employee_id")), today),
            "total_hours",
            ["employee_id"],
        ),
        "staffing_needs": requirements.select(
            *SHIFT_KEYS,
            F.col("recommended_staffing").alias("staff_needed"),
            F.col("required_labor_hours").alias("total_hours_needed"),
        ),
    }
