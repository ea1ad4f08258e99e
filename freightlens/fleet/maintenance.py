"""Vehicle usage metrics and predictive maintenance scheduling."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.rules import holds
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import random_forest, train
from freightlens.operators.versions import get_latest_records
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

LABEL = "miles_until_next_service"
FEATURES = Features(
    numeric=("odometer", "days_since_last_service", "avg_daily_mileage", "vehicle_age"),
    categorical=("last_service_type",),
)

VEHICLE_DETAILS = ("vehicle_type", "last_service_date")

URGENT_WITHIN_DAYS = 7


def get_latest_vehicle_records(trips: DataFrame) -> DataFrame:
    """Return each vehicle with the vehicle type from its latest trip."""
    return get_latest_records(trips, ["vehicle_id"], ["trip_id"]).select(
        "vehicle_id", "vehicle_type"
    )


def daily_usage(trips: DataFrame) -> DataFrame:
    """Return the latest record per vehicle and day, with signed mileage and day deltas.

    Deduplicating first limits each window partition to one row per day, regardless of trip count.
    """
    valid_trips = trips.filter(F.isnotnull("vehicle_id") & F.isnotnull("trip_date"))
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("trip_date")
    miles = F.col("odometer") - F.lag("odometer").over(vehicle_window)
    days = F.datediff("trip_date", F.lag("trip_date").over(vehicle_window))
    return get_latest_records(
        valid_trips, ["vehicle_id", "trip_date"], ["trip_id"]
    ).withColumns(
        {
            "miles_since_previous": miles,
            "days_since_previous": days,
            "avg_daily_mileage": miles / days,
            "days_since_last_service": F.datediff("trip_date", "last_service_date"),
            "is_latest": F.isnull(F.lead("trip_date").over(vehicle_window)),
        }
    )


def days_until_service(remaining_miles: Column) -> Column:
    """Estimate whole days to drive ``remaining_miles``; null unless daily mileage is positive."""
    daily_mileage = F.col("avg_daily_mileage")
    days = F.when(daily_mileage > 0, F.try_divide(remaining_miles, daily_mileage))
    return days - F.nanvl(days % 1, F.lit(0.0))


def service_date(days: Column) -> Column:
    """Add ``days`` to the trip date; null if very low mileage puts the date out of range."""
    min_days, max_days = (
        F.datediff(F.lit(str(bound)), "trip_date") for bound in (date.min, date.max)
    )
    return F.when(
        days.between(min_days, max_days), F.date_add("trip_date", days.try_cast("int"))
    )


def schedule(
    predictions: DataFrame, today: date, urgent_within_days: int = URGENT_WITHIN_DAYS
) -> DataFrame:
    """Schedule the next service from predicted remaining miles. Overdue services are urgent too."""
    days = days_until_service(F.col("prediction"))
    days_to_deadline = F.datediff(
        F.lit(today + timedelta(days=urgent_within_days)), "trip_date"
    )
    return predictions.select(
        "vehicle_id",
        "trip_date",
        *VEHICLE_DETAILS,
        F.col("odometer").alias("current_mileage"),
        "avg_daily_mileage",
        "is_latest",
        "prediction",
        service_date(days).alias("recommended_service_date"),
        holds(days <= days_to_deadline).alias("is_urgent"),
    )


def build_maintenance_report(trips: DataFrame, today: date) -> Report:
    """Predict miles until service and report the schedule and urgent services (earliest first)."""
    usage_cols = (
        "vehicle_id",
        "trip_date",
        "is_latest",
        *VEHICLE_DETAILS,
        *FEATURES.names,
        LABEL,
    )
    usage = materialize(daily_usage(trips).select(*usage_cols))
    model = train(random_forest(), usage, FEATURES, LABEL)
    schedule_df = materialize(schedule(model.score(usage, "prediction"), today))
    order_cols = ("recommended_service_date", "vehicle_id", "trip_date")
    return {
        "schedule": schedule_df,
        "urgent": schedule_df.filter("is_urgent").orderBy(*order_cols),
    }
