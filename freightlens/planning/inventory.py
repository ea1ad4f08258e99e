"""Inventory usage analysis and replenishment planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.ml.encoding import Features
from freightlens.ml.supervised import linear_regression, train
from freightlens.operators.versions import get_latest_records
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

STOCK_KEYS = ("product_id", "warehouse_id")

USAGE_LAGS = {"prev_usage": 1, "prev_usage_2": 2, "prev_usage_3": 3}
FEATURES = Features((*USAGE_LAGS, "day_of_week"))

LEAD_TIME_DAYS = 7
SAFETY_FACTOR = 1.5


def get_latest_daily_counts(entries: DataFrame) -> DataFrame:
    """Deduplicate inventory entries, keeping the latest per product, warehouse and day."""
    return get_latest_records(entries, [*STOCK_KEYS, "usage_date"], ["entry_id"])


def compute_usage_statistics(daily_counts: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of daily usage over the recorded days."""
    return daily_counts.groupBy(*STOCK_KEYS).agg(
        F.count("*").alias("days_recorded"),
        F.avg("daily_usage").alias("avg_daily_usage"),
        F.stddev_samp("daily_usage").alias("usage_stddev"),
    )


def with_usage_features(daily_counts: DataFrame) -> DataFrame:
    """Add three usage lags (0 if missing), the day of week and a flag for the latest record.

    Each window partition has at most one row per day, so its size is bounded by the date range.
    """
    window = Window.partitionBy(*STOCK_KEYS).orderBy("usage_date")
    lag_features = {
        name: F.zeroifnull(F.lag("daily_usage", lag).over(window))
        for name, lag in USAGE_LAGS.items()
    }
    is_latest = F.isnull(F.lead("usage_date").over(window))
    return daily_counts.withColumns(
        {
            **lag_features,
            "day_of_week": F.dayofweek("usage_date"),
            "is_latest": is_latest,
        }
    )


def predicted_usage(daily_counts: DataFrame) -> DataFrame:
    """Fit one linear model on all records and score the latest per product and warehouse."""
    history = materialize(with_usage_features(daily_counts))
    model = train(linear_regression(), history, FEATURES, "daily_usage")
    return model.score(history.filter("is_latest"), "predicted_usage")


def compute_replenishment_orders(
    predictions: DataFrame, lead_time_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Compute the order quantities needed to reach safety stock for predicted lead-time usage."""
    safety_stock = F.col("predicted_usage") * lead_time_days * SAFETY_FACTOR
    return predictions.select(
        *STOCK_KEYS,
        "predicted_usage",
        "current_quantity",
        safety_stock.alias("safety_stock"),
        (safety_stock - F.col("current_quantity")).alias("order_quantity"),
    ).filter("order_quantity > 0")


def build_inventory_report(entries: DataFrame) -> Report:
    """Build a report of usage statistics and replenishment orders."""
    daily_counts = get_latest_daily_counts(entries)
    return {
        "usage": compute_usage_statistics(daily_counts),
        "orders": compute_replenishment_orders(predicted_usage(daily_counts)),
    }
