"""Daily demand aggregation and forecasting by origin region.

Shipments are first counted by region and UTC day. All later steps have one row per region and
calendar day, so window partitions stay small regardless of shipment volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.rules import indicator
from freightlens.functions.time import WEEKEND_DAYS, utc_day
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import boosted_trees, train
from freightlens.workspace import materialize

REGION_DAY_KEYS = ("origin_region", "shipment_day")

LAG_DAYS = (1, 7, 30)
FORECAST_DAYS = 30


def compute_daily_demand(
    shipments: DataFrame, lag_days: Sequence[int] = LAG_DAYS
) -> DataFrame:
    """Count daily shipments per region over the full date range across all regions.

    Days without shipments and lags that precede the first day are filled with 0.
    """
    daily_counts = materialize(
        shipments.filter(F.col("is_dated") & F.isnotnull("origin_region"))
        .groupBy("origin_region", utc_day("shipment_date").alias("shipment_day"))
        .agg(F.count("*").alias("daily_shipments"))
    )
    date_range = daily_counts.agg(
        F.sequence(F.min("shipment_day"), F.max("shipment_day"))
    ).scalar()
    date_spine = (
        daily_counts.select("origin_region")
        .distinct()
        .withColumn("days", date_range)
        .select("origin_region", F.explode("days").alias("shipment_day"))
    )
    series = date_spine.join(daily_counts, list(REGION_DAY_KEYS), "left").fillna(
        0, "daily_shipments"
    )
    return _with_features(series, lag_days, unknown=F.lit(0))


def build_forecast_horizon(
    history: DataFrame, days: int = FORECAST_DAYS, lag_days: Sequence[int] = LAG_DAYS
) -> DataFrame:
    """Build feature rows for the forecast dates that follow a daily demand series.

    Lag features use actual demand where available and are imputed with the region's mean otherwise.
    """
    last_day = F.max("shipment_day")
    future_dates = (
        history.groupBy("origin_region")
        .agg(
            F.avg("daily_shipments").alias("mean"),
            F.sequence(F.date_add(last_day, 1), F.date_add(last_day, days)).alias(
                "days"
            ),
        )
        .select("origin_region", F.explode("days").alias("shipment_day"), "mean")
    )
    series = history.select(*REGION_DAY_KEYS, "daily_shipments").unionByName(
        future_dates, allowMissingColumns=True
    )
    return (
        _with_features(series, lag_days, unknown=F.col("mean"))
        .filter(F.isnull("daily_shipments"))
        .drop("daily_shipments", "mean")
    )


def forecast_demand(
    shipments: DataFrame, days: int = FORECAST_DAYS, lag_days: Sequence[int] = LAG_DAYS
) -> DataFrame:
    """Forecast daily shipments per region with boosted trees. Forecasts are not reused as lags."""
    lag_columns = [_lag_column_name(lag) for lag in lag_days]
    features = Features(
        ("day_of_week", "month", "year", "is_weekend", *lag_columns), ("origin_region",)
    )
    history = materialize(compute_daily_demand(shipments, lag_days))
    model = train(boosted_trees(), history, features, "daily_shipments")
    forecast = model.score(
        build_forecast_horizon(history, days, lag_days), "forecasted_shipments"
    )
    return forecast.select(*REGION_DAY_KEYS, *lag_columns, "forecasted_shipments")


def _with_features(
    series: DataFrame, lag_days: Sequence[int], unknown: Column
) -> DataFrame:
    window = Window.partitionBy("origin_region").orderBy("shipment_day")
    day_of_week = F.dayofweek("shipment_day")
    calendar_features = {
        "day_of_week": day_of_week,
        "month": F.month("shipment_day"),
        "year": F.year("shipment_day"),
        "is_weekend": indicator(day_of_week.isin(*WEEKEND_DAYS)),
    }
    lag_features = {
        _lag_column_name(lag): F.coalesce(
            F.lag("daily_shipments", lag).over(window), unknown
        )
        for lag in lag_days
    }
    return series.withColumns(calendar_features | lag_features)


def _lag_column_name(days: int) -> str:
    return f"shipments_lag_{days}"
