"""Impact of observed weather on deliveries, with contingency recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.delivery.performance import aggregate_performance
from freightlens.delivery.transit import has_transit_time
from freightlens.functions.rules import first_match
from freightlens.functions.time import utc_day
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import random_forest, train
from freightlens.operators.joins import join_skewed
from freightlens.operators.versions import get_latest_records
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

FEATURES = Features(
    ("distance_miles",), ("weather_condition", "service_level", "vehicle_type")
)

# Each rule is (weather conditions, multiplier, recommendation). It applies when the weather matches
# and the predicted transit time exceeds the actual transit time scaled by the multiplier.
CONTINGENCY_RULES = (
    (("snow", "storm"), 1.5, "Delay shipment or upgrade service level"),
    (("rain",), 1.2, "Add weather protection to packages"),
)
DEFAULT_CONTINGENCY = "Proceed as normal"


def with_observed_weather(
    shipments: DataFrame, station_reports: DataFrame
) -> DataFrame:
    """Add the weather reported for the origin city on the UTC ship date.

    The latest report per city and date overrides the ``weather_condition`` recorded at pickup.
    Shipments without an observation keep their original value.
    """
    latest_observations = get_latest_records(
        station_reports, ["city", "weather_date"], ["report_id"]
    ).select(
        F.col("city").alias("origin_city"),
        "weather_date",
        F.col("weather_condition").alias("observed_weather"),
    )
    shipments_with_date = shipments.withColumn("weather_date", utc_day("shipment_date"))
    return join_skewed(
        shipments_with_date, latest_observations, ["origin_city", "weather_date"]
    ).withColumn(
        "weather_condition", F.coalesce("observed_weather", "weather_condition")
    )


def recommend_contingency(prediction: Column) -> Column:
    """Return the recommended action for a shipment given its weather and predicted transit time."""
    weather = F.col("weather_condition")
    transit_hours = F.col("transit_time_hours")
    rules = (
        (weather.isin(*conditions) & (prediction > multiplier * transit_hours), action)
        for conditions, multiplier, action in CONTINGENCY_RULES
    )
    return first_match(rules, DEFAULT_CONTINGENCY)


def build_weather_report(shipments: DataFrame, station_reports: DataFrame) -> Report:
    """Build a report of weather impact and per-delivery transit predictions and contingencies."""
    shipments_with_weather = materialize(
        with_observed_weather(shipments, station_reports).select(
            "shipment_id",
            *FEATURES.names,
            "is_dated",
            "is_on_time",
            "transit_time_hours",
            "delivery_delay_hours",
        )
    )
    delivered = shipments_with_weather.filter(has_transit_time())
    model = train(random_forest(), delivered, FEATURES, "transit_time_hours")
    return {
        "contingencies": model.score(delivered, "prediction").select(
            "shipment_id",
            "weather_condition",
            "transit_time_hours",
            "prediction",
            recommend_contingency(F.col("prediction")).alias("recommendation"),
        ),
        "impact": aggregate_performance(shipments_with_weather, "weather_condition"),
    }
