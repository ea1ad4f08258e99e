"""Dynamic pricing based on lane capacity utilization.

A lane plan has one row per region lane and ISO ``week_of_year``, with its ``capacity`` and
``forecasted_shipments``. The plan repeats annually, so each week number is aggregated across years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import first_match
from freightlens.functions.time import iso_week, utc_day
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import Model, boosted_trees, train
from freightlens.operators.joins import join_skewed
from freightlens.operators.ranking import top_n_rows
from freightlens.shipments.prepare import REGION_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

LANE_WEEK_KEYS = (*REGION_LANE_KEYS, "week_of_year")

FEATURES = Features(
    numeric=("distance_miles", "weight", "week_of_year", "utilization"),
    categorical=(*REGION_LANE_KEYS, "service_level"),
)

# Utilization thresholds and price multipliers for busy and idle lanes.
BUSY_ABOVE, BUSY_FACTOR = 0.9, 1.2
IDLE_BELOW, IDLE_FACTOR = 0.5, 0.9


def compute_price_elasticity(shipments: DataFrame) -> DataFrame:
    """Compute shipment count / average price by lane and service level (a ratio, not a slope)."""
    shipment_count = F.count("*")
    avg_price = F.avg("price")
    return shipments.groupBy(*REGION_LANE_KEYS, "service_level").agg(
        shipment_count.alias("shipment_count"),
        avg_price.alias("avg_price"),
        F.try_divide(shipment_count, avg_price).alias("elasticity"),
    )


def compute_capacity_utilization(
    shipments: DataFrame, lane_plan: DataFrame
) -> DataFrame:
    """Compute the ratio of shipment count to planned capacity for each lane and ``week``."""
    weekly_counts = (
        _filter_dated_shipments(shipments)
        .groupBy(*LANE_WEEK_KEYS)
        .agg(F.count("*").alias("shipment_count"))
    )
    return join_skewed(weekly_counts, lane_plan, LANE_WEEK_KEYS).select(
        *REGION_LANE_KEYS,
        F.col("week_of_year").alias("week"),
        "shipment_count",
        "capacity",
        F.try_divide("shipment_count", "capacity").alias("utilization"),
    )


def train_price_model(shipments: DataFrame, utilization: DataFrame) -> Model:
    """Train a model to predict quoted prices, with weekly lane utilization as a feature."""
    lane_utilization = utilization.select(
        *REGION_LANE_KEYS, F.col("week").alias("week_of_year"), "utilization"
    )
    return train(
        boosted_trees(),
        join_skewed(
            _filter_dated_shipments(shipments), lane_utilization, LANE_WEEK_KEYS
        ),
        FEATURES,
        "price",
    )


def filter_latest_week(shipments: DataFrame) -> DataFrame:
    """Filter shipments to the ISO week of the latest shipment date."""
    dated_shipments = shipments.filter("is_dated")
    shipment_day = utc_day("shipment_date")
    return dated_shipments.filter(
        iso_week(shipment_day)
        == dated_shipments.agg(iso_week(F.max(shipment_day))).scalar()
    )


def price_multiplier(utilization: Column) -> Column:
    """Return the price multiplier for ``utilization``, or 1 if utilization is null."""
    rules = [
        (utilization > BUSY_ABOVE, BUSY_FACTOR),
        (utilization < IDLE_BELOW, IDLE_FACTOR),
    ]
    return first_match(rules, 1.0)


def recommend_prices(
    model: Model, shipments: DataFrame, lane_plan: DataFrame
) -> DataFrame:
    """Predict each shipment's price and adjust it for the lane's forecast utilization."""
    features_df = join_skewed(
        _filter_dated_shipments(shipments), lane_plan, LANE_WEEK_KEYS
    ).withColumn("utilization", F.try_divide("forecasted_shipments", "capacity"))
    return model.score(features_df, "predicted_price").select(
        "shipment_id",
        *REGION_LANE_KEYS,
        "service_level",
        "week_of_year",
        "forecasted_shipments",
        "capacity",
        "utilization",
        F.col("price").alias("current_price"),
        "predicted_price",
        (F.col("predicted_price") * price_multiplier(F.col("utilization"))).alias(
            "recommended_price"
        ),
    )


def build_pricing_report(shipments: DataFrame, lane_plan: DataFrame) -> Report:
    """Report the latest week's recommended prices, top elasticities and busiest lane weeks."""
    quotes = materialize(
        shipments.select(
            "shipment_id",
            "shipment_date",
            "is_dated",
            "distance_miles",
            "weight",
            "price",
            *FEATURES.categorical,
        )
    )
    utilization = materialize(compute_capacity_utilization(quotes, lane_plan))
    model = train_price_model(quotes, utilization)
    return {
        "recommendations": recommend_prices(
            model, filter_latest_week(quotes), lane_plan
        ),
        "highest_elasticities": top_n_rows(
            compute_price_elasticity(quotes), "elasticity", FEATURES.categorical
        ),
        "most_utilized": top_n_rows(
            utilization, "utilization", [*REGION_LANE_KEYS, "week"]
        ),
    }


def _filter_dated_shipments(shipments: DataFrame) -> DataFrame:
    week = F.weekofyear(utc_day("shipment_date"))
    return shipments.filter("is_dated").withColumn("week_of_year", week)
