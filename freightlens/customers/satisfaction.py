"""Customer satisfaction: feedback summaries, low-rating analysis and rating prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import first_match, indicator, round_for_comparison
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import boosted_trees, train
from freightlens.operators.joins import join_skewed
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

FEATURES = Features(
    numeric=("distance_miles", "delivery_delay_hours", "is_damaged", "contact_count"),
    categorical=("service_level", "origin_region"),
)

LOW_RATING_THRESHOLD = 3

# Each rule is (metric, threshold to exceed, recommendation). The first matching rule applies.
RECOMMENDATION_RULES = (
    ("avg_delay", 24, "Improve on-time delivery for this route"),
    ("damage_rate", 0.1, "Enhance package handling procedures"),
    ("avg_contacts", 2, "Improve communication and tracking updates"),
)
DEFAULT_RECOMMENDATION = "General service improvement needed"


def summarize_feedback_by_service(feedback: DataFrame) -> DataFrame:
    """Aggregate ratings, perceived delay and complaints by customer-reported service level."""
    return feedback.groupBy("service_level").agg(
        F.count("*").alias("feedback_count"),
        F.count_if("complaint").alias("complaint_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("delivery_time_vs_expected").alias("avg_time_vs_expected"),
    )


def join_shipment_details(feedback: DataFrame, shipments: DataFrame) -> DataFrame:
    """Inner join feedback with each shipment's service level, origin, distance and delay."""
    shipment_details = shipments.select(
        "shipment_id",
        "service_level",
        "origin_region",
        "distance_miles",
        "delivery_delay_hours",
    )
    return join_skewed(
        feedback.drop("service_level"), shipment_details, ["shipment_id"], how="inner"
    )


def recommend_action() -> Column:
    """Return the recommended action for a group of low ratings, based on its metrics."""
    rules = (
        (round_for_comparison(metric) > threshold, action)
        for metric, threshold, action in RECOMMENDATION_RULES
    )
    return first_match(rules, DEFAULT_RECOMMENDATION)


def dissatisfaction(feedback: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate low-rated feedback by service level and origin region, and recommend an action."""
    low_ratings = feedback.filter(F.col("rating") < LOW_RATING_THRESHOLD)
    return (
        join_shipment_details(low_ratings, shipments)
        .groupBy("service_level", "origin_region")
        .agg(
            F.count("*").alias("feedback_count"),
            F.avg("delivery_delay_hours").alias("avg_delay"),
            F.avg("is_damaged").alias("damage_rate"),
            F.avg("contact_count").alias("avg_contacts"),
        )
        .withColumn("recommendation", recommend_action())
    )


def predict_ratings(feedback: DataFrame, shipments: DataFrame) -> DataFrame:
    """Fit boosted trees on complete feedback rows and return their actual and predicted ratings."""
    training_data = materialize(
        join_shipment_details(feedback, shipments)
        .filter(F.isnotnull("rating") & FEATURES.are_complete())
        .select("feedback_id", "shipment_id", "rating", *FEATURES.names)
    )
    model = train(boosted_trees(), training_data, FEATURES, "rating")
    return model.score(training_data, "predicted_rating").select(
        "feedback_id",
        "shipment_id",
        "rating",
        "delivery_delay_hours",
        "predicted_rating",
    )


def build_satisfaction_report(feedback: DataFrame, shipments: DataFrame) -> Report:
    """Build a report of low ratings, feedback by service, and overall rating and complaint rate."""
    return {
        "dissatisfaction": dissatisfaction(feedback, shipments),
        "by_service_level": summarize_feedback_by_service(feedback),
        "summary": feedback.agg(
            F.avg("rating").alias("avg_rating"),
            F.avg(indicator(F.col("complaint"))).alias("complaint_rate"),
        ),
    }
