"""Customer analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.customers import satisfaction, segments
from freightlens.sources.reports import write_report
from freightlens.tables import TableCatalog


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six shipping metrics per customer, both raw and standardized."""
    return segments.compute_customer_metrics(TableCatalog(spark, data_dir).shipments())


def customer_segmentation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the segmentation report and return each customer's segment."""
    report = segments.build_segmentation_report(
        TableCatalog(spark, data_dir).shipments()
    )
    return write_report(report, output_dir)["customers"]


def customer_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and average metrics for each segment."""
    customers = segments.segment_customers(TableCatalog(spark, data_dir).shipments())
    return segments.summarize_segments(customers)


def feedback_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings, perceived delay and complaints by service level."""
    return satisfaction.summarize_feedback_by_service(
        TableCatalog(spark, data_dir).feedback()
    )


def satisfaction_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the satisfaction report and return low-rating metrics by service level and origin."""
    tables = TableCatalog(spark, data_dir)
    report = satisfaction.build_satisfaction_report(
        tables.feedback(), tables.shipments()
    )
    return write_report(report, output_dir)["dissatisfaction"]


def satisfaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from service level, origin, distance, delay, damage and contact count."""
    tables = TableCatalog(spark, data_dir)
    return satisfaction.predict_ratings(tables.feedback(), tables.shipments())
