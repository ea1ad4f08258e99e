"""Risk, incident and insurance queries over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freightlens.risk import assessment, factors, incidents, insurance
from freightlens.sources.reports import write_report
from freightlens.tables import HISTORY_END, TableCatalog
from freightlens.workspace import new_scratch_path


def shipment_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk factors, incident and claim history, and incident label per shipment."""
    tables = TableCatalog(spark, data_dir)
    incidents_df = tables.raw("incidents")
    return (
        factors.with_risk_factors(tables.shipments())
        .transform(factors.with_incident_label, incidents_df)
        .transform(factors.with_incident_history, incidents_df)
        .transform(factors.with_claim_history, factors.filter_claims(incidents_df))
        .select(
            "shipment_id",
            "value_density",
            "fragility_risk",
            "high_value_risk",
            "weather_risk",
            "had_incident",
            "historical_incidents",
            "historical_claims",
        )
    )


def risk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the risk report and return each shipment's risk and handling recommendation."""
    tables = TableCatalog(spark, data_dir)
    report = assessment.build_risk_report(tables.shipments(), tables.raw("incidents"))
    return write_report(report, output_dir)["shipments"]


def new_shipment_risk_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Train a risk model on historical shipments, save it, and use it to score the rest."""
    tables = TableCatalog(spark, data_dir)
    job_dir = output_dir or new_scratch_path(spark, "new-risk")
    history, new_shipments = tables.history_and_new(history_end)
    assessment.train_risk_model(history, tables.raw("incidents")).save(
        f"{job_dir}/model"
    )
    return write_report(
        assessment.assess_with_saved_model(f"{job_dir}/model", new_shipments), job_dir
    )["shipments"]


def incident_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident count, severity and cost by type and region."""
    return incidents.aggregate_incident_trends(
        TableCatalog(spark, data_dir).raw("incidents")
    )


def incident_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the incident report and return each shipment's incident probability."""
    tables = TableCatalog(spark, data_dir)
    report = incidents.build_incident_report(
        tables.shipments(), tables.raw("incidents")
    )
    return write_report(report, output_dir)["shipments"]


def claim_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insurance claim counts and amounts by type and root cause."""
    return insurance.aggregate_claim_patterns(
        factors.filter_claims(TableCatalog(spark, data_dir).raw("incidents"))
    )


def insurance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the insurance report and return each shipment's coverage recommendation."""
    tables = TableCatalog(spark, data_dir)
    claims = factors.filter_claims(tables.raw("incidents"))
    return write_report(
        insurance.build_insurance_report(tables.shipments(), claims), output_dir
    )["shipments"]
