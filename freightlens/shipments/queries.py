"""Data quality and preparation queries that run on a directory of tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.shipments import prepare, quality
from freightlens.sources.json_files import read_json_records, write_json
from freightlens.sources.reports import write_report
from freightlens.sources.schema_checks import SchemaDrift
from freightlens.sources.schemas import SHIPMENT_RECORD
from freightlens.tables import TableCatalog
from freightlens.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Each entry is (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    ("tracking_events", "shipment_id", "shipments", "shipment_id"),
    ("feedback", "shipment_id", "shipments", "shipment_id"),
    ("incidents", "shipment_id", "shipments", "shipment_id"),
    ("tracking_events", "location_id", "facilities", "facility_id"),
    ("customer_contracts", "customer_id", "shipments", "customer_id"),
)

TIMESTAMP_COLUMNS = {
    "shipments": ("shipment_date", "delivery_date", "promised_delivery_date"),
    "tracking_events": ("event_timestamp",),
    "incidents": ("reported_at",),
}

EXPORTED_FIELDS = (
    "shipment_id",
    "customer_id",
    "service_level",
    "destination_address",
    "shipment_date",
    "weight",
    "fragile",
)


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checks: quality.QualityChecks = quality.SHIPMENT_CHECKS,
) -> DataFrame:
    """Write the data quality report for the raw shipments and return its issue counts."""
    report = quality.build_quality_report(
        TableCatalog(spark, data_dir).as_stored("shipments"), checks
    )
    return write_report(report, output_dir)["metrics"]


def schema_drift_check(
    spark: SparkSession, data_dir: str, guard: bool = False
) -> DataFrame:
    """Report missing, extra, type-mismatched and reordered columns in the stored shipments.

    Logs the strict validation result. With ``guard``, name or type mismatches raise an error instead.
    """
    stored_df = TableCatalog(spark, data_dir).as_stored("shipments")
    drift = SchemaDrift(SHIPMENT_RECORD, stored_df.schema)
    if guard:
        drift.require_compatible()
    log.info("Shipments match their declared schema exactly: %s", drift.is_valid())
    return drift.findings(spark)


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with an unknown shipment, customer or facility for each foreign key."""
    tables = TableCatalog(spark, data_dir)
    counts = [
        quality.count_orphan_rows(
            tables.raw(table),
            tables.raw(ref_table).select(F.col(ref_column).alias(column)),
            [column],
        ).select(
            F.lit(table).alias("fact_table"), F.lit(column).alias("fact_column"), "*"
        )
        for table, column, ref_table, ref_column in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, counts)


def date_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and pre-1970 timestamps in shipments, tracking events and incidents."""
    tables = TableCatalog(spark, data_dir)
    counts = [
        quality.count_invalid_dates(tables.raw(table), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in TIMESTAMP_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each shipment, with missing core fields filled in."""
    tables = TableCatalog(spark, data_dir)
    return prepare.clean_shipments(tables.raw("shipments"), tables.as_of).select(
        "shipment_id",
        "record_id",
        "customer_id",
        "service_level",
        "weight",
        "dimensions",
        "shipment_date",
        "delivery_date",
        "revenue",
    )


def shipment_lane_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment with its city lane's shipment count, mean weight and mean transit time."""
    return prepare.with_lane_statistics(
        TableCatalog(spark, data_dir).shipments()
    ).select(
        "shipment_id",
        *prepare.CITY_LANE_KEYS,
        "total_shipments_route",
        "avg_weight_route",
        "avg_transit_time_route",
    )


def prepared_shipments_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared shipments to ``output_dir`` and read back the derived columns."""
    tables = TableCatalog(spark, data_dir)
    prepared_df = prepare.prepare_shipments(tables.raw("shipments"), tables.as_of)
    stored_df = prepare.write_prepared(
        prepared_df, output_dir or new_scratch_path(spark, "prepared")
    )
    return stored_df.select("shipment_id", *prepare.derived_columns())


def shipments_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each shipment's latest version to a new directory as JSON Lines and read it back."""
    raw_df = TableCatalog(spark, data_dir).raw("shipments")
    export_df = prepare.get_latest_shipments(raw_df).select(*EXPORTED_FIELDS)
    path = output_dir or new_scratch_path(spark, "export")
    write_json(export_df, path)
    return read_json_records(spark, path, export_df.schema)
