"""Fleet queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.fleet import compliance, drivers, fuel, maintenance
from freightlens.sources.reports import write_report
from freightlens.tables import TableCatalog


def driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank drivers on safety and efficiency, and flag those who need training."""
    return drivers.rank_drivers(TableCatalog(spark, data_dir).trips())


def fuel_efficiency_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MPG (mean and stddev) and fuel cost by vehicle type, route type and driver."""
    return fuel.efficiency_factors(TableCatalog(spark, data_dir).trips())


def fuel_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's predicted fuel consumption and excess fuel cost."""
    return fuel.estimate_fuel_savings(TableCatalog(spark, data_dir).trips())


def vehicle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute miles, days and daily mileage between consecutive odometer readings per vehicle."""
    return maintenance.daily_usage(TableCatalog(spark, data_dir).raw("trips")).select(
        "vehicle_id",
        "trip_date",
        "odometer",
        "miles_since_previous",
        "days_since_previous",
        "avg_daily_mileage",
    )


def maintenance_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the maintenance report and return the service schedule."""
    catalog = TableCatalog(spark, data_dir)
    report = maintenance.build_maintenance_report(catalog.raw("trips"), catalog.today)
    return write_report(report, output_dir)["schedule"].drop(
        *maintenance.VEHICLE_DETAILS
    )


def hours_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trip against the daily, weekly and rest limits."""
    return compliance.hours_of_service(TableCatalog(spark, data_dir).raw("trips"))


def overweight_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that exceed their vehicle's weight limit."""
    return (
        compliance.with_weight_check(TableCatalog(spark, data_dir).shipments())
        .filter("excess_pounds IS NOT NULL")
        .select("shipment_id", "vehicle_type", "excess_pounds", "weight_violation")
    )


def hazmat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hazmat shipment against the rule for its class."""
    catalog = TableCatalog(spark, data_dir)
    hazmat_shipments = catalog.shipments().filter("hazmat_class IS NOT NULL")
    return compliance.with_hazmat_check(
        hazmat_shipments, catalog.rules("hazmat")
    ).select(
        "shipment_id",
        "hazmat_class",
        "vehicle_type",
        "route_id",
        "has_rule",
        "hazmat_violation",
    )


def trade_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cross-border shipment against the rule for its country pair."""
    catalog = TableCatalog(spark, data_dir)
    cross_border_shipments = catalog.shipments().filter(compliance.is_cross_border())
    return compliance.with_trade_check(
        cross_border_shipments, catalog.rules("trade")
    ).select(
        "shipment_id", *compliance.COUNTRY_PAIR, "export_violation", "import_violation"
    )


def compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours-of-service, weight, hazmat and trade violations."""
    catalog = TableCatalog(spark, data_dir)
    return compliance.count_violations(
        trips=catalog.raw("trips"),
        shipments=catalog.shipments(),
        hazmat_rules=catalog.rules("hazmat"),
        trade_rules=catalog.rules("trade"),
    )
