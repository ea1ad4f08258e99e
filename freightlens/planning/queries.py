"""Workforce, inventory and demand planning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.planning import demand, inventory, workforce
from freightlens.sources.reports import write_report
from freightlens.tables import TableCatalog


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past assignment count and estimated hours per employee."""
    tables = TableCatalog(spark, data_dir)
    return workforce.compute_employee_workload(tables.raw("work_shifts"), tables.today)


def labor_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the required labor hours and headcount per facility and planned day."""
    tables = TableCatalog(spark, data_dir)
    return workforce.estimate_labor_requirements(
        tables.raw("work_shifts"), tables.today
    )


def shift_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign employees to shifts by preference to meet each facility's daily staffing needs."""
    tables = TableCatalog(spark, data_dir)
    roster = tables.raw("work_shifts")
    requirements = workforce.estimate_labor_requirements(roster, tables.today)
    return workforce.build_shift_schedule(roster, requirements, tables.today)


def workforce_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the workforce report and return each scheduled employee's overtime risk."""
    tables = TableCatalog(spark, data_dir)
    report = workforce.build_workforce_report(tables.raw("work_shifts"), tables.today)
    return write_report(report, output_dir)["overtime_risk"]


def inventory_usage_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and variability of daily usage per product and warehouse."""
    counts = inventory.get_latest_daily_counts(
        TableCatalog(spark, data_dir).raw("inventory_usage")
    )
    return inventory.compute_usage_statistics(counts)


def replenishment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order quantities needed to maintain safety stock at each warehouse."""
    counts = inventory.get_latest_daily_counts(
        TableCatalog(spark, data_dir).raw("inventory_usage")
    )
    return inventory.compute_replenishment_orders(inventory.predicted_usage(counts))


def daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily shipment counts per origin region, with calendar and lag features."""
    return demand.compute_daily_demand(TableCatalog(spark, data_dir).shipments())


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily shipments per origin region for the next 30 days."""
    return demand.forecast_demand(TableCatalog(spark, data_dir).shipments())
