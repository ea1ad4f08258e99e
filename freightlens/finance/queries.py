"""Cost, revenue, pricing and contract queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.finance import contracts, cost, pricing, revenue
from freightlens.sources.reports import write_report
from freightlens.tables import TableCatalog
from freightlens.workspace import materialize


def _costed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.with_costs(TableCatalog(spark, data_dir).shipments())


def shipment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's rate-card cost, with flags for cost-saving opportunities."""
    return _costed(spark, data_dir).select(
        "shipment_id",
        *cost.COST_COMPONENTS,
        "total_cost",
        "can_downgrade",
        "is_underutilized"
    )


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate modelled cost by service level, by vehicle type and by city lane."""
    return cost.compute_cost_breakdown(_costed(spark, data_dir))


def cost_saving_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend top cost savings from service downgrades, vehicle utilization and lanes."""
    return cost.recommend_cost_savings(materialize(cost_breakdown(spark, data_dir)))


def cost_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of modelled cost per service level."""
    return cost.compute_cost_boxplot_stats(_costed(spark, data_dir))


def cost_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of modelled cost per service level."""
    return cost.compute_approx_cost_quartiles(_costed(spark, data_dir))


def cost_optimization_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cost report and return its one-row summary."""
    return write_report(
        cost.build_cost_report(TableCatalog(spark, data_dir).shipments()), output_dir
    )["summary"]


def revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the revenue report and return its summary."""
    report = revenue.revenue_report(TableCatalog(spark, data_dir).shipments())
    return write_report(report, output_dir)["summary"]


def shipment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's profit and margin using rate-card cost instead of booked cost."""
    revenue_and_cost = _costed(spark, data_dir).selectExpr(
        "shipment_id", "revenue", "total_cost AS cost"
    )
    return revenue.with_profit(revenue_and_cost)


def high_value_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region lanes with an average profit margin of at least 30%."""
    return revenue.high_value_lanes(
        revenue.with_profit(TableCatalog(spark, data_dir).shipments())
    )


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed shipment's actual revenue and its linear regression prediction."""
    return revenue.predict_revenue(TableCatalog(spark, data_dir).shipments())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand-to-price ratio for each region lane and service level."""
    return pricing.compute_price_elasticity(TableCatalog(spark, data_dir).shipments())


def lane_capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly utilization of planned capacity for each region lane."""
    catalog = TableCatalog(spark, data_dir)
    return pricing.compute_capacity_utilization(
        catalog.shipments(), catalog.rules("lane")
    )


def pricing_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pricing report and return the recommended prices for the latest week."""
    catalog = TableCatalog(spark, data_dir)
    report = pricing.build_pricing_report(catalog.shipments(), catalog.rules("lane"))
    return write_report(report, output_dir)["recommendations"]


def contract_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the contract report and return the evaluation of each contract."""
    catalog = TableCatalog(spark, data_dir)
    report = contracts.build_contract_report(
        catalog.shipments(), catalog.raw("customer_contracts")
    )
    return write_report(report, output_dir)["contracts"]
