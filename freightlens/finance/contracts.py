"""Evaluation of customer contracts against their terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import first_match, holds
from freightlens.operators.joins import join_skewed
from freightlens.operators.ranking import top_n_rows
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

# Minimum on-time rate and preferred service usage required to earn the discount.
DISCOUNT_ON_TIME, DISCOUNT_USAGE = 0.9, 0.7
# A contract below either threshold is underperforming.
ACCEPTABLE_ON_TIME, ACCEPTABLE_USAGE = 0.8, 0.5


def compute_contract_performance(
    shipments: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute shipment metrics per contract, excluding contracts whose customer has no shipments.

    Each shipment counts toward all of its customer's contracts. Shipments are aggregated before
    the join to avoid row fan-out for large customers with many contracts.
    """
    by_service = materialize(
        shipments.groupBy("customer_id", "service_level").agg(
            F.count("*").alias("shipped"),
            F.sum("is_on_time").alias("on_time"),
            F.sum("revenue").alias("revenue"),
        )
    )
    by_customer = by_service.groupBy("customer_id").agg(
        F.sum("shipped").alias("actual_shipments"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("on_time") / F.sum("shipped")).alias("on_time_rate"),
    )
    service_counts = by_service.select(
        "customer_id", F.col("service_level").alias("preferred_service"), "shipped"
    )
    active_contracts = join_skewed(contracts, by_customer, ["customer_id"], how="inner")
    return join_skewed(
        active_contracts, service_counts, ["customer_id", "preferred_service"]
    ).select(
        "contract_id",
        "customer_id",
        "min_shipments",
        "target_discount",
        "actual_shipments",
        "total_revenue",
        "on_time_rate",
        (F.zeroifnull("shipped") / F.col("actual_shipments")).alias(
            "preferred_service_usage"
        ),
        holds(F.col("actual_shipments") >= F.col("min_shipments")).alias("met_minimum"),
    )


def evaluate_contracts(performance: DataFrame) -> DataFrame:
    """Add the ``earned_discount`` and, for an underperforming contract, a ``recommendation``."""
    met_minimum = F.col("met_minimum")
    on_time_rate = F.col("on_time_rate")
    usage = F.col("preferred_service_usage")
    is_eligible = (
        met_minimum & (on_time_rate >= DISCOUNT_ON_TIME) & (usage >= DISCOUNT_USAGE)
    )
    recommendation_rules = [
        (~met_minimum, "Renegotiate minimum shipment requirement"),
        (on_time_rate < ACCEPTABLE_ON_TIME, "Adjust service level expectations"),
        (usage < ACCEPTABLE_USAGE, "Revise pricing for preferred service"),
    ]
    return performance.withColumns(
        {
            "earned_discount": F.when(is_eligible, F.col("target_discount")).otherwise(
                0.0
            ),
            "recommendation": first_match(recommendation_rules),
        }
    )


def build_contract_report(shipments: DataFrame, contracts: DataFrame) -> Report:
    """Build a report of evaluations, totals, and top contracts and underperformers by revenue."""
    evaluations = materialize(
        evaluate_contracts(compute_contract_performance(shipments, contracts))
    )
    underperformers = evaluations.filter(F.isnotnull("recommendation"))
    return {
        "contracts": evaluations,
        "summary": evaluations.agg(
            F.count("*").alias("total_contracts"),
            F.count_if(F.col("earned_discount") > 0).alias("contracts_meeting_goals"),
            F.sum("earned_discount").alias("total_discount_value"),
        ),
        "top_contracts": top_n_rows(evaluations, "total_revenue", ["contract_id"]),
        "top_underperformers": top_n_rows(
            underperformers, "total_revenue", ["contract_id"]
        ),
    }
