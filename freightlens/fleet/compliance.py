"""Compliance checks for hours of service, weight limits, hazmat rules and trade rules.

Missing data is not a violation: a trip or shipment passes any check that evaluates to null.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.rules import all_not_null, first_match, holds
from freightlens.functions.time import SECONDS_PER_HOUR, seconds_between
from freightlens.operators.joins import join_skewed
from freightlens.operators.ordered import with_lag
from freightlens.workspace import materialize

# Hours of service: maximum driving per trip and per seven days, and minimum rest between trips.
DAILY_HOURS, WEEKLY_HOURS, REST_HOURS = 11, 60, 10
DAYS_PER_WEEK = 7

COUNTRY_PAIR = ("origin_country", "destination_country")

MISSING_LICENSE = "Missing export license"
RESTRICTED_IMPORT = "Import restriction violation"

_TRADE_SECTION = "international_trade"


def hours_of_service(trips: DataFrame) -> DataFrame:
    """Check each trip against the daily, weekly and rest limits. Duplicate trips count once.

    The daily limit applies to each trip individually. The rolling seven-day window ends on the
    trip date and includes all of that day's trips. Durations are compared in whole seconds.
    """
    valid_trips = trips.filter(
        F.isnotnull("driver_id") & F.isnotnull("trip_date")
    ).select(
        "trip_id",
        "driver_id",
        "trip_date",
        "drive_start_time",
        "drive_end_time",
        F.isnull("drive_start_time").alias("lacks_start"),
    )
    order_cols = ["trip_date", "lacks_start", "drive_start_time", "trip_id"]
    trips_with_lag = materialize(
        with_lag(
            valid_trips, ["driver_id"], order_cols, {"prev_drive_end": "drive_end_time"}
        )
    )

    drive_seconds = seconds_between("drive_start_time", "drive_end_time")
    # Pre-aggregate so each window partition has one row per day, regardless of trip count.
    weekly_window = (
        Window.partitionBy("driver_id")
        .orderBy(F.unix_date("trip_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    weekly_totals = (
        trips_with_lag.groupBy("driver_id", "trip_date")
        .agg(F.sum(drive_seconds).alias("day_seconds"))
        .withColumn("week_seconds", F.sum("day_seconds").over(weekly_window))
    )

    rest_seconds = seconds_between("prev_drive_end", "drive_start_time")
    violation_rules = [
        (drive_seconds > DAILY_HOURS * SECONDS_PER_HOUR, "Daily limit exceeded"),
        (
            F.col("week_seconds") > WEEKLY_HOURS * SECONDS_PER_HOUR,
            "Weekly limit exceeded",
        ),
        (rest_seconds < REST_HOURS * SECONDS_PER_HOUR, "Rest period violation"),
    ]
    return join_skewed(
        trips_with_lag, weekly_totals, ["driver_id", "trip_date"]
    ).select(
        "trip_id",
        "driver_id",
        "trip_date",
        (drive_seconds / SECONDS_PER_HOUR).alias("daily_drive_hours"),
        (F.col("week_seconds") / SECONDS_PER_HOUR).alias("weekly_drive_hours"),
        "prev_drive_end",
        first_match(violation_rules).alias("violation"),
    )


def with_weight_check(shipments: DataFrame) -> DataFrame:
    """Add ``excess_pounds`` (rounded down) and ``weight_violation`` for overweight shipments."""
    excess_weight = F.col("weight") - F.col("vehicle_max_weight")
    excess_pounds = F.when(excess_weight > 0, F.floor(excess_weight))
    message = F.concat(
        F.lit("Over weight limit by "), excess_pounds.cast("string"), F.lit(" lbs")
    )
    return shipments.withColumns(
        {"excess_pounds": excess_pounds, "weight_violation": message}
    )


def with_hazmat_check(shipments: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``has_rule`` and ``hazmat_violation`` (vehicle or route not approved for the class)."""
    violation_rules = [
        (
            ~_is_allowed("vehicle_type", "allowed_vehicles"),
            "Vehicle not approved for hazmat",
        ),
        (~_is_allowed("route_id", "allowed_routes"), "Route not approved for hazmat"),
    ]
    joined_df = join_skewed(
        shipments, rules.withColumn("has_rule", F.lit(True)), ["hazmat_class"]
    )
    return joined_df.withColumns(
        {
            "has_rule": F.isnotnull("has_rule"),
            "hazmat_violation": first_match(violation_rules),
        }
    )


def is_cross_border() -> Column:
    """Return whether the origin and destination countries are non-empty and different."""
    origin, destination = map(F.col, COUNTRY_PAIR)
    return (origin != "") & (destination != "") & (origin != destination)


def with_trade_check(shipments: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``export_violation`` and ``import_violation`` for cross-border shipments."""
    is_unlicensed = F.col("export_license_required") & ~F.col("has_export_license")
    is_restricted_commodity = _is_allowed("commodity_code", "restricted_commodities")
    is_restricted_import = F.isnotnull("import_restrictions") & is_restricted_commodity
    return join_skewed(
        shipments, rules.filter(is_cross_border()), COUNTRY_PAIR
    ).withColumns(
        {
            "export_violation": F.when(is_unlicensed, MISSING_LICENSE),
            "import_violation": F.when(is_restricted_import, RESTRICTED_IMPORT),
        }
    )


def count_violations(
    *,
    trips: DataFrame | None = None,
    shipments: DataFrame | None = None,
    hazmat_rules: DataFrame | None = None,
    trade_rules: DataFrame | None = None,
) -> DataFrame:
    """Count each violation by section, skipping sections whose inputs are not provided.

    All shipment checks run in a single pass. Both trade violations appear even with a zero count.
    """
    violation_dfs = []
    if trips is not None:
        violation_dfs.append(
            _unpivot_violations(
                hours_of_service(trips), {"violation": "hours_of_service"}
            )
        )
    if shipments is not None:
        checked_df = with_weight_check(shipments)
        section_by_col = {"weight_violation": "weight_limits"}
        if hazmat_rules is not None:
            checked_df = with_hazmat_check(checked_df, hazmat_rules)
            section_by_col["hazmat_violation"] = "hazardous_materials"
        if trade_rules is not None:
            checked_df = with_trade_check(checked_df, trade_rules)
            section_by_col["export_violation"] = section_by_col["import_violation"] = (
                _TRADE_SECTION
            )
            violation_dfs.append(_zero_trade_violation_counts(shipments.sparkSession))
        violation_dfs.append(_unpivot_violations(checked_df, section_by_col))
    if not violation_dfs:
        raise ValueError("Compliance needs trips or shipments to check")
    return (
        reduce(DataFrame.unionByName, violation_dfs)
        .groupBy("section", "violation")
        .agg(F.sum("times").alias("violation_count"))
    )


def _is_allowed(value_col: str, array_col: str) -> Column:
    """Test array membership, ignoring null elements; return null if the value or array is null."""
    return F.when(
        all_not_null([value_col, array_col]),
        holds(F.array_contains(array_col, F.col(value_col))),
    )


def _unpivot_violations(
    checked_df: DataFrame, section_by_col: dict[str, str]
) -> DataFrame:
    """Unpivot the given columns into one row per non-null violation."""
    stack_args = ", ".join(
        f"'{section}', {column}" for column, section in section_by_col.items()
    )
    stack_expr = f"stack({len(section_by_col)}, {stack_args}) AS (section, violation)"
    return checked_df.selectExpr(stack_expr, "1 AS times").filter(
        F.isnotnull("violation")
    )


def _zero_trade_violation_counts(spark: SparkSession) -> DataFrame:
    violation_types = spark.tvf.explode(
        F.lit([MISSING_LICENSE, RESTRICTED_IMPORT])
    ).toDF("violation")
    return violation_types.withColumns(
        {"section": F.lit(_TRADE_SECTION), "times": F.lit(0)}
    )
