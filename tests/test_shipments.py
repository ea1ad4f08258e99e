import json

import pytest
from pyspark.sql import functions as F

from freightlens.shipments import prepare, quality, queries
from freightlens.sources.schema_checks import SchemaMismatchError
from freightlens.sources.schemas import SHIPMENT_RECORD, SHIPMENTS
from freightlens.tables import EXPORT_TIME, TableCatalog
from tests.builders import (
    at,
    collect_by_key,
    get_executed_plan,
    create_df,
    records,
    shipments,
    table,
)
from tests.sql_comparison import assert_same_rows, run_sql


def test_clean_shipments_keeps_latest_record_and_is_idempotent(spark):
    raw_rows = [
        {
            "shipment_id": "A",
            "record_id": 1,
            "weight": 5.0,
            "revenue": 9.0,
            "shipment_date": at(),
        },
        {"shipment_id": "A", "record_id": 2},
        {"shipment_id": "A", "record_id": 2},
        {"shipment_id": "a", "weight": -1.0, "customer_id": "", "shipment_date": at()},
    ]
    cleaned_df = prepare.clean_shipments(
        table(spark, "shipments", raw_rows), EXPORT_TIME
    )
    columns = (
        "weight",
        "dimensions",
        "customer_id",
        "shipment_date",
        "is_dated",
        "revenue",
    )
    assert collect_by_key(cleaned_df, "shipment_id", *columns) == {
        "A": (0, "0x0x0", "UNKNOWN", EXPORT_TIME, False, None),
        "a": (-1, "0x0x0", "", at(), True, None),
    }
    assert_same_rows(prepare.clean_shipments(cleaned_df, EXPORT_TIME), cleaned_df)


def test_fill_missing_casts_string_columns(spark):
    raw_df = table(spark, "shipments", [{}]).withColumns(
        {
            "weight": F.lit("heavy"),
            "shipment_date": F.lit("2025-01-06T00:00:00Z"),
            "delivery_date": F.lit("soon"),
        }
    )
    [row] = records(prepare.fill_missing(raw_df, EXPORT_TIME))
    assert (row["weight"], row["shipment_date"], row["delivery_date"]) == (
        0,
        at(),
        None,
    )


def test_on_time_deadline_is_inclusive_and_undelivered_counts_as_late(spark):
    base_row = {"shipment_date": at(), "promised_delivery_date": at(24)}
    rows = [
        {**base_row, "delivery_date": time}
        for time in (at(24), at(24, seconds=36), None)
    ]
    columns = ("transit_time_hours", "delivery_delay_hours", "is_on_time")
    assert collect_by_key(shipments(spark, *rows), "shipment_id", *columns) == {
        "S0": (24, 0, 1),
        "S1": (24.01, 0.01, 0),
        "S2": (None, None, 0),
    }


def test_service_flags_use_case_sensitive_substring_match(spark):
    names = ("Priority Express", "express", None)
    prepared_df = shipments(spark, *({"service_level": name} for name in names))
    assert collect_by_key(
        prepared_df, "service_level", "is_express", "is_priority", "is_standard"
    ) == {
        "Priority Express": (1, 1, 0),
        "express": (0, 0, 0),
        None: (0, 0, 0),
    }


def test_distance_bins(spark):
    bins = {99.9: "Local", 100: "Regional", 500: "National", 1000: "International"}
    bins[None] = "International"
    prepared_df = shipments(spark, *({"distance_miles": miles} for miles in bins))
    assert collect_by_key(prepared_df, "distance_miles", "distance_bin") == bins


def test_utilization_is_unclamped_and_null_for_zero_capacity(spark):
    cargo = {"length": 24.0, "width": 12.0, "height": 12.0, "weight": 30.0}
    prepared_df = shipments(
        spark, {**cargo, "vehicle_max_weight": 10.0, "vehicle_max_volume": 0.0}
    )
    assert collect_by_key(prepared_df, "shipment_id", *prepare.load_columns()) == {
        "S0": (2, 3, None)
    }


def test_report_scan_prunes_unused_columns(spark, tiny_tables):
    plan = get_executed_plan(
        TableCatalog(spark, tiny_tables).shipments().groupBy("distance_bin").count()
    )
    assert "struct<shipment_id:string,distance_miles:double,record_id:bigint>" in plan


def test_prepared_shipments_job_writes_full_table_and_is_idempotent(
    spark, tiny_tables, tmp_path
):
    for _ in range(2):
        queries.prepared_shipments_job(spark, tiny_tables, str(tmp_path))
    stored_df = prepare.read_prepared(spark, str(tmp_path))
    assert set(SHIPMENTS.names) < set(stored_df.columns)
    for query in (queries.clean_shipments, queries.shipment_lane_context):
        expected_df = query(spark, tiny_tables)
        assert_same_rows(stored_df.select(expected_df.columns), expected_df)


def test_quality_report_runs_configured_checks(spark):
    rows = [("a", 1, 0.0), ("a", 2, 10.0), (None, 1, 10.5), (None, 1, None)]
    checks = quality.QualityChecks(
        not_null=["key"],
        value_ranges={"size": (0, 10)},
        unique_keys=[["key"], ["key", "part"]],
    )
    report = quality.build_quality_report(
        create_df(spark, "key string, part int, size double", rows), checks
    )
    assert list(report) == ["metrics"]
    assert [tuple(row) for row in report["metrics"].collect()] == [
        ("null_check", "key", 2),
        ("value_range", "size", 1),
        ("duplicate_check", "key", 2),
        ("duplicate_check", "key,part", 1),
    ]


def test_quality_metrics_are_empty_without_checks(spark):
    assert (
        quality.compute_quality_metrics(spark.range(3), quality.QualityChecks()).count()
        == 0
    )


def test_orphan_count_includes_null_keys_and_ignores_duplicate_dimension_keys(spark):
    fact_df = create_df(spark, "key string", [("a",), ("a",), ("A",), (None,)])
    dimension_df = create_df(spark, "key string", [("a",), ("a",), (None,)])
    assert tuple(quality.count_orphan_rows(fact_df, dimension_df, ["key"]).first()) == (
        4,
        2,
    )


def test_schema_drift_check_detects_extra_export_columns(spark, tiny_tables):
    findings = collect_by_key(
        queries.schema_drift_check(spark, tiny_tables), "column_name", "finding"
    )
    assert findings == {
        name: "ok" if name in SHIPMENT_RECORD.names else "extra"
        for name in SHIPMENTS.names
    }
    with pytest.raises(SchemaMismatchError, match="extra columns: origin_region"):
        queries.schema_drift_check(spark, tiny_tables, guard=True)


def test_json_export_contains_latest_records_without_filling_nulls(
    strained_spark, awkward_tables
):
    exported_df = queries.shipments_json_export(strained_spark, awkward_tables)
    latest_shipments_sql = f"""
        SELECT DISTINCT ON (shipment_id) {", ".join(queries.EXPORTED_FIELDS)}
        FROM shipments ORDER BY shipment_id, record_id DESC
    """
    assert_same_rows(
        exported_df.drop("json_record"), run_sql(latest_shipments_sql, awkward_tables)
    )
    for row in records(exported_df):
        fields = json.loads(row.pop("json_record"))
        assert set(fields) == {name for name, value in row.items() if value is not None}
