"""Variants of the sample tables with synthetic data issues more severe than in real exports."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from freightlens.sources.schemas import TABLE_SCHEMAS

NON_NULL_COLUMNS = {
    "shipments": ("record_id", "shipment_id"),
    "status_messages": ("message_id", "received_at"),
    "inventory_usage": ("entry_id", "product_id", "warehouse_id", "usage_date"),
    "operating_rules": ("rule_id", "kind"),
}

# Columns skewed by assigning the first row's values to about a third of all rows.
SKEWED_COLUMNS = {
    "shipments": (
        "customer_id",
        "origin_address",
        "destination_address",
        "destination_region",
        "destination_lat",
        "destination_lon",
    ),
    "tracking_events": ("shipment_id",),
    "trips": ("driver_id", "vehicle_id"),
    "incidents": ("shipment_id",),
    "feedback": ("shipment_id",),
    "customer_contracts": ("customer_id",),
    "work_shifts": ("facility_id",),
    "inventory_usage": ("product_id", "warehouse_id"),
}

# Tables that may contain duplicate rows, mapped to their deduplication key.
ROW_ID_COLUMNS = {
    "shipments": "record_id",
    "tracking_events": "event_id",
    "trips": "trip_id",
    "feedback": "feedback_id",
}


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy the tables, adding hot keys, random nulls and many duplicates, in random row order."""
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(source, f"{name}.parquet"))
        if name in ROW_ID_COLUMNS:
            # Duplicates must stay identical, so drop them and regenerate after adding skew and nulls.
            table = table.take(
                np.unique(table[ROW_ID_COLUMNS[name]], return_index=True)[1]
            )
        num_rows = table.num_rows
        indices = np.arange(num_rows)
        skewed_indices = np.where(rng.random(num_rows) < 1 / 3, 0, indices)
        columns = {}
        for column in table.column_names:
            values = table[column].take(
                skewed_indices if column in SKEWED_COLUMNS.get(name, ()) else indices
            )
            if column not in NON_NULL_COLUMNS.get(name, table.column_names[:1]):
                values = pc.if_else(rng.random(num_rows) < 0.05, None, values)
            columns[column] = values
        if name in ROW_ID_COLUMNS:
            indices = np.concatenate(
                [
                    indices,
                    rng.choice(indices, num_rows // 10),
                    np.full(num_rows // 2, 1),
                ]
            )
        pq.write_table(
            pa.table(columns).take(rng.permutation(indices)), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_tables(source: str, target: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(Path(source, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return str(target)
