"""Catalog of the carrier's exported tables, with a standard reader for each."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.rules import holds
from freightlens.operators.versions import get_latest_records
from freightlens.shipments.prepare import clean_shipments, derived_columns
from freightlens.sources import schemas
from freightlens.sources.schema_checks import SchemaDrift
from freightlens.sources.streams import read_parquet_stream

# Export timestamp. Jobs use it as the current time so that reruns are reproducible.
EXPORT_TIME = datetime(2025, 3, 3, tzinfo=UTC)

# Training cutoff. Jobs that train once and score later train on shipments delivered before it.
HISTORY_END = datetime(2025, 1, 1, tzinfo=UTC)


class RuleKind(NamedTuple):
    """The key columns a rule applies to (``keys``) and the value columns it defines (``terms``)."""

    keys: tuple[str, ...]
    terms: tuple[str, ...]


RULE_KINDS = {
    "service": RuleKind(
        ("level_id",), ("service_level", "baseline_on_time", "baseline_avg_delay")
    ),
    "hazmat": RuleKind(("hazmat_class",), ("allowed_vehicles", "allowed_routes")),
    "trade": RuleKind(
        ("origin_country", "destination_country"),
        ("export_license_required", "import_restrictions", "restricted_commodities"),
    ),
    "move": RuleKind(("from_location", "to_location", "status"), ()),
    "lane": RuleKind(
        ("origin_region", "destination_region", "week_of_year"),
        ("capacity", "forecasted_shipments"),
    ),
}


@dataclass(frozen=True)
class TableCatalog:
    """Reads tables stored in a folder as ``<name>.parquet``, either a file or a directory.

    Spark reads declared columns that are missing from the files as null. With ``check_schemas``, a
    missing column or type mismatch raises an error instead.
    """

    spark: SparkSession
    folder: str
    as_of: datetime = EXPORT_TIME
    check_schemas: bool = False

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return self.as_of.astimezone(UTC).date()

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, including all versions and duplicates."""
        declared_schema = schemas.TABLE_SCHEMAS[name]
        if self.check_schemas:
            SchemaDrift(
                declared_schema, self.as_stored(name).schema
            ).require_compatible(allow_extra=True)
        return self.spark.read.schema(declared_schema).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for schema validation."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        return read_parquet_stream(
            self.spark, self.path(name), schemas.TABLE_SCHEMAS[name]
        )

    def shipments(self) -> DataFrame:
        """Return one cleaned row per shipment, with the derived columns the analytics jobs expect."""
        return clean_shipments(self.raw("shipments"), self.as_of).withColumns(
            derived_columns()
        )

    def history_and_new(self, history_end: datetime) -> tuple[DataFrame, DataFrame]:
        """Split shipments into those delivered before ``history_end`` and all others."""
        shipments = self.shipments()
        is_history = holds(F.col("delivery_date") < F.lit(history_end))
        return shipments.filter(is_history), shipments.filter(~is_history)

    def trips(self) -> DataFrame:
        """Return trips deduplicated by ``trip_id``."""
        return self.raw("trips").dropDuplicates(["trip_id"])

    def feedback(self) -> DataFrame:
        """Return feedback responses deduplicated by ``feedback_id``."""
        return self.raw("feedback").dropDuplicates(["feedback_id"])

    def rules(self, kind: str, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the active operating rules of the given kind: the latest revision for each key."""
        key_columns, value_columns = RULE_KINDS[kind]
        revisions = self.raw("operating_rules").filter(F.col("kind") == kind)
        return get_latest_records(revisions, keys or key_columns, ["rule_id"]).select(
            *key_columns, *value_columns
        )
