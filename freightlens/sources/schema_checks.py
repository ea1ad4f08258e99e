"""Schema validation and drift detection."""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FINDINGS_SCHEMA = (
    "column_name string, expected_type string, actual_type string, "
    "expected_position int, actual_position int, finding string"
)


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the expected schema."""


class ColumnComparison(NamedTuple):
    """A column's type and 1-based position in each schema, or None where the column is absent."""

    column_name: str
    expected_type: str | None
    actual_type: str | None
    expected_position: int | None
    actual_position: int | None

    @property
    def finding(self) -> str:
        """The most severe difference: missing, extra, type_mismatch, moved or ok."""
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "extra"
        if self.expected_type != self.actual_type:
            return "type_mismatch"
        return "ok" if self.expected_position == self.actual_position else "moved"


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between an expected and an actual schema. Column names are case-sensitive."""

    expected: StructType
    actual: StructType

    def columns(self) -> list[ColumnComparison]:
        """Return a comparison for every column in either schema, with expected columns first."""
        expected = _get_types_and_positions(self.expected)
        actual = _get_types_and_positions(self.actual)
        comparisons = []
        for name in expected | actual:
            expected_type, expected_position = expected.get(name, (None, None))
            actual_type, actual_position = actual.get(name, (None, None))
            comparisons.append(
                ColumnComparison(
                    name, expected_type, actual_type, expected_position, actual_position
                )
            )
        return comparisons

    def named(self, finding: str) -> list[str]:
        """Return the names of the columns with the given finding."""
        return [
            column.column_name for column in self.columns() if column.finding == finding
        ]

    def is_valid(self) -> bool:
        """Return whether column names, types, order and nullability all match (strict validation)."""
        return _get_schema_signature(self.expected) == _get_schema_signature(
            self.actual
        )

    def require_compatible(self, allow_extra: bool = False) -> None:
        """Raise ``SchemaMismatchError`` if names or types differ, ignoring order and nullability."""
        errors = [
            f"{finding} columns: {', '.join(names)}"
            for finding in ("missing", "extra", "type_mismatch")
            if (names := self.named(finding))
            and not (allow_extra and finding == "extra")
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def findings(self, spark: SparkSession) -> DataFrame:
        """Return the findings as a DataFrame with one row per column."""
        rows = [
            {**column._asdict(), "finding": column.finding} for column in self.columns()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows), _FINDINGS_SCHEMA)

    def verdict(self, spark: SparkSession) -> DataFrame:
        """Return one row with the strict validation result and the missing and extra columns."""
        row = {
            "is_valid": self.is_valid(),
            "missing_columns": self.named("missing"),
            "extra_columns": self.named("extra"),
        }
        return spark.createDataFrame(
            pa.Table.from_pylist([row]),
            "is_valid boolean, missing_columns array<string>, extra_columns array<string>",
        )


def _get_types_and_positions(schema: StructType) -> dict[str, tuple[str, int]]:
    return {
        field.name: (field.dataType.simpleString(), position)
        for position, field in enumerate(schema, start=1)
    }


def _get_schema_signature(schema: StructType) -> list[tuple]:
    return [(field.name, field.dataType, field.nullable) for field in schema]
