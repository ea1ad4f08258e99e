"""Lossless reading and writing of RFC 4180 CSV files.

Nulls are written as empty fields and empty strings as a pair of quotes, so no string is reserved as
a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from freightlens.sources.schema_checks import SchemaDrift

_CSV_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    infer_schema: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files. Without a schema, all columns are strings unless ``infer_schema`` is set.

    With a schema, values that cannot be parsed as their type become null, and a header with missing
    or extra columns raises ``SchemaMismatchError``. Columns may appear in any order, as long as the
    order is the same in all files.

    Files read in multiline mode are not splittable, so each is read by a single task. Disable
    ``multi_line`` when reading a few very large files known to have no embedded line breaks.
    """

    def load(**options) -> DataFrame:
        # Spark reads an empty field as nullValue. Using a sentinel that appears in no file makes
        # empty fields the only nulls and preserves quoted empty strings.
        reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
        return reader.csv(path, header=header, multiLine=multi_line, **options)

    if schema is None:
        return load(inferSchema=infer_schema)
    header_columns = load().columns if header else None
    if not header_columns:
        return load(schema=schema)
    expected_fields = {field.name: field for field in schema}
    file_schema = StructType(
        [
            expected_fields.get(name, StructField(name, StringType()))
            for name in header_columns
        ]
    )
    SchemaDrift(schema, file_schema).require_compatible()
    return load(schema=file_schema, enforceSchema=False).select(*schema.names)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one UTF-8 file per partition, with a header. The output round-trips via ``read_csv``."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, mode=mode, header=True, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
