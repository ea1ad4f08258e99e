"""Permissive reading of JSON archives, and export of DataFrames as JSON Lines."""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from freightlens.functions.text import STRICT_JSON_OPTIONS, parse_json_object

_CORRUPT_RECORD_COLUMN = "_unreadable"
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class JsonReadResult(NamedTuple):
    """The parsed records from a JSON read, and the raw ``text`` of any corrupt records."""

    records: DataFrame
    broken: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Write the corrupt records to a new Parquet directory and return the valid records."""
        self.broken.write.parquet(path)
        return self.records


def read_json(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    text_fields: Sequence[str] = (),
) -> JsonReadResult:
    """Read JSON files, inferring the schema from the full dataset.

    Expects one object per line. Truncated or otherwise corrupt lines are returned separately, and
    blank lines are skipped. With ``multi_line``, each file is one object or an array of objects.
    ``text_fields`` are always included and read as strings, regardless of the inferred type. When
    field names differ only in case, later ones get a numeric suffix: ``note`` and ``Note_2``.
    """
    inferred_fields = _infer_fields(spark, path, multi_line)
    schema = StructType(
        [StructField(name, StringType()) for name in text_fields]
        + [field for field in inferred_fields if field.name not in text_fields]
    )

    text = F.col("value")
    objects = F.array_compact(F.array(parse_json_object(text, schema)))
    if multi_line:
        parsed_array = F.from_json(text, ArrayType(schema), STRICT_JSON_OPTIONS)
        objects = F.when(text.rlike(r"\A\s*\["), parsed_array).otherwise(objects)
    documents = spark.read.text(path, wholetext=multi_line)
    is_corrupt = F.zeroifnull(F.array_size(objects)) == 0
    return JsonReadResult(
        records=documents.select(F.inline(objects)).toDF(
            *_disambiguate_names(schema.names)
        ),
        broken=documents.filter(text.rlike(r"\S") & is_corrupt).select(
            text.alias("text")
        ),
    )


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line. Null fields are omitted and timestamps include the time zone."""
    df.write.options(**_JSON_OPTIONS).json(path, mode=mode, ignoreNullFields=True)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_json`` output, returning the parsed fields and the raw line as ``json_record``."""
    lines = spark.read.text(path).withColumnRenamed("value", "json_record")
    parsed_df = lines.withColumn(
        "record", F.from_json("json_record", schema, _JSON_OPTIONS)
    )
    return parsed_df.select("record.*", "json_record")


def _infer_fields(
    spark: SparkSession, path: str, multi_line: bool
) -> list[StructField]:
    # "note" and "Note" are distinct JSON keys. Only a case-sensitive session allows both in a schema.
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.caseSensitive", "true")
    fs_options = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    reader = inference_session.read.options(
        **fs_options,
        **STRICT_JSON_OPTIONS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    inferred_schema = reader.json(path, multiLine=multi_line).schema
    return [field for field in inferred_schema if field.name != _CORRUPT_RECORD_COLUMN]


def _disambiguate_names(names: Sequence[str]) -> Iterator[str]:
    name_counts = Counter()
    for name in names:
        name_counts[name.lower()] += 1
        occurrence = name_counts[name.lower()]
        yield name if occurrence == 1 else f"{name}_{occurrence}"
