"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [named(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Append a struct's fields as columns, replacing any existing columns listed in ``names``.

    ``inline`` makes Spark evaluate the struct once per row. A plain projection would be duplicated
    into every downstream filter on one of the fields.
    """
    return df.select(*columns_except(df, names), F.inline(F.array(struct_col)))


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls treated as empty and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name), F.lit("")))


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating nulls as empty."""
    return F.coalesce(named(name).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Return a composite key of id and text hash, since ids alone may be null or duplicated.

    Struct equality is null-safe for its fields, so this works as an ordinary join key.
    """
    return F.struct("doc_id", F.xxhash64(text_bytes()).alias("text_hash"))


def text_hash() -> Column:
    """Return a 96-bit key for exact deduplication, built from two independent text hashes."""
    return F.struct(
        F.xxhash64(text_bytes()).alias("hash"), F.crc32(text_bytes()).alias("checksum")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the window that an element covers. Appending one result at a time would copy
    the array for every element.
    """

    def scan_pass(acc: Column, stride: Column) -> Column:
        def combine_at(x: Column, i: Column) -> Column:
            return F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x)

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        last_pass = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        strides = F.transform(
            F.sequence(F.lit(0), last_pass), lambda n: F.pow(2, n).cast("int")
        )
        return F.aggregate(strides, array, scan_pass)

    return bind_once(values, scan)
