"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase + "éñ", k=_rng.randint(2, 9)))
    for _ in range(3_000)
]

# Edge cases for tokenization, offsets and encodings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "nul\x00byte and\xa0no-break spaces\x1c\x85here too",
    "ÉCOLE école 😀 漢字 ﻿ emoji 😀",
    "\n\nleading and trailing lines\n\n",
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate random words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from zero, unless ``ids`` is given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_df(spark, "doc_id long, text string", list(rows))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add ``names`` and common internal column names, all set to 'mine', plus a null column."""
    common_names = ("key", "_key", "place", "spans", "size", "count", "odd.`name`")
    extra_columns = [
        F.lit("mine").alias(name) for name in dict.fromkeys([*names, *common_names])
    ]
    return df.select("*", *extra_columns, F.lit(None).cast("int").alias("nothing"))


def load_texts(data_dir: str, table: str = "documents", key: str = "doc_id") -> dict:
    """Load the texts of a sample table, keyed by ID."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key]: row["text"] for row in rows}
