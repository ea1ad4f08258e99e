"""Corpus pipeline stages that run the text operators with their production settings.

Each stage takes a Spark session, the previous stage's output and the directory containing the
other tables. All stages except ``tokenize`` return their input columns, regardless of their names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import bpe, pii
from freightlens.llm.columns import columns_except, text_bytes
from freightlens.llm.decontamination import drop_contaminated
from freightlens.llm.quality_rules import apply_quality_rules
from freightlens.llm.queries import read_table
from freightlens.llm.simhash import drop_near_duplicates
from freightlens.workspace import ScratchSpace, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    evaluated_docs = apply_quality_rules(
        docs.select("text", F.struct("*").alias("row"))
    )
    return evaluated_docs.filter("kept").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group.

    Identical rows count as duplicates, as do all texts with no words. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text contains an item from the ``benchmark`` table.

    Null and empty texts are kept, as are duplicate rows with uncontaminated text.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII using a model fitted on ``docs``, keeping every row.

    If present, ``n_chars`` is updated to the masked text's length. Null texts remain null.
    """
    masked_docs = pii.mask_pii(docs, pii.fit_span_model(docs))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked_docs = masked_docs.withColumn("n_chars", text_length)
    return masked_docs


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether the ids decode to the text).

    Null and empty texts have no tokens and count as lossless. Invalid UTF-8 is encoded as U+FFFD,
    which is lossy. All rows are kept, and the new columns overwrite any with the same names.
    """
    token_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "is_lossless": F.col("decoded") == text_bytes(),
    }
    packed_docs = docs.select(
        "text", F.struct(*columns_except(docs, token_cols)).alias("row")
    )
    encoded_docs = bpe.encode_and_decode(packed_docs, bpe.read_ranks())
    return encoded_docs.withColumns(token_cols).select("row.*", *token_cols)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table. Empty input returns no rows.

    Each stage reads its input from Parquet in the shared scratch directory, so losing an executor
    recomputes only part of the current stage, never an earlier one. Two scratch tables alternate
    as input and output.
    """
    docs = read_table(spark, data_dir, "documents")
    scratch = ScratchSpace(spark)
    *upstream_stages, final_stage = (stage for _, stage in stages)
    for index, stage in enumerate(upstream_stages):
        with scratch_scope(spark):
            docs = scratch.put(f"documents_{index % 2}", stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
