"""LLM corpus pipeline: filter, deduplicate, decontaminate, mask PII and tokenize documents."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import stages

STAGES = [
    ("quality_rules", stages.filter_by_quality),
    ("simhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("pii_masking", stages.mask_personal_data),
    ("bpe_encoding", stages.tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass every stage, with masked text and token IDs."""
    return stages.run_stages(spark, STAGES, sf_dir)
