"""Queries that run the text operators on the documents, labels, benchmark and pages tables.

Large outputs, such as token ids, are reduced to digests so that two runs can be compared. The
operators themselves return the full texts, tokens and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import bpe, pii
from freightlens.llm.archive_reader import read_records, resolve_revisits
from freightlens.llm.archive_writer import PAGE_ID_FIELD, write_packages
from freightlens.llm.columns import text_bytes
from freightlens.llm.decontamination import find_contamination
from freightlens.llm.html_text import extract_main_text
from freightlens.llm.pii_labelers import UNAMBIGUOUS_KINDS, PII_KINDS
from freightlens.llm.quality_model import fit_quality_model, with_signals
from freightlens.llm.quality_rules import apply_quality_rules
from freightlens.llm.simhash import find_near_duplicate_groups
from freightlens.llm.substring_dedup import remove_repeated_passages
from freightlens.llm.toxicity import fit_toxicity_model, score_toxicity
from freightlens.tables import EXPORT_TIME
from freightlens.workspace import materialize, new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, bpe.read_ranks(vocabulary)).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``is_certain`` spans."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("pii_spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(certain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    # Materialize the candidates: finding them dominates runtime, and they are far smaller than the texts.
    candidates_df = materialize(
        docs.select("doc_id", pii.candidate_spans().alias("candidates"))
    )
    model = pii.fit_span_model(candidates_df, candidates="candidates")
    return pii.detect_pii(candidates_df, model, candidates="candidates").select(
        "doc_id",
        *map(count_spans, UNAMBIGUOUS_KINDS),
        _sha256(_format_spans(certain_spans)).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _build_predictions(
        score_toxicity(docs, model), F.col("toxicity"), is_held_out
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated_docs = apply_quality_rules(docs)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    coverage_cols = [
        name for name in evaluated_docs.columns if name.endswith("_coverage")
    ]
    broken_rules = F.concat_ws(",", "broken_rules").alias("broken_rules")
    return evaluated_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", *coverage_cols, broken_rules
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes.

    A passage is removed if it matches at least 50 consecutive bytes of an earlier document.
    """
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels with one third held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    corpus = materialize(with_signals(docs).select("doc_id", "signals"))
    positive_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & (F.col("quality") == 1)
    )
    model = fit_quality_model(corpus.join(positive_labels, "doc_id", "semi"), corpus)
    return _build_predictions(corpus, model.score(F.col("signals")), is_held_out)


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, its position and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page, read the packages back and return each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, output_dir or new_scratch_path(spark, "archive"), EXPORT_TIME
    )
    records = materialize(
        read_records(packages)
        .withColumn("page_id", F.col("headers")[PAGE_ID_FIELD.lower()].cast("long"))
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("payload")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site's template and boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_predictions(
    docs: DataFrame, score: Column, is_held_out: Column
) -> DataFrame:
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind and then by start."""

    def to_sortable_struct(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "label"
        )
        return F.struct(
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]), span["start"], label
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
    )


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
