import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freightlens.llm import bpe
from tests.builders import collect_by_key, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(0, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    # The email address is synthetic test data.
    long_text = generate_text(1, 30_000)
    pii_text = f"{generate_text(2)} jo@mail.example.com"
    texts = [
        long_text,
        f"{long_text} more",
        pii_text,
        pii_text,
        f"{generate_text(3)} {BENCHMARK_ITEM}",
        "spam " * 99,
        generate_text(4),
    ]
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS], [1, 2, 3, 3, 4, 5, None, *range(10, 18)]
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long")),
        "kept",
        "row",
        "fingerprint",
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    result = corpus_pipeline.run_pipeline(spark, folder)
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "is_lossless"]
    rows = records(bpe.decode(result, bpe.read_ranks()))
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=str) == [
        (1, long_text),
        (3, f"{generate_text(2)} [EMAIL]"),
        (None, generate_text(4)),
    ]
    for row in rows:
        assert row["decoded"].decode() == row["text"] and row["is_lossless"]
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["text"]),
            len(row["token_ids"]),
        )
        assert row["kept"] == row["row"] == row["fingerprint"] == row["key"] == "mine"


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [generate_text(1)] * 2),
        ("simhash_near_dedup", [None, *EDGE_CASE_TEXTS[3:], generate_text(1)]),
        (
            "benchmark_decontamination",
            [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1)],
        ),
        ("pii_masking", [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1)]),
        ("bpe_encoding", [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1)]),
    ],
)
def test_each_stage_handles_edge_cases_and_duplicates_in_isolation(
    spark, folder, name, kept
):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1)],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.lit(None).cast("long"))
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert sorted((row.text for row in result.collect()), key=str) == sorted(
        kept, key=str
    )


def test_tokenization_stage_flags_lossy_round_trips(spark, folder):
    # The last row is deliberately invalid UTF-8.
    raw_df = create_df(
        spark, "doc_id long, text binary", [(0, None), (1, b"fine"), (2, b"cut \xc3")]
    )
    docs = raw_df.withColumn("text", F.col("text").cast("string"))
    _, tokenize = corpus_pipeline.STAGES[-1]
    result = tokenize(
        spark, with_conflicting_columns(docs, "decoded", "Is_Lossless"), folder
    )
    assert collect_by_key(result, "doc_id", "is_lossless", "decoded") == {
        0: (True, "mine"),
        1: (True, "mine"),
        2: (False, "mine"),
    }


def test_pipeline_handles_empty_table(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
