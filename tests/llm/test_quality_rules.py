import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from freightlens.llm.quality_rules import QualityRules, apply_quality_rules
from freightlens.llm.queries import evaluate_quality_rules
from tests.builders import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    line_chars = sum(map(len, lines))
    word_chars = sum(map(len, words))

    def find_repeated_positions(n):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        return {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }

    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_repeated_positions(3)),
        "base_failed": len(words) < 50
        or 100 * len(find_repeated_positions(3)) > 50 * len(words),
        "line_coverage": (line_chars - sum(map(len, set(lines)))) / max(line_chars, 1),
        **{
            f"ngram_{n}_coverage": sum(
                len(words[i]) for i in find_repeated_positions(n)
            )
            / max(word_chars, 1)
            for n in (4, 6, 8, 10)
        },
    }


def assert_metrics_match_brute_force(row, text):
    expected = brute_force_metrics(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_metrics_match_brute_force(spark):
    rng, parts = random.Random(0), [
        "a",
        "A",
        "bé",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        generate_text(1, 200_000) + generate_text(1, 500),
        "x " * 60,
    ]
    rows = records(
        apply_quality_rules(documents(spark, texts, [None] * len(texts)).coalesce(2))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert_metrics_match_brute_force(row, row["text"])


def test_rules_reject_violations_and_accept_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(100)]
    long_words = " ".join(f"extraordinarily{n}" for n in range(10))
    texts = [
        " ".join(unique_words[:50]),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:60] + unique_words[:21]),
        " | ".join(unique_words),
        " ".join([long_words, *unique_words, long_words]),
        " ".join(unique_words) + f"\n{'x' * 150}" * 3,
    ]
    evaluated_df = apply_quality_rules(documents(spark, texts))
    results = collect_by_key(evaluated_df, "doc_id", "broken_rules", "kept")
    assert results[0] == ([], True)
    assert results[1] == (["too_short"], False)
    assert "repeated_words" in results[2][0]
    assert results[3] == (["symbols"], False)
    assert results[4] == ([f"repeated_{n}grams" for n in (4, 6, 8, 10)], False)
    assert results[5] == (["repeated_lines"], False)

    half_repeated_df = documents(
        spark, [" ".join(unique_words[:60] + unique_words[:20])]
    )
    assert (
        apply_quality_rules(half_repeated_df, QualityRules(max_ngram_coverage={}))
        .first()
        .kept
    )


def test_overwrites_conflicting_columns_and_handles_empty_table(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1)]), "N_WORDS", "Kept"
    )
    assert collect_by_key(apply_quality_rules(docs), "key", "n_words", "kept") == {
        "mine": (80, True)
    }
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_brute_force_metrics_and_sample_labels(spark, small_tables):
    texts = load_texts(small_tables)
    rows = {
        row["doc_id"]: row
        for row in records(evaluate_quality_rules(spark, small_tables))
    }
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert_metrics_match_brute_force(rows[doc_id], text)
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    label_matches = [
        rows[label["doc_id"]]["kept"] == bool(label["quality"])
        for label in labels
        if rows[label["doc_id"]]["n_words"] >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
