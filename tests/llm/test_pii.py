"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.llm import pii
from freightlens.llm.pii_labelers import (
    UNAMBIGUOUS_KINDS,
    DETECTORS,
    PRIOR_ACCURACY,
    extract_digit_runs,
)
from freightlens.llm.queries import personal_data
from freightlens.workspace import materialize
from tests.builders import collect_by_key, get_executed_plan, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)

MASKING_CASES = {
    "😀 Write to jo.doe@mail.example.com.": "😀 Write to [EMAIL].",
    "﻿at 10.0.0.1﻿ and +1 (944) 555-6250": "﻿at [IP]﻿ and [PHONE]",
    "pay 4111 1111 1111 1111 now": "pay [CARD] now",
    "1.2.3.4@a.example": "[EMAIL]",
    "jo [at] example [dot] com": "[EMAIL]",
    "call me on 415-555-0132": "call me on [PHONE]",
    "client 2001:db8::8a2e:370:7334 left": "client [IP] left",
    "her SSN is 219-09-9999": "her SSN is [SSN]",
    "IBAN DE89 3704 0044 0532 0130 00, please": "IBAN [IBAN], please",
    "born on 1984-03-02": "born on [BIRTH_DATE]",
    "she lives at 12 Juniper Hollow Road": "she lives at [ADDRESS]",
    'password = "hunter2hunter2"': 'password = "[SECRET]"',
    "ask Dr. Quillfeather or Maria Schmidt": "ask Dr. [NAME] or [NAME]",
}
NON_PII_TEXTS = [
    "released on 1984-03-02 under the Apache License in New York",
    "version 1.2.3.400, order 415-555-0132, serial 4111 1111 1111 1112",
    "commit: 3f2a9c1d77e0 and x = 20240101",
]


def passes_luhn(digits):
    terms = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def find_validated_pii_spans(text):
    extract_digits = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        documents(spark, [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS])
    )


def test_unambiguous_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    parts = [
        *"..@@+-  (é😀a",
        "0",
        "17",
        "255",
        "256",
        "0000000000001",
        ".1.1",
        "4111 1111",
        "b.c",
    ]
    texts = ["".join(rng.choices(parts, k=120)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        *EDGE_CASE_TEXTS,
    ]
    rows = records(pii.detect_pii(documents(spark, texts), model))
    assert len(rows) == len(texts)
    for row in rows:
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in row["pii_spans"]
            if s["is_certain"]
        ]
        assert sorted(actual) == sorted(find_validated_pii_spans(row["text"]))
    assert {
        span[0] for text in texts for span in find_validated_pii_spans(text)
    } == set(UNAMBIGUOUS_KINDS)


def test_masks_pii_and_preserves_other_text(spark, model):
    long_cases = {
        "a" * 300_000 + " @ " + "7" * 300_000: "a" * 300_000 + " @ " + "7" * 300_000,
        "é a@b.example " * 20_000: "é [EMAIL] " * 20_000,
        "a@" + "b." * 100_000: "[EMAIL].",
    }
    expected = {
        **MASKING_CASES,
        **long_cases,
        **{text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, generate_text(1)]},
    }
    texts = [*expected, *MASKING_CASES]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "pii_spans", "votes"
    )
    masked_df = pii.mask_pii(docs.coalesce(1), model)
    assert masked_df.columns == docs.columns
    assert [row["text"] for row in records(masked_df)] == [
        expected[text] for text in texts
    ]


def prefilter_condition(finder):
    return pii._passes_prefilter(
        finder, F.col("text"), extract_digit_runs(F.col("text"))
    )


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    samples = [
        *MASKING_CASES,
        *NON_PII_TEXTS,
        "1.2.1984",
        "01/2/1984",
        "(030) 1234.567",
        "ghp_" + "z" * 20,
    ]
    samples += ["Señora. Ñu", "Mr Ed", "A𐐨 𐐀b", "Ann B. Cole"]
    texts = list(samples)
    for sample in samples * 200:
        position = rng.randrange(len(sample))
        edit = rng.choice([*" ./-:(7Aa\n𐐨", ""])
        texts.append(sample[:position] + edit + sample[position + rng.randrange(2) :])
    count_exprs = []
    for detector in DETECTORS:
        is_match = F.col("text").rlike(detector.pattern)
        count_exprs.append(
            F.array(
                F.count_if(is_match),
                F.count_if(is_match & prefilter_condition(detector)),
            )
        )
    for match_count, prefiltered_match_count in (
        documents(spark, texts).agg(*count_exprs).first()
    ):
        assert match_count == prefiltered_match_count > 0


def test_prefilter_skips_plain_numbers_and_sentence_initial_capitals(spark):
    docs = documents(spark, ["It weighs 3.5kg. That is item 7, not 1-2! Nothing more."])
    assert not any(docs.select(*map(prefilter_condition, DETECTORS)).first())


def test_materialized_candidates_yield_same_model_and_spans_as_raw_text(spark, model):
    texts = [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, [i % 3 or None for i in range(len(texts))])
    candidates_df = materialize(docs.withColumn("found", pii.candidate_spans()))
    assert pii.fit_span_model(candidates_df.drop("text"), candidates="found") == model

    detected_df = pii.detect_pii(
        candidates_df.union(candidates_df), model, candidates="found"
    )
    comparison_df = pii.detect_pii(
        detected_df.withColumnRenamed("pii_spans", "from_store"), model
    )
    rows = records(comparison_df.select("from_store", "pii_spans"))
    assert len(rows) == 2 * len(texts)
    assert all(row["from_store"] == row["pii_spans"] for row in rows)


def test_query_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert personal_data(spark, str(tmp_path)).collect() == []


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.6, 0.95, 0.7, 0.9, 0.65, 0.8, 0.97, 0.75])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 8)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    estimates, probabilities = pii.estimate_accuracies(votes, np.ones(len(votes)))
    assert estimates == pytest.approx(accuracies, abs=0.02)
    weighted_vote = np.sign(probabilities - 0.5)
    majority_vote = np.sign(votes.sum(axis=1) + 0.1)
    assert np.mean(weighted_vote == true_labels.ravel()) > np.mean(
        majority_vote == true_labels.ravel()
    )


def test_empty_table_keeps_prior_accuracies(spark):
    empty_df = documents(spark, [])
    prior_model = pii.fit_span_model(empty_df)
    assert prior_model.accuracies == pytest.approx(PRIOR_ACCURACY)
    assert pii.detect_pii(empty_df, prior_model).collect() == []


def test_query_lists_unambiguous_and_inferred_spans_without_python_udfs(
    spark, small_tables
):
    result = personal_data(spark, small_tables)
    rows = collect_by_key(result, "doc_id", *result.columns[1:])
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result))
    assert "regexp_extract_all" not in get_executed_plan(result)
    assert not any("documents.parquet" in file for file in result.inputFiles())
    texts = load_texts(small_tables)
    docs_with_inferred_spans = 0
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        *counts, digest, reported_spans = rows[doc_id]
        expected_spans = [
            ":".join(map(str, span)) for span in find_validated_pii_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in UNAMBIGUOUS_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in expected_spans
        ] == expected_spans
        has_inferred_spans = reported_spans != ",".join(expected_spans)
        assert not has_inferred_spans or re.search("(?i)AKIA|password|token", text)
        docs_with_inferred_spans += has_inferred_spans
    assert docs_with_inferred_spans > 0
