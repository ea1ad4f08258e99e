import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from freightlens.llm.pu_learning import estimate_class_prior, minimise_non_negative_risk
from freightlens.llm.quality_model import fit_quality_model, score_quality, with_signals
from freightlens.llm.queries import quality_scores, toxicity_scores
from freightlens.llm.toxicity import (
    extract_distinct_windows,
    fit_toxicity_model,
    score_toxicity,
)
from tests.builders import collect_by_key, create_df, records
from tests.conftest import get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Insults made up for the tests.
INSULTS = ["grobnik", "snarfwit", "Blughead!", "muckzard", "dreckling"]


def generate_toxic_text(seed, num_words=80):
    return f"{generate_text(seed, num_words)} {' and '.join(random.Random(seed).sample(INSULTS, 2))}"


def generate_low_quality_text(seed):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:60] * 9,
    ]
    return corruptions[seed % 3](generate_text(seed))


def compute_holdout_metrics(
    predictions, data_dir, label_column, holdout_fold, num_folds
):
    """Return the ROC AUC, true positive rate and true negative rate on the holdout fold."""
    rows = collect_by_key(predictions, "doc_id", "held_out", "score", "predicted")
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    for doc_id, (held_out, score, predicted) in rows.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    pairs = [
        (rows[row["doc_id"]][1], row[label_column])
        for row in labels
        if rows[row["doc_id"]][0]
    ]
    pos_scores, neg_scores = (
        np.array([score for score, y in pairs if y == label]) for label in (1, 0)
    )
    return (
        np.mean(pos_scores[:, None] > neg_scores),
        np.mean(pos_scores >= 0.5),
        np.mean(neg_scores < 0.5),
    )


def test_windows_are_distinct_and_do_not_cross_text_boundaries():
    windows = extract_distinct_windows(pa.array(["A b, a B É", "", "one", "x y"]), 2)
    assert sorted(zip(windows.owners, windows.values.to_pylist())) == [
        (0, "a b"),
        (0, "b a"),
        (0, "b é"),
        (3, "x y"),
    ]


def test_toxicity_model_handles_noisy_labels_and_detects_toxicity_anywhere_in_text(
    spark,
):
    docs = documents(
        spark,
        [generate_toxic_text(n) if n % 5 == 0 else generate_text(n) for n in range(600)]
        + [None],
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (600, 0),
    ]
    labels = create_df(spark, "doc_id long, toxic int", label_rows)
    model = fit_toxicity_model(
        with_conflicting_columns(docs, "toxic", "fold"),
        with_conflicting_columns(labels, "text"),
    )
    assert model == fit_toxicity_model(docs.repartition(3), labels)

    toxic = [generate_toxic_text(1_000), generate_toxic_text(1_001, 200_000)]
    clean = [generate_text(1_002), *EDGE_CASE_TEXTS]
    texts = [*toxic, *clean, toxic[0]]
    test_docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "TOXICITY"
    )
    scores = [
        row["toxicity"] for row in records(score_toxicity(test_docs.coalesce(1), model))
    ]
    assert [score >= 0.5 for score in scores] == [text in toxic for text in texts]
    assert scores[0] == scores[-1] and scores[3] == scores[4]


def test_recovers_class_prior_and_decision_boundary_without_negative_labels():
    rng = np.random.default_rng(0)
    points = rng.normal(np.repeat([2.0, 2.0, -2.0], [1_000, 3_000, 7_000]))
    features = np.column_stack([np.ones(len(points)), points])
    positives = (np.arange(len(points)) < 1_000).astype(int)
    prior = estimate_class_prior(features, positives, 1 - positives)
    assert prior == pytest.approx(0.3, abs=0.03)
    weights = minimise_non_negative_risk(features, positives, 1 - positives, prior)
    assert np.mean((features @ weights > 0) == (np.arange(len(points)) < 4_000)) > 0.96


@pytest.mark.parametrize("max_cells", [40, 10_000])
def test_quality_model_detects_low_quality_text_on_coarse_and_fine_grids(
    spark, max_cells
):
    trusted = with_signals(
        documents(spark, [generate_text(n) for n in range(2_000, 3_000)])
    )
    corpus = documents(
        spark,
        [
            generate_low_quality_text(n) if n % 4 == 0 else generate_text(n)
            for n in range(2_000)
        ],
    )
    model = fit_quality_model(trusted, with_signals(corpus), max_cells)
    assert model.class_prior == pytest.approx(0.75, abs=0.05)

    trailing_spam_text = generate_text(3_000) + " buy now!" * 200_000
    texts = [
        generate_text(3_000),
        generate_text(3_000),
        generate_low_quality_text(3_001),
        generate_low_quality_text(3_002),
        generate_low_quality_text(3_003),
        trailing_spam_text,
    ]
    test_docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS], [None] * (len(texts) + len(EDGE_CASE_TEXTS))
    )
    scored = score_quality(
        with_conflicting_columns(test_docs, "Signals", "QUALITY").coalesce(1), model
    )
    scores = [row["quality"] for row in records(scored)]
    assert scores[0] == scores[1] > 0.5 > max(scores[2:6])
    assert all(0 <= score <= 1 for score in scores) and scores[6] == scores[7]


def test_batched_fit_matches_unbatched_fit(spark):
    trusted = with_signals(
        documents(spark, [generate_text(n) for n in range(2_000, 2_300)])
    )
    texts = [
        generate_low_quality_text(n) if n % 4 == 0 else generate_text(n)
        for n in range(600)
    ]
    corpus = with_signals(documents(spark, texts))
    unbatched = fit_quality_model(trusted, corpus)
    batched = fit_quality_model(trusted, corpus, 60)
    for field in ("class_prior", "centres", "spreads", "weights"):
        assert getattr(batched, field) == pytest.approx(
            getattr(unbatched, field), abs=1e-6
        )


def test_models_trained_on_empty_data_score_one_half(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [generate_text(1)])
    toxicity_model = fit_toxicity_model(
        empty_docs, create_df(spark, "doc_id long, toxic int", [])
    )
    quality_model = fit_quality_model(
        with_signals(empty_docs), with_signals(empty_docs)
    )
    assert score_toxicity(single_doc, toxicity_model).first().toxicity == 0.5
    assert score_quality(single_doc, quality_model).first().quality == 0.5
    assert (
        score_quality(
            score_toxicity(empty_docs, toxicity_model), quality_model
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query, label, fold, folds, sample, least",
    [
        (toxicity_scores, "toxic", 0, 5, "sf0.1", (0.97, 0.88, 0.99)),
        (quality_scores, "quality", 1, 3, "sf0.1", (0.99, 0.98, 0.97)),
        (quality_scores, "quality", 1, 3, "sf0.01", (0.98, 0.95, 0.9)),
    ],
)
def test_holdout_metrics_meet_thresholds_on_sample_data(
    spark, query, label, fold, folds, sample, least
):
    data_dir = get_sample_dir(sample)
    metrics = compute_holdout_metrics(
        query(spark, data_dir), data_dir, label, fold, folds
    )
    assert all(np.greater_equal(metrics, least)), metrics
