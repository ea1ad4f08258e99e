"""A quality classifier trained on trusted documents and an unlabelled corpus, with no negatives.

Each document is reduced to a few document-level quality signals. Spark buckets the documents into
a grid over those signals that is independent of corpus size, and the risk is minimised over the
per-cell means and counts. Every document contributes to the fit without being collected to the
driver.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from freightlens.llm.batches import (
    with_computed_columns,
    count_bytes,
    split_lines,
    split_words,
)
from freightlens.llm.columns import text_bytes
from freightlens.llm.pu_blocks import FeatureBlock, fit_blocks, total
from freightlens.llm.pu_learning import estimate_class_prior, minimise_non_negative_risk
from freightlens.llm.quality_rules import (
    SYMBOLS,
    compute_ngram_coverage,
    repeated_lines,
)
from freightlens.workspace import materialize

# Maximum number of grid cells per block. Larger cell tables stay on the executors.
MAX_CELLS = 1 << 15

# Character classes whose relative frequency in a text is used as a signal.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": SYMBOLS + b"=\\^_{}~",
    "punctuation": b".,;:",
    "exclamations": b"!?",
}
SIGNALS = (
    *_CHARACTER_CLASSES,
    "length",
    "word_length",
    "short_words",
    "reused_words",
    "line_breaks",
    "repeated_3grams",
    "repeated_8grams",
    "repeated_lines",
)

# Signals are quantised to integers of this many bits so that sums do not depend on row order.
_SIGNAL_BITS = 10
_GRID_BITS = 5
_MIN_SPREAD = 30.0


@dataclass(frozen=True)
class QualityModel:
    """A linear model on each signal's signed and absolute deviation from the trusted mean."""

    class_prior: float
    centres: tuple[float, ...]
    spreads: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, signals: Column) -> Column:
        """Return a score from 0 to 1, where 0.5 or more means likely high quality."""
        scaling_params = enumerate(zip(self.centres, self.spreads, strict=True))
        deviations = [
            F.asinh((signals[i] - mean) / scale) for i, (mean, scale) in scaling_params
        ]
        terms = zip(
            [F.lit(1.0), *deviations, *map(F.abs, deviations)],
            self.weights,
            strict=True,
        )
        return 1 / (1 + F.exp(-sum(feature * weight for feature, weight in terms)))


def with_signals(docs_df: DataFrame) -> DataFrame:
    """Add a ``signals`` array with the ``SIGNALS`` of each row's ``text``, without a shuffle.

    Null text is treated as empty and yields all-zero signals. Text is never truncated, and
    identical texts get identical signals and scores. Empty input returns no rows. Other columns
    are preserved, including nulls, except that an existing ``signals`` column is replaced.
    """
    return with_computed_columns(
        docs_df, text_bytes(), "signals array<int>", _compute_features
    )


def fit_quality_model(
    trusted_df: DataFrame, corpus_df: DataFrame, max_cells: int = MAX_CELLS
) -> QualityModel:
    """Fit a model on the ``signals`` of all trusted documents and an unlabelled corpus.

    The trusted documents should be representative of the corpus's high-quality documents and may
    overlap with them. Rows are not deduplicated. Each input is scanned once. If either is empty,
    every score is 0.5. With more than ``max_cells`` grid cells, the same fit runs on the executors,
    using one Spark job per iteration.
    """
    cells_df = materialize(_aggregate_grid_cells(trusted_df, corpus_df))
    num_cells, *totals = cells_df.agg(
        F.count("*"), F.sum("trusted"), F.sum("unlabelled")
    ).first()
    if not all(totals):
        return QualityModel(0.5, centres=(), spreads=(), weights=(0.0,))
    if num_cells <= max_cells:
        return _fit_from_cell_means(
            [_build_feature_block(sorted(cells_df.collect()), 0)], np.array(totals)
        )
    return _fit_from_cell_means(
        _build_block_rdd(cells_df, num_cells, max_cells), np.array(totals)
    )


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``signals`` column (see ``with_signals``) and the model's ``quality`` score."""
    return with_signals(docs_df).withColumn("quality", model.score(F.col("signals")))


def _aggregate_grid_cells(trusted_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Aggregate ``trusted`` and ``unlabelled`` counts and mean signals by grid ``cell``."""
    combined_df = trusted_df.select("signals", F.lit(True).alias("is_trusted")).union(
        corpus_df.select("signals", F.lit(False))
    )
    signals = [F.col("signals")[i] for i in range(len(SIGNALS))]
    cell_key = F.xxhash64(
        *(F.shiftright(signal, _SIGNAL_BITS - _GRID_BITS) for signal in signals)
    )
    return combined_df.groupBy(cell_key.alias("cell")).agg(
        F.count_if("is_trusted").alias("trusted"),
        F.count_if(~F.col("is_trusted")).alias("unlabelled"),
        *(F.avg(signal).alias(name) for signal, name in zip(signals, SIGNALS)),
    )


def _build_feature_block(cells: Sequence[Row], first_row: int) -> FeatureBlock:
    _, positive_counts, unlabelled_counts, *means = zip(*cells)
    return FeatureBlock(
        np.column_stack(means),
        np.array([positive_counts, unlabelled_counts]),
        first_row,
    )


def _build_block_rdd(cells_df: DataFrame, num_cells: int, max_cells: int) -> RDD:
    def build_blocks(indexed_rows: Iterator[tuple[Row, int]]) -> Iterator[FeatureBlock]:
        for batch in batched(indexed_rows, max_cells):
            rows, indices = zip(*batch)
            yield _build_feature_block(rows, indices[0])

    num_partitions = min(
        math.ceil(num_cells / max_cells),
        cells_df.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = cells_df.repartitionByRange(
        num_partitions, "cell"
    ).sortWithinPartitions("cell")
    return sorted_df.rdd.zipWithIndex().mapPartitions(build_blocks)


def _fit_from_cell_means(
    cell_means: RDD | list[FeatureBlock], totals: np.ndarray
) -> QualityModel:
    """Fit on per-cell mean signals, given as a single in-memory block or an RDD of blocks."""
    trusted_means = (
        total(cell_means, lambda block: block.counts[0] @ block.features) / totals[0]
    )
    sum_squares = total(
        cell_means,
        lambda block: block.counts[0] @ (block.features - trusted_means) ** 2,
    )
    scales = np.sqrt(sum_squares / totals[0]) + _MIN_SPREAD

    def transform_features(block: FeatureBlock) -> FeatureBlock:
        deviations = np.arcsinh((block.features - trusted_means) / scales)
        features = np.column_stack(
            [np.ones(len(deviations)), deviations, np.abs(deviations)]
        )
        return block._replace(features=features)

    if isinstance(cell_means, RDD):
        blocks = cell_means.map(transform_features).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            prior, weights = fit_blocks(blocks, totals, 1 + 2 * len(SIGNALS))
        finally:
            blocks.unpersist()
    else:
        features, counts, _ = transform_features(*cell_means)
        prior = estimate_class_prior(features, *counts)
        weights = minimise_non_negative_risk(features, *counts, prior)
    return QualityModel(
        prior, *(tuple(values.tolist()) for values in (trusted_means, scales, weights))
    )


def _compute_features(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = words.lengths()
    word_count = words.total()
    per_word = 1 / np.maximum(word_count, 1)
    per_char = 1 / np.maximum(words.total(word_lengths), 1)
    coverage = compute_ngram_coverage(words, [1, 3, 8])
    signals = {
        # The square root improves resolution for the small fractions typical of ordinary text.
        **{
            name: np.sqrt(count_bytes(texts, chars) * per_char)
            for name, chars in _CHARACTER_CLASSES.items()
        },
        "length": np.log1p(pc.binary_length(texts).to_numpy()) / 16,
        "word_length": words.total(word_lengths) * per_word / 16,
        "short_words": words.total(at=word_lengths <= 3) * per_word,
        "reused_words": coverage[1].words * per_word,
        "line_breaks": lines.total() * per_word,
        "repeated_3grams": coverage[3].characters * per_char,
        "repeated_8grams": coverage[8].characters * per_char,
        "repeated_lines": repeated_lines(lines)[1],
    }
    scaled_signals = np.column_stack([signals[name] for name in SIGNALS]).clip(0, 1) * (
        2**_SIGNAL_BITS - 1
    )
    offsets = np.arange(len(texts) + 1) * len(SIGNALS)
    return [
        pa.ListArray.from_arrays(
            offsets, scaled_signals.round().astype(np.int32).ravel()
        )
    ]
