"""Toxicity scoring that compares how well two Zstandard dictionaries compress a text's windows.

Most of the text in a toxic document is non-toxic. The toxic dictionary is therefore trained on the
windows (word n-grams) that distinguish toxic documents, and the ordinary dictionary on the most
frequent windows in non-toxic documents. A window is flagged if its compressed size under the toxic
dictionary is both small and lower by a margin than under the ordinary one. Flagged windows are
counted over a grid of these thresholds, and the counts are weighted by a logistic regression fitted
on held-out documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.batches import (
    TextSegments,
    with_computed_columns,
    flatten_bytes,
    split_words,
)
from freightlens.llm.columns import sanitize_text
from freightlens.llm.logistic import fit_logistic, sigmoid
from freightlens.workspace import materialize, scratch_scope

MAX_EXAMPLES = 30_000

# Thresholds for flagging a window, in bytes: the maximum compressed size under the toxic dictionary
# (an exact match takes 3) and the minimum saving relative to the ordinary dictionary.
THRESHOLDS = [(size, margin) for size in (3, 4, 6, 255) for margin in (1, 2, 3, 5)]

_FOLDS = 3
_DICTIONARY_WINDOWS = 12_000
_MAX_TRAINING_WINDOW_CHARS = 64
_WINDOW_CACHE_SIZE = 500_000

# A window is a toxicity marker if its counts reach this log-likelihood ratio, in nats, when this
# proportion of toxic documents is tested against the base rate across windows.
_MIN_EVIDENCE, _MARKER_PRECISION = 5.0, 0.9

# A large intercept feature is barely regularized, so the count features need not absorb the bias.
_CONSTANT = 20.0

# Zstandard stores very short input uncompressed, so append compressible padding to each window.
_PADDING = b"\xff" * 32
_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """The trained dictionaries, the window size in words, and the calibrated feature weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    weights: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    window_words: int = 1,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are
    ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic.
    Without training examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy(sanitize_text().alias("text"))
            .agg(F.max("toxic").cast("int").alias("toxic"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
        )
        windows, counts = _count_windows(examples, window_words)
        total = counts.sum(axis=0)
        scorers = [
            _CompressionScorer(
                *_train_dictionaries(windows, total - held_out), window_words
            )
            for held_out in counts
        ]
        weights = _calibrate(examples, scorers)
    return ToxicityModel(
        *_train_dictionaries(windows, total), window_words, tuple(weights.tolist())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that ``text`` is toxic, without a shuffle.

    Null text is treated as empty and gets the same score as any text with no windows. Texts are
    not truncated, and each distinct window counts once. Identical texts get identical scores, and
    empty input returns no rows. An existing ``toxicity`` column is replaced; all other columns
    pass through unchanged, including nulls.
    """
    scorer = _CompressionScorer(
        model.toxic_dictionary, model.ordinary_dictionary, model.window_words
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid((scorer.evidence(texts) * model.weights).sum(axis=1))]

    return with_computed_columns(docs, sanitize_text(), "toxicity double", score_batch)


def extract_distinct_windows(texts: pa.Array, window_words: int) -> TextSegments:
    """Return each text's distinct ``window_words``-grams, lowercased and without punctuation."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    buffers = [offsets.astype(np.int32), data.tobytes().translate(_SEPARATORS_TO_SPACE)]
    normalized = pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
    words = split_words(normalized)
    ends = np.arange(window_words - 1, len(words.owners))
    starts = np.flatnonzero(words.owners[: len(ends)] == words.owners[ends])
    shifted_words = (words.values.take(starts + shift) for shift in range(window_words))
    windows = TextSegments(
        pc.binary_join_element_wise(*shifted_words, " "),
        words.owners[starts],
        len(texts),
    )
    unique_idx = np.unique(windows.identities(), return_index=True)[1]
    return TextSegments(
        windows.values.take(unique_idx), windows.owners[unique_idx], len(texts)
    )


class _CompressionScorer:
    """Compresses windows with both dictionaries and caches the compressed sizes per task."""

    def __init__(
        self, toxic_dict: bytes, ordinary_dict: bytes, window_words: int
    ) -> None:
        self._dictionaries = (toxic_dict, ordinary_dict)
        self._window_words = window_words
        self._compressors = None
        self._cache: dict[str, tuple[int, int]] = {}

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: an intercept and log window counts, total and per threshold."""
        windows = extract_distinct_windows(texts, self._window_words)
        encoded = pc.dictionary_encode(windows.values)
        get_cached = self._cache.get
        sizes = [
            get_cached(window) or self._sizes(window)
            for window in encoded.dictionary.to_pylist()
        ]
        toxic_sizes, ordinary_sizes = (
            np.array(sizes).reshape(-1, 2)[encoded.indices.to_numpy()].T
        )
        flagged_counts = [
            windows.total(
                at=(toxic_sizes <= max_size) & (ordinary_sizes - toxic_sizes >= margin)
            )
            for max_size, margin in THRESHOLDS
        ]
        intercept = np.full(len(texts), _CONSTANT)
        return np.column_stack(
            [intercept, *np.log1p([windows.total(), *flagged_counts])]
        )

    def _sizes(self, window: str) -> tuple[int, int]:
        if self._compressors is None:
            self._compressors = [
                _make_compressor(dictionary) for dictionary in self._dictionaries
            ]
        data = _encode_utf16(window) + _PADDING
        sizes = tuple(
            [len(compress(data)) - overhead for compress, overhead in self._compressors]
        )
        if len(self._cache) >= _WINDOW_CACHE_SIZE:
            self._cache.clear()
        if len(window) <= _MAX_TRAINING_WINDOW_CHARS:
            self._cache[window] = sizes
        return sizes


def _count_windows(
    examples: DataFrame, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate dictionary windows and their document counts by fold, label and window."""

    def extract_window_lists(texts: pa.Array) -> list[pa.Array]:
        windows = extract_distinct_windows(texts, window_words)
        return [
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(windows.total())), windows.values
            )
        ]

    fold_label_idx = 2 * F.col("fold") + F.col("toxic")
    counts_df = materialize(
        with_computed_columns(
            examples, F.col("text"), "windows array<string>", extract_window_lists
        )
        .select("fold", "toxic", F.explode("windows").alias("window"))
        .filter(F.length("window") <= _MAX_TRAINING_WINDOW_CHARS)
        .groupBy("window")
        .agg(
            F.array(
                *(F.count_if(fold_label_idx == n) for n in range(2 * _FOLDS))
            ).alias("counts"),
            F.sum(2 * F.col("toxic") - 1).alias("surplus"),
        )
    )
    toxic_df, ordinary_df = (
        counts_df.orderBy(direction("surplus"), "window").limit(_DICTIONARY_WINDOWS)
        for direction in (F.desc, F.asc)
    )
    table = toxic_df.union(ordinary_df).distinct().toArrow().sort_by("window")
    counts = pc.list_flatten(table["counts"]).to_numpy().reshape(-1, _FOLDS, 2)
    return table["window"].to_numpy(), counts.transpose(1, 2, 0)


def _train_dictionaries(windows: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Train the toxic and ordinary dictionaries from document counts by label and window."""
    ordinary_counts, toxic_counts = counts
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    log_ratio = toxic_counts * math.log(_MARKER_PRECISION / base_rate)
    log_ratio += ordinary_counts * math.log((1 - _MARKER_PRECISION) / (1 - base_rate))
    marker_idx = np.flatnonzero(
        (log_ratio >= _MIN_EVIDENCE) & (toxic_counts > ordinary_counts)
    )
    ordinary_idx = np.flatnonzero(ordinary_counts > toxic_counts)
    return _train_zstd_dictionary(windows[marker_idx]), _train_zstd_dictionary(
        windows[ordinary_idx]
    )


def _train_zstd_dictionary(windows: Sequence[str]) -> bytes:
    # Duplicate the samples: the trainer keeps only whole segments and would drop the last windows.
    samples = [_encode_utf16(window) for window in windows] * 2
    try:
        dict_size = sum(map(len, samples)) + 1_024
        return zstandard.train_dictionary(
            dict_size, samples, k=1_024, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to a raw content dictionary.
        return bytes(8) + b"".join(samples)


def _make_compressor(dictionary: bytes):
    """Return a compress function for ``dictionary`` and the padding's own compressed size."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=6,
        hash_log=18,
        chain_log=18,
        window_log=21,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return compress, len(compress(_PADDING))


def _encode_utf16(window: str) -> bytes:
    """Encode a window as UTF-16 so that a three-character match saves space in any script."""
    return f" {window} ".encode("utf-16-le")


def _calibrate(
    examples: DataFrame, scorers: Sequence[_CompressionScorer]
) -> np.ndarray:
    """Fit logistic regression weights on out-of-fold features."""

    def compute_out_of_fold_features(rows: pa.StructArray) -> list[list]:
        texts = rows.field("text")
        folds = rows.field("fold").to_numpy()
        features = np.empty((len(rows), 2 + len(THRESHOLDS)))
        for fold in np.unique(folds):
            features[folds == fold] = scorers[fold].evidence(
                texts.filter(folds == fold)
            )
        return [features.tolist()]

    features_df = with_computed_columns(
        examples,
        F.struct("text", "fold"),
        "evidence array<double>",
        compute_out_of_fold_features,
    )
    table = np.array(
        sorted([row.toxic, *row.evidence] for row in features_df.drop("text").collect())
    )
    table = table.reshape(-1, 3 + len(THRESHOLDS))
    return fit_logistic(table[:, 1:], table[:, 0], np.ones(len(table)))
