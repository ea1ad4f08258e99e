"""Heuristic quality rules that flag short, repetitive and symbol-heavy documents."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.batches import (
    TextSegments,
    with_computed_columns,
    count_bytes,
    mix64,
    split_lines,
    split_words,
)
from freightlens.llm.columns import text_bytes

SYMBOLS = b"#*$%&|<>"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. A metric exactly at its threshold passes.

    ``max_ngram_coverage`` maps each n-gram length to the maximum fraction of word characters
    covered by repeated n-grams. Every occurrence counts, including the first, so a passage that
    makes up 20% of a text and appears twice gives a coverage of 0.4.
    """

    min_words: int = 50
    max_repeated_words: float = 0.5
    max_symbols_per_word: float = 0.25
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.5, 6: 0.46, 8: 0.43, 10: 0.4}
    )

    def base_breaches(self) -> dict[str, Column]:
        """Return the violation conditions for the word-count rules, keyed by rule name."""
        word_count = F.col("n_words")
        return {
            "too_short": word_count < self.min_words,
            "repeated_words": F.col("n_repeat_words")
            > self.max_repeated_words * word_count,
        }

    def breaches(self) -> dict[str, Column]:
        """Return the violation conditions for all rules, keyed by rule name."""
        return {
            **self.base_breaches(),
            "symbols": F.col("n_symbols")
            > self.max_symbols_per_word * F.col("n_words"),
            "repeated_lines": F.col("line_coverage") > self.max_line_coverage,
            **{
                f"repeated_{n}grams": F.col(f"ngram_{n}_coverage") > threshold
                for n, threshold in sorted(self.max_ngram_coverage.items())
            },
        }


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each row's ``text`` and evaluate the rules, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. The following columns are added:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line, and ``line_coverage``: their
      fraction of the characters in non-blank lines
    - ``n_repeat_words``: words covered by 3-grams that occur more than once
    - ``ngram_<n>_coverage`` for each n-gram length configured in the rules
    - ``broken_rules``, ``base_failed`` (a word-count rule failed) and ``kept`` (all rules passed)

    Null text is treated as empty: its metrics are zero and it fails as too short. Text is never
    truncated. Rows are evaluated independently, so duplicates get identical results and empty input
    returns no rows. Other columns are preserved, including nulls, unless an added column has the
    same name.
    """
    lengths = sorted(rules.max_ngram_coverage)
    coverage_cols = ["line_coverage", *(f"ngram_{n}_coverage" for n in lengths)]
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in coverage_cols),
        ]
    )
    metrics_df = with_computed_columns(
        docs_df, text_bytes(), schema, partial(_compute_metrics, lengths=lengths)
    )
    failed_rules = _true_condition_names(rules.breaches())
    return metrics_df.withColumns(
        {
            "broken_rules": failed_rules,
            "base_failed": F.size(_true_condition_names(rules.base_breaches())) > 0,
            "kept": F.size(failed_rules) == 0,
        }
    )


class NgramCoverage(NamedTuple):
    """Per-text counts of the words and characters covered by repeated n-grams of one length."""

    words: np.ndarray
    characters: np.ndarray


def compute_ngram_coverage(
    words: TextSegments, lengths: Sequence[int]
) -> dict[int, NgramCoverage]:
    """Compute repeated n-gram coverage for each n-gram length in ``lengths``."""
    char_offsets = np.concatenate([[0], np.cumsum(words.lengths())])
    coverage = {}
    for n, starts in zip(range(1, max(lengths) + 1), _find_repeated_ngrams(words)):
        if n in lengths:
            # Clip each n-gram at the start of the next to avoid double-counting overlapping words.
            ends = np.minimum(starts + n, np.append(starts[1:], len(words.owners)))
            char_counts = char_offsets[ends] - char_offsets[starts]
            coverage[n] = NgramCoverage(
                words.total(ends - starts, starts), words.total(char_counts, starts)
            )
    return coverage


def repeated_lines(lines: TextSegments) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text count and character fraction of lines that duplicate an earlier line."""
    is_duplicate = np.ones(len(lines.owners), bool)
    is_duplicate[np.unique(lines.identities(), return_index=True)[1]] = False
    lengths = lines.lengths()
    char_fraction = lines.total(lengths[is_duplicate], is_duplicate) / np.maximum(
        lines.total(lengths), 1
    )
    return lines.total(at=is_duplicate), char_fraction


def _find_repeated_ngrams(words: TextSegments) -> Iterator[np.ndarray]:
    """Yield the start indices of n-grams repeated within their text, for n = 1, 2, ...

    Each iteration extends a polynomial rolling hash by one word. A repeated n-gram must have a
    repeated prefix, so candidates in ordinary text are pruned after a few iterations.
    """
    word_hashes = mix64(words.identities() + 1)
    text_ends = np.cumsum(words.total())[words.owners]
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    n = 1
    while True:
        order = np.argsort(hashes)
        duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order[duplicate_indices]] = is_repeated[
            order[duplicate_indices + 1]
        ] = True
        yield starts[is_repeated]
        can_extend = is_repeated & (starts + n < text_ends[starts])
        starts = starts[can_extend]
        hashes = hashes[can_extend] * _HASH_BASE + word_hashes[starts + n]
        n += 1


def _compute_metrics(texts: pa.Array, lengths: Sequence[int]) -> list[np.ndarray]:
    words = split_words(texts)
    word_chars = words.total(words.lengths())
    coverage = compute_ngram_coverage(words, [3, *lengths])
    n_dup_lines, line_coverage = repeated_lines(split_lines(texts))
    return [
        words.total(),
        word_chars,
        count_bytes(texts, SYMBOLS),
        n_dup_lines,
        coverage[3].words,
        line_coverage,
        *(coverage[n].characters / np.maximum(word_chars, 1) for n in lengths),
    ]


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
