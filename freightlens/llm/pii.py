"""Detect and mask PII with weak supervision, using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. The first
pass counts each combination of votes and span features in the corpus; the size of that table is
bounded by the labelers, not the data. Expectation-maximisation (EM) on those counts estimates each
labeler's accuracy, and the resulting soft labels train a logistic span classifier. The second pass
applies the classifier. No text is shuffled, and materializing ``candidate_spans`` lets both passes
share a single scan of the text.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import (
    bind_once,
    named,
    prefix_scan,
    sanitize_text,
    with_struct_fields,
)
from freightlens.llm.logistic import fit_logistic, sigmoid
from freightlens.llm.pii_labelers import (
    DETECTORS,
    PRIOR_ACCURACY,
    SpanDetector,
    Mention,
    extract_digit_runs,
    votes,
)

_CONTEXT_CHARS = 40

# Span features (``traits``) are the detector, length and digit ratio. The last two use four bins.
_NUM_BINS = 4
_NUM_SPAN_FEATURES = len(DETECTORS) + 2 * _NUM_BINS

# A labeler's prior accuracy carries the same weight as this many observed votes.
_PRIOR_PSEUDOCOUNT = 20
_ACCURACY_RANGE = (0.55, 0.99)
_EM_ITERATIONS = 200

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the classifier weights for votes and span features."""

    accuracies: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        terms = F.concat(
            F.zip_with(
                candidate["votes"], F.lit(self.vote_weights), lambda vote, w: vote * w
            ),
            F.transform(
                candidate["traits"], lambda feature: F.lit(self.trait_weights)[feature]
            ),
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def candidate_spans() -> Column:
    """Extract candidate spans from a row's ``text``, with the labeler votes for each."""
    return _extract_candidates(sanitize_text())


def fit_span_model(docs: DataFrame, candidates: str | None = None) -> SpanModel:
    """Fit a model to the votes on all candidates in the ``text`` of ``docs``; no labels are needed.

    If there are no candidates, as with empty input, the labelers keep their prior accuracies.
    ``candidates`` may name a precomputed ``candidate_spans`` column to use instead of the text.
    """
    spans = docs.select(F.inline(_resolve_candidates(candidates)))
    patterns = sorted(spans.groupBy("votes", "traits").count().collect())
    vote_matrix = np.array([row.votes for row in patterns]).reshape(
        -1, len(PRIOR_ACCURACY)
    )
    counts = np.array([row["count"] for row in patterns], float)
    accuracies, soft_labels = estimate_accuracies(vote_matrix, counts)

    features = np.zeros((len(patterns), _NUM_SPAN_FEATURES))
    for indicators, row in zip(features, patterns, strict=True):
        indicators[row.traits] = 1
    # Where the corpus has no examples, the classifier falls back to the weighted vote.
    prior = np.append(_logit(accuracies), np.zeros(_NUM_SPAN_FEATURES))
    weights = fit_logistic(
        np.hstack([vote_matrix, features]), soft_labels, counts, prior
    ).tolist()
    accuracy_by_labeler = dict(zip(PRIOR_ACCURACY, accuracies.tolist(), strict=True))
    return SpanModel(
        accuracy_by_labeler, weights[: len(accuracies)], weights[len(accuracies) :]
    )


def estimate_accuracies(
    vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability of each row of votes using EM.

    Assumes that labelers make independent errors and do better than chance when they don't abstain.
    """
    accuracies = prior = np.array(list(PRIOR_ACCURACY.values()))
    total_votes = counts @ (vote_matrix != 0) + _PRIOR_PSEUDOCOUNT
    for _ in range(_EM_ITERATIONS):
        pii_counts = counts * sigmoid(vote_matrix @ _logit(accuracies))
        correct_votes = pii_counts @ (vote_matrix > 0) + (counts - pii_counts) @ (
            vote_matrix < 0
        )
        accuracies = np.clip(
            (correct_votes + _PRIOR_PSEUDOCOUNT * prior) / total_votes, *_ACCURACY_RANGE
        )
    return accuracies, sigmoid(vote_matrix @ _logit(accuracies))


def detect_pii(
    docs: DataFrame, model: SpanModel, candidates: str | None = None
) -> DataFrame:
    """Add a ``pii_spans`` column with the PII found in each row's ``text``, ordered by position.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``
    and ``is_certain``. Well-formed emails, IPv4 addresses, card numbers and international phone
    numbers are certain and always included, even if they overlap. Other spans are included if their
    probability exceeds 0.5 and no earlier span contains them. Spans with the same start are ordered
    certain first, then longest first.

    Null and empty texts have no spans, and texts of any length are searched in full. Rows are
    processed independently, so duplicate rows get identical spans and empty input produces no rows.
    Other columns pass through, including nulls, but an existing ``pii_spans`` column is replaced.

    ``candidates`` may name a precomputed ``candidate_spans`` column to use instead of the text.
    """
    spans = _select_pii_spans(model, _resolve_candidates(candidates))
    return with_struct_fields(docs, F.struct(spans.alias("pii_spans")), ["pii_spans"])


def mask_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask. Texts without spans, including nulls, and all other
    columns are unchanged.
    """
    masked = bind_once(
        _select_pii_spans(model, candidate_spans()),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(spans)).otherwise(
            F.col("text")
        ),
    )
    return docs.withColumn("text", masked)


def _resolve_candidates(candidates: str | None) -> Column:
    return named(candidates) if candidates else candidate_spans()


def _extract_candidates(text: Column) -> Column:
    def extract_from_text(text: Column) -> Column:
        def run_all_detectors(digit_runs: Column) -> Column:
            span_arrays = (
                _run_detector(i, text, digit_runs) for i in range(len(DETECTORS))
            )
            return F.flatten(F.array_compact(F.array(*span_arrays)))

        return bind_once(extract_digit_runs(text), run_all_detectors)

    return bind_once(text, extract_from_text)


def _run_detector(detector_index: int, text: Column, digit_runs: Column) -> Column:
    """Return one detector's candidate spans, or null if there are none.

    Offsets are the cumulative sum of the match and gap lengths.
    """
    detector = DETECTORS[detector_index]

    def build_candidate(mention: Mention, end: Column) -> Column:
        labeler_votes = votes(detector, mention)
        length = F.length(mention.value)
        digit_ratio = F.regexp_count(mention.value, F.lit("[0-9]")) / length
        features = [
            F.lit(detector_index),
            len(DETECTORS) + _bin_index(length / 8),
            len(DETECTORS) + _NUM_BINS + _bin_index(digit_ratio * _NUM_BINS),
        ]
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            (end - length).alias("start"),
            end.alias("end"),
            (
                labeler_votes["regex_format"] > 0 if detector.certain else F.lit(False)
            ).alias("is_certain"),
            F.array(*(labeler_votes[labeler] for labeler in PRIOR_ACCURACY)).alias(
                "votes"
            ),
            F.array(*features).alias("traits"),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(i: Column) -> Mention:
            context_chars = F.lit(_CONTEXT_CHARS)
            return Mention(
                values[i],
                F.right(gaps[i], context_chars),
                F.left(gaps[i + 1], context_chars),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        end_offsets = prefix_scan(offset_deltas, operator.add)
        return F.transform(
            end_offsets, lambda end, i: build_candidate(build_mention(i), end)
        )

    def to_spans_or_null(values: Column) -> Column:
        spans = bind_once(
            F.split(text, detector.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, spans)

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return F.when(
        _passes_prefilter(detector, text, digit_runs),
        bind_once(matches, to_spans_or_null),
    )


def _passes_prefilter(
    detector: SpanDetector, text: Column, digit_runs: Column
) -> Column:
    """Check whether the detector could match the text, running the cheapest test first."""
    condition = digit_runs.rlike(detector.digits) if detector.digits else F.lit(True)
    if detector.signs:
        condition &= reduce(operator.or_, map(text.contains, detector.signs.split()))
    if detector.hint:
        condition &= text.rlike(detector.hint)
    return condition


def _bin_index(value: Column) -> Column:
    return F.least(value, F.lit(_NUM_BINS - 1)).cast("int")


def _select_pii_spans(model: SpanModel, candidates: Column) -> Column:
    def score_candidate(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name)
            for name in ("kind", "start", "end", "is_certain")
        )
        return F.struct(*fields, model.probability(candidate).alias("probability"))

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], ~span["is_certain"], -span["end"], span.alias("span")
        )

    def drop_contained(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["is_certain"]
            | (span["end"] > _previous_max_end(max_ends, i)),
        )

    scored = F.transform(candidates, score_candidate)
    accepted = F.filter(
        scored, lambda span: span["is_certain"] | (span["probability"] > 0.5)
    )
    sorted_spans = F.sort_array(F.transform(accepted, add_sort_key))["span"]
    return bind_once(
        sorted_spans,
        lambda spans: bind_once(
            _running_max_end(spans), lambda max_ends: drop_contained(spans, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets, for spans sorted by position."""
    return prefix_scan(spans["end"], F.greatest)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return F.coalesce(F.get(max_ends, index - 1), F.lit(0))


def _mask_spans(spans: Column) -> Column:
    """Return the text with the given spans masked.

    Slicing a string requires a scan from its start, so slices are taken from the UTF-32 bytes.
    """

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            start = _previous_max_end(max_ends, i)
            mask = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= start, F.concat(slice_text(start, span["start"]), mask)
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return bind_once(
        F.encode(sanitize_text(), "UTF-32"),
        lambda utf32_bytes: bind_once(
            _running_max_end(spans),
            lambda max_ends: build_masked_text(utf32_bytes, max_ends),
        ),
    )


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
