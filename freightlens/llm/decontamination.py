"""Detect benchmark contamination in documents using only built-in Spark functions.

A SimHash is computed for each document window that has as many shingles as a benchmark item.
Multi-index hashing over the item fingerprints pairs the window with every item within a Hamming
radius, and each candidate pair is verified by its exact weighted shingle similarity.

Fingerprints are restricted to the benchmark vocabulary: a shingle that appears in no item of the
window's size would only add noise. Windows with too few in-vocabulary shingles to reach the
similarity threshold are pruned before fingerprinting. This loses no matches, and clean text is
never shuffled. Exact duplicate texts are deduplicated before the shuffle, so their windows are
fingerprinted once.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.columns import (
    document_key,
    bind_once,
    prefix_scan,
    text_hash,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from freightlens.workspace import materialize

# Weight of a shingle that is unique to one item. The weight decreases as more items share it.
FULL_WEIGHT = 16

# Narrow tables with up to this many rows are broadcast. Larger ones fall back to a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

# A token is a shingle hash with its weight packed into the low bits.
_WEIGHT_BITS = 5


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document window to a benchmark item.

    An exact copy has the same fingerprint as the item. A window with a similarity of 0.8 differs in
    about 7 to 10 of the 64 bits.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17

    def blocks(self) -> list[list[int]]:
        """Return the single-bit masks that make up each index block.

        Two fingerprints within the radius differ by at most one bit in at least one block.
        """
        num_blocks = self.radius // 2 + 1
        return [
            [_to_signed_int64(1 << bit) for bit in range(offset, 64, num_blocks)]
            for offset in range(num_blocks)
        ]


class _BenchmarkIndex(NamedTuple):
    vocabulary: DataFrame
    index: DataFrame
    items: DataFrame
    short_widths: list[int]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best window for each matching ``doc_id`` and ``item_id`` pair.

    Each row has the window's ``similarity`` and zero-based ``start_word``; ties go to the earliest
    window. Words are lowercased runs of letters and digits. Similarity is the weight of the shared
    shingles, counting repeats, divided by the weight of the item's shingles plus the window's
    unmatched shingles, which each get the full weight.

    Null texts and texts without words never match. An item shorter than one shingle is treated as a
    single shorter shingle and matches wherever its words appear consecutively. Texts of any length
    are searched in full, in bounded groups. Duplicate rows count once, null ids are preserved, and
    other columns are ignored. The result is empty if either input is empty.
    """
    best_window = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliness"))
    ).alias("best")
    best_by_text = (
        find_matching_windows(docs, benchmark, rule)
        .groupBy("key", "item_id")
        .agg(best_window)
    )
    return (
        docs.select("doc_id", text_hash().alias("key"))
        .join(_materialize_lookup(best_by_text), "key")
        .groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            F.abs("best.earliness").alias("start_word"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose own text is flagged by ``find_contamination``.

    The remaining rows are returned unchanged, including duplicates.
    """
    join_key = unique_column_name(docs, "key")
    contaminated_keys = (
        find_matching_windows(docs, benchmark, rule)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return docs.join(
        _materialize_lookup(contaminated_keys), text_hash() == F.col(join_key), "anti"
    )


def simhash(tokens: Column) -> Column:
    """Compute a 64-bit SimHash, where each bit is the weighted majority of the token hashes."""

    def fingerprint(weighted_hashes: Column) -> Column:
        def append_bit(bits: Column, bit_index: Column) -> Column:
            weighted_sum = F.aggregate(
                weighted_hashes,
                _long_literal(0),
                lambda acc, x: acc
                + x["weight"] * (2 * F.bit_get(x["hash"], bit_index) - 1),
            )
            return F.shiftleft(bits, 1).bitwiseOR((weighted_sum > 0).cast("long"))

        return F.aggregate(
            F.sequence(F.lit(63), F.lit(0)), _long_literal(0), append_bit
        )

    def to_weighted_hash(token: Column) -> Column:
        return F.struct(
            F.xxhash64(token).alias("hash"), _token_weight(token).alias("weight")
        )

    return bind_once(F.transform(tokens, to_weighted_hash), fingerprint)


def build_hamming_index(items: DataFrame, rule: MatchRule) -> DataFrame:
    """Index each block of ``item_print`` under every ``bits`` value within Hamming distance 1."""
    entries_sql = ", ".join(
        f"struct({block_id} AS block, {_bitwise_or(block)}L AS mask, {flip}L AS flip)"
        for block_id, block in enumerate(rule.blocks())
        for flip in (0, *block)
    )
    bits = F.col("item_print").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask"))
    exploded = items.select("*", F.inline(F.expr(f"array({entries_sql})")))
    return exploded.withColumn("bits", bits).drop("mask", "flip")


def join_within_radius(
    windows: DataFrame, index: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join each ``window_print`` once to every item of equal ``size`` within the Hamming radius."""
    masks = F.array(*(_long_literal(_bitwise_or(block)) for block in rule.blocks()))
    blocks = F.transform(masks, lambda mask: F.col("window_print").bitwiseAND(mask))
    diff_bits = F.col("window_print").bitwiseXOR(F.col("item_print"))
    block_matches = F.transform(
        masks, lambda mask: F.bit_count(diff_bits.bitwiseAND(mask)) <= 1
    )
    return (
        windows.select("*", F.posexplode(blocks).alias("block", "bits"))
        .join(index, ["size", "block", "bits"])
        .filter(F.bit_count(diff_bits) <= rule.radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return verified windows with their text ``key``, ``start``, ``item_id`` and ``similarity``."""
    vocabulary, index, items, short_widths = _build_benchmark_index(benchmark, rule)
    windows = _build_candidate_windows(docs, vocabulary, short_widths, rule)
    candidates = join_within_radius(windows, index, rule).join(items, "item")

    def compute_similarity(shared_tokens: Column) -> Column:
        unmatched_weight = FULL_WEIGHT * (F.col("length") - F.size(shared_tokens))
        return _total_weight(shared_tokens) / (
            _total_weight(F.col("item_tokens")) + unmatched_weight
        )

    score = bind_once(
        F.array_intersect("tokens", "item_tokens"), compute_similarity
    ).alias("similarity")
    scored = with_struct_fields(candidates, F.struct(score), ["similarity"])
    return scored.filter(F.col("similarity") >= rule.min_similarity)


def _build_benchmark_index(benchmark: DataFrame, rule: MatchRule) -> _BenchmarkIndex:
    distinct_items = benchmark.select(
        F.col("item_id").alias("doc_id"), "text"
    ).distinct()
    non_empty_items = distinct_items.filter(F.size(_words()) > 0)
    width = F.least(F.size("words"), F.lit(rule.shingle_words))
    shingles = _explode_shingles(
        non_empty_items, document_key().alias("item"), width, rule
    )
    weight = F.ceil(FULL_WEIGHT / F.sqrt(F.count_distinct("item.text_hash")))
    vocabulary = materialize(
        shingles.groupBy("shingle").agg(
            F.shiftleft("shingle", _WEIGHT_BITS).bitwiseOR(weight).alias("token"),
            F.collect_set("shingle_count").alias("sizes"),
        )
    )
    items = materialize(
        shingles.join(vocabulary, "shingle")
        .groupBy("item", "width")
        .agg(F.collect_list("token").alias("tokens"))
        .select(
            "item",
            "width",
            F.size("tokens").alias("size"),
            simhash(F.col("tokens")).alias("item_print"),
            _number_repeated_tokens(F.col("tokens")).alias("item_tokens"),
        )
    )
    item_count, token_count, widths = items.agg(
        F.count("*"), F.zeroifnull(F.sum("size")), F.collect_set("width")
    ).first()
    index = build_hamming_index(items.drop("item_tokens", "width"), rule)
    item_lookup = items.select(
        "item", F.col("item.doc_id").alias("item_id"), "item_tokens"
    )
    return _BenchmarkIndex(
        _broadcast_if_small(vocabulary, token_count),
        _broadcast_if_small(index, item_count * (64 + len(rule.blocks()))),
        _broadcast_if_small(item_lookup, token_count),
        sorted(set(widths) - {rule.shingle_words}),
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _explode_shingles(
    docs: DataFrame, key: Column, widths: Column, rule: MatchRule
) -> DataFrame:
    """Explode texts into one row per ``shingle`` of ``width`` words, with ``key`` and ``position``.

    ``widths`` yields one or more widths per text. ``shingle_count`` is the number of shingles of
    that width in the text.
    """
    fields = F.struct(key, _words().alias("words"))
    width = F.col("width")
    shingle_count = F.size("words") - width + 1
    words = (
        F.when(width > offset, F.get("words", F.col("position") + offset))
        for offset in range(rule.shingle_words)
    )
    return (
        with_struct_fields(docs, fields, docs.columns)
        .withColumn("width", widths)
        .filter(shingle_count > 0)
        .withColumn("position", F.explode(F.sequence(F.lit(0), shingle_count - 1)))
        .withColumns({"shingle_count": shingle_count, "shingle": F.xxhash64(*words)})
        .drop("words")
    )


def _build_candidate_windows(
    docs: DataFrame, vocabulary: DataFrame, short_widths: list[int], rule: MatchRule
) -> DataFrame:
    """Build item-sized candidate windows with their in-vocabulary ``tokens`` and ``window_print``.

    A window starting at an out-of-vocabulary shingle scores no higher than the next one, so windows
    only start at in-vocabulary shingles. Windows that start in the same tile of ``size`` positions
    are processed together. Tiles are small but expensive to fingerprint, so the partition count is
    set explicitly; AQE would otherwise coalesce them into a few partitions based on byte size.
    """
    size = F.col("size")
    length = F.col("length")
    start = F.col("start")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def tile_index(position: Column) -> Column:
        return F.floor(position / size)

    def can_reach_threshold(column_name: str) -> Column:
        return F.size(column_name) / length >= rule.min_similarity

    widths = F.lit(rule.shingle_words)
    if short_widths:
        widths = F.explode(F.lit([*short_widths, rule.shingle_words]))
    shingle_tile = tile_index(F.col("position"))
    window_starts = F.filter(
        "hits.position", lambda position: tile_index(position) == F.col("tile")
    )
    window_hits = F.filter(
        "hits", lambda hit: hit["position"].between(start, start + size - 1)
    )
    windows = (
        _explode_shingles(docs, text_hash().alias("key"), widths, rule)
        .join(vocabulary, "shingle")
        .withColumn("size", F.explode("sizes"))
        .withColumn("tile", F.explode(F.array(shingle_tile - 1, shingle_tile)))
        .groupBy(
            "key",
            "width",
            "size",
            "tile",
            F.least(size, "shingle_count").alias("length"),
        )
        .agg(F.collect_set(F.struct("position", "token")).alias("hits"))
        .filter(can_reach_threshold("hits"))
        .repartition(num_partitions, "key", "size", "tile")
        .withColumn("start", F.explode(window_starts))
        .select("key", "size", "length", "start", window_hits["token"].alias("tokens"))
        .filter(can_reach_threshold("tokens"))
    )
    tokens = F.col("tokens")
    fields = F.struct(
        simhash(tokens).alias("window_print"),
        _number_repeated_tokens(tokens).alias("tokens"),
    )
    return with_struct_fields(windows, fields, ["tokens"])


def _number_repeated_tokens(tokens: Column) -> Column:
    """Make duplicate tokens distinct so that a set intersection acts as a multiset intersection."""

    def add_occurrence_index(sorted_tokens: Column) -> Column:
        run_starts = F.transform(
            sorted_tokens,
            lambda token, i: F.when(token == F.get(sorted_tokens, i - 1), 0).otherwise(
                i
            ),
        )
        return F.transform(
            prefix_scan(run_starts, F.greatest),
            lambda run_start, i: sorted_tokens[i].bitwiseXOR(
                F.shiftleft(i - run_start, _WEIGHT_BITS)
            ),
        )

    return bind_once(F.sort_array(tokens), add_occurrence_index)


def _token_weight(token: Column) -> Column:
    return token.bitwiseAND((1 << _WEIGHT_BITS) - 1)


def _total_weight(tokens: Column) -> Column:
    return F.aggregate(
        tokens, _long_literal(0), lambda acc, token: acc + _token_weight(token)
    )


def _materialize_lookup(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    return _broadcast_if_small(materialized, materialized.count())


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def _bitwise_or(bits: list[int]) -> int:
    return reduce(operator.or_, bits)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
