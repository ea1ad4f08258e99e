"""Exact substring deduplication: remove passages that also occur in an earlier document.

This is a distributed merge sort of suffixes. A task sorts the sampled suffixes of a block of text
and sends one front-coded run to each bucket. Each bucket merges its runs with loser trees into its
partition of the suffix array and longest common prefix (LCP) array, where duplicates are adjacent.
If there are too many buckets for a block to produce runs of a useful size, the runs are merged in
multiple levels.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.batches import with_computed_columns, mix64
from freightlens.llm.columns import text_bytes, unique_column_name
from freightlens.llm.loser_tree import FixedWidthStrings, merge_runs
from freightlens.llm.suffix_runs import SUFFIX_DTYPE, SuffixSampler, TextChunk, Suffixes
from freightlens.workspace import materialize_and_release

MATCH_LENGTH = 50
BLOCK_BYTES = 8 << 20
MAX_FAN_OUT = 4_096

# Sample each block in groups of chunks, since periodic text temporarily needs one suffix per byte.
_CHUNKS_PER_BLOCK = 16

# Hot seeds are estimated from a sample, like range partition bounds, and the most frequent are
# sent to every task. This affects only how suffixes are partitioned, never the result.
_SAMPLE_FRACTION = 1 / 64
_MAX_HOT_SEEDS = 1_000_000

# A shuffle record holds a sorted run or, if ``tails`` is null, the fields of known duplicate suffixes.
_SHUFFLE_SCHEMA = "range long, shard long, fields binary, tails binary"
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    length: int = MATCH_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes, before any removal. Matches may overlap but never cross
    document boundaries. Adds ``kept_bytes``, which is binary because a removal can split a
    character, and ``removed_spans``, the maximal removed byte ranges with exclusive ends.
    ``block_bytes`` is the amount of text a task sorts or merges at once; memory use is about 20
    times that. ``max_fan_out`` limits the number of runs per block. Neither affects the result.

    Null texts are treated as empty, and long texts are sorted in overlapping chunks. Matches within
    a text or between rows with the same ``doc_id`` are ignored. Rows with a null id are excluded
    from matching and keep all their bytes. Empty input returns no rows. Other columns pass through
    unless an added column overwrites them.
    """
    if not 2 <= length <= 4_096:
        raise ValueError("The match length must be from 2 to 4,096 bytes")
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_bytes())
    total_bytes, has_variants = (
        docs.groupBy(doc_id)
        .agg(
            F.sum(F.length(text_bytes())).alias("size"),
            (F.min(text_hash) != F.max(text_hash)).alias("varies"),
        )
        .agg(F.zeroifnull(F.sum("size")), F.bool_or("varies"))
        .first()
    )
    # Suffixes need a text hash to identify their source only if an id has several distinct texts.
    variant = text_hash if has_variants else F.lit(0).cast("long")
    doc_key = F.struct(doc_id.alias("doc_id"), variant.alias("variant"))
    texts = docs.select(doc_key.alias("key"), text_bytes().alias("text")).select(
        "key.*", "text"
    )
    texts = texts.filter(F.isnotnull("doc_id"))

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(total_bytes / block_bytes))
    sampler = SuffixSampler(length, n_buckets, crowded=np.empty(0, np.uint64))
    sampler = replace(sampler, crowded=_find_hot_seeds(texts, sampler, block_bytes))

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    repeated_spans = materialize_and_release(
        find_repeated_spans(texts, sampler, block_bytes, max_fan_out)
        .groupBy("doc_id", "variant")
        .agg(F.collect_list("span").alias(spans_col))
        .select(F.struct("doc_id", "variant").alias(key_col), spans_col)
    )
    docs_with_spans = docs.withColumn(key_col, doc_key).join(
        repeated_spans, key_col, "left"
    )
    return with_computed_columns(
        docs_with_spans, F.struct(text_bytes(), spans_col), _RESULT_SCHEMA, _cut
    ).drop(key_col, spans_col)


def find_repeated_spans(
    texts: DataFrame, sampler: SuffixSampler, block_bytes: int, max_fan_out: int
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``span`` (start << 32 | end) rows. Spans may overlap."""
    n_levels = max(1, math.ceil(math.log(sampler.buckets, max_fan_out)))
    fan_out = math.ceil(sampler.buckets ** (1 / n_levels))
    # Each level routes records to ranges of ``width`` buckets, with ``width`` shards per range.
    first_width, *merge_widths = [fan_out**level for level in reversed(range(n_levels))]

    # Sort the input so that a retried task builds the same blocks and emits the same records.
    shuffle_records = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        partial(_sort_blocks, sampler, block_bytes, first_width), _SHUFFLE_SCHEMA
    )
    for width in merge_widths:
        shuffle_records = shuffle_records.groupBy("range", "shard").applyInArrow(
            _make_merge_step(sampler, width), _SHUFFLE_SCHEMA
        )

    def find_bucket_spans(records: pa.Table) -> pa.Table:
        suffixes, known_duplicates = _merge(sampler, records)
        duplicates = np.concatenate(
            [known_duplicates, _find_repeated_windows(suffixes, sampler.length)]
        )
        anchors = duplicates["anchor"].astype(np.int64)
        starts = anchors - duplicates["max_lead"]
        ends = anchors + duplicates["extent"] - duplicates["min_lead"] + sampler.length
        key_arrays = {name: duplicates[name].copy() for name in ("doc_id", "variant")}
        return pa.table({**key_arrays, "span": starts << 32 | ends})

    return shuffle_records.groupBy("range").applyInArrow(
        find_bucket_spans, "doc_id long, variant long, span long"
    )


def _find_hot_seeds(
    texts: DataFrame, sampler: SuffixSampler, block_bytes: int
) -> np.ndarray:
    """Return the hashes of seeds that are each estimated to fill over a quarter of a bucket."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _pieces(batches, sampler.length, block_bytes):
            suffixes, hashes = sampler.sample(chunks)
            _, unique_indices = np.unique(
                FixedWidthStrings(suffixes.rows).values, return_index=True
            )
            yield pa.record_batch({"seed": hashes[unique_indices].view(np.int64)})

    suffixes_per_bucket = 2 * block_bytes / (sampler.max_lead + 2)
    hot_seeds = (
        texts.sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(extract_seeds, "seed long")
        .groupBy("seed")
        .count()
        .filter(F.col("count") > max(1, _SAMPLE_FRACTION * suffixes_per_bucket / 4))
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_SEEDS)
    )
    return hot_seeds.toArrow()["seed"].to_numpy().view(np.uint64)


def _pieces(
    batches: Iterable[pa.RecordBatch], length: int, block_bytes: int
) -> Iterator[list[TextChunk]]:
    """Yield size-bounded groups of text chunks, with each window contained in exactly one chunk.

    Consecutive duplicate rows are skipped because they add no new windows.
    """
    chunks = []
    buffered_bytes = 0
    target_bytes = math.ceil(block_bytes / _CHUNKS_PER_BLOCK)
    stride = math.ceil(target_bytes / 4)
    previous_key = None
    for batch in batches:
        doc_keys = zip(
            batch["doc_id"].to_pylist(), batch["variant"].to_pylist(), strict=True
        )
        for doc_key, text_scalar in zip(doc_keys, batch["text"], strict=True):
            if doc_key == previous_key:
                continue
            text, previous_key = text_scalar.as_py(), doc_key
            for offset in range(0, len(text) - length + 1, stride):
                data = text[offset : offset + stride + length - 1]
                chunks.append(TextChunk(*doc_key, offset, data))
                buffered_bytes += len(data)
                if buffered_bytes >= target_bytes:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _sort_blocks(
    sampler: SuffixSampler,
    block_bytes: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_groups = _pieces(batches, sampler.length, block_bytes)
    for block in batched(chunk_groups, _CHUNKS_PER_BLOCK):
        first_chunk = block[0][0]
        shard_key = mix64(
            np.array([first_chunk.doc_id ^ first_chunk.offset]).view(np.uint64)
        ).item()
        yield from _partition_runs(
            sampler,
            _sort_suffixes(sampler, block),
            np.empty(0, SUFFIX_DTYPE),
            width,
            shard_key,
        )


def _sort_suffixes(
    sampler: SuffixSampler, block: Iterable[list[TextChunk]]
) -> Suffixes:
    suffixes = Suffixes(
        *map(np.concatenate, zip(*(sampler.sample(chunks)[0] for chunks in block)))
    )
    suffixes = suffixes.take(np.argsort(FixedWidthStrings(suffixes.rows).values))
    order = np.arange(len(suffixes.rows))
    suffixes.fields["prefix"] = FixedWidthStrings(suffixes.rows).adjacent_prefixes(
        order
    )
    return suffixes


def _make_merge_step(sampler: SuffixSampler, width: int):
    def merge_and_partition(records: pa.Table) -> pa.Table:
        shard_key = records["shard"][0].as_py()
        return pa.Table.from_batches(
            _partition_runs(sampler, *_merge(sampler, records), width, shard_key)
        )

    return merge_and_partition


def _partition_runs(
    sampler: SuffixSampler,
    suffixes: Suffixes,
    known_duplicates: np.ndarray,
    width: int,
    shard_key: int,
) -> Iterator[pa.RecordBatch]:
    """Partition sorted suffixes into one run per range of ``width`` buckets.

    Among identical suffixes, only those from the earliest document stay in the runs. The rest are
    duplicates regardless of the remaining data and are emitted separately, so even a passage found
    in a third of the corpus causes no bucket skew.
    """

    def build_shuffle_record(
        bucket_range: int, fields: bytes, tails: bytes | None
    ) -> pa.RecordBatch:
        columns = [
            [bucket_range],
            [shard_key % width],
            [fields],
            pa.array([tails], pa.binary()),
        ]
        return pa.record_batch(columns, names=["range", "shard", "fields", "tails"])

    fields = suffixes.fields
    is_group_start = fields["prefix"] < suffixes.rows.shape[1]
    for lead_field in ("min_lead", "max_lead"):
        is_group_start[1:] |= fields[lead_field][1:] != fields[lead_field][:-1]
    is_duplicate = _is_above_group_min(fields["doc_id"], is_group_start)
    known_duplicates = np.concatenate([known_duplicates, fields[is_duplicate]])
    yield build_shuffle_record(
        shard_key % math.ceil(sampler.buckets / width),
        zstandard.compress(known_duplicates),
        None,
    )

    remaining_indices = np.flatnonzero(~is_duplicate)
    range_ids = fields["bucket"][remaining_indices] // width
    order = np.argsort(range_ids, kind="stable")
    bucket_ranges, starts = np.unique(range_ids[order], return_index=True)
    runs = np.split(remaining_indices[order], starts)[1:]
    for bucket_range, run in zip(bucket_ranges.tolist(), runs, strict=True):
        yield build_shuffle_record(bucket_range, *sampler.encode(suffixes.take(run)))


def _merge(sampler: SuffixSampler, records: pa.Table) -> tuple[Suffixes, np.ndarray]:
    """Merge all runs and return the sorted suffixes and the fields of known duplicates."""
    payloads = list(
        zip(records["fields"].to_pylist(), records["tails"].to_pylist(), strict=True)
    )
    duplicate_bytes = b"".join(
        zstandard.decompress(fields) for fields, tails in payloads if tails is None
    )
    merged = Suffixes(
        np.empty((0, sampler.length + sampler.max_lead), "u1"),
        np.empty(0, SUFFIX_DTYPE),
    )
    if runs := [(fields, tails) for fields, tails in payloads if tails is not None]:
        suffixes, run_sizes = sampler.decode(runs)
        order, lcp = merge_runs(
            FixedWidthStrings(suffixes.rows), suffixes.fields["prefix"], run_sizes
        )
        merged = suffixes.take(order)
        merged.fields["prefix"] = lcp
    return merged, np.frombuffer(duplicate_bytes, SUFFIX_DTYPE)


def _find_repeated_windows(suffixes: Suffixes, length: int) -> np.ndarray:
    """Return the fields of sorted suffixes with repeated windows, narrowing the leads to match.

    Two windows with the same lead are equal if their suffixes share ``length - lead`` bytes and the
    preceding ``lead`` bytes match. All windows of a suffix overlap, so its first and last repeated
    windows cover exactly the same bytes as all of its repeated windows combined.
    """
    forward_lcp = np.minimum(suffixes.fields["prefix"], length)
    candidate_indices = np.flatnonzero(
        _max_neighbour_lcp(forward_lcp) + suffixes.fields["max_lead"] >= length
    )
    if not len(candidate_indices):
        return np.empty(0, SUFFIX_DTYPE)
    forward_lcp = np.minimum.reduceat(
        forward_lcp[: candidate_indices[-1] + 1],
        np.append(0, candidate_indices[:-1] + 1),
    )
    rows, fields = suffixes.take(candidate_indices)

    reversed_context = FixedWidthStrings(rows[:, : length - 1 : -1])
    order = np.argsort(reversed_context.values)
    backward_lcp = reversed_context.adjacent_prefixes(order)
    backward_ranks = np.argsort(order)

    doc_ids = fields["doc_id"].copy()
    min_leads = np.maximum(fields["min_lead"], length - _max_neighbour_lcp(forward_lcp))
    max_leads = np.minimum(
        fields["max_lead"], _max_neighbour_lcp(backward_lcp)[backward_ranks]
    )
    first_leads = np.full(len(rows), length)
    last_leads = np.full(len(rows), -1)
    for lead in range(reversed_context.width + 1):
        active_indices = np.flatnonzero((min_leads <= lead) & (lead <= max_leads))
        forward_groups = np.cumsum(forward_lcp < length - lead)
        backward_groups = np.cumsum(backward_lcp < lead)
        window_keys = (
            forward_groups[active_indices] << 32
            | backward_groups[backward_ranks[active_indices]]
        )
        order = np.argsort(window_keys)
        active_indices = active_indices[order]
        duplicate_indices = active_indices[
            _is_above_group_min(
                doc_ids[active_indices], np.diff(window_keys[order], prepend=-1) != 0
            )
        ]
        first_leads[duplicate_indices], last_leads[duplicate_indices] = (
            np.minimum(first_leads[duplicate_indices], lead),
            lead,
        )
    fields["min_lead"], fields["max_lead"] = first_leads, last_leads
    return fields[last_leads >= 0]


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each sorted string shares with any other."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _is_above_group_min(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the ids greater than their group's minimum."""
    min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
    return doc_ids > min_ids[np.cumsum(is_group_start) - 1]


def _cut(marked: pa.StructArray) -> tuple[list, list]:
    kept_bytes, removed_spans = [], []
    for text, spans in zip(marked.field(0).to_pylist(), marked.field(1), strict=True):
        starts = ends = []
        if spans.is_valid:
            packed_spans = np.sort(spans.values.to_numpy())
            span_starts = packed_spans >> 32
            running_max_end = np.maximum.accumulate(packed_spans & 0xFFFFFFFF)
            is_group_start = np.append(True, span_starts[1:] > running_max_end[:-1])
            starts, ends = (
                span_starts[is_group_start].tolist(),
                running_max_end[np.roll(is_group_start, -1)].tolist(),
            )
        kept_bytes.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
        removed_spans.append(list(zip(starts, ends, strict=True)))
    return kept_bytes, removed_spans
