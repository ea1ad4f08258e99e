import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightlens.llm.loser_tree import FixedWidthStrings, merge_runs
from freightlens.llm.queries import find_repeated_passages
from freightlens.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_spans,
)
from freightlens.llm.suffix_runs import SuffixSampler, TextChunk
from tests.builders import collect_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    """Return the kept bytes and removed spans for each (id, text) by indexing every byte window."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (data[offset : offset + length], doc_id)
            for offset in range(len(data) - length + 1)
        )
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + length]] < doc_id
            ):
                removal_mask[offset : offset + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((kept_bytes, [(run[0], run[-1] + 1) for run in runs]))
    return results


def assert_matches_brute_force(docs, length=50, **options):
    rows = records(remove_repeated_passages(docs, length, **options))
    assert len(rows) == docs.count()
    actual = [
        (
            row["kept_bytes"],
            [(span["start"], span["end"]) for span in row["removed_spans"]],
        )
        for row in rows
    ]
    assert actual == brute_force_dedup(
        [(row["doc_id"], row["text"]) for row in rows], length
    )


def generate_overlapping_texts(seed, count=60):
    """Generate texts by joining substrings of a shared source, each close to the match length."""
    rng = random.Random(seed)
    source = generate_text(seed, 400)
    starts_per_text = [
        rng.choices(range(len(source)), k=rng.randint(0, 6)) for _ in range(count)
    ]
    return [
        "".join(source[start : start + rng.randint(30, 70)] for start in starts)
        for starts in starts_per_text
    ]


def build_sorted_runs(runs):
    rows = np.array([list(string) for run in runs for string in sorted(run)], np.uint8)
    strings = FixedWidthStrings(rows)
    prefix_lengths = strings.adjacent_prefixes(np.arange(len(rows)))
    prefix_lengths[np.cumsum([0, *map(len, runs[:-1])])] = 0
    return strings, prefix_lengths, [len(run) for run in runs]


@settings(deadline=None, max_examples=60)
@given(st.randoms(), st.integers(1, 9), st.integers(1, 30))
def test_loser_tree_merge_returns_sorted_order_and_common_prefix_lengths(
    rng, run_count, width
):
    rng = random.Random(rng.random())
    generate_string = lambda: bytes(rng.choices([0, 1, 255], [8, 1, 1], k=width))
    runs = [
        [generate_string() for _ in range(rng.randint(1, 150))]
        for _ in range(run_count)
    ]
    flattened = [string for run in runs for string in sorted(run)]
    order, prefix_lengths = merge_runs(*build_sorted_runs(runs))
    merged = [flattened[i] for i in order]
    assert sorted(order) == list(range(len(flattened)))
    assert merged == sorted(flattened)
    assert list(prefix_lengths[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def test_loser_tree_merge_skips_known_prefixes():
    rng = random.Random(1)
    runs = [[b"x" * 200 + rng.randbytes(8) for _ in range(500)] for _ in range(8)]
    strings, prefix_lengths, sizes = build_sorted_runs(runs)
    original_common_prefix = strings.common_prefix
    equal_bytes_read = []

    def common_prefix_spy(a, b, known=0):
        common_lengths = original_common_prefix(a, b, known)
        equal_bytes_read.append(int((common_lengths - known).sum()))
        return common_lengths

    strings.common_prefix = common_prefix_spy
    merge_runs(strings, prefix_lengths, sizes)
    # A naive merge would read the 200-byte prefix in each of a string's three comparisons.
    assert sum(equal_bytes_read) < 20 * sum(sizes)


def test_front_coded_runs_round_trip():
    sampler = SuffixSampler(50, 1, np.empty(0, np.uint64))
    texts = [text.encode() for text in generate_overlapping_texts(3) if len(text) >= 50]
    suffixes, _ = sampler.sample(
        [TextChunk(n, 0, 0, text) for n, text in enumerate(texts)]
    )
    window_counts = suffixes.fields["max_lead"] - suffixes.fields["min_lead"] + 1
    assert window_counts.sum() == sum(len(text) - 49 for text in texts)

    suffixes = suffixes.take(np.argsort(FixedWidthStrings(suffixes.rows).values))
    runs = np.split(np.arange(len(suffixes.rows)), [7])
    decoded, sizes = sampler.decode(
        [sampler.encode(suffixes.take(run)) for run in runs]
    )
    assert sizes == [7, len(suffixes.rows) - 7]
    assert (decoded.rows == suffixes.rows).all()
    assert (decoded.fields["anchor"] == suffixes.fields["anchor"]).all()
    assert decoded.fields["prefix"].max() >= sampler.seed_length


def test_periodic_text_needs_only_a_few_suffixes():
    chunks = [TextChunk(0, 0, 0, b"a" * 100_000), TextChunk(1, 0, 0, b"spam " * 20_000)]
    assert len(SuffixSampler(50, 1, np.empty(0, np.uint64)).sample(chunks)[0].rows) <= 4


def test_removes_only_full_length_matches_and_keeps_copy_with_lowest_doc_id(spark):
    passage = "".join(chr(48 + n) for n in range(50))
    docs = documents(
        spark, [f"!{passage}!", f"#{passage}#", f"${passage[:49]}$"], ids=[7, -3, 9]
    )
    assert collect_by_key(remove_repeated_passages(docs), "doc_id", "kept_bytes") == {
        -3: f"#{passage}#".encode(),
        7: b"!!",
        9: f"${passage[:49]}$".encode(),
    }


@pytest.mark.parametrize(
    "length, options",
    [
        (50, {}),
        (50, {"block_bytes": 400, "max_fan_out": 3}),
        (9, {}),
        (2, {}),
        (64, {}),
    ],
)
def test_overlapping_substrings_match_brute_force_regardless_of_sort_partitioning(
    spark, length, options
):
    assert_matches_brute_force(
        documents(spark, generate_overlapping_texts(length)).repartition(3),
        length,
        **options,
    )


def test_periodic_text_and_zero_bytes_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("\0a", [20, 1], k=rng.randint(40, 150))) for _ in range(40)
    ]
    assert_matches_brute_force(
        documents(spark, [*texts, "ab" * 300, "ba" * 25, "a" * 49, "a" * 999])
    )


def test_redistributing_skewed_seeds_does_not_change_results(spark):
    texts = generate_overlapping_texts(8)
    chunks = [TextChunk(0, 0, 0, text.encode()) for text in texts if len(text) >= 50]
    seeds = np.unique(SuffixSampler(50, 5, np.empty(0, np.uint64)).sample(chunks)[1])
    docs = documents(spark, texts).select(
        "doc_id", F.lit(0).cast("long").alias("variant"), F.col("text").cast("binary")
    )
    removed_offsets = {
        (row["doc_id"], offset)
        for row in records(
            find_repeated_spans(docs, SuffixSampler(50, 5, seeds[::2]), 2_000, 100)
        )
        for offset in range(row["span"] >> 32, row["span"] & 0xFFFFFFFF)
    }
    expected = enumerate(brute_force_dedup(list(enumerate(texts)), 50))
    assert removed_offsets == {
        (doc_id, offset)
        for doc_id, (_, spans) in expected
        for span in spans
        for offset in range(*span)
    }


def test_handles_edge_case_texts_long_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[::-1] + long_text[999:5_000],
        short_text,
        short_text,
        short_text + long_text[:80],
        short_text,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, 30, 30, 30, None]
    assert_matches_brute_force(documents(spark, texts, ids), block_bytes=200_000)


def test_preserves_other_columns_and_handles_empty_table(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1)] * 2), "variant", "KEPT_BYTES"
    )
    result = remove_repeated_passages(docs)
    assert collect_by_key(result, "doc_id", "kept_bytes", "spans", "key")[1] == (
        b"",
        "mine",
        "mine",
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_counts_and_digests_match_brute_force(spark, tiny_tables):
    texts = load_texts(tiny_tables)
    expected = {}
    for (doc_id, text), (kept_bytes, spans) in zip(
        texts.items(), brute_force_dedup(list(texts.items()), 50)
    ):
        num_bytes = len(text.encode())
        expected[doc_id] = (
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    result = find_repeated_passages(spark, tiny_tables)
    assert (
        collect_by_key(
            result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
