import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from freightlens.llm.anchors import AnchorCover, build_fingerprint_edges
from freightlens.llm.components import connected_components
from freightlens.llm.queries import find_near_duplicates
from freightlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.builders import collect_by_key, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d e", "tie " * 9, generate_text(1)]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint((text or "").encode()) == reference_fingerprint(text)


def test_multi_pass_fingerprint_matches_reference():
    text = generate_text(1, 110_000)
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, agreeing_parts", [(0, 1), (2, 0), (4, 0), (4, 1), (4, 2), (7, 0)]
)
def test_fingerprint_probes_a_home_cell_of_each_neighbour(distance, agreeing_parts):
    rng = random.Random(distance)
    cover = AnchorCover(distance, agreeing_parts)
    for _ in range(200):
        value = rng.getrandbits(64)
        index_rows, probe_rows = (
            pa.Table.from_batches(cover.visits(to_signed_int64([simhash]))).to_pylist()
            for simhash in (value, flip_random_bits(value, distance, rng))
        )
        assert {row["cell"] for row in index_rows if row["is_home"]} & {
            row["cell"] for row in probe_rows
        }


def test_cell_size_stays_bounded_as_corpus_grows():
    for corpus_size in (10**5, 10**8, 3 * 10**10):
        assert (
            AnchorCover.sized_for(corpus_size, 4, 4_096).cell_share() * corpus_size
            <= 4_096
        )


@pytest.mark.parametrize("tile_size", [1, 16, 8_192])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, tile_size):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [flip_random_bits(values[0], 2, rng) for _ in range(60)]
    for _ in range(700):
        values.append(flip_random_bits(rng.choice(values), rng.randint(3, 6), rng))
    fingerprints = set(to_signed_int64(values).tolist())
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = build_fingerprint_edges(fingerprints_df, 4, tile_size).distinct().collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(50, 90)]
        + [(200, 200)]
    )
    components = connected_components(create_df(spark, "a long, b long", edges))
    labels = collect_by_key(components, "node", "component")
    assert set(labels) == {*range(41), *range(50, 90), 100}
    assert {labels[n] for n in range(41)} == {labels[0]} != {labels[100]}
    assert {labels[n] for n in range(50, 90)} == {labels[100]}


def test_grouping_handles_empty_texts_null_ids_and_duplicate_rows(spark):
    texts = [
        None,
        "",
        " ",
        generate_text(1),
        generate_text(1).upper().replace("É", "é").replace("Ñ", "ñ"),
    ]
    docs = documents(
        spark,
        [*texts, generate_text(1), generate_text(2)],
        ids=[5, 4, None, 9, 8, 9, None],
    )
    groups = records(
        find_near_duplicate_groups(with_conflicting_columns(docs, "fingerprint"))
    )
    pairs = [(row["doc_id"], row["component_id"]) for row in groups]
    expected = [(5, 4), (4, 4), (None, 4), (9, 8), (8, 8), (9, 8), (None, None)]
    assert sorted(pairs, key=str) == sorted(expected, key=str)
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    long_text = generate_text(1, 3_000)
    texts = [
        long_text,
        long_text + " more",
        long_text,
        generate_text(2),
        generate_text(3),
        generate_text(3),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 2, 1, 1, None, None]), "leader"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_key(deduplicated_df, "text", "doc_id", "key") == {
        long_text: (1, "mine"),
        generate_text(2): (1, "mine"),
        generate_text(3): (None, "mine"),
    }


def test_query_matches_brute_force(spark, tiny_tables):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in load_texts(tiny_tables).items()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 4)
    )
    expected = {
        doc_id: (
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    }
    result = find_near_duplicates(spark, tiny_tables)
    assert collect_by_key(result, "doc_id", "fingerprint", "component_id") == expected
    assert len({component for _, component in expected.values()}) < len(expected)
