import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from freightlens.llm.decontamination import (
    FULL_WEIGHT,
    MatchRule,
    drop_contaminated,
    find_contamination,
    build_hamming_index,
    find_matching_windows,
    join_within_radius,
)
from freightlens.llm.queries import detect_benchmark_contamination
from tests.builders import get_executed_plan, create_df, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    count = max(len(words) - width + 1, 1) if words else 0
    return [tuple(words[start : start + width]) for start in range(count)]


def brute_force_similarities(texts, items):
    """Return the highest window similarity per (document, item) pair, if it is at least 0.8."""
    item_freq = Counter(
        shingle for item in set(items) for shingle in set(shingles(item))
    )
    weight = lambda counts: sum(
        n * math.ceil(FULL_WEIGHT / item_freq[s] ** 0.5) for s, n in counts.items()
    )
    similarities = {}
    for item_id, item_shingles in enumerate(map(Counter, map(shingles, items))):
        width = max(map(len, item_shingles), default=5)
        for doc_id, doc_shingles in enumerate(shingles(text, width) for text in texts):
            for start in range(
                max(len(doc_shingles) - item_shingles.total(), 0) + 1
                if item_shingles
                else 0
            ):
                window = Counter(doc_shingles[start : start + item_shingles.total()])
                score = weight(window & item_shingles) / (
                    weight(item_shingles)
                    + FULL_WEIGHT * (window - item_shingles).total()
                )
                if score >= similarities.get((doc_id, item_id), 0.8):
                    similarities[doc_id, item_id] = score
    return similarities


def collect_similarities(matches):
    return {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in records(matches)
    }


@pytest.mark.parametrize("radius", [0, 6, 17])
def test_hamming_index_finds_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    rule = MatchRule(radius=radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    random_mask = lambda: sum(
        1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1))
    )
    windows = {rng.choice(items) ^ random_mask() for _ in range(500)}

    def create_fingerprint_df(column, fingerprints):
        df = create_df(
            spark, f"{column} long", [(bits - 2**63,) for bits in fingerprints]
        )
        return df.withColumn("size", F.lit(1))

    index = build_hamming_index(create_fingerprint_df("item_print", items), rule)
    pairs = join_within_radius(
        create_fingerprint_df("window_print", windows), index, rule
    ).collect()
    assert sorted(
        (row.window_print + 2**63, row.item_print + 2**63) for row in pairs
    ) == sorted(
        (bits, item)
        for bits in windows
        for item in items
        if (bits ^ item).bit_count() <= radius
    )


def test_near_duplicate_similarities_match_brute_force(spark):
    rng = random.Random(1)
    template = "which of the following statements is the most accurate"
    items = [generate_text(n, 15 + 9 * n) for n in range(8)] + [
        f"{template} {generate_text(n, 9)}" for n in (8, 9)
    ]
    items += ["again and again and " * 6, "Two words", *EDGE_CASE_TEXTS[:3]]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        f"{generate_text(50)} {template} {generate_text(51)}",
        "again and " * 5,
    ]
    for seed in range(120):
        words = rng.choice(items[:12]).split()
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randint(0, 1)] = ["Changed,"] * rng.randint(
                0, 1
            )
        padding = [
            generate_text(100 + seed + offset, rng.choice([0, 3, 40]))
            for offset in (0, 500)
        ]
        texts.append(f"{padding[0]} {'  '.join(words).upper()}!\n{padding[1]}")
    expected = brute_force_similarities(texts, items)
    assert (
        collect_similarities(
            find_contamination(documents(spark, texts), benchmark(spark, items))
        )
        == expected
    )
    assert 20 < sum(score < 1 for score in expected.values()) < len(expected) < 120


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    words = "alpha beta gamma delta epsilon".split()
    items = benchmark(spark, [" ".join(words[:count]) for count in range(1, 6)])
    texts = [
        f"{generate_text(1, 30)} Alpha, beta gamma DELTA epsilon {generate_text(2)}",
        f"{generate_text(3, 10)} alpha beta",
        "alpha beta gamma",
        f"alphabet beta gamma {generate_text(4)}",
    ]
    docs = documents(spark, texts)
    assert sorted(map(tuple, find_contamination(docs, items).collect())) == [
        (doc_id, item_id, 1.0, start)
        for doc_id, num_matches, start in [(0, 5, 30), (1, 2, 10), (2, 3, 0)]
        for item_id in range(num_matches)
    ]
    assert [row.doc_id for row in drop_contaminated(docs, items).collect()] == [3]


def test_handles_long_texts_ties_and_null_or_duplicate_ids(spark):
    item = generate_text(1, 20)
    texts = [
        f"{generate_text(2, 100_000)} {(item + ' ') * 300}",
        item,
        item,
        item,
        generate_text(3),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, None, 2, 2, 2]), "item_id", "words"
    )
    items = with_conflicting_columns(
        benchmark(spark, [item] * 3, [7, 7, None]), "doc_id", "token"
    )
    assert sorted(map(tuple, find_contamination(docs, items).collect()), key=str) == [
        (doc_id, item_id, 1.0, start)
        for doc_id, start in [(1, 100_000), (2, 0), (None, 0)]
        for item_id in (7, None)
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert [(row.doc_id, row.text) for row in clean_docs.collect()] == [
        (2, generate_text(3))
    ]


def test_duplicates_are_fingerprinted_once_without_python_udfs_and_all_reported(spark):
    item = generate_text(1, 20)
    docs = documents(
        spark, [f"{generate_text(2)} {item}"] * 500 + [generate_text(3)]
    ).repartition(7)
    items = benchmark(spark, [item])
    windows = find_matching_windows(docs, items, MatchRule()).select("start")
    assert sorted(row.start for row in windows.collect()) == [80, 81]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(windows)
    )
    assert collect_similarities(find_contamination(docs, items)) == {
        (doc_id, 0): 1.0 for doc_id in range(500)
    }


def test_empty_tables_have_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [generate_text(1)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
        ).count()
        == 8
    )


def test_query_finds_only_contaminated_pairs_without_python_udfs(spark, small_tables):
    texts = load_texts(small_tables)
    items = load_texts(small_tables, "benchmark", "item_id")
    doc_shingles = {doc_id: set(shingles(text)) for doc_id, text in texts.items()}
    overlap_ratios = {
        (doc_id, item_id): len(item_shingles & doc_shingles[doc_id])
        / len(item_shingles)
        for item_id, item_shingles in (
            (n, set(shingles(item))) for n, item in items.items()
        )
        for doc_id in texts
    }
    result = detect_benchmark_contamination(spark, small_tables)
    matched_pairs = set(collect_similarities(result))
    assert (
        set()
        < {pair for pair, ratio in overlap_ratios.items() if ratio == 1}
        <= matched_pairs
    )
    assert all(overlap_ratios[pair] >= 0.8 for pair in matched_pairs)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result)
    )
