"""Near-duplicate document detection and removal using SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.anchors import build_fingerprint_edges
from freightlens.llm.batches import with_computed_columns
from freightlens.llm.columns import (
    document_key,
    columns_except,
    text_bytes,
    unique_column_name,
)
from freightlens.llm.components import connected_components
from freightlens.workspace import materialize

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 8_192

_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words is a single shingle, and a text with no
    words has fingerprint zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component,
    including the document's own. Fingerprints are deduplicated first, so exact duplicates add no
    comparisons. ``tile_size`` limits the size of the groups a task holds in memory and does not
    affect the result.

    Null and empty texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate input rows each produce an output row. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Columns other than ``doc_id``
    and ``text`` are ignored, and empty input returns no rows.
    """
    fingerprints, representatives = _compute_fingerprints_and_components(
        docs, shingle_words, max_distance, tile_size
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, unchanged.

    Ties between rows with equal or null ids are broken by a content hash.
    """
    _, representatives = _compute_fingerprints_and_components(
        docs, shingle_words, max_distance, TILE_SIZE
    )
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    tiebreaker = F.struct(F.col("text").isNull(), *columns_except(docs, ["text"])).cast(
        "string"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(F.xxhash64(tiebreaker))
    # Spark partially deduplicates rows before the shuffle. With both join keys of exactly the same
    # type, the join reuses the window's partitioning, so the texts are shuffled only once.
    return (
        docs.withColumn(
            key_col, document_key().cast(representatives.schema["leader"].dataType)
        )
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(
            representatives.filter("leads").select(F.col("leader").alias(key_col)),
            key_col,
        )
        .drop(key_col, row_number_col)
    )


def _compute_fingerprints_and_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's fingerprint and each fingerprint's component representative."""
    if shingle_words < 1 or not 0 <= max_distance <= 11:
        raise ValueError("Shingles need a word, and max_distance must be from 0 to 11")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        batch_fingerprints = [
            fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return [np.array(batch_fingerprints, np.uint64).view(np.int64)]

    keyed_docs = docs.select(document_key().alias("key"), "text")
    fingerprints = materialize(
        with_computed_columns(
            keyed_docs, text_bytes(), "fingerprint long", compute_fingerprints
        ).drop("text")
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, tile_size)
    )
    members = components.withColumnRenamed("node", "fingerprint")
    component_min_keys = (
        members.join(distinct_fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first"))
    )
    members_with_min_key = members.join(
        materialize(component_min_keys.toDF("component", "best")), "component"
    )
    min_key = F.coalesce("best", "first")
    representatives = distinct_fingerprints.join(
        members_with_min_key, "fingerprint", "left"
    ).select(
        "fingerprint",
        min_key["key"].alias("leader"),
        (min_key == F.col("first")).alias("leads"),
    )
    return fingerprints, materialize(representatives)
