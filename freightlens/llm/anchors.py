"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

Two fingerprints within distance ``d`` differ by at most ``t = d // 3`` bits in one of their three
bit blocks. A block's anchors are the codewords of the binary Golay code, a perfect covering code:
every 23-bit word is within distance 3 of exactly one codeword, its home anchor. Each fingerprint is
replicated to every anchor within distance ``3 + t``. By the triangle inequality, this includes the
home anchor of every fingerprint within ``t`` bits, so comparing an anchor's home fingerprints with
all fingerprints assigned to it finds every matching pair. Covering all 64 bits at once would need
many thousands of replicas per fingerprint; three blocks need 16 when ``d`` is 4.

Two steps limit group size without losing matches. As the corpus grows, anchors are partitioned into
cells by the bits outside their block, and cells that are still oversized are compared in tiles.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.batches import concat_ranges, mix64
from freightlens.workspace import materialize

# Binary Golay code parameters: length, check bits, covering radius and generator polynomial.
CODE_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
GENERATOR = 0b110001110101

# Bit positions of each block. Blocks are zero-padded to the code length.
BIT_BLOCKS = (range(0, 21), range(21, 42), range(42, 64))

_ANCHOR_BITS = CODE_BITS - CHECK_BITS
_COMPARISON_BATCH_SIZE = 128


class AnchorCover:
    """Assigns fingerprints to cells so that any two within ``max_distance`` bits share a cell.

    When ``agreeing_parts`` is zero, each anchor is one cell. Otherwise the bits outside a block are
    split into ``max_distance + agreeing_parts`` parts. Matching fingerprints agree on at least
    ``agreeing_parts`` of them, so each combination of that many parts, together with their values,
    identifies a cell of the anchor.
    """

    def __init__(self, max_distance: int, agreeing_parts: int = 0) -> None:
        radius = COVERING_RADIUS + max_distance // len(BIT_BLOCKS)
        flips = np.array(
            [
                _bitmask(bits)
                for n in range(radius + 1)
                for bits in combinations(range(CODE_BITS), n)
            ],
            np.uint64,
        )
        # A flip mask maps a word to an anchor if their syndromes match. The first mask for each
        # syndrome gives the home anchor.
        syndromes = _compute_syndromes(flips)
        self._flips = flips[np.argsort(syndromes, kind="stable")]
        self._flip_counts = np.bincount(syndromes)
        self._first_flips = np.cumsum(self._flip_counts) - self._flip_counts
        self._cell_masks = [
            _cell_masks(block, max_distance, agreeing_parts) for block in BIT_BLOCKS
        ]

    @classmethod
    def sized_for(
        cls, num_fingerprints: int, max_distance: int, cell_size: int
    ) -> "AnchorCover":
        """Return the least-replicated cover with an average cell size of at most ``cell_size``."""
        covers = [cls(max_distance)]
        while (
            covers[-1].cell_share() * num_fingerprints > cell_size and len(covers) <= 3
        ):
            covers.append(cls(max_distance, agreeing_parts=len(covers)))
        return covers[-1]

    def cell_share(self) -> float:
        """Return the expected fraction of uniformly distributed fingerprints in one cell."""
        fixed_bits = np.bitwise_count(np.concatenate(self._cell_masks)).mean()
        return self._flip_counts.mean() / 2 ** (_ANCHOR_BITS + fixed_bits)

    def visits(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield cell assignments as batches of ``cell`` (a hash), ``fingerprint``, ``is_home``."""
        for block_index, block in enumerate(BIT_BLOCKS):
            words = (
                fingerprints.view(np.uint64) & np.uint64(_bitmask(block))
            ) >> block.start
            syndromes = _compute_syndromes(words)
            starts = self._first_flips[syndromes]
            counts = self._flip_counts[syndromes]
            flip_indices = concat_ranges(starts, counts)
            anchors = np.repeat(words, counts) ^ self._flips[flip_indices] | np.uint64(
                block_index << CODE_BITS
            )
            replicas = np.repeat(fingerprints, counts)
            is_home = flip_indices == np.repeat(starts, counts)
            for mask in self._cell_masks[block_index]:
                cells = mix64(mix64(anchors) ^ mask) ^ (replicas.view(np.uint64) & mask)
                yield pa.record_batch(
                    {
                        "cell": cells.view(np.int64),
                        "fingerprint": replicas,
                        "is_home": is_home,
                    }
                )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned three times. A tile of n
    fingerprints produces fewer than n edges, regardless of how many pairs match.
    """
    cover = AnchorCover.sized_for(
        fingerprints.count(), max_distance, math.ceil(tile_size / 2)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cover.visits(batch["fingerprint"].to_numpy())

    assignments = fingerprints.select("fingerprint").mapInArrow(
        assign_cells, "cell long, fingerprint long, is_home boolean"
    )
    tiles = (
        _with_tiles(assignments, tile_size)
        .groupBy("cell", "tile")
        .agg(
            F.collect_list(F.when(F.col("is_home"), F.col("fingerprint"))).alias(
                "residents"
            ),
            F.collect_list(F.when(~F.col("is_home"), F.col("fingerprint"))).alias(
                "guests"
            ),
        )
        .filter("size(residents) > 0 AND size(residents) + size(guests) > 1")
        .select("residents", "guests")
    )
    return tiles.mapInArrow(
        partial(_build_tile_edges, max_distance=max_distance), "a long, b long"
    )


def _with_tiles(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Split oversized cells into slices of about ``tile_size`` rows; a tile is a pair of slices."""
    oversized_cells = materialize(
        assignments.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_size).alias("slices"))
        .filter("slices > 1")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    own_slice = F.pmod(F.xxhash64("fingerprint"), num_slices)
    other_slice = F.col("other")
    return (
        assignments.join(oversized_cells, "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumn(
            "tile",
            F.least(own_slice, other_slice) * num_slices
            + F.greatest(own_slice, other_slice),
        )
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_spanning_edges(
                home_fingerprints.values.to_numpy(),
                replicas.values.to_numpy(),
                max_distance,
            )
            for home_fingerprints, replicas in zip(
                batch["residents"], batch["guests"], strict=True
            )
        ]
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def _find_spanning_edges(
    home_fingerprints: np.ndarray, replicas: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link each fingerprint in a tile to the smallest one in its component, using union-find."""
    nodes = np.sort(np.concatenate([home_fingerprints, replicas]))
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    for start in range(0, len(home_fingerprints), _COMPARISON_BATCH_SIZE):
        batch_indices = np.searchsorted(
            nodes, home_fingerprints[start : start + _COMPARISON_BATCH_SIZE]
        )
        rows, right = np.nonzero(
            np.bitwise_count(bits[batch_indices, None] ^ bits) <= max_distance
        )
        left = batch_indices[rows]
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return np.stack([nodes[roots[has_parent]], nodes[has_parent]])


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero exactly for anchors."""
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        words = words ^ ((words >> bit) & 1) * np.uint64(
            GENERATOR << (bit - CHECK_BITS)
        )
    return words.astype(np.int64)


def _cell_masks(block: range, max_distance: int, agreeing_parts: int) -> np.ndarray:
    outside_bits = [bit for bit in range(64) if bit not in block]
    num_parts = max_distance + agreeing_parts
    part_masks = [_bitmask(outside_bits[i::num_parts]) for i in range(num_parts)]
    return np.array(
        [sum(masks) for masks in combinations(part_masks, agreeing_parts)], np.uint64
    )


def _bitmask(bits) -> int:
    return sum(1 << bit for bit in bits)
