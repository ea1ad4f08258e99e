"""Random forests and gradient-boosted trees for large training sets.

The algorithm follows MLlib: 32 bins per feature, variance-based splits and one Spark job per tree
level. MLlib processes each example as a JVM object once per tree and level, and shuffles one object
per node and task. This implementation caches examples as binary blocks, aggregates whole blocks
into histograms with NumPy, and shuffles the histograms by tree. Training uses the full dataset; the
driver holds only the trees.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from freightlens.ml import trees

# Serialize the module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(trees)

# Blocks are sized to fit in the CPU cache. The bin edge sample size matches MLlib's.
_BLOCK_ROWS = 40_000
_BIN_EDGE_SAMPLE_SIZE = 10_000

_MAX_ROWS_PER_TASK = 2_000_000
# Rows a forest shard needs, in total and per leaf, to justify the cost of sending its histograms.
_MIN_SHARD_ROWS = 600_000
_MIN_SHARD_ROWS_PER_LEAF = 500
_MAX_NODES_PER_JOB = 500_000
# Up to this many histogram cells across all tasks are merged on the driver to avoid a shuffle.
_MAX_UNSHUFFLED_CELLS = 1_000_000

_MIN_ROWS_PER_BOOSTING_TASK = 200_000
_ROUNDS_PER_CHECKPOINT = 20


@dataclass(frozen=True, eq=False)
class Ensemble:
    """An MLlib-style tree model. Predictions are averaged for forests and summed for boosting."""

    edges: Sequence[np.ndarray]
    trees: Sequence[np.ndarray]
    depth: int
    is_forest: bool

    @cached_property
    def shared_trees(self) -> Broadcast:
        """The trees as a broadcast variable, sent to each executor once."""
        return SparkSession.active().sparkContext.broadcast(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Normalized gain per feature. Trees in a forest are weighted equally."""
        gains = [
            np.bincount(tree["feature"], tree["gain"], len(self.edges))
            for tree in self.trees
        ]
        importances = sum(
            gain / (gain.sum() or 1) if self.is_forest else gain for gain in gains
        )
        return DenseVector(importances / (importances.sum() or 1))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame of vector or array ``features``."""
        edges = self.edges
        broadcast_trees = self.shared_trees
        min_block_rows = _BLOCK_ROWS
        divisor = len(self.trees) if self.is_forest else 1

        def iter_binned_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
            buffer = []
            for batch in batches:
                matrix = batch.flatten().to_numpy().reshape(-1, len(edges))
                buffer.append(trees.to_bins(matrix, edges))
                if sum(map(len, buffer)) >= min_block_rows:
                    yield np.concatenate(buffer)
                    buffer = []
            if buffer:
                yield np.concatenate(buffer)

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for prediction_sums in trees.votes(
                broadcast_trees.value, iter_binned_blocks(batches)
            ):
                yield pa.array(prediction_sums / divisor)

        return df.withColumn("prediction", predict(_features_as_array(df)))

    def errors(
        self, holdout_df: DataFrame, tree_counts: Sequence[int], depths: Sequence[int]
    ) -> dict[tuple[int, int], float]:
        """Return the holdout RMSE of the ensemble truncated to each (tree count, depth) pair."""
        edges = self.edges
        broadcast_trees = self.shared_trees
        is_forest = self.is_forest
        tree_counts, depths = sorted(set(tree_counts)), sorted(set(depths))

        def compute_sse(matrix: np.ndarray) -> tuple[int, list]:
            bins = trees.to_bins(matrix, edges)
            prediction_sums = 0
            sse_by_tree_count = []
            for num_trees, tree in enumerate(broadcast_trees.value, 1):
                prediction_sums = prediction_sums + trees.predict(tree, bins, depths)
                if num_trees in tree_counts:
                    residuals = (
                        prediction_sums / (num_trees if is_forest else 1)
                        - matrix[:, -1]
                    )
                    sse_by_tree_count.append((residuals**2).sum(axis=1))
            return len(matrix), sse_by_tree_count

        counts, sse = zip(
            *in_blocks(holdout_df).values().map(compute_sse).collect(), strict=True
        )
        rmse = np.sqrt(np.sum(sse, axis=0) / sum(counts)).ravel().tolist()
        return dict(zip(product(tree_counts, depths), rmse, strict=True))

    def save(self, folder: str) -> None:
        """Write the trees (one row each) and the ensemble metadata as Parquet tables."""
        spark = SparkSession.active()
        broadcast_trees = self.shared_trees
        tree_ids = spark.sparkContext.parallelize(range(len(self.trees)))
        rows = tree_ids.map(
            lambda tree_id: (tree_id, broadcast_trees.value[tree_id].tobytes())
        )
        spark.createDataFrame(rows, "number int, nodes binary").write.parquet(
            f"{folder}/trees"
        )
        metadata = [
            ([edges.tolist() for edges in self.edges], self.depth, self.is_forest)
        ]
        schema = "edges array<array<double>>, depth int, is_forest boolean"
        spark.createDataFrame(metadata, schema).coalesce(1).write.parquet(
            f"{folder}/about"
        )

    @classmethod
    def load(cls, folder: str) -> "Ensemble":
        """Load an ensemble written by ``save``."""
        spark = SparkSession.active()
        edges, depth, is_forest = spark.read.parquet(f"{folder}/about").first()
        rows = sorted(spark.read.parquet(f"{folder}/trees").collect())
        fitted_trees = [np.frombuffer(row.nodes, trees.NODE_DTYPE) for row in rows]
        return cls(
            [np.array(values) for values in edges], fitted_trees, depth, is_forest
        )


class BinnedExamples(NamedTuple):
    """A training set of ``count`` examples, stored as (block ID, bins, labels) blocks.

    Targets are quantized to multiples of ``unit``, about 2**-48 of the sum of their magnitudes.
    This makes sums exact, so the model does not depend on how the blocks are partitioned.
    """

    blocks: RDD
    edges: list[np.ndarray]
    count: int
    unit: float


def in_blocks(vectors_df: DataFrame, num_partitions: int | None = None) -> RDD:
    """Pack ``features`` and ``label`` into (block ID, matrix) pairs, with the label column last.

    If ``num_partitions`` is set, the packed blocks are repartitioned. Later passes then reuse the
    shuffle files instead of packing the rows again.
    """
    max_block_rows = _BLOCK_ROWS * 5 // 4

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_matrices() -> Iterator[np.ndarray]:
            buffer = []
            for batch in filter(len, batches):
                buffer.append(
                    batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
                )
                while sum(map(len, buffer)) > max_block_rows:
                    full_block, *buffer = np.split(
                        np.concatenate(buffer), [max_block_rows]
                    )
                    yield full_block
            if buffer:
                yield np.concatenate(buffer)

        for block_index, matrix in enumerate(iter_matrices()):
            block_id = [TaskContext.get().partitionId(), block_index]
            block = {"name": block_id, "size": len(matrix), "cells": matrix.tobytes()}
            yield pa.RecordBatch.from_pylist([block])

    df = vectors_df.select(F.concat(_features_as_array(vectors_df), F.array("label")))
    blocks = df.toDF("values").mapInArrow(
        pack_blocks, "name array<long>, size long, cells binary"
    )
    if num_partitions:
        shuffle_key = F.col("name")[0] + F.col("name")[1]
        blocks = blocks.repartitionById(
            num_partitions, (shuffle_key % num_partitions).cast("int")
        )
    return blocks.rdd.map(
        lambda row: (row.name, np.frombuffer(row.cells).reshape(row.size, -1))
    )


def bin_examples(vectors_df: DataFrame, count: int) -> BinnedExamples:
    """Bin ``count`` examples with columns ``features``, ``label`` and ``row`` (a content hash).

    The hash alone determines an example's block and position, and therefore its bootstrap weights.
    """
    num_blocks = math.ceil(count / _BLOCK_ROWS)
    cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks, cores * math.ceil(count / (cores * _MAX_ROWS_PER_TASK))
    )
    sorted_df = vectors_df.repartition(num_blocks, "row").sortWithinPartitions("row")
    blocks = in_blocks(sorted_df, num_partitions)
    stride = max(1, count // _BIN_EDGE_SAMPLE_SIZE)
    summaries = blocks.values().map(
        lambda rows: (rows[::stride, :-1], np.abs(rows[:, -1]).sum())
    )
    samples, abs_label_sums = zip(*summaries.collect(), strict=True)
    if not math.isfinite(abs_label_total := sum(sorted(abs_label_sums))):
        raise ValueError("Labels must be finite")
    edges = [trees.compute_bin_edges(values) for values in np.concatenate(samples).T]
    unit = math.ldexp(1, math.frexp(abs_label_total)[1] - 48)

    def bin_block(block: tuple) -> tuple:
        block_id, matrix = block
        return (
            block_id,
            trees.to_bins(matrix, edges),
            np.round(matrix[:, -1] / unit) * unit,
        )

    return BinnedExamples(blocks.map(bin_block), edges, count, unit)


def fit_forest(estimator: Estimator, examples: BinnedExamples) -> Ensemble:
    """Fit a random forest using the hyperparameters of an MLlib estimator.

    For a binary label, variance is half the Gini impurity and the mean is the positive class
    probability. A classifier therefore differs only in feature subset size and MLlib-style pruning.
    """
    size = estimator.getNumTrees()
    depth = estimator.getMaxDepth()
    features = len(examples.edges)
    subset = (
        math.sqrt(features)
        if isinstance(estimator, RandomForestClassifier)
        else features / 3
    )
    subset_size = math.ceil(subset) if size > 1 else features
    seeds = [(estimator.getSeed() % 2**64, tree_id) for tree_id in range(size)]
    shards, groups = _plan_partitions(
        examples.count, size, depth, examples.blocks.context.defaultParallelism
    )
    with _cache_sharded_blocks(examples.blocks, shards, groups) as sharded_rdd:
        fitted_trees = _grow_trees(
            sharded_rdd, groups, seeds, [depth] * size, features, subset_size
        )
    if isinstance(estimator, RandomForestClassifier):
        fitted_trees = [trees.prune_tree(tree) for tree in fitted_trees]
    return Ensemble(examples.edges, fitted_trees, depth, is_forest=True)


def fit_boosted_trees(
    estimator: Estimator, examples: BinnedExamples, depths: Sequence[int]
) -> list[Ensemble]:
    """Fit one boosted ensemble per depth from an MLlib estimator's settings, sharing Spark jobs."""
    unit = examples.unit
    features = len(examples.edges)
    cores = examples.blocks.context.defaultParallelism
    target_shards = min(cores, examples.count // _MIN_ROWS_PER_BOOSTING_TASK)
    shards = max(2, target_shards, math.ceil(examples.count / _MAX_ROWS_PER_TASK))

    def update_residuals(blocks: RDD, fitted_trees: Sequence[np.ndarray]) -> RDD:
        def subtract_predictions(block: tuple) -> tuple:
            block_id, bins, targets = block
            predicted = [
                trees.predict(tree, bins, [tree["level"][-1]])[0]
                for tree in fitted_trees
            ]
            return block_id, bins, targets - np.round(np.array(predicted) / unit) * unit

        return blocks.map(subtract_predictions).persist(StorageLevel.MEMORY_AND_DISK)

    rounds = []
    with _cache_sharded_blocks(examples.blocks, shards) as residuals:
        for iteration in range(estimator.getMaxIter()):
            previous_residuals = residuals
            if iteration:
                residuals = update_residuals(previous_residuals, rounds[-1])
                if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                    residuals.checkpoint()
            rounds.append(
                _grow_trees(
                    residuals, 1, [None] * len(depths), depths, features, features
                )
            )
            if iteration:
                previous_residuals.unpersist()
                # The gradient of the squared error is twice the residual.
                for tree in rounds[-1]:
                    tree["value"] *= 2 * estimator.getStepSize()
                    tree["gain"] *= 2**2
        residuals.unpersist()
    by_depth = zip(zip(*rounds, strict=True), depths, strict=True)
    return [
        Ensemble(examples.edges, fitted, depth, is_forest=False)
        for fitted, depth in by_depth
    ]


def _plan_partitions(count: int, size: int, depth: int, cores: int) -> tuple[int, int]:
    """Return the number of data shards and tree groups for a forest of ``size`` trees.

    Each shard sends a histogram per node. Each tree group caches, scans and builds bitmasks for its
    own replica of the data, so groups only use cores for which another shard is not worth the cost.
    """
    target_shards = count // max(_MIN_SHARD_ROWS, _MIN_SHARD_ROWS_PER_LEAF * 2**depth)
    shards = max(2, min(cores, target_shards), math.ceil(count / _MAX_ROWS_PER_TASK))
    groups = min(size, max(1, cores // shards))
    return math.ceil(shards * groups / cores) * cores // groups, groups


def _features_as_array(df: DataFrame) -> Column:
    """Return ``features`` as an array column, converting it from a vector if needed."""
    is_vector = isinstance(df.schema["features"].dataType, VectorUDT)
    return vector_to_array(F.col("features")) if is_vector else F.col("features")


@contextmanager
def _cache_sharded_blocks(blocks: RDD, shards: int, teams: int = 1) -> Iterator[RDD]:
    """Shard and cache the blocks, with one replica for each of the ``teams`` tree groups.

    A partition's tree group is its index modulo ``teams``.
    """

    def replicate_block(block: tuple) -> list[tuple]:
        return [
            (sum(block[0]) % shards * teams + group_id, block)
            for group_id in range(teams)
        ]

    sharded_rdd = (
        blocks.flatMap(replicate_block).partitionBy(shards * teams, int).values()
    )
    try:
        yield sharded_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        sharded_rdd.unpersist()


def _grow_trees(
    rdd: RDD,
    teams: int,
    seeds: Sequence,
    depths: Sequence[int],
    features: int,
    subset_size: int,
) -> list[np.ndarray]:
    """Grow one tree per (seed, depth) pair, expanding all trees one level at a time."""
    fitted_trees = [trees.make_leaves(0, 0, [0.0]) for _ in seeds]
    # A tree of depth 0 still needs one job to compute its root value.
    for level in range(max(1, *depths)):
        active_ids = [
            tree_id
            for tree_id, tree in enumerate(fitted_trees)
            if tree["level"][-1] == level < max(1, depths[tree_id])
        ]
        num_nodes = sum(
            len(trees.get_open_nodes(fitted_trees[tree_id])) for tree_id in active_ids
        )
        if not num_nodes:
            break
        num_jobs = min(len(active_ids), math.ceil(num_nodes / _MAX_NODES_PER_JOB))
        for tree_ids in np.array_split(active_ids, num_jobs):
            batch = {i: (fitted_trees[i], seeds[i]) for i in tree_ids.tolist()}
            for tree_id, tree in _add_level(rdd, teams, batch, features, subset_size):
                fitted_trees[tree_id] = tree
    return fitted_trees


def _add_level(
    rdd: RDD, teams: int, batch: dict[int, tuple], features: int, subset_size: int
) -> list[tuple[int, np.ndarray]]:
    """Split the open nodes of each tree in ``batch``, a mapping of tree ID to (tree, seed).

    Each block holds either a single target vector shared by all trees, or one per tree.
    """
    num_partitions = rdd.getNumPartitions()
    num_nodes = sum(len(trees.get_open_nodes(tree)) for tree, _ in batch.values())

    def aggregate(
        index: int, blocks: Iterator[tuple], specs: dict[int, tuple]
    ) -> Iterator[tuple]:
        tree_group = list(specs.items())[index % teams :: teams]
        steps = sum(int(tree["level"][-1]) for _, (tree, _) in tree_group)
        blocks = [
            (key, bins, trees.build_bin_masks(bins, steps), y)
            for key, bins, y in blocks
        ]
        for tree_id, (tree, seed) in tree_group:
            tree_blocks = (
                (*block, y if y.ndim == 1 else y[tree_id]) for *block, y in blocks
            )
            candidates = trees.candidates(tree, seed, features, subset_size)
            yield tree_id, trees.compute_histograms(tree, seed, candidates, tree_blocks)

    def split_nodes(
        tree_id: int, hists: Iterator[tuple], specs: dict[int, tuple]
    ) -> tuple:
        tree, seed = specs[tree_id]
        return tree_id, trees.split(
            tree, trees.candidates(tree, seed, features, subset_size), hists
        )

    if (
        num_nodes * subset_size * trees.BINS * num_partitions // teams
        <= _MAX_UNSHUFFLED_CELLS
    ):
        hists = rdd.mapPartitionsWithIndex(
            lambda *args: aggregate(*args, batch)
        ).collect()
        return [
            split_nodes(i, (hist for key, hist in hists if key == i), batch)
            for i in batch
        ]

    broadcast = rdd.context.broadcast(batch)
    hists = rdd.mapPartitionsWithIndex(lambda *args: aggregate(*args, broadcast.value))
    updated = hists.groupByKey(num_partitions, int).map(
        lambda kv: split_nodes(*kv, broadcast.value)
    )
    try:
        return updated.collect()
    finally:
        broadcast.destroy()
