"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.workspace import materialize

# Merging into the smallest neighbour contracts a star graph in one round, but shortens a sorted
# path by only one node. Random ordering shrinks any graph by a constant factor, so it is used
# every few rounds.
_RANDOM_ROUND_INTERVAL = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the edge list (``a``, ``b``).

    The label is one of the component's nodes. Each round merges every node into its selected parent
    and rewrites the edges to connect the merged nodes. This takes a logarithmic number of rounds on
    a shrinking graph. Each round is materialized, so executor loss recomputes at most one round.
    """
    parents_by_round = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        parents = materialize(_select_parents(edges, len(parents_by_round) + 1))
        parents_by_round.append(parents)
        for endpoint in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("parent", endpoint)
        edges = _materialize_distinct_edges(edges)

    labels = edges.toDF("node", "component")
    for parents in reversed(parents_by_round):
        joined = parents.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
        labels = materialize(labels)
    return labels


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter("a != b").distinct())


def _select_parents(edges: DataFrame, round_number: int) -> DataFrame:
    """Select each node's ``parent``: the minimum-rank node among itself and its neighbours."""

    def rank(node_col: str) -> Column:
        is_random = round_number % _RANDOM_ROUND_INTERVAL == 0
        sort_key = (
            F.xxhash64(F.lit(round_number), node_col) if is_random else F.col(node_col)
        )
        return F.struct(sort_key.alias("order"), F.col(node_col).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank("a"), rank("b")).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min("rank")["node"].alias("parent"))
