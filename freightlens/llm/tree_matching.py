"""Simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991).

Two nodes match only if their parents match, and sibling order is preserved. Matching operates on
shapes. Identical subtrees are interned, so each pair is matched once across all pages. Consecutive
identical siblings are collapsed into one child, so three paragraphs can align with thirty.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from freightlens.llm.dom import Node, digest

# Children are first aligned within this distance of the diagonal. Banded alignment takes linear
# time on wide nodes and is sufficient when it fully matches one of the trees.
_BAND_WIDTH = 48

# The match cache is cleared at this size, and evicted matches are recomputed on demand.
_MATCH_CACHE_SIZE = 200_000


@dataclass(frozen=True, eq=False, slots=True)
class Shape:
    """The structure of a subtree, without text. Equal shapes share a ``key`` across processes."""

    tag: str
    names: frozenset[str]
    children: tuple["Shape", ...]
    size: int
    key: int


class Match(NamedTuple):
    """The matched node count and a mapping of child indices from the first tree to the second."""

    nodes: int
    partners: dict[int, int]


class Matcher:
    """Computes, caches and matches the shapes of DOM trees."""

    def __init__(self) -> None:
        self._shapes: dict[tuple, Shape] = {}
        self._shape_of: dict[Node, Shape] = {}
        self._matches: dict[tuple[Shape, Shape], Match] = {}

    def shape(self, node: Node) -> Shape:
        """Return the interned shape of a node, treating boilerplate elements as leaves."""
        if node not in self._shape_of:
            child_nodes = [] if node.is_furniture else node.children
            children = tuple(
                shape for shape, _ in groupby(map(self.shape, child_nodes))
            )
            key = (node.tag, node.names, children)
            if key not in self._shapes:
                size = 1 + sum(child.size for child in children)
                serialized = ascii(
                    (node.tag, sorted(node.names), [child.key for child in children])
                )
                self._shapes[key] = Shape(*key, size, digest(serialized))
            self._shape_of[node] = self._shapes[key]
        return self._shape_of[node]

    def similarity(self, a: Shape, b: Shape) -> float:
        """Return the fraction of the smaller tree's nodes that match."""
        return self.match(a, b).nodes / min(a.size, b.size)

    def match(self, a: Shape, b: Shape) -> Match:
        """Return the maximum matching. Nodes must share a tag and, if either has names, a name."""
        if a.tag != b.tag or (a.names != b.names and a.names.isdisjoint(b.names)):
            return Match(0, {})
        if (a, b) not in self._matches:
            result = self._match_in_band(a.children, b.children, _BAND_WIDTH)
            if len(b.children) > _BAND_WIDTH and result.nodes < min(a.size, b.size):
                result = self._match_fully(a.children, b.children)
            if len(self._matches) >= _MATCH_CACHE_SIZE:
                self._matches.clear()
            self._matches[a, b] = result
        return self._matches[a, b]

    def _match_fully(
        self, source: tuple[Shape, ...], target: tuple[Shape, ...]
    ) -> Match:
        """Align without a band in linear space by bisecting ``source`` (Hirschberg, 1975)."""
        if len(source) <= 1 or len(target) <= _BAND_WIDTH:
            return self._match_in_band(source, target, len(target))
        mid = len(source) // 2
        prefix_scores = self._prefix_totals(source[:mid], target)
        suffix_scores = self._prefix_totals(source[mid:][::-1], target[::-1])[::-1]
        split = int(np.argmax(prefix_scores + suffix_scores))
        left = self._match_fully(source[:mid], target[:split])
        right = self._match_fully(source[mid:], target[split:])
        shifted = {mid + i: split + j for i, j in right.partners.items()}
        return Match(left.nodes + right.nodes - 1, left.partners | shifted)

    def _prefix_totals(
        self, source: tuple[Shape, ...], target: tuple[Shape, ...]
    ) -> np.ndarray:
        """Return the maximum matched node count of ``source`` against each prefix of ``target``."""
        shape_ids: dict[Shape, int] = {}
        target_ids = np.array(
            [shape_ids.setdefault(shape, len(shape_ids)) for shape in target]
        )
        best = np.zeros(len(target) + 1, np.int64)
        for child in source:
            scores = np.array([self.match(child, shape).nodes for shape in shape_ids])[
                target_ids
            ]
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + scores))
        return best

    def _match_in_band(
        self, source: tuple[Shape, ...], target: tuple[Shape, ...], band: int
    ) -> Match:
        # best[j]: the maximum matched node count for target[:j], and its pairs as a linked list.
        best = [(0, None)]
        for i, child in enumerate(source):
            middle = i * len(target) // len(source)
            start = max(0, middle - band)
            stop = min(len(target), middle + band)
            best += best[-1:] * (stop + 1 - len(best))
            diagonal = best[start]
            for j in range(start, stop):
                paired = diagonal[0] + self.match(child, target[j]).nodes, (
                    i,
                    j,
                    diagonal[1],
                )
                diagonal = best[j + 1]
                best[j + 1] = max(
                    diagonal, best[j], paired, key=lambda candidate: candidate[0]
                )
        (node_count, path), alignment = best[-1], {}
        while path:
            i, alignment[i], path = path
        return Match(node_count + 1, alignment)
