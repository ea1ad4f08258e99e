"""Wrapper induction: detect a site's template and locate the main content of its pages.

Each page is aligned with the most common page shape of its layout, which assigns every node a slot.
Text that appears in the same slot on most pages is template text. The article is the slot where
variable text is concentrated across the site, so it is found even on a page whose article is
shorter than its advert.

All statistics are integer counts with keys that are stable across processes, so partitions of a
site can be aggregated independently and then summed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from freightlens.llm.dom import CONTAINER_TAGS, HEADING_TAGS, TEXT_TAG, Node, digest
from freightlens.llm.tree_matching import Matcher, Shape

_LAYOUT_SIMILARITY_THRESHOLD = 0.5

# Text is constant in a slot if it appears there on at least this fraction of the slot's pages.
MIN_CONSTANT_RATIO = 0.8
MIN_CONSTANT_PAGES = 2

# Two or three articles may share a plain paragraph, so require more pages to treat it as template.
_MIN_PAGES_FOR_PLAIN_TEXT = 5

# Give constant text a small weight to handle sites where every page has the same article.
_CONSTANT_WEIGHT = 0.1

_LINK_DENSITY_THRESHOLD = 0.7
_LIST_TAGS = CONTAINER_TAGS | {"ul", "ol"}


@dataclass(eq=False, slots=True)
class _Slot:
    """Statistics for one position in a layout, aggregated across pages."""

    key: int
    children: dict = field(default_factory=dict)
    nodes: int = 0
    varying_chars: int = 0
    constant_chars: int = 0
    chars: int = 0
    link_chars: int = 0


WEIGHT_FIELDS = ("nodes", "varying_chars", "constant_chars", "chars", "link_chars")


def extract_main_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the main text of each page, given all the distinct pages of a site."""
    matcher, models = Matcher(), []
    shape_counts = Counter(map(matcher.shape, pages))
    ranked_shapes = sorted(
        shape_counts, key=lambda shape: (-shape_counts[shape], shape.key)
    )
    layouts = {
        shape.key: choose_model(shape, models, matcher) for shape in ranked_shapes
    }
    wrapper = Wrapper(pages, layouts, matcher)
    counts = wrapper.count(pages)
    wrapper.constants = {
        (slot, text_hash): page_count
        for (slot, text_hash), page_count in counts.items()
        if text_hash is not None
        and page_count
        >= max(MIN_CONSTANT_PAGES, MIN_CONSTANT_RATIO * counts[slot, None])
    }
    wrapper.weigh(pages)
    return [wrapper.main_text(page) for page in pages]


def choose_model(shape: Shape, models: list[Shape], matcher: Matcher) -> Shape:
    """Return the first model with a similar layout, or add and return ``shape`` as a new model."""
    for model in models:
        if matcher.similarity(shape, model) >= _LAYOUT_SIMILARITY_THRESHOLD:
            return model
    models.append(shape)
    return shape


class Wrapper:
    """Extracts main content by aligning a site's pages with their layout models.

    ``layouts`` maps each page's shape key to its model. ``constants`` maps the (slot key, text
    hash) of each constant text to the number of pages that contain it.
    """

    def __init__(
        self, pages: Iterable[Node], layouts: Mapping[int, Shape], matcher: Matcher
    ) -> None:
        self.constants: dict[tuple[int, int], int] = {}
        self._matcher = matcher
        self._slots: dict[Node, _Slot] = {}
        self._slots_by_key = {model.key: _Slot(model.key) for model in layouts.values()}
        # Maps each text node to its (slot key, text hash) comparison key and its parent block.
        self._places: dict[Node, tuple[tuple[int, int], Node]] = {}
        self._held: dict[Node, set[tuple[int, int | None]]] = defaultdict(set)
        for page in pages:
            model = layouts[matcher.shape(page).key]
            root = self._slots_by_key[model.key]
            self._align(page, page, model, root, root)

    def count(self, pages: Iterable[Node]) -> Counter:
        """Count pages by (slot key, text hash). A hash of None counts all pages with the slot."""
        counts = Counter({(slot, None): 0 for slot in self._slots_by_key})
        for page in pages:
            counts.update(self._held[page])
        return counts

    def weigh(self, pages: Iterable[Node]) -> None:
        """Accumulate slot weights from ``pages``. Requires ``constants`` to be set."""
        for page in pages:
            self._weigh(page)

    def weights(self) -> Iterator[dict[str, int]]:
        """Yield one record per slot, with its ``slot`` key and ``WEIGHT_FIELDS``."""
        for key, slot in self._slots_by_key.items():
            yield {"slot": key, **{name: getattr(slot, name) for name in WEIGHT_FIELDS}}

    def set_weights(self, weights: Iterable[Mapping[str, int]]) -> None:
        """Overwrite the slot weights with site-wide totals."""
        for totals in weights:
            for name in WEIGHT_FIELDS:
                setattr(self._slots_by_key[totals["slot"]], name, totals[name])

    def main_text(self, page: Node) -> str:
        """Extract the main text of an aligned page. Requires constants and weights to be set."""
        runs = [run for node in self._article(page) for run in self._runs(node)]
        constant_runs = {run for run in runs if self._is_constant(run)}
        plain_runs = {run for run in constant_runs if self._is_plain(run)}
        # If most of an article also appears on other pages, it is a duplicate, not template text.
        is_duplicate = 2 * sum(run.chars for run in constant_runs) > sum(
            run.chars for run in runs
        )
        template_runs = (
            set() if len(constant_runs) == len(runs) else constant_runs - plain_runs
        )
        if not is_duplicate:
            template_runs |= {
                run
                for run in plain_runs
                if self._holders(run) >= _MIN_PAGES_FOR_PLAIN_TEXT
            }
        return " ".join(run.text for run in runs if run not in template_runs)

    def _align(
        self,
        page: Node,
        node: Node,
        model: Shape | None,
        slot: _Slot,
        parent_slot: _Slot,
    ) -> None:
        """Assign slots to a subtree. Nodes missing from the model are keyed by tag and names."""
        self._slots[node] = slot
        self._held[page].add((slot.key, None))
        alignment = (
            self._matcher.match(self._matcher.shape(node), model).partners
            if model
            else {}
        )
        # Text-only blocks are compared regardless of their position among their siblings.
        scope = parent_slot if len(node.children) == 1 else slot
        for position, (shape, group) in enumerate(
            groupby(node.children, self._matcher.shape)
        ):
            model_idx = alignment.get(position)
            child_slot = self._inner(
                slot, (shape.tag, shape.names) if model_idx is None else model_idx
            )
            for child in group:
                if child.tag == TEXT_TAG:
                    text_key = scope.key, child.text_hash
                    self._slots[child], self._places[child] = child_slot, (
                        text_key,
                        node,
                    )
                    self._held[page].add(text_key)
                elif not child.is_furniture:
                    child_model = (
                        None if model_idx is None else model.children[model_idx]
                    )
                    self._align(page, child, child_model, child_slot, slot)

    def _inner(self, slot: _Slot, selector: int | tuple[str, frozenset[str]]) -> _Slot:
        """Get or create a child slot, identified by its model position or by tag and names."""
        if selector not in slot.children:
            normalized = (
                selector
                if isinstance(selector, int)
                else (selector[0], sorted(selector[1]))
            )
            key = digest(ascii((slot.key, normalized)))
            slot.children[selector] = self._slots_by_key[key] = _Slot(key)
        return slot.children[selector]

    def _weigh(self, node: Node) -> tuple[int, int]:
        """Accumulate a subtree's weights; return its varying and constant non-link text lengths."""
        varying = constant = 0
        if node.tag == TEXT_TAG:
            non_link_chars = node.chars - node.link_chars
            varying, constant = (
                (0, non_link_chars) if self._is_constant(node) else (non_link_chars, 0)
            )
        for child in node.children:
            if not child.is_furniture:
                child_counts = self._weigh(child)
                varying = varying + child_counts[0]
                constant = constant + child_counts[1]
        slot = self._slots[node]
        slot.nodes += 1
        slot.varying_chars += varying
        slot.constant_chars += constant
        slot.chars += node.chars
        slot.link_chars += node.link_chars
        return varying, constant

    def _prose(self, node: Node) -> float:
        """Score a node by its slot's mean non-link text length, down-weighting constant text."""
        slot = self._slots[node]
        return (
            slot.varying_chars + _CONSTANT_WEIGHT * slot.constant_chars
        ) / slot.nodes

    def _article(self, page: Node) -> list[Node]:
        """Return the main content element, preceded by its title if the title is outside it."""
        node = max(
            (n for n in page.walk() if n.tag == "main"), key=self._prose, default=page
        )
        articles = [n for n in node.walk() if n.tag == "article"]
        for article in sorted(articles, key=self._prose, reverse=True):
            if article.holds("h1"):
                return [article]
        titles = []
        while node.tag != "article" and (content_child := self._bulk_of(node)):
            prev_siblings = node.children[: node.children.index(content_child)]
            headlines = (
                n for sibling in prev_siblings for n in sibling.walk() if n.tag == "h1"
            )
            titles += [
                n for n in headlines if not all(map(self._is_constant, self._runs(n)))
            ]
            node = content_child
        return [node] if node.holds("h1") else [*titles[-1:], node]

    def _bulk_of(self, node: Node) -> Node | None:
        """Return the child that contains the article, or None if no single child does."""
        children = [child for child in node.children if not child.is_furniture]
        total_score = sum(map(self._prose, children))
        containers = [child for child in children if child.tag in CONTAINER_TAGS]
        direct_score = sum(
            self._prose(c)
            for c in children
            if c.tag not in CONTAINER_TAGS and not c.holds("h1")
        )
        if (
            not containers
            or direct_score > total_score / 5
            or (direct_score and any(c.tag in HEADING_TAGS for c in children))
        ):
            return None
        preferred = [
            c
            for c in containers
            if self._prose(c) >= total_score / 4 and c.holds("h1", "article")
        ]
        best = max(preferred or containers, key=self._prose)
        matching_containers = [
            c for c in containers if (c.tag, c.names) == (best.tag, best.names)
        ]
        is_repeated = len(matching_containers) > 1 and bool(
            best.names or best.tag == "section"
        )
        # Keep repeated containers, such as article sections, together unless one dominates.
        min_ratio = 0.9 if is_repeated else 0.25 if preferred else 0.5
        return (
            best
            if total_score and self._prose(best) >= min_ratio * total_score
            else None
        )

    def _runs(self, node: Node) -> Iterator[Node]:
        """Yield the text runs under a node, skipping boilerplate elements and link lists."""
        for child in node.children:
            if child.tag == TEXT_TAG:
                yield child
            elif not child.is_furniture:
                slot = self._slots[child]
                if (
                    child.tag not in _LIST_TAGS
                    or slot.link_chars <= _LINK_DENSITY_THRESHOLD * slot.chars
                ):
                    yield from self._runs(child)

    def _holders(self, run: Node) -> int:
        return self.constants[self._places[run][0]]

    def _is_constant(self, run: Node) -> bool:
        return self._places[run][0] in self.constants

    def _is_plain(self, run: Node) -> bool:
        block = self._places[run][1]
        return not block.names and block.tag not in CONTAINER_TAGS
