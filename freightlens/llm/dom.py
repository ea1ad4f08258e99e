"""Lenient HTML parser that builds a tree of block elements and flattens inline markup into text."""

import html
import json
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field

import xxhash

TEXT_TAG = "#text"

# Tags grouped by parsing behaviour and purpose.
CONTAINER_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = _INLINE_BOILERPLATE_TAGS | frozenset(
    "aside dialog footer menu nav".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS | HEADING_TAGS | _BOILERPLATE_TAGS - _INLINE_BOILERPLATE_TAGS
).union(
    """address blockquote caption dd details dl dt fieldset figcaption figure header hgroup li ol p
    pre summary tfoot th thead ul""".split()
)

# Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu", "table"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
_DESCRIPTIVE_CLASS = re.compile("(?:category|has|is|no|tag|with)[-_]")

# Cap the nesting depth as browsers do; deeper elements become siblings.
_MAX_DEPTH = 120

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Node:
    """An element or text node.

    ``is_furniture`` marks nodes that the markup identifies as boilerplate, and
    ``looks_like_furniture`` marks those where only the name suggests it. Character counts exclude
    explicit boilerplate. Text nodes are compared by ``text_hash``.
    """

    tag: str
    names: frozenset[str] = frozenset()
    text: str = ""
    is_furniture: bool = False
    looks_like_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    text_hash: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not node.is_furniture:
                yield node
                stack.extend(reversed(node.children))

    def holds(self, *tags: str) -> bool:
        """Return whether this node or a descendant has one of ``tags``, ignoring boilerplate."""
        return any(node.tag in tags for node in self.walk())


def parse_html(markup: str) -> Node:
    """Parse a page and return its body. Accepts any string and tolerates stray or missing tags."""
    builder, pos = _TreeBuilder(), 0
    while token := _TOKEN.search(markup, pos):
        builder.add_text(markup[pos : token.start()])
        pos, tag = token.end(), (token[2] or "").lower()
        if token[1]:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS and not token[3].endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE).search(
                markup, pos
            )
            pos = end_tag.end() if end_tag else len(markup)
        elif tag:
            builder.open(tag, token[3])
    builder.add_text(markup[pos:])
    body = builder.finish()

    # The main content may be inside a form, or in a wrapper named after a sidebar it also contains.
    non_link_chars = body.chars - body.link_chars
    for node in [node for node in body.walk() if node.looks_like_furniture]:
        has_most_text = 2 * (node.chars - node.link_chars) > non_link_chars
        node.is_furniture = not (
            node.holds("main") or (has_most_text and node.holds("h1"))
        )
    return body


def digest(text: str) -> int:
    """Return a hash that is stable across processes and fits in a signed long."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) >> 1


def to_outline(page: Node) -> str:
    """Serialize a page to JSON, replacing text with hashes and omitting boilerplate contents."""

    def serialize(node: Node) -> list:
        children = (
            None if node.is_furniture else [serialize(child) for child in node.children]
        )
        return [
            node.tag,
            sorted(node.names),
            node.chars,
            node.link_chars,
            node.text_hash,
            children,
        ]

    return json.dumps(serialize(page), separators=(",", ":"))


def from_outline(outline: str) -> Node:
    """Deserialize a tree from the JSON produced by ``to_outline``."""

    def deserialize(fields: list) -> Node:
        tag, names, chars, link_chars, text_hash, children = fields
        return Node(
            tag,
            frozenset(names),
            is_furniture=children is None,
            children=[deserialize(child) for child in children or ()],
            chars=chars,
            link_chars=link_chars,
            text_hash=text_hash,
        )

    return deserialize(json.loads(outline))


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("body")]
        self._pieces: list[str] = []
        self._link_depth: int | None = None
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._pieces.append(text)
        if self._link_depth is not None:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        node = self._element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._close_nearest({"p"}, _BLOCK_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
        elif attributes.endswith("/") or not (
            node.is_furniture or node.looks_like_furniture or tag == self._open[-1].tag
        ):
            return
        if len(self._open) >= _MAX_DEPTH:
            self._close_last()
        self._end_text()
        self._open[-1].children.append(node)
        self._open.append(node)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        if tag in _BLOCK_TAGS:
            self._end_text()

    def finish(self) -> Node:
        body = self._open[0]
        while self._open:
            self._close_last()
        return body

    def _element(self, tag: str, attributes: str) -> Node:
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attr_map.get(name, "") for name in ("class", "id", "role")
        ).split()
        names = [name for name in names if not _DESCRIPTIVE_CLASS.match(name)]
        words = {part.lower() for name in names for part in _NAME_PART.findall(name)}
        is_site_header = (tag == "header" or "header" in words) and not (
            words & {"article", "entry", "post"} or self._inside("article", "main")
        )
        has_boilerplate_keyword = bool(
            words & _BOILERPLATE_KEYWORDS
        ) and not self._inside("pre")
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        return Node(
            tag,
            frozenset(name.rstrip("0123456789") for name in names),
            is_furniture=tag in _BOILERPLATE_TAGS
            or is_hidden
            or (is_site_header and tag == "header"),
            looks_like_furniture=tag == "form"
            or is_site_header
            or has_boilerplate_keyword,
        )

    def _inside(self, *tags: str) -> bool:
        return any(node.tag in tags for node in self._open)

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            node = Node(
                TEXT_TAG,
                text=text,
                chars=len(text),
                link_chars=link_chars,
                text_hash=digest(text),
            )
            self._open[-1].children.append(node)
        self._pieces, self._link_chars = [], 0

    def _close_nearest(self, tags: Set[str], stop_tags: Set[str] = frozenset()) -> None:
        for depth in reversed(range(1, len(self._open))):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._close_last()
                return
            if self._open[depth].tag in stop_tags:
                return

    def _close_last(self) -> None:
        self._end_text()
        if self._link_depth == len(self._open):
            self._link_depth = None
        node = self._open.pop()
        for child in node.children:
            if not child.is_furniture:
                node.chars += child.chars
                node.link_chars += child.link_chars
