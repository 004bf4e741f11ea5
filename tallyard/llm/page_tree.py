"""Parse possibly malformed HTML into a tree of layout nodes and a list of text blocks.

Layout nodes are block elements that are containers or have a class or id. Plain paragraphs, headings
and list items become text blocks of the enclosing node, so tree shape does not depend on article length.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object rp select svg template video".split()
)
_PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split()
)
_CONTAINER_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table td th ul".split()
)
# Implied end tags: the elements each start tag closes, and the scope boundaries that stop the search.
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile("[0-9]+")


@dataclass(slots=True)
class Node:
    """A layout node. Nodes with the same `path` on a host map to the same node in its style tree.

    `twin` is the index among siblings with the same tag and `names` after digit normalisation.
    """

    tag: str
    names: str
    parent: int
    twin: int = 0
    path: int = 0
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class PageTree:
    """A parsed page, with `nodes` in pre-order and `blocks` as (node index, text) pairs in document order."""

    def __init__(self, html: str, host: str) -> None:
        self.nodes = [Node("body", "", -1, path=xxh3_64_intdigest(host))]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements: (tag, layout node index, inside a link, invisible).
        self._open = [("", 0, False, False)]
        self._open_counts: dict[str, int] = {}
        self._twins: dict[tuple[int, str, str], dict[str | int, int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

        pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            closing_slash, tag, attributes = match.groups()
            pos = match.end()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag in _RAW_TEXT_END:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END[tag].search(html, pos).end()
                )
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        # Include the sibling count in the path hash: "2 of 3" and "2 of 2" belong to different layouts.
        for node in self.nodes[1:]:
            label = f"{node.tag} {node.names} {node.twin} of {len(self._twins[node.parent, node.tag, node.names])}"
            node.path = xxh3_64_intdigest(label, self.nodes[node.parent].path)

    def _add_text(self, raw_text: str) -> None:
        _, _, in_link, invisible = self._open[-1]
        if not invisible:
            self._pieces.append(unescape(raw_text))
            self._link_chars += len(self._pieces[-1]) * in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        names, is_hidden, has_href = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
        elif attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            return
        _, node_idx, in_link, invisible = self._open[-1]
        invisible = invisible or is_hidden or tag in _NON_TEXT_TAGS
        if not invisible:
            self.nodes[node_idx].style.append(
                f"{tag} {names and normalize_digits(names)}"
            )
            if tag in _CONTAINER_TAGS or (names and tag in _PROSE_TAGS):
                node_idx = self._add_node(tag, names, node_idx)
        self._open.append(
            (tag, node_idx, in_link or (has_href and tag == "a"), invisible)
        )
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def _add_node(self, tag: str, names: str, parent: int) -> int:
        """Add a node and return its index. Identically named siblings share a style tree node; unnamed ones do not."""
        normalized_names = normalize_digits(names)
        siblings = self._twins.setdefault((parent, tag, normalized_names), {})
        self.nodes.append(
            Node(
                tag,
                normalized_names,
                parent,
                siblings.setdefault(names or len(siblings), len(siblings)),
            )
        )
        return len(self.nodes) - 1

    def _close_implied(self, tag: str) -> None:
        self._close("p")
        if tag in _IMPLIED_END_TAGS and any(
            map(self._open_counts.get, _IMPLIED_END_TAGS[tag][0])
        ):
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest = next(
                entry[0]
                for entry in reversed(self._open)
                if entry[0] in tags_to_close or entry[0] in scope_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)

    def _close(self, tag: str) -> None:
        if tag in _HEADING_TAGS and not self._open_counts.get(tag):
            tag = next(filter(self._open_counts.get, sorted(_HEADING_TAGS)), tag)
        while self._open_counts.get(tag):
            innermost = self._open[-1][0]
            if innermost in _BLOCK_TAGS:
                # Closing an inline formatting tag does not close a block opened inside it.
                if tag not in _BLOCK_TAGS and tag not in _NON_TEXT_TAGS and tag != "a":
                    return
                self._end_block()
            self._open.pop()
            self._open_counts[innermost] -= 1
            if innermost == tag:
                return

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                node_idx = self._open[-1][1]
                self.blocks.append((node_idx, text))
                self.nodes[node_idx].chars += len(text)
                self.nodes[node_idx].link_chars += (
                    0
                    if self._open_counts.get("h1")
                    else min(self._link_chars, len(text))
                )
            self._pieces, self._link_chars = [], 0


def normalize_digits(text: str) -> str:
    """Replace each run of digits with 0 so that dates, counters and serial numbers do not affect template matching."""
    return _DIGITS.sub("0", text)


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's id, class and role names, whether it is hidden, and whether it has an `href`."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("id", "class", "role"))
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", "").lower())
    )
    return " ".join(names.split()), is_hidden, "href" in values
