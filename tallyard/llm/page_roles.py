"""Importance priors for layout nodes, derived from a single page's markup.

Site-level entropy cannot distinguish reader comments or rotating adverts from articles, and gives
no signal for single-page sites. Tag and class names cover these cases.
"""

import re
from collections.abc import Sequence
from functools import lru_cache

from tallyard.llm.page_tree import Node

# Tags, and keywords in ids, classes and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_BOILERPLATE_NAME_PENALTY = 0.02
_DECLARED_ARTICLE_BOOST = 3
_NON_ARTICLE_PRIOR = 0.4
_CERTAIN_CONTENT_WEIGHT = 1e9


def compute_markup_priors(nodes: Sequence[Node]) -> list[float]:
    """Return each node's prior: 0 in boilerplate, a reduced weight outside the article, and 1 otherwise.

    Names such as `has-sidebar` are ignored on elements that wrap the main text. If that text is in a
    declared article or contains the title, its prior overrides any repetition (e.g. across article revisions).
    """
    roles = [_classify_element(node.tag, node.names) for node in nodes]
    article_depths = _count_flags_on_path(nodes, [role == "article" for role in roles])
    is_boilerplate = [
        role == "chrome" or (role == "header" and not depth)
        for role, depth in zip(roles, article_depths)
    ]
    main_path = _get_ancestor_path(
        nodes, _find_main_node(nodes, is_boilerplate, article_depths)
    )
    for idx in main_path:
        is_boilerplate[idx] = False
    boilerplate_depths = _count_flags_on_path(nodes, is_boilerplate)

    is_title = [
        _has_title(node) and not in_boilerplate
        for node, in_boilerplate in zip(nodes, boilerplate_depths)
    ]
    content_depths = _count_flags_on_path(
        nodes, _flag_article_roots(nodes, main_path, is_title)
    )
    priors = [
        (
            0.0
            if in_boilerplate
            else 1.0 if in_content or (has_title and in_article) else _NON_ARTICLE_PRIOR
        )
        for in_boilerplate, in_content, has_title, in_article in zip(
            boilerplate_depths, content_depths, is_title, article_depths
        )
    ]
    if article_depths[main_path[0]] or is_title[main_path[0]]:
        priors[main_path[0]] = _CERTAIN_CONTENT_WEIGHT
    return priors


def flag_article_nodes(
    nodes: Sequence[Node], priors: Sequence[float]
) -> tuple[list[bool], list[bool]]:
    """Return two masks: content nodes in a declared article, and the subset of those in table cells."""
    article_depths = _count_flags_on_path(
        nodes, [_classify_element(node.tag, node.names) == "article" for node in nodes]
    )
    in_article = [
        bool(depth) and prior >= 1 for depth, prior in zip(article_depths, priors)
    ]
    cell_depths = _count_flags_on_path(
        nodes,
        [
            inside and node.tag in ("td", "th")
            for inside, node in zip(in_article, nodes)
        ],
    )
    return in_article, [
        inside and bool(depth) for inside, depth in zip(in_article, cell_depths)
    ]


def _find_main_node(
    nodes: Sequence[Node], is_boilerplate: Sequence[bool], article_depths: Sequence[int]
) -> int:
    """Return the index of the node with the most non-link text, boosting articles and penalising boilerplate."""
    boilerplate_depths = _count_flags_on_path(nodes, is_boilerplate)
    candidates = [
        idx
        for idx in range(len(nodes))
        if article_depths[idx] and not boilerplate_depths[idx]
    ]

    def score_node(idx: int) -> float:
        text_chars = (
            0 if is_boilerplate[idx] else nodes[idx].chars - nodes[idx].link_chars
        )
        return (
            text_chars
            * _BOILERPLATE_NAME_PENALTY ** boilerplate_depths[idx]
            * (_DECLARED_ARTICLE_BOOST if article_depths[idx] else 1)
        )

    return max(
        (
            candidates
            if any(_has_title(nodes[idx]) for idx in candidates)
            else range(len(nodes))
        ),
        key=score_node,
    )


def _flag_article_roots(
    nodes: Sequence[Node], main_path: Sequence[int], is_title: Sequence[bool]
) -> list[bool]:
    """Flag all `article` nodes if one holds the main text, else its nearest wrapper that is `main` or has a title."""
    if any(nodes[idx].tag == "article" for idx in main_path):
        return [node.tag == "article" for node in nodes]
    contains_title = list(is_title)
    for idx in range(len(nodes) - 1, 0, -1):
        contains_title[nodes[idx].parent] |= contains_title[idx]
    path_tags = ((idx, nodes[idx].tag) for idx in main_path)
    root = next(
        (
            idx
            for idx, tag in path_tags
            if tag == "main" or (contains_title[idx] and tag != "section")
        ),
        0,
    )
    return [idx == root for idx in range(len(nodes))]


def _has_title(node: Node) -> bool:
    return any(child.startswith("h1 ") for child in node.style)


def _count_flags_on_path(nodes: Sequence[Node], flags: Sequence[bool]) -> list[int]:
    """Count the flagged nodes on the path from the root to each node, inclusive."""
    counts = list(map(int, flags))
    for idx in range(1, len(nodes)):
        counts[idx] += counts[nodes[idx].parent]
    return counts


def _get_ancestor_path(nodes: Sequence[Node], node_idx: int) -> list[int]:
    path = [node_idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> str | None:
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return "chrome"
    if tag == "header" or "header" in words:
        return "header"
    return "article" if tag in ("article", "main") else None
