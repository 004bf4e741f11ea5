"""Test the graph operators against plain Python reference implementations."""

from random import Random

import pytest

from tallyard.operators.graphs import connected_components, follow_links, subtree_sums
from tests.support import by_key, frame


def walk_to_root(links: dict, node: str) -> tuple:
    path = [node]
    while links[path[-1]] in links:
        if len(path) > len(links):
            return "cycle", None, None, None
        path.append(links[path[-1]])
    return (
        "ended" if links[path[-1]] is None else "dangling",
        path[-1],
        len(path) - 1,
        path,
    )


def make_chain(prefix: str, length: int, end: str | None) -> dict:
    return {f"{prefix}{n}": f"{prefix}{n - 1}" if n else end for n in range(length)}


@pytest.mark.parametrize(
    "links",
    [
        pytest.param({}, id="no nodes"),
        pytest.param({"a": "a", "b": "c", "c": "b", "d": "b"}, id="only cycles"),
        pytest.param(
            make_chain("a", 26, None) | make_chain("c", 5, "c4"),
            id="one node longer than two passes reach",
        ),
        pytest.param(
            make_chain("d", 25, "gone") | make_chain("c", 40, "c2"),
            id="dangling at the edge of two passes",
        ),
        pytest.param(
            make_chain("a", 300, None) | {f"leaf{n}": "a0" for n in range(150)},
            id="deep, with a hub",
        ),
    ],
)
def test_follow_links_matches_reference_traversal(spark, links):
    result_df = follow_links(
        frame(spark, "id string, next string", links.items()),
        "id",
        "next",
        keep_path=True,
    )
    assert by_key(result_df, "node", "outcome", "last", "hops", "path") == {
        node: walk_to_root(links, node) for node in links
    }


def test_subtree_sums_count_each_descendant_once(spark):
    rng = Random(4)
    parents = make_chain("deep", 40, None) | {"alone": None}
    for i in range(200):
        parents[f"n{i}"] = rng.choice([name for name in parents if name != "alone"])
    expected = dict.fromkeys(parents, 0)
    for value, node in enumerate(parents):
        for ancestor in walk_to_root(parents, node)[-1]:
            expected[ancestor] += value
    nodes_df = frame(
        spark,
        "value long, id string, up string",
        [(n, *link) for n, link in enumerate(parents.items())],
    )
    assert (
        by_key(subtree_sums(nodes_df, "id", "up", ["value"]), "id", "value") == expected
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    rng = Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    edges += [(rng.randint(200, 280), rng.randint(200, 280)) for _ in range(50)]
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(frame(spark, "a int, b int", edges))
    assert by_key(result_df, "node", "component") == {
        node: min(members) for node, members in components.items()
    }


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(frame(spark, "a int, b int", [(1, 1)])).count() == 0
