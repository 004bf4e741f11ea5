"""Main-text extraction from web pages using site style trees.

All pages of a host are merged into one tree, with nodes identified by path. Boilerplate repeats
across pages while content varies, so nodes are scored by how much they vary:

- Presentation importance is the entropy of a node's styles (its sequences of child elements).
- Content importance is one minus the mean entropy of its text blocks across pages.

Both are Spark aggregations over (node, feature) rows, so a host never has to fit in one task. The
node statistics are then joined back to each page and aggregated bottom-up, and subtrees with no
important node are pruned.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyard.llm.page_roles import flag_article_nodes, compute_markup_priors
from tallyard.llm.page_tree import PageTree, normalize_digits
from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    map_batches,
    repartition_small_input,
    store,
    with_computed_columns,
)
from tallyard.operators.lookups import look_up

# The more styles a node has, the more weight its own importance gets relative to its descendants'.
_ATTENUATION = 0.9
# Smooth entropy with this many extra distinct pages, since a small sample is weak evidence.
_PAGE_PSEUDOCOUNT = 1


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    trust_markup: bool = True,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Extract `text` from each page's full `html`, pruning subtrees with importance below `threshold`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Link text has zero importance. With `trust_markup`, importance is also weighted
    by markup priors, which removes comments and ads and cleans hosts with few pages. Within a
    declared article, digits are then not normalized, and table cells may repeat across pages.
    `carry` lists the input columns to pass through (default: all).

    Null or empty html and boilerplate-only pages yield empty text. Pages whose `url` is null or has
    no host are scored independently. Duplicate rows get the same result, and pages of a host with
    identical text count once in its tree. Empty input returns an empty result.
    """
    page_features = _extract_page_features(pages, trust_markup)
    tree = store(_aggregate_node_stats(page_features).filter("count > 1"))
    page_nodes = page_features.select(
        "page", explode(array_distinct("nodes")).alias("node")
    ).distinct()
    node_stats = look_up(
        page_nodes, tree, "node", "inner", row_id="page", key_counts=tree
    )
    stats_list = collect_list(struct("node", "styles", "presentation", "content"))
    page_stats = store(node_stats.groupBy("page").agg(stats_list.alias("figures")))

    def remove_boilerplate(htmls: pa.Array, sites: pa.StructArray) -> Columns:
        texts = []
        for html, site in zip(htmls.to_pylist(), sites.to_pylist()):
            page = PageTree(html or "", site["host"])
            is_content = _flag_content_nodes(
                page, trust_markup, site["figures"] or [], threshold
            )
            texts.append(
                "\n\n".join(text for node, text in page.blocks if is_content[node])
            )
        return [texts]

    # Pass the node statistics under the output column's name to avoid colliding with an input column.
    pages = pages.drop("text")
    joined = pages.join(page_stats, _page_key(pages) == page_stats["page"], "left")
    pages_with_stats = joined.select(
        pages["*"],
        struct(_host(pages).alias("host"), page_stats["figures"]).alias("text"),
    )
    return with_computed_columns(
        pages_with_stats, ["html", "text"], remove_boilerplate, "text string", carry
    )


def build_site_style_tree(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return the page `count`, number of `styles`, and `presentation` and `content` importance per host `node`."""
    return _aggregate_node_stats(_extract_page_features(pages, trust_markup))


def _page_key(pages: DataFrame) -> Column:
    return xxhash64(pages["url"], pages["html"])


def _host(pages: DataFrame) -> Column:
    host = lower(
        regexp_extract(
            pages["url"], r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
        )
    )
    return coalesce(nullif(host, lit("")), _page_key(pages).cast("string"))


def _classify_nodes(
    page: PageTree, trust_markup: bool
) -> tuple[list[float], list[bool], list[bool]]:
    """Return each node's prior, whether it is in a declared article, and whether it is in an article table cell."""
    if not trust_markup:
        all_false = [False] * len(page.nodes)
        return [1.0] * len(page.nodes), all_false, all_false
    priors = compute_markup_priors(page.nodes)
    return priors, *flag_article_nodes(page.nodes, priors)


def _extract_page_features(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Extract style and text block features for each `page`, plus `story`, a content hash for deduplication.

    Features are returned as parallel arrays: `nodes`, `features` (hashes) and `chars` (0 for a style).
    """

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_size(batches, "html"):
            content_hashes, feature_arrays = [], []
            for html, host in zip(batch["html"].to_pylist(), batch["host"].to_pylist()):
                page = PageTree(html or "", host)
                priors, in_article, _ = _classify_nodes(page, trust_markup)
                content = "".join(
                    text for node, text in page.blocks if priors[node] >= 1
                )
                content_hashes.append(xxh3_64_intdigest(host + content))
                styles = {
                    node.path: xxh3_64_intdigest(",".join(node.style))
                    for node in page.nodes
                }
                blocks = {
                    (
                        page.nodes[node].path,
                        text if in_article[node] else normalize_digits(text),
                    )
                    for node, text in page.blocks
                }
                rows = [(path, style, 0) for path, style in styles.items()]
                rows += sorted(
                    (path, xxh3_64_intdigest(text), len(text)) for path, text in blocks
                )
                feature_arrays.append(np.array(rows, np.uint64).view(np.int64).T)
            yield batch["page"], np.array(content_hashes, np.uint64).view(
                np.int64
            ), *map(list, zip(*feature_arrays))

    keyed_pages = pages.select(
        _page_key(pages).alias("page"), _host(pages).alias("host"), "html"
    )
    schema = "page long, story long, nodes array<long>, features array<long>, chars array<long>"
    return store(
        map_batches(
            repartition_small_input(keyed_pages, read_from=pages),
            extract_features,
            schema,
        )
    )


def _aggregate_node_stats(page_features: DataFrame) -> DataFrame:
    exploded = page_features.select(
        "story", inline(arrays_zip("nodes", "features", "chars"))
    ).distinct()
    feature_counts = exploded.groupBy(
        col("nodes").alias("node"), "features", "chars"
    ).agg(count("*").alias("pages"))
    is_style = col("chars") == 0
    log_pages = log("pages")
    # Decimal sums are order-independent, which keeps results deterministic.
    decimal_type = "decimal(30, 6)"
    nodes = feature_counts.groupBy("node").agg(
        F.sum(when(is_style, col("pages"))).alias("count"),
        count_if(is_style).alias("styles"),
        F.sum(when(is_style, col("pages") * log_pages).cast(decimal_type)).alias(
            "style_mass"
        ),
        try_divide(
            F.sum((col("chars") * log_pages).cast(decimal_type)), F.sum("chars")
        ).alias("block_entropy"),
    )
    max_entropy = log(col("count") + _PAGE_PSEUDOCOUNT)
    return nodes.select(
        "node",
        "count",
        "styles",
        (1 - col("style_mass") / col("count") / max_entropy)
        .cast("float")
        .alias("presentation"),
        (1 - col("block_entropy") / max_entropy).cast("float").alias("content"),
    )


def _flag_content_nodes(
    page: PageTree, trust_markup: bool, node_stats: Sequence[dict], threshold: float
) -> list[bool]:
    """Flag nodes with a composite importance of at least `threshold`, along with their ancestors.

    Composite importance blends a node's presentation importance with the mean importance of its
    content and children, weighted by text length. Nodes unique to this page get the maximum their
    markup prior allows. So do article table cells, where repeated headers and values are not boilerplate.
    """
    priors, _, in_cell = _classify_nodes(page, trust_markup)
    stats_by_path = {stats["node"] % 2**64: stats for stats in node_stats}
    default_stats = {"styles": 1, "presentation": 1.0, "content": 1.0}
    chars = [0] * len(priors)
    weighted_sums = [0.0] * len(priors)
    is_content = [False] * len(priors)
    for i in reversed(range(len(priors))):
        node = page.nodes[i]
        stats = (
            default_stats if in_cell[i] else stats_by_path.get(node.path, default_stats)
        )
        chars[i] += node.chars
        if not chars[i]:
            continue
        weighted_sums[i] += (
            (node.chars - node.link_chars) * (stats["content"] or 0) * priors[i]
        )
        subtree_weight = _ATTENUATION ** stats["styles"]
        importance = (1 - subtree_weight) * stats["presentation"] * priors[
            i
        ] + subtree_weight * weighted_sums[i] / chars[i]
        is_content[i] = is_content[i] or importance >= threshold
        if i:
            chars[node.parent] += chars[i]
            weighted_sums[node.parent] += chars[i] * importance
            is_content[node.parent] = is_content[node.parent] or is_content[i]
    return is_content
