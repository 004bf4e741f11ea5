"""Signature generation for a size-aware set similarity join. Any two similar sets share a signature.

This uses prefix filtering, with shingles ordered by ascending frequency. If two sets must overlap
in `k` shingles, their first common shingle lies in each set's prefix (all but the last `k - 1`
shingles), and their first two lie in its extended prefix (all but the last `k - 2`).

- A light (small) set enumerates the two-element subsets of its extended prefix. Its candidates must
  share an entire subset, however frequent each shingle is, but the cost is quadratic in its size.
- A heavy (large) set scans the posting list of each shingle in its prefix. This is linear in its
  size, but every set on those lists becomes a candidate.

The heavy/light boundary is the set size that minimises the total cost over all sets.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lag,
    lit,
    log2,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyard.llm.tasks import store
from tallyard.operators.lookups import salted_join

_SIZE_CLASSES_PER_DOUBLING = 8


def build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Explode each set (`set_id`, `size`, `shingles`) into its extended prefix, omitting shingles unique to it.

    Each output row has a `shingle`, the next shingle (`following`), the number of shingles from this
    one onward (`remaining`), and `remaining` minus the minimum overlap (`slack`). The last row of
    the extended prefix has slack -1.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    counts = store(postings.groupBy("shingle").count().filter("count > 1"))
    shared_postings = salted_join(
        postings, counts, "shingle", "inner", row_id="set_id", key_counts=counts
    )
    reverse_window = Window.partitionBy("set_id").orderBy(
        desc("count"), desc("shingle")
    )
    min_overlap = ceil(col("size") * percent / 100)
    ranked = shared_postings.withColumns(
        {
            "remaining": row_number().over(reverse_window),
            "following": lag("shingle").over(reverse_window),
        }
    )
    return store(
        ranked.withColumn("slack", col("remaining") - min_overlap)
        .filter("slack >= -1")
        .drop("count")
    )


def choose_heavy_threshold(prefixes: DataFrame) -> int:
    """Return the heavy-set size threshold that minimises the total number of posting list entries scanned.

    The cost of a heavy set is exact. For a light set it is estimated by assuming that every subset
    starting with a shingle is as frequent as the subset of that shingle and the next. This separates
    sets of frequent shingles, where subsets prune candidates, from near-duplicates, which also share
    their subsets and so gain nothing.
    """
    size_class = floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias("size_class")
    n_sets = count("*").cast("double")
    n_subsets = F.sum(col("slack") + 1.0)
    shingle_freq = F.sum(n_sets).over(Window.partitionBy("shingle"))
    subset_freq = F.sum(n_sets).over(Window.partitionBy("shingle", "following"))
    size_class_costs = (
        prefixes.filter("slack >= 0")
        .groupBy("shingle", "following", size_class)
        .agg(
            F.max("size").alias("largest"),
            (n_subsets * subset_freq - n_sets * shingle_freq).alias("extra_if_light"),
        )
        .groupBy("size_class")
        .agg(F.max("largest"), F.sum("extra_if_light"))
    )
    costs = sorted(size_class_costs.drop("size_class").collect())
    cumulative_costs = accumulate((extra_cost for _, extra_cost in costs), initial=0)
    return min(zip(cumulative_costs, [0, *(max_size + 1 for max_size, _ in costs)]))[1]


def build_signatures(prefixes: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Build the join signatures, with columns `signature`, `set_id`, `size`, `reach` and `probes`.

    Two sets are a candidate pair if they share a signature, `probes` is true for at least one of
    them, and neither is larger than the other's maximum candidate size (`reach`).
    """
    size = col("size")
    is_heavy = col("size") >= boundary
    # Index light sets only so that heavy sets can find them, and only if they are large enough to match one.
    shingle_signatures = prefixes.filter(
        (col("slack") >= 0) & (100 * size >= percent * boundary)
    ).select(
        col("shingle").alias("signature"),
        "set_id",
        "size",
        _max_candidate_size(col("remaining"), percent),
        is_heavy.alias("probes"),
    )
    prefix = sort_array(collect_list(struct("remaining", "shingle")))
    subset_signatures = (
        prefixes.filter(~is_heavy)
        .groupBy("set_id", "size")
        .agg(prefix.alias("prefix"))
        .select("*", posexplode("prefix").alias("later", "first"))
        .select(
            "set_id",
            "size",
            "first",
            explode(F.slice("prefix", 1, col("later"))).alias("second"),
        )
        .select(
            xxhash64("first.shingle", "second.shingle").alias("signature"),
            "set_id",
            "size",
            _max_candidate_size(col("second.remaining") + 1, percent),
            lit(True).alias("probes"),
        )
    )
    return shingle_signatures.unionByName(subset_signatures)


def _max_candidate_size(max_overlap: Column, percent: int) -> Column:
    """Return the largest candidate size that can meet the similarity threshold given `max_overlap`."""
    return (
        floor(max_overlap.cast("long") * (100 + percent) / percent) - col("size")
    ).alias("reach")
