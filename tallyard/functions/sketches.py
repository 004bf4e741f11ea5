"""HyperLogLog sketches for mergeable, approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2 ** 14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG_BUCKETS = 14


def build_sketch(column: str) -> Column:
    """Aggregate the non-null values into a sketch.

    Values are hashed first, because a sketch of strings would ignore the empty string.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), _LOG_BUCKETS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
