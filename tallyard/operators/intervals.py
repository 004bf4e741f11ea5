"""Overlap detection for half-open date intervals `[start, end)` with the same keys.

Both operators expect the key columns plus `id`, `start` and `end`, and ignore rows with nulls. Two
intervals overlap when each starts before the other ends. This also holds for an inverted interval
(`end <= start`) if a proper interval (`start < end`) strictly encloses it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_sub,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tallyard.functions.logic import explode_literals
from tallyard.operators.lookups import look_up
from tallyard.scratch import materialize

_BUCKET_DAYS = 64
_INTERVALS_PER_SALT = 2_000
_MAX_SALTS = 4_096
_DAY_BITS = date.max.toordinal().bit_length()


def find_overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per overlapping pair: the keys, `first_id`, `second_id`, `overlap_start`, `overlap_end`.

    In each pair, one interval contains the start of the other, so this uses a bucketed range join:
    an interval joins only to those starting in the date buckets it spans, not to its whole group.
    Large groups are also salted to distribute their pairs across tasks.
    """
    keys = list(keys)
    # A hash collision is harmless: the groups just get more salts and buckets than they need.
    intervals = materialize(
        intervals.select(
            *keys, "id", "start", "end", xxhash64(*keys).alias("group")
        ).dropna()
    )
    groups = intervals.groupBy("group").agg(
        count("*").alias("count"), F.max("start").alias("last_start")
    )
    groups = materialize(groups.filter("count > 1"))
    num_salts = least(ceil(col("count") / _INTERVALS_PER_SALT), lit(_MAX_SALTS))
    joined = look_up(
        intervals, groups, "group", "inner", row_id="id", key_counts=groups
    ).withColumn("salts", num_salts)

    last_covered_day = least(date_sub("end", 1), col("last_start"))
    bucketed_ranges = (
        joined.filter("start < end")
        .withColumn(
            "bucket",
            explode(sequence(_date_bucket("start"), _date_bucket(last_covered_day))),
        )
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        .select(*keys, "bucket", "salt", struct("start", "id", "end").alias("earlier"))
    )
    bucketed_starts = joined.select(
        *keys,
        _date_bucket("start").alias("bucket"),
        pmod(xxhash64("id"), col("salts")).alias("salt"),
        struct("start", "id", "end").alias("later"),
    )
    # Force a sort-merge join even when one side is small: the pairs can far outnumber the intervals.
    return (
        bucketed_ranges.join(bucketed_starts.hint("merge"), [*keys, "bucket", "salt"])
        .filter(
            "earlier < later AND later.start < earlier.end AND earlier.start < later.end"
        )
        .select(
            *keys,
            least("earlier.id", "later.id").alias("first_id"),
            greatest("earlier.id", "later.id").alias("second_id"),
            col("later.start").alias("overlap_start"),
            least("earlier.end", "later.end").alias("overlap_end"),
        )
    )


def count_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count overlapping `pairs` per group without generating them. Groups with no overlaps are omitted.

    Intervals with identical dates are pre-aggregated, so the work per group is bounded by its date range.
    """
    keys = list(keys)
    interval_counts = materialize(
        intervals.select(*keys, "start", "end")
        .dropna()
        .groupBy(*keys, "start", "end")
        .agg(count("*").alias("copies"))
    )
    proper = interval_counts.filter("start < end")
    inverted = interval_counts.filter("end <= start")
    pair_counts = _count_proper_overlaps(proper, keys).unionByName(
        _count_inverted_overlaps(inverted, proper, keys)
    )
    return (
        pair_counts.filter("pairs > 0")
        .groupBy(*keys)
        .agg(F.sum("pairs").alias("pairs"))
    )


def _count_proper_overlaps(proper: DataFrame, keys: list[str]) -> DataFrame:
    """Count overlaps with a sweep line: intervals starting on a day overlap each other and all still open."""
    copies = col("copies")
    boundaries = array(
        struct(
            col("start").alias("day"), copies.alias("starts"), copies.alias("change")
        ),
        struct(
            col("end").alias("day"), lit(0).alias("starts"), (-copies).alias("change")
        ),
    )
    return (
        proper.select(*keys, inline(boundaries))
        .groupBy(*keys, "day")
        .agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy(*keys).orderBy("day"))
        )
        .select(
            *keys,
            expr("starts * (open - starts) + starts * (starts - 1) DIV 2 AS pairs"),
        )
    )


def _count_inverted_overlaps(
    inverted: DataFrame, proper: DataFrame, keys: list[str]
) -> DataFrame:
    """Count the proper intervals that strictly enclose both dates of each inverted interval.

    One day ordinal is less than another if and only if, at some bit, it has 0 and the other has 1
    while all higher bits match. Partitioning by that bit position and the higher bits handles the
    comparison of the earlier dates, and a running sum handles the later dates.
    """
    candidates = proper.join(inverted.select(*keys).distinct(), keys, "left_semi")
    is_proper = col("start") < col("end")
    earlier_day = unix_date(least("start", "end")) + date(1970, 1, 1).toordinal()
    ends_later_window = (
        Window.partitionBy(*keys, "bit", expr("shiftright(earlier_day, bit + 1)"))
        .orderBy(unix_date(greatest("start", "end")).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.unionByName(inverted)
        .select(
            "*",
            earlier_day.alias("earlier_day"),
            explode_literals(range(_DAY_BITS)).alias("bit"),
        )
        .filter((getbit("earlier_day", "bit") == 0) == is_proper)
        .withColumn(
            "around", F.sum(when(is_proper, col("copies"))).over(ends_later_window)
        )
        .filter(~is_proper)
        .select(*keys, (col("copies") * col("around")).alias("pairs"))
    )


def _date_bucket(day: Column | str) -> Column:
    return floor(unix_date(day) / _BUCKET_DAYS)
