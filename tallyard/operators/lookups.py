"""Skew-tolerant joins against lookup tables that have one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyard.operators.frames import is_broadcastable

# Any key outside the 100 most frequent accounts for less than 1% of the rows.
_HOT_KEYS = 100
_MIN_HOT_KEY_ROWS = 1_000


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    row_id: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table on `key` (inner, left, semi or anti), avoiding skew from hot keys.

    Broadcasts the table if it is small enough, and otherwise falls back to `salted_join`.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, how, row_id, key_counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    row_id: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the most frequent keys (including null) by `row_id`.

    The lookup rows for those keys are replicated for each salt. All other keys join as usual, and
    adaptive query execution handles any remaining skew.

    Finding the hot keys requires a scan of `rows`. To skip it, pass `key_counts`: any DataFrame with
    the `key` and an approximate row `count`. It affects only the plan, never the result.
    """
    counts = rows.groupBy(key).count() if key_counts is None else key_counts
    frequent_keys = counts.filter(col("count") >= _MIN_HOT_KEY_ROWS).orderBy(
        desc("count")
    )
    hot_keys = [row[key] for row in frequent_keys.select(key).take(_HOT_KEYS)]
    if not hot_keys:
        return rows.join(table, key, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(
        col(key).isin(hot_keys) | isnull(key), 4 * num_partitions
    ).otherwise(1)
    salted = rows.withColumn("_salt", pmod(xxhash64(row_id), num_salts).cast("int"))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def with_lookup_value(
    rows: DataFrame,
    foreign_key: str,
    table: DataFrame,
    key: str,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add column `name` with `value_col` from the `table` row whose `key` matches `foreign_key`, or null.

    `rows` must have its own `key` column. Rows with a null foreign key, often the majority, join on
    that instead to avoid skew on a null join key.
    """
    lookup = table.select(col(key).alias("_target"), col(value_col).alias("_value"))
    joined = look_up(
        rows.withColumn("_target", coalesce(foreign_key, key)),
        lookup,
        "_target",
        "left",
        row_id=key,
    )
    return joined.select(
        *rows.columns, when(col(foreign_key).isNotNull(), col("_value")).alias(name)
    )
