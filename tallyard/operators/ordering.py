"""Window calculations over groups too large for a single task.

A window function sorts each group in one task. These operators instead range-partition the rows
evenly, regardless of group. Each partition is processed independently, and a summary with one row
per partition carries the result across partition boundaries. The partitions are materialized
because Spark samples the data to choose boundaries, so recomputing could produce different ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyard.operators.frames import broadcast_if_small
from tallyard.scratch import materialize


def with_rank(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add a consecutive global rank starting at 1. `order_by` must have no ties."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = with_row_number(
        partitioned.withColumn("_range", spark_partition_id()), ["_range"], name
    )
    return numbered.select(*df.columns, name)


def with_row_number(
    df: DataFrame, chunk_cols: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in read order, restarting for each `within` group.

    `chunk_cols` identify and order the chunks of rows that one task reads sequentially, such as file
    blocks. Only one summary row per chunk is sorted, not the rows themselves. If `with_read_order`
    was already applied, the rows may have been shuffled since, and whole chunks dropped.
    """
    keys = [*within, *chunk_cols]
    df = materialize(df if "_serial" in df.columns else with_read_order(df))
    chunk_stats = df.groupBy(*keys).agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*within).orderBy(*chunk_cols)
    )
    offsets = materialize(
        chunk_stats.select(*keys, (cumulative_count - col("last")).alias("_shift"))
    )
    return (
        df.join(broadcast_if_small(offsets), keys)
        .withColumn(name, col("_serial") + col("_shift"))
        .drop("_serial", "_shift")
    )


def with_read_order(df: DataFrame) -> DataFrame:
    """Record the order in which rows are read, for later use by `with_row_number`."""
    return df.withColumn("_serial", monotonically_increasing_id())


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running totals up to and including each row. `order_by` must have no ties.

    `totals` maps each output column to the non-null column that it sums. The totals restart for each
    group of the `within` columns, which must also be non-null.
    """
    keys = [*within, "_range"]
    partitioned = _range_partition(df, [*within, *order_by])
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # This window has one row per shuffle partition, regardless of input size.
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*keys).agg(
        *(
            coalesce(F.sum(F.sum(measure)).over(offset_window), lit(0)).alias(name)
            for name, measure in totals.items()
        )
    )
    return (
        partitioned.join(offsets, keys)
        .withColumns(
            {
                name: col(name) + F.sum(measure).over(local_window)
                for name, measure in totals.items()
            }
        )
        .select(*df.columns, *totals)
    )


def with_next_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the next row's `value` for each `key`, or null on its last row. `key` and `value` must be non-null."""
    partitioned = _range_partition(df, [key, *order_by])
    first_row = F.min(struct(key, *order_by, value.alias("_value")))
    # One row per shuffle partition, regardless of input size.
    boundary_values = (
        partitioned.groupBy("_range")
        .agg(first_row.alias("first"))
        .select(
            lag("_range").over(Window.orderBy("_range")).alias("_range"),
            col("first")[key].alias(key),
            col("first._value").alias("_across_cut"),
        )
    )
    local_window = Window.partitionBy("_range", key).orderBy(*order_by)
    return (
        partitioned.withColumn(name, lead(value).over(local_window))
        .join(broadcast(boundary_values), ["_range", key], "left")
        .select(*df.columns, coalesce(name, "_across_cut").alias(name))
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
