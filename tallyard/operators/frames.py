"""Helpers for combining DataFrames and formatting them for output."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct
from pyspark.sql.types import DecimalType

# Size estimates reflect compressed bytes; the in-memory hash table is roughly 20x larger.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
_TRIVIAL_BYTES = 256 * 1024
_TARGET_BYTES_PER_CORE = 16 * 1024 * 1024
_SOURCE_DECIMAL_DIGITS = 18


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree, because each union re-analyzes its entire subplan.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def combine_totals(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    combined_df = union_by_name(dfs)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the plan's estimated size is within the broadcast threshold."""
    return _estimated_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if it is within the broadcast threshold.

    Otherwise the join shuffles, and adaptive query execution (AQE) handles skewed keys.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows


def repartition_for_parsing(
    rows: DataFrame, read_from: DataFrame | None = None
) -> DataFrame:
    """Repartition expensive-to-parse rows across all cores if the input would yield too few partitions.

    Spark splits files by size, but text compresses so well that a few megabytes can be slow to parse.
    Inputs large enough to use every core, or too small to justify a shuffle, are returned unchanged.
    If a join makes the size estimate unreliable, pass the source DataFrame as `read_from`.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(rows if read_from is None else read_from)
    return (
        rows.repartition(num_cores)
        if _TRIVIAL_BYTES < size_bytes < num_cores * _TARGET_BYTES_PER_CORE
        else rows
    )


def explode_slices(rows: DataFrame, slices: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per slice plus an 'all' row, adding `slice_kind` and `slice_value`."""
    all_slices = {"all": lit("all"), **slices}
    slice_structs = [
        struct(lit(kind).alias("slice_kind"), value.alias("slice_value"))
        for kind, value in all_slices.items()
    ]
    return rows.select("*", inline(array(*slice_structs)))


def cast_money_to_double(rows: DataFrame) -> DataFrame:
    """Cast computed monetary columns to double. Amounts copied from a source keep their decimal type."""
    return rows.withColumns(
        {
            field.name: col(field.name).cast("double")
            for field in rows.schema
            if isinstance(field.dataType, DecimalType)
            and field.dataType.precision > _SOURCE_DECIMAL_DIGITS
        }
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
