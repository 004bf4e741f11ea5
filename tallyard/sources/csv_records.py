"""Find record boundaries in CSV files that are too large for a single task.

Quoted fields can contain newlines, so a line alone does not show whether it starts a record. This
is why Spark's built-in reader assigns such a file to a single task. This module splits a file into
chunks of lines and speculatively parses each twice: starting inside and outside a quoted field.
One summary row per chunk then resolves the actual quote state (Ge et al., SIGMOD 2019).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    last,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from tallyard.functions.csv_text import ends_in_quotes, split_records
from tallyard.functions.logic import is_true
from tallyard.scratch import materialize

LINES_PER_CHUNK = 2_000


def assemble_records(lines: DataFrame) -> DataFrame:
    """Convert (`file_name`, `line_id`, `line_text`) rows to (`file_name`, zero-based `record_no`, `text`)."""
    chunks = materialize(
        lines.groupBy(
            "file_name", floor(col("line_id") / LINES_PER_CHUNK).alias("chunk")
        ).agg(
            _concat_in_order(concat("line_text", lit("\n")), "line_id").alias("content")
        )
    )
    starts_inside = col("starts_inside")
    position = col("position")
    is_continuation = starts_inside & (position == 0)
    fragments = (
        chunks.join(materialize(_chunk_states(chunks)), ["file_name", "chunk"])
        .select("*", posexplode(_pieces(starts_inside)).alias("position", "text"))
        # An unterminated quote would absorb the rest of the file. Its first fragment is enough to detect it.
        .filter(~(is_continuation & col("file_ends_inside")))
        .select(
            "file_name",
            "chunk",
            (col("earlier_records") + position - starts_inside.cast("int")).alias(
                "record_no"
            ),
            when(is_continuation, substr("text", lit(2)))
            .otherwise(col("text"))
            .alias("text"),
            (
                is_continuation | (col("ends_inside") & ends_in_quotes(col("text")))
            ).alias("is_partial"),
        )
    )
    partial_records = fragments.filter("is_partial")
    merged_records = partial_records.groupBy("file_name", "record_no").agg(
        _concat_in_order(col("text"), "chunk").alias("text")
    )
    return (
        fragments.filter("NOT is_partial")
        .select(merged_records.columns)
        .unionByName(merged_records)
    )


def _chunk_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's start and end quote states and the number of preceding records."""
    speculative_parses = chunks.withColumns(
        {"fresh": _pieces(lit(False)), "resumed": _pieces(lit(True))}
    )
    summaries = speculative_parses.select(
        "file_name",
        "chunk",
        _last_piece_ends_in_quotes("fresh").alias("fresh_open"),
        _last_piece_ends_in_quotes("resumed").alias("resumed_open"),
        size("fresh").alias("fresh_records"),
        (size("resumed") - 1).alias("resumed_records"),
    )
    # Each chunk either resets the incoming quote state to a fixed value, preserves it, or inverts it.
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("chunk")
    fresh_open = col("fresh_open")
    resumed_open = col("resumed_open")
    flipped = col("flipped")
    last_fixed_state = last(
        when(fresh_open == resumed_open, fresh_open != flipped), ignorenulls=True
    ).over(running_window)
    record_count = when(col("starts_inside"), col("resumed_records")).otherwise(
        col("fresh_records")
    )
    return (
        summaries.withColumn(
            "flipped",
            count_if(fresh_open & ~resumed_open).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", is_true(last_fixed_state) != flipped)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(running_window)
        )
        .select(
            "file_name",
            "chunk",
            "starts_inside",
            "ends_inside",
            max_by("ends_inside", "chunk").over(file_window).alias("file_ends_inside"),
            (F.sum(record_count).over(running_window) - record_count).alias(
                "earlier_records"
            ),
        )
    )


def _pieces(starts_inside: Column) -> Column:
    return split_records(concat(when(starts_inside, '"').otherwise(""), "content"))


def _last_piece_ends_in_quotes(fragments_col: str) -> Column:
    return is_true(ends_in_quotes(try_element_at(fragments_col, lit(-1))))


def _concat_in_order(text: Column, order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, text.alias("part"))))["part"], ""
    )
