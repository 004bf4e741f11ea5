"""Key-based operators: deduplication, insert-only merges, upserts and version histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyard.functions.logic import is_true
from tallyard.scratch import materialize

# Maximum number of 64-bit words (one per row) in the duplicate-key filter, regardless of input size.
_FILTER_WORDS = 2**20


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark plans a filter on row number 1 as a window group limit on both sides of the shuffle. Each
    input task emits one row per key, so heavily duplicated keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls sorting lowest."""
    return first_per_key(rows, keys, [desc(name) for name in order_by])


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in `copies`. Null keys are included."""
    return rows.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique key and possible duplicates. A key is never split.

    Only key hashes are shuffled. Each duplicate hash sets a bit in a broadcast Bloom filter of bounded
    size. False positives increase as the filter fills up, but there are no false negatives.
    """
    key_hash = xxhash64(*keys)

    def word_index(hash_code: Column) -> Column:
        return shiftrightunsigned(hash_code, 6).bitwiseAND(_FILTER_WORDS - 1)

    def bit_mask(hash_code: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), hash_code.bitwiseAND(63).cast("int")
        )

    duplicates = find_duplicate_keys(rows.select(key_hash.alias("code")), ["code"])
    bitmap = duplicates.groupBy(word_index(col("code")).alias("_word")).agg(
        bit_or(bit_mask(col("code"))).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index(key_hash)).join(
        broadcast(materialize(bitmap)), "_word", "left"
    )
    is_candidate = is_true(col("_bits").bitwiseAND(bit_mask(key_hash)) != 0)
    return joined.filter(~is_candidate).select(*rows.columns), joined.filter(
        is_candidate
    ).select(*rows.columns)


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows for an insert-only merge: the first `source` row for each key not in `target`.

    Only the target's key columns are scanned, once, and they are first filtered to the source keys,
    so a small batch can be matched against a very large target without shuffling the target.
    """
    source_keys = materialize(source.select(*keys).distinct())
    existing_keys = materialize(
        target.select(*keys).join(source_keys, list(keys), "left_semi")
    )
    return first_per_key(source, keys, order_by).join(
        existing_keys, list(keys), "left_anti"
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert `changes` into `target`, keeping the row with the highest `version_cols` for each key.

    Target rows are versioned too, so changes are idempotent and can be applied in any order. On a
    tie, the change takes precedence. Only rows with changed keys are sorted.
    """
    changed_keys = changes.select(*keys).distinct()
    matched = target.join(changed_keys, list(keys), "left_semi").withColumn(
        "_is_change", lit(False)
    )
    candidates = matched.unionByName(changes.withColumn("_is_change", lit(True)))
    latest = get_latest_per_key(candidates, keys, [*version_cols, "_is_change"]).drop(
        "_is_change"
    )
    return (
        target.join(changed_keys, list(keys), "left_anti")
        .unionByName(latest)
        .select(*target.columns)
    )


def version_history(
    snapshots: DataFrame, key: str, day: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions, valid over `[valid_from, valid_to)`, from one snapshot per key and day.

    A new version starts whenever a tracked column changes. Each window partition has at most one row per day.
    """
    window = Window.partitionBy(key).orderBy(day)
    values = struct(*tracked_cols)
    flagged = snapshots.withColumn("_same", values.eqNullSafe(lag(values).over(window)))
    return flagged.filter(~col("_same")).select(
        key,
        F.row_number().over(window).alias("version_no"),
        col(day).alias("valid_from"),
        lead(day).over(window).alias("valid_to"),
        *tracked_cols,
    )
