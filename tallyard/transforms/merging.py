"""Key normalization and upserts for merging newly loaded records into existing tables."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim

from tallyard.functions.text import is_blank
from tallyard.operators.keyed import upsert
from tallyard.sources.schemas import LANDED_SOURCES, SOURCE_KEYS, TEXT

# Ordering columns for CSV records with the same key. The record that sorts highest is the latest.
EXPORT_ORDER = ["exported_on", "file_name", "record_no"]


def trimmed_key(source: str) -> dict[str, Column]:
    """Return a source's key expressions by column name, with strings trimmed for comparison and storage."""
    schema = LANDED_SOURCES[source]
    return {
        name: trim(name) if schema[name].dataType == TEXT else col(name)
        for name in SOURCE_KEYS[source]
    }


def has_key(source: str) -> Column:
    """Match records whose key columns are all non-null and non-blank."""
    return reduce(
        and_, (~is_blank(col(name).cast("string")) for name in SOURCE_KEYS[source])
    )


def prepare_for_merge(records: DataFrame, source: str) -> DataFrame:
    """Drop records with a null or blank key column and trim the remaining keys."""
    return records.filter(has_key(source)).withColumns(trimmed_key(source))


def with_baseline_export_order(
    landed_records: DataFrame, source: str, export_date: date | None = None
) -> DataFrame:
    """Trim keys and add `EXPORT_ORDER` columns that sort landed records before the exports on `export_date`.

    If `export_date` is None, the records sort before all exports.
    """
    return landed_records.withColumns(
        {
            **trimmed_key(source),
            "exported_on": lit(export_date).cast("date"),
            "file_name": lit(None).cast("string"),
            "record_no": lit(None).cast("long"),
        }
    )


def upsert_exports(target: DataFrame, updates: DataFrame, source: str) -> DataFrame:
    """Return `target` with the latest CSV record for each key upserted."""
    return upsert(
        target, prepare_for_merge(updates, source), SOURCE_KEYS[source], EXPORT_ORDER
    )
