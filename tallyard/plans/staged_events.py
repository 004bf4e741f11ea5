"""Storage for staged events, the warehouse's largest table, laid out for incremental nightly appends.

past/<write>/event_month=...      events up to the reporting date; append-only
future/<write>/event_month=...    the few future-dated events; moved to past/ as the reporting date advances
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, trunc
from pyspark.sql.types import BooleanType, StructType

from tallyard.concurrency import run_concurrently
from tallyard.functions.dates import is_after_day, utc_day
from tallyard.functions.logic import is_true
from tallyard.operators.keyed import get_rows_to_insert
from tallyard.scratch import materialize
from tallyard.sources.schemas import DATE, EVENT_SCHEMA, schema_of
from tallyard.sources.tables import Table
from tallyard.transforms.staging import (
    ARRIVAL_ORDER,
    clean_usage_events,
    normalize_usage_events,
)

MONTH_COLUMN = "event_month"
STAGED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, *schema_of(is_future_event=BooleanType(), event_month=DATE)]
)

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 48


class StagedEvents:
    """Cleaned events, deduplicated by first arrival and partitioned by UTC event month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._past = Table(spark, f"{folder}/past", partition_by=[MONTH_COLUMN])
        self._future = Table(spark, f"{folder}/future", partition_by=[MONTH_COLUMN])

    def replace(
        self, unique_df: DataFrame, duplicate_candidates_df: DataFrame, as_of: date
    ) -> None:
        """Restage all events from the output of `split_duplicate_candidates`. Only the candidates are shuffled."""
        deduplicated_df = materialize(
            clean_usage_events(duplicate_candidates_df, as_of)
        )
        events_df = _with_event_month(
            normalize_usage_events(unique_df, as_of).unionByName(deduplicated_df)
        )
        with _concurrent_partition_writers(self._spark):
            run_concurrently(
                self._spark,
                lambda: self._past.replace(events_df.filter("NOT is_future_event")),
                lambda: self._future.replace(
                    events_df.filter(is_after_day("event_ts", as_of))
                ),
            )

    def extend(self, incoming_df: DataFrame, as_of: date) -> list[date | None]:
        """Add incoming events that are not yet staged. `as_of` must not precede the previous reporting date.

        Returns the months that gained past events; None represents events with a null timestamp.
        """
        new_df = get_rows_to_insert(
            self.read(), incoming_df, ["event_id"], [ARRIVAL_ORDER]
        )
        future_df = self._future.read(STAGED_EVENT_SCHEMA)
        events_df = _with_event_month(
            normalize_usage_events(
                new_df.select(EVENT_SCHEMA.names).union(
                    future_df.select(EVENT_SCHEMA.names)
                ),
                as_of,
            )
        )
        appended_df, _ = run_concurrently(
            self._spark,
            lambda: self._past.append(events_df.filter("NOT is_future_event")),
            lambda: self._future.replace(events_df.filter("is_future_event")),
        )
        # Safe to collect: one row per calendar month, regardless of input size.
        return [
            row[MONTH_COLUMN]
            for row in appended_df.select(MONTH_COLUMN).distinct().collect()
        ]

    def read(self) -> DataFrame:
        """Read all staged events. Filtering on `event_month` enables partition pruning."""
        return self._past.read_folders(self.current_folders(), STAGED_EVENT_SCHEMA)

    def current_folders(self) -> list[str]:
        """Return the current data folders for past and future events."""
        return [*self._past.current_folders(), *self._future.current_folders()]


def is_in_months(month_column: str, months: Collection[date | None]) -> Column:
    """Return a null-safe predicate for whether `month_column` is in `months`; None matches null."""
    matches_month = col(month_column).isin([month for month in months if month])
    return (
        matches_month | isnull(month_column)
        if None in months
        else is_true(matches_month)
    )


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a writer open per month partition, unless the session already sets a limit.

    Without concurrent writers, each task sorts by month first and spills a whole input split to disk.
    """
    if spark.conf.get(_MAX_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_SETTING)


def _with_event_month(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn(MONTH_COLUMN, trunc(utc_day(col("event_ts")), "month"))
