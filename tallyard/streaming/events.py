"""Deduplicate the at-least-once event stream into curated events and maintain running usage counts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from tallyard.functions.logic import sum_or_zero
from tallyard.operators.frames import union_by_name
from tallyard.sources.folders import Folder
from tallyard.sources.schemas import COUNT, DATE, EVENT_SCHEMA, TEXT, schema_of
from tallyard.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    UpsertSink,
    append_once,
    read_or_empty,
    start_query,
)
from tallyard.transforms.staging import ARRIVAL_ORDER, normalize_usage_events
from tallyard.transforms.usage import (
    DAILY_DISTINCTS,
    MONTHLY_DISTINCTS,
    with_event_periods,
)


class RunningCounts:
    """Maintains event counts and exact distinct counts per group, allowing arbitrarily late events.

    Each batch of new events is pre-aggregated to one row per group, measure and distinct value, so a
    high-volume account sends one row downstream instead of millions. The query deduplicates these rows
    with one fixed-size state entry each and counts only the first occurrence, so queuing a batch is
    idempotent. Processed files are archived to keep the queue small.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: StructType,
        distincts: Mapping[str, str],
    ) -> None:
        self._keys = keys.names
        self._distincts = distincts
        self._measures = ["event_count", *distincts]
        self._sighting = StructType(
            [*keys, *schema_of(measure=IntegerType(), value=TEXT, weight=COUNT)]
        )
        self._spark = spark
        self._queue, self._archive = (
            f"{folder}/sightings/{name}/{subfolder}"
            for subfolder in ("queued", "counted")
        )
        counts_schema = StructType(
            [*keys, *schema_of(**dict.fromkeys(self._measures, COUNT))]
        )
        self._sink = UpsertSink(spark, f"{folder}/{name}", counts_schema, self._keys)
        self._checkpoint = f"{folder}/checkpoints/{name}"

    @classmethod
    def per_day(cls, spark: SparkSession, folder: str) -> "RunningCounts":
        """Create running counts of events, accounts, users and sessions per day."""
        return cls(
            spark,
            folder,
            "engagement_daily",
            schema_of(event_date=DATE),
            DAILY_DISTINCTS,
        )

    @classmethod
    def per_account_month(cls, spark: SparkSession, folder: str) -> "RunningCounts":
        """Create running counts of events, users and sessions per account and month."""
        keys = schema_of(account_id=TEXT, usage_month=DATE)
        return cls(spark, folder, "usage_account_monthly", keys, MONTHLY_DISTINCTS)

    def note(self, new_events_df: DataFrame, batch_id: int) -> None:
        """Pre-aggregate a batch and queue it for counting. It must not contain events from earlier batches.

        The event count is encoded as measure 0, with the batch ID as its value and the count as its weight.
        """
        measure_values = posexplode(
            array(lit(str(batch_id)), *self._distincts.values())
        )
        preaggregated_df = (
            with_event_periods(new_events_df)
            .select(*self._keys, measure_values.alias("measure", "value"))
            .dropna(subset="value")
            .groupBy(*self._keys, "measure", "value")
            .agg(when(col("measure") == 0, count("*")).otherwise(1).alias("weight"))
        )
        preaggregated_df.write.parquet(self._queue, mode="append")

    def start(self, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume the query that aggregates the queued rows."""
        agg_exprs = [
            sum_or_zero(when(col("measure") == index, col("weight"))).alias(name)
            for index, name in enumerate(self._measures)
        ]
        Folder(self._spark, self._queue).create()
        reader = self._spark.readStream.options(
            cleanSource="archive", sourceArchiveDir=self._archive
        )
        deduped_df = (
            reader.schema(self._sighting)
            .parquet(self._queue)
            .dropDuplicates([*self._keys, "measure", "value"])
        )
        return start_query(
            deduped_df.groupBy(*self._keys).agg(*agg_exprs),
            self._sink.write,
            self._checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the current counts for each group."""
        return self._sink.read()


class CuratedEvents:
    """An append-only table holding the first delivery of each event, excluding future-dated events.

    Duplicates can have different payloads, and `dropDuplicates` would keep an arbitrary one within a
    batch. Instead, the state counts deliveries per event: an event is new if all of its deliveries are
    in the current batch. The state holds only an ID and a count, and earlier events are never rescanned.
    Each batch's new events are also forwarded to every `RunningCounts` in `counts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        counts: Sequence[RunningCounts] = (),
    ) -> None:
        self._spark = spark
        self._folder = f"{folder}/curated_events"
        self._checkpoint = f"{folder}/checkpoints/curated_events"
        self._as_of = as_of
        self._counts = counts

    def start(
        self, deliveries: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw events. Micro-batches must be in arrival order."""
        delivery_counts_df = deliveries.groupBy("event_id").agg(
            count("*").alias("deliveries_ever")
        )
        return start_query(
            union_by_name([deliveries, delivery_counts_df]),
            self._write,
            self._checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the curated events written so far."""
        return read_or_empty(self._spark, self._folder, EVENT_SCHEMA)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = (
            batch_df.groupBy("event_id")
            .agg(
                min_by(struct(*EVENT_SCHEMA.names[1:]), ARRIVAL_ORDER).alias("first"),
                (count(ARRIVAL_ORDER) == F.max("deliveries_ever")).alias("is_new"),
            )
            .filter("is_new")
            .select("event_id", "first.*")
        )
        curated_df = normalize_usage_events(new_events_df, self._as_of).filter(
            "NOT is_future_event"
        )
        written_df = append_once(
            self._folder, curated_df.select(EVENT_SCHEMA.names), batch_id
        )
        for running_counts in self._counts:
            running_counts.note(written_df, batch_id)
