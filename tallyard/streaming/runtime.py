"""Streaming query helpers and idempotent sinks that write each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyard.operators.keyed import get_latest_per_key
from tallyard.sources.folders import Folder

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Use RocksDB because state outgrows the heap. Changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's new or changed rows to `write_batch`.

    The number of state partitions is fixed permanently on the first run. It is the session's
    `spark.sql.shuffle.partitions` if set, and otherwise one per core.
    """
    spark = stream_df.sparkSession
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    with _SETTINGS_LOCK, _default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def append_once(path: str, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch to the Parquet partition `batch_id=<n>`, skipping the write if it already exists.

    The partition is committed by an atomic rename, with no directory listing. Returns the stored rows.
    """
    spark = batch_df.sparkSession
    partition = f"batch_id={batch_id}"
    table_dir = Folder(spark, path)
    if table_dir.contains(partition):
        # Force evaluation on replay: Spark commits a batch's state only when its rows are computed.
        batch_df.write.format("noop").mode("append").save()
    else:
        temp_name = f"_writing-{uuid.uuid4().hex}"
        batch_df.write.parquet(f"{path}/{temp_name}")
        table_dir.rename(temp_name, partition)
    return spark.read.schema(batch_df.schema).parquet(f"{path}/{partition}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns from a Parquet sink, or return an empty DataFrame before its first batch."""
    if not Folder(spark, path).names():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


class UpsertSink:
    """A merge-on-read Parquet sink that upserts a stream's changed rows by key.

    Each batch is appended, so write cost is proportional to the changes; reads return the latest row
    per key. Every `compact_every` batches, the current rows are compacted into a new generation.
    Only the latest committed generation is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_cols: Sequence[str],
        compact_every: int = 50,
    ) -> None:
        self._spark, self._folder = spark, path
        self._schema = StructType([*schema, StructField("batch_id", LongType())])
        self._keys = key_cols
        self._compact_every = compact_every

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. The write is idempotent."""
        generation, batch_offset = divmod(batch_id, self._compact_every)
        if generation and not batch_offset:
            previous_df = self._rows_of(generation - 1)
            updates_df = self._latest(
                updates_df.withColumn("batch_id", lit(batch_id)).unionByName(
                    previous_df
                )
            )
        append_once(self._path(generation), updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        table_dir = Folder(self._spark, self._folder)
        max_generation = max(
            (int(name.removeprefix("generation=")) for name in table_dir.names()),
            default=0,
        )
        is_committed = table_dir.contains(
            f"generation={max_generation}/batch_id={max_generation * self._compact_every}"
        )
        return self._latest(
            self._rows_of(max_generation if is_committed else max_generation - 1)
        )

    def _path(self, generation: int) -> str:
        return f"{self._folder}/generation={generation}"

    def _rows_of(self, generation: int) -> DataFrame:
        return read_or_empty(self._spark, self._path(generation), self._schema)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._keys, ["batch_id"]).drop("batch_id")


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the config when it starts."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
