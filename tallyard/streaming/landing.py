"""Ingest a stream of JSON event lines into the landing layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tallyard.sources.schemas import EVENT_SCHEMA, TEXT, schema_of
from tallyard.sources.usage_log import LANDED_STATUS, validate_lines
from tallyard.streaming.runtime import AVAILABLE_NOW, Trigger, read_or_empty

_LINE_SCHEMA = schema_of(line_id=LongType(), file_name=TEXT)
_STORED_LINE_SCHEMA = StructType(
    [*_LINE_SCHEMA, *EVENT_SCHEMA, *schema_of(status=TEXT, line_text=TEXT, output=TEXT)]
)
_RAW_EVENTS = "raw_events"
_QUARANTINE = "quarantine"


class UsageLanding:
    """Appends valid lines to the raw `events` and invalid lines to `quarantine`.

    A stream has no end of file, so each line is validated independently. Both outputs are partitions
    of a single Spark file sink, so each batch is committed to both atomically.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._folder = f"{base_path}/usage_lines"
        self._checkpoint = f"{base_path}/checkpoints/usage_lines"

    def start(
        self, lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of `line_id`, `file_name` and `line_text`."""
        output_partition = when(col("status") == LANDED_STATUS, _RAW_EVENTS).otherwise(
            _QUARANTINE
        )
        writer = (
            validate_lines(lines_df)
            .withColumn("output", output_partition)
            .writeStream.trigger(**trigger)
        )
        return writer.start(
            self._folder,
            "parquet",
            partitionBy="output",
            checkpointLocation=self._checkpoint,
        )

    def events(self) -> DataFrame:
        """Return the raw events ingested so far, including duplicates."""
        return (
            self._stored()
            .filter(col("output") == _RAW_EVENTS)
            .select(*_LINE_SCHEMA.names, *EVENT_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their raw text and the rejection reason in `status`."""
        return (
            self._stored()
            .filter(col("output") == _QUARANTINE)
            .select(*_LINE_SCHEMA.names, "status", "line_text")
        )

    def read(self) -> DataFrame:
        """Return all ingested lines with their `status`. Event columns are null for invalid lines."""
        return self._stored().select(*_LINE_SCHEMA.names, "status", *EVENT_SCHEMA.names)

    def _stored(self) -> DataFrame:
        return read_or_empty(self._spark, self._folder, _STORED_LINE_SCHEMA)
