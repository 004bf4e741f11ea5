"""Load product events from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    greatest,
    json_object_keys,
    lit,
    size,
    when,
)

from tallyard.concurrency import computed_once
from tallyard.functions.logic import content_hash
from tallyard.functions.parsing import (
    parse_timestamp,
    parse_json_object,
    quote_json_numbers,
)
from tallyard.operators.frames import repartition_for_parsing, union_by_name
from tallyard.operators.lookups import look_up
from tallyard.scratch import materialize
from tallyard.sources.schemas import EVENT_SCHEMA, TEXT, schema_of
from tallyard.sources.text_files import TextFiles, with_line_ids

LANDED_STATUS = "landed"
_RAW_EVENT_SCHEMA = schema_of(**dict.fromkeys(EVENT_SCHEMA.names, TEXT))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse batch or streaming lines and set `status` to 'landed', 'not_json' or 'missing_key'.

    Valid ('landed') lines get the uncleaned event columns; invalid lines keep their `line_text` instead.
    """
    line_text = col("line_text")
    event = col("event")
    # A missing key always parses as null, so only lines with a null field need to be parsed again.
    has_null = greatest(*(event[name].isNull() for name in EVENT_SCHEMA.names))
    has_missing_key = has_null & (
        size(array_except(lit(EVENT_SCHEMA.names), json_object_keys(line_text))) > 0
    )
    status = (
        when(event.isNull(), "not_json")
        .when(has_missing_key, "missing_key")
        .otherwise(LANDED_STATUS)
    )

    is_valid = col("status") == LANDED_STATUS
    fields = {name: event[name] for name in EVENT_SCHEMA.names} | {
        "event_ts": parse_timestamp(event["event_ts"])
    }
    return (
        lines_df.withColumn(
            "event", parse_json_object(quote_json_numbers(line_text), _RAW_EVENT_SCHEMA)
        )
        .withColumn("status", status)
        .select(
            *lines_df.drop("line_text").columns,
            "status",
            *(when(is_valid, value).alias(name) for name, value in fields.items()),
            when(~is_valid, line_text).alias("line_text"),
        )
    )


class UsageLog:
    """A batch of event files, parsed once. A file with any invalid line is rejected entirely."""

    def __init__(
        self,
        lines_df: DataFrame,
        names: DataFrame | None = None,
        chosen: DataFrame | None = None,
    ) -> None:
        """Initialize from a DataFrame of `line_id` (arrival order), `file_name` and `line_text`.

        `names` lists all files, since empty files have no lines. If given, `chosen` limits which files are read.
        """
        self._lines = lines_df
        self._names = names
        self._chosen = chosen

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "UsageLog":
        """Load the `.jsonl` and `.jsonl.gz` files under `path`, using file name order as arrival order."""
        files = TextFiles(spark, path, "*.{jsonl,jsonl.gz}")
        return cls(files.lines(), files.names())

    def units(self) -> DataFrame:
        """Return one row per file with the `file_name` and `content_hash` that identify it across loads."""
        return (
            self._with_empty_files(self._lines)
            .groupBy("file_name")
            .agg(content_hash("line_text"))
        )

    def only(self, files_df: DataFrame) -> "UsageLog":
        """Return a log filtered to `files_df`, a subset of `units()`."""
        names = files_df.select("file_name")
        return UsageLog(self._lines, names, chosen=names)

    @computed_once
    def files(self) -> DataFrame:
        """One row per file, with its `lines` and `bad_lines` counts."""
        by_file = self._with_empty_files(self._judged).groupBy("file_name")
        return materialize(
            by_file.agg(
                count("status").alias("lines"),
                count_if(col("status") != LANDED_STATUS).alias("bad_lines"),
            )
        )

    @property
    def events(self) -> DataFrame:
        """The events from valid files with `line_id` and `file_name`, including duplicates."""
        rejected_files_df = self.files.filter("bad_lines > 0").select("file_name")
        valid_df = look_up(
            self._judged, rejected_files_df, "file_name", "left_anti", row_id="line_id"
        )
        return valid_df.select("line_id", "file_name", *EVENT_SCHEMA.names)

    @property
    def bad_lines(self) -> DataFrame:
        """The invalid lines that caused files to be rejected, with their `status` and raw text."""
        invalid_df = self._judged.filter(col("status") != LANDED_STATUS)
        return invalid_df.select("file_name", "line_id", "status", "line_text")

    @computed_once
    def _judged(self) -> DataFrame:
        """The validated lines. This is their only materialization; it also assigns `line_id` for folder input."""
        lines_df = self._lines
        if self._chosen is not None:
            lines_df = look_up(
                lines_df, self._chosen, "file_name", "left_semi", row_id="line_text"
            )
        validated_df = validate_lines(
            repartition_for_parsing(lines_df, read_from=self._lines)
        )
        return (
            materialize(validated_df)
            if "line_id" in validated_df.columns
            else with_line_ids(validated_df)
        )

    def _with_empty_files(self, lines_df: DataFrame) -> DataFrame:
        return (
            lines_df if self._names is None else union_by_name([lines_df, self._names])
        )
