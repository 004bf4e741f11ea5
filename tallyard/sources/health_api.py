"""Load health snapshots from the stored responses of a paginated API.

A walk is a pagination chain: it starts at the first request and follows each page's cursor or failed
request's retry URL. Only responses in that chain are loaded, and only if it reaches a final page.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    isnotnull,
    least,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from tallyard.concurrency import computed_once
from tallyard.functions.logic import content_hash
from tallyard.functions.parsing import (
    json_number,
    json_value,
    parse_date,
    parse_json_object,
)
from tallyard.operators.frames import repartition_for_parsing
from tallyard.operators.lookups import look_up
from tallyard.scratch import materialize, materialize_with_metrics
from tallyard.sources.schemas import HEALTH_RECORD_SCHEMA, TEXT, schema_of
from tallyard.sources.text_files import TextFiles

FIRST_REQUEST = "cursor_01.json"
MAX_REQUESTS = 100
OK_STATUS = "200"

# Walks with more responses than this are pruned with joins before a single task traverses them.
_RESPONSES_PER_TASK = 1_000

# One schema covers pages and error bodies. Variant fields distinguish JSON nulls from missing keys.
_VARIANT = VariantType()
_BODY_SCHEMA = schema_of(
    page=_VARIANT,
    next_cursor=TEXT,
    results=ArrayType(TEXT),
    error=_VARIANT,
    status=TEXT,
    retry_url=TEXT,
)
_PAGE_SCHEMA = schema_of(
    page=_VARIANT,
    results=ArrayType(schema_of(**dict.fromkeys(HEALTH_RECORD_SCHEMA.names, _VARIANT))),
)


class HealthPull:
    """A batch of health API responses containing any number of walks."""

    def __init__(self, responses: DataFrame, max_requests: int = MAX_REQUESTS) -> None:
        """Initialize from one row of `walk_id`, `request` and `body` per stored response."""
        self._responses = responses
        self._max_requests = max_requests

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "HealthPull":
        """Read the `.json` files under a folder, each named after its request, with one walk per subfolder.

        A numeric subfolder name is used as the `walk_id`; any other name is hashed.
        Top-level files belong to walk 0.
        """
        subfolder = regexp_extract("file_name", "(?s)^(.*)/", 1)
        numeric_id = when(subfolder.rlike(r"\A[1-9]\d*\z"), subfolder.try_cast("long"))
        return cls(
            TextFiles(spark, folder, "*.json")
            .documents()
            .select(
                when(subfolder == "", 0)
                .otherwise(coalesce(numeric_id, xxhash64(subfolder)))
                .alias("walk_id"),
                substring_index("file_name", "/", -1).alias("request"),
                col("content").alias("body"),
            )
        )

    def units(self) -> DataFrame:
        """Return one identifying row per walk: `walk_id` and `content_hash`."""
        return self._responses.groupBy("walk_id").agg(content_hash("request", "body"))

    def only(self, units: DataFrame) -> "HealthPull":
        """Return a batch containing only the walks listed in `units`."""
        selected_responses = look_up(
            self._responses,
            units.select("walk_id"),
            "walk_id",
            "left_semi",
            row_id="request",
        )
        return HealthPull(selected_responses, self._max_requests)

    @computed_once
    def requests(self) -> DataFrame:
        """One row per request made, with its `step` and its walk's `outcome`: complete, broken or loop.

        Each walk's links are collected into a bounded map that excludes the record payloads.
        Traversal then needs a single shuffle instead of a join for each of up to `max_requests` steps.
        """
        response_map = col("replies")

        def append_next_request(visited: Column, _: Column) -> Column:
            next_request = response_map[element_at(visited, -1)]["next_request"]
            return when(next_request.isNull(), visited).otherwise(
                array_append(visited, next_request)
            )

        last_response = response_map[element_at("visited", -1)]
        outcome = (
            when(last_response["next_request"].isNotNull(), "loop")
            .when(last_response["is_page"], "complete")
            .otherwise("broken")
        )
        envelope = struct("is_page", "status", "row_count", "detail", "next_request")
        response = response_map[col("request")]
        return materialize(
            self._without_crowds(
                materialize(_parse_responses(repartition_for_parsing(self._responses)))
            )
            .groupBy("walk_id")
            .agg(
                map_from_entries(collect_list(struct("request", envelope))).alias(
                    "replies"
                )
            )
            .withColumn(
                "visited",
                aggregate(
                    array_repeat(lit(0), self._max_requests - 1),
                    lit([FIRST_REQUEST]),
                    append_next_request,
                ),
            )
            .withColumn("outcome", outcome)
            .select(
                "walk_id",
                "replies",
                "outcome",
                posexplode("visited").alias("index", "request"),
            )
            .select(
                "walk_id",
                (col("index") + 1).alias("step"),
                "request",
                coalesce(response["status"], lit("unreadable")).alias("status"),
                coalesce(response["row_count"], lit(0)).alias("row_count"),
                response["detail"].alias("detail"),
                "outcome",
            )
        )

    @property
    def snapshots(self) -> DataFrame:
        """Records from complete, valid walks, with their `arrival_no` and source page."""
        return self._records.join(self._spoiled_walks, "walk_id", "left_anti").drop(
            "is_sound"
        )

    @property
    def failed_walks(self) -> DataFrame:
        """Rejected walks with their failure `reason`: broken, loop or bad_record."""
        incomplete_walks = self.requests.filter("step = 1 AND outcome <> 'complete'")
        invalid_walks = self._spoiled_walks.withColumn("reason", lit("bad_record"))
        return incomplete_walks.select(
            "walk_id", col("outcome").alias("reason")
        ).unionByName(invalid_walks)

    @property
    def _spoiled_walks(self) -> DataFrame:
        return self._records.filter("NOT is_sound").select("walk_id").distinct()

    @computed_once
    def _records(self) -> DataFrame:
        """Records from complete walks. `is_sound` means all keys are present and both numbers parse."""
        # Each window partition has at most `max_requests` rows.
        cumulative_count = F.sum("row_count").over(
            Window.partitionBy("walk_id").orderBy("step")
        )
        pages = self.requests.filter("outcome = 'complete' AND row_count > 0").select(
            "walk_id",
            "request",
            (cumulative_count - col("row_count")).alias("earlier_records"),
        )
        result = col("result")
        fields = {
            name: json_value(result[name], "string")
            for name in HEALTH_RECORD_SCHEMA.names
        }
        fields["snapshot_month"] = parse_date(fields["snapshot_month"])
        fields["health_score"] = json_number(result["health_score"], "double")
        fields["open_tickets"] = json_number(result["open_tickets"], "int")
        return materialize(
            repartition_for_parsing(self._responses)
            .join(pages, ["walk_id", "request"])
            .withColumn("body", parse_json_object(col("body"), _PAGE_SCHEMA))
            .withColumn("source_page", json_value(col("body.page"), "int"))
            # An array with a non-object element may parse as null, which yields one record with no keys.
            .select("*", posexplode_outer("body.results").alias("index", "result"))
            .select(
                "walk_id",
                (col("earlier_records") + col("index") + 1).alias("arrival_no"),
                *(value.alias(name) for name, value in fields.items()),
                "source_page",
                col("request").alias("source_request"),
                least(*(result[name].isNotNull() for name in fields)).alias(
                    "has_all_keys"
                ),
            )
            .withColumn(
                "is_sound",
                col("has_all_keys")
                & isnotnull("health_score")
                & isnotnull("open_tickets"),
            )
            .drop("has_all_keys")
        )

    def _without_crowds(self, responses: DataFrame) -> DataFrame:
        """Prune oversized walks to the responses reachable from their first request.

        Uses pointer jumping: each iteration doubles the span of each link and the distance reached.
        """
        large_walks = (
            responses.groupBy("walk_id")
            .count()
            .filter(col("count") > _RESPONSES_PER_TASK)
        )
        if large_walks.isEmpty():
            return responses
        large_walks = materialize(large_walks.select("walk_id"))
        join_keys = ["walk_id", "request"]
        links = (
            responses.join(large_walks, "walk_id")
            .select(*join_keys, "next_request")
            .dropna()
        )
        reachable = large_walks.withColumn("request", lit(FIRST_REQUEST))
        metrics = None
        for _ in range(self._max_requests.bit_length()):
            links = materialize(links)
            previous_metrics = metrics
            successors = (
                reachable.join(links, join_keys)
                .select("walk_id", "next_request")
                .toDF(*join_keys)
            )
            reachable, metrics = materialize_with_metrics(
                reachable.unionByName(successors).distinct(), rows=count("*")
            )
            if metrics == previous_metrics:
                break
            next_links = links.toDF("walk_id", "next_request", "beyond")
            links = links.join(next_links, ["walk_id", "next_request"]).select(
                *join_keys, col("beyond").alias("next_request")
            )
        small_walk_responses = responses.join(large_walks, "walk_id", "left_anti")
        return small_walk_responses.unionByName(
            reachable.join(responses, join_keys, "left")
        )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's metadata. `status` is null if the body is neither a page nor an error."""
    body, is_page = col("body"), col("is_page")
    is_error = body["error"].isNotNull()

    def null_if_empty(text: Column) -> Column:
        return nullif(text, lit(""))

    def select_by_type(error_value: Column, page_value: Column) -> Column:
        return when(is_error, error_value).when(is_page, page_value)

    return (
        responses.withColumn("body", parse_json_object(body, _BODY_SCHEMA))
        .withColumn("page", json_number(body["page"], "int"))
        .withColumn("results", array_size(body["results"]))
        .withColumn("is_page", ~is_error & isnotnull("page") & isnotnull("results"))
        .select(
            "walk_id",
            "request",
            "is_page",
            select_by_type(
                coalesce(body["status"], lit("error")), lit(OK_STATUS)
            ).alias("status"),
            select_by_type(
                json_value(body["error"], "string"), concat(lit("page="), "page")
            ).alias("detail"),
            select_by_type(
                null_if_empty(body["retry_url"]),
                concat(null_if_empty(body["next_cursor"]), lit(".json")),
            ).alias("next_request"),
            when(is_page, col("results")).cast("long").alias("row_count"),
        )
    )
