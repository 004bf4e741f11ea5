"""Track each deal's stage from transitions that may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.dates import is_after_day
from tallyard.sources.schemas import COUNT, TIMESTAMP, TEXT, schema_of
from tallyard.streaming.runtime import AVAILABLE_NOW, Trigger, UpsertSink, start_query
from tallyard.transforms.deals import first_close, last_move
from tallyard.transforms.staging import clean_stage_history

_DEAL_STAGE_SCHEMA = schema_of(
    opportunity_id=TEXT,
    transitions=COUNT,
    stage_asof=TEXT,
    stage_changed_at=TIMESTAMP,
    first_close_stage=TEXT,
    first_closed_at=TIMESTAMP,
)


class DealStages:
    """Maintains one row per deal with its latest stage and first close.

    The state consists of count, max and min aggregates, so the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, base_path: str, as_of: date) -> None:
        self._sink = UpsertSink(
            spark, f"{base_path}/deal_stages", _DEAL_STAGE_SCHEMA, ["opportunity_id"]
        )
        self._checkpoint = f"{base_path}/checkpoints/deal_stages"
        self._as_of = as_of

    def start(
        self, transitions_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw stage transitions."""
        latest_transition = last_move(lit(True))
        first_close_transition = first_close()
        stages_df = (
            clean_stage_history(transitions_df)
            .filter(
                isnotnull("opportunity_id") & ~is_after_day("changed_at", self._as_of)
            )
            .groupBy("opportunity_id")
            .agg(
                count("*").alias("transitions"),
                latest_transition["to_stage"].alias("stage_asof"),
                latest_transition["changed_at"].alias("stage_changed_at"),
                first_close_transition["to_stage"].alias("first_close_stage"),
                first_close_transition["changed_at"].alias("first_closed_at"),
            )
        )
        return start_query(stages_df, self._sink.write, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the current row for each deal."""
        return self._sink.read()
