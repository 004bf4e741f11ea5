"""Replay a stored table through a streaming job, for example to load its initial history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tallyard.sources.folders import Folder
from tallyard.sources.tables import Table


def backfill(
    history_df: DataFrame,
    order_col: Column,
    base_path: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `history_df` through a streaming job in similarly sized batches, split on the numeric `order_col`.

    Batches are staged under `base_path` in a single pass, then moved into an inbox folder one at a time.
    `start_job` starts the query on that inbox. Each run finishes before the next batch is moved, which
    preserves batch order. Rerunning with the same `base_path` resumes an interrupted backfill.
    """
    spark = history_df.sparkSession
    staging_table = Table(spark, f"{base_path}/backfill", partition_by=["batch"])
    if not staging_table.exists():
        staging_table.append(
            history_df.withColumn(
                "batch", _batch_number(history_df, order_col, num_batches)
            )
        )

    staging_dir = Folder(spark, staging_table.current_folders()[0])
    inbox_dir = Folder(spark, f"{base_path}/inbox")
    inbox_dir.create()
    stream_df = spark.readStream.schema(history_df.schema).parquet(
        f"{base_path}/inbox", recursiveFileLookup=True
    )
    if inbox_dir.names():
        start_job(stream_df).awaitTermination()
    for partition in filter(
        staging_dir.contains, (f"batch={n}" for n in range(num_batches))
    ):
        staging_dir.move(partition, inbox_dir)
        start_job(stream_df).awaitTermination()


def _batch_number(history_df: DataFrame, order_col: Column, num_batches: int) -> Column:
    percentiles = [n / num_batches for n in range(1, num_batches + 1)]
    *boundaries, _ = history_df.agg(percentile_approx(order_col, percentiles)).first()[
        0
    ] or [None]
    return sum(
        (when(order_col > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
