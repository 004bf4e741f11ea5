"""Scratch tables in the cluster's shared checkpoint directory.

DataFrames that are reused or built up iteratively are materialized there as Parquet. Unlike a
cache, a scratch table survives executor loss, truncates lineage, supports column pruning, and
gives the planner accurate size statistics for choosing broadcast joins.
"""

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyard.sources.folders import Folder

_RUN_FOLDER = f"tallyard-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path scoped to this run and accessible to all executors."""
    return f"{_shared_root(spark)}/{_RUN_FOLDER}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "frame")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that read from it become unusable."""
    run_folder = Folder(spark, f"{_shared_root(spark)}/{_RUN_FOLDER}")
    run_folder.file_system.delete(run_folder.hadoop_path, True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_root()


@cache
def _local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
