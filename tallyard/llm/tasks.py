"""Helpers for running vectorized Python on size-limited Arrow batches in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyard.llm.arrays import lengths_to_offsets, run_bounds
from tallyard.operators.frames import repartition_for_parsing
from tallyard.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

# Index arrays use about 20x the memory of the text they index.
BATCH_BYTES = 4 * 1024 * 1024
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields columns as Arrow arrays, NumPy arrays or lists.

    If the session has no Arrow batch byte limit, this sets one for the rest of the session.
    """
    spark = df.sparkSession
    _configure_local_worker_imports(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in map_fn(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute_fn: Callable[..., Columns],
    added_schema: str,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns declared in `added_schema` by applying `compute_fn` to batches of `input_cols`.

    Batches are split by the size of the first input column. The `carry` columns (default: all) are
    passed through unless an added column replaces them.
    """
    new_fields = StructType.fromDDL(added_schema).fields
    new_names = {field.name.lower() for field in new_fields}
    passthrough_names = {
        name.lower() for name in (df.columns if carry is None else carry)
    } - new_names
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() in passthrough_names
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *new_fields]

    # Rename columns by position to avoid name collisions.
    num_cols = len(df.columns)
    num_inputs = len(input_cols)
    renamed_df = df.select("*", *input_cols).toDF(
        *(f"c{i}" for i in range(num_cols + num_inputs))
    )
    input_df = renamed_df.select(
        *(
            f"c{i}"
            for i in [*range(num_cols, num_cols + num_inputs), *passthrough_indices]
        )
    )

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for batch in limit_batch_size(batches):
            yield [
                *batch.columns[num_inputs:],
                *compute_fn(*batch.columns[:num_inputs]),
            ]

    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    return map_batches(input_df, append_columns, schema).toDF(
        *(field.name for field in fields)
    )


def limit_batch_size(
    batches: Batches, column: int | str = 0, limit: int = BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries so `column` holds about `limit` bytes (text) or elements (lists)."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        row_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(run_bounds(row_offsets // limit)):
            yield batch.slice(start, end - start)


def group_batches_by_key(batches: Batches, key: str) -> Iterator[Batches]:
    """Yield one iterator of batches per key. The partition must be sorted by the integer column `key`."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_bounds(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_keyed_slices(), key=lambda pair: pair[0]):
        yield (batch for _, batch in group)


def repartition_small_input(
    df: DataFrame, read_from: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores, unless its source (`read_from` or `df`) has a file per core."""
    repartitioned = repartition_for_parsing(df, read_from)
    if repartitioned is df:
        return df
    files = (df if read_from is None else read_from).inputFiles()
    return (
        df
        if len(files) >= df.sparkSession.sparkContext.defaultParallelism
        else repartitioned
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame in the shared scratch directory and clean up its shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so disk usage would grow across steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _configure_local_worker_imports(spark: SparkSession) -> None:
    """Add this copy of the library to the workers' PYTHONPATH in local mode. On a cluster, use `--py-files`."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            filter(None, [*existing_paths, str(Path(__file__).parents[2])])
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
