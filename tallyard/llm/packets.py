"""Shuffle large numbers of small records as compressed packets.

Per-row overhead would dominate if records of only a few words were shuffled as Spark rows. Instead,
each task emits one packet per bucket for every input batch, and Spark shuffles and sorts the packets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.llm.arrays import run_bounds, scrambled
from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    group_batches_by_key,
    map_batches,
    shuffle_partitions,
)

_BUCKETS_PER_TASK = 16


def reduce_in_buckets(
    docs: DataFrame,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Columns]],
    record_schema: pa.Schema,
    min_buckets: float,
    reduce_fn: Callable[[Batches], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Map documents to records, hash-partition them into at least `min_buckets` buckets, and reduce each bucket.

    `map_fn` returns a 64-bit key per record and the columns declared in `record_schema`. Records with
    the same key go to the same bucket. `map_fn` may pre-aggregate within a batch: partitions are read
    in a deterministic order, so a retried task emits exactly the same packets.
    """
    n_tasks = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(min_buckets / _BUCKETS_PER_TASK),
    )
    n_buckets = n_tasks * max(math.ceil(min_buckets / n_tasks), 1)

    def map_partition(batches: Batches) -> Iterator[Columns]:
        compress = zstandard.ZstdCompressor().compress
        for batch in limit_batch_size(batches, "text"):
            keys, columns = map_fn(batch)
            bucket_ids = (scrambled(keys) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            records, bounds = pa.record_batch(list(columns), schema=record_schema).take(
                order
            ), run_bounds(bucket_ids[order])
            packets = [
                compress(records.slice(start, end - start).serialize())
                for start, end in pairwise(bounds)
            ]
            yield bucket_ids[order[bounds[:-1]]], packets

    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        decompress = zstandard.ZstdDecompressor().decompress
        for bucket_batches in group_batches_by_key(batches, "bucket"):
            packets = (
                packet
                for batch in bucket_batches
                for packet in batch["packet"].to_pylist()
            )
            yield from reduce_fn(
                pa.ipc.read_record_batch(decompress(packet), record_schema)
                for packet in packets
            )

    packets_df = map_batches(
        docs.sortWithinPartitions(*docs.columns),
        map_partition,
        "bucket int, packet binary",
    )
    return map_batches(
        packets_df.repartitionById(n_tasks, col("bucket")).sortWithinPartitions(
            "bucket"
        ),
        reduce_partition,
        output_schema,
    )
