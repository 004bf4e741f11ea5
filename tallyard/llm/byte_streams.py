"""Stream raw bytes from files of any size, on any storage system that Spark supports.

Spark's binary source loads each file fully into memory. The text source streams and does not interpret
the bytes between separators. Hadoop's pass-through codec prevents it from decompressing or splitting
a file, so a single task receives all chunks of a file in order.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.llm.tasks import Batches

# CRLF is common in text and occurs about once per 64 kB in compressed data.
_SEPARATOR = "\r\n"


def read(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively read files ending in `suffix` under `directory` as binary chunks for `iter_file_streams`."""
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The equivalent config key in the shaded Hadoop client bundled with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    reader = spark.read.options(**passthrough_options)
    chunks_df = reader.text(
        directory,
        lineSep=_SEPARATOR,
        pathGlobFilter=f"*{suffix}",
        recursiveFileLookup=True,
    )
    return chunks_df.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )


def iter_file_streams(batches: Batches) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the path and byte stream of each file in a partition from `read`. Spark drops a leading byte order mark."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (path, file_size), file_rows in groupby(rows, key=lambda row: row[:2]):
        yield path, _restore_separators((chunk for *_, chunk in file_rows), file_size)


def _restore_separators(
    chunks: Iterator[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Append the separator to each chunk, using the file size to determine whether the last chunk had one."""
    for chunk in chunks:
        if len(chunk) > remaining_bytes:
            raise OSError(
                "A file gave more bytes than it has; this Hadoop ignores the pass-through codec."
            )
        yield (chunk + _SEPARATOR.encode())[:remaining_bytes]
        remaining_bytes -= len(chunk) + len(_SEPARATOR)
