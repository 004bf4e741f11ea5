"""Read folders of text files, tracking each line's source file and position."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from tallyard.operators.frames import union_by_name
from tallyard.operators.ordering import with_row_number, with_read_order
from tallyard.sources.folders import Folder


class TextFiles:
    """Reads the UTF-8 files under a folder that match a glob. `file_name` is the path relative to the folder."""

    def __init__(self, spark: SparkSession, base_path: str, glob: str) -> None:
        self._spark = spark
        self._options = {
            "path": base_path,
            "pathGlobFilter": glob,
            "recursiveFileLookup": True,
        }
        self._root = Folder(spark, base_path).absolute_path().rstrip("/")
        self._whole = spark.read.load(format="binaryFile", **self._options)

    def names(self) -> DataFrame:
        """Return every `file_name`. Uses Spark's file listing because scans skip empty files."""
        paths_df = self._spark.createDataFrame(
            pa.table({"path": pa.array(self._whole.inputFiles(), pa.string())})
        )
        return paths_df.select(self._file_name("path"))

    def documents(self, up_to: int | None = None) -> DataFrame:
        """Return `file_name`, `modified_at` and full `content` per file, skipping files over `up_to` bytes if set."""
        file_name = self._file_name("_metadata.file_path")
        selected_df = (
            self._whole if up_to is None else self._whole.filter(col("length") <= up_to)
        )
        content_without_bom = regexp_replace(
            col("content").cast("string"), r"\A\x{FEFF}", ""
        )
        non_empty_files_df = selected_df.select(
            file_name,
            col("modificationTime").alias("modified_at"),
            content_without_bom.alias("content"),
        )
        empty_files_df = self.names().join(
            self._whole.select(file_name), "file_name", "left_anti"
        )
        return union_by_name(
            [non_empty_files_df, empty_files_df.withColumn("content", lit(""))]
        )

    def lines(self, larger_than: int = 0) -> DataFrame:
        """Return `file_name`, `modified_at` and `line_text` for each line in files over `larger_than` bytes.

        The result can be passed to `with_line_ids`. Lines are split on LF. Large uncompressed files
        are split across tasks; gzip files are not splittable, so each is read by a single task.
        """
        lines_df = self._spark.read.load(format="text", lineSep="\n", **self._options)
        return with_read_order(
            lines_df.filter(col("_metadata.file_size") > larger_than).select(
                self._file_name("_metadata.file_path"),
                col("_metadata.file_block_start").alias("block_start"),
                col("_metadata.file_modification_time").alias("modified_at"),
                col("value").alias("line_text"),
            )
        )

    def _file_name(self, uri_col: str) -> Column:
        """Convert the absolute, percent-encoded URI that Spark reports to a relative path."""
        encoded_path = regexp_replace(uri_col, "^[^/]*(//[^/]*)?", "")
        path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return substr(path, lit(len(self._root) + 2)).alias("file_name")


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Materialize the raw or parsed lines of complete files and add a global, 1-based `line_id` in file name order."""
    return with_row_number(lines_df, ["file_name", "block_start"], "line_id").drop(
        "block_start"
    )
