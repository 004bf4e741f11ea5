"""Load CSV exports from the CRM, billing and exchange-rate systems.

Columns are matched by header name. Each file loads all-or-nothing and never blocks other files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    transform,
    unix_millis,
    when,
)
from pyspark.sql.types import DecimalType

from tallyard.concurrency import computed_once
from tallyard.functions.csv_text import ends_in_quotes, split_fields, split_records
from tallyard.functions.dates import utc_day
from tallyard.functions.logic import content_hash, is_true, translate
from tallyard.functions.parsing import parse_csv_field, parse_date, parse_decimal
from tallyard.operators.frames import (
    broadcast_if_small,
    repartition_for_parsing,
    union_by_name,
)
from tallyard.operators.lookups import look_up
from tallyard.scratch import materialize
from tallyard.sources.csv_records import assemble_records
from tallyard.sources.schemas import CSV_SOURCES
from tallyard.sources.text_files import TextFiles, with_line_ids

# Maps export file name prefixes to source names.
FILE_PREFIXES = {"crm_opportunity_stage_history": "crm_stage_history"} | {
    name: name for name in CSV_SOURCES
}

LARGE_FILE_BYTES = 1024 * 1024

_FILE_COLUMNS = ["file_name", "source_name", "exported_on"]
# Cell n holds the raw text for the nth column of the record's source schema.
_CELL_COLUMNS = [f"cell_{n}" for n in range(max(map(len, CSV_SOURCES.values())))]


class CsvExports:
    """A batch of CSV files, parsed once. Create one with `from_documents` or `from_folder`."""

    def __init__(
        self, documents: DataFrame, large_files: DataFrame | None = None
    ) -> None:
        """Initialize from whole-file rows and optional large-file lines, both with an `edition` column."""
        self._documents = documents
        self._large_files = large_files

    @classmethod
    def from_documents(cls, files: DataFrame) -> "CsvExports":
        """Create a batch from rows of `file_name`, `source_name`, `exported_on` and `content`."""
        return cls(files.withColumn("edition", col("exported_on").cast("string")))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "CsvExports":
        """Read the UTF-8 `.csv` files of any size under a folder.

        The file name prefix determines the source. The export date is the YYYY-MM-DD in the path,
        falling back to the file's modification time.
        """
        files = TextFiles(spark, folder, "*.csv")
        prefix = regexp_extract(
            "file_name", f"(?:^|/)({'|'.join(FILE_PREFIXES)})[^/]*$", 1
        )
        path_date = parse_date(regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0))
        metadata_cols = {
            "source_name": translate(prefix, FILE_PREFIXES),
            "exported_on": coalesce(path_date, utc_day(col("modified_at"))),
            "edition": coalesce(
                path_date.cast("string"), unix_millis("modified_at").cast("string")
            ),
        }
        large_file_lines = files.lines(larger_than=LARGE_FILE_BYTES).withColumns(
            metadata_cols
        )
        return cls(
            files.documents(up_to=LARGE_FILE_BYTES).withColumns(metadata_cols),
            None if large_file_lines.isEmpty() else large_file_lines,
        )

    def units(self) -> DataFrame:
        """Return one identifying row per file: `file_name`, `edition` and `content_hash`.

        The edition distinguishes a later export from an earlier one with identical content.
        """
        content_dfs = [self._documents]
        if self._large_files is not None:
            content_dfs.append(
                self._large_files.withColumnRenamed("line_text", "content")
            )
        return (
            union_by_name(content_dfs)
            .fillna("", "edition")
            .groupBy("file_name", "edition")
            .agg(content_hash("content"))
        )

    def only(self, units: DataFrame) -> "CsvExports":
        """Return a batch containing only the files listed in `units`."""
        file_names = units.select("file_name")
        large_file_lines = self._large_files
        return CsvExports(
            self._documents.join(
                broadcast_if_small(file_names), "file_name", "left_semi"
            ),
            (
                None
                if large_file_lines is None
                else look_up(
                    large_file_lines,
                    file_names,
                    "file_name",
                    "left_semi",
                    row_id="line_text",
                )
            ),
        )

    @computed_once
    def files(self) -> DataFrame:
        """One row per file with its `loaded` flag, rejection `reason` and `row_count`."""
        reason = (
            when(bool_or("bad_header"), "bad_header")
            .when(bool_or("bad_record"), "bad_record")
            .when(bool_or("bad_number"), "bad_number")
        )
        return materialize(
            self._cells.groupBy("file_name", "source_name").agg(
                reason.isNull().alias("loaded"),
                reason.alias("reason"),
                when(reason.isNull(), F.max("record_no"))
                .otherwise(0)
                .alias("row_count"),
            )
        )

    def records(self, source: str) -> DataFrame:
        """Return typed records and lineage columns from a source's loaded files, including duplicates."""
        rejected_files = self.files.filter("NOT loaded").select("file_name")
        typed_cols = [
            parse_csv_field(col(cell), field.dataType).alias(field.name)
            for cell, field in zip(_CELL_COLUMNS, CSV_SOURCES[source])
        ]
        return (
            self._cells.filter((col("source_name") == source) & (col("record_no") > 0))
            .transform(
                look_up, rejected_files, "file_name", "left_anti", row_id="record_no"
            )
            .select("file_name", "record_no", "exported_on", *typed_cols)
        )

    def _records(self) -> DataFrame:
        is_large = octet_length("content") > LARGE_FILE_BYTES
        record_dfs = [
            _split_documents_into_records(
                repartition_for_parsing(self._documents.filter(~is_large))
            ),
            # A single task has to split a large document, so rebalance to parse its records in parallel.
            _split_documents_into_records(self._documents.filter(is_large)).hint(
                "rebalance", "file_name", "record_no"
            ),
        ]
        return union_by_name(
            record_dfs
            if self._large_files is None
            else [*record_dfs, _split_large_files_into_records(self._large_files)]
        )

    @computed_once
    def _cells(self) -> DataFrame:
        """Raw field values and validation flags for each record. The header is record 0."""
        text = col("text")
        cells = (
            self._records()
            .withColumn("fields", split_fields(text))
            .select(
                *_FILE_COLUMNS,
                coalesce("record_no", lit(0)).cast("long").alias("record_no"),
                "bad_header",
                is_true(
                    (array_size("fields") != col("width")) | ends_in_quotes(text)
                ).alias("bad_record"),
                *(
                    get("fields", get("positions", n)).alias(cell)
                    for n, cell in enumerate(_CELL_COLUMNS)
                ),
            )
        )
        return materialize(
            cells.withColumn(
                "bad_number", (col("record_no") > 0) & _has_invalid_number()
            )
        )


def _split_documents_into_records(files: DataFrame) -> DataFrame:
    with_records = files.select(
        *_FILE_COLUMNS, split_records(col("content")).alias("records")
    )
    with_header = _bind_header(with_records, get("records", 0))
    return with_header.select(
        "*", posexplode_outer("records").alias("record_no", "text")
    ).drop("records")


def _split_large_files_into_records(lines: DataFrame) -> DataFrame:
    lines = with_line_ids(lines)
    records = materialize(assemble_records(lines))
    first_records = (
        lines.select(_FILE_COLUMNS)
        .distinct()
        .join(records.filter("record_no = 0"), "file_name", "left")
    )
    headers = materialize(_bind_header(first_records, col("text")))
    header_metadata = headers.drop("record_no", "text")
    data_records = look_up(
        records.filter("record_no > 0"),
        header_metadata,
        "file_name",
        "inner",
        row_id="record_no",
    )
    return union_by_name([headers, data_records])


def _bind_header(files: DataFrame, header_text: Column) -> DataFrame:
    """Add the header's `width`, the header `positions` of the schema columns, and a `bad_header` flag."""
    expected_names = translate(
        col("source_name"), {name: schema.names for name, schema in CSV_SOURCES.items()}
    )
    header = coalesce("header", array())
    return files.withColumn("header", split_fields(header_text)).select(
        *files.columns,
        array_size(header).alias("width"),
        transform(
            expected_names, lambda name: array_position(header, name).cast("int") - 1
        ).alias("positions"),
        # The intersection drops both duplicate and unknown column names.
        (
            ~is_true(
                array_size(array_intersect(header, expected_names))
                == array_size(header)
            )
        ).alias("bad_header"),
    )


def _has_invalid_number() -> Column:
    parse_failures = [
        (col("source_name") == source)
        & (col(cell) != "")
        & parse_decimal(col(cell), field.dataType).isNull()
        for source, schema in CSV_SOURCES.items()
        for cell, field in zip(_CELL_COLUMNS, schema)
        if isinstance(field.dataType, DecimalType)
    ]
    return is_true(greatest(*parse_failures))
