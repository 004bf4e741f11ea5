"""CSV reports and JSON summaries for consumers outside Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_number, lit, replace
from pyspark.sql.types import DecimalType, StructType

from tallyard.sources.tables import FileFormat, Table

_CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

CSV = FileFormat(
    "csv",
    {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # Null is written as an empty field and an empty string as "". Spark reads both as null unless
    # `nullValue` is set to something else, so use a Unicode noncharacter as the sentinel.
    {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST", "nullValue": chr(0xFDD0)},
)

JSON = FileFormat("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})


def write_csv_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite a CSV report. Reading its part files in name order yields rows sorted by `order_by`."""
    formatted_decimals = {
        field.name: _format_plain_decimal(field.name, field.dataType)
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    Table(df.sparkSession, path, CSV).replace(
        df.orderBy(*order_by).withColumns(formatted_decimals)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report with the given schema."""
    return Table(spark, path, CSV).read(schema)


def write_json_summary(summary: DataFrame, path: str) -> None:
    """Overwrite a single-record JSON summary, preserving null fields."""
    Table(summary.sparkSession, path, JSON).replace(summary)


def read_json_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON summary with the given schema."""
    return Table(spark, path, JSON).read(schema)


def _format_plain_decimal(name: str, decimal_type: DecimalType) -> Column:
    """Format a decimal without scientific notation; Spark would write zero at scale 8 as 0E-8."""
    return replace(format_number(name, decimal_type.scale), lit(","))
