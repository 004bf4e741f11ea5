"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from tallyard.queries.catalog import build_sql_statement
from tallyard.sources.schemas import SCHEMAS

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing dict keys become nulls. Dates, timestamps and decimals may be given as strings.
    """

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, DateType):
            return day(value)
        if isinstance(value, str) and isinstance(data_type, TimestampType):
            return parse_timestamp(value).replace(tzinfo=UTC)
        return value

    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    records = [
        {name: cast_value(value, schema[name].dataType) for name, value in row.items()}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a source name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(struct, rows), struct)


def sources(
    spark: SparkSession, **rows: Iterable[dict | tuple]
) -> dict[str, DataFrame]:
    """Create a DataFrame for every source. Sources not given in `rows` are empty."""
    return {
        name: (
            frame(spark, name, rows[name])
            if name in rows
            else _empty_frame(spark, name)
        )
        for name in SCHEMAS
    }


@cache
def _empty_frame(spark: SparkSession, source: str) -> DataFrame:
    return frame(spark, source, [])


def write_sources(data_dir: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write every source as a Parquet file and return the directory. Sources not given in `rows` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_source(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the sources in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_records(name: str, data_dir: str) -> list[dict]:
    """Run the named `.sql` file and return its rows as dicts."""
    columns, rows = run_sql(build_sql_statement(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def sql_values(name: str, data_dir: str) -> list:
    """Run the named `.sql` file and return each row's values without column names."""
    return [row.values() for row in sql_records(name, data_dir)]


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in rows.select(*(columns or ["*"])).collect()),
        key=_sort_key,
    )


def by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    collected = rows.select(key, *columns).collect()
    mapping = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(mapping) == len(collected), f"{key} repeats"
    return mapping


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        (
            values(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (value is not None, type(value).__name__, value if value is not None else 0)
        for value in floats_last
    ]
