"""Publish stored tables as catalog views that persist across Spark sessions."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyard.sources.folders import Folder


class Database:
    """A database in the session catalog, created if it does not exist. It persists as long as the catalog does."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = _quote_identifier(name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name}")

    def qualified(self, view_name: str) -> str:
        """Return the quoted, database-qualified name of a view."""
        return f"{self._name}.{_quote_identifier(view_name)}"

    def publish(
        self,
        view_name: str,
        paths: Sequence[str],
        schema: StructType,
        comment: str = "",
    ) -> None:
        """Atomically create or replace a view that selects the `schema` columns from the given Parquet folders."""
        columns = ", ".join(map(_quote_identifier, schema.names))
        # Skip empty folders: an empty partitioned write leaves no data files to infer the schema from.
        non_empty_folders = [
            folder
            for folder in (Folder(self._spark, path) for path in paths)
            if _has_data(folder)
        ]
        selects = [
            f"SELECT {columns} FROM parquet.{_quote_identifier(folder.uri())}"
            for folder in non_empty_folders
        ]
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in schema
        )
        query = " UNION ALL ".join([f"SELECT {null_columns} WHERE false", *selects])
        escaped_comment = comment.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view_name)} COMMENT '{escaped_comment}' AS {query}"
        )


def _has_data(folder: Folder) -> bool:
    return any(not name.startswith(("_", ".")) for name in folder.names())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
