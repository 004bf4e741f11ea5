"""Read landed Parquet sources, each stored as a `<name>.parquet` file or directory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.schemas import SCHEMAS


class LandedSources(Mapping[str, DataFrame]):
    """Map source names to DataFrames. Sources load lazily, so only those a job uses need to exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
