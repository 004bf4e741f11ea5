"""Conditional expressions and aggregates with explicit null handling."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    explode,
    lit,
    sha2,
    when,
    xxhash64,
)


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def explode_literals(values: Iterable[Any]) -> Column:
    """Explode a small list of literals, such as snapshot dates, into one row each without a join."""
    return explode(array(*(lit(value) for value in values)))


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small mapping of literals, returning null if there is no match."""
    return coalesce(*(when(key == k, lit(v)) for k, v in mapping.items()), lit(None))


def content_hash(*columns: str) -> Column:
    """Aggregate the given columns into a short digest that is independent of row order."""
    row_hash_sum = F.sum(xxhash64(*columns).cast("decimal(28,0)"))
    digest = sha2(concat_ws(" ", lit(list(columns)), count("*"), row_hash_sum), 256)
    return digest.substr(1, 20).alias("content_hash")
