"""Building blocks for data quality checks. Each check produces a `(check_name, violations)` row."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tallyard.functions.logic import sum_or_zero
from tallyard.functions.text import is_blank
from tallyard.operators.frames import union_by_name
from tallyard.operators.lookups import look_up


class ChecksFailed(AssertionError):
    """Raised once per report, listing all of its failed checks."""


def count_violations(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    """Evaluate named count expressions in a single pass over `df`, returning one row per check."""
    totals_df = df.agg(
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    check_structs = [
        struct(lit(name).alias("check_name"), col(name).alias("violations"))
        for name in count_exprs
    ]
    return totals_df.select(inline(array(*check_structs)))


def blank_keys(key_col: str) -> Column:
    """Count the rows whose key is null or blank."""
    return count_if(is_blank(key_col))


def surplus_rows(*key_cols: str) -> Column:
    """Count duplicate rows beyond the first for each key. Every row with a null key is also counted."""
    return count("*") - count_distinct(*key_cols)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: each child row's `column` must match a `parent_key`.

    Nulls violate the constraint unless it is `optional`.
    """

    name: str
    child: DataFrame
    child_key: str
    column: str
    parent: DataFrame
    parent_key: str
    optional: bool = False

    def orphans(self) -> DataFrame:
        """Return `check_name`, `row_id` and `missing_key` for each child row that violates the constraint."""
        return look_up(
            self._children, self._parent_keys, self.column, "left_anti", self.child_key
        ).select(
            lit(self.name).alias("check_name"),
            col(self.child_key).alias("row_id"),
            col(self.column).alias("missing_key"),
        )

    def check(self) -> DataFrame:
        """Count orphaned rows. Child rows are aggregated by key before the join, so each key is looked up once."""
        key_counts_df = self._children.groupBy(self.column).agg(
            count("*").alias("children")
        )
        unmatched_df = key_counts_df.join(self._parent_keys, self.column, "left_anti")
        return count_violations(unmatched_df, {self.name: sum_or_zero("children")})

    @property
    def _children(self) -> DataFrame:
        return self.child.dropna(subset=self.column) if self.optional else self.child

    @property
    def _parent_keys(self) -> DataFrame:
        return self.parent.select(col(self.parent_key).alias(self.column))


def report(check_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the check results and add a `passed` column that is true for checks with no violations."""
    return union_by_name(check_dfs).withColumn("passed", col("violations") == 0)


def get_failed_checks(report_df: DataFrame) -> dict[str, int]:
    """Return the violation count for each failed check, sorted by check name."""
    return dict(
        sorted(
            report_df.filter("NOT passed").select("check_name", "violations").collect()
        )
    )


def assert_checks_passed(report_df: DataFrame) -> None:
    """Raise `ChecksFailed` listing all failed checks in the report, if there are any."""
    lines = [
        f"  {name}: expected 0, actual {violations}"
        for name, violations in get_failed_checks(report_df).items()
    ]
    if lines:
        raise ChecksFailed("\n".join([f"{len(lines)} check(s) failed:", *lines]))
