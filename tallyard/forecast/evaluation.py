"""Exact binary classification metrics for predicted probabilities, computed without binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyard.functions.logic import sum_or_zero
from tallyard.operators.ordering import with_running_totals


def compute_classification_metrics(
    scored_df: DataFrame,
    probability_col: str,
    label: str,
    group_cols: Sequence[str] = (),
    **sum_exprs: Column
) -> DataFrame:
    """Compute `rows`, `positives`, `auc`, `average_precision` and `brier`, plus the sum of each of `sum_exprs`.

    Rows are counted per distinct score, and the counts are accumulated in descending score order using
    range partitions, so no single task sorts all rows. Undefined metrics are null.
    """
    score = col(probability_col)
    outcome = col(label).cast("int")
    per_score_df = scored_df.groupBy(*group_cols, probability_col).agg(
        count("*").alias("tied"),
        F.sum(outcome).alias("hits"),
        F.sum((score - outcome) ** 2).alias("squared_error"),
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
    )
    curve_df = with_running_totals(
        per_score_df,
        [score.desc()],
        {"taken": "tied", "found": "hits"},
        within=group_cols,
    )

    tied_rows, tied_positives, cum_rows, cum_positives = (
        col(name) for name in ("tied", "hits", "taken", "found")
    )
    total_rows = sum_or_zero(tied_rows)
    total_positives = sum_or_zero(tied_positives)
    # For each negative, count the positives with a higher score plus half of those with the same score.
    concordant_pairs = F.sum(
        (tied_rows - tied_positives) * (cum_positives - tied_positives / 2)
    )
    return curve_df.groupBy(*group_cols).agg(
        total_rows.alias("rows"),
        total_positives.alias("positives"),
        try_divide(
            concordant_pairs,
            total_positives.cast("double") * (total_rows - total_positives),
        ).alias("auc"),
        try_divide(
            F.sum(tied_positives * (cum_positives / cum_rows)), total_positives
        ).alias("average_precision"),
        try_divide(F.sum("squared_error"), total_rows).alias("brier"),
        *(sum_or_zero(name).alias(name) for name in sum_exprs),
    )
