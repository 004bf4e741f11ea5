"""Exact quantiles for columns with too many distinct values to fit in a single task."""

from math import floor, inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    when,
)

_QUANTILE_STEPS = 1_000
_SKETCH_ACCURACY = 10 * _QUANTILE_STEPS


def exact_quantile(
    rows: DataFrame, column: str, level: float, values_per_task: int = 100_000
) -> float | None:
    """Return the linearly interpolated quantile of the non-null values, or None if there are none.

    Spark's exact percentile collects every distinct value in one task. To avoid that, approximate
    percentiles first narrow the bounds around the quantile, about 300-fold per scan, until few values
    lie between them. Clamping all other values to those bounds leaves the quantile unchanged. No
    input rows are shuffled.
    """
    value = col(column).cast("double")
    non_null_df = rows.filter(value.isNotNull())
    levels = expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    low, high = -inf, inf
    while True:
        in_range_value = when((value > low) & (value < high), value)
        total, num_below, num_in_range, quantiles = non_null_df.agg(
            count("*"),
            count_if(value <= low),
            count(in_range_value),
            percentile_approx(in_range_value, levels, _SKETCH_ACCURACY),
        ).first()
        if num_in_range <= max(values_per_task, _SKETCH_ACCURACY):
            clamped = least(greatest(value, lit(low)), lit(high))
            return non_null_df.agg(percentile(clamped, level)).first()[0]
        # A margin of one step on each side is ten times the sketch's error bound.
        step = min(
            max(
                floor(
                    (level * (total - 1) - num_below) / num_in_range * _QUANTILE_STEPS
                ),
                0,
            ),
            _QUANTILE_STEPS,
        )
        low = quantiles[step - 1] if step >= 1 else low
        high = quantiles[step + 2] if step + 2 <= _QUANTILE_STEPS else high
