"""L2-regularized logistic regression using MLlib's L-BFGS solver, which supports any number of features."""

from math import ceil

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-14
# The solver makes many passes, and on smaller partitions task startup overhead exceeds compute time.
_ROWS_PER_TASK = 250_000


class ConvergenceError(RuntimeError):
    """Raised when the solver reaches the iteration limit, so its weights are unreliable."""


def fit_logistic(
    train_df: DataFrame, rows: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit on the `features` and `label` columns and return the intercept and weights.

    Minimizes the summed log loss plus `penalty` times half the sum of squared weights.
    `rows` is the row count of `train_df`.
    """
    # MLlib averages the loss over the rows, so divide the penalty by the row count to match.
    estimator = LogisticRegression(
        regParam=penalty / rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(train_df.coalesce(ceil(rows / _ROWS_PER_TASK)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The logistic regression did not converge in {MAX_ITERATIONS} iterations."
        )
    return model.intercept, np.array(model.coefficients.toArray())
