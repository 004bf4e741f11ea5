"""L2-regularized logistic regression model that stores its preprocessing parameters with its weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
)

from tallyard.concurrency import run_concurrently
from tallyard.forecast import features
from tallyard.forecast.features import CategoryLevels, ScalerParams
from tallyard.forecast.regression import fit_logistic
from tallyard.operators.frames import union_by_name
from tallyard.scratch import materialize
from tallyard.sources.tables import Table

# Clip logits to this magnitude; beyond it, the probability is indistinguishable from 0 or 1 in double precision.
_MAX_LOGIT = 36.0

_TERM_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": pa.float64(),
        "feature": pa.string(),
        "fill": pa.float64(),
        "mean": pa.float64(),
        "deviation": pa.float64(),
        "level": pa.string(),
        "slot": pa.int32(),
        "is_fill": pa.bool_(),
    }
)


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Numeric coefficients are in `weights`, categorical ones in the `levels` table."""

    scales: Mapping[str, ScalerParams | None]
    weights: Mapping[str, float]
    levels: CategoryLevels | None
    intercept: float
    training_rows: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        penalty: float = 1.0,
    ) -> "LogisticModel":
        """Fit the model by minimizing the summed log loss plus `penalty` times half the sum of squared weights."""
        (row_count, positive_count), scales, levels = run_concurrently(
            train_df.sparkSession,
            train_df.agg(count("*"), count_if(label_col)).first,
            lambda: features.fit_scalers(train_df, numeric_cols),
            lambda: features.fit_category_levels(train_df, categorical_cols),
        )
        if not 0 < positive_count < row_count:
            raise SingleClassError(
                f"Cannot fit a model: {label_col} is true in {positive_count} of {row_count} training rows."
            )

        features_df = features.with_feature_vector(train_df, scales, levels)
        examples_df = features_df.select(
            "features", col(label_col).cast("double").alias("label")
        )
        intercept, coefficients = fit_logistic(examples_df, row_count, penalty)
        numeric_weights, level_weights = np.split(coefficients, [len(scales)])

        # Shifting a constant between the intercept and all levels of a feature leaves the training
        # predictions unchanged, so the solver is barely sensitive to it. Centering each feature's
        # coefficients minimizes the penalty, and also determines how unseen levels are scored.
        for feature_weights in filter(
            len, np.split(level_weights, np.cumsum(list(levels.counts.values())))
        ):
            intercept += float(feature_weights.mean())
            feature_weights -= feature_weights.mean()
        slot_weights = pa.table(
            {
                "slot": np.arange(len(level_weights), dtype=np.int32),
                "coefficient": level_weights,
            }
        )
        levels_df = materialize(
            levels.table.join(
                train_df.sparkSession.createDataFrame(slot_weights), "slot"
            )
        )
        weights = dict(zip(scales, numeric_weights.tolist(), strict=True))
        return cls(
            scales,
            weights,
            CategoryLevels(levels_df, levels.counts),
            intercept,
            row_count,
        )

    @classmethod
    def base_rate(cls, train_df: DataFrame, label_col: str) -> "LogisticModel":
        """Fit an intercept-only model that predicts the positive rate, with add-one smoothing."""
        row_count, positive_count = train_df.agg(
            count("*"), count_if(label_col)
        ).first()
        return cls(
            {},
            {},
            None,
            log((positive_count + 1) / (row_count - positive_count + 1)),
            row_count,
        )

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability as column `name`. Missing values are imputed; unseen levels contribute 0."""
        features_df = features.with_standard_scores(df, self.scales)
        contributions = [
            col(f"z_{feature}") * weight for feature, weight in self.weights.items()
        ]
        if self.levels:
            features_df = features.with_level_values(
                features_df, self.levels, "coefficient"
            )
            contributions += [
                col(f"{feature}_coefficient") for feature in self.levels.counts
            ]
        logit = sum(
            (coalesce(contribution, lit(0.0)) for contribution in contributions),
            lit(self.intercept),
        )
        clipped_logit = greatest(least(logit, lit(_MAX_LOGIT)), lit(-_MAX_LOGIT))
        return features_df.select(
            *df.columns, (1 / (1 + exp(-clipped_logit))).alias(name)
        )

    def save(self, table: Table) -> DataFrame:
        """Overwrite `table` with one row per term, including all scoring parameters, and return the saved rows."""
        numeric_terms = [
            {
                "term": name,
                "coefficient": self.weights[name],
                "feature": name,
                **(scale._asdict() if scale else {}),
            }
            for name, scale in self.scales.items()
        ]
        base_terms = pa.Table.from_pylist(
            [{"term": "intercept", "coefficient": self.intercept}, *numeric_terms],
            _TERM_SCHEMA,
        )
        term_dfs = [table.spark.createDataFrame(base_terms).coalesce(1)]
        if self.levels:
            term_dfs.append(
                self.levels.table.withColumn(
                    "term", features.indicator_name(col("feature"), col("level"))
                )
            )
        return table.replace(
            union_by_name(term_dfs).withColumn(
                "training_rows", lit(self.training_rows).cast("long")
            )
        )

    @classmethod
    def load(cls, table: Table) -> "LogisticModel":
        """Load a model written by `save`, without collecting its category levels to the driver."""
        terms_df = table.read()
        intercept, *numeric_terms = (
            terms_df.filter("level IS NULL").orderBy("feature").collect()
        )
        scales = {
            row.feature: (
                None
                if row.mean is None
                else ScalerParams(row.fill, row.mean, row.deviation)
            )
            for row in numeric_terms
        }
        levels_df = terms_df.filter("level IS NOT NULL").select(
            "feature", "level", "slot", "is_fill", "coefficient"
        )
        level_counts_df = levels_df.groupBy("feature").agg(
            count("*"), F.min("slot").alias("first")
        )
        counts = dict(level_counts_df.orderBy("first").drop("first").collect())
        weights = {row.feature: row.coefficient for row in numeric_terms}
        return cls(
            scales,
            weights,
            CategoryLevels(levels_df, counts),
            intercept.coefficient,
            intercept.training_rows,
        )
