"""Feature imputation, scaling and encoding, using statistics from the training data only."""

from collections.abc import Mapping, Sequence
from functools import partial
from math import sqrt
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tallyard.concurrency import run_concurrently
from tallyard.functions.logic import translate
from tallyard.operators.lookups import look_up
from tallyard.operators.ordering import with_rank
from tallyard.operators.quantiles import exact_quantile
from tallyard.scratch import materialize, materialize_with_metrics


class ScalerParams(NamedTuple):
    """Scaling parameters for a numeric feature: impute nulls with `fill`, then apply `(x - mean) / deviation`."""

    fill: float
    mean: float
    deviation: float


class CategoryLevels(NamedTuple):
    """The known levels of categorical features of any cardinality, and the level `counts` per feature.

    `table` has one row per level, with columns `feature`, `level`, `slot` and `is_fill`. Slots are zero-based
    indexes, ordered by feature and then by code point. Nulls are imputed with the level flagged `is_fill`.
    """

    table: DataFrame
    counts: Mapping[str, int]


def fit_scalers(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, ScalerParams | None]:
    """Compute each feature's exact median, and its mean and population standard deviation after median imputation.

    Features with no non-null values map to None.
    """
    stat_exprs = [
        struct(
            count(name).alias("present"),
            count_if(isnull(name)).alias("missing"),
            avg(name).alias("mean"),
            var_pop(name).alias("variance"),
            (F.min(name) == F.max(name)).alias("is_constant"),
        ).alias(name)
        for name in feature_cols
    ]
    stats, *medians = run_concurrently(
        train_df.sparkSession,
        train_df.agg(count("*"), *stat_exprs).first,
        *(partial(exact_quantile, train_df, name, 0.5) for name in feature_cols),
    )
    return {
        name: None if median is None else _compute_imputed_scale(stats[name], median)
        for name, median in zip(feature_cols, medians, strict=True)
    }


def _compute_imputed_scale(stats: Row, median: float) -> ScalerParams:
    """Derive the post-imputation scaling parameters from the observed statistics, avoiding another scan."""
    if stats.is_constant:
        return ScalerParams(median, median, 1.0)
    null_fraction = stats.missing / (stats.present + stats.missing)
    median_offset = median - stats.mean
    variance = (1 - null_fraction) * (stats.variance + null_fraction * median_offset**2)
    return ScalerParams(
        median, stats.mean + null_fraction * median_offset, sqrt(variance) or 1.0
    )


def fit_category_levels(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> CategoryLevels:
    """Index each feature's distinct values and select its mode for imputation, breaking ties by lowest value."""
    feature, level = col("feature"), col("level")
    counts_df = (
        train_df.unpivot([], list(feature_cols), "feature", "level")
        .dropna()
        .groupBy(feature, level)
        .count()
    )
    most_frequent_first = struct(-col("count"), level)
    counts_df, metrics = materialize_with_metrics(
        counts_df,
        **{f"{name} count": count_if(feature == name) for name in feature_cols},
        **{
            f"{name} fill": F.min(when(feature == name, most_frequent_first))["level"]
            for name in feature_cols
        },
    )
    ranked_df = with_rank(
        counts_df, [array_position(lit(list(feature_cols)), feature), level], "slot"
    )
    is_fill = level == translate(
        feature, {name: metrics[f"{name} fill"] for name in feature_cols}
    )
    levels_df = ranked_df.select(
        feature,
        level,
        (col("slot") - 1).cast("int").alias("slot"),
        is_fill.alias("is_fill"),
    )
    return CategoryLevels(
        materialize(levels_df),
        {name: metrics[f"{name} count"] for name in feature_cols},
    )


def with_standard_scores(
    df: DataFrame, scalers: Mapping[str, ScalerParams | None]
) -> DataFrame:
    """Add a z-score column `z_<feature>` for each numeric feature; null if the feature has no fitted scaler."""
    return df.withColumns(
        {
            f"z_{name}": (
                (coalesce(name, lit(scaler.fill)) - scaler.mean) / scaler.deviation
                if scaler
                else lit(None).cast("double")
            )
            for name, scaler in scalers.items()
        }
    )


def with_level_values(
    df: DataFrame, levels: CategoryLevels, value_col: str
) -> DataFrame:
    """Add `<feature>_<value_col>` by looking up each row's level in `levels.table`; null for unseen levels."""
    feature = col("feature")
    # A null level's lookup key is the bare feature name, which maps to the imputed level.
    lookup_keys = array_compact(
        array(indicator_name(feature, col("level")), when(col("is_fill"), feature))
    )
    values_df = levels.table.select(explode(lookup_keys).alias("_term"), value_col)
    result_df = df.withColumn("_row", xxhash64(*df.columns))
    for name in levels.counts:
        join_key = indicator_name(lit(name), col(name))
        lookup_df = values_df.withColumnRenamed(value_col, f"{name}_{value_col}")
        key_counts_df = df.groupBy(join_key.alias("_term")).count()
        result_df = look_up(
            result_df.withColumn("_term", join_key),
            lookup_df,
            "_term",
            "left",
            row_id="_row",
            key_counts=key_counts_df,
        )
    return result_df.drop("_row", "_term")


def with_feature_vector(
    train_df: DataFrame,
    scalers: Mapping[str, ScalerParams | None],
    levels: CategoryLevels,
) -> DataFrame:
    """Add the sparse `features` vector to the training data: z-scores followed by a one-hot indicator per slot."""
    z_score_cols = [f"z_{name}" for name in scalers]
    index_exprs, slot_offset = {}, 0
    for name, num_levels in levels.counts.items():
        if num_levels:
            # Declare one extra category, because OneHotEncoder requires at least two and drops the last.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": num_levels + 1}}
            index_exprs[f"{name}_index"] = (col(f"{name}_slot") - slot_offset).alias(
                f"{name}_index", metadata=metadata
            )
        slot_offset += num_levels
    prepared_df = with_level_values(
        with_standard_scores(train_df, scalers).fillna(0.0, z_score_cols),
        levels,
        "slot",
    )
    prepared_df = prepared_df.select("*", *index_exprs.values())
    one_hot_cols = [f"{index_col}_indicators" for index_col in index_exprs]
    if index_exprs:
        prepared_df = (
            OneHotEncoder(inputCols=list(index_exprs), outputCols=one_hot_cols)
            .fit(prepared_df)
            .transform(prepared_df)
        )
    assembler = VectorAssembler(
        inputCols=[*z_score_cols, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(prepared_df).select(*train_df.columns, "features")


def indicator_name(feature: Column, level: Column) -> Column:
    """Return the name of a level's one-hot indicator, such as 'region=EMEA'."""
    return concat_ws("=", feature, level)
