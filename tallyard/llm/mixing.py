"""Weighted source mixing using deterministic hash-threshold sampling.

Each document gets a deterministic pseudo-random hash. A source reaches its target size through full
passes over its documents, plus a partial pass over those whose hash is below a threshold. The
threshold comes from a histogram of sizes by hash bucket, refining only the boundary bucket until it
holds a single document. Documents are never sorted or grouped, so the cost is linear in the row
count even for a very large source. Thresholds increase with the budget, so each mix is a superset
of all smaller ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyard.llm.tasks import repartition_small_input
from tallyard.llm.words import word_count
from tallyard.operators.frames import union_by_name
from tallyard.operators.lookups import look_up
from tallyard.operators.ordering import with_rank
from tallyard.scratch import materialize, materialize_with_metrics

WeightFunction = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BITS_PER_HISTOGRAM = 12


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name. Unlisted sources get weight 0."""
    source_weights = [(source, float(weight)) for source, weight in weights.items()]

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(source), weight)
            for source, weight in source_weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def cycling_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [col("source").asc_nulls_last()], "place")
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        ).drop("place")

    return assign_weights


class SourceMix:
    """Builds a weighted mix of documents (`doc_id`, `text`, `source`) for each of the `budgets`.

    A budget is a multiple of the total corpus size and is allocated to sources by weight. `weight_fn`
    adds a `weight` column to a DataFrame with one row per `source`. Each document is used at most
    `max_passes` times, and any resulting shortfall is redistributed to the other sources by weight.
    `size` is a document's token count and defaults to its word count. Documents are never split, so
    a source deviates from its target by at most half a document. The mix is deterministic for the
    same rows and `seed`.

    A null source is treated as a separate source, and null text has size 0. A source of size 0 has
    target 0 and is excluded. Rows with the same id (including null) and text are sampled together,
    as if they were one large document. Empty input gives empty mixes.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        budgets: Sequence[float],
        max_passes: int = 2,
        size: Column | None = None,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._budgets = sorted(set(map(float, budgets)))
        self._keys = [
            # Derive a non-null join key, since `source` itself is nullable.
            concat_ws(
                ":", col("source").isNull().cast("string"), col("source").cast("string")
            ).alias("key"),
            shiftrightunsigned(
                xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
            ).alias("hash"),
        ]
        size = (
            word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
        )
        self._sized = materialize(
            repartition_small_input(docs).select(
                "doc_id", "source", size.alias("size"), *self._keys
            )
        )
        totals = materialize(
            self._sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(weight_fn(totals))
        targets = union_by_name(
            _compute_source_targets(sources, budget, max_passes)
            for budget in self._budgets
        )
        joined = targets.join(
            _compute_hash_thresholds(self._sized, targets), ["key", "budget"], "left"
        )
        self._plan = materialize(joined.fillna({"threshold": 0}).drop("missing"))

    @property
    def plan(self) -> DataFrame:
        """The plan per `source` and `budget`: `source_size`, `weight`, `target`, full `passes` and hash `threshold`."""
        return self._plan.drop("key")

    def decisions(self, budget: float) -> DataFrame:
        """Return each input row's `doc_id`, `source`, `size`, `source_size`, `target` and `copies` in the mix."""
        return self._with_copies(self._sized, budget).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mix for `budget`, with each full input row appearing once per sampled copy."""
        with_copies = self._with_copies(
            self._docs.select(struct("*").alias("row"), *self._keys), budget
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self._budgets}, not for {budget}."
            )
        plan = self._plan.filter(col("budget") == budget).drop("source")
        copies = col("passes") + (col("hash") < col("threshold")).cast("int")
        return look_up(df, plan, "key", "inner", row_id="hash").withColumn(
            "copies", copies
        )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute each source's `target` size, split into full `passes` and a remainder (`missing`)."""
    size = col("source_size")
    weight = col("weight")
    capacity = size * max_passes
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining_budget = F.sum(size) * budget - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = least(weight * scale, capacity.cast("double"))
    passes = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.withColumns(
        {
            "budget": lit(budget),
            "target": target,
            "passes": passes,
            "missing": target - passes * size,
        }
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold below which the total size is closest to `missing`."""
    pending = targets.filter("missing > 0").select(
        "key", "budget", "missing", lit(0).cast("long").alias("bucket")
    )
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    is_single_doc = col("lowest") == col("highest")
    resolved = []
    for shift in range(_HASH_BITS, 0, -_BITS_PER_HISTOGRAM):
        candidates = look_up(
            doc_sizes.filter("size > 0"), pending, "key", "inner", row_id="hash"
        )
        histogram = (
            candidates.filter(shiftright("hash", shift) == col("bucket"))
            .groupBy(
                "key",
                "budget",
                "missing",
                shiftright("hash", shift - _BITS_PER_HISTOGRAM).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
        )
        remainder = col("missing") - (F.sum("size").over(bucket_window) - col("size"))
        boundaries = histogram.withColumn("missing", remainder).filter(
            "missing >= 0 AND missing < size"
        )
        boundaries, metrics = materialize_with_metrics(
            boundaries, unsettled=count_if(~is_single_doc)
        )
        resolved.append(boundaries.filter(is_single_doc))
        if not metrics["unsettled"]:
            break
        pending = boundaries.filter(~is_single_doc).select(*pending.columns)
    round_up = 2 * col("missing") >= col("size")
    return union_by_name(resolved).select(
        "key", "budget", (col("lowest") + round_up.cast("int")).alias("threshold")
    )
