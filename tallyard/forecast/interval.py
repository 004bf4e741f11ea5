"""Monte Carlo prediction interval for total bookings, where each deal is independently won in full or lost.

Every deal is sampled in every trial. Each task samples all trials for a deal as one vector and sums its
deals per trial, so the cost is linear in the number of deals and each task emits one row per trial.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    lit,
    sort_array,
    sqrt,
    xxhash64,
)

from tallyard.functions.logic import sum_or_zero
from tallyard.operators.frames import combine_totals

QUANTILES = {"p10_usd": 0.1, "p50_usd": 0.5, "p90_usd": 0.9}
NUM_TRIALS = 50_000

_DEALS_PER_TASK = 50_000
_XXH64_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
    np.uint64,
)


def simulate_bookings_interval(
    scored_df: DataFrame, probability_col: str, seed: int = 42
) -> DataFrame:
    """Return one row with the deal count, the exact mean and standard deviation of bookings, and three quantiles.

    Each random draw is a hash of the seed, deal and trial, so it is deterministic regardless of row
    order or task retries.
    """
    spark = scored_df.sparkSession
    p = col("p")
    amount = col("amount_usd")
    deals_df = scored_df.fillna(0.0, "amount_usd").select(
        xxhash64(lit(seed), "opportunity_id").alias("deal"),
        col(probability_col).alias("p"),
        amount,
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(deals_df.count() / _DEALS_PER_TASK)
    )
    partitioned_df = (
        deals_df.filter(p > 0)
        .repartition(num_partitions, "deal")
        .sortWithinPartitions("deal")
    )
    # Add a zero row per trial so that trials with no wins still have a total.
    zero_totals_df = spark.range(NUM_TRIALS, numPartitions=1).select(
        col("id").cast("int"), lit(0.0)
    )
    quantiles_df = (
        _simulate_trial_bookings(partitioned_df)
        .union(zero_totals_df)
        .groupBy("trial")
        .agg(F.sum(amount).alias("total"))
        # The array is bounded: one value per trial, regardless of the number of deals.
        .agg(sort_array(collect_list("total")).alias("totals"))
        .select(
            *(
                col("totals")[int(quantile * NUM_TRIALS)].alias(name)
                for name, quantile in QUANTILES.items()
            )
        )
    )
    exact_stats_df = deals_df.agg(
        count("*").alias("deals"),
        sum_or_zero(p * amount).alias("expected_usd"),
        sqrt(sum_or_zero(p * (1 - p) * amount * amount)).alias("stddev_usd"),
        sum_or_zero(amount).alias("open_usd"),
    )
    # Cap the quantiles at the open total, since floating-point sums vary slightly with summation order.
    return combine_totals(exact_stats_df, quantiles_df).withColumns(
        {name: least(name, "open_usd") for name in QUANTILES}
    )


def _simulate_trial_bookings(deals_df: DataFrame) -> DataFrame:
    """Simulate the `amount_usd` won per partition and `trial`. Every deal must have `p` greater than 0.

    The top 53 bits of `xxhash64(deal, trial)` give a uniform draw from [0, 1); a draw below `p` is a win.
    """

    # Nested functions are serialized with the task, so executors do not need to import this module.
    def rotate_left(bits: np.ndarray) -> np.ndarray:
        return (bits << 23) | (bits >> 41)

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prime_1, prime_2, prime_3, prime_5 = _XXH64_PRIMES
        trial_ids = np.arange(NUM_TRIALS, dtype=np.uint64)
        trial_states = rotate_left(trial_ids * prime_1)
        totals = np.zeros(NUM_TRIALS)
        hashes = np.empty_like(trial_ids)
        shifted = np.empty_like(trial_ids)
        won_amounts = np.empty_like(totals)
        for batch in batches:
            seeds, winning_draws, amounts = (
                column.to_numpy() for column in batch.columns
            )
            deal_states = rotate_left(seeds.view(np.uint64) + prime_5 + 4)
            win_thresholds = (winning_draws.view(np.uint64) << 11) - 1
            for deal_state, win_threshold, amount in zip(
                deal_states, win_thresholds, amounts, strict=True
            ):
                np.bitwise_xor(trial_states, deal_state, out=hashes)
                hashes *= prime_2
                hashes += prime_3
                hashes ^= np.right_shift(hashes, 33, out=shifted)
                hashes *= prime_2
                hashes ^= np.right_shift(hashes, 29, out=shifted)
                hashes *= prime_3
                hashes ^= np.right_shift(hashes, 32, out=shifted)
                totals += np.multiply(hashes <= win_threshold, amount, out=won_amounts)
        yield pa.record_batch(
            {"trial": trial_ids.astype(np.int32), "amount_usd": totals}
        )

    simulation_input_df = deals_df.select(
        xxhash64("deal").alias("seed"),
        F.ceil(least("p", lit(1.0)) * 2.0**53).alias("winning_draws"),
        col("amount_usd").cast("double"),
    )
    return simulation_input_df.mapInArrow(
        simulate_partition, "trial int, amount_usd double"
    )
