"""Tests for the Monte Carlo simulation of the bookings forecast interval."""

import numpy as np
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tallyard.forecast.interval import QUANTILES, NUM_TRIALS, simulate_bookings_interval
from tests.support import frame


def test_simulation_samples_deals_by_hash_without_exploding_trials(
    spark, configure, capsys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rng = np.random.default_rng(3)
    probabilities = [*rng.random(40).tolist(), 0.0, 1.0, 1e-300, None]
    deals = [
        (f"O{n}", p, float(rng.integers(1, 10**9))) for n, p in enumerate(probabilities)
    ]
    scored = frame(
        spark,
        "opportunity_id string, p double, amount_usd double",
        [*deals, deals[0], (None, 0.5, 7.0)],
    )

    draw = (
        shiftrightunsigned(xxhash64(xxhash64(lit(42), "opportunity_id"), "trial"), 11)
        * 2.0**-53
    )
    wins = scored.withColumn(
        "trial", explode(sequence(lit(0), lit(NUM_TRIALS - 1)))
    ).filter(draw < col("p"))
    totals = sorted(
        total for _, total in wins.groupBy("trial").sum("amount_usd").collect()
    )

    interval_df = simulate_bookings_interval(scored, "p")
    assert list(interval_df.select(*QUANTILES).first()) == [
        totals[int(q * NUM_TRIALS)] for q in QUANTILES.values()
    ]
    interval_df.explain()
    assert "Generate" not in capsys.readouterr().out
