"""Predict each paying account's probability of churn and of expansion within the next three months.

Features are point-in-time snapshots taken at month-ends. The holdout is the latest month-end with a
known outcome, and training uses only month-ends whose outcome was known by the holdout date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    datediff,
    inline,
    lit,
    log1p,
    months_between,
    struct,
    trunc,
    when,
)

from tallyard.concurrency import computed_once, map_concurrently
from tallyard.forecast.evaluation import compute_classification_metrics
from tallyard.forecast.model import LogisticModel, SingleClassError
from tallyard.functions.logic import explode_literals, sum_or_zero
from tallyard.functions.money import to_usd, usd_total_or_zero
from tallyard.functions.text import blank_as_null, or_unknown
from tallyard.operators.keyed import get_latest_per_key
from tallyard.periods import Period, month_end
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import materialize
from tallyard.transforms.currency import latest_rates, with_rate
from tallyard.transforms.retention import arr_on, terms_at_boundaries
from tallyard.transforms.terms import is_active_on

HORIZON_MONTHS = 3

NUMERIC = (
    "log_arr",
    "active_lines",
    "tenure_days",
    "expiring_share",
    "all_expiring",
    "usage_level",
    "usage_change",
    "health_score",
    "open_tickets",
)
CATEGORICAL = ("renewal_risk", "segment", "region")
OUTCOMES = ("churn", "expansion")


class RetentionForecast:
    """Churn and expansion models trained on a shared panel of paying accounts.

    Training covers every paying account at the latest `training_months` month-ends whose outcome was
    known by the holdout date. A longer training window adds examples, but they are older.
    """

    def __init__(self, warehouse: Warehouse, training_months: int = 6) -> None:
        self._warehouse = warehouse
        self._training_months = training_months
        self._today = warehouse.as_of
        self._holdout = month_end(warehouse.calendar.last_month_end, -HORIZON_MONTHS)

    @computed_once
    def panel(self) -> DataFrame:
        """Features and both labels, with one row per snapshot and account with positive ARR."""
        warehouse = self._warehouse
        join_keys = ["account_id", "snapshot_date"]
        training_dates = [
            month_end(self._holdout, -HORIZON_MONTHS - offset)
            for offset in range(self._training_months)
        ]
        snapshot_dates = [*reversed(training_dates), self._holdout, self._today]
        return materialize(
            build_contract_features(
                warehouse.effective_terms, warehouse.clean_fx_rates, snapshot_dates
            )
            .join(
                build_usage_features(warehouse.usage_account_monthly, snapshot_dates),
                join_keys,
                "left",
            )
            .join(
                build_health_features(warehouse.clean_health_snapshots, snapshot_dates),
                join_keys,
                "left",
            )
            .join(
                warehouse.clean_accounts.select("account_id", "segment", "region"),
                "account_id",
                "left",
            )
            .fillna(0.0, ["usage_level", "usage_change"])
            .withColumns(
                {name: or_unknown(blank_as_null(name)) for name in CATEGORICAL}
            )
        )

    def scores(self) -> DataFrame:
        """Return current paying accounts with churn and expansion probabilities, key features and holdout AUCs."""
        # Safe to collect: the backtest has one row per outcome.
        auc_by_outcome = {
            row["outcome"]: row["auc"] for row in self.backtest().collect()
        }
        return self._scored(self._today).select(
            "account_id",
            "snapshot_date",
            "arr_usd",
            "p_churn",
            "p_expansion",
            (col("p_churn") * col("arr_usd")).alias("arr_at_risk_usd"),
            "expiring_share",
            "usage_change",
            "health_score",
            "renewal_risk",
            *(
                lit(auc_by_outcome.get(name))
                .cast("double")
                .alias(f"holdout_{name}_auc")
                for name in OUTCOMES
            ),
        )

    def backtest(self) -> DataFrame:
        """Evaluate each model on the unseen holdout snapshot, returning one row per outcome."""
        outcome_structs = [
            struct(
                lit(name).alias("outcome"),
                col(f"p_{name}").alias("p"),
                col(name).alias("happened"),
            )
            for name in OUTCOMES
        ]
        scored_df = self._scored(self._holdout).select(
            inline(array(*outcome_structs)), col("snapshot_date").alias("holdout_date")
        )
        metrics_df = compute_classification_metrics(
            scored_df, "p", "happened", ["outcome", "holdout_date"], expected=col("p")
        )
        return metrics_df.withColumnsRenamed(
            {"rows": "accounts", "positives": "observed"}
        )

    @computed_once
    def _models(self) -> dict[str, LogisticModel]:
        train_df = self.panel.filter(col("snapshot_date") < self._holdout)

        def fit_model(outcome: str) -> LogisticModel:
            try:
                return LogisticModel.fit(train_df, outcome, NUMERIC, CATEGORICAL)
            except SingleClassError:
                return LogisticModel.base_rate(train_df, outcome)

        return map_concurrently(train_df.sparkSession, OUTCOMES, fit_model)

    def _scored(self, snapshot_date: date) -> DataFrame:
        snapshot_df = self.panel.filter(col("snapshot_date") == snapshot_date)
        for outcome, model in self._models.items():
            snapshot_df = model.score(snapshot_df, f"p_{outcome}")
        return snapshot_df


def build_contract_features(
    terms_df: DataFrame, fx_rates_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build each account's contract size, tenure and expiry features, plus ARR-based churn and expansion labels.

    Expiry uses the contractual end date, because the effective end date would leak future amendments.
    """
    horizons = [
        Period(str(day), day, month_end(day, HORIZON_MONTHS)) for day in snapshot_dates
    ]
    valid_terms_df = terms_df.dropna(subset="account_id")
    first_terms_df = valid_terms_df.groupBy("account_id").agg(
        F.min("term_start_date").alias("customer_since")
    )
    is_active = is_active_on(col("start_date"))
    is_expiring = is_active & (col("term_end_date") <= col("end_date"))
    start_arr = arr_on("start_date")
    end_arr = arr_on("end_date")
    return (
        with_rate(
            terms_at_boundaries(valid_terms_df, horizons),
            latest_rates(fx_rates_df, snapshot_dates),
            "start_date",
            "inner",
        )
        .groupBy("account_id", col("start_date").alias("snapshot_date"))
        .agg(
            start_arr.cast("double").alias("arr_usd"),
            count_if(is_active).alias("active_lines"),
            usd_total_or_zero(when(is_expiring, to_usd("arr")))
            .cast("double")
            .alias("expiring_usd"),
            (count_if(is_expiring) == count_if(is_active))
            .cast("int")
            .alias("all_expiring"),
            (end_arr <= 0).alias("churn"),
            (end_arr > start_arr).alias("expansion"),
        )
        .filter("arr_usd > 0")
        .join(first_terms_df, "account_id")
        .withColumn("log_arr", log1p("arr_usd"))
        .withColumn("expiring_share", col("expiring_usd") / col("arr_usd"))
        .withColumn("tenure_days", datediff("snapshot_date", "customer_since"))
        .drop("expiring_usd", "customer_since")
    )


def build_usage_features(
    monthly_usage_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute each account's trailing three-month usage and its change from the previous three months.

    Usage is normalized by the same month's average across accounts to cancel out telemetry outages.
    """
    monthly_usage_df = materialize(
        monthly_usage_df.select("account_id", "usage_month", "event_count").dropna()
    )
    # Safe to broadcast: one row per calendar month, regardless of input size.
    monthly_avg_df = monthly_usage_df.groupBy("usage_month").agg(
        avg("event_count").alias("typical_events")
    )
    months_ago = months_between(trunc("snapshot_date", "month"), "usage_month")

    def compute_level(lag_months: int) -> Column:
        in_window = months_ago.between(lag_months, lag_months + HORIZON_MONTHS - 1)
        pct_of_average = 100 * col("event_count") / col("typical_events")
        return log1p(sum_or_zero(when(in_window, pct_of_average)) / HORIZON_MONTHS)

    return (
        monthly_usage_df.join(broadcast(monthly_avg_df), "usage_month")
        .withColumn("snapshot_date", explode_literals(snapshot_dates))
        .filter(months_ago.between(0, 2 * HORIZON_MONTHS - 1))
        .groupBy("account_id", "snapshot_date")
        .agg(
            compute_level(0).alias("usage_level"),
            (compute_level(0) - compute_level(HORIZON_MONTHS)).alias("usage_change"),
        )
    )


def build_health_features(
    health_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return each account's latest health snapshot as of each snapshot date."""
    as_of_df = health_df.withColumn(
        "snapshot_date", explode_literals(snapshot_dates)
    ).filter("snapshot_month <= snapshot_date")
    latest_df = get_latest_per_key(
        as_of_df, ["account_id", "snapshot_date"], ["snapshot_month", "snapshot_id"]
    )
    return latest_df.select(
        "account_id", "snapshot_date", "health_score", "open_tickets", "renewal_risk"
    )
