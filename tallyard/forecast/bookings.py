"""Forecast bookings from each open growth deal's probability of being won within the next 92 days."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from tallyard.concurrency import computed_once, run_concurrently, map_concurrently
from tallyard.forecast.evaluation import compute_classification_metrics
from tallyard.forecast.interval import QUANTILES, simulate_bookings_interval
from tallyard.forecast.model import LogisticModel, SingleClassError
from tallyard.forecast.panel import (
    HORIZON_DAYS,
    forecast_panel,
    build_open_deal_snapshots,
)
from tallyard.functions.logic import explode_literals, sum_or_zero, translate
from tallyard.operators.frames import combine_totals, union_by_name
from tallyard.operators.ordering import with_rank
from tallyard.periods import ONE_DAY, Calendar, quarter_name
from tallyard.scratch import materialize
from tallyard.vocabulary import INTERNAL_DOMAINS

NUMERIC_FEATURES = ("log_amount", "age_days", "stage_age_days")
CATEGORICAL_FEATURES = (
    "stage_asof",
    "opportunity_type",
    "lead_source",
    "region",
    "segment",
)
LABEL_COL = "won_92d"
PROBABILITY_COL = "p_win_next_92d"


class BookingsForecast:
    """Bookings forecast outputs, derived from a shared panel and win model."""

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        calendar: Calendar = Calendar(),
        internal_domains: Collection[str] = INTERNAL_DOMAINS,
    ) -> None:
        self._sources = sources
        self._snapshots = calendar.forecast_snapshots
        self.open_deals = build_open_deal_snapshots(
            sources["crm_opportunities"],
            sources["crm_accounts"],
            sources["crm_stage_history"],
            self._snapshots,
            internal_domains,
        )
        self._spark = self.open_deals.sparkSession

    def features_and_labels(self) -> DataFrame:
        """Return a lazy DataFrame of features and labels, with one row per snapshot and open deal."""
        return forecast_panel(
            self.open_deals, self._sources["fx_rates_daily"], self._snapshots
        )

    @computed_once
    def panel(self) -> DataFrame:
        """The output of `features_and_labels`, materialized because it is scanned repeatedly."""
        return materialize(self.features_and_labels())

    @computed_once
    def model(self) -> LogisticModel:
        """The win model, fitted on the training snapshots only."""
        return fit_win_model(self.split("train"))

    @computed_once
    def predictions(self) -> DataFrame:
        """Materialized predictions for the rows outside the training split."""
        return materialize(
            self.model.score(self.panel.filter("split <> 'train'"), PROBABILITY_COL)
        )

    def split(self, name: str) -> DataFrame:
        """Return the panel's 'train', 'holdout' or 'current' split."""
        return self.panel.filter(col("split") == name)

    def scored(self, name: str) -> DataFrame:
        """Return the 'holdout' or 'current' split with predicted win probabilities."""
        return self.predictions.filter(col("split") == name)

    def ranked_scores(self) -> DataFrame:
        """Rank the currently open deals by expected bookings."""
        scores_df = self.scored("current").select(
            "opportunity_id",
            "account_id",
            "opportunity_type",
            "stage_asof",
            "lead_source",
            "amount_usd",
            PROBABILITY_COL,
            _expected_usd().alias("expected_bookings_usd"),
        )
        return with_rank(
            scores_df,
            [desc("expected_bookings_usd"), asc("opportunity_id")],
            "score_rank",
        )

    def interval(self) -> DataFrame:
        """Return the current open deal total and the mean, standard deviation and quantiles of bookings."""
        return simulate_bookings_interval(self.scored("current"), PROBABILITY_COL)

    def holdout_backtest(self) -> DataFrame:
        """Evaluate the model on the holdout snapshot, which follows the training snapshots."""
        return backtest(self.scored("holdout"))

    def rolling_backtest(self, quarters: int = 5) -> DataFrame:
        """Backtest several snapshots, each with a model trained on the preceding snapshots."""
        panel_df = self.panel
        snapshot_date = col("snapshot_date")
        holdout_date = col("holdout_date")
        cutoff_dates = self._snapshots[-1 - quarters : -1]
        unfitted_dates = []

        def fit_and_score(cutoff_date: date) -> tuple[int, DataFrame]:
            train_df = panel_df.filter(snapshot_date < cutoff_date)
            test_df = panel_df.filter(snapshot_date == cutoff_date)
            try:
                model = fit_win_model(train_df)
            except SingleClassError:
                unfitted_dates.append(cutoff_date)
                return train_df.count(), test_df.withColumn(PROBABILITY_COL, lit(0.0))
            return model.training_rows, model.score(test_df, PROBABILITY_COL)

        train_counts, scored_dfs = zip(
            *map_concurrently(self._spark, cutoff_dates, fit_and_score).values()
        )
        metrics_df = backtest(
            union_by_name(scored_dfs).withColumn("holdout_date", snapshot_date),
            ["holdout_date"],
        )
        model_metric_cols = [
            "auc",
            "average_precision",
            "brier",
            "expected_usd",
            "error_pct",
        ]
        return (
            self._spark.range(1)
            .select(explode_literals(cutoff_dates).alias("holdout_date"))
            .withColumn(
                "training_rows",
                translate(holdout_date, dict(zip(cutoff_dates, train_counts))).cast(
                    "long"
                ),
            )
            .join(metrics_df, "holdout_date", "left")
            .fillna(0, ["holdout_rows", "wins", "expected_usd", "actual_usd"])
            .withColumns(
                {
                    name: when(~holdout_date.isin(unfitted_dates), col(name))
                    for name in model_metric_cols
                }
            )
        )

    def calibration(self) -> DataFrame:
        """Compare predicted and observed holdout wins by stage and type, alongside historical win rates."""
        group_cols = ["stage_asof", "opportunity_type"]
        history_df = (
            self.split("train")
            .groupBy(*group_cols)
            .agg(avg(col(LABEL_COL).cast("int")).alias("history_rate"))
        )
        holdout_df = (
            self.scored("holdout")
            .groupBy(*group_cols)
            .agg(
                count("*").alias("deals"),
                count_if(LABEL_COL).alias("wins"),
                avg(PROBABILITY_COL).alias("predicted_rate"),
                sum_or_zero("won_amount_92d").alias("actual_usd"),
                sum_or_zero(_expected_usd()).alias("predicted_usd"),
                sum_or_zero("amount_usd").alias("open_usd"),
            )
        )
        return holdout_df.join(history_df, group_cols, "left").select(
            *group_cols,
            "deals",
            "wins",
            (col("wins") / col("deals")).alias("observed_rate"),
            "predicted_rate",
            "history_rate",
            "actual_usd",
            "predicted_usd",
            (col("history_rate") * col("open_usd")).alias("history_usd"),
        )

    def summary(self) -> DataFrame:
        """Return a single-row forecast summary, rounded for reporting."""
        interval_df, holdout_df = run_concurrently(
            self._spark, self.interval, self.holdout_backtest
        )
        usd_cols = ["expected_usd", "actual_usd"]
        metric_cols = ["auc", "average_precision", "brier"]
        holdout_df = holdout_df.select(
            *(F.round(name, 3).alias(f"holdout_{name}") for name in metric_cols),
            *(F.round(name, 2).alias(f"holdout_{name}") for name in usd_cols),
            F.round(_error_pct(*(F.round(name, 2) for name in usd_cols)), 1).alias(
                "holdout_error_pct"
            ),
            lit(self.model.training_rows).cast("long").alias("training_rows"),
            "holdout_rows",
        )
        *_, holdout_date, as_of_date = self._snapshots
        return combine_totals(interval_df, holdout_df).select(
            lit(quarter_name(as_of_date + ONE_DAY)).alias("forecast_quarter"),
            lit(f"{HORIZON_DAYS} days from {holdout_date}").alias("holdout"),
            *(
                F.round(name, 2).alias(name)
                for name in ("open_usd", "expected_usd", *QUANTILES)
            ),
            *holdout_df.columns,
            col("deals").alias("scored_opportunities"),
        )


def fit_win_model(train_df: DataFrame) -> LogisticModel:
    """Fit a logistic regression on panel rows to predict a win within the forecast horizon."""
    return LogisticModel.fit(
        train_df, LABEL_COL, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def backtest(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ranking metrics, Brier score and USD forecast error for scored panel rows."""
    sum_exprs = {"expected_usd": _expected_usd(), "actual_usd": col("won_amount_92d")}
    metrics_df = compute_classification_metrics(
        scored_df, PROBABILITY_COL, LABEL_COL, group_cols, **sum_exprs
    )
    renamed_df = metrics_df.withColumnsRenamed(
        {"rows": "holdout_rows", "positives": "wins"}
    )
    return renamed_df.withColumn(
        "error_pct", _error_pct(col("expected_usd"), col("actual_usd"))
    )


def _expected_usd() -> Column:
    return col(PROBABILITY_COL) * col("amount_usd")


def _error_pct(expected: Column, actual: Column) -> Column:
    return 100 * (try_divide(expected, actual) - 1)
