"""Test the models against a reference Newton solver and their metrics against brute-force results."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tallyard import Warehouse
from tallyard.forecast import churn, regression
from tallyard.forecast.bookings import (
    CATEGORICAL_FEATURES,
    LABEL_COL,
    NUMERIC_FEATURES,
    PROBABILITY_COL,
    BookingsForecast,
)
from tallyard.forecast.evaluation import compute_classification_metrics
from tallyard.forecast.interval import QUANTILES, simulate_bookings_interval
from tallyard.forecast.model import LogisticModel, SingleClassError
from tallyard.plans.forecast import run_bookings_forecast
from tallyard.sources.landed import LandedSources
from tallyard.sources.tables import Table
from tests.plain_python import fit_logistic_regression, ranking_metrics
from tests.rows import account, deal, term
from tests.support import assert_same_rows, by_key, day, frame, sources, values


def fit_reference_model(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> tuple[dict[str, float], np.ndarray]:
    """Fit on `train_pdf` and return the coefficients by term and the predicted probabilities for `test_pdf`."""

    def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
        terms = {"intercept": 1.0}
        for name in NUMERIC_FEATURES:
            imputed = train_pdf[name].fillna(train_pdf[name].median())
            terms[name] = (
                pdf[name].fillna(train_pdf[name].median()) - imputed.mean()
            ) / imputed.std(ddof=0)
        for name in CATEGORICAL_FEATURES:
            levels = pdf[name].fillna(train_pdf[name].mode().min())
            terms |= {
                f"{name}={level}": levels == level
                for level in train_pdf[name].dropna().unique()
            }
        return pd.DataFrame(terms, dtype=float)

    weights = fit_logistic_regression(
        build_design_matrix(train_pdf).to_numpy(), train_pdf[LABEL_COL].to_numpy(float)
    )
    return dict(zip(build_design_matrix(train_pdf), weights)), 1 / (
        1 + np.exp(-build_design_matrix(test_pdf).to_numpy() @ weights)
    )


def backtest_metrics(panel: pd.DataFrame, holdout_date) -> tuple:
    holdout_pdf = panel[panel.snapshot_date == holdout_date]
    p = fit_reference_model(panel[panel.snapshot_date < holdout_date], holdout_pdf)[
        1
    ].round(12)
    expected = (p * holdout_pdf.amount_usd).sum()
    actual = holdout_pdf.won_amount_92d.sum()
    metrics = ranking_metrics(p, holdout_pdf[LABEL_COL].to_numpy())
    return (
        len(holdout_pdf),
        holdout_pdf[LABEL_COL].sum(),
        *metrics,
        expected,
        actual,
        100 * (expected / actual - 1),
    )


@pytest.fixture(scope="module")
def forecast(spark, small_data) -> BookingsForecast:
    return BookingsForecast(LandedSources(spark, small_data))


@pytest.fixture(scope="module")
def panel(forecast) -> pd.DataFrame:
    return forecast.panel.toPandas()


def test_saved_model_matches_reference_and_scores_unseen_categories(
    spark, awkward_data, tmp_path
):
    forecast = BookingsForecast(LandedSources(spark, awkward_data))
    table = Table(spark, str(tmp_path))
    terms_df = forecast.model.save(table)
    unseen_region_df = forecast.panel.replace("EMEA", "Antarctica", "region")
    scored_pdf = LogisticModel.load(table).score(unseen_region_df, "p").toPandas()

    weights, probabilities = fit_reference_model(
        forecast.split("train").toPandas(), scored_pdf
    )
    assert by_key(terms_df, "term", "coefficient") == approx(weights, abs=1e-6)
    assert scored_pdf.p.to_numpy() == approx(probabilities, rel=1e-6)


def test_model_with_high_cardinality_feature_matches_reference(spark, plain_shuffles):
    rng = np.random.default_rng(1)
    categories = rng.integers(0, 1_500, 6_000)
    won = rng.random(len(categories)) < np.where(categories % 2, 0.8, 0.3)
    train_df = frame(
        spark,
        "kind string, won boolean",
        zip(map("{:04}".format, categories), won.tolist()),
    )
    model = LogisticModel.fit(train_df, "won", [], ["kind"])
    design_matrix = np.column_stack(
        [np.ones(len(categories)), categories[:, None] == np.unique(categories)]
    )
    actual = [
        model.intercept,
        *(weight for _, weight in values(model.levels.table, "slot", "coefficient")),
    ]
    assert actual == approx(
        fit_logistic_regression(design_matrix, won.astype(float)), abs=1e-4
    )


def test_fit_raises_when_not_converged(forecast, monkeypatch):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 2)
    with pytest.raises(regression.ConvergenceError):
        LogisticModel.fit(
            forecast.split("train"), LABEL_COL, NUMERIC_FEATURES, CATEGORICAL_FEATURES
        )


def test_fit_accepts_constant_and_null_features_but_rejects_single_class_labels(spark):
    rows = [(n == 0, 0.1, None, None) for n in range(4)]
    train_df = frame(spark, "won boolean, same double, none double, kind string", rows)
    model = LogisticModel.fit(train_df, "won", ["same", "none"], ["kind"])
    assert values(model.score(train_df, "p"), "p") == [approx((0.25,))] * 4
    with pytest.raises(SingleClassError, match="true in 0 of 3"):
        LogisticModel.fit(train_df.where("NOT won"), "won", ["same"], ["kind"])


def test_classification_metrics_handle_ties_and_no_positive_labels(spark):
    cases = {
        "distinct": [(0.9, True), (0.7, False), (0.4, True), (0.2, False)],
        "tied": [(0.5, True), (0.5, False), (0.5, False), (0.0, False)],
        "no wins": [(0.5, False)],
    }
    scored_df = frame(
        spark,
        "name string, p double, won boolean",
        [(name, *row) for name in cases for row in cases[name]],
    )
    assert by_key(
        compute_classification_metrics(scored_df, "p", "won", ["name"]),
        "name",
        "auc",
        "average_precision",
        "brier",
    ) == {
        "distinct": approx((0.75, 5 / 6, 0.225)),
        "tied": approx((2 / 3, 1 / 3, 0.1875)),
        "no wins": (None, None, 0.25),
    }


def test_rolling_backtest_trains_only_on_earlier_snapshots(forecast, panel):
    rows = values(forecast.rolling_backtest())
    assert (len(rows), rows[0][0], rows[-1][0]) == (
        5,
        day("2025-03-31"),
        day("2026-03-31"),
    )
    for holdout_date, train_count, *metrics in rows:
        assert train_count == (panel.snapshot_date < holdout_date).sum()
        assert metrics == approx(backtest_metrics(panel, holdout_date), rel=1e-5)
    assert values(forecast.holdout_backtest()) == [approx(rows[-1][2:])]


def test_rolling_backtest_includes_quarters_without_a_model(spark):
    open_deal = deal("O", created_date="2025-09-01")
    backtest_df = BookingsForecast(
        sources(spark, crm_accounts=[account()], crm_opportunities=[open_deal])
    ).rolling_backtest()
    assert [row[1:] for row in values(backtest_df)] == [
        (*counts, 0, None, None, None, None, 0.0, None)
        for counts in [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)]
    ]


def test_calibration_groups_holdout_by_stage_and_type(forecast, panel):
    train_pdf = panel[panel.split == "train"]
    holdout_pdf = panel[panel.split == "holdout"]
    group_cols = ["stage_asof", "opportunity_type"]
    historical_win_rates = train_pdf.groupby(group_cols)[LABEL_COL].mean()
    actual = {row[:2]: row[2:] for row in values(forecast.calibration())}
    for key, group in holdout_pdf.assign(
        p=fit_reference_model(train_pdf, holdout_pdf)[1]
    ).groupby(group_cols):
        won = group[LABEL_COL]
        rate = historical_win_rates.get(key)
        bookings = (
            group.won_amount_92d.sum(),
            (group.p * group.amount_usd).sum(),
            rate and rate * group.amount_usd.sum(),
        )
        assert actual.pop(key) == approx(
            (len(group), won.sum(), won.mean(), group.p.mean(), rate, *bookings)
        )
    assert not actual


def test_forecast_job_writes_ranked_scores_and_consistent_summary(
    spark, forecast, panel, tmp_path
):
    summary = run_bookings_forecast(spark, forecast, str(tmp_path)).first()
    scores_pdf = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("score_open_deals/*/*.csv")))
    )
    current_pdf = (
        panel[panel.split == "current"]
        .set_index("opportunity_id")
        .loc[scores_pdf.opportunity_id]
    )

    assert list(scores_pdf.score_rank) == list(
        range(1, (panel.split == "current").sum() + 1)
    )
    assert scores_pdf.expected_bookings_usd.fillna(0).is_monotonic_decreasing
    assert scores_pdf[PROBABILITY_COL].to_numpy() == approx(
        fit_reference_model(panel[panel.split == "train"], current_pdf)[1]
    )
    assert (summary.forecast_quarter, summary.holdout) == (
        "Q3 2026",
        "92 days from 2026-03-31",
    )
    assert summary.expected_usd == approx(
        scores_pdf.expected_bookings_usd.sum(), abs=0.01
    )
    assert 0 < summary.p10_usd < summary.p50_usd < summary.p90_usd < summary.open_usd
    assert (
        summary.holdout_auc
        == round(backtest_metrics(panel, day("2026-03-31"))[2], 3)
        > 0.7
    )


def compute_interval(spark, deals, **options):
    rows = [(f"O{n}", p, amount) for n, (p, amount) in enumerate(deals)]
    scored_df = frame(
        spark,
        "opportunity_id string, p double, amount_usd double",
        rows[:: options.pop("direction", 1)],
    )
    return simulate_bookings_interval(scored_df, "p", **options).first()


def test_interval_matches_exact_distribution_for_few_deals(spark):
    deals = [
        (0.3, 1000.0),
        (0.6, 70.0),
        (0.15, 5.0),
        (1.0, 10.0),
        (0.0, 20.0),
        (0.5, None),
    ]
    p, amounts = np.nan_to_num(np.array(deals, dtype=float)).T
    outcomes = map(np.array, product([False, True], repeat=len(deals)))
    totals, probabilities = np.array(
        sorted((won @ amounts, np.where(won, p, 1 - p).prod()) for won in outcomes)
    ).T
    interval = compute_interval(spark, deals)
    assert (interval.deals, interval.expected_usd) == (
        6,
        approx(totals @ probabilities),
    )
    assert interval.stddev_usd == approx(
        np.sqrt((totals - interval.expected_usd) ** 2 @ probabilities)
    )
    for name, level in QUANTILES.items():
        lower_bound, upper_bound = totals[
            np.searchsorted(probabilities.cumsum(), [level - 0.01, level + 0.01])
        ]
        assert lower_bound <= interval[name] <= upper_bound


def test_interval_quantiles_are_within_one_percentile_for_many_uncertain_deals(spark):
    rng = np.random.default_rng(1)
    p = rng.beta(4, 4, 5_000)
    amounts = rng.lognormal(10, 1.5, 5_000)
    assert (p * (1 - p)).sum() > 1_000
    totals = np.concatenate(
        [(rng.random((1_000, len(p))) < p) @ amounts for _ in range(100)]
    )
    deals = list(zip(p.tolist(), amounts.tolist()))
    interval = compute_interval(spark, deals)
    assert [(totals <= interval[name]).mean() for name in QUANTILES] == approx(
        list(QUANTILES.values()), abs=0.01
    )
    assert compute_interval(spark, deals, direction=-1) == approx(
        tuple(interval), rel=1e-12
    )


def test_interval_is_zero_without_deals(spark):
    assert set(compute_interval(spark, [])) == {0}


def test_churn_and_expansion_models_exceed_holdout_auc_thresholds(spark, small_data):
    retention_forecast = churn.RetentionForecast(Warehouse.over(spark, small_data))
    scores_pdf = retention_forecast.scores().toPandas()
    paying_accounts_df = Warehouse.over(spark, small_data).account_arr.where(
        "arr_usd > 0 AND account_id IS NOT NULL"
    )
    assert sorted(scores_pdf.account_id) == [
        account_id for account_id, in values(paying_accounts_df, "account_id")
    ]
    assert (
        scores_pdf.p_churn.between(0, 1).all()
        and scores_pdf.p_expansion.between(0, 1).all()
    )
    assert (
        scores_pdf.holdout_churn_auc[0] > 0.8
        and scores_pdf.holdout_expansion_auc[0] > 0.6
    )


def test_churn_labels_and_backtest_metrics(spark):
    subscriptions = [
        term("1", "leaves", 100, end="2026-05-01"),
        term("2", "grows", 100),
        term("3", "grows", 50, start="2026-06-30"),
        term("4", "shrinks", 100, end="2026-06-30"),
        term("5", "shrinks", 60),
        term("6", "leaves later", 100, end="2026-07-01"),
        term("7", "joins", 100, start="2026-04-01"),
    ]
    tables = sources(
        spark,
        billing_subscriptions=subscriptions,
        fx_rates_daily=[("2025-01-01", "USD", 1)],
    )
    retention_forecast = churn.RetentionForecast(Warehouse(tables), training_months=2)
    assert by_key(
        retention_forecast.panel.where("snapshot_date = '2026-03-31'"),
        "account_id",
        "churn",
        "expansion",
    ) == {
        "leaves": (True, False),
        "grows": (False, True),
        "shrinks": (False, False),
        "leaves later": (False, False),
    }
    # The 8 training rows have no positive labels, so each account gets the smoothed rate 1 / (8 + 2).
    metrics = by_key(
        retention_forecast.backtest(),
        "outcome",
        "accounts",
        "observed",
        "expected",
        "auc",
        "brier",
    )
    assert metrics == dict.fromkeys(churn.OUTCOMES, approx((4, 1, 0.4, 0.5, 0.21)))


def test_churn_features_do_not_leak_future_data(spark, tiny_data):
    tables = dict(LandedSources(spark, tiny_data))
    cutoff_date = "2026-03-31"
    date_cols = {
        "billing_subscriptions": "term_start_date",
        "cs_health_snapshots": "snapshot_month",
        "fx_rates_daily": "rate_date",
    }
    as_of_tables = tables | {
        name: tables[name].where(col(column) <= cutoff_date)
        for name, column in date_cols.items()
    }
    as_of_tables["product_usage_events"] = tables["product_usage_events"].where(
        "event_ts < '2026-04-01T00:00:00Z'"
    )
    full_history_df, as_of_df = (
        churn.RetentionForecast(Warehouse(source_tables))
        .panel.where(col("snapshot_date") <= cutoff_date)
        .select("account_id", "snapshot_date", *churn.NUMERIC, *churn.CATEGORICAL)
        for source_tables in (tables, as_of_tables)
    )
    assert_same_rows(full_history_df, as_of_df)
