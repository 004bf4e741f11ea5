"""Queries for the stages and results of the bookings forecast, and for churn prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.forecast import features
from tallyard.forecast.bookings import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    BookingsForecast,
)
from tallyard.forecast.churn import RetentionForecast
from tallyard.plans.warehouse import Warehouse
from tallyard.scratch import scratch_folder
from tallyard.sources.landed import LandedSources
from tallyard.sources.tables import Table

_PANEL_KEY = ["snapshot_date", "opportunity_id"]


def forecast_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open growth deals and their point-in-time stage at each of nine quarter-ends."""
    open_deals_df = _build_forecast(spark, data_dir).open_deals
    return open_deals_df.select(
        *_PANEL_KEY, "account_id", "stage_asof", "stage_changed_at"
    )


def forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features and 92-day win labels for the open deal snapshots, with a time-based split."""
    return _build_forecast(spark, data_dir).features_and_labels().drop("account_id")


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize numeric features using statistics from the training snapshots."""
    forecast = _build_forecast(spark, data_dir)
    scalers = features.fit_scalers(forecast.split("train"), NUMERIC_FEATURES)
    scaled_df = features.with_standard_scores(forecast.panel, scalers)
    return scaled_df.select(
        *_PANEL_KEY, "split", *(f"z_{col}" for col in NUMERIC_FEATURES)
    )


def encode_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical feature, using levels from the training snapshots."""
    forecast = _build_forecast(spark, data_dir)
    levels = features.fit_category_levels(forecast.split("train"), CATEGORICAL_FEATURES)
    width = sum(levels.counts.values())
    encoded_df = features.with_level_values(forecast.panel, levels, "slot")
    return encoded_df.select(
        *_PANEL_KEY,
        *(f"{col}_slot" for col in CATEGORICAL_FEATURES),
        lit(width).alias("width"),
    )


def fit_win_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the win model, and return its coefficients."""
    table = Table(spark, output_dir or scratch_folder(spark, "win-model"))
    return (
        _build_forecast(spark, data_dir)
        .model.save(table)
        .select("term", "coefficient", "training_rows")
    )


def score_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently open growth deals with their win probability, ranked by expected bookings."""
    return _build_forecast(spark, data_dir).ranked_scores()


def bookings_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, P10, P50 and P90 of next quarter's forecast bookings."""
    return _build_forecast(spark, data_dir).interval().drop("open_usd")


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the win model's ranking quality, probability error and dollar error on the holdout set."""
    return _build_forecast(spark, data_dir).holdout_backtest()


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest over five quarters to check for systematic bias in the dollar forecast."""
    return _build_forecast(spark, data_dir).rolling_backtest()


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the win model over- or underpredicts, by stage and deal type."""
    return _build_forecast(spark, data_dir).calibration()


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each paying account's churn and expansion probabilities for the next three months."""
    return RetentionForecast(Warehouse.over(spark, data_dir)).scores()


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the churn and expansion models on the last quarter, which is held out from training."""
    return RetentionForecast(Warehouse.over(spark, data_dir)).backtest()


def _build_forecast(spark: SparkSession, data_dir: str) -> BookingsForecast:
    return BookingsForecast(LandedSources(spark, data_dir))
