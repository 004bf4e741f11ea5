"""Annual recurring revenue (ARR) and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.frames import cast_money_to_double
from tallyard.plans.warehouse import Warehouse


def effective_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription term with its effective end date, accounting for its successor."""
    return Warehouse.over(spark, data_dir).effective_terms


def amendment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each subscription to its final term, flagging dangling references and cycles."""
    return Warehouse.over(spark, data_dir).amendment_chains


def account_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ARR as of the reporting date and its next contract event."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).account_arr)


def arr_account_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARR per account for the last 13 month-ends, using each month-end's exchange rate."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).arr_account_monthly)


def arr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total ARR and active accounts per month-end."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).arr_trend)


def arr_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARR by region, segment and product, including all subtotals."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).arr_by_slice)


def arr_daily_with_rate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ARR per currency for the last year at the latest known rate, with the rate's age."""
    return cast_money_to_double(
        Warehouse.over(spark, data_dir).arr_daily_with_rate_fallback
    )


def arr_definition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ARR calculated by effective dates, by contract dates and by status."""
    return cast_money_to_double(
        Warehouse.over(spark, data_dir).arr_definition_reconciliation
    )


def arr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's new, expansion, contraction or churn ARR for the quarter and the year."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).arr_movements)


def retention_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ARR bridge for the quarter and the year, with gross and net revenue retention."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).retention_metrics)


def family_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by corporate family, including losses offset by growth in sibling accounts."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).family_retention)


def arr_bridge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12 monthly ARR bridges, with reactivations and currency effects broken out."""
    return cast_money_to_double(Warehouse.over(spark, data_dir).arr_bridge_monthly)
