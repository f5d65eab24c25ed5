"""Queries that evaluate stored forecasts against realized returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorlake.config import PREDICTION, TARGET
from factorlake.functions.dates import month_start
from factorlake.operators import evaluation, portfolio
from factorlake.queries.inputs import Inputs


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast MSE, MAE and bias, per year and overall."""
    return evaluation.yearly_errors(Inputs(spark, data_dir).pairs())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for predicting positive excess returns, per year and overall."""
    return evaluation.yearly_roc_auc(Inputs(spark, data_dir).pairs())


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly ROC AUC from quantile sketches, which is cheap enough for routine monitoring."""
    pairs = (
        Inputs(spark, data_dir)
        .pairs()
        .withColumn("month_start", month_start("trade_date"))
    )
    return evaluation.approx_roc_auc(pairs, TARGET, PREDICTION, ["month_start"])


def daily_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation (information coefficient) between forecasts and realized returns."""
    return evaluation.daily_rank_correlation(Inputs(spark, data_dir).pairs())


def decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized returns by forecast decile and year. Returns rise with the decile for a predictive model."""
    return evaluation.decile_returns(Inputs(spark, data_dir).pairs())


def top_k_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight portfolio of the top ten tickers by forecast, rebalanced on every 63rd date."""
    candidates = portfolio.filter_rebalance_dates(
        evaluation.get_latest_forecasts(Inputs(spark, data_dir)["forecasts"])
    )
    return portfolio.top_k_holdings(candidates).select(
        "rebalance_date", "ticker", "place", PREDICTION, "weight"
    )


def information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-ten portfolio's information ratio (annualized excess return per unit of risk)."""
    return portfolio.information_ratio(
        top_k_holdings(spark, data_dir), Inputs(spark, data_dir)["feature_rows"]
    )


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-ten portfolio's turnover at each rebalance, which drives its trading costs."""
    return portfolio.turnover(top_k_holdings(spark, data_dir))
