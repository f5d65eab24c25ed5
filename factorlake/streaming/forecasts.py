"""Streaming jobs that score feature rows and track the latest forecasts and their errors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorlake import schemas
from factorlake.config import PREDICTION, TARGET
from factorlake.functions.dates import month_start
from factorlake.ml.datasets import filter_scorable_rows
from factorlake.ml.model import ReturnModel, predict
from factorlake.operators import evaluation
from factorlake.operators.cleaning import drop_incomplete
from factorlake.operators.latest import dedupe_latest
from factorlake.operators.prices import BAR_KEY
from factorlake.operators.tables import project_output
from factorlake.plans.lake import Lake
from factorlake.session import materialize
from factorlake.sources.store import EntityStore, EntitySelection
from factorlake.sources.tables import read_table_or_empty
from factorlake.streaming.runner import start
from factorlake.streaming.state import AppendLog

_NUM_TICKER_GROUPS = 4096
_JOIN_STATE_SCHEMA = (
    f"ticker_group int, month_start date, {schemas.FORECASTS}, {TARGET} double"
)
_MONTHLY_ERRORS_SCHEMA = "month_start date, pairs bigint, mse double, mae double"
_GROUP_ERRORS_SCHEMA = f"ticker_group int, {_MONTHLY_ERRORS_SCHEMA}"


def read_prediction_log(lake: Lake) -> DataFrame:
    """Read the predictions appended by :func:`score_feature_stream`."""
    return read_table_or_empty(
        lake.spark, lake.path("prediction_log"), schemas.PREDICTIONS
    )


def latest_forecast_store(lake: Lake) -> EntityStore:
    """Return the store written by :func:`maintain_latest_forecasts`."""
    return lake.store("latest_forecasts", schemas.FORECASTS, "ticker")


def error_store(lake: Lake) -> EntityStore:
    """Return the store written by :func:`maintain_forecast_errors`."""
    return EntityStore(
        lake.spark,
        lake.path("monthly_errors"),
        _MONTHLY_ERRORS_SCHEMA,
        "month_start",
        buckets=1,
    )


def score_feature_stream(
    lake: Lake, features: DataFrame, model: ReturnModel, interval: str | None = None
) -> StreamingQuery:
    """Append a prediction for every complete feature row. The file sink's log guarantees exactly-once output."""
    predictions = project_output(
        predict(filter_scorable_rows(features), model), schemas.PREDICTIONS
    )
    writer = predictions.writeStream.format("parquet").option(
        "path", lake.path("prediction_log")
    )
    return start(writer, lake, "prediction_log", interval)


def maintain_latest_forecasts(
    lake: Lake, forecasts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest finite forecast for each ticker. Spark's state store holds one row per ticker."""
    latest = dedupe_latest(
        drop_incomplete(forecasts, [PREDICTION]),
        ["ticker"],
        ["trade_date", "scored_at"],
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_forecast_store(lake).replace(materialize(batch_df))

    return start(
        latest.writeStream.outputMode("update").foreachBatch(process_batch),
        lake,
        "latest_forecasts",
        interval,
    )


def maintain_forecast_errors(
    lake: Lake, forecasts: DataFrame, features: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly error metrics of forecasts against realized returns, regardless of which arrives first.

    A stream-stream join cannot retract a superseded forecast, so both sides of the join are stored by month
    and hashed ticker group. Each batch recomputes metrics only for the affected groups and months, then
    aggregates the per-group metrics into monthly metrics.
    """
    group_cols = ["ticker_group", "month_start"]

    def open_group_store(name: str, schema: str, buckets: int | None) -> EntityStore:
        return EntityStore(
            lake.spark,
            lake.path(name),
            schema,
            group_cols[0],
            group_cols[1:],
            buckets=buckets,
            dated_by=group_cols[1],
        )

    match_pairs = partial(evaluation.match_halves, keys=[*group_cols, *BAR_KEY])
    join_state = AppendLog(
        open_group_store("state/forecast_halves", _JOIN_STATE_SCHEMA, lake.buckets),
        match_pairs,
    )
    group_errors = open_group_store(
        "state/group_errors", _GROUP_ERRORS_SCHEMA, buckets=1
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_groups = join_state.add(batch_df, "month_start")
        group_errors.replace(
            evaluation.regression_metrics(
                evaluation.complete_pairs(join_state.current(batch_groups)), group_cols
            ),
            batch_groups,
        )
        batch_months = EntitySelection(batch_groups.distinct, "month_start")
        weighted_means = (
            F.expr(f"sum({name} * pairs) / sum(pairs) as {name}")
            for name in ("mse", "mae")
        )
        monthly_errors = (
            batch_months.within(group_errors.read())
            .groupBy("month_start")
            .agg(F.sum("pairs").alias("pairs"), *weighted_means)
        )
        error_store(lake).replace(monthly_errors, batch_months)

    ticker_group = F.pmod(F.xxhash64("ticker"), F.lit(_NUM_TICKER_GROUPS)).cast("int")
    events = evaluation.union_forecasts_and_returns(forecasts, features)
    keyed_events = events.withColumns(
        {"ticker_group": ticker_group, "month_start": month_start("trade_date")}
    )
    writer = keyed_events.writeStream.foreachBatch(process_batch)
    return start(writer, lake, "monthly_errors", interval)
