"""Streaming jobs that update bars, features and labels from incoming price bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorlake import schemas
from factorlake.config import DEFAULT_FEATURES, TARGET, FeatureConfig
from factorlake.operators import features, prices
from factorlake.operators.identifiers import select_entities
from factorlake.operators.tables import project_output
from factorlake.plans.feature_days import IncrementalFeatureTable
from factorlake.plans.lake import Lake
from factorlake.session import materialize
from factorlake.sources.store import EntityStore, EntitySelection
from factorlake.sources.tables import read_table_or_empty, write_table
from factorlake.streaming.runner import start
from factorlake.streaming.state import AppendLog

_RETURNS_SCHEMA = (
    "ticker string, trade_date date, horizon_date date, future_return double"
)
_CALENDAR_SCHEMA = "as_of date, bench_close double"


def bar_store(lake: Lake) -> EntityStore:
    """Return the store written by :func:`upsert_bars`."""
    return lake.ticker_store("bars", schemas.BARS)


def input_store(lake: Lake) -> EntityStore:
    """Return the store written by :func:`maintain_features`."""
    return lake.ticker_store("model_inputs", schemas.UNLABELLED_FEATURES)


def label_store(lake: Lake) -> EntityStore:
    """Return the store written by :func:`maintain_labels`."""
    return lake.ticker_store("labels", schemas.LABELS)


def upsert_bars(
    lake: Lake,
    bars: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert price bars, keeping the latest version for each ticker and trade date."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        bar_store(lake).merge(batch_df, prices.newest_bars)

    return start(
        prices.clean_price_history(bars, config).writeStream.foreachBatch(
            process_batch
        ),
        lake,
        "bars",
        interval,
    )


def maintain_features(
    lake: Lake,
    bars: DataFrame,
    silver: DataFrame,
    universe: DataFrame,
    shares: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Recompute the model inputs for the tickers in each batch.

    A late bar shifts the row offsets of all later bars, so each ticker is fully recomputed from the
    closing prices of its latest download, which the job keeps in a dedicated store.
    """
    closes_log = AppendLog(
        lake.ticker_store("state/model_inputs", schemas.CLOSES), prices.newest_download
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_tickers = closes_log.add(batch_df.join(universe, "ticker", "left_semi"))
        listings = batch_tickers.within(universe)
        reports = select_entities(silver, listings)
        history = prices.clean_price_history(closes_log.current(batch_tickers), config)
        model_inputs = features.unlabelled_features(
            reports, history, listings, batch_tickers.within(shares), config
        )
        input_store(lake).replace(model_inputs, batch_tickers)

    writer = project_output(bars, schemas.CLOSES).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, lake, "model_inputs", interval)


def append_features(
    table: IncrementalFeatureTable, bars: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update features and labels from a stream of daily bars, treating each batch as one incremental load.

    Unlike in :func:`maintain_features`, a bar is only superseded by another bar for the same date. A download
    therefore cannot delete history, and each batch reads only the most recent rows of its tickers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)

    return start(
        bars.writeStream.foreachBatch(process_batch), table.lake, table.name, interval
    )


def _find_changed_days(old_calendar: DataFrame, new_calendar: DataFrame) -> list[date]:
    """Return the sorted dates on which two benchmark calendars differ."""
    joined = old_calendar.withColumnRenamed("bench_close", "applied").join(
        new_calendar, "as_of", "full"
    )
    return sorted(
        row.as_of
        for row in joined.filter("applied is distinct from bench_close").collect()
    )


def _filter_affected_returns(returns: DataFrame, days: list[date]) -> DataFrame:
    """Keep returns that start or end on one of ``days``, which must be sorted. The range filter enables file skipping."""
    start_date = F.col("trade_date")
    end_date = F.col("horizon_date")
    return returns.filter((end_date >= days[0]) & (start_date <= days[-1])).filter(
        start_date.isin(days) | end_date.isin(days)
    )


def maintain_labels(
    lake: Lake,
    bars: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each bar's excess return once it is known, and update it when history is downloaded again.

    The job stores each stock's raw returns and the benchmark calendar last used to compute labels. Each batch
    fully recomputes its own tickers; for other tickers, it recomputes only labels whose benchmark closes changed.
    """
    closes_log = AppendLog(
        lake.ticker_store("state/labels", schemas.CLOSES), prices.newest_download
    )
    returns_store = lake.ticker_store("state/returns", _RETURNS_SCHEMA)
    benchmark = EntitySelection(
        lake.spark.range(1).select(F.lit(config.benchmark).alias("ticker")), "ticker"
    )
    calendar_path = lake.path("state/labelled_calendar")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_tickers = closes_log.add(batch_df)
        benchmark_closes = prices.clean_price_history(
            closes_log.current(benchmark), config
        )
        calendar = materialize(
            project_output(
                prices.fill_benchmark(benchmark_closes, config), _CALENDAR_SCHEMA
            )
        )

        def write_labels(stock_returns: DataFrame, selection: EntitySelection) -> None:
            labels = features.excess_returns(stock_returns, calendar, config)
            label_store(lake).replace(
                labels.dropna(subset=TARGET), selection, gathered=True
            )

        if changed_days := _find_changed_days(
            read_table_or_empty(lake.spark, calendar_path, _CALENDAR_SCHEMA), calendar
        ):
            affected_returns = batch_tickers.outside(
                _filter_affected_returns(returns_store.read(), changed_days)
            )
            if not affected_returns.isEmpty():
                write_labels(
                    affected_returns, EntitySelection(affected_returns, *prices.BAR_KEY)
                )
            write_table(calendar.coalesce(1), calendar_path)
        history = prices.filter_stock_bars(
            prices.clean_price_history(closes_log.current(batch_tickers), config),
            config,
        )
        returns_store.replace(
            features.stock_returns(history, config).dropna(subset="future_return"),
            batch_tickers,
        )
        write_labels(returns_store.read(batch_tickers), batch_tickers)

    writer = project_output(bars, schemas.CLOSES).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, lake, "labels", interval)
