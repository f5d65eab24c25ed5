"""An incremental feature table, updated in batches of trading days at a cost independent of its history length.

A new row looks back 400 rows for its revenue growth, and completes the label of the row 63 before it. So the state
holds a *tail* per ticker: the date, revenue and close of its most recent rows. A batch is computed from this state
alone. A ticker is replayed from the stored table only when a late-arriving bar needs more history than its tail holds.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake import schemas
from factorlake.config import DEFAULT_FEATURES, TARGET, FeatureConfig
from factorlake.operators.features import forward_returns, unlabelled_features
from factorlake.operators.latest import dedupe_latest
from factorlake.operators.prices import (
    BAR_KEY,
    filter_benchmark_bars,
    fill_benchmark,
    clean_price_history,
)
from factorlake.operators.tables import union_tables
from factorlake.operators.timeseries import (
    date_ordered_window,
    pct_change,
    cumulative_window,
)
from factorlake.plans.lake import Lake, WriteResult
from factorlake.session import hint_broadcast_if_small, materialize, limit_task_size
from factorlake.sources.files import HadoopPath
from factorlake.sources.store import EntityStore, EntitySelection, EntityDateRanges
from factorlake.workspace import Workspace

log = logging.getLogger(__name__)

_STATE_COLUMNS = ("trade_date", "revenue", "close_px")
_LABEL_COLUMNS = (
    "bench_close",
    "future_return",
    "bench_future_ret",
    TARGET,
    "label_up",
)
_QUOTES_SCHEMA = "ticker string, trade_date date, close_px double"
_TICKER_STATE_SCHEMA = "ticker string, row_count bigint, recent array<struct<trade_date: date, revenue: double, close_px: double>>"


class IncompleteBatchError(RuntimeError):
    """Raised when an interrupted batch must be retried before another can be applied."""


@dataclass(frozen=True)
class IncrementalFeatureTable:
    """The lake's feature table ``name``. After each batch it equals a full rebuild from all bars received so far.

    Each row records the batch that inserted it (``added_in``) and the first that labelled it (``labelled_in``).
    Reports, universe and shares must not change between batches. Each tail retains ``slack`` extra rows, so a bar
    that arrives at most that many rows late does not trigger a replay.
    """

    lake: Lake
    silver: DataFrame
    universe: DataFrame
    shares: DataFrame
    config: FeatureConfig = DEFAULT_FEATURES
    slack: int = 21
    name: str = "growing_features"

    @property
    def store(self) -> EntityStore:
        return self.lake.ticker_store(
            self.name, f"{schemas.FEATURES}, added_in int, labelled_in int"
        )

    @property
    def _tails(self) -> EntityStore:
        path = self.lake.path(f"state/{self.name}/tails")
        return EntityStore(
            self.lake.spark,
            path,
            _TICKER_STATE_SCHEMA,
            "ticker",
            small_entities=True,
            buckets=self.lake.buckets,
        )

    @property
    def _benchmark(self) -> EntityStore:
        return replace(self.lake, buckets=1).store(
            f"state/{self.name}/benchmark", _QUOTES_SCHEMA, "ticker"
        )

    @property
    def _reach(self) -> int:
        return max(self.config.growth_periods, self.config.horizon)

    def append(self, bars: DataFrame, batch_id: int) -> WriteResult:
        """Upsert a batch of ``bars``, including the benchmark's, by ticker and trade date.

        Idempotent: a completed batch is skipped. The batch's rows are committed atomically before the state is
        updated, so it can be retried after a failure at any point.
        """
        marker_dir = HadoopPath(
            self.lake.spark, self.lake.path(f"state/{self.name}/deliveries")
        )
        markers = marker_dir.names()
        if f"{batch_id}.done" not in markers:
            started = {
                name.removesuffix(".started")
                for name in markers
                if name.endswith(".started")
            }
            if (
                incomplete := started
                - {name.removesuffix(".done") for name in markers}
                - {str(batch_id)}
            ):
                raise IncompleteBatchError(
                    f"Delivery {min(incomplete)} was cut short. Apply it again first."
                )
            if str(batch_id) not in started:
                (marker_dir / f"{batch_id}.started").write_json({})
            with Workspace(self.lake.spark) as workspace, limit_task_size(
                self.lake.spark
            ):
                self._apply(bars, batch_id, workspace)
            (marker_dir / f"{batch_id}.done").write_json({})
        counts = (
            self._tails.read()
            .selectExpr("coalesce(sum(row_count), 0)", "count(*)")
            .first()
        )
        result = WriteResult(self.store.read(), *counts)
        log.info(
            "After delivery %d, %s has %d rows for %d tickers",
            batch_id,
            self.name,
            *result[1:],
        )
        return result

    def _apply(self, bars: DataFrame, batch_id: int, workspace: Workspace) -> None:
        version_cols = ["fetched_at"] if "fetched_at" in bars.columns else []
        valid_bars = clean_price_history(
            bars.select(*BAR_KEY, "close_px", *version_cols), self.config
        )
        closes = workspace.table(
            dedupe_latest(valid_bars, BAR_KEY, version_cols).drop(*version_cols)
        )
        stored_quotes = self._benchmark.read()
        new_quotes = filter_benchmark_bars(closes, self.config)
        quotes = materialize(
            stored_quotes.join(new_quotes, "trade_date", "left_anti").unionByName(
                new_quotes
            )
        )
        calendar = materialize(
            _flag_benchmark_changes(
                fill_benchmark(quotes, self.config),
                fill_benchmark(stored_quotes, self.config),
            )
        )

        new_rows = unlabelled_features(
            self.silver, closes, self.universe, self.shares, self.config
        )
        if self._tails.read().isEmpty():
            # The initial load has no history to merge, so rows are labelled in the same tasks that compute them.
            history = new_rows.select(
                "ticker", F.lit(0).alias("earlier"), *_STATE_COLUMNS
            ).limit(0)
        else:
            new_rows = workspace.table(new_rows)
            history = self._context(
                new_rows.select(*BAR_KEY).union(self._rows_on(calendar.filter("moved")))
            )
        series = workspace.table(
            self._worth_keeping(self._recomputed(history, new_rows, calendar))
        )
        if not series.isEmpty():
            updates = series.filter(F.isnotnull("change")).select(
                "ticker", *_STATE_COLUMNS, "change.*"
            )
            date_ranges = EntityDateRanges(updates, *BAR_KEY)
            self.store.update(
                date_ranges,
                lambda stored: _upsert_rows(stored, updates, batch_id),
                gathered=True,
            )
            self._tails.replace(
                self._tails_of(series), EntitySelection(series, "ticker")
            )
        if not new_quotes.isEmpty():
            self._benchmark.replace(quotes, EntitySelection(quotes, "ticker"))

    def _rows_on(self, days: DataFrame) -> DataFrame:
        """Return the keys of stored rows on the given calendar days, scanning only the matching years."""
        years = [year for (year,) in days.select(F.year("as_of")).distinct().collect()]
        stored_keys = self.store.read(years=years).select(*BAR_KEY)
        return stored_keys.join(
            F.broadcast(days), F.col("trade_date") == F.col("as_of"), "left_semi"
        )

    def _context(self, changed_keys: DataFrame) -> DataFrame:
        """Load each changed ticker's rows with enough lookback for its first change; ``earlier`` counts omitted rows."""
        first_changes = materialize(
            changed_keys.groupBy("ticker").agg(F.min("trade_date").alias("since"))
        )
        state = self._tails.read(EntitySelection(first_changes, "ticker")).join(
            hint_broadcast_if_small(first_changes), "ticker"
        )
        lookback_count = F.size(
            F.filter("recent", lambda row: row["trade_date"] < F.col("since"))
        )
        omitted_count = F.col("row_count") - F.size("recent")
        has_lookback = (omitted_count == 0) | (lookback_count >= self._reach)
        state_rows = state.filter(has_lookback).select(
            "ticker", omitted_count.alias("earlier"), F.inline("recent")
        )
        replayed_rows = self.store.read(
            EntitySelection(state.filter(~has_lookback), "ticker")
        )
        return union_tables(
            [
                state_rows,
                replayed_rows.selectExpr(*BAR_KEY, "revenue", "adj_close as close_px"),
            ]
        )

    def _recomputed(
        self, history: DataFrame, new_rows: DataFrame, calendar: DataFrame
    ) -> DataFrame:
        """Recompute growth and labels on the merged rows, flagging those affected by a new row or benchmark close."""
        config = self.config
        date_window = date_ordered_window(*BAR_KEY)
        combined = union_tables(
            [
                history.withColumn("is_new", F.lit(False)),
                new_rows.withColumn("is_new", F.lit(True)),
            ]
        )
        next_date = F.lead("trade_date").over(
            Window.partitionBy("ticker").orderBy("trade_date", "is_new")
        )
        deduped = combined.withColumn("following", next_date).filter(
            "following is distinct from trade_date"
        )
        with_growth = pct_change(
            deduped, *BAR_KEY, "revenue", config.growth_periods, "rev_qoq"
        )
        labelled = forward_returns(with_growth, calendar, config)
        benchmark_changes = F.broadcast(
            calendar.selectExpr("as_of as trade_date", "moved")
        )
        full_window = date_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count_windows = {
            "arrivals": cumulative_window(*BAR_KEY),
            "all_arrivals": full_window,
        }
        with_counts = labelled.join(
            benchmark_changes, "trade_date", "left"
        ).withColumns(
            {
                name: F.count_if("is_new").over(window)
                for name, window in count_windows.items()
            }
            | {
                "rows_after": F.count("*").over(full_window)
                - F.row_number().over(date_window)
            }
        )
        new_count_at_horizon = F.coalesce(
            F.lead("arrivals", config.horizon).over(date_window), "all_arrivals"
        )
        benchmark_changed = F.col("moved") | F.lead("moved", config.horizon).over(
            date_window
        )
        return with_counts.withColumns(
            {
                "needs_growth": F.col("arrivals")
                > F.lag("arrivals", config.growth_periods + 1, 0).over(date_window),
                "needs_label": (new_count_at_horizon > F.col("arrivals"))
                | benchmark_changed,
            }
        )

    @staticmethod
    def _worth_keeping(series: DataFrame) -> DataFrame:
        """Select the state columns, and pack the rest into a ``change`` struct that is null for unaffected rows."""
        state_cols = ("ticker", *_STATE_COLUMNS, "earlier", "rows_after")
        change = F.struct(
            *series.drop(
                *state_cols, "following", "horizon_date", "arrivals", "all_arrivals"
            ).columns
        )
        return series.select(
            *state_cols,
            F.when(F.expr("needs_growth or needs_label"), change).alias("change"),
        )

    def _tails_of(self, series: DataFrame) -> DataFrame:
        tail_row = F.when(
            F.col("rows_after") < self._reach + self.slack, F.struct(*_STATE_COLUMNS)
        )
        return series.groupBy("ticker").agg(
            (F.count("*") + F.zeroifnull(F.max("earlier"))).alias("row_count"),
            F.sort_array(F.collect_list(tail_row)).alias("recent"),
        )


def _flag_benchmark_changes(calendar: DataFrame, previous: DataFrame) -> DataFrame:
    """Flag each benchmark calendar day as ``moved`` if its close differs from the ``previous`` calendar's."""
    joined = calendar.join(
        previous.selectExpr("as_of", "bench_close as earlier_close"), "as_of", "left"
    )
    return joined.selectExpr(
        "as_of", "bench_close", "bench_close is distinct from earlier_close as moved"
    )


def _upsert_rows(stored: DataFrame, updates: DataFrame, batch_id: int) -> DataFrame:
    """Upsert ``updates`` into ``stored``, overwriting only recomputed columns. Unmatched stored rows are retained."""

    def merge_column(name: str) -> Column:
        is_recomputed = F.col("needs_growth" if name == "rev_qoq" else "is_new")
        use_update = F.isnotnull("is_new") if name in _LABEL_COLUMNS else is_recomputed
        return F.when(use_update, F.col(name)).otherwise(F.col("old")[name]).alias(name)

    value_cols = stored.drop(*BAR_KEY, "added_in", "labelled_in").columns
    rows = union_tables(
        [
            updates,
            stored.select(
                *BAR_KEY, F.struct(*stored.drop(*BAR_KEY).columns).alias("old")
            ),
        ]
    )
    if not stored.isEmpty():
        # Sort each stored row just before its update. Unlike a join on date, this keeps rows partitioned by ticker.
        merge_window = Window.partitionBy("ticker").orderBy(
            "trade_date", F.asc_nulls_first("is_new")
        )
        stored_match = F.when(
            F.lag("trade_date").over(merge_window) == F.col("trade_date"),
            F.lag("old").over(merge_window),
        )
        paired = rows.withColumns(
            {
                "old": F.coalesce("old", stored_match),
                "following": F.lead("trade_date").over(merge_window),
            }
        )
        rows = paired.filter("following is distinct from trade_date")
    return rows.select(
        *BAR_KEY,
        *map(merge_column, value_cols),
        F.coalesce("old.added_in", F.lit(batch_id)).alias("added_in"),
        F.coalesce("old.labelled_in", F.when(F.isnotnull(TARGET), batch_id)).alias(
            "labelled_in"
        ),
    )
