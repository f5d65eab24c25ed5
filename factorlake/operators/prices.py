"""Derive one price per ticker and day from the price download log or from per-symbol files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.config import DEFAULT_FEATURES, FeatureConfig
from factorlake.functions.dates import nanos_to_utc_date
from factorlake.operators.cleaning import nonfinite_to_null
from factorlake.operators.latest import latest_per_entity, filter_latest_version
from factorlake.operators.timeseries import forward_fill, resample_daily
from factorlake.schemas import PRICE_COLUMNS

BAR_KEY = ("ticker", "trade_date")
BAR_VALUES = (*PRICE_COLUMNS, "volume")


def newest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and trade date."""
    return latest_per_entity(bars, BAR_KEY, "fetched_at")


def newest_download(bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars from each ticker's latest download.

    Adjusted prices are comparable only within a download, so the latest supersedes earlier ones even on dates
    it does not cover. Deduplicating to one bar per day first avoids skew from frequently fetched tickers.
    """
    return filter_latest_version(newest_bars(bars), *BAR_KEY, ["fetched_at"])


def clean_price_history(
    bars: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Drop bars before ``config.history_start`` and replace non-finite prices with null."""
    return nonfinite_to_null(
        bars.filter(f"trade_date >= date'{config.history_start.isoformat()}'")
    )


def get_latest_bars(
    bars: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
    value_cols: Sequence[str] = ("close_px",),
) -> DataFrame:
    """Build the price panel from the cleaned history of each ticker's latest download."""
    latest = newest_download(bars.select(*BAR_KEY, *value_cols, "fetched_at"))
    return clean_price_history(latest, config).drop("fetched_at")


def ingest_prices(
    bars: DataFrame, universe: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Return the latest bars, with all price and volume columns, for the universe and the benchmark."""
    benchmark = bars.sparkSession.range(1).select(
        F.lit(config.benchmark).alias("ticker")
    )
    tickers = universe.select("ticker").union(benchmark)
    return get_latest_bars(bars, config, BAR_VALUES).join(
        tickers, "ticker", "left_semi"
    )


def filter_benchmark_bars(
    prices: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Keep only the benchmark rows. The predicate is pushed down to the scan through any per-ticker operation."""
    return prices.filter(F.col("ticker") == config.benchmark)


def filter_stock_bars(
    prices: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Keep the rows of all tickers except the benchmark."""
    return prices.filter(F.col("ticker") != config.benchmark)


def fill_benchmark(
    prices: DataFrame, config: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Forward-fill the benchmark close to every calendar day in its range, as ``as_of, bench_close, quoted_on``."""
    quotes = filter_benchmark_bars(prices, config).selectExpr(
        "ticker",
        "trade_date as as_of",
        "close_px as bench_close",
        "if(close_px is null, null, trade_date) as quoted_on",
    )
    filled = forward_fill(quotes, "ticker", "as_of", ["bench_close", "quoted_on"])
    return resample_daily(filled, "ticker", "as_of", hold=True).drop("ticker")


def flatten_column_names(frames: DataFrame) -> DataFrame:
    """Add a ``name`` to each price frame column by joining its non-empty label levels with ``_``."""

    def with_flat_name(column: Column) -> Column:
        return column.withField(
            "name",
            F.array_join(F.filter(column["levels"], lambda level: level != ""), "_"),
        )

    return frames.withColumn(
        "frame_columns", F.transform("frame_columns", with_flat_name)
    )


def select_close(frames: DataFrame) -> DataFrame:
    """Add ``close``: the first adjusted-close column, else the first close column, else null. Case is ignored."""
    close_cols = "filter(frame_columns, c -> c.name rlike '(?i)close')"
    adj_close_cols = f"filter({close_cols}, c -> c.name rlike '(?i)adj')"
    return frames.withColumn(
        "close", F.expr(f"coalesce(get({adj_close_cols}, 0), get({close_cols}, 0))")
    )


def frames_without_close(frames: DataFrame) -> DataFrame:
    """Return the frames that :func:`extract_closes` drops, with their column names and the reason in ``problem``."""
    rejected = select_close(flatten_column_names(frames)).filter(F.isnull("close"))
    problem = F.coalesce(
        *{"problem"}.intersection(frames.columns), F.lit("no close column")
    ).alias("problem")
    return rejected.select(
        "frame_id",
        "file_name",
        F.col("frame_columns.name").alias("column_names"),
        problem,
    )


def ticker_from_filename() -> Column:
    """Derive ``ticker`` from a price file's name."""
    return F.regexp_replace("file_name", r"\.parquet\z", "").alias("ticker")


def extract_closes(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per index position, with the adjusted close and the file name's ticker."""
    close_arrays = select_close(flatten_column_names(frames)).select(
        "frame_id",
        ticker_from_filename(),
        F.col("close.name").alias("close_column"),
        F.when(F.isnotnull("close"), F.col("index_ns")).alias("index_ns"),
        F.expr("slice(coalesce(close.cells, array()), 1, size(index_ns)) as adj_close"),
    )
    explode_expr = F.posexplode(F.arrays_zip("index_ns", "adj_close")).alias(
        "pos", "bar"
    )
    closes = close_arrays.select(
        "frame_id", "ticker", "close_column", explode_expr
    ).select(
        "frame_id",
        "pos",
        "ticker",
        nanos_to_utc_date("bar.index_ns").alias("trade_date"),
        "close_column",
        "bar.adj_close",
    )
    return nonfinite_to_null(closes)
