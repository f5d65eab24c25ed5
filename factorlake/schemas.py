"""DDL schemas for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Iterable

from factorlake.config import CONCEPTS


def _double_fields(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
_DERIVED_COLUMNS = (
    "adj_close",
    "market_cap",
    "market_cap_log",
    "debt_equity",
    "gross_margin",
    "rev_qoq",
)
_LABEL_COLUMNS = ("bench_close", "future_return", "bench_future_ret", "excess_ret")

FETCHES = (
    "fetch_id bigint, cik string, fetched_at timestamp, http_status int, body string"
)
REPORTS = f"cik string, period_end date, fy int, fp string, {_double_fields(CONCEPTS)}"
VERSIONED_REPORTS = f"{REPORTS}, fetch_id bigint, fetched_at timestamp"
PRICES = (
    f"ticker string, trade_date date, {_double_fields(PRICE_COLUMNS)}, volume bigint"
)
BARS = f"{PRICES}, fetched_at timestamp"
CLOSES = "ticker string, trade_date date, close_px double, fetched_at timestamp"
SHARES = "ticker string, shares_outstanding bigint"
FEATURES = f"ticker string, trade_date date, {REPORTS}, {_double_fields(_DERIVED_COLUMNS + _LABEL_COLUMNS)}, label_up int"
UNLABELLED_FEATURES = (
    f"ticker string, trade_date date, {_double_fields(_DERIVED_COLUMNS)}"
)
LABELS = (
    "ticker string, trade_date date, horizon_date date, excess_ret double, label_up int"
)
FEATURE_ROWS = (
    "ticker string, trade_date date, rev_qoq double, debt_equity double, gross_margin double, "
    "market_cap double, excess_ret double"
)
PREDICTIONS = "trade_date date, ticker string, pred_excess_ret double"
FACTOR_WEIGHTS = (
    "factor string, mean double, scale double, weight double, intercept double, "
    "train_rows bigint, test_rows bigint, train_mse double, test_mse double"
)
FORECASTS = "ticker string, trade_date date, pred_excess_ret float, scored_at timestamp"
PRICE_FRAMES = (
    "frame_id bigint, file_name string, index_ns array<bigint>, "
    "frame_columns array<struct<levels: array<string>, cells: array<double>>>"
)
DIRECTORY_PAGES = "directory_id bigint, kind string, body string"

# Input table schemas, keyed by table name.
INPUT_TABLES = {
    "fact_documents": FETCHES,
    "stored_reports": REPORTS,
    "price_bars": BARS,
    "price_frames": PRICE_FRAMES,
    "universe": "ticker string, cik string, shares_outstanding string",
    "quote_snapshots": (
        "quote_id bigint, ticker string, fetched_at timestamp, cik string, "
        "shares_fast bigint, shares_full bigint, shares_previous bigint"
    ),
    "ticker_directories": DIRECTORY_PAGES,
    "watchlist": "request_id bigint, requested string",
    "feature_rows": FEATURE_ROWS,
    "forecasts": FORECASTS,
    "saved_models": (
        "model_name string, scaler struct<means: array<double>, scales: array<double>>, "
        "layers array<struct<weights: array<array<float>>, bias: array<float>>>"
    ),
    "macro_series": "series string, observed_on date, released_on date, reading double",
    "financing_facts": (
        "fact_id bigint, cik string, tag string, unit string, "
        "period_start date, period_end date, filed date, amount double"
    ),
}
# Tables required in every input directory; financing_facts is optional.
CORE_TABLES = tuple(name for name in INPUT_TABLES if name != "financing_facts")
