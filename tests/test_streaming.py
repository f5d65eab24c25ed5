"""Tests for the streaming jobs. Each job is restarted to process new input, and its output is checked after each run."""

from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factorlake import schemas
from factorlake.config import MODEL_INPUTS, FeatureConfig
from factorlake.ml.mlp import MLPModel
from factorlake.ml.model import ReturnModel
from factorlake.ml.scaling import ScalerModel
from factorlake.operators import evaluation, features
from factorlake.operators.identifiers import universe_shares
from factorlake.operators.reports import build_silver_rows
from factorlake.plans.fundamentals import seed_bronze
from factorlake.sources.store import EntityStore
from factorlake.sources.tables import read_stream
from factorlake.streaming import filings, forecasts, market
from tests.builders import (
    NAN,
    make_arrow_table,
    make_bar,
    day,
    make_document,
    make_fetch,
    utc_timestamp,
    pad_cik,
    make_record,
    make_report,
    rows,
    table,
)

SINGLE_PERIOD_CONFIG = FeatureConfig(
    report_lag_days=0, extend_tail=True, growth_periods=1, horizon=1
)


@pytest.fixture(autouse=True)
def compact_often(monkeypatch):
    monkeypatch.setattr("factorlake.sources.store.MAX_WRITES", 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes records to an input table's source directory and returns a stream over it."""
    file_counter = count()

    def write_input_batch(table_name, *records):
        source_dir = tmp_path / table_name
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, records),
            source_dir / f"{next(file_counter)}.parquet",
        )
        return read_stream(
            spark, str(source_dir), schemas.INPUT_TABLES[table_name], files_per_batch=1
        )

    return write_input_batch


def test_bronze_keeps_latest_non_empty_document(lake, deliver):
    def run_batch(*fetches):
        filings.refresh_bronze(
            lake, deliver("fact_documents", *fetches)
        ).awaitTermination()
        return rows(lake.bronze.read(), "cik", "fp", "fetch_id")

    def make_assets_document(*periods):
        return make_document(
            1, Assets=[make_record("2020-03-31", 1, fp=fp) for fp in periods]
        )

    seed_bronze(
        lake,
        table(
            "stored_reports", [make_report(1, day(0)), *[make_report(2, day(0))] * 2]
        ),
    )
    unchanged_rows = [(pad_cik(2), "Q1", None)] * 2
    assert run_batch(
        make_fetch(5, 1, make_assets_document("Q2"), hours=5),
        make_fetch(4, 1, make_assets_document("Q3")),
    ) == [(pad_cik(1), "Q2", 5), *unchanged_rows]
    ignored_fetches = [
        make_fetch(1, 1, make_assets_document("FY")),
        make_fetch(6, 1, "{", hours=6),
        make_fetch(7, 1, make_assets_document(), hours=7),
    ]
    assert run_batch(*ignored_fetches) == [(pad_cik(1), "Q2", 5), *unchanged_rows]
    assert rows(
        lake.spark.read.parquet(lake.path("quarantine/arriving_documents")),
        "fetch_id",
        "batch",
    ) == [(6, 1)]


def test_late_arriving_stale_bar_does_not_overwrite_newer_bar(lake, deliver):
    deliver(
        "price_bars",
        make_bar("A", 0, 1, hours=1),
        make_bar("A", 1, 1, hours=1),
        make_bar("A", -4000, 1),
    )
    stream = deliver(
        "price_bars",
        make_bar("A", 0, 7),
        make_bar("A", 2, 7),
        *[make_bar("A", 1, NAN, hours=2)] * 2,
    )
    market.upsert_bars(lake, stream).awaitTermination()
    assert rows(market.bar_store(lake).read(), "trade_date", "close_px") == [
        (day(0), 1),
        (day(1), None),
        (day(2), 7),
    ]


def test_features_are_recomputed_for_late_bars_and_new_downloads(lake, deliver):
    universe_df = table("universe", [("A", "1", "1"), ("B", "1", "1")])
    silver_df = build_silver_rows(
        table(
            "stored_reports",
            [make_report(1, day(n), equity=1, revenue=2**n) for n in range(3)],
        )
    )

    def run_batch(*bars):
        stream = deliver("price_bars", *bars)
        market.maintain_features(
            lake,
            stream,
            silver_df,
            universe_df,
            universe_shares(universe_df),
            SINGLE_PERIOD_CONFIG,
        ).awaitTermination()
        return rows(market.input_store(lake).read(), "ticker", "trade_date", "rev_qoq")

    unchanged_row = ("B", day(0), None)
    assert run_batch(make_bar("A", 0, 1), make_bar("A", 2, 1), make_bar("B", 0, 1)) == [
        ("A", day(0), None),
        ("A", day(2), 3),
        unchanged_row,
    ]
    rows_after_late_bars = run_batch(make_bar("A", 1, 1), make_bar("B", 1, 1, hours=-1))
    assert rows_after_late_bars == [
        ("A", day(0), None),
        ("A", day(1), 1),
        ("A", day(2), 1),
        unchanged_row,
    ]
    assert run_batch(make_bar("A", -4000, 1, hours=1)) == [unchanged_row]


def test_labels_wait_for_benchmark_and_recover_from_failed_batch(
    lake, deliver, monkeypatch
):
    def run_batch(*bars):
        market.maintain_labels(
            lake, deliver("price_bars", *bars), SINGLE_PERIOD_CONFIG
        ).awaitTermination()
        return rows(market.label_store(lake).read(), "trade_date", "excess_ret")

    def interrupt(*_args):
        raise InterruptedError

    assert run_batch(make_bar("A", 0, 1), make_bar("A", 1, 3)) == []
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(EntityStore, "replace", interrupt)
        run_batch(make_bar("MKT500", 0, 1), make_bar("MKT500", 2, 2))
    assert run_batch() == [(day(0), 2)]
    assert run_batch(make_bar("A", 1, 2, hours=1), make_bar("A", 2, 1, hours=1)) == [
        (day(1), -1.5)
    ]


def test_each_prediction_is_appended_once(lake, deliver):
    sum_model = ReturnModel(
        MLPModel((4, 1), np.ones(5)), ScalerModel(MODEL_INPUTS, [0] * 4, [1] * 4)
    )
    for feature_row in [
        ("A", day(1), 1, 1, 1, 0),
        ("A", day(2), NAN, 1, 1, 0),
        ("A", day(0), 2, 2, 2, 0),
    ]:
        forecasts.score_feature_stream(
            lake, deliver("feature_rows", feature_row), sum_model
        ).awaitTermination()
    assert rows(forecasts.read_prediction_log(lake)) == [
        (day(0), "A", 7),
        (day(1), "A", 4),
    ]


def test_latest_forecast_ignores_older_dates_and_non_finite_values(lake, deliver):
    def run_batch(*forecast_rows):
        forecasts.maintain_latest_forecasts(
            lake, deliver("forecasts", *forecast_rows)
        ).awaitTermination()
        return rows(
            forecasts.latest_forecast_store(lake).read(), "ticker", "pred_excess_ret"
        )

    assert run_batch(
        ("A", day(5), 1, utc_timestamp(0)), ("B", day(0), 1, utc_timestamp(0))
    ) == [("A", 1), ("B", 1)]
    updates = [
        ("A", day(4), 2, utc_timestamp(1)),
        ("A", day(6), NAN, utc_timestamp(1)),
        ("B", day(0), 3, utc_timestamp(1)),
    ]
    assert run_batch(*updates) == [("A", 1), ("B", 3)]


def test_newer_forecast_retracts_superseded_forecast_error(lake, deliver):
    def run_batch(forecast_rows, label_rows):
        streams = deliver("forecasts", *forecast_rows), deliver(
            "feature_rows", *label_rows
        )
        forecasts.maintain_forecast_errors(lake, *streams).awaitTermination()
        return rows(forecasts.error_store(lake).read())

    def make_label(day_offset, excess_ret):
        return {"ticker": "A", "trade_date": day(day_offset), "excess_ret": excess_ret}

    assert run_batch([("A", day(0), 3, utc_timestamp(1))], [make_label(40, 1)]) == []
    assert run_batch([("A", day(40), 0, utc_timestamp(1))], [make_label(0, 1)]) == [
        (day(0), 1, 4, 2),
        (day(31), 1, 1, 1),
    ]
    assert run_batch(
        [("A", day(40), None, utc_timestamp(2)), ("A", day(0), 9, utc_timestamp(0))], []
    ) == [(day(0), 1, 4, 2)]


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on an operator, recording selected columns of its input rows on subsequent calls."""

    def install_spy(module, operator_name, *cols):
        original_operator = getattr(module, operator_name)
        captured_rows = []

        def spy(df, *args):
            captured_rows.extend(rows(df, *cols))
            return original_operator(df, *args)

        monkeypatch.setattr(module, operator_name, spy)
        return captured_rows

    return install_spy


def test_single_ticker_batch_processes_only_matching_company_reports(
    lake, deliver, watch
):
    universe_df = table("universe", [("A", "1", "1"), ("B", "2", "1")])
    silver_df = build_silver_rows(
        table(
            "stored_reports", [make_report(cik, day(0), equity=1) for cik in (1, 2, 3)]
        )
    )
    processed_ciks = watch(features, "unlabelled_features", "cik")
    stream = deliver("price_bars", make_bar("B", 0, 1))
    market.maintain_features(
        lake,
        stream,
        silver_df,
        universe_df,
        universe_shares(universe_df),
        SINGLE_PERIOD_CONFIG,
    ).awaitTermination()
    assert processed_ciks == [(pad_cik(2),)]


def test_new_benchmark_date_recomputes_only_labels_starting_or_ending_on_it(
    lake, deliver, watch
):
    bars = [
        *(make_bar("A", n, 2**n) for n in range(6)),
        *(make_bar("MKT500", n, 1) for n in range(4)),
    ]
    market.maintain_labels(
        lake, deliver("price_bars", *bars), SINGLE_PERIOD_CONFIG
    ).awaitTermination()
    recomputed_dates = watch(features, "excess_returns", "trade_date")
    refreshed_benchmark_bars = [make_bar("MKT500", n, 1, hours=1) for n in range(5)]
    market.maintain_labels(
        lake, deliver("price_bars", *refreshed_benchmark_bars), SINGLE_PERIOD_CONFIG
    ).awaitTermination()
    assert recomputed_dates == [(day(3),), (day(4),)]
    assert rows(market.label_store(lake).read(), "trade_date", "excess_ret") == [
        (day(n), 1) for n in range(4)
    ]


def test_late_forecast_reprocesses_only_its_group_and_month(lake, deliver, watch):
    keys = [(ticker, day(n)) for ticker in "ABCD" for n in (0, 40)]
    label_stream = deliver(
        "feature_rows",
        *(
            {"ticker": ticker, "trade_date": trade_date, "excess_ret": 1}
            for ticker, trade_date in keys
        ),
    )
    forecast_stream = deliver(
        "forecasts", *((*key, 1, utc_timestamp(0)) for key in keys)
    )
    forecasts.maintain_forecast_errors(
        lake, forecast_stream, label_stream
    ).awaitTermination()
    reprocessed_keys = watch(evaluation, "complete_pairs", "ticker", "trade_date")
    forecasts.maintain_forecast_errors(
        lake, deliver("forecasts", ("A", day(0), 5, utc_timestamp(1))), label_stream
    ).awaitTermination()
    assert reprocessed_keys == [("A", day(0))]
    assert rows(forecasts.error_store(lake).read()) == [
        (day(0), 4, 4, 1),
        (day(31), 4, 0, 0),
    ]
