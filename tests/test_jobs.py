"""Tests for batch jobs: outputs, preservation of existing data, and recovery after interruption."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pyarrow.parquet as pq
import pytest

from factorlake import cli, schemas
from factorlake.config import MODEL_INPUTS, FeatureConfig
from factorlake.ml.mlp import MLPModel
from factorlake.ml.model import ReturnModel
from factorlake.ml.scaling import ScalerModel
from factorlake.operators.cleaning import UnusableInputError
from factorlake.operators.identifiers import universe_shares
from factorlake.operators.reports import build_silver_rows
from factorlake.plans import fundamentals, landing
from factorlake.plans.end_to_end import PipelineRun
from factorlake.sources.store import EntityStore
from tests.builders import (
    make_bar,
    closes,
    day,
    make_document,
    make_fetch,
    pad_cik,
    make_record,
    make_report,
    rows,
    table,
)

NO_LAG_CONFIG = FeatureConfig(report_lag_days=0, extend_tail=True)


def make_equity_fetch(fetch_id, cik, equity):
    return make_fetch(
        fetch_id,
        cik,
        make_document(cik, StockholdersEquity=[make_record("2020-01-01", equity)]),
    )


def read_stored_rows(lake, name, *cols):
    return rows(lake.spark.read.parquet(lake.path(name)), *cols)


def test_bronze_quarantines_invalid_documents_and_reports_row_counts(lake):
    fetches = [
        make_equity_fetch(1, 1, 5),
        make_fetch(2, 2, "{"),
        make_fetch(3, 3, make_document(4)),
        make_fetch(4, 5, make_document(5)),
    ]
    fundamentals.build_bronze(lake, table("fact_documents", fetches))
    assert rows(lake.bronze.read(), "cik", "equity", "fetch_id") == [(pad_cik(1), 5, 1)]
    assert read_stored_rows(lake, "quarantine/documents", "verdict", "body") == [
        ("malformed", "{"),
        ("wrong_cik", make_document(4)),
    ]
    assert read_stored_rows(lake, "reports/bronze_rows_per_company") == [
        (pad_cik(1), 1)
    ]


def test_refresh_bronze_replaces_only_selected_companies_with_new_rows(lake):
    existing_reports = [make_report(cik, day(9), equity=1) for cik in (1, 1, 2, 2, 3)]
    fundamentals.seed_bronze(lake, table("stored_reports", existing_reports))
    fetches = table(
        "fact_documents",
        [*(make_equity_fetch(cik, cik, 50) for cik in (1, 2, 4)), make_fetch(3, 3, "")],
    )
    before = rows(lake.bronze.read())
    fundamentals.refresh_bronze(lake, fetches, [])
    assert rows(lake.bronze.read()) == before
    for _ in range(2):
        assert rows(
            fundamentals.refresh_bronze(lake, fetches, ["001", "3", "4", "TICKER"])
        ) == [(pad_cik(1),), (pad_cik(4),)]
        expected = [
            (pad_cik(cik), equity)
            for cik, equity in [(1, 50), (2, 1), (2, 1), (3, 1), (4, 50)]
        ]
        assert rows(lake.bronze.read(), "cik", "equity") == expected


def test_silver_is_sorted_and_not_overwritten_by_empty_subset(lake):
    bronze = table(
        "stored_reports",
        [
            make_report(10, day(1)),
            make_report("02", day(5)),
            make_report(2, day(3)),
            make_report(2, day(3)),
        ],
    )
    assert fundamentals.build_silver(lake, bronze)[1:] == (4, 2)
    lookups = table("quote_snapshots"), table(
        "ticker_directories", [(1, "text", "ten|10")]
    )
    assert (
        fundamentals.build_silver_subset(
            lake, bronze, ["99", "unknown"], *lookups
        ).row_count
        == 0
    )

    files = sorted(Path(lake.silver_path).glob("*.parquet"))
    period_ends = [
        end for file in files for end in pq.read_table(file)["period_end"].to_pylist()
    ]
    assert period_ends == [day(n) for n in (3, 3, 5, 1)]
    assert fundamentals.build_silver_subset(lake, bronze, ["Ten", "10"], *lookups)[
        1:
    ] == (1, 1)


def test_restart_skips_completed_stages_and_reruns_failed_stage(lake, monkeypatch):
    universe = table("universe", [("A", "1", "10")])
    bars = table("price_bars", [make_bar("A", 0, 2), make_bar("A", 1, 3)])

    def make_pipeline_run(run_id, equity):
        fetches = table("fact_documents", [make_equity_fetch(1, 1, equity)])
        return PipelineRun(
            lake,
            run_id,
            fetches,
            bars,
            universe,
            universe_shares(universe),
            NO_LAG_CONFIG,
        )

    land_prices = landing.land_prices

    def fail_after_write(*args):
        land_prices(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "land_prices", fail_after_write)
        make_pipeline_run("monday", 5).run("features")

    assert make_pipeline_run("monday", 6).run("features") == {
        "bronze": 1,
        "silver": 1,
        "prices": 2,
        "features": 2,
    }
    assert rows(lake.features.read(), "equity", "market_cap") == [(5, 20), (5, 30)]
    make_pipeline_run("tuesday", 6).run("silver")
    assert read_stored_rows(lake, "silver", "period_end", "equity") == [
        (date(2020, 1, 1), 6)
    ]


def test_daily_silver_is_rejected_without_overwriting_features(lake):
    universe = table("universe", [("A", "1", "10")])
    fetches = table("fact_documents", [make_equity_fetch(1, 1, 5)])
    tables = (
        fetches,
        table("price_bars", [make_bar("A", 0, 2)]),
        universe,
        universe_shares(universe),
    )
    PipelineRun(lake, "monday", *tables, NO_LAG_CONFIG).run("features")
    PipelineRun(lake, "tuesday", *tables, NO_LAG_CONFIG).run("prices")
    fundamentals.build_silver(lake, lake.bronze.read(), daily=True)
    with pytest.raises(UnusableInputError, match="by day"):
        PipelineRun(lake, "tuesday", *tables, NO_LAG_CONFIG).run("features")
    assert lake.features.read().count() == 1


def test_scoring_reads_refreshed_features_after_interrupted_publish(lake, monkeypatch):
    def make_features(growth):
        inputs = {
            "rev_qoq": growth,
            "debt_equity": 0,
            "gross_margin": 0,
            "market_cap": 0,
        }
        return table(
            schemas.FEATURES, [{"ticker": "A", "trade_date": day(0), **inputs}]
        )

    ReturnModel(
        MLPModel((4, 1), [1, 0, 0, 0, 0]), ScalerModel(MODEL_INPUTS, [0] * 4, [1] * 4)
    ).save(lake.model_path)
    lake.features.overwrite(make_features(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EntityStore, "_publish", Mock(side_effect=InterruptedError))
        lake.features.replace(make_features(2))
    cli.main(["--inputs", lake.root, "--lake", lake.root, "predict"])
    assert read_stored_rows(lake, "predictions", "pred_excess_ret") == [(2,)]


def test_cli_commands_run_end_to_end(lake, sample):
    stages = [
        "land",
        "prices",
        "shares",
        "bronze",
        "silver",
        "features",
        "factors",
        "features-as-filed",
    ]
    for command in [*stages, "train --epochs 1", "predict --latest", "inventory"]:
        cli.main(["--inputs", sample, "--lake", lake.root, *command.split()])
    tickers = read_stored_rows(lake, "predictions", "ticker")
    assert len(set(tickers)) == len(tickers) > 0
    file_row_counts = read_stored_rows(lake, "reports/parquet_files")
    assert (
        sum(count for path, count in file_row_counts if path.startswith("features/"))
        == lake.features.read().count()
    )


def test_builds_features_from_per_company_and_per_symbol_files(lake, tmp_path):
    for folder in ("inputs", "documents", "prices"):
        (tmp_path / folder).mkdir()
    table("universe", [("ABC", "7")]).write.parquet(
        str(tmp_path / "inputs" / "universe.parquet")
    )
    equity = [
        make_record("2019-09-30", 100, 2019, "Q3"),
        make_record("2020-03-31", 120),
    ]
    (tmp_path / "documents" / "0000000007.json").write_text(
        make_document(7, StockholdersEquity=equity)
    )
    (tmp_path / "shares.csv").write_text("ticker,shares_outstanding\nABC,1000\n")
    days = pd.bdate_range("2020-01-01", periods=64, name="Date")
    for symbol, last_close in [("ABC", 15.0), ("INDEX", 11.0)]:
        prices_pdf = pd.DataFrame({("Close", symbol): [10.0] * 63 + [last_close]}, days)
        prices_pdf.to_parquet(tmp_path / "prices" / f"{symbol}.parquet")

    for command in [
        ["bronze", "--files", str(tmp_path / "documents")],
        ["silver"],
        ["prices", "--files", str(tmp_path / "prices")],
        ["--benchmark", "INDEX", "features", "--shares", str(tmp_path / "shares.csv")],
    ]:
        cli.main(["--inputs", str(tmp_path / "inputs"), "--lake", lake.root, *command])
    labelled = lake.features.read().dropna(subset="excess_ret")
    assert rows(labelled, "equity", "market_cap", "excess_ret") == [
        (100, 10_000, pytest.approx(0.4))
    ]
