"""Tests for the shares CSV, the Parquet inventory, and ingestion of externally written files."""

from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from factorlake import schemas
from factorlake.operators.reports import build_silver_rows
from factorlake.plans import fundamentals, landing
from factorlake.sources.bronze_files import read_bronze
from factorlake.sources.documents import read_company_facts
from factorlake.sources.files import HadoopPath
from factorlake.sources.foreign_files import read_price_files
from factorlake.sources.inventory import parquet_inventory
from factorlake.sources.shares import read_shares, write_shares
from tests.builders import (
    NAN,
    make_document,
    utc_timestamp,
    pad_cik,
    make_record,
    rows,
    table,
)


def test_shares_csv_round_trip(spark, tmp_path):
    shares = [
        ("BIG", 14_000_000_000),
        ("NONE", None),
        ("ZERO", 0),
        ("NA", 5),
        ('A,"B', 1),
        (" C ", 2),
        ("D\nE", 3),
    ]
    shares += [("", 4), ("#F", 6), ("G\\", 7)]
    path = str(tmp_path / "shares")
    write_shares(table(schemas.SHARES, [("OLD", 1)]), path)
    write_shares(table(schemas.SHARES, shares).coalesce(1), path)
    (csv_text,) = (file.read_text() for file in Path(path).glob("*.csv"))
    assert csv_text.startswith("ticker,shares_outstanding\nBIG,14000000000\nNONE,NA\n")
    assert rows(read_shares(spark, path)) == sorted(shares)


def test_read_shares_deduplicates_and_rejects_conflicting_counts(spark, tmp_path):
    path = tmp_path / "shares.csv"
    path.write_text("ticker,shares_outstanding\nA,1\nA,1\n")
    assert rows(read_shares(spark, str(path))) == [("A", 1)]
    path.write_text("ticker,shares_outstanding\nA,1\nA,2\n")
    with pytest.raises(Exception, match="differing counts for A"):
        rows(read_shares(spark, str(path)))


def test_publish_shares_uses_only_latest_snapshot(lake):
    snapshots = [
        (1, "A", utc_timestamp(0), None, 5),
        (2, "A", utc_timestamp(1), None, 0),
        (3, "b", utc_timestamp(0), None, 6),
    ]
    shares_df = landing.publish_shares(
        lake, table("universe", [("A",), ("B",)]), table("quote_snapshots", snapshots)
    )
    assert rows(shares_df) == [("A", None), ("B", None)]


def test_inventory_finds_every_parquet_file(spark, tmp_path):
    root = tmp_path / "my lake"
    (root / "deep" / "a+b c").mkdir(parents=True)
    pq.write_table(pa.table({"x": [1, None, 1]}), root / "top.parquet")
    pq.write_table(
        pa.table({"x": ["other type"], "y": [[1]]}),
        root / "deep" / "a+b c" / "inner.parquet",
    )
    pq.write_table(
        pa.table({"z": pa.array([], pa.int8())}), root / "deep" / "empty.parquet"
    )
    (root / "deep" / "notes.csv").write_text("a\n1\n")
    expected = [
        ("deep/a+b c/inner.parquet", 1),
        ("deep/empty.parquet", 0),
        ("top.parquet", 3),
    ]
    assert rows(parquet_inventory(spark, str(root))) == expected


def test_inventory_detects_parquet_by_footer_not_file_name(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    for name in ("000000_0", ".SPX.parquet", "_temporary/unfinished.parquet"):
        pq.write_table(pa.table({"x": [1, 2]}), tmp_path / name)
    (tmp_path / "notes.parquet").write_text("not a table, whatever its name says")
    (tmp_path / "_SUCCESS").touch()
    assert rows(parquet_inventory(spark, str(tmp_path))) == [
        (".SPX.parquet", 2),
        ("000000_0", 2),
    ]


def test_every_price_file_is_read_or_quarantined(lake, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    for symbol in ("A", ".SPX", "_X"):
        pd.DataFrame({"Close": [1.0]}, pd.to_datetime(["2020-01-02"])).to_parquet(
            folder / f"{symbol}.parquet"
        )
    # Truncate the footer to simulate a corrupt file.
    (folder / "CUT.parquet").write_bytes((folder / "A.parquet").read_bytes()[:-20])
    prices_df = landing.load_price_frames(
        lake, read_price_files(lake.spark, str(folder))
    )
    assert rows(prices_df, "ticker") == [(".SPX",), ("A",), ("_X",)]
    ((file_name, error_message),) = rows(
        lake.spark.read.parquet(lake.path("quarantine/price_frames")),
        "file_name",
        "problem",
    )
    assert file_name == "CUT.parquet"
    assert "magic bytes" in error_message


@pytest.fixture
def document_folder(tmp_path):
    assets = [make_record("2020-03-31", 5)]
    bodies = {
        name: make_document(cik, Assets=assets)
        for name, cik in [("AAA", 1), ("_B", "02"), ("copy", 1)]
    }
    bodies |= {
        "bare": make_document(3),
        "cut": "{",
        "empty": "",
        "whose": '{"facts":{}}',
        "half": make_document(4.0),
    }
    (tmp_path / "documents").mkdir()
    for name, body in bodies.items():
        (tmp_path / "documents" / f"{name}.json").write_text(body)
    return str(tmp_path / "documents")


def test_cik_is_parsed_from_document_body_not_file_name(lake, document_folder):
    bronze_df = fundamentals.build_bronze(
        lake, read_company_facts(lake.spark, document_folder)
    )
    assert rows(bronze_df, "cik") == [(pad_cik(1),), (pad_cik(2),)]
    quarantined = rows(
        lake.spark.read.parquet(lake.path("quarantine/documents")), "cik"
    )
    assert quarantined == [
        (f"unknown in {name}.json",) for name in ("cut", "empty", "half", "whose")
    ]


def test_every_document_file_is_counted_or_quarantined(lake, document_folder):
    bronze_df = fundamentals.build_bronze_from_files(lake, document_folder)
    cik_by_file = dict(rows(bronze_df, "file_name", "cik"))
    assert cik_by_file == {
        "AAA.json": pad_cik(1),
        "_B.json": pad_cik(2),
        "copy.json": pad_cik(1),
    }
    row_counts = rows(
        lake.spark.read.parquet(lake.path("reports/bronze_rows_per_file")),
        "file_name",
        "row_count",
    )
    assert row_counts == [
        ("AAA.json", 1),
        ("_B.json", 1),
        ("bare.json", 0),
        ("copy.json", 1),
    ]
    quarantine_reasons = dict(
        rows(
            lake.spark.read.parquet(lake.path("quarantine/document_files")),
            "file_name",
            "verdict",
        )
    )
    expected = {
        "cut": "malformed",
        "empty": "malformed",
        "half": "no_cik",
        "whose": "no_cik",
    }
    assert quarantine_reasons == {
        f"{name}.json": reason for name, reason in expected.items()
    }


def test_loads_price_files_with_different_schemas(lake, tmp_path):
    dates = pd.to_datetime(["2020-01-02", "2020-01-03"]).rename("Date")
    multiindex_columns = pd.MultiIndex.from_tuples([("Open", "B.X"), ("Close", "B.X")])
    folder = tmp_path / "files"
    folder.mkdir()
    pd.DataFrame({"Close": [1.0, 2], "Adj Close": [3, NAN]}, dates).to_parquet(
        folder / "A.parquet"
    )
    pd.DataFrame(
        [[1, 5], [1, 6]], dates.tz_localize("Asia/Tokyo"), multiindex_columns
    ).to_parquet(folder / "B.X.parquet")
    pd.DataFrame({"Open": [1.0, 2], "Volume": [1, 2]}, dates).to_parquet(
        folder / "C.parquet"
    )
    pd.DataFrame({"Close": []}, dates[:0]).to_parquet(folder / "D.parquet")

    prices_df = landing.load_price_frames(
        lake, read_price_files(lake.spark, str(folder))
    )
    assert rows(prices_df, "ticker", "trade_date", "close_column", "adj_close") == [
        ("A", date(2020, 1, 2), "Adj Close", 3),
        ("A", date(2020, 1, 3), "Adj Close", None),
        ("B.X", date(2020, 1, 1), "Close_B.X", 5),
        ("B.X", date(2020, 1, 2), "Close_B.X", 6),
    ]
    quarantined_df = lake.spark.read.parquet(lake.path("quarantine/price_frames"))
    assert rows(quarantined_df, "file_name", "column_names") == [
        ("C.parquet", ["Open", "Volume"])
    ]


def test_loads_price_frames_with_ragged_arrays_and_nulls(lake):
    frames = [
        (
            1,
            "A.parquet.parquet",
            [0, None],
            [None, {"levels": None}, {"levels": ["", None, "close"], "cells": [1.0]}],
        ),
        (
            2,
            "B",
            [0],
            [
                {"levels": ["CLOSE"], "cells": [1.0]},
                {"levels": ["Close", "ADJX"], "cells": [2.0, 3.0]},
            ],
        ),
        (3, "C", [0], [{"levels": ["Close"], "cells": None}]),
    ]
    epoch = date(1970, 1, 1)
    assert rows(landing.load_price_frames(lake, table("price_frames", frames))) == [
        (1, 0, "A.parquet", epoch, "close", 1),
        (1, 1, "A.parquet", None, "close", None),
        (2, 0, "B", epoch, "Close_ADJX", 2),
        (3, 0, "C", epoch, "Close", None),
    ]


FIRST_FILE_ROW = {"cik": "0007", "period_end": date(2020, 3, 31)}


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (FIRST_FILE_ROW, {"cik": "8", "period_end": date(2020, 3, 31)}),
        (FIRST_FILE_ROW, {"cik": 8, "period_end": "2020-03-31"}),
        (
            FIRST_FILE_ROW,
            {"cik": "8", "period_end": pd.Timestamp("2020-03-31", unit="ns")},
        ),
        ({"cik": 7, "end": "2020-03-31"}, {"cik": 8, "end": "2020-03-31"}),
        (
            {"cik": 7, "period_end": "2020-03-31"},
            {"cik": 8, "period_end": "2020-03-31"},
        ),
    ],
)
def test_bronze_files_are_unioned_by_column_name(spark, tmp_path, first, second):
    pd.DataFrame([{**first, "fy": 2020, "fp": "Q1", "assets": 1.0}]).to_parquet(
        tmp_path / "7.parquet"
    )
    pd.DataFrame(
        [{"equity": 2.0, "assets": NAN, "fp": "Q1", "fy": 2020, **second}]
    ).to_parquet(tmp_path / "8.parquet")
    silver_df = build_silver_rows(read_bronze(spark, str(tmp_path)))
    assert silver_df.dtypes == table(schemas.REPORTS).dtypes
    assert rows(silver_df, "cik", "period_end", "fy", "assets", "equity", "capex") == [
        (pad_cik(7), date(2020, 3, 31), 2020, 1, None, None),
        (pad_cik(8), date(2020, 3, 31), 2020, None, 2, None),
    ]


def test_read_bronze_returns_no_rows_for_empty_or_missing_folder(spark, tmp_path):
    assert read_bronze(spark, str(tmp_path)).isEmpty()
    assert read_bronze(spark, str(tmp_path / "absent")).isEmpty()


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = HadoopPath(spark, str(tmp_path)) / "note.json"
    path.write_json({"a": 1})
    with pytest.raises(FileExistsError):
        path.write_json({"a": 2})
    assert path.read_json() == {"a": 1}
