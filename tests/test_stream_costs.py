"""Tests that streaming jobs avoid unnecessary shuffles of stored rows."""

import pytest

from factorlake import schemas
from factorlake.operators import prices
from factorlake.sources.store import EntitySelection
from factorlake.streaming.state import AppendLog
from tests.builders import make_bar, closes, day, rows, table


def test_history_is_deduplicated_in_one_shuffle(lake, capsys):
    history = AppendLog(
        lake.ticker_store("history", schemas.BARS), prices.newest_download
    )
    history.add(table("price_bars", [make_bar("A", 0, 1), make_bar("A", 1, 1)]))
    current_df = history.current(
        history.add(table("price_bars", [make_bar("A", 1, 2, hours=1)] * 2))
    )
    current_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert rows(current_df, "trade_date", "close_px") == [(day(1), 2)]


def test_merge_avoids_date_key_join_when_keys_exceed_broadcast_limit(lake, monkeypatch):
    monkeypatch.setattr("factorlake.session.MAX_BROADCAST_BYTES", 150)
    monkeypatch.setattr(
        EntitySelection,
        "within",
        lambda *_: pytest.fail("The stored rows were joined to single days."),
    )
    bar_store = lake.ticker_store("bars", schemas.BARS)
    bar_store.overwrite(
        table(
            "price_bars",
            [
                *(make_bar("A", n, 1, hours=1) for n in (0, 1, 2, 400, 401)),
                make_bar("B", 1, 1),
            ],
        )
    )
    updates = [
        make_bar("A", 1, 7),
        *[make_bar("A", 400, None, hours=2)] * 2,
        make_bar("A", 3, 7),
        make_bar("C", 0, 7),
    ]
    bar_store.merge(table("price_bars", updates), prices.newest_bars)
    expected_a_rows = [
        ("A", day(n), close)
        for n, close in {0: 1, 1: 1, 2: 1, 3: 7, 400: None, 401: 1}.items()
    ]
    assert rows(bar_store.read(), "ticker", "trade_date", "close_px") == [
        *expected_a_rows,
        ("B", day(1), 1),
        ("C", day(0), 7),
    ]


def test_large_partition_that_doubles_skips_row_level_diff(lake, monkeypatch):
    monkeypatch.setattr("factorlake.sources.store.LARGE_FILE_BYTES", 1)
    monkeypatch.delattr("factorlake.sources.store._net_rows")
    panel = lake.ticker_store(
        "closes", "ticker string, trade_date date, close_px double"
    )
    panel.overwrite(closes(A={n: n for n in range(0, 360, 2)}))
    backfilled_df = closes(A={n: n for n in range(360)})
    panel.replace(backfilled_df)
    assert rows(panel.read()) == rows(backfilled_df)
