"""Tests for price bar deduplication across downloads and price quality checks."""

import pytest

from factorlake.operators import price_quality, prices
from factorlake.plans import landing
from tests.builders import INF, NAN, make_bar, closes, day, rows, table

PRE_HISTORY_OFFSET = -4000


def test_latest_download_replaces_full_history():
    bars = [
        make_bar("A", 0, 1),
        make_bar("A", 1, 1),
        *[make_bar("A", 1, NAN, hours=1)] * 3,
        make_bar("A", 2, 0, hours=1),
    ]
    bars += [make_bar("B", 0, 5), make_bar("B", PRE_HISTORY_OFFSET, 5, hours=1)]
    assert rows(prices.get_latest_bars(table("price_bars", bars))) == [
        ("A", day(1), None),
        ("A", day(2), 0),
    ]


def test_land_prices_replaces_only_incoming_symbols(lake):
    universe = table("universe", [("A", "1"), ("B", "2"), ("NOBARS", "3")])
    initial_bars = table(
        "price_bars",
        [
            make_bar("A", 0, 1),
            make_bar("B", 0, 2),
            make_bar("MKT500", 0, 3),
            make_bar("a", 0, 4),
        ],
    )
    landed = rows(landing.land_prices(lake, initial_bars, universe))
    assert rows(landing.land_prices(lake, initial_bars, universe)) == landed
    stored_prices = landing.land_prices(
        lake, table("price_bars", [make_bar("A", 1, INF, hours=1)]), universe
    )
    expected = [("A", day(1), None), ("B", day(0), 2), ("MKT500", day(0), 3)]
    assert rows(stored_prices, "ticker", "trade_date", "close_px") == expected


def test_benchmark_is_forward_filled_within_its_date_range():
    calendar = prices.fill_benchmark(
        closes(MKT500={0: None, 1: 200, 3: None, 4: 210}, A={9: 1})
    )
    assert rows(calendar) == [
        (day(0), None, None),
        *((day(n), 200, day(1)) for n in (1, 2, 3)),
        (day(4), 210, day(4)),
    ]


def test_price_gaps_group_consecutive_missing_trading_days():
    panel = closes(
        MKT500={0: 1, 1: None, 2: 1, 5: 1, 6: 1, 7: 1},
        WEEKEND={0: 1, 1: 0, 3: 1, 5: None, 6: 1},
        OUTSIDE={-3: 1, 2: 1, 20: 1},
        EDGES={3: 1, 7: 1},
        WHOLE={1: 1, 2: 1, 5: 1},
    )
    assert rows(price_quality.find_price_gaps(panel)) == [
        ("EDGES", day(5), day(6), 2),
        ("OUTSIDE", day(0), day(1), 2),
        ("OUTSIDE", day(5), day(7), 3),
        ("WEEKEND", day(1), day(5), 3),
    ]


def test_price_gaps_are_empty_without_benchmark():
    assert price_quality.find_price_gaps(closes(A={0: 1, 9: 1})).isEmpty()


def test_price_revisions_compare_latest_two_downloads():
    previous_bars = [
        make_bar("A", n, close, hours=1)
        for n, close in {0: 1, 1: 10, 2: 10, 3: 0}.items()
    ]
    latest_bars = [
        make_bar("A", n, close, hours=2)
        for n, close in {1: 5, 2: 10, 3: 1, 4: 1, 5: None}.items()
    ]
    bars = table(
        "price_bars",
        [
            make_bar("A", 9, 1),
            *previous_bars,
            *latest_bars,
            *latest_bars,
            make_bar("ONCE", 0, 1),
        ],
    )
    assert rows(price_quality.find_price_revisions(bars)) == [
        ("A", 3, 2, 1, 2, 1, 0.75)
    ]


def test_coverage_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    bars = spark.range(200_000).selectExpr(
        "string(id div 2) as ticker", "date'2020-01-01' + int(id % 2) as trade_date"
    )
    ((_, _, *estimates),) = rows(price_quality.approx_market_coverage(bars))
    assert estimates == pytest.approx([100_000, 200_000], rel=0.03)
    duplicated_bars = bars.union(bars).repartition(7)
    assert rows(price_quality.approx_market_coverage(duplicated_bars)) == [
        (day(0), 400_000, *estimates)
    ]
