"""Tests for merging filings into reports and expanding reports to daily rows."""

from datetime import date

import pytest

from factorlake.config import FeatureConfig
from factorlake.operators import reports
from tests.builders import INF, NAN, day, pad_cik, make_report, rows, table


def silver(*records):
    return reports.build_silver_rows(table("stored_reports", records))


@pytest.fixture
def restated():
    period_end = date(2019, 12, 31)
    return silver(
        make_report("7", period_end, 2019, "FY", assets=290, revenue=400),
        make_report("7", period_end, 2019, "Q4", revenue=100, cogs=NAN),
        make_report("007", period_end, 2020, "Q1", assets=300, revenue=INF),
        make_report("007", period_end, 2020, "Q1", assets=299),
    )


def test_merge_reports_keeps_last_filed_amount_per_concept(restated):
    merged = reports.merge_reports(restated)
    assert rows(merged, "cik", "fy", "fp", "assets", "revenue", "cogs") == [
        (pad_cik(7), 2020, "Q1", 300, 400, None)
    ]


def test_first_filed_reports_ignore_duplicates(restated):
    first_filed = reports.reports_as_first_filed(restated.union(restated))
    assert rows(
        first_filed, "fy", "fp", "assets", "revenue", "filings", "restated"
    ) == [(2019, "Q4", 290, 100, 3, True)]


def test_daily_fundamentals_can_ignore_restatements(restated):
    daily = reports.daily_fundamentals(
        restated, FeatureConfig(figures_as_filed="first")
    )
    assert rows(daily, "assets") == [(290,)]


def test_daily_silver_forward_fills_without_limit():
    daily = reports.daily_silver(
        silver(
            make_report(1, day(0), assets=1),
            make_report(1, day(500), fp="Q2", equity=2),
            make_report(2, day(7), equity=3),
        )
    )
    actual = rows(daily, "cik", "as_of", "fp", "assets", "equity")
    assert len(actual) == 502
    assert actual[499:] == [
        (pad_cik(1), day(499), "Q1", 1, None),
        (pad_cik(1), day(500), "Q2", 1, 2),
        (pad_cik(2), day(7), "Q1", None, 3),
    ]


def test_daily_fundamentals_apply_report_lag_and_expire_stale_values():
    daily = reports.daily_fundamentals(
        silver(make_report(1, day(0), assets=1), make_report(1, day(402), equity=2))
    )
    actual = rows(daily, "as_of", "period_end", "assets", "equity")
    assert actual[0] == (day(45), day(0), 1, None)
    assert actual[400:] == [
        (day(445), day(0), 1, None),
        (day(446), None, None, None),
        (day(447), day(402), None, 2),
    ]
