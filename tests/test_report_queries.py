"""Tests for report queries on small tables with hand-computed results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from factorlake.queries import (
    factors,
    features,
    filings,
    fundamentals,
    inventory,
    scoring,
    training,
)
from factorlake.schemas import INPUT_TABLES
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
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given records, with all other input tables empty."""

    def run_query(query, **tables):
        for name in INPUT_TABLES:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def make_linear_model(name, weights, means=(0, 0, 0, 0), scales=(1, 1, 1, 1)):
    return (
        name,
        {"means": means, "scales": scales},
        [{"weights": [[weight] for weight in weights], "bias": [0]}],
    )


def test_tag_usage(run):
    document = make_document(
        1,
        Assets=[make_record(None, 1, 2018), make_record(None, 1, 2020)],
        Other={"EUR": [{}], "USD": []},
    )
    fetches = [
        make_fetch(1, 1, document),
        make_fetch(2, 2, make_document(2, Assets=[make_record(None, 1, 2019)])),
        make_fetch(0, 2, document),
    ]
    assert rows(run(filings.tag_usage, fact_documents=fetches)) == [
        ("us-gaap", "Assets", "USD", 2, 3, 2018, 2020, True),
        ("us-gaap", "Other", "EUR", 1, 1, None, None, False),
    ]


def test_filing_lag_profile_counts_only_first_filing_per_report(run):
    def make_filing_fetch(cik, *filing_days):
        current_period_records = [
            make_record(str(day(0)), 1, filed=str(day(n))) for n in filing_days
        ]
        return make_fetch(
            cik,
            cik,
            make_document(
                cik,
                Assets=[
                    make_record(str(day(-365)), 1, filed=str(day(filing_days[0]))),
                    *current_period_records,
                ],
            ),
        )

    profile = run(
        filings.filing_lag_profile,
        fact_documents=[
            make_filing_fetch(1, 30, 200),
            make_filing_fetch(2, 45),
            make_filing_fetch(3, 75),
        ],
    )
    assert rows(profile) == [(2020, "Q1", 3, 1, 50, 45, 75)]


def test_concept_coverage_counts_distinct_companies(run):
    reports = [
        make_report(1, day(0), assets=1),
        make_report("01", day(9), assets=2),
        make_report(2, day(0), assets=NAN, cogs=0),
    ]
    coverage = run(fundamentals.concept_coverage, stored_reports=reports)
    assert rows(coverage.filter("reporting > 0")) == [
        (2020, "assets", 2, 1, 0.5),
        (2020, "cogs", 2, 1, 0.5),
    ]
    assert coverage.count() == 9


REPORT_AMOUNTS = {
    "assets": 200,
    "liabilities": 150,
    "equity": 50,
    "revenue": 100,
    "cogs": 60,
    "net_income": 10,
}
CASH_FLOWS = {"operating_cf": 30, "capex": 5}


def test_financial_ratios(run):
    reports = [
        make_report(1, day(0), **REPORT_AMOUNTS, **CASH_FLOWS),
        make_report(2, day(0), net_income=1, revenue=0),
    ]
    ratios = run(fundamentals.financial_ratios, stored_reports=reports)
    ratio_cols = (
        "net_margin",
        "roa",
        "roe",
        "asset_turnover",
        "leverage",
        "fcf_margin",
        "accruals",
    )
    assert rows(ratios, *ratio_cols) == [
        (None,) * 7,
        (0.1, 0.05, 0.2, 0.5, 0.75, 0.25, -0.1),
    ]


def test_valuation_ratios_are_null_until_report_is_available(run):
    market_tables = {
        "universe": [("A", "1", "10")],
        "price_bars": [make_bar("A", 44, 10), make_bar("A", 45, 20)],
    }
    ratios = run(
        features.valuation_ratios,
        stored_reports=[make_report(1, day(0), **REPORT_AMOUNTS, **CASH_FLOWS)],
        **market_tables,
    )
    assert rows(ratios) == [
        ("A", day(44), 100, *[None] * 4),
        ("A", day(45), 200, 0.05, 0.25, 0.5, 0.125),
    ]


# 600 daily bars, with a report available on days 10 to 509. Revenue grows by 50% in the second report.
LONG_HISTORY = {
    "universe": [("A", "1", "10"), ("B", "2", "10")],
    "price_bars": [
        make_bar(ticker, n, 1) for ticker in ("A", "MKT500") for n in range(600)
    ],
    "stored_reports": [
        make_report(1, day(n - 45), **REPORT_AMOUNTS | {"revenue": revenue})
        for n, revenue in [(10, 100), (300, 150), (509, 150)]
    ],
}


def test_feature_funnel(run):
    assert rows(run(features.feature_funnel, **LONG_HISTORY)) == [
        ("A", 600, 500, 100, 37, 90),
        ("B", 0, 0, 0, 0, None),
    ]


def test_current_predictions_use_latest_bar(run):
    predictions = run(
        scoring.current_predictions,
        saved_models=[make_linear_model("live", [100, 10, 1, 0])],
        **LONG_HISTORY,
    )
    assert rows(predictions) == [(day(599), "A", approx(100 * 0.5 + 10 * 3 + 0.6))]


STORED_FEATURES = [
    ("A", day(0), 1, 2, 5, 0, 1),
    ("B", day(1), 9, 2, 1, 0, 3),
    ("C", day(2), NAN, 1, 1, 0, 1),
]


def test_feature_drift(run):
    model = make_linear_model("live", [0] * 4, means=(1, 0, 0, 0), scales=(2, 1, 1, 1))
    assert rows(
        run(factors.feature_drift, feature_rows=STORED_FEATURES, saved_models=[model])
    ) == [
        (day(0), "debt_equity", 2, 2, 0, 0),
        (day(0), "gross_margin", 2, 3, 2, 1),
        (day(0), "market_cap_log", 2, 0, 0, 0),
        (day(0), "rev_qoq", 2, 2, 2, 1),
    ]


def test_compare_saved_models(run):
    models = [
        make_linear_model("growth", [1, 0, 0, 0]),
        make_linear_model("leverage", [0, 1, 0, 0]),
    ]
    comparison = run(
        scoring.compare_saved_models, feature_rows=STORED_FEATURES, saved_models=models
    )
    ranked = rows(comparison, "model_name", "mse", "mae", comparison.columns[-1])
    assert ranked == [("growth", 18, 3, 2), ("leverage", 1, 1, 1)]


def test_scaled_training_matrix(run):
    matrix = run(training.scaled_training_matrix, feature_rows=STORED_FEATURES)
    assert rows(matrix) == [
        ("A", day(0), [-1, 0, 1, 0], 1),
        ("B", day(1), [1, 0, -1, 0], 3),
    ]


def test_table_summary(run):
    bars = [
        make_bar("A", 0, 1),
        make_bar("A", 0, 1, hours=1),
        make_bar("A", 3, 1),
        make_bar("B", 1, 1),
    ]
    summary = run(
        inventory.table_summary,
        price_bars=bars,
        stored_reports=[make_report(1, day(0)), make_report("001", day(0))],
    )
    assert rows(summary) == [
        ("feature_rows", 0, 0, 0, 0, None, None),
        ("forecasts", 0, 0, 0, 0, None, None),
        ("price_bars", 4, 2, 3, 3, day(0), day(3)),
        ("stored_reports", 2, 1, 1, 2, day(0), day(0)),
    ]


def test_joined_daily_fundamentals_expire_after_400_days_for_every_share_class(run):
    joined = run(
        features.join_daily_fundamentals,
        stored_reports=[
            *[make_report(1, day(-45), equity=7)] * 2,
            make_report(1, day(455), assets=1),
        ],
        universe=[("A", "1"), ("A.B", "01")],
        price_bars=[
            make_bar(ticker, n, 1)
            for ticker in ("A", "A.B")
            for n in (-1, 400, 401, 501)
        ],
    )
    expected = [
        (day(-1), False, None),
        (day(400), True, 7),
        (day(401), True, None),
        (day(501), False, None),
    ]
    actual = rows(joined, "ticker", "trade_date", "matched", "equity")
    assert actual == [(ticker, *row) for ticker in ("A", "A.B") for row in expected]


def test_point_in_time_features_ignore_future_filings_and_quote_snapshots(run):
    original = make_record("2019-09-30", 5, filed=str(day(2)))
    restated = make_record("2019-09-30", 8, filed=str(day(4)))
    features_df = run(
        features.build_point_in_time_features,
        fact_documents=[
            make_fetch(1, 1, make_document(1, StockholdersEquity=[original, restated]))
        ],
        universe=[("A", "1", "999")],
        price_bars=[make_bar("A", n, 2) for n in range(5)],
        quote_snapshots=[(1, "A", utc_timestamp(24 * 3 + 20), None, 10)],
    )
    assert rows(features_df, "trade_date", "equity", "market_cap") == [
        (day(2), 5, None),
        (day(3), 5, 20),
        (day(4), 8, 20),
    ]


def test_trailing_year_figures_ignore_restatements(run):
    def make_fact(start, end, filed, amount):
        return (
            0,
            "01",
            "T",
            "USD",
            start and date(*start),
            date(*end),
            date(*filed),
            amount,
        )

    facts = [
        make_fact((2019, 1, 1), (2019, 3, 31), (2019, 5, 1), 10),
        make_fact((2019, 1, 1), (2019, 12, 31), (2020, 6, 1), 100),
        make_fact((2019, 1, 1), (2019, 12, 31), (2021, 1, 1), 90),
        make_fact((2020, 1, 1), (2020, 3, 31), (2020, 5, 1), 25),
        make_fact(None, (2020, 6, 30), (2020, 8, 1), 3),
    ]
    assert rows(run(filings.trailing_year_figures, financing_facts=facts)) == [
        (pad_cik(1), "T", date(2019, 3, 31), "rolled", None, None),
        (pad_cik(1), "T", date(2019, 12, 31), "annual", 100, date(2020, 6, 1)),
        (pad_cik(1), "T", date(2020, 3, 31), "rolled", 115, date(2020, 6, 1)),
        (pad_cik(1), "T", date(2020, 6, 30), "balance", 3, date(2020, 8, 1)),
    ]
