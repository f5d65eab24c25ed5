"""Tests for joining fundamentals to prices: features, labels and absence of look-ahead bias."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from factorlake.config import FeatureConfig
from factorlake.operators import facts, features
from factorlake.operators.enterprise_value import (
    enterprise_value_multiples,
    estimated_multiples,
)
from factorlake.operators.feature_quality import feature_audit
from factorlake.operators.fetches import get_latest_documents
from factorlake.operators.identifiers import universe_shares
from factorlake.operators.prices import fill_benchmark
from factorlake.operators.reports import daily_fundamentals, build_silver_rows
from factorlake.queries.inputs import Inputs
from tests.builders import (
    INF,
    NAN,
    closes,
    column,
    day,
    make_document,
    make_fetch,
    utc_timestamp,
    make_record,
    make_report,
    rows,
    table,
)
from tests.comparison import assert_same_rows

SINGLE_PERIOD_CONFIG = FeatureConfig(
    report_lag_days=0, growth_periods=1, horizon=1, eps=0
)


def offset(year, month, day_of_month):
    return (date(year, month, day_of_month) - day(0)).days


def parse_document_body(body):
    return get_latest_documents(table("fact_documents", [make_fetch(1, 7, body)]))


@pytest.mark.parametrize("unknown", [0, None])
def test_forward_excess_return_labels(unknown):
    panel = closes(A={0: 100, 1: 110, 2: 99, 3: 99}, MKT500={0: 200, 1: 210, 3: 210})
    labels = features.forward_excess_returns(
        panel,
        fill_benchmark(panel),
        replace(SINGLE_PERIOD_CONFIG, unknown_label=unknown),
    )
    assert column(labels, "excess_ret", "trade_date") == [
        pytest.approx(0.05),
        pytest.approx(-0.1),
        0,
        None,
    ]
    assert column(labels, "label_up", "trade_date") == [1, 0, 0, unknown]


def test_lag_and_lead_skip_rows_without_positive_equity():
    financials = [(10, 100), (0, 999), (10, 0), (10, 50)]
    bronze = [
        make_report(7, day(n), equity=equity, revenue=revenue)
        for n, (equity, revenue) in enumerate(financials)
    ]
    universe = table("universe", [("A", "007", "10"), ("A.B", "7", "NA")])
    panel = closes(
        A={0: 50, 1: 55, 2: 60, 3: 45, 4: 1}, OUTSIDE={0: 1}, **{"A.B": {3: 1}}
    )
    features_df = features.build_features(
        build_silver_rows(table("stored_reports", bronze)),
        panel,
        universe,
        universe_shares(universe),
        SINGLE_PERIOD_CONFIG,
    )
    assert rows(
        features_df,
        "ticker",
        "trade_date",
        "market_cap",
        "rev_qoq",
        "future_return",
        "excess_ret",
    ) == [
        ("A", day(0), 500, None, pytest.approx(0.2), None),
        ("A", day(2), 600, -1, -0.25, None),
        ("A", day(3), 450, None, None, None),
        ("A.B", day(3), None, None, None, None),
    ]


def test_report_does_not_affect_features_before_publication(spark, sample):
    inputs = Inputs(spark, sample)
    modified_silver = inputs.silver().withColumn(
        "liabilities", F.expr("if(period_end >= '2012-03-31', 1, liabilities)")
    )

    def build_features_through(silver, end_date):
        return features.unlabelled_features(silver, *inputs.market()).filter(
            F.col("trade_date") <= end_date
        )

    assert_same_rows(
        build_features_through(modified_silver, "2012-05-14"),
        build_features_through(inputs.silver(), "2012-05-14"),
    )
    assert (
        not build_features_through(modified_silver, "2012-05-15")
        .filter("liabilities = 1")
        .isEmpty()
    )


def test_asof_join_matches_daily_table_join(spark, sample):
    inputs = Inputs(spark, sample)
    bars = features.join_universe(inputs.prices(), inputs["universe"])
    asof_df = features.join_fundamentals(
        inputs.silver(), inputs.prices(), inputs["universe"], FeatureConfig()
    )
    assert_same_rows(
        asof_df,
        features.join_daily(bars, daily_fundamentals(inputs.silver())).select(
            asof_df.columns
        ),
    )


def test_restatement_applies_from_filing_date_without_overriding_newer_periods():
    body = make_document(
        7,
        Revenues=[
            make_record("2020-03-31", 100, filed="2020-06-01"),
            make_record("2020-03-31", 90, filed="2020-07-01"),
            make_record("2020-06-30", 120),
            make_record("2020-03-31", 80, filed="2020-09-01"),
        ],
    )
    days = [(5, 31), (6, 1), (6, 30), (7, 1), (8, 13), (8, 14), (9, 1)]
    panel = closes(A={offset(2020, *month_day): 1 for month_day in days})
    universe = table("universe", [("A", "7")])
    fundamentals = features.point_in_time_fundamentals(
        facts.concept_records(parse_document_body(body)), panel, universe, ["revenue"]
    )
    assert column(fundamentals, "revenue", "trade_date") == [
        None,
        100,
        100,
        90,
        90,
        120,
        120,
    ]


def test_share_counts_apply_from_utc_snapshot_date():
    snapshots = [
        (1, "A", utc_timestamp(47), None, 5),
        (2, "A", utc_timestamp(47), None, 6),
        (3, "A", utc_timestamp(48), None, 0),
    ]
    market_caps = features.dated_market_cap(
        closes(A={0: 2, 1: 2, 900: 3}), table("quote_snapshots", snapshots)
    )
    assert column(market_caps, "market_cap", "trade_date") == [None, 12, 18]


def make_flow_records(annual_value, q1_value, next_q1_value):
    """Build records for a fiscal year, its Q1 and the following Q1, plus a later annual restatement."""
    return [
        make_record(
            "2019-03-31", q1_value, 2019, start="2019-01-01", filed="2019-05-01"
        ),
        make_record(
            "2019-12-31",
            annual_value,
            2019,
            "FY",
            start="2019-01-01",
            filed="2020-03-01",
        ),
        make_record(
            "2020-03-31", next_q1_value, start="2020-01-01", filed="2020-05-20"
        ),
        make_record(
            "2019-12-31", 0, 2020, "FY", start="2019-01-01", filed="2021-03-01"
        ),
    ]


def compute_multiples(**tags):
    universe = table("universe", [("A", "7", "100")])
    panel = closes(
        A={offset(2020, *month_day): 10 for month_day in [(2, 29), (5, 19), (5, 20)]}
    )
    valuations = estimated_multiples(
        parse_document_body(make_document(7, **tags)),
        panel,
        universe,
        universe_shares(universe),
    )
    cols = ("enterprise_value", "debt_basis", "ebitda", "ebitda_basis", "ev_to_ebitda")
    return [row[1:] for row in rows(valuations, "trade_date", *cols)]


def test_enterprise_multiple_uses_trailing_earnings():
    assert compute_multiples(
        Liabilities=[make_record("2019-12-31", 9999)],
        LongTermDebt=[make_record("2019-12-31", 250)],
        ShortTermBorrowings=[make_record("2019-12-31", 50)],
        Cash=[make_record("2019-12-31", 100)],
        NetIncomeLoss=make_flow_records(70, 10, 25),
        InterestExpense=make_flow_records(10, 2, 2),
        DepreciationAndAmortization=make_flow_records(20, 5, 10),
    ) == [
        (1200, "borrowings", None, None, None),
        (1200, "borrowings", 100, "earnings", 12),
        (1200, "borrowings", 120, "earnings", 10),
    ]


def test_enterprise_value_components_use_latest_period_then_tag_priority():
    universe = table("universe", [("A", "7", "100")])
    period_end = day(-1)
    financing = [
        (1, "07", "Cash", "USD", None, period_end, day(50), 10),
        (
            2,
            "7",
            "CashAndCashEquivalentsAtCarryingValue",
            "USD",
            None,
            period_end,
            day(70),
            20,
        ),
        (3, "7", "Cash", "USD", None, day(90), day(100), 30),
        (4, "7", "DebtCurrent", "USD", day(-365), period_end, day(50), 999),
        (
            5,
            "7",
            "DepreciationAndAmortization",
            "USD",
            day(-365),
            period_end,
            day(70),
            28,
        ),
    ]
    sources = parse_document_body(
        make_document(7, NetIncomeLoss=make_flow_records(70, 10, -90))
    ), table("financing_facts", financing)
    market_inputs = (
        closes(A=dict.fromkeys((49, 69, 70, 140, 445), 10)),
        universe,
        universe_shares(universe),
    )
    cols = (
        "trade_date",
        "cash",
        "current_debt",
        "enterprise_value",
        "ebitda",
        "ev_to_ebitda",
    )
    assert [
        row[1:]
        for row in rows(enterprise_value_multiples(*sources, *market_inputs), *cols)
    ] == [
        (None, None, 1000, None, None),
        (10, None, 990, None, None),
        (20, None, 980, 98, 10),
        (30, None, 970, -2, None),
        (30, None, 970, None, None),
    ]


def test_enterprise_value_reports_fallback_basis():
    actual = compute_multiples(
        Liabilities=[make_record("2019-12-31", 500)],
        NetCashProvidedByUsedInOperatingActivities=make_flow_records(100, 90, -20),
    )
    assert actual[1:] == [
        (1500, "total_liabilities", 100, "operating_cash_flow", 15),
        (1500, "total_liabilities", -10, "operating_cash_flow", None),
    ]


def test_audit_attributes_invalid_row_to_column_only_when_sole_cause():
    values = [
        (1, 1, 1, 1, 1),
        (None, 1, 1, 1, 1),
        (NAN, INF, 1, 1, 1),
        (1, 1, 1, -1, 1),
        (1, 1, -1, -INF, 1),
    ]
    audit = feature_audit(
        table("feature_rows", [("A", day(n), *row) for n, row in enumerate(values)])
    )
    assert rows(audit) == [
        ("debt_equity", 0, 0, 1, 0, 4, 0),
        ("excess_ret", 0, 0, 0, 0, 5, 0),
        ("gross_margin", 0, 0, 0, 0, 5, 0),
        ("market_cap", 0, 0, 1, 1, 3, 2),
        ("rev_qoq", 1, 1, 0, 0, 3, 1),
    ]
