"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from factorlake.operators.facts import build_bronze_rows
from factorlake.operators.features import build_features
from factorlake.operators.fetches import get_latest_documents
from factorlake.queries import evaluation, factors, filings, fundamentals, market
from factorlake.queries.inputs import Inputs
from tests.builders import setting
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query):
        with setting("spark.sql.maxMetadataStringLength", "1000"):
            query(spark, sample).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_features_prune_price_columns_and_do_not_shuffle_bars_by_company(plan_of):
    plan = plan_of(
        lambda *args: build_features(Inputs(*args).silver(), *Inputs(*args).market())
    )
    assert "open_px" not in plan
    assert set(extract_shuffle_keys(plan)) == {
        "ticker",
        "ticker, trade_date",
        "cik, period_end",
    }
    assert "Python" not in plan


def test_labels_need_one_shuffle_to_deduplicate_and_one_for_all_windows(plan_of):
    stock_and_benchmark_keys = 2 * ["ticker", "ticker, trade_date"]
    assert (
        extract_shuffle_keys(plan_of(market.forward_excess_returns))
        == stock_and_benchmark_keys
    )


def test_benchmark_filter_is_pushed_down(plan_of):
    assert "EqualTo(ticker,MKT500)" in plan_of(market.benchmark_calendar)


def test_daily_rows_are_exploded_after_last_shuffle(plan_of):
    plan = plan_of(fundamentals.daily_fundamentals)
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_documents_are_parsed_once(plan_of):
    assert plan_of(filings.bronze_period_fallback).count('{"items":[') == 1


def test_valid_document_bodies_are_not_shuffled_when_broadcast_is_disabled(
    spark, sample, plan_of, monkeypatch
):
    def build_bronze(*args):
        return build_bronze_rows(get_latest_documents(Inputs(*args)["fact_documents"]))

    broadcast_result = build_bronze(spark, sample)
    monkeypatch.setattr("factorlake.session.MAX_BROADCAST_BYTES", 0)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(build_bronze)
        assert_same_rows(build_bronze(spark, sample), broadcast_result)
    parse_index = plan.index('{"items":[')
    assert plan.index("Exchange hashpartitioning(fetch_id") < parse_index
    assert "Exchange" not in plan[parse_index : plan.index("FileScan", parse_index)]
    assert (
        "body" not in re.search(r"Exchange hashpartitioning\(fetch_id.*\n.*", plan)[0]
    )


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(evaluation.top_k_holdings))


def test_rolling_windows_share_one_shuffle_and_one_sort(plan_of):
    plan = plan_of(factors.rolling_zscores)
    assert (extract_shuffle_keys(plan), plan.count("Sort [")) == (["ticker"], 1)
