"""Compare every query that has an exact result with its reference SQL."""

import pyarrow.parquet as pq
import pytest

from factorlake.queries import (
    companies,
    companies_sql,
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    features,
    features_sql,
    filings,
    filings_sql,
    fundamentals,
    fundamentals_sql,
    inventory,
    inventory_sql,
    market,
    market_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from factorlake.schemas import INPUT_TABLES
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    companies.ticker_directory: companies_sql.TICKER_DIRECTORY,
    companies.resolve_identifiers: companies_sql.RESOLVED_IDENTIFIERS,
    companies.unresolved_identifiers: companies_sql.UNRESOLVED_IDENTIFIERS,
    companies.directory_conflicts: companies_sql.DIRECTORY_CONFLICTS,
    companies.land_company_documents: companies_sql.FETCH_OUTCOMES,
    companies.build_shares_file: companies_sql.SHARES_FILE,
    filings.validate_documents: filings_sql.DOCUMENT_VERDICTS,
    filings.flatten_facts: filings_sql.FLAT_FACTS,
    filings.trailing_year_figures: filings_sql.TRAILING_YEAR_FIGURES,
    filings.concept_records: filings_sql.CONCEPT_RECORDS,
    filings.build_bronze: filings_sql.BRONZE,
    filings.bronze_period_fallback: filings_sql.BRONZE_WITH_PERIOD_FALLBACK,
    filings.refresh_bronze: filings_sql.REFRESHED_BRONZE,
    filings.chosen_tags: filings_sql.CHOSEN_TAGS,
    filings.tag_usage: filings_sql.TAG_USAGE,
    filings.restated_facts: filings_sql.RESTATED_FACTS,
    filings.filing_lag_profile: filings_sql.FILING_LAG_PROFILE,
    fundamentals.build_silver: fundamentals_sql.SILVER,
    fundamentals.build_silver_subset: fundamentals_sql.SILVER_SUBSET,
    fundamentals.build_silver_daily: fundamentals_sql.DAILY_SILVER,
    fundamentals.winsorize_reports: fundamentals_sql.WINSORIZED_REPORTS,
    fundamentals.collapse_reports: fundamentals_sql.COLLAPSED_REPORTS,
    fundamentals.reports_as_first_filed: fundamentals_sql.REPORTS_AS_FIRST_FILED,
    fundamentals.daily_fundamentals: fundamentals_sql.DAILY_FUNDAMENTALS,
    fundamentals.concept_coverage: fundamentals_sql.CONCEPT_COVERAGE,
    fundamentals.financial_ratios: fundamentals_sql.FINANCIAL_RATIOS,
    fundamentals.pairwise_ratios: fundamentals_sql.PAIRWISE_RATIOS,
    fundamentals.yearly_report_changes: fundamentals_sql.YEARLY_REPORT_CHANGES,
    market.ingest_prices: market_sql.INGESTED_PRICES,
    market.read_price_frames: market_sql.FRAME_CLOSES,
    market.benchmark_calendar: market_sql.BENCHMARK_CALENDAR,
    market.forward_excess_returns: market_sql.FORWARD_EXCESS_RETURNS,
    market.dated_market_cap: market_sql.DATED_MARKET_CAP,
    market.price_revisions: market_sql.PRICE_REVISIONS,
    market.price_gaps: market_sql.PRICE_GAPS,
    features.build_features: features_sql.FEATURES,
    features.build_point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.build_factor_table: features_sql.FACTOR_TABLE,
    features.join_daily_fundamentals: features_sql.BARS_WITH_DAILY_FUNDAMENTALS,
    features.refresh_features: features_sql.REFRESHED_FEATURES,
    features.documents_to_features: features_sql.FEATURES_FROM_DOCUMENTS,
    features.asof_fundamentals: features_sql.ASOF_FUNDAMENTALS,
    features.point_in_time_fundamentals: features_sql.POINT_IN_TIME_FUNDAMENTALS,
    features.valuation_ratios: features_sql.VALUATION_RATIOS,
    features.enterprise_value_multiples: features_sql.ENTERPRISE_VALUE_MULTIPLES,
    features.estimated_enterprise_multiples: features_sql.ESTIMATED_ENTERPRISE_MULTIPLES,
    features.screen_factors: features_sql.FACTOR_SCREEN,
    features.feature_funnel: features_sql.FEATURE_FUNNEL,
    factors.winsorize_features: factors_sql.WINSORIZED_FEATURES,
    factors.rolling_zscores: factors_sql.ROLLING_ZSCORES,
    factors.join_macro_factors: factors_sql.MACRO_FACTORS,
    factors.feature_audit: factors_sql.FEATURE_AUDIT,
    factors.feature_drift: factors_sql.FEATURE_DRIFT,
    training.fit_scaler: training_sql.SCALER,
    training.scaled_training_matrix: training_sql.TRAINING_MATRIX,
    training.purged_time_split: training_sql.PURGED_TIME_SPLIT,
    scoring.score_features: scoring_sql.PREDICTIONS,
    scoring.score_latest: scoring_sql.LATEST_PREDICTIONS,
    scoring.score_without_scaler: scoring_sql.PREDICTIONS_WITH_NEW_SCALER,
    scoring.current_predictions: scoring_sql.CURRENT_PREDICTIONS,
    scoring.compare_saved_models: scoring_sql.MODEL_COMPARISON,
    scoring.backtest_saved_model: scoring_sql.BACKTEST,
    evaluation.forecast_errors: evaluation_sql.FORECAST_ERRORS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.daily_rank_correlation: evaluation_sql.DAILY_RANK_CORRELATION,
    evaluation.decile_returns: evaluation_sql.DECILE_RETURNS,
    evaluation.top_k_holdings: evaluation_sql.TOP_HOLDINGS,
    evaluation.information_ratio: evaluation_sql.INFORMATION_RATIO,
    evaluation.portfolio_turnover: evaluation_sql.PORTFOLIO_TURNOVER,
    inventory.parquet_inventory: inventory_sql.TABLE_ROW_COUNTS,
    inventory.table_summary: inventory_sql.TABLE_SUMMARY,
}

# Queries that still return rows, or take a different code path, when the input tables are empty.
EMPTY_INPUT_QUERIES = [
    companies.land_company_documents,
    fundamentals.build_silver_daily,
    fundamentals.winsorize_reports,
    features.documents_to_features,
    factors.feature_audit,
    training.fit_scaler,
    training.scaled_training_matrix,
    training.purged_time_split,
    scoring.compare_saved_models,
    evaluation.decile_returns,
    evaluation.information_ratio,
    inventory.parquet_inventory,
    inventory.table_summary,
]


@pytest.mark.filterwarnings("ignore::factorlake.ml.scaling.MissingScalerWarning")
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(spark, sample, capsys, query):
    result = query(spark, sample)
    expected = run_sql(sample, REFERENCE_SQL[query])
    assert len(expected) > 0
    assert_same_rows(result, expected)
    result.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


@pytest.fixture(scope="module")
def empty_folder(sample, tmp_path_factory):
    """Return an input directory where every table except saved_models is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        arrow_table = pq.read_table(f"{sample}/{name}.parquet")
        pq.write_table(
            arrow_table if name == "saved_models" else arrow_table.slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES)
def test_matches_reference_sql_on_empty_tables(spark, empty_folder, query):
    assert_same_rows(
        query(spark, empty_folder), run_sql(empty_folder, REFERENCE_SQL[query])
    )
