"""DuckDB SQL equivalents of the queries in ``factorlake.queries.inventory``."""

from factorlake.queries.inputs_sql import each
from factorlake.schemas import CORE_TABLES

TABLE_ROW_COUNTS = each(
    "SELECT '@' AS table_name, count(*) AS row_count FROM @", CORE_TABLES, " UNION ALL "
)


def _build_summary_sql(
    table: str, entity_col: str = "ticker", date_col: str = "trade_date"
) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {entity_col}) AS entities,
       count(DISTINCT ({entity_col}, {date_col})) AS entity_days, coalesce(max(own_rows), 0) AS largest_entity_rows,
       min({date_col}) AS first_date, max({date_col}) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY {entity_col}) AS own_rows FROM {table})
"""


TABLE_SUMMARY = "UNION ALL".join(
    [
        _build_summary_sql("stored_reports", "ltrim(cik, '0')", "period_end"),
        _build_summary_sql("price_bars"),
        _build_summary_sql("feature_rows"),
        _build_summary_sql("forecasts"),
    ]
)
