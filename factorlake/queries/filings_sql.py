"""DuckDB SQL equivalents of the queries in ``factorlake.queries.filings``."""

from collections.abc import Sequence

from factorlake.config import TAG_MAP, Concept
from factorlake.queries.inputs_sql import SILVER_ROWS, cik, is_digits, each

_FACTS_TYPE = """MAP(VARCHAR, MAP(VARCHAR, STRUCT(units MAP(VARCHAR, JSON[]))))"""
_REGULAR_PERIOD_FILTER = "(fy IS NOT NULL AND period_end IS NOT NULL AND fp IN ('Q1', 'Q2', 'Q3', 'Q4', 'FY'))"
_AMOUNT_PIVOT_EXPRS = each("max(amount) FILTER (concept = '@') AS @")


def build_tag_table_sql(tag_map: Sequence[Concept]) -> str:
    """Build an inline ``VALUES`` table of each concept's tags and their 1-based preference order."""
    value_rows = (
        f"('{c.name}', '{tag}', {preference})"
        for c in tag_map
        for preference, tag in enumerate(c.tags, 1)
    )
    return f"(VALUES {', '.join(value_rows)}) tags(concept, tag, preference)"


def _parse_date_sql(field_name: str) -> str:
    field_expr = f"(record ->> '{field_name}')"
    return rf"CASE WHEN regexp_full_match({field_expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({field_expr} AS DATE) END"


_TAGS = build_tag_table_sql(TAG_MAP)

PARSED_DOCUMENTS = f"""
WITH bodies AS (
    SELECT fetch_id, {cik("cik")} AS cik, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM fact_documents WHERE http_status = 200
)
SELECT fetch_id, cik, fetched_at, json_transform(document -> 'facts', '"{_FACTS_TYPE}"') AS facts,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (document ->> 'cik') IS NULL THEN 'no_cik'
            WHEN {cik("(document ->> 'cik')")} <> cik THEN 'wrong_cik'
            WHEN facts IS NULL THEN 'no_facts' ELSE 'ok' END AS verdict,
       fetch_id IN (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM bodies GROUP BY cik) AS is_newest
FROM bodies
"""


def build_records_sql(condition: str) -> str:
    """Build SQL that flattens valid documents matching ``condition`` into one row per record."""
    return f"""
WITH taxonomies AS (
    SELECT fetch_id, cik, unnest(map_keys(facts)) AS taxonomy, unnest(map_values(facts)) AS tags
    FROM ({PARSED_DOCUMENTS}) WHERE verdict = 'ok' AND {condition}
), entries AS (
    SELECT * EXCLUDE (tags), unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS entry FROM taxonomies
), series AS (
    SELECT * EXCLUDE (entry), unnest(map_keys(entry.units)) AS unit, unnest(map_values(entry.units)) AS list
    FROM entries
), listed AS (SELECT * EXCLUDE (list), generate_subscripts(list, 1) AS place, unnest(list) AS record FROM series)
SELECT fetch_id, taxonomy, cik, tag, unit, (place - 1)::INT AS pos, {_parse_date_sql("start")} AS period_start,
       {_parse_date_sql("end")} AS period_end, (record ->> 'fy')::INT AS fy, record ->> 'fp' AS fp,
       {_parse_date_sql("filed")} AS filed, (record ->> 'val')::DOUBLE AS amount
FROM listed
"""


def build_preferred_records_sql(
    records_query: str, tag_map: Sequence[Concept] = TAG_MAP
) -> str:
    """Build SQL that selects the quarterly and annual records of each concept's highest-priority tag in USD."""
    return f"""
SELECT * FROM (
    SELECT * FROM ({records_query}) JOIN {build_tag_table_sql(tag_map)} USING (tag)
    WHERE taxonomy = 'us-gaap' AND unit = 'USD'
    QUALIFY preference = min(preference) OVER (PARTITION BY fetch_id, concept)
) WHERE {_REGULAR_PERIOD_FILTER}
"""


def build_bronze_sql(records_query: str) -> str:
    """Build SQL that pivots each document's records into bronze rows, keeping its ``fetch_id``."""
    return f"""
SELECT cik, period_end, fy, fp, {_AMOUNT_PIVOT_EXPRS}, fetch_id FROM (
    SELECT * FROM ({build_preferred_records_sql(records_query)})
    QUALIFY row_number() OVER (PARTITION BY fetch_id, concept, fy, fp ORDER BY period_end DESC, pos DESC) = 1
) WHERE amount IS NOT NULL GROUP BY ALL
"""


CURRENT_RECORDS = build_records_sql("is_newest")

DOCUMENT_VERDICTS = f"""
WITH counts AS (SELECT fetch_id, count(*) AS records FROM ({build_records_sql("true")}) GROUP BY fetch_id)
SELECT fetch_id, cik, verdict, CASE WHEN verdict = 'ok' THEN coalesce(records, 0) END AS record_count, is_newest
FROM ({PARSED_DOCUMENTS}) LEFT JOIN counts USING (fetch_id)
"""

FLAT_FACTS = f"SELECT * EXCLUDE (fetch_id, taxonomy) FROM ({CURRENT_RECORDS}) WHERE taxonomy = 'us-gaap'"

COMBINED_FACTS = f"FROM ({FLAT_FACTS}) UNION ALL BY NAME FROM financing_facts"


def build_ttm_sql(facts_query: str) -> str:
    """Build SQL that derives balances and trailing twelve-month (TTM) flows from ``facts_query``."""
    return f"""
WITH figures AS MATERIALIZED (
    SELECT {cik("cik")} AS company, tag, period_start, period_end, filed, amount,
           coalesce(period_end - period_start, 0) AS span
    FROM ({facts_query})
    WHERE unit = 'USD' AND period_end IS NOT NULL AND filed IS NOT NULL AND isfinite(amount) AND span BETWEEN 0 AND 380
    QUALIFY row_number() OVER (PARTITION BY company, tag, period_end, span ORDER BY filed, amount) = 1
), longest AS (
    SELECT *, CASE WHEN span = 0 THEN 'balance' WHEN span >= 350 THEN 'annual' ELSE 'rolled' END AS basis FROM figures
    QUALIFY span = max(span) OVER (PARTITION BY company, tag, period_end)
)
SELECT own.company AS cik, own.tag, own.period_end, own.basis,
       if(own.basis = 'rolled', round(own.amount + y.amount - part.amount, 6), own.amount) AS amount,
       CASE WHEN own.basis <> 'rolled' THEN own.filed
            WHEN part.filed IS NOT NULL THEN greatest(own.filed, y.filed, part.filed) END AS available_on
FROM longest own
LEFT JOIN longest y
       ON y.company = own.company AND y.tag = own.tag AND y.basis = 'annual' AND y.period_end = own.period_start - 1
LEFT JOIN figures part ON part.company = own.company AND part.tag = own.tag AND part.period_start = y.period_start
                      AND own.period_end - part.period_end BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY own.company, own.tag, own.period_end ORDER BY part.span DESC) = 1
"""


TRAILING_YEAR_FIGURES = build_ttm_sql(COMBINED_FACTS)

CONCEPT_RECORDS = f"""
SELECT cik, concept, tag, preference, pos, period_start, period_end, fy, fp, filed, amount
FROM ({build_preferred_records_sql(CURRENT_RECORDS)})
"""

BRONZE = f"SELECT * EXCLUDE (fetch_id) FROM ({build_bronze_sql(CURRENT_RECORDS)})"

BRONZE_WITH_PERIOD_FALLBACK = f"""
SELECT cik, period_end, fy, fp, {_AMOUNT_PIVOT_EXPRS} FROM (
    SELECT * FROM ({FLAT_FACTS}) JOIN {_TAGS} USING (tag)
    WHERE unit = if(concept = 'eps_diluted', 'USD/shares', 'USD') AND amount IS NOT NULL AND {_REGULAR_PERIOD_FILTER}
    QUALIFY row_number() OVER (PARTITION BY cik, concept, fy, fp ORDER BY preference, period_end DESC, pos DESC) = 1
) GROUP BY ALL
"""

REFRESHED_BRONZE = f"""
WITH rebuilt AS MATERIALIZED (
    SELECT * FROM ({BRONZE}) WHERE cik IN (SELECT {cik("requested")} FROM watchlist WHERE {is_digits("requested")})
)
SELECT *, true AS refreshed FROM rebuilt
UNION ALL
SELECT *, false FROM ({SILVER_ROWS}) WHERE cik NOT IN (SELECT cik FROM rebuilt)
"""

CHOSEN_TAGS = f"""
WITH records AS (
    SELECT *, preference = min(preference) OVER (PARTITION BY cik, concept) AS chosen,
           CASE WHEN amount IS NOT NULL AND {_REGULAR_PERIOD_FILTER} THEN fy || fp END AS period
    FROM ({FLAT_FACTS}) JOIN {_TAGS} USING (tag) WHERE unit = 'USD'
)
SELECT cik, concept, arg_min(tag, preference) AS tag, min(preference) AS preference,
       count(*) FILTER (chosen) AS record_count, count(DISTINCT period) FILTER (chosen) AS kept_periods,
       count(DISTINCT period) - kept_periods AS lost_periods
FROM records GROUP BY cik, concept
"""

TAG_USAGE = f"""
SELECT taxonomy, tag, unit, count(DISTINCT cik) AS companies, count(*) AS record_count,
       min(fy) AS first_fy, max(fy) AS last_fy,
       taxonomy = 'us-gaap' AND unit = 'USD' AND tag IN (SELECT tag FROM {_TAGS}) AS mapped
FROM ({CURRENT_RECORDS}) GROUP BY taxonomy, tag, unit
"""

RESTATED_FACTS = f"""
SELECT cik, tag, unit, period_end, coalesce(period_end - period_start, 0)::INT AS span_days,
       count(DISTINCT amount) AS distinct_amounts,
       min(filed) AS first_filed, first(amount ORDER BY filed, pos) AS first_amount,
       max(filed) AS last_filed, last(amount ORDER BY filed, pos) AS last_amount
FROM ({FLAT_FACTS}) WHERE amount IS NOT NULL AND period_end IS NOT NULL AND filed IS NOT NULL
GROUP BY ALL HAVING distinct_amounts > 1
"""

FILING_LAG_PROFILE = f"""
WITH reports AS (
    SELECT fy, fp, filed - period_end AS lag FROM ({FLAT_FACTS}) WHERE filed IS NOT NULL AND {_REGULAR_PERIOD_FILTER}
    QUALIFY row_number() OVER (PARTITION BY cik, fy, fp ORDER BY period_end DESC, filed) = 1
)
SELECT fy, fp, count(*) AS reports, count(*) FILTER (lag > 45) AS late_reports, avg(lag) AS mean_lag,
       median(lag) AS median_lag, max(lag)::INT AS max_lag
FROM reports GROUP BY fy, fp
"""
