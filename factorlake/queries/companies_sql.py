"""DuckDB SQL reference implementations of ``factorlake.queries.companies``."""

from factorlake.queries.inputs_sql import cik, is_digits


def _upper(expr: str) -> str:
    """Build SQL to uppercase ``expr``, expanding sharp s because DuckDB's one-to-one mapping differs from Unicode's."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


TICKER_DIRECTORY = rf"""
WITH members AS (
    SELECT directory_id, kind, json_extract(CASE WHEN json_valid(body) THEN body END, '$.*') AS items
    FROM ticker_directories WHERE kind = 'json'
), lines AS (
    SELECT directory_id, kind, string_split_regex(body, '\r?\n') AS items
    FROM ticker_directories WHERE kind = 'text'
), entries AS (
    SELECT directory_id, place, kind, item ->> 'ticker' AS symbol, item ->> 'cik_str' AS number
    FROM members, unnest(items) WITH ORDINALITY AS t(item, place)
    UNION ALL
    SELECT directory_id, place, kind, split_part(item, '|', 1), split_part(item, '|', 2)
    FROM lines, unnest(items) WITH ORDINALITY AS t(item, place)
    WHERE len(string_split(item, '|')) = 2
)
SELECT directory_id, (place - 1)::INT AS pos, kind, {_upper("symbol")} AS ticker, {cik("number")} AS cik
FROM entries WHERE symbol <> '' AND {is_digits("number")}
"""

RESOLVED_IDENTIFIERS = f"""
WITH quotes AS (
    SELECT {_upper("ticker")} AS symbol, cik AS quoted FROM quote_snapshots
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, quote_id DESC) = 1
), listed AS (
    SELECT ticker AS symbol, cik AS listed_cik, kind FROM ({TICKER_DIRECTORY})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY kind, directory_id, pos) = 1
), requests AS (SELECT request_id, {_upper("requested")} AS symbol FROM watchlist)
SELECT request_id, symbol,
       CASE WHEN {is_digits("symbol")} THEN {cik("symbol")} WHEN symbol = '' THEN NULL
            WHEN {is_digits("quoted")} THEN {cik("quoted")} ELSE listed_cik END AS cik,
       CASE WHEN {is_digits("symbol")} THEN 'digits' WHEN symbol = '' THEN 'unresolved'
            WHEN {is_digits("quoted")} THEN 'quote' ELSE coalesce(kind, 'unresolved') END AS found_in
FROM requests LEFT JOIN quotes USING (symbol) LEFT JOIN listed USING (symbol)
"""

UNRESOLVED_IDENTIFIERS = f"""
SELECT symbol, count(*) AS requests, min(request_id) AS first_request_id
FROM ({RESOLVED_IDENTIFIERS}) WHERE found_in = 'unresolved' GROUP BY symbol
"""

DIRECTORY_CONFLICTS = f"""
WITH listed AS (
    SELECT ticker AS symbol, first(cik ORDER BY kind, directory_id, pos) AS first_cik,
           list(DISTINCT cik ORDER BY cik) AS ciks
    FROM ({TICKER_DIRECTORY}) GROUP BY ticker
)
SELECT ticker, {cik("u.cik")} AS cik, first_cik, coalesce(ciks, []) AS listed_ciks,
       CASE WHEN first_cik IS NULL THEN 'unlisted' WHEN first_cik <> {cik("u.cik")} THEN 'contradicted'
            WHEN len(ciks) > 1 THEN 'ambiguous' END AS finding
FROM universe u LEFT JOIN listed ON symbol = {_upper("ticker")}
WHERE finding IS NOT NULL
"""

FETCH_OUTCOMES = f"""
WITH fetches AS (SELECT * REPLACE ({cik("cik")} AS cik) FROM fact_documents),
saved AS (
    SELECT cik, fetch_id, strlen(coalesce(body, '')) AS body_bytes, md5(coalesce(body, '')) AS body_md5
    FROM fetches WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, fetch_id DESC) = 1
), companies AS (SELECT DISTINCT cik FROM ({RESOLVED_IDENTIFIERS}) WHERE cik IS NOT NULL)
SELECT c.cik,
       CASE WHEN fetch_id IS NOT NULL THEN 'saved'
            WHEN c.cik IN (SELECT cik FROM fetches WHERE http_status = 404) THEN 'not_found'
            WHEN c.cik IN (SELECT cik FROM fetches) THEN 'failed' ELSE 'not_fetched' END AS outcome,
       (SELECT count(*) FROM fetches f WHERE f.cik = c.cik) AS attempts, fetch_id, body_bytes, body_md5
FROM companies c LEFT JOIN saved USING (cik)
"""

SHARES_FILE = """
WITH newest AS (SELECT DISTINCT ON (ticker) * FROM quote_snapshots ORDER BY fetched_at DESC, quote_id DESC)
SELECT ticker, CASE WHEN shares_fast <> 0 THEN shares_fast WHEN shares_full <> 0 THEN shares_full
                    ELSE shares_previous END AS shares_outstanding
FROM universe LEFT JOIN newest USING (ticker)
"""
