"""DuckDB SQL equivalents of the queries in ``factorlake.queries.market``."""

from factorlake.queries.inputs_sql import CURRENT_BARS, finite_or_null, log_market_cap

INGESTED_PRICES = f"""
SELECT * FROM ({CURRENT_BARS}) WHERE ticker = 'MKT500' OR ticker IN (SELECT ticker FROM universe)
"""

FRAME_CLOSES = rf"""
WITH named AS (
    SELECT frame_id, place, c.cells,
           array_to_string(list_filter(c.levels, lambda level: level <> ''), '_') AS close_column
    FROM price_frames, unnest(frame_columns) WITH ORDINALITY AS t(c, place)
), chosen AS (
    SELECT DISTINCT ON (frame_id) * FROM named WHERE close_column ILIKE '%close%'
    ORDER BY close_column ILIKE '%adj%' DESC, place
)
SELECT frame_id, (row_no - 1)::INT AS pos, regexp_replace(file_name, '\.parquet$', '') AS ticker,
       make_timestamp_ns(nanos)::DATE AS trade_date, close_column, {finite_or_null("cells[row_no]")} AS adj_close
FROM price_frames JOIN chosen USING (frame_id), unnest(index_ns) WITH ORDINALITY AS t(nanos, row_no)
"""

BENCHMARK_CALENDAR = f"""
WITH bars AS (SELECT * FROM ({CURRENT_BARS}) WHERE ticker = 'MKT500'),
days AS (SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS as_of FROM bars)
SELECT as_of, close_px AS bench_close, trade_date AS quoted_on
FROM days ASOF LEFT JOIN (SELECT * FROM bars WHERE close_px IS NOT NULL) ON as_of >= trade_date
"""

FORWARD_EXCESS_RETURNS = f"""
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no
    FROM ({CURRENT_BARS}) LEFT JOIN ({BENCHMARK_CALENDAR}) ON as_of = trade_date WHERE ticker <> 'MKT500'
)
SELECT this.ticker, this.trade_date, later.trade_date AS horizon_date,
       later.close_px / nullif(this.close_px, 0) - 1 AS future_return,
       later.bench_close / nullif(this.bench_close, 0) - 1 AS bench_future_ret,
       future_return - bench_future_ret AS excess_ret, if(excess_ret > 0, 1, 0) AS label_up
FROM bars this LEFT JOIN bars later ON later.ticker = this.ticker AND later.row_no = this.row_no + 63
"""

DATED_MARKET_CAP = f"""
WITH counts AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS polled_on,
           CASE WHEN shares_fast <> 0 THEN shares_fast WHEN shares_full <> 0 THEN shares_full
                ELSE shares_previous END AS shares
    FROM quote_snapshots WHERE shares IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, polled_on ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT b.ticker, trade_date, shares, close_px * shares AS market_cap, {log_market_cap("market_cap")} AS market_cap_log
FROM ({CURRENT_BARS}) b ASOF LEFT JOIN counts c ON b.ticker = c.ticker AND trade_date >= polled_on
WHERE b.ticker <> 'MKT500'
"""

PRICE_REVISIONS = """
WITH bars AS (
    SELECT DISTINCT ticker, trade_date, CASE WHEN isfinite(close_px) AND close_px > 0 THEN close_px END AS price,
           dense_rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS recency
    FROM price_bars
), days AS (
    SELECT ticker, a.recency AS in_newer, b.recency AS in_older, a.price AS newer, b.price AS older
    FROM (FROM bars WHERE recency = 1) a FULL JOIN (FROM bars WHERE recency = 2) b USING (ticker, trade_date)
)
SELECT ticker, fetches, count(*) - count(in_older) AS added_days, count(*) - count(in_newer) AS dropped_days,
       count(newer + older) AS compared_days, count(*) FILTER (newer <> older) AS changed_days,
       median(newer / older) AS median_ratio
FROM days JOIN (SELECT ticker, max(recency) AS fetches FROM bars GROUP BY ticker) USING (ticker)
WHERE fetches > 1 GROUP BY ticker, fetches
"""

PRICE_GAPS = f"""
WITH bars AS ({CURRENT_BARS}),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM bars WHERE ticker = 'MKT500'),
covered AS (SELECT ticker, trade_date FROM bars WHERE ticker <> 'MKT500' AND close_px > 0),
spans AS (SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day FROM covered GROUP BY ticker),
missing AS (
    SELECT ticker, trade_date, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS run
    FROM (FROM spans JOIN days ON trade_date BETWEEN first_day AND last_day)
    ANTI JOIN covered USING (ticker, trade_date)
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY ticker, run
"""
