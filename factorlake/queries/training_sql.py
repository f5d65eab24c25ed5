"""DuckDB SQL equivalents of the data preparation queries in ``factorlake.queries.training``."""

from factorlake.config import MODEL_INPUTS
from factorlake.queries.inputs_sql import TRAINABLE_ROWS, each

_SCALER_STATS_TEMPLATE = f"""
SELECT '@' AS feature, list_position({list(MODEL_INPUTS)}, '@') - 1 AS pos, count(*) AS row_count,
       avg(@) AS mean, if(min(@) = max(@), 1, stddev_pop(@)) AS scale
FROM usable
"""

SCALER = f"WITH usable AS ({TRAINABLE_ROWS}) {each(_SCALER_STATS_TEMPLATE, MODEL_INPUTS, 'UNION ALL')}"

# Standardize each feature using the mean and standard deviation of all rows in the enclosing query.
STANDARDIZED_INPUTS = each(
    "if(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ())",
    MODEL_INPUTS,
)

TRAINING_MATRIX = f"""
SELECT ticker, trade_date, [{STANDARDIZED_INPUTS}]::FLOAT[] AS inputs, excess_ret::FLOAT AS excess_ret
FROM ({TRAINABLE_ROWS})
"""

PURGED_TIME_SPLIT = f"""
WITH usable AS ({TRAINABLE_ROWS}),
ends AS (
    SELECT ticker, trade_date, lead(trade_date, 63) OVER (PARTITION BY ticker ORDER BY trade_date) AS label_end
    FROM feature_rows
), test_dates AS (
    SELECT trade_date FROM (SELECT DISTINCT trade_date FROM usable)
    QUALIFY row_number() OVER (ORDER BY trade_date DESC) <= (count(*) OVER () + 4) // 5
), dated AS (
    SELECT ticker, trade_date, label_end, (SELECT min(trade_date) FROM test_dates) AS cut_date
    FROM usable JOIN ends USING (ticker, trade_date)
)
SELECT *, CASE WHEN trade_date >= cut_date THEN 'test' WHEN label_end < cut_date THEN 'train'
               ELSE 'purged' END AS side
FROM dated
"""
