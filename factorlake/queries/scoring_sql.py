"""DuckDB SQL equivalents of the queries in ``factorlake.queries.scoring``."""

from factorlake.config import MODEL_INPUTS
from factorlake.queries.evaluation_sql import holdings_sql, turnover_sql
from factorlake.queries.features_sql import INPUTS_THROUGH_LATEST_BAR
from factorlake.queries.inputs_sql import SCORABLE_ROWS, TRAINABLE_ROWS, finite_or_null
from factorlake.queries.training_sql import STANDARDIZED_INPUTS

_STANDARDIZED_INPUTS = ", ".join(
    f"({name} - scaler.means[{i}]) / scaler.scales[{i}]"
    for i, name in enumerate(MODEL_INPUTS, 1)
)


def _build_layer_units_sql(layer: int) -> str:
    """Build a SQL expression that lists a layer's units, each with its input weights and bias."""
    weights = f"list_transform(layers[{layer}].weights, lambda row: row[j]::DOUBLE)"
    return f"list_transform(layers[{layer}].bias, lambda b, j: {{'w': {weights}, 'b': b::DOUBLE}}) AS layer_{layer}"


def _predictions(
    source_sql: str, model_filter: str, input_exprs: str = _STANDARDIZED_INPUTS
) -> str:
    """Build SQL that scores the rows of ``source_sql`` with each saved model matching ``model_filter``."""
    return f"""
WITH networks AS MATERIALIZED (
    SELECT model_name, scaler, {_build_layer_units_sql(1)}, {_build_layer_units_sql(2)}, {_build_layer_units_sql(3)} FROM saved_models WHERE {model_filter}
), inputs AS MATERIALIZED (
    SELECT model_name, trade_date, ticker, excess_ret, [{input_exprs}] AS x FROM ({source_sql}) JOIN saved_models ON {model_filter}
), first_layer AS (
    SELECT *, list_transform(layer_1, lambda u: greatest(list_dot_product(u.w, x) + u.b, 0)) AS y
    FROM inputs JOIN networks USING (model_name)
), second_layer AS (
    SELECT *, list_transform(layer_2, lambda u: greatest(list_dot_product(u.w, y) + u.b, 0)) AS z FROM first_layer
)
SELECT model_name, trade_date, ticker, excess_ret,
       list_dot_product(layer_3[1].w, z) + layer_3[1].b AS pred_excess_ret
FROM second_layer
"""


_LIVE_MODEL_FILTER = "model_name = 'live'"
_NO_SCALER_MODEL_FILTER = "model_name = 'no_scaler'"

PREDICTIONS = f"SELECT trade_date, ticker, pred_excess_ret FROM ({_predictions(SCORABLE_ROWS, _LIVE_MODEL_FILTER)})"

LATEST_PREDICTIONS = (
    f"SELECT DISTINCT ON (ticker) * FROM ({PREDICTIONS}) ORDER BY trade_date DESC"
)

PREDICTIONS_WITH_NEW_SCALER = f"""
SELECT trade_date, ticker, pred_excess_ret FROM ({_predictions(SCORABLE_ROWS, _NO_SCALER_MODEL_FILTER, STANDARDIZED_INPUTS)})
"""

_LATEST_INPUTS = f"""
SELECT DISTINCT ON (ticker) *, NULL AS excess_ret FROM ({INPUTS_THROUGH_LATEST_BAR})
WHERE isfinite({" + ".join(MODEL_INPUTS)}) ORDER BY trade_date DESC
"""

CURRENT_PREDICTIONS = f"SELECT trade_date, ticker, pred_excess_ret FROM ({_predictions(_LATEST_INPUTS, _LIVE_MODEL_FILTER)})"

MODEL_COMPARISON = f"""
SELECT model_name, count(*) AS row_count, avg((pred_excess_ret - excess_ret) ** 2) AS mse,
       avg(abs(pred_excess_ret - excess_ret)) AS mae, (row_number() OVER (ORDER BY mae, model_name))::INT AS place
FROM ({_predictions(TRAINABLE_ROWS, "scaler IS NOT NULL")}) GROUP BY model_name
"""

BACKTEST = f"""
WITH held AS MATERIALIZED ({holdings_sql(PREDICTIONS)}),
periods AS (
    SELECT rebalance_date, list(h.ticker ORDER BY place) AS holdings, avg({finite_or_null("excess_ret")}) AS period_return
    FROM held h JOIN feature_rows f ON f.ticker = h.ticker AND f.trade_date = rebalance_date
    GROUP BY rebalance_date
)
SELECT rebalance_date, holdings, period_return,
       product(1 + coalesce(period_return, 0)) OVER (ORDER BY rebalance_date) - 1 AS cumulative_return, turnover
FROM periods LEFT JOIN ({turnover_sql("FROM held")}) USING (rebalance_date)
"""
