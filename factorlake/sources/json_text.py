"""Strict parsing of JSON text with an explicit schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, json_col: Column, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless the input is exactly one JSON value matching ``schema``.

    ``from_json`` ignores anything after the first value. The input is therefore wrapped in an envelope,
    where trailing content either causes a parse error or adds a detectable element or key. The envelope
    ends with a random sentinel key, so the input cannot close it early without being detected.
    """
    sentinel_key = uuid.uuid4().hex
    envelope = F.from_json(
        F.concat(
            F.lit('{"members":{"items":['),
            json_col,
            F.lit(f'],"{sentinel_key}":null}}}}'),
        ),
        f"members map<string, array<{schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = df.withColumn("_envelope", evaluate_once(envelope))
    items_sql = "_envelope.members['items']"
    has_expected_keys = (
        f"map_keys(_envelope.members) = array('items', '{sentinel_key}')"
    )
    is_valid = (
        f"_envelope.corrupt is null and {has_expected_keys} and size({items_sql}) = 1"
    )
    return parsed_df.withColumn(
        output_col, F.expr(f"if({is_valid}, get({items_sql}, 0), null)")
    ).drop("_envelope")
