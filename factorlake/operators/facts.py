"""Flatten a document's nested ``facts`` into records and pivot them to one row per fiscal period.

A *series* is the list of records for one tag and unit. Tags and units are filtered while the series are
still nested in the document row, so only the required records are exploded or shuffled.
Columns other than ``facts``, such as ``cik``, identify the document and are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.config import FISCAL_PERIODS, TAG_MAP, TAXONOMY, Concept
from factorlake.functions.columns import records_literal
from factorlake.functions.dates import parse_iso_date
from factorlake.operators.latest import dedupe_latest

TagScope = Literal["company", "period"]


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def fact_series(documents: DataFrame, taxonomy: str | None = None) -> DataFrame:
    """Return ``taxonomy, tag, unit, records`` for each non-empty series, optionally filtered to one taxonomy."""
    keys = _columns_except(documents, "facts")
    taxonomies = documents.select(*keys, F.explode("facts").alias("taxonomy", "tags"))
    if taxonomy is not None:
        taxonomies = taxonomies.filter(F.col("taxonomy") == taxonomy)
    return (
        taxonomies.select(*keys, "taxonomy", F.explode("tags").alias("tag", "entry"))
        .select(
            *keys, "taxonomy", "tag", F.explode("entry.units").alias("unit", "records")
        )
        .filter("size(records) > 0")
    )


def explode_records(series: DataFrame) -> DataFrame:
    """Explode each series to one row per record, with its array position. Invalid dates become null."""
    keys = _columns_except(series, "records")
    return series.select(*keys, F.posexplode("records").alias("pos", "record")).select(
        *keys,
        "pos",
        parse_iso_date("record.start").alias("period_start"),
        parse_iso_date("record.end").alias("period_end"),
        "record.fy",
        "record.fp",
        parse_iso_date("record.filed").alias("filed"),
        F.col("record.val").alias("amount"),
    )


def flatten_facts(documents: DataFrame, taxonomy: str = TAXONOMY) -> DataFrame:
    """Flatten one taxonomy to one row per record, without filtering or deduplication."""
    return explode_records(fact_series(documents, taxonomy).drop("taxonomy"))


def keep_taxonomy(documents: DataFrame, taxonomy: str = TAXONOMY) -> DataFrame:
    """Prune ``facts`` to one taxonomy before the documents are stored or cached."""
    return documents.withColumn(
        "facts", F.create_map(F.lit(taxonomy), F.col("facts")[taxonomy])
    )


def keep_mapped_tags(
    documents: DataFrame, tag_map: Sequence[Concept] = TAG_MAP
) -> DataFrame:
    """Prune ``facts`` to the tags in ``tag_map`` before the documents are stored or cached."""
    tags = [tag for concept in tag_map for tag in concept.tags]
    mapped = F.map_filter(F.col("facts")[TAXONOMY], lambda tag, _: tag.isin(tags))
    return documents.withColumn("facts", F.create_map(F.lit(TAXONOMY), mapped))


def map_tags(documents: DataFrame, tag_map: Sequence[Concept] = TAG_MAP) -> DataFrame:
    """Return one row per document and ``concept``, with its expected ``unit`` and its tags as ``candidates``."""
    tag_map_col = records_literal(
        map(asdict, tag_map), "name string, unit string, tags array<string>"
    )
    concepts = F.expr(
        f"""transform(wanted, c -> named_struct(
              'concept', c.name,
              'unit', c.unit,
              'candidates', transform(c.tags, (tag, i) -> named_struct(
                'tag', tag, 'preference', i + 1, 'units', facts['{TAXONOMY}'][tag].units))))"""
    )
    return documents.withColumn("wanted", tag_map_col).select(
        *_columns_except(documents, "facts"), F.inline(concepts)
    )


def filter_unit(mapped: DataFrame) -> DataFrame:
    """Select each candidate's ``records`` in the expected unit, dropping candidates that have none."""
    candidates = F.expr("""filter(
             transform(candidates, c -> named_struct(
               'tag', c.tag, 'preference', c.preference, 'records', c.units[unit])),
             c -> size(c.records) > 0)""")
    return mapped.withColumn("candidates", candidates).drop("unit")


def available_series(mapped: DataFrame) -> DataFrame:
    """Return ``tag, preference, records`` for each candidate remaining after :func:`filter_unit`."""
    return mapped.select(
        *_columns_except(mapped, "candidates"), F.inline_outer("candidates")
    ).dropna(subset="tag")


def first_available_series(mapped: DataFrame) -> DataFrame:
    """Return each concept's highest-priority series. Periods reported only under other tags are dropped."""
    return available_series(
        mapped.withColumn("candidates", F.slice("candidates", 1, 1))
    )


def concept_records(
    documents: DataFrame,
    tag_map: Sequence[Concept] = TAG_MAP,
    scope: TagScope = "company",
) -> DataFrame:
    """Return each concept's regular-period records from its highest-priority tag, or all tags for scope ``period``."""
    select_series = first_available_series if scope == "company" else available_series
    return filter_periods(
        explode_records(select_series(filter_unit(map_tags(documents, tag_map))))
    )


def is_regular_period(periods: Sequence[str] = FISCAL_PERIODS) -> Column:
    """Check whether a record has a fiscal year, a valid end date and a fiscal period in ``periods``."""
    return F.col("fp").isin(*periods) & F.expr(
        "fy is not null and period_end is not null"
    )


def filter_periods(
    records: DataFrame, periods: Sequence[str] = FISCAL_PERIODS
) -> DataFrame:
    """Keep records from regular fiscal periods."""
    return records.filter(is_regular_period(periods))


def pivot_concepts(
    records: DataFrame, keys: Sequence[str], concepts: Sequence[str]
) -> DataFrame:
    """Pivot non-null amounts from long to wide, with one row per ``keys`` group and one column per concept."""
    amount_cols = [
        F.avg(F.when(F.col("concept") == name, F.col("amount"))).alias(name)
        for name in concepts
    ]
    return records.filter(F.isnotnull("amount")).groupBy(*keys).agg(*amount_cols)


def build_bronze_rows(
    documents: DataFrame,
    tag_map: Sequence[Concept] = TAG_MAP,
    scope: TagScope = "company",
) -> DataFrame:
    """Build one row per document, ``period_end``, ``fy`` and ``fp``, with one column per concept.

    Filings repeat prior-period comparatives under their own fiscal year and period, so deduplication keeps
    the latest period end, breaking ties by last array position. Scope ``company`` uses one tag per concept
    for all periods. Scope ``period`` uses the highest-priority tag with an amount in each fiscal period.
    """
    keys = _columns_except(documents, "facts")
    records = concept_records(documents, tag_map, scope).withColumn(
        "tag_rank", -F.col("preference")
    )
    if scope == "period":
        records = records.filter(F.isnotnull("amount"))
    dedupe_keys = [*keys, "fy", "fp", "concept"]
    order_cols = ["tag_rank", "period_end", "pos"]
    deduplicated = dedupe_latest(
        records.select(*dedupe_keys, *order_cols, "amount"), dedupe_keys, order_cols
    )
    return pivot_concepts(
        deduplicated,
        [*keys, "period_end", "fy", "fp"],
        [concept.name for concept in tag_map],
    )
