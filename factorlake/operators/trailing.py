"""Normalize quarterly, year-to-date and annual figures to balances and trailing twelve-month (TTM) flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.identifiers import normalize_cik
from factorlake.functions.numeric import is_finite
from factorlake.operators.latest import latest_per_entity
from factorlake.operators.tables import union_tables
from factorlake.session import materialize

FIGURE_COLUMNS = ("cik", "tag", "unit", "period_start", "period_end", "filed", "amount")

# Year length bounds in days, covering calendar years and 52- or 53-week fiscal years.
_SHORTEST_YEAR, _LONGEST_YEAR = 350, 380
_SERIES_KEY = ["cik", "tag"]


def figures_as_first_filed(*sources: DataFrame) -> DataFrame:
    """Union USD figures and keep the earliest filed per series, period end and ``span`` (smallest amount on ties)."""
    combined = union_tables(
        source.select(*FIGURE_COLUMNS) for source in sources
    ).withColumns(
        {
            "cik": normalize_cik("cik"),
            "span": F.zeroifnull(F.datediff("period_end", "period_start")),
        }
    )
    valid = combined.filter(is_finite("amount")).filter(
        f"unit = 'USD' and span between 0 and {_LONGEST_YEAR}"
    )
    by_period = valid.dropna(subset=["period_end", "filed"]).groupBy(
        *_SERIES_KEY, "period_end", "span"
    )
    return (
        by_period.agg(F.min(F.struct("filed", "amount")).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )


def trailing_year_figures(*sources: DataFrame) -> DataFrame:
    """Return ``cik, tag, period_end, basis, amount, available_on`` using the longest period ending on each date.

    ``balance`` and ``annual`` figures pass through unchanged. Shorter periods are ``rolled`` to TTM by adding the
    prior year and subtracting that year's matching year-to-date figure; the amount is null if either is missing.
    ``available_on`` is the latest filing date of the components. Restatements are ignored.
    """
    figures = materialize(figures_as_first_filed(*sources))
    longest_periods = latest_per_entity(figures, [*_SERIES_KEY, "period_end"], "span")
    prior_years = longest_periods.filter(f"span >= {_SHORTEST_YEAR}").selectExpr(
        *_SERIES_KEY,
        "date_add(period_end, 1) as start",
        "date_sub(period_end, span) as year_start",
        "amount as year_amount",
        "filed as year_filed",
    )
    prior_ytd = figures.filter("span > 0").selectExpr(
        *_SERIES_KEY,
        "date_sub(period_end, span) as year_start",
        "struct(period_end, amount, filed) as part",
    )
    interim_periods = longest_periods.filter(f"span between 1 and {_SHORTEST_YEAR - 1}")
    ttm = (
        interim_periods.withColumn("start", F.expr("date_sub(period_end, span)"))
        .join(prior_years, [*_SERIES_KEY, "start"])
        .join(prior_ytd, [*_SERIES_KEY, "year_start"])
        .filter(
            f"datediff(period_end, part.period_end) between {_SHORTEST_YEAR} and {_LONGEST_YEAR}"
        )
        .groupBy(*_SERIES_KEY, "period_end")
        .agg(
            F.expr(
                "max_by(round(amount + year_amount - part.amount, 6), part.period_end) as rolled_amount"
            ),
            F.expr(
                "max_by(greatest(filed, year_filed, part.filed), part.period_end) as rolled_filed"
            ),
        )
    )
    basis = f"case when span = 0 then 'balance' when span >= {_SHORTEST_YEAR} then 'annual' else 'rolled' end"
    return (
        longest_periods.join(ttm, [*_SERIES_KEY, "period_end"], "left")
        .withColumn("basis", F.expr(basis))
        .selectExpr(
            *_SERIES_KEY,
            "period_end",
            "basis",
            "if(basis = 'rolled', rolled_amount, amount) as amount",
            "if(basis = 'rolled', rolled_filed, filed) as available_on",
        )
    )
