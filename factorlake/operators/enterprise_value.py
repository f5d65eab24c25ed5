"""Daily enterprise value (EV) and trailing EV/EBITDA from point-in-time fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.config import DEFAULT_FEATURES, TAG_MAP, Concept, FeatureConfig
from factorlake.functions.dates import availability_date
from factorlake.operators.asof import Updates, asof_join
from factorlake.operators.facts import flatten_facts, keep_mapped_tags
from factorlake.operators.features import (
    join_universe,
    join_shares,
    expand_to_tickers,
    point_in_time_fundamentals,
)
from factorlake.operators.trailing import trailing_year_figures

# us-gaap tags for the reported components of enterprise value and EBITDA.
REPORTED_BALANCES = (
    Concept("cash", ("CashAndCashEquivalentsAtCarryingValue", "Cash")),
    Concept("long_term_debt", ("LongTermDebtNoncurrent",)),
    Concept("current_debt", ("DebtCurrent",)),
)
REPORTED_FLOWS = (
    Concept("net_income", ("NetIncomeLoss",)),
    Concept("interest", ("InterestExpense",)),
    Concept("tax", ("IncomeTaxExpenseBenefit",)),
    Concept(
        "depreciation",
        ("DepreciationDepletionAndAmortization", "DepreciationAndAmortization"),
    ),
)


def enterprise_value_multiples(
    documents: DataFrame,
    financing: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    shares: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute EV (market cap + debt - cash), trailing-year EV/EBITDA and their components for each universe bar.

    Each component is the latest value filed as of the trade date, from the highest-priority tag for that period.
    Missing debt, cash, interest and tax are treated as 0 in the sums. The multiple is null unless EBITDA is positive.
    """
    concepts = (*REPORTED_BALANCES, *REPORTED_FLOWS)
    tags = [tag for c in concepts for tag in c.tags]
    concept_names = [c.name for c in concepts]
    sources = flatten_facts(keep_mapped_tags(documents, concepts)), financing.filter(
        F.col("tag").isin(tags)
    )
    is_balance = F.col("basis") == "balance"
    amount_cols = {
        c.name: F.when(
            F.col("tag").isin(*c.tags) & (is_balance == (c in REPORTED_BALANCES)),
            F.col("amount"),
        )
        for c in concepts
    }
    order_cols = {
        "counts_from": availability_date("period_end", config.report_lag_days),
        "merit": -F.array_position(F.lit(tags), F.col("tag")),
    }
    facts = expand_to_tickers(
        trailing_year_figures(*sources)
        .dropna(subset="amount")
        .withColumns(amount_cols | order_cols),
        universe,
    )
    updates = Updates(
        facts,
        "ticker",
        "counts_from",
        concept_names,
        config.max_age_days,
        published="available_on",
        tie_break=["merit"],
    )
    joined = join_shares(
        asof_join(join_universe(prices, universe), "trade_date", updates), shares
    )
    valuations = joined.selectExpr(
        "ticker",
        "trade_date",
        "cik",
        "market_cap",
        *concept_names,
        "market_cap + nvl(long_term_debt, 0) + nvl(current_debt, 0) - nvl(cash, 0) as enterprise_value",
        "net_income + nvl(interest, 0) + nvl(tax, 0) + depreciation as ebitda",
    )
    return _with_ev_to_ebitda(valuations)


def _with_ev_to_ebitda(valuations: DataFrame) -> DataFrame:
    return valuations.withColumn(
        "ev_to_ebitda", F.expr("if(ebitda > 0, enterprise_value / ebitda, null)")
    )


def _standard_concepts(*names: str) -> tuple[Concept, ...]:
    return tuple(concept for concept in TAG_MAP if concept.name in names)


# us-gaap tags for the components of net debt and EBITDA, including fallbacks.
BALANCES = (
    *_standard_concepts("assets", "liabilities", "equity"),
    Concept("long_term_debt", ("LongTermDebtNoncurrent", "LongTermDebt")),
    Concept(
        "short_term_debt", ("DebtCurrent", "ShortTermBorrowings", "CommercialPaper")
    ),
    Concept("cash", ("CashAndCashEquivalentsAtCarryingValue", "Cash")),
)
FLOWS = (
    *_standard_concepts("net_income", "operating_cf"),
    Concept("interest", ("InterestExpense",)),
    Concept("taxes", ("IncomeTaxExpenseBenefit",)),
    Concept(
        "depreciation",
        ("DepreciationDepletionAndAmortization", "DepreciationAndAmortization"),
    ),
)


def _concept_figures(documents: DataFrame, financing: DataFrame | None) -> DataFrame:
    """Select each concept's balance or trailing-year value per period end, by earliest filing and then tag priority."""
    concepts = (*BALANCES, *FLOWS)
    tag_lookup = {
        tag: (c.name, priority, c in BALANCES)
        for c in concepts
        for priority, tag in enumerate(c.tags)
    }
    sources = [
        flatten_facts(keep_mapped_tags(documents, concepts)),
        *([] if financing is None else [financing]),
    ]
    # Default a balance's missing filing date to its period end, so only the reporting lag applies.
    filing_date = F.expr("coalesce(filed, if(period_start is null, period_end, null))")
    facts = trailing_year_figures(
        *(
            s.filter(F.col("tag").isin(*tag_lookup)).withColumn("filed", filing_date)
            for s in sources
        )
    )
    concept, tag_priority, is_balance = (
        F.map_from_arrays(F.lit(list(tag_lookup)), F.lit(list(values)))[F.col("tag")]
        for values in zip(*tag_lookup.values())
    )
    valid_facts = facts.filter(
        F.isnotnull("amount") & (is_balance == (F.col("basis") == "balance"))
    )
    earliest = F.min(
        F.struct(
            F.col("available_on").alias("filed"), tag_priority.alias("pos"), "amount"
        )
    ).alias("first")
    deduplicated = valid_facts.groupBy(
        "cik", concept.alias("concept"), "period_end"
    ).agg(earliest)
    return deduplicated.select("cik", "concept", "period_end", "first.*")


def estimated_multiples(
    documents: DataFrame,
    prices: DataFrame,
    universe: DataFrame,
    shares: DataFrame,
    config: FeatureConfig = DEFAULT_FEATURES,
    financing: DataFrame | None = None,
) -> DataFrame:
    """Estimate :func:`enterprise_value_multiples` for more companies, using additional tags and fallbacks.

    Values come from ``documents`` and an optional table of supplementary ``financing`` facts.
    Many filers do not tag borrowings or depreciation. Debt then falls back to total liabilities (reported, or
    assets minus equity), and EBITDA falls back to operating cash flow. ``debt_basis`` and
    ``ebitda_basis`` record which was used. The multiple is null unless EBITDA is positive.
    """
    concept_names = [concept.name for concept in (*BALANCES, *FLOWS)]
    fundamentals = point_in_time_fundamentals(
        _concept_figures(documents, financing), prices, universe, concept_names, config
    )

    borrowings_expr = (
        "coalesce(long_term_debt + short_term_debt, long_term_debt, short_term_debt)"
    )
    liabilities_expr = "coalesce(liabilities, assets - equity)"
    ebitda_expr = (
        "net_income + depreciation + coalesce(interest, 0) + coalesce(taxes, 0)"
    )
    components = join_shares(fundamentals, shares).selectExpr(
        "ticker",
        "trade_date",
        "cik",
        "market_cap",
        f"coalesce({borrowings_expr}, {liabilities_expr}) as debt",
        f"case when {borrowings_expr} is not null then 'borrowings' "
        f"when {liabilities_expr} is not null then 'total_liabilities' end as debt_basis",
        "cash",
        f"coalesce({ebitda_expr}, operating_cf) as ebitda",
        f"case when {ebitda_expr} is not null then 'earnings' "
        "when operating_cf is not null then 'operating_cash_flow' end as ebitda_basis",
    )
    return _with_ev_to_ebitda(
        components.withColumn(
            "enterprise_value", F.expr("market_cap + debt - coalesce(cash, 0)")
        )
    )
