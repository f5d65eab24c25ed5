"""Point-in-time (as-of) joins that forward-fill each column independently.

A null in an update does not overwrite the previous value, so a result row can combine values from
several updates. Each update has an effective date, from which its age is measured, and an optional
publication date. A late-arriving value is visible only from its publication date, and never replaces
a value with a newer effective date.

The join has two steps. The sparse updates are first turned into a timeline in which each row holds its
entity's full state. That single struct is then forward-filled onto the dense side with one sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions.columns import quoted
from factorlake.operators.timeseries import date_ordered_window


@dataclass(frozen=True)
class Updates:
    """A table of dated updates and the rules for applying them in an as-of join.

    Attributes:
        rows: The updates. A null in one of ``cols`` leaves that column unchanged.
        by: The entity key column.
        on: The effective date column, from which a value's age is measured.
        cols: The value columns.
        tolerance_days: Values older than this become null; ``None`` disables expiry.
        extend_tail: Whether to forward-fill past the date of the entity's last update.
        published: The publication date column. A row is hidden before this date; a null imposes no delay.
        tie_break: Columns that break ties within a date. The highest is used, falling back to the highest value.
    """

    rows: DataFrame
    by: str
    on: str
    cols: Sequence[str]
    tolerance_days: int | None = None
    extend_tail: bool = True
    published: str | None = None
    tie_break: Sequence[str] = ()


def _build_state_timeline(updates: Updates) -> DataFrame:
    """Return one row per update with its entity, first visible date ``_from`` and the entity's ``_state`` on that date.

    The state holds each column's latest non-null value and effective date, plus the date of the entity's last update.
    """
    by, on = quoted(updates.by), quoted(updates.on)
    visible_from = (
        f"greatest({on}, {quoted(updates.published)})" if updates.published else on
    )
    precedence = ", ".join([f"{on} as since", *map(quoted, updates.tie_break)])
    latest_exprs = [
        f"max(if({quoted(name)} is null, null, struct({precedence}, {quoted(name)} as held))) "
        f"over (partition by {by} order by _from) as _winner_{i}"
        for i, name in enumerate(updates.cols)
    ]
    fields = [
        f"_winner_{i}.held as held_{i}, _winner_{i}.since as since_{i}"
        for i in range(len(latest_exprs))
    ]
    entity_window = f"partition by {by} order by _from rows between unbounded preceding and unbounded following"
    return (
        updates.rows.filter(f"{by} is not null and {on} is not null")
        .withColumn("_from", F.expr(visible_from))
        .selectExpr(
            by, "_from", f"max({on}) over ({entity_window}) as final", *latest_exprs
        )
        .selectExpr(by, "_from", f"struct(final, {', '.join(fields)}) as _state")
    )


def _asof_value_exprs(
    date_col: str, updates: Updates, age_cols: Sequence[str] = ()
) -> list[str]:
    """Return SQL expressions for the ``_state`` values still valid on ``date_col``, and the ages of ``age_cols``."""
    date_col = quoted(date_col)
    value_exprs, age_exprs = [], []
    for i, name in enumerate(updates.cols):
        age = f"datediff({date_col}, _state.since_{i})"
        conditions = []
        if updates.tolerance_days is not None:
            conditions.append(f"{age} <= {updates.tolerance_days}")
        if not updates.extend_tail:
            conditions.append(f"{date_col} <= _state.final")
        is_valid = " and ".join(conditions) or "true"
        value_exprs.append(f"if({is_valid}, _state.held_{i}, null) as {quoted(name)}")
        if name in age_cols:
            age_exprs.append(f"if({is_valid}, {age}, null) as {quoted(name + '_age')}")
    return value_exprs + age_exprs


def asof_join(
    panel: DataFrame, on: str, updates: Updates, age_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``panel`` to its entity's values in ``updates`` as of the date in column ``on``.

    Same-day updates are included. For each column in ``age_cols``, also add ``<col>_age``, the number
    of days since the value's effective date. No rows are dropped or duplicated.
    """
    timeline = (
        _build_state_timeline(updates)
        .withColumnRenamed("_from", on)
        .withColumn("_asks", F.lit(False))
    )
    merged = panel.withColumn("_asks", F.lit(True)).unionByName(
        timeline, allowMissingColumns=True
    )
    state = F.expr(
        f"last(_state, true) over (partition by {quoted(updates.by)} order by {quoted(on)}, _asks "
        "rows unbounded preceding)"
    )
    filled = merged.withColumn("_state", state).filter("_asks")
    return filled.selectExpr(
        *map(quoted, panel.columns), *_asof_value_exprs(on, updates, age_cols)
    )


def asof_calendar(updates: Updates, date_col: str) -> DataFrame:
    """Forward-fill ``updates`` to one row per calendar day, from each entity's first update to its last.

    With ``extend_tail`` and a tolerance, the date range extends until the last values expire.
    """
    extra_days = (updates.tolerance_days or 0) if updates.extend_tail else 0
    next_from = F.lead("_from").over(date_ordered_window(updates.by, "_from"))
    last_day = F.coalesce(
        F.date_sub(next_from, 1), F.date_add("_state.final", extra_days)
    )
    return (
        _build_state_timeline(updates)
        .withColumn("_to", last_day)
        .filter("_from <= _to")
        .withColumn(date_col, F.explode(F.sequence("_from", "_to")))
        .selectExpr(
            quoted(updates.by), quoted(date_col), *_asof_value_exprs(date_col, updates)
        )
    )
