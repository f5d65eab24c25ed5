"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def records_literal(records: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Convert a small collection of records to a literal array of structs with the given ``schema``."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per input row.

    The optimizer inlines a projected expression into every filter that references it, but does not inline generators.
    Use the result as the only generator in a ``select``.
    """
    return F.explode(F.array(expr))
