"""Column expressions for company identifiers: CIKs and tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake.functions.columns import ColumnOrName, as_column

CIK_DIGITS = 10


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the text consists of one or more ASCII digits. A trailing newline does not match."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def normalize_cik(cik: ColumnOrName) -> Column:
    """Return the canonical CIK, zero-padded to ten digits. Longer numbers are not truncated."""
    unpadded = F.ltrim(as_column(cik).cast("string"), F.lit("0"))
    return F.when(F.length(unpadded) > CIK_DIGITS, unpadded).otherwise(
        F.lpad(unpadded, CIK_DIGITS, "0")
    )


def classify_identifier(text: ColumnOrName) -> Column:
    """Return ``cik`` for all-digit text, ``ticker`` for other text, and null for null or empty input."""
    return F.when(is_digits(text), "cik").when(F.length(text) > 0, "ticker")
