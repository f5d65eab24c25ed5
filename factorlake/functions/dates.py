"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorlake.functions.columns import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-mm-dd string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def ticks_to_utc_date(ticks: Column, ticks_per_second: int) -> Column:
    """Convert ticks since the Unix epoch to a UTC date."""
    ticks_per_day = ticks_per_second * _SECONDS_PER_DAY
    whole_days = F.call_function("div", ticks, F.lit(ticks_per_day))
    before_epoch = (ticks % ticks_per_day < 0).cast("int")
    return F.date_from_unix_date((whole_days - before_epoch).cast("int"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return ticks_to_utc_date(F.unix_micros(timestamp), 10**6)


def nanos_to_utc_date(nanos: ColumnOrName) -> Column:
    """Convert nanoseconds since the Unix epoch to a UTC date."""
    return ticks_to_utc_date(as_column(nanos), 10**9)


def availability_date(
    period_end: ColumnOrName, lag_days: int, filing_date: ColumnOrName | None = None
) -> Column:
    """Return the first date a report may be used: the later of period end plus lag and the filing date, if known."""
    lagged_date = F.date_add(period_end, lag_days)
    return lagged_date if filing_date is None else F.greatest(lagged_date, filing_date)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
