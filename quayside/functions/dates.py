"""Date helpers that keep filters pushable to the Parquet scan.

``year(d) = y`` only pushes a not-null test into Parquet; a half-open range on the raw
column pushes fully and lets row groups be skipped, so year filters are written as ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, e.g. ``ts_ntz("2015-01-01 00:00:00")``."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(col: Column | str, year: int, timestamp: bool = False) -> Column:
    """``col`` falls in calendar ``year``, as a pushable half-open range."""
    c = _c(col)
    if timestamp:
        return (c >= ts_ntz(f"{year:04d}-01-01 00:00:00")) & (c < ts_ntz(f"{year + 1:04d}-01-01 00:00:00"))
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")
