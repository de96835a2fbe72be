"""Market-clock helpers: New York dates and the 16:00 close instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.functions.columns import col_

MARKET_ZONE = "America/New_York"


def market_close(day: str | Column) -> Column:
    """16:00 New York time on ``day`` as a UTC instant (follows daylight saving)."""
    d = col_(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            F.lit(16), F.lit(0), F.lit(0), F.lit(MARKET_ZONE))


def market_date(ts: str | Column) -> Column:
    """The New York calendar date of an instant, whatever the session time zone."""
    local = col_(ts).cast("timestamp_ntz")  # wall time in the session zone
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(MARKET_ZONE), local))
