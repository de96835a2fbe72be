"""Early buy-back screen for short options.

Over a contract's term from the book date to expiry, the midpoint is
``start + floor(days / 2)``. Up to and including the midpoint (first half)
the position may be bought back for up to 20% of the premium received, with
the next cutoff at the midpoint; after it, for up to 10%, with the cutoff on
the last trading day on or before expiry. Cutoffs are 16:00 New York time. A
buy-back is signalled when the ask is at or under the limit. Rows with a
missing date or premium, or an expiry before the start, get an ``error`` text
and no other outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions.time import market_close
from tradebook.operators.calendar import last_trading_day_of

FIRST_HALF_SHARE = 0.20
SECOND_HALF_SHARE = 0.10


def _error(start: Column, end: Column, premium: Column) -> Column:
    return (F.when(start.isNull(), "missing book date")
            .when(end.isNull(), "missing expiry date")
            .when(premium.isNull(), "missing book price")
            .when(end < start, "expiry before book date"))


def _midpoint(start: Column, end: Column) -> Column:
    return F.date_add(start, F.floor(F.datediff(end, start) / 2).cast("int"))


def max_buyback(start: Column, end: Column, premium: Column, day: Column) -> Column:
    """The most to pay for a buy-back on ``day``."""
    first_half = day <= _midpoint(start, end)
    return premium * F.when(first_half, F.lit(FIRST_HALF_SHARE)).otherwise(F.lit(SECOND_HALF_SHARE))


def screen(rows: DataFrame, holidays: DataFrame, as_of: dt.date, *, start: str = "sc_book_date",
           end: str = "sc_exp_date", premium: str = "sc_book_price",
           ask: str = "ask", override: str | None = None) -> DataFrame:
    """Add cutoff_time, max_buyback, should_buy_back and error to ``rows``.

    ``rows`` needs the start, end, premium and ask columns (NaN read as
    null). A positive value in the optional ``override`` column replaces the
    ask (a quote the desk entered by hand). The last trading day comes from
    the calendar, which has one row per day and is broadcast.
    """
    calendar = last_trading_day_of(rows.select(F.col(end).alias("day")), holidays)
    s, e, p, a = F.col(start), F.col(end), F.col(premium), F.col(ask)
    if override is not None:
        a = F.when(F.col(override) > 0, F.col(override)).otherwise(a)
    mid = _midpoint(s, e)
    first_half = F.lit(as_of) <= mid
    error = _error(s, e, p)
    ok = error.isNull()
    limit = max_buyback(s, e, p, F.lit(as_of))
    cutoff_day = F.when(first_half, mid).otherwise(F.col("_ltd"))
    last_days = calendar.select(F.col("day").alias(end), F.col("last_trading_day").alias("_ltd"))
    return (rows.join(F.broadcast(last_days), end, "left")
            .withColumns({
                "cutoff_time": F.when(ok, market_close(cutoff_day)),
                "max_buyback": F.when(ok, limit),
                "should_buy_back": F.when(ok & a.isNotNull(), a <= limit),
                "error": error,
            })
            .drop("_ltd"))


def screen_buybacks(positions: DataFrame, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """Screen every short call on the sheet with its stored ask."""
    rows = (positions.where(F.col("sc_exp_date").isNotNull())
            .withColumn("ask", F.col("sc_current_ask")))
    return screen(rows, holidays, as_of)


def buyback_after_repricing(positions: DataFrame, option_marks: DataFrame, holidays: DataFrame,
                            as_of: dt.date, *, override: str | None = None) -> DataFrame:
    """The same screen with the short call's ask priced from the stored chains.

    A successful SC outcome (an imputed 0 included) replaces the sheet's ask.
    """
    sc = (option_marks.where((F.col("section") == "SC") & F.col("success"))
          .select("row_id", F.col("price").alias("_chain_ask")))
    rows = (positions.where(F.col("sc_exp_date").isNotNull())
            .join(sc, "row_id", "left")
            .withColumns({
                "ask": F.coalesce(F.col("_chain_ask"), F.col("sc_current_ask")),
                "ask_source": F.when(F.col("_chain_ask").isNotNull(), "chain").otherwise("sheet"),
            }))
    return screen(rows, holidays, as_of, override=override)


def write_cutoffs(positions: DataFrame, screened: DataFrame) -> DataFrame:
    """Positions with ``sc_buy_back_cutoff`` set to each screened row's buy-back limit.

    The sheet's cutoff column holds the buy-back price limit; rows without a
    limit (errors, no short call) keep their stored value.
    """
    limits = screened.where(F.col("max_buyback").isNotNull()).select(
        "row_id", F.col("max_buyback").alias("_limit"))
    return (positions.join(limits, "row_id", "left")
            .withColumn("sc_buy_back_cutoff", F.coalesce("_limit", "sc_buy_back_cutoff"))
            .select(*positions.columns))


# Reference SQL (DuckDB) for the screens, as of 2026-11-20.

def _screen_sql(rows_cte: str, ask_expr: str, extra_cols: str) -> str:
    return f"""
WITH {rows_cte},
days AS (SELECT DISTINCT sc_exp_date AS day FROM positions WHERE sc_exp_date IS NOT NULL),
cand AS (SELECT day, CAST(day - to_days(CAST(k AS INTEGER)) AS DATE) AS c
         FROM days, range(0, 11) r(k)),
ltd AS (SELECT day, max(c) AS ltd FROM cand
        WHERE dayofweek(c) NOT IN (0, 6) AND c NOT IN (SELECT day FROM market_holidays)
        GROUP BY day),
r AS (
  SELECT b.*, b.sc_book_date AS s, b.sc_exp_date AS e,
         CASE WHEN NOT (CAST(b.sc_book_price AS VARCHAR) LIKE '%nan') THEN b.sc_book_price END AS prem,
         {ask_expr} AS ask_value, l.ltd
  FROM base b LEFT JOIN ltd l ON l.day = b.sc_exp_date),
m AS (
  SELECT *, CASE WHEN s IS NULL THEN 'missing book date' WHEN e IS NULL THEN 'missing expiry date'
                 WHEN prem IS NULL THEN 'missing book price'
                 WHEN e < s THEN 'expiry before book date' END AS error,
         CAST(s + CAST(floor((e - s) / 2) AS INTEGER) AS DATE) AS mid
  FROM r),
n AS (
  SELECT *, DATE '2026-11-20' <= mid AS first_half,
         prem * CASE WHEN DATE '2026-11-20' <= mid THEN 0.20 ELSE 0.10 END AS lim
  FROM m)
SELECT row_id, {extra_cols}
       CASE WHEN error IS NULL THEN timezone('America/New_York',
            CAST(CASE WHEN first_half THEN mid ELSE ltd END AS TIMESTAMP) + INTERVAL 16 HOUR) END
         AS cutoff_time,
       CASE WHEN error IS NULL THEN lim END AS max_buyback,
       CASE WHEN error IS NULL AND ask_value IS NOT NULL THEN ask_value <= lim END AS should_buy_back,
       error
FROM n
"""


SCREEN_BUYBACKS_SQL = _screen_sql(
    "base AS (SELECT * FROM positions WHERE sc_exp_date IS NOT NULL)",
    "CASE WHEN NOT (CAST(b.sc_current_ask AS VARCHAR) LIKE '%nan') THEN b.sc_current_ask END", "")


def _repriced_sql() -> str:
    from tradebook.operators.options import _PRICED_CTE
    rows = _PRICED_CTE + """,
base AS (
  SELECT p.*, po.price AS chain_ask
  FROM positions p
  LEFT JOIN priced po ON po.row_id = p.row_id AND po.section = 'SC' AND po.price IS NOT NULL
  WHERE p.sc_exp_date IS NOT NULL)"""
    return _screen_sql(
        rows,
        "COALESCE(b.chain_ask, CASE WHEN NOT (CAST(b.sc_current_ask AS VARCHAR) LIKE '%nan') THEN b.sc_current_ask END)",
        "ask_value AS ask, CASE WHEN chain_ask IS NOT NULL THEN 'chain' ELSE 'sheet' END AS ask_source,")


BUYBACK_AFTER_REPRICING_SQL = _repriced_sql()
