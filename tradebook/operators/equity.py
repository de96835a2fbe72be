"""Equity marks: stored quotes, the bar-close fallback and per-row outcomes.

The quote source is any table with the ``equity_quotes`` layout: several
snapshots per ticker, of which only the latest (greatest ``quoted_at``, then
``quote_id``) counts. Tickers match exactly, case and spaces included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.columns import first_usable, first_usable_source
from tradebook.functions.symbols import ticker_of
from tradebook.functions.time import market_date
from tradebook.operators.positions import active_positions

# Quote fields in the source's order of preference; each ``_alt`` column is a
# second spelling of the field before it.
PRICE_FIELDS = ["last_price", "last_price_alt", "regular_market_price",
                "current_price", "previous_close", "previous_close_alt"]


def best_equity_price(quotes: DataFrame) -> DataFrame:
    """Per snapshot, the first usable price field and the field it came from."""
    return quotes.select("quote_id", "ticker", first_usable(PRICE_FIELDS).alias("price"),
                         first_usable_source(PRICE_FIELDS).alias("source"))


def equity_quote_lookup(quotes: DataFrame) -> DataFrame:
    """Each ticker's price from its latest snapshot only (null if that has none).

    ``max`` over a struct ordered by (quoted_at, quote_id) is a partial
    aggregate: each task pre-reduces its rows before the shuffle, so a hot
    ticker costs one row per task, not one task for all its snapshots.
    """
    latest = (quotes
              .select("ticker", F.struct("quoted_at", "quote_id",
                                         first_usable(PRICE_FIELDS).alias("price")).alias("q"))
              .groupBy("ticker").agg(F.max("q").alias("q")))
    return latest.select("ticker", "q.quote_id", "q.quoted_at", "q.price")


def _day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants that surely enclose the New York calendar day."""
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc) - dt.timedelta(hours=1)
    return start, start + dt.timedelta(days=2)


def last_close(bars: DataFrame, day: dt.date) -> DataFrame:
    """Each ticker's last usable one-minute close on the New York date ``day``.

    Null and NaN closes are dropped before ranking, even when later. On an
    ingested bar table the ``trade_day`` partition is pruned to the one day;
    otherwise coarse UTC bounds reach the Parquet scan (row-group pruning)
    before the exact New York date test.
    """
    lo, hi = _day_bounds(day)
    if "trade_day" in bars.columns:  # an ingested, day-partitioned bar table
        bars = bars.where(F.col("trade_day") == F.lit(day))
    usable = (bars
              .where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
              .where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
              .where(market_date("ts") == F.lit(day)))
    return (usable.groupBy("ticker")
            .agg(F.max(F.struct("ts", "bar_id", "close_price")).alias("b"))
            .select("ticker", "b.close_price", "b.ts"))


def row_tickers(rows: DataFrame) -> DataFrame:
    """Position rows with the ticker before the first '_' of their symbol."""
    return (rows
            .select("row_id", "book", "row_pos", "symbol", ticker_of("symbol").alias("ticker")))


def position_tickers(positions: DataFrame) -> DataFrame:
    """Active positions with their tickers."""
    return row_tickers(active_positions(positions))


def ticker_requests(positions: DataFrame) -> DataFrame:
    """Per book, the distinct tickers its active rows need, with their rows.

    The row-id list is bounded by one book's sheet, not by the table.
    """
    return (position_tickers(positions).where(F.col("ticker").isNotNull())
            .groupBy("book", "ticker")
            .agg(F.min("row_pos").alias("first_row_pos"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_list(F.struct("row_pos", "row_id"))).alias("_r"))
            .select("book", "ticker", "first_row_pos", "rows",
                    F.col("_r.row_id").alias("row_ids")))


def active_equity_marks(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each active position's stock price from the latest stored quote, no fallback."""
    prices = equity_quote_lookup(quotes).select("ticker", "price")
    return (position_tickers(positions)
            .join(prices, "ticker", "left")
            .select("row_id", "book", "symbol", "ticker", "price",
                    F.col("price").isNotNull().alias("success")))


def price_fallback(positions: DataFrame, quotes: DataFrame, bars: DataFrame,
                   day: dt.date) -> DataFrame:
    """Per book, primary quotes or bar closes, all or nothing, and each ticker's price.

    A book falls back only when none of the tickers it requests has a primary
    price; then every ticker of that book takes its last close of ``day``.
    Each distinct (book, ticker) is looked up once.
    """
    return fallback_for(position_tickers(positions), quotes, bars, day)


def fallback_for(tickers: DataFrame, quotes: DataFrame, bars: DataFrame, day: dt.date) -> DataFrame:
    """The same decision for any rows with a book and a ticker."""
    requested = tickers.where(F.col("ticker").isNotNull()).select("book", "ticker").distinct()
    primary = requested.join(equity_quote_lookup(quotes).select("ticker", "price"),
                             "ticker", "left")
    # The all-or-nothing decision is a window over the book's requested
    # tickers (bounded by one sheet), so the priced requests are planned once.
    decided = primary.withColumn(
        "used_fallback", ~F.bool_or(F.col("price").isNotNull()).over(Window.partitionBy("book")))
    closes = last_close(bars, day).select("ticker", F.col("close_price"))
    return (decided
            .join(closes, "ticker", "left")
            .select("book", "ticker", "used_fallback",
                    F.when(F.col("used_fallback"), F.col("close_price"))
                     .otherwise(F.col("price")).alias("price")))


def price_equities(positions: DataFrame, quotes: DataFrame, bars: DataFrame,
                   day: dt.date) -> DataFrame:
    """One outcome per active row: its ticker's final price and whether found."""
    return price_tickers(position_tickers(positions), quotes, bars, day)


def price_tickers(tickers: DataFrame, quotes: DataFrame, bars: DataFrame, day: dt.date) -> DataFrame:
    """One outcome per row of ``tickers`` (see :func:`row_tickers`), whatever scope they come from."""
    final = fallback_for(tickers, quotes, bars, day)
    return (tickers.join(final.select("book", "ticker", "price"), ["book", "ticker"], "left")
            .select("row_id", "book", "row_pos", "symbol", "ticker", "price",
                    F.col("price").isNotNull().alias("success")))


def daily_last_closes(bars: DataFrame) -> DataFrame:
    """Each ticker's last usable close of every New York trading day.

    The latest bar wins, then the greatest bar_id; a task keeps one bar per
    ticker and day before anything moves.
    """
    usable = bars.where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
    return (usable.groupBy("ticker", market_date("ts").alias("day"))
            .agg(F.max(F.struct("ts", "bar_id", "close_price")).alias("b"))
            .select("ticker", "day", "b.close_price", "b.ts", "b.bar_id"))


# Reference SQL (DuckDB) for the jobs above. The as-of day is 2026-11-20.

_PRICE_EXPR = """COALESCE(
    CASE WHEN NOT (CAST(last_price AS VARCHAR) LIKE '%nan') THEN last_price END,
    CASE WHEN NOT (CAST(last_price_alt AS VARCHAR) LIKE '%nan') THEN last_price_alt END,
    CASE WHEN NOT (CAST(regular_market_price AS VARCHAR) LIKE '%nan') THEN regular_market_price END,
    CASE WHEN NOT (CAST(current_price AS VARCHAR) LIKE '%nan') THEN current_price END,
    CASE WHEN NOT (CAST(previous_close AS VARCHAR) LIKE '%nan') THEN previous_close END,
    CASE WHEN NOT (CAST(previous_close_alt AS VARCHAR) LIKE '%nan') THEN previous_close_alt END)"""

BEST_EQUITY_PRICE_SQL = f"""
SELECT quote_id, ticker, {_PRICE_EXPR} AS price,
       CASE WHEN NOT (CAST(last_price AS VARCHAR) LIKE '%nan') THEN 'last_price'
            WHEN NOT (CAST(last_price_alt AS VARCHAR) LIKE '%nan') THEN 'last_price_alt'
            WHEN NOT (CAST(regular_market_price AS VARCHAR) LIKE '%nan') THEN 'regular_market_price'
            WHEN NOT (CAST(current_price AS VARCHAR) LIKE '%nan') THEN 'current_price'
            WHEN NOT (CAST(previous_close AS VARCHAR) LIKE '%nan') THEN 'previous_close'
            WHEN NOT (CAST(previous_close_alt AS VARCHAR) LIKE '%nan') THEN 'previous_close_alt' END AS source
FROM equity_quotes
"""

_LOOKUP_CTE = f"""
lookup AS (
  SELECT ticker, quote_id, quoted_at, price FROM (
    SELECT ticker, quote_id, quoted_at, {_PRICE_EXPR} AS price,
           row_number() OVER (PARTITION BY ticker ORDER BY quoted_at DESC, quote_id DESC) AS rn
    FROM equity_quotes) WHERE rn = 1)
"""

EQUITY_QUOTE_LOOKUP_SQL = f"""
WITH {_LOOKUP_CTE}
SELECT ticker, quote_id, quoted_at, price FROM lookup
"""

_ACTIVE_CTE = """
active AS (
  SELECT row_id, book, row_pos, symbol, split_part(symbol, '_', 1) AS ticker
  FROM positions WHERE holding IS NOT NULL AND holding <> '')
"""

ACTIVE_EQUITY_MARKS_SQL = f"""
WITH {_LOOKUP_CTE}, {_ACTIVE_CTE}
SELECT a.row_id, a.book, a.symbol, a.ticker, l.price, l.price IS NOT NULL AS success
FROM active a LEFT JOIN lookup l ON l.ticker = a.ticker
"""

_LAST_CLOSE_CTE = """
last_close AS (
  SELECT ticker, close_price, ts FROM (
    SELECT ticker, close_price, ts,
           row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, bar_id DESC) AS rn
    FROM bars
    WHERE close_price IS NOT NULL AND NOT (CAST(close_price AS VARCHAR) LIKE '%nan')
      AND CAST(timezone('America/New_York', ts) AS DATE) = DATE '2026-11-20') WHERE rn = 1)
"""

LAST_CLOSE_SQL = f"""
WITH {_LAST_CLOSE_CTE}
SELECT ticker, close_price, ts FROM last_close
"""

TICKER_REQUESTS_SQL = f"""
WITH {_ACTIVE_CTE}
SELECT book, ticker, min(row_pos) AS first_row_pos, count(*) AS rows,
       list(row_id ORDER BY row_pos) AS row_ids
FROM active WHERE ticker IS NOT NULL
GROUP BY book, ticker
"""

_FALLBACK_CTE = f"""
{_LOOKUP_CTE}, {_ACTIVE_CTE}, {_LAST_CLOSE_CTE},
requested AS (SELECT DISTINCT book, ticker FROM active WHERE ticker IS NOT NULL),
primary_ AS (SELECT r.book, r.ticker, l.price FROM requested r LEFT JOIN lookup l USING (ticker)),
decision AS (SELECT book, NOT bool_or(price IS NOT NULL) AS used_fallback FROM primary_ GROUP BY book),
final AS (
  SELECT p.book, p.ticker, d.used_fallback,
         CASE WHEN d.used_fallback THEN c.close_price ELSE p.price END AS price
  FROM primary_ p JOIN decision d USING (book) LEFT JOIN last_close c USING (ticker))
"""

PRICE_FALLBACK_SQL = f"""
WITH {_FALLBACK_CTE}
SELECT book, ticker, used_fallback, price FROM final
"""

PRICE_EQUITIES_SQL = f"""
WITH {_FALLBACK_CTE}
SELECT a.row_id, a.book, a.symbol, a.ticker, f.price, f.price IS NOT NULL AS success
FROM active a LEFT JOIN final f ON f.book = a.book AND f.ticker = a.ticker
"""
