"""Filters and aggregates over the trade-leg ledger.

A campaign is the legs sharing ``(book, symbol, campaign_id)``. A leg is
closed only when its marker is exactly ``'Y'``: null, ``''``, ``'y'``,
``'Y '`` and ``'N'`` are all open. Symbols compare exactly, so ``'ABC'`` and
``'ABC '`` are different symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions.text import premium_of

CAMPAIGN = ["book", "symbol", "campaign_id"]


def is_closed() -> Column:
    """The leg's marker is exactly 'Y'."""
    return F.col("is_closed").eqNullSafe("Y")


def is_open() -> Column:
    """Anything but an exact 'Y' marker (null included)."""
    return ~F.col("is_closed").eqNullSafe("Y")


def open_legs(ledger: DataFrame) -> DataFrame:
    """Open legs with their parsed entry premium."""
    return (ledger.where(is_open())
            .select("leg_id", "book", "symbol", "campaign_id", "leg_type", "exp_date",
                    "strike_price", premium_of("entry_trade").alias("premium")))


def closed_legs(ledger: DataFrame) -> DataFrame:
    """Legs whose marker is exactly 'Y', with how they were closed."""
    return (ledger.where(is_closed())
            .select("leg_id", "book", "symbol", "campaign_id", "leg_type",
                    "exit_trigger", "exit_trade", "exit_fill_time"))


def legs_by_type(ledger: DataFrame, leg_type: str) -> DataFrame:
    """Legs of one type (SC, SP, LC, LP, LNG), compared exactly."""
    return ledger.where(F.col("leg_type") == leg_type)


def entry_premiums(ledger: DataFrame) -> DataFrame:
    """Every leg's entry premium: the last plain number in its entry text, else 0."""
    return ledger.select("leg_id", "entry_trade", premium_of("entry_trade").alias("premium"))


def campaign_leg_counts(ledger: DataFrame) -> DataFrame:
    """Legs, open legs and closed legs per campaign and leg type."""
    return (ledger.where(F.col("campaign_id").isNotNull())
            .groupBy(*CAMPAIGN, "leg_type")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.count_if(is_open()).alias("open_legs"),
                 F.count_if(is_closed()).alias("closed_legs")))


def latest_campaign(ledger: DataFrame) -> DataFrame:
    """Highest campaign id per book and symbol over all legs, open or closed."""
    return (ledger.groupBy("book", "symbol")
            .agg(F.max("campaign_id").alias("max_campaign_id"),
                 F.count(F.lit(1)).alias("legs"))
            .where(F.col("max_campaign_id").isNotNull()))


def open_short_calls_by_expiry(ledger: DataFrame) -> DataFrame:
    """Open short-call exposure per book and expiry: legs, contracts, symbols."""
    return (ledger.where((F.col("leg_type") == "SC") & is_open())
            .groupBy("book", "exp_date")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("long").alias("contracts"),
                 F.count_distinct("symbol").alias("symbols")))


def trade_lookup(ledger: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legs of the campaigns in ``keys`` (book, symbol, optional campaign_id).

    Returns the matching legs (a semi-join) and the keys with no leg (an
    anti-join), so a batch of lookups reports its misses instead of failing
    one at a time.
    """
    on = [c for c in CAMPAIGN if c in keys.columns]
    found = ledger.join(keys.select(*on).distinct(), on, "left_semi")
    missing = keys.join(ledger.select(*on), on, "left_anti")
    return found, missing


# Reference SQL (DuckDB) for the jobs above.

OPEN_LEGS_SQL = r"""
SELECT leg_id, book, symbol, campaign_id, leg_type, exp_date, strike_price,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(entry_trade,
           '(?s)^(?:.*\s)?([+-]?[0-9]+(?:\.[0-9]+)?)(?:\s.*)?$', 1), '') AS DECIMAL(18,4)),
           0)::DECIMAL(18,4) AS premium
FROM ledger
WHERE is_closed IS DISTINCT FROM 'Y'
"""

CLOSED_LEGS_SQL = """
SELECT leg_id, book, symbol, campaign_id, leg_type, exit_trigger, exit_trade, exit_fill_time
FROM ledger
WHERE is_closed = 'Y'
"""

CAMPAIGN_LEG_COUNTS_SQL = """
SELECT book, symbol, campaign_id, leg_type, count(*) AS legs,
       count(*) FILTER (WHERE is_closed IS DISTINCT FROM 'Y') AS open_legs,
       count(*) FILTER (WHERE is_closed = 'Y') AS closed_legs
FROM ledger
WHERE campaign_id IS NOT NULL
GROUP BY book, symbol, campaign_id, leg_type
"""

ENTRY_PREMIUMS_SQL = r"""
SELECT leg_id, entry_trade,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(entry_trade,
           '(?s)^(?:.*\s)?([+-]?[0-9]+(?:\.[0-9]+)?)(?:\s.*)?$', 1), '') AS DECIMAL(18,4)),
           0)::DECIMAL(18,4) AS premium
FROM ledger
"""

LATEST_CAMPAIGN_SQL = """
SELECT book, symbol, max(campaign_id) AS max_campaign_id, count(*) AS legs
FROM ledger
GROUP BY book, symbol
HAVING max(campaign_id) IS NOT NULL
"""

OPEN_SHORT_CALLS_BY_EXPIRY_SQL = """
SELECT book, exp_date, count(*) AS legs, sum(COALESCE(qty, 0))::BIGINT AS contracts,
       count(DISTINCT symbol) AS symbols
FROM ledger
WHERE leg_type = 'SC' AND is_closed IS DISTINCT FROM 'Y'
GROUP BY book, exp_date
"""
