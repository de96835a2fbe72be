"""Option legs, contract requests, stored chains and option marks.

Each position carries up to four option legs (short call, short put, long
call, long put) as symbol text. Valid legs decode to contracts; each distinct
contract is requested once, each chain (underlying, expiry) is read once, and
only the latest fetch of a chain counts (greatest ``fetched_at``, then
``fetch_id``). Within that fetch the first listed line (smallest
``quote_row_id``) of a contract wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.columns import not_blank
from tradebook.functions.symbols import decode_occ

# Sections of the option legs and the position columns holding their symbols.
LEG_SECTIONS = [("SC", "sc_symbol"), ("SP", "sp_symbol"), ("LC", "lc_symbol"), ("LP", "lp_symbol")]
# Shorts are marked at the ask (the cost to buy back), longs at the bid.
SHORT_SECTIONS = ["SC", "SP"]

CHAIN = ["underlying", "expiry"]


def leg_symbols(positions: DataFrame) -> DataFrame:
    """One row per non-blank leg symbol: row_id, book, row_pos, section, symbol."""
    legs = F.array(*[F.struct(F.lit(s).alias("section"), F.col(c).alias("symbol"))
                     for s, c in LEG_SECTIONS])
    return (positions.select("row_id", "book", "row_pos", F.inline(legs))
            .where(not_blank("symbol")))


def decoded_legs(positions: DataFrame) -> DataFrame:
    """Every non-blank leg with its decoded contract fields and ``valid``."""
    parts = decode_occ("symbol")
    return leg_symbols(positions).withColumns(parts)


def option_legs(positions: DataFrame) -> DataFrame:
    """One row per valid leg, with its raw text and canonical contract."""
    return (decoded_legs(positions).where(F.col("valid"))
            .select("row_id", "book", "row_pos", "section", "symbol", "occ",
                    "underlying", "expiry", "call_put", "strike"))


def leg_rejects(positions: DataFrame) -> DataFrame:
    """Non-blank leg symbols that are not valid option symbols."""
    return (decoded_legs(positions).where(~F.col("valid"))
            .select("row_id", "book", "row_pos", "section", "symbol"))


def decode_contracts(positions: DataFrame) -> DataFrame:
    """Every distinct non-blank leg text, decoded or rejected."""
    texts = leg_symbols(positions).select("symbol").distinct()
    parts = decode_occ("symbol")
    return texts.select("symbol", parts["valid"].alias("valid"), parts["underlying"].alias("underlying"),
                        parts["expiry"].alias("expiry"), parts["call_put"].alias("call_put"),
                        parts["strike"].alias("strike"), parts["occ"].alias("occ"))


def contract_requests(positions: DataFrame) -> DataFrame:
    """Distinct contracts to quote, with the number of legs needing each."""
    return option_legs(positions).groupBy("occ").agg(F.count(F.lit(1)).alias("rows"))


def requested_contracts(legs: DataFrame) -> DataFrame:
    """Distinct contracts (occ, underlying, expiry) the legs need."""
    return legs.select("occ", "underlying", "expiry").distinct()


def chain_requests(positions: DataFrame) -> DataFrame:
    """Requested contracts grouped by chain, so each chain is read once.

    The contract list of a chain is bounded by the chain's listing.
    """
    return (requested_contracts(option_legs(positions))
            .groupBy(*CHAIN).agg(F.sort_array(F.collect_set("occ")).alias("contracts")))


def chain_union(calls: DataFrame, puts: DataFrame) -> DataFrame:
    """One chain table from a fetch delivered as separate call and put lists.

    Calls come before puts, duplicates are kept and columns may differ
    (missing ones become null); ``call_put`` tags each line. Line order must
    travel in a column (``quote_row_id``), since a union has no row order.
    """
    return (calls.withColumn("call_put", F.lit("C"))
            .unionByName(puts.withColumn("call_put", F.lit("P")), allowMissingColumns=True))


def chain_lines_for(requested: DataFrame, chain: DataFrame) -> DataFrame:
    """Each requested contract with its chain's latest fetch and its line there.

    Only the requested chains are read: their expiries, whose number the
    calendar bounds, prune the partitions of an ingested chain, and all
    contracts of other chains are dropped before the grouping. The scan is
    reduced in every task to one row per contract:
    its latest listing, first line within that fetch. Only these rows move, so
    a chain fetched over and over costs its contracts, not its lines. The
    chain's latest fetch is the greatest of its contracts' listings, and a
    contract counts as listed only when its own latest listing is that fetch.
    ``fetch_id`` is null when the chain was never fetched, ``quote_row_id``
    when the contract is not listed in the chain's latest fetch.
    """
    listing = F.struct("fetched_at", "fetch_id", (-F.col("quote_row_id")).alias("_first"),
                       "quote_row_id", "bid", "ask", "last_price")
    expiries = F.broadcast(requested.select("expiry").distinct())
    wanted = (chain.join(expiries, "expiry", "left_semi")
              .join(requested.select(*CHAIN).distinct(), CHAIN, "left_semi"))
    listed = (wanted.groupBy(*CHAIN, F.col("contract_symbol").alias("occ"))
              .agg(F.max(listing).alias("l")))
    both = (listed.withColumn("wanted", F.lit(False))
            .unionByName(requested.select(*CHAIN, "occ").distinct().withColumn("wanted", F.lit(True)),
                         allowMissingColumns=True)
            .groupBy(*CHAIN, "occ").agg(F.max("l").alias("l"), F.bool_or("wanted").alias("wanted")))
    latest = F.max(F.struct(F.col("l.fetched_at"), F.col("l.fetch_id"))).over(Window.partitionBy(*CHAIN))
    found = both.withColumn("fetch_id", latest["fetch_id"]).where("wanted")
    current = F.col("l.fetch_id") == F.col("fetch_id")
    return found.select(*CHAIN, "occ", "fetch_id",
                        *[F.when(current, F.col(f"l.{c}")).alias(c)
                          for c in ("quote_row_id", "bid", "ask", "last_price")])


def chain_lookup(positions: DataFrame, chain: DataFrame) -> DataFrame:
    """Each requested contract's line: latest fetch of its chain, first listing."""
    found = chain_lines_for(requested_contracts(option_legs(positions)), chain)
    return found.select("occ", "quote_row_id",
                        F.when(F.col("quote_row_id").isNotNull(), F.col("fetch_id")).alias("fetch_id"))


def _side(c: str) -> Column:
    """A quote side that is null, NaN or negative is missing."""
    return F.when(F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0), F.col(c))


def is_missing(c: str) -> Column:
    """Whether a quote side is missing."""
    return _side(c).isNull()


def normalized_sides(bid: str = "bid", ask: str = "ask", last: str = "last_price",
                     *, drop_negative_last: bool = True) -> dict[str, Column]:
    """bid, ask, last_price, has_quote and side_imputed of a quote line.

    With at least one side present the other becomes 0 (and is flagged as
    imputed, since a false ask of 0 would look like a free buy-back); with
    neither, both stay null.
    """
    b, a = _side(bid), _side(ask)
    has_quote = b.isNotNull() | a.isNotNull()
    last_col = F.nanvl(F.col(last), F.lit(None).cast("double"))
    if drop_negative_last:
        last_col = F.when(last_col >= 0, last_col)
    return {
        "bid": F.when(has_quote, F.coalesce(b, F.lit(0.0))),
        "ask": F.when(has_quote, F.coalesce(a, F.lit(0.0))),
        "last_price": last_col,
        "has_quote": has_quote,
        "side_imputed": has_quote & (b.isNull() | a.isNull()),
    }


def normalize_quotes(chain: DataFrame) -> DataFrame:
    """Every chain line with clean sides and one-sided or empty quotes flagged."""
    sides = normalized_sides()
    return chain.select("quote_row_id", "contract_symbol", *[v.alias(k) for k, v in sides.items()])


def quotes_for(requested: DataFrame, chain: DataFrame) -> DataFrame:
    """Normalized quote of every requested contract; none gives has_quote false."""
    found = chain_lines_for(requested, chain)
    sides = normalized_sides()
    return found.select("occ", "quote_row_id", "fetch_id",
                        sides["bid"].alias("bid"), sides["ask"].alias("ask"),
                        sides["last_price"].alias("last_price"),
                        F.coalesce(sides["has_quote"], F.lit(False)).alias("has_quote"),
                        F.coalesce(sides["side_imputed"], F.lit(False)).alias("side_imputed"),
                        _side("bid").alias("raw_bid"), _side("ask").alias("raw_ask"))


def option_quote_lookup(positions: DataFrame, chain: DataFrame) -> DataFrame:
    """Stored-quote source for options: a quote, or none, per requested contract."""
    return (quotes_for(requested_contracts(option_legs(positions)), chain)
            .select("occ", "bid", "ask", "last_price", "has_quote", "side_imputed"))


def quote_sides(positions: DataFrame, chain: DataFrame) -> DataFrame:
    """Ask and bid of every requested contract, null without a quote."""
    return option_quote_lookup(positions, chain).select("occ", "ask", "bid")


def one_sided_quotes(positions: DataFrame, chain: DataFrame) -> DataFrame:
    """Requested contracts whose current line has exactly one side present."""
    q = quotes_for(requested_contracts(option_legs(positions)), chain)
    one = q.where(F.col("raw_bid").isNull() != F.col("raw_ask").isNull())
    return one.select("occ", "quote_row_id",
                      F.when(F.col("raw_bid").isNull(), "bid").otherwise("ask").alias("missing_side"),
                      F.coalesce("raw_bid", "raw_ask").alias("present_price"))


def missing_chain_contracts(positions: DataFrame, chain: DataFrame) -> DataFrame:
    """Legs whose contract the latest fetch of its chain does not list, by section."""
    legs = option_legs(positions)
    found = chain_lines_for(requested_contracts(legs), chain)
    missing = found.where(F.col("quote_row_id").isNull()).select(
        "occ", F.col("fetch_id").isNotNull().alias("chain_exists"))
    return (legs.join(missing, "occ")
            .groupBy("section", "occ")
            .agg(F.count(F.lit(1)).alias("legs"), F.first("chain_exists").alias("chain_exists")))


def leg_outcomes(marks: DataFrame, section: str | None = None) -> DataFrame:
    """Outcomes of one leg type, or of all four with their order SC, SP, LC, LP."""
    if section is not None:
        if section not in dict(LEG_SECTIONS):
            raise ValueError(f"unknown section {section!r}")
        return marks.where(F.col("section") == section)
    order = F.array_position(F.array(*[F.lit(s) for s, _ in LEG_SECTIONS]), F.col("section"))
    return marks.withColumn("section_order", order.cast("int"))


def duplicate_chain_contracts(chain: DataFrame) -> DataFrame:
    """Contracts listed more than once within one fetch, with the winning line."""
    return (chain.groupBy("fetch_id", "contract_symbol")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("quote_row_id").alias("first_quote_row_id"))
            .where(F.col("lines") >= 2))


def price_options(positions: DataFrame, chain: DataFrame,
                  sections: list[str] | None = None) -> DataFrame:
    """One outcome per valid leg: shorts at the ask, longs at the bid.

    Every distinct contract is requested once and every chain read once; the
    prices then fan back out to the legs by an equi-join on the contract.
    ``sections`` limits the legs priced (and so the contracts requested and
    the chains read), e.g. ``["SC"]`` for the short calls alone.
    """
    legs = option_legs(positions)
    if sections is not None:
        legs = legs.where(F.col("section").isin(sections))
    quotes = quotes_for(requested_contracts(legs), chain).select(
        "occ", "bid", "ask", "has_quote", "side_imputed")
    price = F.when(F.col("section").isin(SHORT_SECTIONS), F.col("ask")).otherwise(F.col("bid"))
    return (legs.join(quotes, "occ", "left")
            .select("row_id", "book", "row_pos", "section", "symbol", "occ",
                    price.alias("price"), price.isNotNull().alias("success"),
                    F.coalesce("side_imputed", F.lit(False)).alias("side_imputed")))


# Reference SQL (DuckDB) for the jobs above.

_LEGS_CTE = r"""
legs0 AS (
  SELECT row_id, book, row_pos, 'SC' AS section, sc_symbol AS symbol FROM positions
  UNION ALL SELECT row_id, book, row_pos, 'SP', sp_symbol FROM positions
  UNION ALL SELECT row_id, book, row_pos, 'LC', lc_symbol FROM positions
  UNION ALL SELECT row_id, book, row_pos, 'LP', lp_symbol FROM positions),
legs1 AS (
  SELECT *, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS t
  FROM legs0 WHERE symbol IS NOT NULL AND symbol <> ''),
legs2 AS (
  SELECT *, regexp_full_match(t, '([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})') AS ok,
         regexp_extract(t, '^([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})$', 1) AS root,
         regexp_extract(t, '^([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})$', 2) AS ymd,
         regexp_extract(t, '^([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})$', 3) AS cp,
         regexp_extract(t, '^([A-Z][A-Z0-9]{0,5}) *([0-9]{6})([CP])([0-9]{8})$', 4) AS k
  FROM legs1),
legs3 AS (
  SELECT *, CASE WHEN ok THEN CAST(try_strptime('20' || ymd, '%Y%m%d') AS DATE) END AS expiry
  FROM legs2),
legs_all AS (
  SELECT *, COALESCE(ok AND expiry IS NOT NULL, false) AS valid FROM legs3),
legs AS (
  SELECT row_id, book, row_pos, section, symbol, root || ymd || cp || k AS occ,
         root AS underlying, expiry, cp AS call_put,
         CAST(CAST(k AS DECIMAL(18,4)) / 1000 AS DECIMAL(18,4)) AS strike
  FROM legs_all WHERE valid)
"""

_LINES_CTE = _LEGS_CTE + """,
req AS (SELECT DISTINCT occ, underlying, expiry FROM legs),
latest AS (
  SELECT underlying, expiry, fetch_id FROM (
    SELECT underlying, expiry, fetch_id,
           row_number() OVER (PARTITION BY underlying, expiry
                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM option_chain) WHERE rn = 1),
lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, contract_symbol
                                 ORDER BY quote_row_id) AS rn
    FROM option_chain) WHERE rn = 1),
found AS (
  SELECT r.occ, l.fetch_id AS chain_fetch, ln.fetch_id, ln.quote_row_id,
         CASE WHEN NOT (CAST(ln.bid AS VARCHAR) LIKE '%nan') AND ln.bid >= 0 THEN ln.bid END AS b,
         CASE WHEN NOT (CAST(ln.ask AS VARCHAR) LIKE '%nan') AND ln.ask >= 0 THEN ln.ask END AS a,
         CASE WHEN NOT (CAST(ln.last_price AS VARCHAR) LIKE '%nan') AND ln.last_price >= 0 THEN ln.last_price END AS lp
  FROM req r LEFT JOIN latest l USING (underlying, expiry)
  LEFT JOIN lines ln ON ln.fetch_id = l.fetch_id AND ln.contract_symbol = r.occ),
quotes AS (
  SELECT occ, quote_row_id, fetch_id, chain_fetch, b, a,
         CASE WHEN b IS NOT NULL OR a IS NOT NULL THEN COALESCE(b, 0.0) END AS bid,
         CASE WHEN b IS NOT NULL OR a IS NOT NULL THEN COALESCE(a, 0.0) END AS ask,
         lp AS last_price,
         (b IS NOT NULL OR a IS NOT NULL) AS has_quote,
         ((b IS NOT NULL OR a IS NOT NULL) AND (b IS NULL OR a IS NULL)) AS side_imputed
  FROM found)
"""

OPTION_LEGS_SQL = f"""
WITH {_LEGS_CTE}
SELECT row_id, book, row_pos, section, symbol, occ FROM legs
"""

DECODE_CONTRACTS_SQL = f"""
WITH {_LEGS_CTE}
SELECT DISTINCT symbol, valid,
       CASE WHEN valid THEN root END AS underlying, CASE WHEN valid THEN expiry END AS expiry,
       CASE WHEN valid THEN cp END AS call_put,
       CASE WHEN valid THEN CAST(CAST(k AS DECIMAL(18,4)) / 1000 AS DECIMAL(18,4)) END AS strike,
       CASE WHEN valid THEN root || ymd || cp || k END AS occ
FROM legs_all
"""

CONTRACT_REQUESTS_SQL = f"""
WITH {_LEGS_CTE}
SELECT occ, count(*) AS rows FROM legs GROUP BY occ
"""

CHAIN_REQUESTS_SQL = f"""
WITH {_LEGS_CTE}
SELECT underlying, expiry, list(DISTINCT occ ORDER BY occ) AS contracts
FROM legs GROUP BY underlying, expiry
"""

CHAIN_LOOKUP_SQL = f"""
WITH {_LINES_CTE}
SELECT occ, quote_row_id, fetch_id FROM found
"""

NORMALIZE_QUOTES_SQL = """
WITH s AS (
  SELECT quote_row_id, contract_symbol,
         CASE WHEN NOT (CAST(bid AS VARCHAR) LIKE '%nan') AND bid >= 0 THEN bid END AS b,
         CASE WHEN NOT (CAST(ask AS VARCHAR) LIKE '%nan') AND ask >= 0 THEN ask END AS a,
         CASE WHEN NOT (CAST(last_price AS VARCHAR) LIKE '%nan') AND last_price >= 0 THEN last_price END AS lp
  FROM option_chain)
SELECT quote_row_id, contract_symbol,
       CASE WHEN b IS NOT NULL OR a IS NOT NULL THEN COALESCE(b, 0.0) END AS bid,
       CASE WHEN b IS NOT NULL OR a IS NOT NULL THEN COALESCE(a, 0.0) END AS ask,
       lp AS last_price, (b IS NOT NULL OR a IS NOT NULL) AS has_quote,
       ((b IS NOT NULL OR a IS NOT NULL) AND (b IS NULL OR a IS NULL)) AS side_imputed
FROM s
"""

OPTION_QUOTE_LOOKUP_SQL = f"""
WITH {_LINES_CTE}
SELECT occ, bid, ask, last_price, has_quote, side_imputed FROM quotes
"""

QUOTE_SIDES_SQL = f"""
WITH {_LINES_CTE}
SELECT occ, ask, bid FROM quotes
"""

ONE_SIDED_QUOTES_SQL = f"""
WITH {_LINES_CTE}
SELECT occ, quote_row_id, CASE WHEN b IS NULL THEN 'bid' ELSE 'ask' END AS missing_side,
       COALESCE(b, a) AS present_price
FROM quotes WHERE (b IS NULL) <> (a IS NULL)
"""

MISSING_CHAIN_CONTRACTS_SQL = f"""
WITH {_LINES_CTE}
SELECT g.section, g.occ, count(*) AS legs, bool_or(q.chain_fetch IS NOT NULL) AS chain_exists
FROM legs g JOIN quotes q USING (occ)
WHERE q.quote_row_id IS NULL
GROUP BY g.section, g.occ
"""

DUPLICATE_CHAIN_CONTRACTS_SQL = """
SELECT fetch_id, contract_symbol, count(*) AS lines, min(quote_row_id) AS first_quote_row_id
FROM option_chain GROUP BY fetch_id, contract_symbol HAVING count(*) >= 2
"""

_PRICED_CTE = _LINES_CTE + """,
priced AS (
  SELECT g.row_id, g.book, g.row_pos, g.section, g.symbol, g.occ,
         CASE WHEN g.section IN ('SC', 'SP') THEN q.ask ELSE q.bid END AS price,
         COALESCE(q.side_imputed, false) AS side_imputed
  FROM legs g LEFT JOIN quotes q USING (occ))
"""

PRICE_OPTIONS_SQL = f"""
WITH {_PRICED_CTE}
SELECT row_id, section, symbol, occ, price, price IS NOT NULL AS success, side_imputed
FROM priced
"""
