"""Expiry close-out: match expired short calls to open ledger legs, close and clear.

Each expired short call (DTE <= 0, zero intrinsic value, an expiry on the
sheet) resolves to a ledger campaign. Rows are processed in sheet order and a
leg closed for one row is unavailable to later rows, so matching is a fold.
Rows only compete with rows of the same campaign (candidates come from one
campaign, and closing a leg changes no campaign), so the fold runs per
campaign, in parallel across campaigns.

Statuses, first that applies:

* ``bad_symbol``, ``unknown_trade`` -- from campaign resolution (abort class)
* ``no_open_leg``      -- no unused open short-call leg left (skip)
* ``ambiguous``        -- not a tranche and several legs left (abort class)
* ``closed``           -- not a tranche and exactly one leg left
* ``no_expiry_match``  -- tranche, no leg with the row's expiry (skip)
* ``no_strike_match``  -- tranche, none with its expiry and strike (skip)
* ``missing_premium``  -- tranche, several candidates, no book price (abort class)
* ``closed``           -- tranche: the only candidate, or the premium closest to
  the book price, ties to the first ledger row

Abort-class rows change nothing; callers may fail a strict run on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions.text import premium_of
from tradebook.functions.time import market_close
from tradebook.operators.campaigns import resolve_campaigns
from tradebook.operators.ledger import is_open
from tradebook.operators.positions import (SHORT_CALL_DETAIL_COLUMNS, assigned_short_calls,
                                           clear_short_calls, expired_short_calls)

ABORT_STATUSES = ["bad_symbol", "unknown_trade", "ambiguous", "missing_premium"]

_OUT_TYPE = ("array<struct<row_id:bigint,row_pos:bigint,symbol:string,status:string,"
             "leg_id:bigint,sc_exp_date:date,last_price:double>>")


def expiring_rows(positions: DataFrame) -> DataFrame:
    """Expired short calls that still carry their expiry (a cleared row never returns)."""
    return expired_short_calls(positions).where(F.col("sc_exp_date").isNotNull())


def _fold_step(legs):
    def step(acc, x):
        avail = F.filter(legs, lambda l: ~F.array_contains(acc["used"], l["leg_id"]))
        n = F.size(avail)
        m1 = F.filter(avail, lambda l: l["exp_date"] == x["sc_exp_date"])
        m2 = F.filter(m1, lambda l: l["strike_price"] == x["sc_strike_price"])
        nearest = F.array_min(F.transform(m2, lambda l: F.struct(
            F.abs(l["premium"] - x["book_price"]).alias("d"), l["row_pos"].alias("p"),
            l["leg_id"].alias("id"))))
        tranche = x["has_tranches"]
        status = (F.when(x["status"] != "ok", x["status"])
                  .when(n == 0, "no_open_leg")
                  .when(~tranche & (n > 1), "ambiguous")
                  .when(~tranche, "closed")
                  .when(F.size(m1) == 0, "no_expiry_match")
                  .when(F.size(m2) == 0, "no_strike_match")
                  .when(F.size(m2) == 1, "closed")
                  .when(x["book_price"].isNull(), "missing_premium")
                  .otherwise("closed"))
        chosen = (F.when(~tranche & (n == 1), F.get(avail, 0)["leg_id"])
                  .when(tranche & (F.size(m2) == 1), F.get(m2, 0)["leg_id"])
                  .when(tranche & (F.size(m2) > 1) & x["book_price"].isNotNull(), nearest["id"]))
        closed = status == "closed"
        used = F.when(closed, F.array_append(acc["used"], chosen)).otherwise(acc["used"])
        out = F.array_append(acc["out"], F.struct(
            x["row_id"].alias("row_id"), x["row_pos"].alias("row_pos"),
            x["symbol"].alias("symbol"), status.alias("status"),
            F.when(closed, chosen).alias("leg_id"), x["sc_exp_date"].alias("sc_exp_date"),
            x["last_price"].alias("last_price")))
        return F.struct(used.alias("used"), out.alias("out"))
    return step


def assigned_rows(positions: DataFrame) -> DataFrame:
    """Short calls that expired in the money and still carry their expiry."""
    return assigned_short_calls(positions).where(F.col("sc_exp_date").isNotNull())


def close_out(positions: DataFrame, ledger: DataFrame,
              scope: Callable[[DataFrame], DataFrame] = expiring_rows) -> DataFrame:
    """Audit table: one row per expiring row with its status and closed leg.

    ``scope`` picks the rows, those that expired worthless or (with
    :func:`assigned_rows`) in the money.

    Columns: row_id, book, row_pos, symbol, ticker, campaign_id, status,
    leg_id, sc_exp_date, last_price. Each campaign's expiring rows and open
    short-call legs become two arrays ordered by sheet and ledger position;
    the fold walks the rows carrying the legs already used. A campaign of
    tranche rows only is split by expiry and strike first, as such a row takes
    a leg of its own expiry and strike or none; so even one huge campaign is
    matched by many tasks. Rows whose campaign did not resolve form groups of
    their own (keyed by row_id) and pass through with their status. Only
    campaigns with an expiring row gather their legs.
    """
    rows = scope(positions)
    resolved = resolve_campaigns(rows, ledger, carry=(
        "sc_exp_date", "sc_strike_price", "sc_book_price", "last_price"))
    ok = F.col("status") == "ok"
    campaign = ["book", "ticker", "campaign_id"]
    kinds = resolved.where(ok).groupBy(*campaign).agg(F.bool_and("has_tranches").alias("split"))
    part = lambda expiry, strike: {"part_expiry": F.when(F.col("split"), F.col(expiry)),
                                   "part_strike": F.when(F.col("split"), F.col(strike))}
    row_lists = (resolved.join(kinds, campaign, "left")
                 .withColumn("_solo", F.when(~ok, F.col("row_id")))
                 .withColumns(part("sc_exp_date", "sc_strike_price"))
                 .groupBy(*campaign, "_solo", "split", "part_expiry", "part_strike")
                 .agg(F.sort_array(F.collect_list(F.struct(
                     "row_pos", "row_id", "symbol", "status", "has_tranches", "sc_exp_date",
                     "sc_strike_price",
                     F.col("sc_book_price").try_cast("decimal(18,4)").alias("book_price"),
                     "last_price"))).alias("rows")))
    legs = (ledger.where((F.col("leg_type") == "SC") & is_open())
            .select("book", F.col("symbol").alias("ticker"), "campaign_id", "row_pos", "leg_id",
                    "exp_date", "strike_price", premium_of("entry_trade").alias("premium"))
            .join(kinds, campaign))
    leg_lists = (legs.withColumns(part("exp_date", "strike_price"))
                 .groupBy(*campaign, "part_expiry", "part_strike")
                 .agg(F.sort_array(F.collect_list(F.struct(
                     "row_pos", "leg_id", "exp_date", "strike_price", "premium"))).alias("legs")))
    same_part = [row_lists[c].eqNullSafe(leg_lists[c]) for c in ("part_expiry", "part_strike")]
    grouped = row_lists.join(leg_lists, [*[row_lists[c] == leg_lists[c] for c in campaign], *same_part], "left")
    legs_col = F.coalesce(F.col("legs"), F.array().cast(leg_lists.schema["legs"].dataType))
    init = F.struct(F.array().cast("array<bigint>").alias("used"),
                    F.array().cast(_OUT_TYPE).alias("out"))
    folded = grouped.select(*[row_lists[c] for c in campaign], "split", F.explode(
        F.aggregate("rows", init, _fold_step(legs_col))["out"]).alias("o")).select(
        "o.row_id", "book", "o.row_pos", "o.symbol", "ticker", "campaign_id",
        "o.status", "o.leg_id", "o.sc_exp_date", "o.last_price", "split")
    return _with_reasons(folded, legs, campaign)


def _with_reasons(folded: DataFrame, legs: DataFrame, campaign: list[str]) -> DataFrame:
    """Tell the unmatched rows of split campaigns why: a part knows nothing of the campaign's other legs.

    No leg is left for a row if as many rows have closed one as there are legs,
    all of them before it; so sums and last places will do, of the campaign
    and of each expiry in it.
    """
    place = F.struct("row_pos", "row_id")
    closed = (folded.where(F.col("split") & (F.col("status") == "closed"))
              .groupBy(*campaign, "sc_exp_date").agg(F.count(F.lit(1)).alias("used"), F.max(place).alias("last")))
    of_expiry = (legs.where("split").groupBy(*campaign, F.col("exp_date").alias("sc_exp_date"))
                 .agg(F.count(F.lit(1)).alias("legs")).join(closed, [*campaign, "sc_exp_date"], "left"))
    of_campaign = of_expiry.groupBy(*campaign).agg(
        F.sum("legs").alias("all_legs"), F.sum("used").alias("all_used"), F.max("last").alias("all_last"))
    none_left = lambda legs, used, last: F.col(legs).isNull() | F.coalesce(
        (F.col(used) == F.col(legs)) & (F.col(last) < place), F.lit(False))
    unmatched = F.coalesce("split", F.lit(False)) & ~F.col("status").isin("closed", "missing_premium")
    reason = (F.when(~unmatched, F.col("status"))
              .when(none_left("all_legs", "all_used", "all_last"), "no_open_leg")
              .when(none_left("legs", "used", "last"), "no_expiry_match")
              .otherwise("no_strike_match"))
    return (folded.join(of_campaign, campaign, "left").join(of_expiry, [*campaign, "sc_exp_date"], "left")
            .withColumn("status", reason)
            .select("row_id", "book", "row_pos", "symbol", "ticker", "campaign_id", "status", "leg_id",
                    "sc_exp_date", "last_price"))


def status_counts(audit: DataFrame) -> DataFrame:
    """Expiring rows per book and close-out status."""
    return audit.groupBy("book", "status").agg(F.count(F.lit(1)).alias("rows"))


def exit_values(event: str) -> dict[str, Column]:
    """The exit values that a row of the audit gives its leg.

    The exit trade is the event, the price the underlying's last one, and the
    fill time 16:00 New York on the expiry.
    """
    return {"exit_trigger": F.lit("OPEX"), "exit_trade": F.initcap(F.lit(event)),
            "exit_und_price": F.col("last_price"), "exit_fill_time": market_close("sc_exp_date")}


def close_legs(ledger: DataFrame, audit: DataFrame, event: str = "Expiration") -> DataFrame:
    """The ledger with every leg that the audit matched closed: is_closed 'Y' and its exit values."""
    exits = exit_values(event)
    closes = (audit.where(F.col("status") == "closed")
              .select("leg_id", F.lit(True).alias("_hit"), *[v.alias(f"_{c}") for c, v in exits.items()]))
    out = ledger.join(closes, "leg_id", "left")
    hit = F.col("_hit").isNotNull()
    return (out.withColumn("is_closed", F.when(hit, F.lit("Y")).otherwise(F.col("is_closed")))
            .withColumns({c: F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)) for c in exits})
            .select(*ledger.columns))


def clear_closed(positions: DataFrame, audit: DataFrame) -> DataFrame:
    """Positions with the short-call details of closed rows cleared."""
    return clear_short_calls(positions, audit.where(F.col("status") == "closed").select("row_id"))


# Reference SQL (DuckDB): the close-out as a recursive walk over each
# campaign's expiring rows in sheet order, carrying the list of used legs.

_WALK = r"""
ex@ AS (
  SELECT r.row_id, r.book, r.row_pos, r.symbol, r.ticker, r.campaign_id, r.has_tranches,
         r.status AS status0, p.sc_exp_date, p.sc_strike_price, p.last_price,
         TRY_CAST(p.sc_book_price AS DECIMAL(18,4)) AS book_price
  FROM r JOIN positions p USING (row_id)
  WHERE p.sc_dte <= 0 AND p.sc_intrinsic_value @matched 0
    AND CAST(p.sc_intrinsic_value AS VARCHAR) NOT LIKE '%nan' AND p.sc_exp_date IS NOT NULL),
okrows@ AS (
  SELECT *, row_number() OVER (PARTITION BY book, ticker, campaign_id ORDER BY row_pos) AS k
  FROM ex@ WHERE status0 = 'ok'),
legs@ AS (
  SELECT book, symbol AS ticker, campaign_id,
         list({'row_pos': row_pos, 'leg_id': leg_id, 'exp_date': exp_date,
               'strike': CASE WHEN CAST(strike_price AS VARCHAR) NOT LIKE '%nan' THEN strike_price END,
               'premium': COALESCE(TRY_CAST(NULLIF(regexp_extract(entry_trade,
                   '(?s)^(?:.*\s)?([+-]?[0-9]+(?:\.[0-9]+)?)(?:\s.*)?$', 1), '') AS DECIMAL(18,4)),
                   0)::DECIMAL(18,4)} ORDER BY row_pos) AS legs
  FROM ledger
  WHERE leg_type = 'SC' AND is_closed IS DISTINCT FROM 'Y' AND campaign_id IS NOT NULL @unused
  GROUP BY book, symbol, campaign_id),
walk@ AS (
  SELECT DISTINCT book, ticker, campaign_id, 0::BIGINT AS k, []::BIGINT[] AS used,
         NULL::BIGINT AS row_id, NULL::VARCHAR AS status, NULL::BIGINT AS leg_id
  FROM okrows@
  UNION ALL
  SELECT w.book, w.ticker, w.campaign_id, w.k + 1,
         CASE WHEN s.status = 'closed' THEN list_append(w.used, s.leg) ELSE w.used END,
         o.row_id, s.status, CASE WHEN s.status = 'closed' THEN s.leg END
  FROM walk@ w
  JOIN okrows@ o ON o.book = w.book AND o.ticker = w.ticker AND o.campaign_id = w.campaign_id
               AND o.k = w.k + 1
  LEFT JOIN legs@ g ON g.book = w.book AND g.ticker = w.ticker AND g.campaign_id = w.campaign_id,
  LATERAL (SELECT list_filter(COALESCE(g.legs, []), lambda l: NOT list_contains(w.used, l.leg_id))
                  AS avail) a,
  LATERAL (SELECT list_filter(a.avail, lambda l: l.exp_date = o.sc_exp_date) AS m1) b,
  LATERAL (SELECT list_filter(b.m1, lambda l: l.strike = o.sc_strike_price) AS m2) c,
  LATERAL (SELECT
    CASE WHEN len(a.avail) = 0 THEN 'no_open_leg'
         WHEN NOT o.has_tranches AND len(a.avail) > 1 THEN 'ambiguous'
         WHEN NOT o.has_tranches THEN 'closed'
         WHEN len(b.m1) = 0 THEN 'no_expiry_match'
         WHEN len(c.m2) = 0 THEN 'no_strike_match'
         WHEN len(c.m2) = 1 THEN 'closed'
         WHEN o.book_price IS NULL THEN 'missing_premium'
         ELSE 'closed' END AS status,
    CASE WHEN NOT o.has_tranches AND len(a.avail) = 1 THEN a.avail[1].leg_id
         WHEN o.has_tranches AND len(c.m2) = 1 THEN c.m2[1].leg_id
         WHEN o.has_tranches AND len(c.m2) > 1 AND o.book_price IS NOT NULL THEN
           list_sort(list_transform(c.m2, lambda l: {'d': abs(l.premium - o.book_price),
                                               'p': l.row_pos, 'id': l.leg_id}))[1].id
    END AS leg) s),
audit@ AS (
  SELECT e.row_id, e.book, e.row_pos, e.symbol, e.ticker, e.campaign_id,
         COALESCE(w.status, e.status0) AS status, w.leg_id, e.sc_exp_date, e.last_price
  FROM ex@ e LEFT JOIN walk@ w ON w.row_id = e.row_id AND w.k > 0)
"""


def _walk_cte(suffix: str = "", matched: str = "=", unused: str = "") -> str:
    """The walk over rows whose intrinsic value is ``matched`` against 0, with the legs left by ``unused``."""
    return _WALK.replace("@matched", matched).replace("@unused", unused).replace("@", suffix)


def _audit_cte() -> str:
    from tradebook.operators.campaigns import _RESOLVED_CTE
    return f"{_RESOLVED_CTE},{_walk_cte()}"


def _ledger_cols() -> str:
    from tradebook.sources.tables import schema_of
    closed = {"is_closed": "'Y'", "exit_trigger": "'OPEX'", "exit_trade": "'Expiration'",
              "exit_und_price": "a.last_price",
              "exit_fill_time": "timezone('America/New_York', CAST(a.sc_exp_date AS TIMESTAMP) "
                                "+ INTERVAL 16 HOUR)"}
    return ", ".join(f"CASE WHEN a.leg_id IS NOT NULL THEN {closed[n]} ELSE l.{n} END AS {n}"
                     if n in closed else f"l.{n}" for n in schema_of("ledger").fieldNames())


CLOSE_EXPIRED_SHORT_CALLS_SQL = f"""
WITH RECURSIVE {_audit_cte()}
SELECT row_id, book, symbol, campaign_id, status, leg_id FROM audit
"""

CLOSE_OUT_STATUS_COUNTS_SQL = f"""
WITH RECURSIVE {_audit_cte()}
SELECT book, status, count(*) AS rows FROM audit GROUP BY book, status
"""

CLEAR_CLOSED_SHORT_CALLS_SQL = f"""
WITH RECURSIVE {_audit_cte()},
hit AS (SELECT row_id FROM audit WHERE status = 'closed')
SELECT p.row_id, p.sc_symbol,
       {", ".join(f"CASE WHEN h.row_id IS NULL THEN p.{c} END AS {c}" for c in SHORT_CALL_DETAIL_COLUMNS)},
       p.sc_dte, p.sc_intrinsic_value
FROM positions p LEFT JOIN hit h USING (row_id)
"""

CLOSE_OUT_LEDGER_SQL = f"""
WITH RECURSIVE {_audit_cte()},
a AS (SELECT leg_id, last_price, sc_exp_date FROM audit WHERE status = 'closed')
SELECT {_ledger_cols()}
FROM ledger l LEFT JOIN a USING (leg_id)
"""

_ASSIGNED_CTE = _walk_cte("_assigned", ">", "AND leg_id NOT IN (SELECT leg_id FROM audit WHERE status = 'closed')")

CLOSE_ASSIGNED_SHORT_CALLS_SQL = f"""
WITH RECURSIVE {_audit_cte()},{_ASSIGNED_CTE}
SELECT row_id, book, campaign_id, status, leg_id,
       CASE WHEN status = 'closed' THEN 'OPEX' END AS exit_trigger,
       CASE WHEN status = 'closed' THEN 'Assignment' END AS exit_trade,
       CASE WHEN status = 'closed' AND CAST(last_price AS VARCHAR) NOT LIKE '%nan' THEN last_price END AS exit_und_price,
       CASE WHEN status = 'closed' THEN timezone('America/New_York', CAST(sc_exp_date AS TIMESTAMP)
            + INTERVAL 16 HOUR) END AS exit_fill_time
FROM audit_assigned
"""

UNCLOSED_SHORT_CALLS_SQL = f"""
WITH RECURSIVE {_audit_cte()},{_ASSIGNED_CTE}
SELECT row_id, book, row_pos, symbol, status FROM audit WHERE status <> 'closed'
UNION ALL SELECT row_id, book, row_pos, symbol, status FROM audit_assigned WHERE status <> 'closed'
"""
