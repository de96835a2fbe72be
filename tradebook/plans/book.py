"""Jobs that change the book: cell edits, buy-back screens and the expiry close-out."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions.columns import exact_price, strip_ws
from tradebook.operators import buyback, calendar, closeout, edits, options
from tradebook.plans.common import AS_OF, positions_of, table
from tradebook.plans.exports import apply_exported_prices
from tradebook.session import work_dir
from tradebook.sources import versions
from tradebook.sources.tables import nan_free, read_path

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


# -- cell edits ---------------------------------------------------------------

def edit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits of the feed that cannot be applied, with the first reason."""
    return edits.edit_rejects(table(spark, data_dir, "position_edits"),
                              table(spark, data_dir, "positions", clean=False))


def apply_position_edits(spark: SparkSession, data_dir: str, *, positions_path: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Validate the edit feed, write the rejects, then the merged positions version."""
    root = out_dir or work_dir(spark, "tradebook", "apply_position_edits")
    positions = positions_of(spark, data_dir, positions_path)
    checked_path = versions.write_version(
        edits.checked_edits(table(spark, data_dir, "position_edits"), positions),
        f"{root}/edit_checks")
    checked = spark.read.parquet(checked_path)
    versions.write_version(checked.where(F.col("reason").isNotNull())
                           .select("edit_id", "book", "column_name", "reason"),
                           f"{root}/edit_rejects")
    merged = edits.apply_winners(positions, edits.winning_edits(checked))
    path = versions.write_version(merged, f"{root}/versions")
    return spark.read.parquet(path)


# -- calendar -------------------------------------------------------------------

def last_trading_days(spark: SparkSession, data_dir: str, *, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar days with their trading flag and last trading day."""
    return calendar.last_trading_days(spark, table(spark, data_dir, "market_holidays"), start, end)


def exit_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """16:00 New York on every short-call expiry held, as a UTC instant."""
    return calendar.exit_fill_times(table(spark, data_dir, "positions"))


# -- buy-back screens -------------------------------------------------------------

def screen_buybacks(spark: SparkSession, data_dir: str, *, as_of: dt.date = AS_OF,
                    positions_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Screen every short call and write the buy-back limits into a new positions version."""
    root = out_dir or work_dir(spark, "tradebook", "screen_buybacks")
    positions = positions_of(spark, data_dir, positions_path, clean=True)
    screened_path = versions.write_version(
        buyback.screen_buybacks(positions, table(spark, data_dir, "market_holidays"), as_of)
        .select("row_id", "cutoff_time", "max_buyback", "should_buy_back", "error"),
        f"{root}/buyback_screens")
    screened = spark.read.parquet(screened_path)
    versions.write_version(
        buyback.write_cutoffs(positions_of(spark, data_dir, positions_path), screened),
        f"{root}/versions")
    return screened


def buyback_after_repricing(spark: SparkSession, data_dir: str, *,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """The buy-back screen with short-call asks priced from the stored chains."""
    positions = table(spark, data_dir, "positions")
    short_calls = options.price_options(positions, table(spark, data_dir, "option_chain"), ["SC"])
    return (buyback.buyback_after_repricing(positions, short_calls,
                                            table(spark, data_dir, "market_holidays"), as_of)
            .select("row_id", "ask", "ask_source", "cutoff_time", "max_buyback",
                    "should_buy_back", "error"))


def buyback_with_overrides(spark: SparkSession, data_dir: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """The repriced buy-back screen where an ask that someone has typed in overrides all others."""
    positions = table(spark, data_dir, "positions")
    checked = edits.checked_edits(table(spark, data_dir, "position_edits"), positions)
    typed = (edits.winning_edits(checked.where(F.col("column_name") == "sc_current_ask"))
             .select("row_id", strip_ws("value").try_cast("double").alias("typed")))
    override = F.when((F.col("typed") > 0) & ~F.isnan("typed"), F.col("typed"))
    short_calls = options.price_options(positions, table(spark, data_dir, "option_chain"), ["SC"])
    rows = positions.join(typed.select("row_id", override.alias("ask_override")), "row_id", "left")
    screened = buyback.buyback_after_repricing(rows, short_calls, table(spark, data_dir, "market_holidays"),
                                               as_of, override="ask_override")
    by_hand = F.col("ask_override").isNotNull()
    # As decimals, so that an ask of 0.07 is at the limit of 20% of 0.35. What
    # is too large for a decimal, such as infinity, is compared as it is.
    ask, limit = F.coalesce("ask_override", "ask"), F.col("max_buyback")
    at_limit = F.coalesce(exact_price(ask) <= exact_price(limit), ask <= limit)
    return screened.select("row_id", "ask_override", F.coalesce("ask_override", "ask").alias("ask"),
                           F.when(by_hand, "override").otherwise(F.col("ask_source")).alias("ask_source"),
                           "cutoff_time", "max_buyback", at_limit.alias("should_buy_back"), "error")


# -- expiry close-out ---------------------------------------------------------------

def _audit(spark: SparkSession, data_dir: str, positions_path: str | None = None) -> DataFrame:
    return closeout.close_out(positions_of(spark, data_dir, positions_path, clean=True),
                              table(spark, data_dir, "ledger"))


def close_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expiring short call, its close-out status and closed leg (no writes)."""
    return _audit(spark, data_dir).select("row_id", "book", "campaign_id", "status", "leg_id")


def close_expired_short_calls(spark: SparkSession, data_dir: str, *, strict: bool = False,
                              positions_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the close-out: write the audit, then the new ledger and positions versions.

    Both new tables derive from one written audit table, so they agree even
    if an executor is lost mid-run. With ``strict`` the run stops before
    writing any table when a row has an abort-class status.
    """
    root = out_dir or work_dir(spark, "tradebook", "close_out")
    audit_path = versions.write_version(_audit(spark, data_dir, positions_path), f"{root}/audit")
    audit = spark.read.parquet(audit_path)
    if strict and audit.where(F.col("status").isin(closeout.ABORT_STATUSES)).limit(1).count():
        raise RuntimeError(f"close-out has rows that need attention; see {audit_path}")
    versions.write_version(
        closeout.close_legs(table(spark, data_dir, "ledger", clean=False), audit),
        f"{root}/ledger")
    versions.write_version(
        closeout.clear_closed(positions_of(spark, data_dir, positions_path), audit),
        f"{root}/positions")
    return audit.select("row_id", "book", "symbol", "campaign_id", "status", "leg_id")


def close_assigned_short_calls(spark: SparkSession, data_dir: str, *, strict: bool = False,
                               out_dir: str | None = None) -> DataFrame:
    """Close the short calls that expired in the money: their legs end as assigned.

    The close-out of worthless calls runs first, and this one builds on the
    ledger and positions that it has written, so no leg is closed twice. The
    returned audit has each row's status and its leg's new exit values. With
    ``strict`` the run stops before it changes a table when a row has an
    abort-class status.
    """
    root = out_dir or work_dir(spark, "tradebook", "close_assigned", uuid.uuid4().hex)
    close_expired_short_calls(spark, data_dir, strict=strict, out_dir=f"{root}/expired")
    ledger = read_path(spark, versions.latest_version(spark, f"{root}/expired/ledger"), "ledger", clean=False)
    before = versions.latest_version(spark, f"{root}/expired/positions")
    audit_path = versions.write_version(
        closeout.close_out(positions_of(spark, data_dir, before, clean=True), nan_free(ledger), closeout.assigned_rows),
        f"{root}/audit")
    audit = spark.read.parquet(audit_path)
    if strict and audit.where(F.col("status").isin(closeout.ABORT_STATUSES)).limit(1).count():
        raise RuntimeError(f"assigned calls have rows that need attention; see {audit_path}")
    versions.write_version(closeout.close_legs(ledger, audit, "Assignment"), f"{root}/ledger")
    versions.write_version(closeout.clear_closed(positions_of(spark, data_dir, before), audit), f"{root}/positions")
    exits = closeout.exit_values("Assignment")
    return audit.select("row_id", "book", "campaign_id", "status", "leg_id",
                        *[F.when(F.col("status") == "closed", value).alias(c) for c, value in exits.items()])


def close_out_ledger(spark: SparkSession, data_dir: str, *,
                     out_dir: str | None = None) -> DataFrame:
    """The ledger after the close-out: matched legs closed with their exit fields.

    Written as a new ledger version from a written audit table; every other
    leg and column is unchanged.
    """
    root = out_dir or work_dir(spark, "tradebook", "close_out")
    audit_path = versions.write_version(_audit(spark, data_dir), f"{root}/audit")
    path = versions.write_version(
        closeout.close_legs(table(spark, data_dir, "ledger", clean=False),
                            spark.read.parquet(audit_path)),
        f"{root}/ledger")
    return spark.read.parquet(path)


def close_out_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, expiring short calls by close-out status."""
    return closeout.status_counts(_audit(spark, data_dir))


def clear_closed_short_calls(spark: SparkSession, data_dir: str, *, positions_path: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Clear the short-call details of rows the close-out closed; write the new version."""
    root = out_dir or work_dir(spark, "tradebook", "clear_closed_short_calls")
    positions = positions_of(spark, data_dir, positions_path)
    cleared = closeout.clear_closed(positions, _audit(spark, data_dir, positions_path))
    path = versions.write_version(cleared, f"{root}/versions")
    return spark.read.parquet(path).select(
        "row_id", "sc_symbol", "sc_exp_date", "sc_strike_price", "sc_qty", "sc_book_date",
        "sc_fill_date", "sc_book_price", "sc_fill_delta", "sc_current_ask", "sc_current_delta",
        "sc_buy_back_cutoff", "sc_dte", "sc_intrinsic_value")


# -- end of day ------------------------------------------------------------------------

def end_of_day_versions(spark: SparkSession, data_dir: str, *, as_of: dt.date = AS_OF,
                        out_dir: str | None = None) -> dict[str, str]:
    """Run the end-of-day updates in order; return the positions version that each has written."""
    root = out_dir or work_dir(spark, "tradebook", "end_of_day_book", uuid.uuid4().hex)
    found: dict[str, str] = {}

    def written(update: str, folder: str) -> str:
        found[update] = versions.latest_version(spark, f"{root}/{folder}")
        return found[update]

    apply_position_edits(spark, data_dir, out_dir=f"{root}/edits")
    apply_exported_prices(spark, data_dir, positions_path=written("edits", "edits/versions"), out_dir=f"{root}/prices")
    screen_buybacks(spark, data_dir, as_of=as_of, positions_path=written("exports", "prices/versions"),
                    out_dir=f"{root}/limits")
    close_expired_short_calls(spark, data_dir, positions_path=written("buyback_limits", "limits/versions"),
                              out_dir=f"{root}/close_out")
    written("close_out", "close_out/positions")
    return found


def end_of_day_book(spark: SparkSession, data_dir: str, *, as_of: dt.date = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Manual edits, exported prices, buy-back limits and the expiry close-out, in this order.

    Every update reads the positions version that the one before has written,
    so all changes are in the last one, which is returned. Rejected edits,
    unusable exports, the audit and the closed ledger lie beside it.
    """
    return spark.read.parquet(end_of_day_versions(spark, data_dir, as_of=as_of, out_dir=out_dir)["close_out"])
