"""Mark-to-market jobs: equity and option prices from stored quotes, and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators import equity, options, positions, summaries
from tradebook.plans.common import AS_OF, table
from tradebook.session import work_dir
from tradebook.sources import versions


# -- equity -----------------------------------------------------------------

def active_equity_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active position's stock price from the latest stored quote (no fallback)."""
    return equity.active_equity_marks(table(spark, data_dir, "positions"),
                                      table(spark, data_dir, "equity_quotes"))


def best_equity_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote snapshot, the first usable price field and its name."""
    return equity.best_equity_price(table(spark, data_dir, "equity_quotes"))


def equity_quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's price from its latest quote snapshot."""
    return equity.equity_quote_lookup(table(spark, data_dir, "equity_quotes"))


def last_close(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Each ticker's last usable one-minute close on the as-of New York day."""
    return equity.last_close(table(spark, data_dir, "bars"), day)


def ticker_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, the distinct tickers its active rows need, with their rows."""
    return equity.ticker_requests(table(spark, data_dir, "positions"))


def price_fallback(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Per book and ticker, the final price and whether bar closes priced the book."""
    return equity.price_fallback(table(spark, data_dir, "positions"),
                                 table(spark, data_dir, "equity_quotes"),
                                 table(spark, data_dir, "bars"), day)


def equity_marks(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Equity outcomes with row_pos (the input of the reports)."""
    return equity.price_equities(table(spark, data_dir, "positions"),
                                 table(spark, data_dir, "equity_quotes"),
                                 table(spark, data_dir, "bars"), day)


def price_equities(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Price every active row, write the outcomes and a per-book run summary.

    Outcomes and summary are written as new versions under ``out_dir``
    (default: the session's shared work folder); the returned frame reads the
    written outcomes back, so the plan is not run twice.
    """
    root = out_dir or work_dir(spark, "tradebook", "equity_marks")
    path = versions.write_version(equity_marks(spark, data_dir, day=day), f"{root}/outcomes")
    written = spark.read.parquet(path)
    summary = summaries.run_summary(summaries.outcomes(written, _no_option_marks(written)))
    versions.write_version(summary, f"{root}/run_summary")
    return (written
            .select("row_id", "book", "symbol", "ticker", "price", "success"))


def price_view_scopes(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Price the selected rows, and the visible rows, each as a run of its own.

    A blank holding does not exclude a row here. Outcomes and a run summary
    are written for each scope.
    """
    root = out_dir or work_dir(spark, "tradebook", "view_scopes")
    rows, state = table(spark, data_dir, "positions"), table(spark, data_dir, "sheet_state")
    quotes, bars = table(spark, data_dir, "equity_quotes"), table(spark, data_dir, "bars")
    found = []
    for scope, chosen in (("selected", positions.selected_positions(rows, state)),
                          ("visible", positions.visible_positions(rows, state))):
        marks = equity.price_tickers(equity.row_tickers(chosen), quotes, bars, day)
        written = spark.read.parquet(versions.write_version(marks, f"{root}/{scope}/outcomes"))
        versions.write_version(summaries.run_summary(summaries.outcomes(written, _no_option_marks(written))),
                               f"{root}/{scope}/run_summary")
        found.append(written.select(F.lit(scope).alias("scope"), "row_id", "book", "symbol", "ticker",
                                    "price", "success"))
    return found[0].unionByName(found[1])


def daily_last_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's last usable close of every trading day, rebuilt from all bars."""
    return equity.daily_last_closes(table(spark, data_dir, "bars"))


def _no_option_marks(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame(
        [], "book string, section string, row_id long, row_pos long, symbol string, "
            "occ string, price double, success boolean")


# -- options ----------------------------------------------------------------

def option_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid option leg of the positions."""
    return options.option_legs(table(spark, data_dir, "positions")).select(
        "row_id", "book", "row_pos", "section", "symbol", "occ")


def decode_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct leg symbol text, decoded or rejected."""
    return options.decode_contracts(table(spark, data_dir, "positions"))


def contract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contracts the legs need, with their leg counts."""
    return options.contract_requests(table(spark, data_dir, "positions"))


def chain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested contracts grouped by chain (underlying, expiry)."""
    return options.chain_requests(table(spark, data_dir, "positions"))


def chain_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested contract's line in the latest fetch of its chain."""
    return options.chain_lookup(table(spark, data_dir, "positions"),
                                table(spark, data_dir, "option_chain"))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chain line with clean sides and quote flags."""
    return options.normalize_quotes(table(spark, data_dir, "option_chain"))


def option_quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A normalized quote, or none, for every requested contract."""
    return options.option_quote_lookup(table(spark, data_dir, "positions"),
                                       table(spark, data_dir, "option_chain"))


def quote_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask and bid of every requested contract."""
    return options.quote_sides(table(spark, data_dir, "positions"),
                               table(spark, data_dir, "option_chain"))


def one_sided_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested contracts whose current quote has one side only."""
    return options.one_sided_quotes(table(spark, data_dir, "positions"),
                                    table(spark, data_dir, "option_chain"))


def missing_chain_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs whose contract the latest fetch of its chain does not list."""
    return options.missing_chain_contracts(table(spark, data_dir, "positions"),
                                           table(spark, data_dir, "option_chain"))


def duplicate_chain_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts listed more than once in one fetch, with the winning line."""
    return options.duplicate_chain_contracts(table(spark, data_dir, "option_chain"))


def option_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option outcomes with book and row_pos (the input of the reports)."""
    return options.price_options(table(spark, data_dir, "positions"),
                                 table(spark, data_dir, "option_chain"))


def price_options(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Price every valid leg, write the outcomes and the rejected leg symbols."""
    root = out_dir or work_dir(spark, "tradebook", "option_marks")
    positions = table(spark, data_dir, "positions")
    path = versions.write_version(options.price_options(positions, table(spark, data_dir, "option_chain")),
                                  f"{root}/outcomes")
    versions.write_version(options.leg_rejects(positions), f"{root}/rejects")
    return (spark.read.parquet(path)
            .select("row_id", "section", "symbol", "occ", "price", "success", "side_imputed"))


# -- reports over both --------------------------------------------------------

def all_outcomes(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Equity and option outcomes in one long table."""
    return summaries.outcomes(equity_marks(spark, data_dir, day=day), option_marks(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Per book and section, the run summary over distinct lookup keys."""
    return summaries.run_summary(all_outcomes(spark, data_dir, day=day))


def section_summary(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Per book and section, row-level counts and failed symbols."""
    books = table(spark, data_dir, "positions").select("book")
    return (summaries.section_counts(all_outcomes(spark, data_dir, day=day), books)
            .select("book", "section", "total", "succeeded", "failed", "failed_symbols"))


def verification_sample(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF,
                        first_row: int = 2) -> DataFrame:
    """Per book, the first row that got an equity price, as a sheet cell to check."""
    return summaries.verification_sample(equity_marks(spark, data_dir, day=day), first_row)
