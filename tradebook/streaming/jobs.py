"""Incremental versions of the book's jobs, fed by Structured Streaming.

Every job takes ``(spark, data_dir)``; ``run_root`` names a run folder to
resume after a restart (default: a new run), and ``max_files_per_trigger``
bounds each micro-batch (a large backfill then runs as many bounded
batches). A job processes all data available now and returns its current
result, which equals the batch job's result over the whole table; running
it again with the same ``run_root`` picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions.columns import exact_price
from tradebook.functions.time import market_date
from tradebook.operators import buyback, edits, exports, options
from tradebook.plans.common import AS_OF, table
from tradebook.streaming.feeds import feed, follow, run_folder, run_until_caught_up


def stream_last_close(spark: SparkSession, data_dir: str, *, run_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each ticker's last usable close per New York trading day, from the bar feed.

    A bar counts however late it comes. What is kept is one row per ticker and
    day, in a folder for each day.
    """
    root = run_folder(spark, "last_close", run_root)
    bars = (feed(spark, data_dir, "bars", max_files_per_trigger=max_files_per_trigger)
            .where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
            .select("ticker", market_date("ts").alias("day"), "close_price", "ts", "bar_id"))

    def last(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("ticker", "day").agg(F.max(F.struct("ts", "bar_id", "close_price")).alias("b"))
                .select("ticker", "day", "b.close_price", "b.ts", "b.bar_id"))

    return follow(spark, bars, root, last, partition_by=["day"])


def stream_latest_chain_quotes(spark: SparkSession, data_dir: str, *,
                               run_root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The current normalized quote of every listed contract, as fetches stream in.

    What is kept is one row per contract: its line from the latest fetch listing it
    (greatest fetched_at, then fetch_id; first line within the fetch). A late
    older fetch never wins. The result keeps contracts listed by the latest
    fetch of their chain.
    """
    root = run_folder(spark, "chain_quotes", run_root)
    lines = feed(spark, data_dir, "option_chain", max_files_per_trigger=max_files_per_trigger)
    rank = F.struct("fetched_at", "fetch_id", (-F.col("quote_row_id")).alias("neg_row"),
                    "quote_row_id", "underlying", "expiry", "bid", "ask", "last_price")
    latest = follow(spark, lines.select("contract_symbol", rank.alias("l")), root,
                    lambda rows: rows.groupBy("contract_symbol").agg(F.max("l").alias("l")))
    current = latest.select("contract_symbol", "l.*")
    chain_latest = (current.groupBy("underlying", "expiry")
                    .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("f"))
                    .select("underlying", "expiry", F.col("f.fetch_id").alias("fetch_id")))
    live = current.join(chain_latest, ["underlying", "expiry", "fetch_id"], "left_semi")
    sides = options.normalized_sides(drop_negative_last=False)
    return live.select("contract_symbol", "quote_row_id", "fetched_at",
                       sides["bid"].alias("bid"), sides["ask"].alias("ask"),
                       sides["last_price"].alias("last_price"),
                       sides["has_quote"].alias("has_quote"))


def stream_position_edits(spark: SparkSession, data_dir: str, *,
                          run_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The winning value of every edited cell, as edits stream in.

    Edits are validated against the static positions (stream-static joins);
    rejects are appended to a Parquet sink as they arrive (exactly once, by
    the sink's own log; an exact repeat of a rejected edit appears again, and
    readers take distinct rows), and of the valid edits the latest per cell
    (edited_at, then edit_id) is kept. Repeats and late edits cannot change the winner beyond that rule.
    """
    root = run_folder(spark, "position_edits", run_root)
    positions = table(spark, data_dir, "positions", clean=False)
    incoming = feed(spark, data_dir, "position_edits", max_files_per_trigger=max_files_per_trigger)
    checked = edits.checked_edits(incoming, positions, dedupe=False)
    rejects = (checked.where(F.col("reason").isNotNull())
               .select("edit_id", "book", "column_name", "reason", "edited_at"))
    run_until_caught_up(rejects.writeStream.format("parquet").option("path", f"{root}/rejects")
                        .outputMode("append"), f"{root}/checkpoint_rejects")
    valid = (checked.where(F.col("reason").isNull())
             .select(F.col("target_row_id").alias("row_id"), "column_name",
                     F.struct("edited_at", "edit_id", "new_value").alias("w")))
    winners = follow(spark, valid, root,
                     lambda rows: rows.groupBy("row_id", "column_name").agg(F.max("w").alias("w")))
    return (winners
            .select("row_id", "column_name", F.col("w.new_value").alias("value"),
                    F.col("w.edited_at").alias("edited_at"), F.col("w.edit_id").alias("edit_id")))


def stream_apply_exports(spark: SparkSession, data_dir: str, *,
                         run_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Positions carrying each book's current exported prices, as documents arrive.

    What is kept is one row per book: its current usable document (greatest created,
    then export_id). Unparseable payloads go to a rejects sink. The returned
    positions apply the current documents to the static positions.
    """
    root = run_folder(spark, "apply_exports", run_root)
    incoming = feed(spark, data_dir, "price_exports", max_files_per_trigger=max_files_per_trigger)
    parsed = exports.parse_exports(incoming, dedupe=False)
    run_until_caught_up(
        parsed.where(~F.col("usable")).select("export_id", "book", "created")
        .writeStream.format("parquet").option("path", f"{root}/rejects").outputMode("append"),
        f"{root}/checkpoint_rejects")
    usable = (parsed.where(F.col("usable"))
              .select("book", F.struct("created_at", "export_id", "created", "payload").alias("d")))
    docs = (follow(spark, usable, root, lambda rows: rows.groupBy("book").agg(F.max("d").alias("d")))
            .select(F.col("d.export_id").alias("export_id"), "book",
                    F.col("d.created").alias("created"), F.col("d.payload").alias("payload")))
    applied = exports.apply_exported_prices(table(spark, data_dir, "positions", clean=False), docs)
    return applied.select("row_id", "book", "last_price", "sc_current_ask", "sp_current_ask",
                          "lc_contract_value", "lp_contract_value")


def stream_buyback_alerts(spark: SparkSession, data_dir: str, *, run_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """When each short call's ask first fell to its buy-back limit, as chain fetches stream in.

    What is kept is one line for each fetch of a contract that a short call
    holds: the first one listed. So neither the order of arrival nor a line
    that comes late changes the result. An ask counts on days of the call's
    term, against the limit of that day.
    """
    root = run_folder(spark, "buyback_alerts", run_root)
    positions = table(spark, data_dir, "positions")
    screened = buyback.screen_buybacks(positions, table(spark, data_dir, "market_holidays"), AS_OF)
    terms = screened.where(F.col("error").isNull()).select("row_id", "sc_book_date", "sc_exp_date", "sc_book_price")
    calls = (options.option_legs(positions).where(F.col("section") == "SC")
             .select("row_id", "underlying", "expiry", "occ").join(terms, "row_id"))
    contract = ["underlying", "expiry", "occ"]
    lines = (feed(spark, data_dir, "option_chain", max_files_per_trigger=max_files_per_trigger)
             .withColumnRenamed("contract_symbol", "occ")
             .join(calls.select(*contract).distinct(), contract, "left_semi")
             .select(*contract, "fetch_id", F.struct("quote_row_id", "fetched_at", "bid", "ask").alias("line")))
    quotes = follow(spark, lines, root, lambda rows: rows.groupBy(*contract, "fetch_id").agg(F.min("line").alias("line")))
    sides = options.normalized_sides("line.bid", "line.ask", "line.ask")
    day = market_date("line.fetched_at")
    asked = (calls.join(quotes.where(sides["has_quote"]), contract)
             .where(day.between(F.col("sc_book_date"), F.col("sc_exp_date")))
             .select("row_id", "fetch_id", "line.fetched_at", sides["ask"].alias("ask"),
                     options.is_missing("line.ask").alias("ask_imputed"),
                     buyback.max_buyback(F.col("sc_book_date"), F.col("sc_exp_date"), F.col("sc_book_price"), day)
                     .alias("max_buyback")))
    first = F.min(F.struct("fetched_at", "fetch_id", "ask", "ask_imputed", "max_buyback")).alias("first")
    return (asked.where(exact_price(F.col("ask")) <= exact_price(F.col("max_buyback")))
            .groupBy("row_id").agg(first)
            .select("row_id", "first.fetch_id", "first.fetched_at", "first.ask", "first.ask_imputed", "first.max_buyback"))


# Reference SQL (DuckDB) for the final results of the streams over whole tables.

STREAM_LAST_CLOSE_SQL = """
SELECT ticker, day, close_price, ts, bar_id FROM (
  SELECT ticker, CAST(timezone('America/New_York', ts) AS DATE) AS day, close_price, ts, bar_id,
         row_number() OVER (PARTITION BY ticker, CAST(timezone('America/New_York', ts) AS DATE)
                            ORDER BY ts DESC, bar_id DESC) AS rn
  FROM bars
  WHERE close_price IS NOT NULL AND CAST(close_price AS VARCHAR) NOT LIKE '%nan')
WHERE rn = 1
"""

STREAM_LATEST_CHAIN_QUOTES_SQL = """
WITH lf AS (
  SELECT underlying, expiry, fetch_id FROM (
    SELECT underlying, expiry, fetch_id,
           row_number() OVER (PARTITION BY underlying, expiry
                              ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM option_chain) WHERE rn = 1),
l AS (
  SELECT * FROM (
    SELECT oc.*, row_number() OVER (PARTITION BY oc.contract_symbol ORDER BY oc.quote_row_id) AS rn
    FROM option_chain oc JOIN lf USING (underlying, expiry, fetch_id)) WHERE rn = 1),
n AS (
  SELECT contract_symbol, quote_row_id, fetched_at,
         CASE WHEN CAST(bid AS VARCHAR) NOT LIKE '%nan' AND bid >= 0 THEN bid END AS b,
         CASE WHEN CAST(ask AS VARCHAR) NOT LIKE '%nan' AND ask >= 0 THEN ask END AS a,
         CASE WHEN CAST(last_price AS VARCHAR) NOT LIKE '%nan' THEN last_price END AS lp
  FROM l)
SELECT contract_symbol, quote_row_id, fetched_at,
       CASE WHEN b IS NOT NULL OR a IS NOT NULL THEN COALESCE(b, 0.0) END AS bid,
       CASE WHEN b IS NOT NULL OR a IS NOT NULL THEN COALESCE(a, 0.0) END AS ask,
       lp AS last_price, (b IS NOT NULL OR a IS NOT NULL) AS has_quote
FROM n
"""


def _edits_sql() -> str:
    from tradebook.operators.edits import _CHECKED_CTE
    return f"""
WITH {_CHECKED_CTE}
SELECT target AS row_id, column_name, new_value AS value, edited_at, edit_id FROM (
  SELECT *, row_number() OVER (PARTITION BY target, column_name
                               ORDER BY edited_at DESC, edit_id DESC) AS rn
  FROM c WHERE reason IS NULL) WHERE rn = 1
"""


STREAM_POSITION_EDITS_SQL = _edits_sql()

STREAM_BUYBACK_ALERTS_SQL = f"""
WITH calls AS (
  SELECT row_id, o.occ, p.sc_book_date AS s, p.sc_exp_date AS e, CAST(p.sc_book_price AS DECIMAL(18, 6)) AS premium
  FROM ({options.OPTION_LEGS_SQL}) o JOIN positions p USING (row_id)
  JOIN ({buyback.SCREEN_BUYBACKS_SQL}) b USING (row_id) WHERE o.section = 'SC' AND b.error IS NULL),
lines AS (
  SELECT *, CAST(timezone('America/New_York', fetched_at) AS DATE) AS day,
         bid >= 0 AND CAST(bid AS VARCHAR) NOT LIKE '%nan' AS has_bid,
         ask >= 0 AND CAST(ask AS VARCHAR) NOT LIKE '%nan' AS has_ask
  FROM option_chain
  QUALIFY row_number() OVER (PARTITION BY fetch_id, underlying, expiry, contract_symbol ORDER BY quote_row_id) = 1),
asked AS (
  SELECT row_id, fetch_id, fetched_at, CASE WHEN has_ask THEN ask ELSE 0 END AS ask,
         NOT COALESCE(has_ask, false) AS ask_imputed,
         premium * CASE WHEN day <= s + CAST(floor((e - s) / 2) AS INTEGER) THEN 0.20 ELSE 0.10 END AS max_buyback
  FROM calls JOIN lines ON contract_symbol = occ AND day BETWEEN s AND e
  WHERE has_ask OR has_bid)
SELECT * REPLACE (CAST(max_buyback AS DOUBLE) AS max_buyback) FROM asked
WHERE CAST(ask AS DECIMAL(18, 6)) <= max_buyback
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY fetched_at, fetch_id) = 1
"""
