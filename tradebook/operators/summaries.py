"""Run summaries, export sections and the write spot-check over pricing outcomes.

Outcomes are one row per priced row and section: ``equity`` from the equity
marks (lookup key: ticker) and ``SC``, ``SP``, ``LC``, ``LP`` from the option
marks (lookup key: contract). Lists are ordered by sheet position and are
bounded by one book's sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Export layout per section: the outcome section, the document's section name,
# the sheet's symbol and target column headers, and the position columns
# behind them. Jobs take another layout where a sheet names its columns
# differently.
EXPORT_SECTIONS = [
    ("equity", "equity", "Symbol", "Last Price", "symbol", "last_price"),
    ("SC", "short_calls", "SC Symbol", "SC Current Ask", "sc_symbol", "sc_current_ask"),
    ("SP", "short_puts", "SP Symbol", "SP Current Ask", "sp_symbol", "sp_current_ask"),
    ("LC", "long_calls", "LC Symbol", "LC Contract Value", "lc_symbol", "lc_contract_value"),
    ("LP", "long_puts", "LP Symbol", "LP Contract Value", "lp_symbol", "lp_contract_value"),
]


def outcomes(equity_marks: DataFrame, option_marks: DataFrame) -> DataFrame:
    """One long table of outcomes: book, section, row_id, row_pos, symbol, key, price, success."""
    eq = equity_marks.select("book", F.lit("equity").alias("section"), "row_id", "row_pos",
                             "symbol", F.col("ticker").alias("key"), "price", "success")
    op = option_marks.select("book", "section", "row_id", "row_pos", "symbol",
                             F.col("occ").alias("key"), "price", "success")
    return eq.unionByName(op)


def run_summary(outcome_rows: DataFrame) -> DataFrame:
    """Per book and section, over distinct lookup keys: total, failed, updated, rate.

    A section whose outcomes all lack a key has a row with a total of 0.
    """
    keys = (outcome_rows.groupBy("book", "section", "key")
            .agg(F.min("row_pos").alias("first_pos"), F.bool_or("success").alias("ok")))
    failed = F.sort_array(F.collect_list(F.when(F.col("key").isNotNull() & ~F.col("ok"),
                                                F.struct("first_pos", "key"))))
    summary = (keys.groupBy("book", "section")
               .agg(F.count("key").alias("total"), failed.alias("_failed"))
               .withColumn("failed", F.col("_failed.key")))
    updated = F.col("total") - F.size("failed")
    return summary.select(
        "book", "section", "total", "failed", updated.cast("long").alias("updated"),
        F.coalesce(F.try_divide(updated.cast("double"), F.col("total").cast("double")),
                   F.lit(0.0)).alias("success_rate"))


def _book_sections(books: DataFrame, layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Every book paired with all sections of ``layout``, generated per row (no join)."""
    specs = F.array(*[F.struct(F.lit(i).alias("section_order"), F.lit(s).alias("section"),
                               F.lit(name).alias("export_section"), F.lit(sym).alias("symbol_column"),
                               F.lit(tgt).alias("target_column"))
                      for i, (s, name, sym, tgt, _, _) in enumerate(layout)])
    return books.select("book", F.inline(specs))


def section_counts(outcome_rows: DataFrame, books: DataFrame,
                   layout: list[tuple] = EXPORT_SECTIONS) -> DataFrame:
    """Per book and section, row-level counts, successful prices and failed symbols.

    All sections of ``layout`` (default: the five of the sheet) appear for
    every book in ``books``; empty ones carry zero counts and empty lists.
    Repeats are kept; lists follow row_pos.
    """
    prices = F.sort_array(F.collect_list(F.when(F.col("success"), F.struct(
        "row_pos", F.struct("symbol", F.col("price").cast("double").alias("price")).alias("p")))))
    failed = F.sort_array(F.collect_list(F.when(~F.col("success"), F.struct("row_pos", "symbol"))))
    agg = (outcome_rows.groupBy("book", "section")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if("success").alias("succeeded"),
                prices.alias("_prices"), failed.alias("_failed")))
    out = _book_sections(books.select("book").distinct(), layout).join(agg, ["book", "section"], "left")
    return out.select(
        "book", "section", "section_order", "export_section", "symbol_column", "target_column",
        F.coalesce(F.col("_prices.p"), F.array().cast("array<struct<symbol:string,price:double>>"))
         .alias("prices"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("succeeded", F.lit(0)).cast("long").alias("succeeded"),
        (F.coalesce("total", F.lit(0)) - F.coalesce("succeeded", F.lit(0))).cast("long").alias("failed"),
        F.coalesce(F.col("_failed.symbol"), F.array().cast("array<string>")).alias("failed_symbols"))


def verification_sample(equity_marks: DataFrame, first_row: int = 2) -> DataFrame:
    """Per book, the first row that got an equity price, as a sheet cell to check."""
    first = (equity_marks.where(F.col("success"))
             .groupBy("book").agg(F.min(F.struct("row_pos", "row_id", "price")).alias("s")))
    return first.select("book", F.col("s.row_id").alias("row_id"),
                        (F.col("s.row_pos") + F.lit(first_row)).cast("long").alias("sheet_row"),
                        F.col("s.price").alias("expected_price"))


# Reference SQL (DuckDB) for the reports, built on the equity and option
# reference SQL so both sides price rows the same way.

def _outcomes_cte() -> str:
    from tradebook.operators.equity import _FALLBACK_CTE
    from tradebook.operators.options import _PRICED_CTE
    return f"""{_FALLBACK_CTE}, {_PRICED_CTE},
eq AS (
  SELECT a.book, 'equity' AS section, a.row_id, a.row_pos, a.symbol, a.ticker AS key,
         f.price, f.price IS NOT NULL AS success
  FROM active a LEFT JOIN final f ON f.book = a.book AND f.ticker = a.ticker),
op AS (
  SELECT book, section, row_id, row_pos, symbol, occ AS key, price, price IS NOT NULL AS success
  FROM priced),
outc AS (SELECT * FROM eq UNION ALL SELECT * FROM op)
"""


RUN_SUMMARY_SQL = f"""
WITH {_outcomes_cte()},
keys AS (
  SELECT book, section, key, min(row_pos) AS first_pos, bool_or(success) AS ok
  FROM outc GROUP BY book, section, key),
s AS (
  SELECT book, section, count(key) AS total,
         COALESCE(list(key ORDER BY first_pos, key) FILTER (WHERE NOT ok AND key IS NOT NULL), []::VARCHAR[]) AS failed
  FROM keys GROUP BY book, section)
SELECT book, section, total, failed, (total - len(failed))::BIGINT AS updated,
       CASE WHEN total = 0 THEN 0.0 ELSE (total - len(failed)) / total END AS success_rate
FROM s
"""

SECTION_SUMMARY_SQL = f"""
WITH {_outcomes_cte()},
books AS (SELECT DISTINCT book FROM positions),
secs AS (SELECT * FROM (VALUES ('equity'), ('SC'), ('SP'), ('LC'), ('LP')) t(section)),
agg AS (
  SELECT book, section, count(*) AS total, count(*) FILTER (WHERE success) AS succeeded,
         list(symbol ORDER BY row_pos) FILTER (WHERE NOT success) AS failed_symbols
  FROM outc GROUP BY book, section)
SELECT b.book, s.section, COALESCE(a.total, 0)::BIGINT AS total,
       COALESCE(a.succeeded, 0)::BIGINT AS succeeded,
       (COALESCE(a.total, 0) - COALESCE(a.succeeded, 0))::BIGINT AS failed,
       COALESCE(a.failed_symbols, []::VARCHAR[]) AS failed_symbols
FROM books b CROSS JOIN secs s LEFT JOIN agg a ON a.book = b.book AND a.section = s.section
"""

VERIFICATION_SAMPLE_SQL = f"""
WITH {_outcomes_cte()}
SELECT book, row_id, (row_pos + 2)::BIGINT AS sheet_row, price AS expected_price FROM (
  SELECT *, row_number() OVER (PARTITION BY book ORDER BY row_pos) AS rn
  FROM eq WHERE success) WHERE rn = 1
"""

EXPORT_PRICES_SQL = f"""
WITH {_outcomes_cte()},
books AS (SELECT DISTINCT book FROM positions),
secs AS (SELECT * FROM (VALUES ('equity', 'equity', 'Symbol', 'Last Price'),
                               ('SC', 'short_calls', 'SC Symbol', 'SC Current Ask'),
                               ('SP', 'short_puts', 'SP Symbol', 'SP Current Ask'),
                               ('LC', 'long_calls', 'LC Symbol', 'LC Contract Value'),
                               ('LP', 'long_puts', 'LP Symbol', 'LP Contract Value'))
         t(section, export_section, symbol_column, target_column)),
agg AS (
  SELECT book, section, count(*) AS total, count(*) FILTER (WHERE success) AS succeeded,
         list({{'symbol': symbol, 'price': CAST(price AS DOUBLE)}} ORDER BY row_pos)
           FILTER (WHERE success) AS prices,
         list(symbol ORDER BY row_pos) FILTER (WHERE NOT success) AS failed_symbols
  FROM outc GROUP BY book, section)
SELECT b.book, s.export_section AS section, s.symbol_column, s.target_column,
       COALESCE(a.prices, []) AS prices,
       COALESCE(a.total, 0)::BIGINT AS total, COALESCE(a.succeeded, 0)::BIGINT AS succeeded,
       (COALESCE(a.total, 0) - COALESCE(a.succeeded, 0))::BIGINT AS failed,
       COALESCE(a.failed_symbols, []::VARCHAR[]) AS failed_symbols
FROM books b CROSS JOIN secs s LEFT JOIN agg a ON a.book = b.book AND a.section = s.section
"""


def _repriced_column(section: str, target: str) -> str:
    return f"COALESCE({section}.price, p.{target}) AS {target}"


REPRICE_BOOKS_SQL = f"""
WITH {_outcomes_cte()},
entries AS (
  SELECT book, section, symbol, CAST(max(price) AS DOUBLE) AS price FROM outc WHERE success GROUP BY ALL)
SELECT p.row_id, p.book, {", ".join(_repriced_column(s, t) for s, *_, t in EXPORT_SECTIONS)},
       {" + ".join(f"CAST({s}.price IS NOT NULL AS INTEGER)" for s, *_ in EXPORT_SECTIONS)} AS written
FROM positions p
{" ".join(f"LEFT JOIN entries {s} ON {s}.section = '{s}' AND {s}.book = p.book AND {s}.symbol = p.{c}"
          for s, _, _, _, c, _ in EXPORT_SECTIONS)}
"""
