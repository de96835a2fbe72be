"""Loading raw tables into clean, versioned tables.

Raw inputs are read under their declared schema, NaN doubles become null and
text is kept byte for byte (later jobs compare it exactly). Rows whose keys
cannot identify them are quarantined with a reason instead of dropped, so
clean rows plus quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.functions.time import market_date
from tradebook.sources.tables import nan_free


def flag_keys(raw: DataFrame, keys: tuple[str, ...], unique_on: tuple[str, ...]) -> DataFrame:
    """Every row with ``reason``: null when clean, else ``null_key`` or ``repeated_position``.

    Repeated pairs are found by a count per pair that pre-aggregates in every
    task, so a pair repeated a billion times costs one row per task; the
    (usually few) repeated pairs then join back to the rows, which the
    planner can broadcast. A row with a null key matches no pair.
    """
    cleaned = nan_free(raw)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    repeated = (cleaned.where(~null_key).groupBy(*unique_on).count()
                .where(F.col("count") > 1)
                .select(*unique_on, F.lit(True).alias("_repeated")))
    return (cleaned.join(repeated, list(unique_on), "left")
            .withColumn("reason", F.when(null_key, "null_key")
                        .when(F.col("_repeated"), "repeated_position"))
            .select(*cleaned.columns, "reason"))


def split_by_keys(raw: DataFrame, keys: tuple[str, ...], unique_on: tuple[str, ...]
                  ) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) views of :func:`flag_keys`."""
    flagged = flag_keys(raw, keys, unique_on)
    return (flagged.where(F.col("reason").isNull()).drop("reason"),
            flagged.where(F.col("reason").isNotNull()))


def gathered_by(df: DataFrame, part: str) -> DataFrame:
    """``df`` shuffled so that a partition value is written by few tasks, a large one by several.

    Spark sizes the tasks at run time: it merges small values and splits large ones.
    """
    return df.hint("rebalance", F.col(part))


def clean_bars(raw: DataFrame) -> DataFrame:
    """Bars with exact repeats (same bar_id) collapsed, NaN prices null, and trade_day.

    The de-duplication pre-aggregates in every task before its shuffle, so
    even a bar copied a billion times costs one row per task.
    """
    return gathered_by(nan_free(raw).dropDuplicates(["bar_id"])
                       .withColumn("trade_day", market_date("ts")), "trade_day")


# Reference SQL (DuckDB) for the ingest jobs, generated from the declared schemas.

def _clean_select(name: str, alias: str = "") -> str:
    from tradebook.sources.tables import schema_of
    from pyspark.sql.types import DoubleType
    cols = []
    for f in schema_of(name).fields:
        c = f"{alias}{f.name}"
        cols.append(f"CASE WHEN (CAST({c} AS VARCHAR) LIKE '%nan') THEN NULL ELSE {c} END AS {f.name}"
                    if isinstance(f.dataType, DoubleType) else f"{c} AS {f.name}")
    return ", ".join(cols)


def _keyed_sql(name: str, key: str) -> str:
    return f"""
SELECT {_clean_select(name, 'p.')}
FROM {name} p
WHERE p.{key} IS NOT NULL AND p.book IS NOT NULL AND p.row_pos IS NOT NULL
  AND (SELECT count(*) FROM {name} q WHERE q.book = p.book AND q.row_pos = p.row_pos) = 1
"""


INGEST_POSITIONS_SQL = _keyed_sql("positions", "row_id")
INGEST_LEDGER_SQL = _keyed_sql("ledger", "leg_id")
INGEST_BARS_SQL = f"SELECT {_clean_select('bars')} FROM (SELECT DISTINCT * FROM bars)"
INGEST_OPTION_CHAIN_SQL = f"SELECT {_clean_select('option_chain')} FROM option_chain"
INGEST_EQUITY_QUOTES_SQL = f"SELECT {_clean_select('equity_quotes')} FROM equity_quotes"
