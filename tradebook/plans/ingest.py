"""Ingest jobs: raw tables in, clean versioned tables (and quarantines) out.

Each job writes under ``out_dir`` (default: the session's shared work folder)
and returns the written clean table read back under its declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.session import work_dir
from tradebook.sources import ingest, versions
from tradebook.sources.tables import KEYS, nan_free, read_table, schema_of


def _root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, "tradebook", "tables", name)


def _keyed(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """One pass flags every row; one write holds both outcomes of the version.

    The version folder is partitioned by ``outcome``: ``outcome=clean`` is the
    clean table and ``outcome=quarantined`` the rejected rows with their reason.
    """
    root = _root(spark, out_dir, name)
    raw = read_table(spark, data_dir, name, clean=False)
    flagged = (ingest.flag_keys(raw, KEYS[name], ("book", "row_pos"))
               .withColumn("outcome", F.when(F.col("reason").isNull(), "clean")
                           .otherwise("quarantined")))
    path = versions.write_version(flagged, f"{root}/versions", partition_by=["outcome"])
    written = schema_of(name).add("reason", "string").add("outcome", "string")
    clean = spark.read.schema(written).parquet(path).where(F.col("outcome") == "clean")
    return clean.select(*schema_of(name).fieldNames())


def ingest_positions(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Clean positions as a new version; rows with unusable keys quarantined."""
    return _keyed(spark, data_dir, "positions", out_dir)


def ingest_ledger(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Clean ledger as a new version; rows with unusable keys quarantined."""
    return _keyed(spark, data_dir, "ledger", out_dir)


def ingest_bars(spark: SparkSession, data_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Distinct bars, NaN prices null, written partitioned by New York trading day.

    Copies are removed with map-side pre-aggregation, then the distinct bars
    are gathered by day for writing.
    """
    root = _root(spark, out_dir, "bars")
    bars = ingest.clean_bars(read_table(spark, data_dir, "bars", clean=False))
    path = versions.write_version(bars.sortWithinPartitions("trade_day"), f"{root}/versions",
                                  partition_by=["trade_day"])
    written = schema_of("bars").add("trade_day", "date")
    return spark.read.schema(written).parquet(path).select(*schema_of("bars").fieldNames())


def ingest_option_chain(spark: SparkSession, data_dir: str, *,
                        out_dir: str | None = None) -> DataFrame:
    """Every chain line, NaN as null, written partitioned by expiry.

    The lines are gathered by expiry first, so the table is not written as
    tasks x expiries small files.
    """
    root = _root(spark, out_dir, "option_chain")
    chain = ingest.gathered_by(nan_free(read_table(spark, data_dir, "option_chain", clean=False)), "expiry")
    path = versions.write_version(chain.sortWithinPartitions("expiry"), f"{root}/versions",
                                  partition_by=["expiry"])
    return (spark.read.schema(schema_of("option_chain")).parquet(path)
            .select(*schema_of("option_chain").fieldNames()))


def ingest_equity_quotes(spark: SparkSession, data_dir: str, *,
                         out_dir: str | None = None) -> DataFrame:
    """Equity quote snapshots with NaN as null, as a new version."""
    root = _root(spark, out_dir, "equity_quotes")
    quotes = nan_free(read_table(spark, data_dir, "equity_quotes", clean=False))
    path = versions.write_version(quotes, f"{root}/versions")
    return spark.read.schema(schema_of("equity_quotes")).parquet(path)
