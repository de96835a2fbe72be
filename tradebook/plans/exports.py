"""Export, apply and verify jobs for price-export documents."""

from __future__ import annotations

import datetime as dt
import functools
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.operators import exports as ex
from tradebook.operators import summaries
from tradebook.plans.common import AS_OF, positions_of, table
from tradebook.plans.marking import all_outcomes
from tradebook.session import work_dir
from tradebook.sources import versions
from tradebook.sources.tables import read_path


def latest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, the current usable export document."""
    return ex.latest_exports(table(spark, data_dir, "price_exports"))


def export_price_entries(spark: SparkSession, data_dir: str, *,
                         out_dir: str | None = None) -> DataFrame:
    """Flatten usable documents to price entries; quarantine unparseable payloads."""
    root = out_dir or work_dir(spark, "tradebook", "export_entries")
    exports = table(spark, data_dir, "price_exports")
    versions.write_version(ex.unusable_exports(exports), f"{root}/quarantine")
    return ex.export_price_entries(exports)


def apply_exported_prices(spark: SparkSession, data_dir: str, *, positions_path: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Write each book's current exported prices into a new positions version.

    Unparseable payloads are reported beside it; the returned frame is the
    written version read back.
    """
    root = out_dir or work_dir(spark, "tradebook", "apply_exported_prices")
    positions = positions_of(spark, data_dir, positions_path)
    exports = table(spark, data_dir, "price_exports")
    versions.write_version(ex.unusable_exports(exports), f"{root}/export_rejects")
    path = versions.write_version(ex.apply_exported_prices(positions, exports), f"{root}/versions")
    return (spark.read.parquet(path)
            .select("row_id", "book", "last_price", "sc_current_ask", "sp_current_ask",
                    "lc_contract_value", "lp_contract_value"))


def verify_price_writes(spark: SparkSession, data_dir: str, *, positions_path: str | None = None,
                        strict: bool = False, tolerance: float = 0.001) -> DataFrame:
    """Reconcile stored prices with each book's current export.

    The positions are re-read from storage as stored (``positions_path``, a
    written version, or the data folder's table), NaN included. With
    ``strict`` the job fails when any expected price is not ``ok``.
    """
    positions = (read_path(spark, positions_path, "positions", clean=False) if positions_path
                 else table(spark, data_dir, "positions", clean=False))
    result = ex.verify_price_writes(positions, table(spark, data_dir, "price_exports"),
                                    tolerance=tolerance)
    if strict:
        bad = result.where(F.col("status") != "ok").limit(1).count()
        if bad:
            raise AssertionError("price write verification found cells that are not ok")
    return result


def export_sections(spark: SparkSession, data_dir: str, *, day: dt.date = AS_OF) -> DataFrame:
    """Per book and section, the export counts, prices and failed symbols."""
    return summaries.section_counts(all_outcomes(spark, data_dir, day=day),
                                    table(spark, data_dir, "positions").select("book"))


def _write_documents(spark: SparkSession, sections: DataFrame, created: str | None, root: str) -> DataFrame:
    """Write the section rows, then one JSON document per book; return the written rows."""
    written = spark.read.parquet(versions.write_version(sections, f"{root}/sections"))
    # The documents come out of a grouping by book, so each book's document
    # already sits in one task and the partitioned write gives one file per book.
    docs = ex.export_documents(written, created or dt.datetime.now().isoformat(timespec="microseconds"))
    versions.write_version(docs, f"{root}/documents", partition_by=["book"], fmt="text")
    return written


def export_prices(spark: SparkSession, data_dir: str, *, created: str | None = None,
                  day: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Build and write one price-export document per book.

    The section rows are written first (parquet), then the documents as one
    JSON text file per book under a new version folder; the version is
    complete, and replaces the previous one for every book at once, when
    Spark's committer writes ``_SUCCESS`` after all books are written.
    """
    root = out_dir or work_dir(spark, "tradebook", "price_exports")
    sections = _write_documents(spark, export_sections(spark, data_dir, day=day), created, root)
    return sections.select("book", F.col("export_section").alias("section"), "symbol_column",
                           "target_column", "prices", "total", "succeeded", "failed",
                           "failed_symbols")


def reprice_books(spark: SparkSession, data_dir: str, *, created: str | None = None, day: dt.date = AS_OF,
                  tolerance: float = 0.001, out_dir: str | None = None) -> DataFrame:
    """Price every book, write the prices into its positions and check what was written.

    One run writes the outcomes, a run summary, the export documents and a new
    positions version, each built on what was written before it. The version
    is read back, and the run fails if a price in it is off by more than
    ``tolerance``. A failed price never replaces an old one.
    """
    root = out_dir or work_dir(spark, "tradebook", "reprice_books", uuid.uuid4().hex)
    outcomes = spark.read.parquet(versions.write_version(all_outcomes(spark, data_dir, day=day), f"{root}/outcomes"))
    versions.write_version(summaries.run_summary(outcomes), f"{root}/run_summary")
    positions = table(spark, data_dir, "positions", clean=False)
    sections = _write_documents(spark, summaries.section_counts(outcomes, positions.select("book")), created, root)
    # Rows of one book that share a symbol text share its price.
    prices = (sections.select("book", F.col("export_section").alias("section"), F.inline("prices"))
              .groupBy("book", "section", "symbol").agg(F.max("price").alias("price")))
    found = spark.read.parquet(versions.write_version(ex.new_prices(positions, prices), f"{root}/new_prices"))
    path = versions.write_version(ex.write_prices(positions, found), f"{root}/positions")
    targets = [target for *_, target in summaries.EXPORT_SECTIONS]
    checked = read_path(spark, path, "positions", clean=False).join(found, "row_id", "left")
    off = [~F.coalesce(F.abs(F.col(t) - F.col(f"new_{t}")) <= tolerance, F.lit(False)) & F.col(f"new_{t}").isNotNull()
           for t in targets]
    if checked.where(functools.reduce(operator.or_, off)).limit(1).count():
        raise AssertionError(f"prices read back from {path} are not those written")
    written = sum(F.col(f"new_{t}").isNotNull().cast("int") for t in targets)
    return checked.select("row_id", "book", *targets, written.alias("written"))
