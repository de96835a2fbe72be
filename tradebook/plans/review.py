"""Reviews of the books: what a run would fail on, and what it has changed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradebook.operators import buyback, closeout, equity, options, review
from tradebook.plans.book import end_of_day_versions
from tradebook.plans.common import AS_OF, table
from tradebook.session import work_dir
from tradebook.sources import versions


def book_exceptions(spark: SparkSession, data_dir: str, *, as_of: dt.date = AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Everything that tonight's pricing, buy-back and expiry runs would fail on, position by position.

    Every check judges the stored tables, whatever the others find.
    """
    root = out_dir or work_dir(spark, "tradebook", "book_exceptions", uuid.uuid4().hex)
    positions, ledger = table(spark, data_dir, "positions"), table(spark, data_dir, "ledger")
    # Assigned calls are matched after worthless ones, with the legs that those leave.
    expired = spark.read.parquet(versions.write_version(closeout.close_out(positions, ledger), f"{root}/expired"))
    assigned = closeout.close_out(positions, closeout.close_legs(ledger, expired), closeout.assigned_rows)
    return review.exceptions(
        equity.price_equities(positions, table(spark, data_dir, "equity_quotes"), table(spark, data_dir, "bars"), as_of),
        options.leg_rejects(positions),
        options.price_options(positions, table(spark, data_dir, "option_chain")),
        buyback.screen_buybacks(positions, table(spark, data_dir, "market_holidays"), as_of),
        expired.unionByName(assigned))


def end_of_day_changes(spark: SparkSession, data_dir: str, *, as_of: dt.date = AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Every position cell that the end-of-day run changes, with the update that did it."""
    written = end_of_day_versions(spark, data_dir, as_of=as_of, out_dir=out_dir)
    return review.cell_changes(table(spark, data_dir, "positions", clean=False),
                               {update: spark.read.parquet(path) for update, path in written.items()})
