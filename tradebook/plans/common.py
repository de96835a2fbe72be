"""Shared parameters and table access for the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradebook.sources.tables import read_path, read_table

# The trading day the stored quotes, bars and sheets describe.
AS_OF = dt.date(2026, 11, 20)


def table(spark: SparkSession, data_dir: str, name: str, *, clean: bool = True) -> DataFrame:
    """One table of the data folder under its declared schema."""
    return read_table(spark, data_dir, name, clean=clean)


def positions_of(spark: SparkSession, data_dir: str, path: str | None, *, clean: bool = False) -> DataFrame:
    """The positions version written at ``path``, or the data folder's own table without one.

    Jobs that change positions take such a path, so that one run can build on
    the version that another has written.
    """
    return read_path(spark, path, "positions", clean=clean) if path else table(spark, data_dir, "positions", clean=clean)
