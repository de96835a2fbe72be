"""Jobs over the trade-leg ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.operators import ledger as led
from tradebook.plans.common import table


def open_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs not marked exactly 'Y', with their entry premium."""
    return led.open_legs(table(spark, data_dir, "ledger", clean=False))


def closed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs marked exactly 'Y', with how they were closed."""
    return led.closed_legs(table(spark, data_dir, "ledger"))


def campaign_leg_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and leg type: legs, open legs, closed legs."""
    return led.campaign_leg_counts(table(spark, data_dir, "ledger"))


def entry_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg's entry premium parsed from its entry text."""
    return led.entry_premiums(table(spark, data_dir, "ledger"))


def latest_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest campaign id per book and symbol, with its leg count."""
    return led.latest_campaign(table(spark, data_dir, "ledger"))


def open_short_calls_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open short calls per book and expiry: legs, contracts, symbols."""
    return led.open_short_calls_by_expiry(table(spark, data_dir, "ledger"))
