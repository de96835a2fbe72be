"""Exchange calendar: trading days and the last trading day on or before a date.

A trading day is a Monday to Friday that is not an exchange holiday. One
calendar covers all days in question; the last trading day is carried forward
over however many closed days follow it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebook.functions.time import market_close


def last_trading_day_of(days: DataFrame, holidays: DataFrame, *,
                        floor: dt.date | None = None) -> DataFrame:
    """(day, is_trading_day, last_trading_day) for every day from before the first to the last ``day``.

    The calendar starts a week before the earliest day or holiday, so that a
    trading day comes before any closure, or on ``floor``, before which no day
    counts. It has one row per calendar day, a few thousand whatever the size
    of the data, so it may be broadcast.
    """
    span = (days.select("day").agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .join(holidays.agg(F.min("day").alias("holiday")), F.lit(True)))
    start = F.date_sub(F.least("first", "holiday"), 7) if floor is None else F.lit(floor)
    calendar = span.where(F.col("last") >= start).select(F.explode(F.sequence(start, F.col("last"))).alias("day"))
    closed = holidays.select("day").distinct().withColumn("closed", F.lit(True))
    trades = ~F.dayofweek("day").isin(1, 7) & F.col("closed").isNull()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(F.broadcast(closed), "day", "left").withColumn("is_trading_day", trades)
            .select("day", "is_trading_day",
                    F.max(F.when(F.col("is_trading_day"), F.col("day"))).over(so_far).alias("last_trading_day")))


def last_trading_days(spark: SparkSession, holidays: DataFrame, start: dt.date,
                      end: dt.date) -> DataFrame:
    """For every calendar day in [start, end], whether it trades and the last trading day."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return last_trading_day_of(days, holidays, floor=start)


def exit_fill_times(positions: DataFrame) -> DataFrame:
    """16:00 New York on every distinct short-call expiry, as a UTC instant."""
    return (positions.select("sc_exp_date").where(F.col("sc_exp_date").isNotNull()).distinct()
            .select("sc_exp_date", market_close("sc_exp_date").alias("exit_fill_time")))


LAST_TRADING_DAYS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2024-01-01', DATE '2027-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
t AS (
  SELECT day, dayofweek(day) NOT IN (0, 6) AND day NOT IN (SELECT day FROM market_holidays)
           AS is_trading_day
  FROM days)
SELECT a.day, a.is_trading_day,
       (SELECT max(b.day) FROM t b WHERE b.is_trading_day AND b.day <= a.day) AS last_trading_day
FROM t a
"""

EXIT_FILL_TIMES_SQL = """
SELECT DISTINCT sc_exp_date,
       timezone('America/New_York', CAST(sc_exp_date AS TIMESTAMP) + INTERVAL 16 HOUR) AS exit_fill_time
FROM positions WHERE sc_exp_date IS NOT NULL
"""
