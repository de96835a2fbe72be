"""Training shards that all hold the same mixture of sources.

Within its source, each row gets a rank in a seeded shuffle. Rank over source
size is a fraction between 0 and 1 at which the row stands among all rows;
sorted by it, every stretch of the whole holds each source in proportion, and
the stretch is cut into shards of equal row counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.texts import free_name

_UNIT = 2.0 ** 64


def _fraction(*columns: Column) -> Column:
    """A hash of the columns as a number in [0, 1)."""
    return F.least((F.xxhash64(*columns).cast("double") + F.lit(_UNIT / 2)) / F.lit(_UNIT), F.lit(1 - 2.0 ** -53))


def _ranked(rows: DataFrame, order: str, within: list[str], ties: list[Column], buckets: int,
            rank: str, size: str) -> DataFrame:
    """``rows`` with their rank (from 0) by ``order``, and the number of rows, among equal ``within``.

    ``order`` lies in [0, 1) and is spread evenly, so equal stretches of it
    are small groups: rows are numbered within a stretch and moved up by the
    counts of the stretches before it. No task gets a whole source.
    """
    part, before = free_name(rows, "stretch"), free_name(rows, "rows_before")
    cut = rows.withColumn(part, F.floor(F.col(order) * buckets).cast("int"))
    counts = cut.groupBy(*within, part).agg(F.count(F.lit(1)).alias(before))
    side = Window.partitionBy(*within)
    running = side.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"{c}_of_start") for c in [*within, part]],
        F.sum(before).over(side).alias(size), F.coalesce(F.sum(before).over(running), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy(*within, part).orderBy(order, *ties)) - 1
    numbered = cut.withColumn(rank, place.cast("long"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of_start")) for c in [*within, part]]
    return (numbered.join(starts, same).withColumn(rank, F.col(rank) + F.col(before))
            .drop(part, before, *[f"{c}_of_start" for c in [*within, part]]))


def interleave(rows: DataFrame, n_shards: int, key: str, source: str = "source", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Shard sizes differ by one row at most, and a shard's rows of any one
    source by about one from its fair share. A null source is a source of its
    own. The order depends on ``key``, ``seed`` and the number of rows only,
    for distinct keys; rows that repeat a key are told apart by the hash of
    their other columns, and equal rows are interchangeable. No rows give no
    shards. Input columns named ``shard`` or ``slot`` are replaced. The ranked
    rows are written to the checkpoint folder once, as two steps read them.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    # As many stretches as a stretch has rows: both grow with the square root.
    buckets = max(1, math.isqrt(total))
    shuffled, at = free_name(rows, "shuffled"), free_name(rows, "standing")
    rank, size = free_name(rows, "rank_in_source"), free_name(rows, "rows_in_source")
    place, everything = free_name(rows, "place"), free_name(rows, "rows_in_all")
    ties = [F.col(key), F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])]
    mixed = _ranked(rows.withColumn(shuffled, _fraction(F.lit(seed), F.col(key))),
                    shuffled, [source], ties, buckets, rank, size).checkpoint()
    # The offset of a source keeps many small ones from standing at the same fraction.
    offset = _fraction(F.lit(seed + 1), F.col(source))
    standing = F.least((F.col(rank) + offset) / F.col(size), F.lit(1 - 2.0 ** -53))
    placed = _ranked(mixed.withColumn(at, standing), at, [], [F.col(shuffled), *ties], buckets, place, everything)
    # Exact integer arithmetic: a shard starts at the first place that reaches its share.
    shard = F.expr(f"(`{place}` * {n_shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col(place) - first)
            .withColumn("shard", F.col("shard").cast("int"))
            .drop(shuffled, at, rank, size, place, everything))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write interleaved rows as one folder of Parquet files per shard, each file in slot order."""
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
