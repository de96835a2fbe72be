"""Linking similar items: connected components, and exact comparison within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Summed weight up to which a group is compared in one piece. A larger group
# is cut into blocks of about this weight, and each pair of blocks is a task
# of its own.
BLOCK_WEIGHT = 500_000
# Small groups share tasks of about this summed weight.
TASK_WEIGHT = 100_000

# Items with the most edges, up to so many, whose smallest neighbours are sent
# to every task, so that their edges need not meet in one.
HUBS = 1000

_COMPARED = "item binary, n_links long, low binary"


def components(edges: DataFrame) -> DataFrame:
    """``(item, root)`` for every item that has an edge: the smallest item that it reaches.

    ``edges`` has the columns ``item`` and ``low`` of any one orderable type.
    Every round links each item's neighbours to the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left; their
    number of rounds grows with the logarithm of the longest chain. The edges
    from a hub to larger items, as all groups of look-alikes have them, are
    not brought together in one task.
    """
    links = (edges.select(F.greatest("item", "low").alias("item"), F.least("item", "low").alias("low"))
             .where("item != low").distinct().checkpoint())
    while True:
        near = links.union(links.select("low", "item")).toDF("item", "near")
        smallest = near.groupBy("item").agg(F.min("near").alias("root"), F.count(F.lit(1)).alias("edges")).checkpoint()
        # In a star only the smallest item has several edges.
        if smallest.where("edges > 1 and root < item").isEmpty():
            return smallest.select("item", F.least("item", "root").alias("root"))
        hubs = smallest.orderBy(F.desc("edges"), "item").limit(HUBS).select(F.col("item").alias("low"), F.col("root").alias("known"))
        # What a hub's edge needs is known before the join, so there it goes by its larger item.
        upward = (links.join(F.broadcast(hubs), "low", "left")
                  .withColumn("at", F.when(F.col("known").isNull(), F.col("low")).otherwise(F.col("item"))))
        large = upward.join(smallest.select(F.col("item").alias("at"), "root"), "at").select(
            "item", F.least("low", F.coalesce("known", "root")).alias("low"))
        small = large.withColumn("root", F.min("low").over(Window.partitionBy("item")))
        links = (small.select("root", F.explode(F.array("item", "low")).alias("item")).where("item != root")
                 .select("item", F.col("root").alias("low")).distinct().checkpoint())


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (``item``, ``key``) whose key two items or more have.

    Of keys that the very same items have, only the smallest is returned.
    """
    common = (keys.groupBy("key")
              .agg(F.min("item").alias("low"), F.max("item").alias("high"), F.count(F.lit(1)).alias("items"),
                   F.bit_xor(F.xxhash64("item")).alias("members"))
              .where("low != high").groupBy("low", "high", "items", "members").agg(F.min("key").alias("key")))
    return keys.join(common.select("key"), "key")


def _reached(linked: np.ndarray, copies: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each row of a symmetric matrix with a link: its number, the linked copies, and the first row it reaches."""
    row, column = np.nonzero(linked)
    if not len(row):
        return
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    at, label = row[starts], np.arange(len(linked))
    while True:
        near = label.copy()
        near[at] = np.minimum(label[at], np.minimum.reduceat(label[column], starts))
        near = near[near]
        if (near == label).all():
            break
        label = near
    yield from zip(at.tolist(), np.add.reduceat(copies[column], starts).tolist(), label[at].tolist())


def compare(members: DataFrame, similar: Callable[[list, list | None], np.ndarray]) -> DataFrame:
    """Compare the items of each group exactly, without a row for any pair.

    ``members`` has ``group``, ``item`` (binary), ``copies`` (documents that the
    item stands for), ``weight`` and ``payload``. ``similar`` takes the payloads
    of two blocks (or of one and None) and returns which pairs are linked.
    Returns rows ``(item, n_links, low)``: the summed copies of the items linked
    to it in one pair of blocks, and the smallest item that it reaches there. An
    item has a row for each block it was compared with; items without a link
    have none.
    """
    sizes = members.groupBy("group").agg(F.sum("weight").alias("group_weight")).checkpoint()
    total = sizes.agg(F.sum("group_weight")).first()[0] or 0
    pools = max(1, total // TASK_WEIGHT)
    blocks = F.ceil(F.col("group_weight") / BLOCK_WEIGHT).cast("int")
    cut = (members.join(sizes, "group").withColumn("blocks", blocks)
           .withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("group", "item", "copies", "payload", "own",
                   F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                   F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(pools)))
                   .otherwise(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
                   .alias("task")))

    def linked_in(rows: pd.DataFrame, within: bool) -> Iterator[tuple]:
        items, copies = rows["item"].tolist(), rows["copies"].to_numpy()
        payloads = rows["payload"].tolist()
        if within:
            linked = similar(payloads, None)
            np.fill_diagonal(linked, False)
        else:
            first = (rows["own"] == rows["a"]).to_numpy()
            left, right = np.flatnonzero(first), np.flatnonzero(~first)
            linked = np.zeros((len(items), len(items)), bool)
            if len(left) and len(right):
                found = similar([payloads[i] for i in left], [payloads[i] for i in right])
                linked[np.ix_(left, right)] = found
                linked[np.ix_(right, left)] = found.T
        for i, others, low in _reached(linked, copies):
            yield items[i], others, items[low]

    def task(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["group", "a", "b", "item"]).sort_values("item")
        found = [x for (_, a, b), part in rows.groupby(["group", "a", "b"], sort=False) if len(part) > 1
                 for x in linked_in(part, a == b)]
        return pd.DataFrame(found, columns=["item", "n_links", "low"])

    return cut.groupBy("task").applyInPandas(task, _COMPARED)


def classes(rows: DataFrame, compared: DataFrame, id_column: str) -> DataFrame:
    """``rows`` (``item`` and an id) with ``class_id`` and ``n_links``.

    ``class_id`` is the smallest id among the rows that links reach, the row
    itself and its copies included, and ``n_links`` the number of other rows
    linked directly, copies included. A null item links with nothing.
    """
    counted = (rows.where("item is not null").groupBy("item")
               .agg(F.count(F.lit(1)).alias("copies"), F.min(id_column).alias("first")))
    roots = components(compared.select("item", "low"))
    links = compared.groupBy("item").agg(F.sum("n_links").alias("others"))
    grouped = (counted.join(roots, "item", "left").join(links, "item", "left")
               .withColumn("root", F.coalesce("root", "item")).checkpoint())
    least = grouped.groupBy("root").agg(F.min("first").alias("class_id"))
    known = grouped.join(least, "root").select(
        "item", "class_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return (rows.join(known, "item", "left")
            .withColumn("class_id", F.coalesce("class_id", id_column))
            .withColumn("n_links", F.coalesce("n_links", F.lit(0))))
