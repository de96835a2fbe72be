"""Near-duplicate embeddings: hashing to cells of the E8 lattice.

Random projections to eight dimensions are rounded to the nearest point of
the E8 lattice, the densest packing there. In several tables, each vector
joins its own cell and the neighbouring cells that it lies closest to;
vectors that share a cell are verified by their cosine.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm import links
from tradebook.llm.texts import with_text_columns

SIMILARITY = 0.98
# At a cosine of 0.98 one table brings 92 % of pairs together at this scale
# and number of neighbouring cells, four tables more than 99.99 %.
TABLES = 4
NEIGHBOURS = 4
SCALE = 10.0

# Weight of a vector when groups are cut into blocks: up to 2,000 in a block.
_WEIGHT = 250


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours.

    Two coordinates of +-1 and else 0, or all of +-1/2 with an even number of minus signs.
    """
    whole = [np.bincount(at, signs, 8) for at in itertools.combinations(range(8), 2)
             for signs in itertools.product((1.0, -1.0), repeat=2)]
    half = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: of whole coordinates, or all moved by a half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each unit vector's cells in all tables, its own and the nearest neighbours, as hashes."""
    rng = np.random.default_rng(seed)
    steps, found = shortest_vectors(), []
    mix = rng.integers(1, 2 ** 62, 8, np.int64) * 2 + 1
    for table in range(TABLES):
        # Eight orthogonal directions; of fewer dimensions, as many as there are.
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], 8)))[0]
        axes = np.pad(axes, ((0, 0), (0, 8 - axes.shape[1])))
        x = vectors @ axes * SCALE * np.sqrt(vectors.shape[1] / 64) + rng.uniform(0, 2, 8)
        own = nearest_point(x)
        closest = np.argsort(-((x - own) @ steps.T), axis=1, kind="stable")[:, :NEIGHBOURS]
        points = np.concatenate([own[:, None], own[:, None] + steps[closest]], axis=1)
        found.append(((2 * points).astype(np.int64) * mix).sum(axis=2) * 31 + table)
    return np.concatenate(found, axis=1)


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length one in double precision; None if it has no direction."""
    if values is None or any(v is None for v in values):
        return None
    v = np.array(values, np.float64)
    if not len(v) or not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


def similar_vectors(left: list, right: list | None) -> np.ndarray:
    """Which pairs of packed unit vectors have a cosine of :data:`SIMILARITY` or more."""
    a = np.array([np.frombuffer(p) for p in left])
    b = a if right is None else np.array([np.frombuffer(p) for p in right])
    return a @ b.T >= SIMILARITY


def near_duplicates(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors of equal label and length are linked if their cosine is
    :data:`SIMILARITY` or more: ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest key that links reach (the row's own if
    none), and ``kept`` marks the row that has it. Nothing links with a null
    label, nor with a vector that is null, empty or zero or holds a null or
    non-finite component. Equal vectors are compared once and counted each.
    """

    def make():
        def rows(values: list) -> list[tuple]:
            units = [unit_vector(v) for v in values]
            found: list[tuple] = [(None, None)] * len(units)
            for size in {len(u) for u in units if u is not None}:
                at = [i for i, u in enumerate(units) if u is not None and len(u) == size]
                for i, own in zip(at, cells(np.array([units[i] for i in at]))):
                    found[i] = units[i].tobytes(), np.unique(own)
            return found

        return rows

    source = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    unit = (with_text_columns(source, make, {"unit": "binary", "cells": "array<long>"}, "embedding", "array<double>")
            .withColumn("item", F.when(F.col("label").isNotNull(), F.unhex(F.sha2(
                F.concat(F.col("label").cast("string").cast("binary"), F.lit(b" "), "unit"), 256))))
            .drop("embedding").checkpoint())
    items = (unit.where("item is not null").groupBy("item")
             .agg(F.count(F.lit(1)).alias("copies"), F.first("unit").alias("payload"), F.first("cells").alias("cells"),
                  F.first("label").alias("label"), F.lit(_WEIGHT).alias("weight")).checkpoint())
    keys = items.select("item", F.explode("cells").alias("cell"), "label", F.octet_length("payload").alias("size"))
    met = links.shared_keys(keys.select("item", F.xxhash64("cell", "label", "size").alias("key")))
    plain = items.select("item", "copies", "weight", "payload", "label")
    in_cells = met.select("item", F.col("key").alias("group")).join(plain, "item")
    # Links found cell by cell make the components. Within each of them all
    # vectors are compared once more, so that a link found in several cells counts once.
    roots = links.components(links.compare(in_cells, similar_vectors))
    compared = links.compare(roots.withColumnRenamed("root", "group").join(plain, "item"), similar_vectors).checkpoint()
    return links.classes(unit.select("id", "item"), compared, "id").select(
        F.col("id").alias(key), "n_links", F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
