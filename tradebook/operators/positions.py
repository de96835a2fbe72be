"""Scopes, slices and expiry filters over the position snapshot.

A position row is one line of a book's sheet. ``row_pos`` is its dense,
zero-based place in the book; every positional rule here is per book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions.columns import not_blank

# The short-call detail columns the close-out clears. The symbol, days to
# expiry and intrinsic value are worksheet formulas or identity and stay.
SHORT_CALL_DETAIL_COLUMNS = [
    "sc_exp_date", "sc_strike_price", "sc_qty", "sc_book_date", "sc_fill_date",
    "sc_book_price", "sc_fill_delta", "sc_current_ask", "sc_current_delta",
    "sc_buy_back_cutoff",
]


def active_positions(positions: DataFrame) -> DataFrame:
    """The default pricing scope: a non-blank holding ('0', '-5', ' ' count)."""
    return positions.where(not_blank("holding"))


def position_slice(positions: DataFrame, start: int = 0, end: int | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Rows with ``start <= row_pos < end`` in their own book, chosen columns.

    Bounds follow Python slice rules per book: a negative bound counts from
    the book's end and ``end=None`` means the end. Non-negative bounds are
    plain literals, so the filter reaches the Parquet scan; negative ones
    join each book's size (one aggregate, nothing on the driver). An empty or
    absent column list means all columns; an unknown column is an error
    before anything runs.
    """
    cols = list(columns) if columns else [c for c in positions.columns if c not in ("book", "row_pos")]
    unknown = [c for c in cols if c not in positions.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if start >= 0 and (end is None or end >= 0):
        cond = F.col("row_pos") >= start
        if end is not None:
            cond = cond & (F.col("row_pos") < end)
        return positions.where(cond).select("book", "row_pos", *cols)
    n = F.col("_rows")

    def bound(b: int | None) -> Column:
        if b is None:
            return n
        return F.greatest(n + F.lit(b), F.lit(0)) if b < 0 else F.least(F.lit(b), n)

    sized = positions.join(_book_sizes(positions), "book")
    return (sized.where((F.col("row_pos") >= bound(start)) & (F.col("row_pos") < bound(end)))
            .select("book", "row_pos", *cols))


def expired_short_calls(positions: DataFrame) -> DataFrame:
    """Short calls that expired worthless: DTE <= 0 and intrinsic value exactly 0.

    A null or NaN intrinsic value, or a null DTE, excludes the row.
    """
    return positions.where((F.col("sc_dte") <= 0) & (F.col("sc_intrinsic_value") == 0)
                           & ~F.isnan("sc_intrinsic_value"))


def assigned_short_calls(positions: DataFrame) -> DataFrame:
    """Short calls that expired in the money: DTE <= 0 and intrinsic value > 0."""
    # Spark orders NaN above every number, so NaN is excluded explicitly.
    return positions.where((F.col("sc_dte") <= 0) & (F.col("sc_intrinsic_value") > 0)
                           & ~F.isnan("sc_intrinsic_value"))


def _book_sizes(positions: DataFrame) -> DataFrame:
    return positions.groupBy("book").agg((F.max("row_pos") + 1).alias("_rows"))


# Ranges are cut at multiples of this many positions, so that a huge range on
# a huge book is expanded by many tasks instead of one.
RANGE_CHUNK = 1 << 16


def covered_positions(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct ``(book, row_pos)`` covered by half-open ranges, clipped to the book.

    Ranges are expanded to the positions they cover, so the join back to the
    positions is an equi-join on the unique key ``(book, row_pos)``: no
    book-sized partition, whatever the skew between books. Before that, each
    range gives up what the ranges that start before it cover, so that no
    position is expanded twice. Empty or reversed ranges cover nothing.
    """
    clipped = (ranges.join(_book_sizes(positions), "book")
               .select("book",
                       F.greatest(F.col("start_pos"), F.lit(0)).alias("lo"),
                       F.least(F.col("end_pos"), F.col("_rows")).alias("hi"))
               .where(F.col("hi") > F.col("lo"))
               .groupBy("book", "lo").agg(F.max("hi").alias("hi")))
    chunk = F.explode(F.sequence(F.expr(f"lo div {RANGE_CHUNK}"), F.expr(f"(hi - 1) div {RANGE_CHUNK}")))
    pieces = (clipped.select("book", "lo", "hi", chunk.alias("chunk"))
              .select("book", "chunk", F.greatest("lo", F.col("chunk") * RANGE_CHUNK).alias("lo"),
                      F.least("hi", (F.col("chunk") + 1) * RANGE_CHUNK).alias("hi"))
              .groupBy("book", "chunk", "lo").agg(F.max("hi").alias("hi")))
    before = Window.partitionBy("book", "chunk").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.withColumn("lo", F.greatest("lo", F.max("hi").over(before)))
            .where(F.col("hi") > F.col("lo"))
            .select("book", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("row_pos")))


def selected_positions(positions: DataFrame, sheet_state: DataFrame) -> DataFrame:
    """Positions inside any selected range of their book, each once; no holding filter."""
    ranges = sheet_state.where(F.col("kind") == "selected")
    return positions.join(covered_positions(positions, ranges), ["book", "row_pos"], "left_semi")


def visible_positions(positions: DataFrame, sheet_state: DataFrame) -> DataFrame:
    """Positions that no hidden range of their own book covers."""
    ranges = sheet_state.where(F.col("kind") == "hidden")
    return positions.join(covered_positions(positions, ranges), ["book", "row_pos"], "left_anti")


def clear_short_calls(positions: DataFrame, row_ids: DataFrame) -> DataFrame:
    """Null the short-call detail columns of the rows in ``row_ids``.

    ``row_ids`` is a one-column table of keys; repeats are harmless. Every
    other cell of every row is unchanged, and the column order is kept.
    """
    hits = row_ids.select("row_id").distinct().withColumn("_clear", F.lit(True))
    joined = positions.join(hits, "row_id", "left")
    cleared = {c: F.when(F.col("_clear"), F.lit(None).cast(positions.schema[c].dataType))
                   .otherwise(F.col(c))
               for c in SHORT_CALL_DETAIL_COLUMNS}
    return joined.withColumns(cleared).select(*positions.columns)


# Reference SQL (DuckDB, over tables registered under their names) stating
# what the jobs above return; the tests compare both.

ACTIVE_POSITIONS_SQL = """
SELECT row_id, book, row_pos, symbol, holding
FROM positions
WHERE holding IS NOT NULL AND holding <> ''
"""

POSITION_SLICE_SQL = """
SELECT book, row_pos, symbol, holding
FROM positions
WHERE row_pos >= 10 AND row_pos < 50
"""

EXPIRED_SHORT_CALLS_SQL = """
SELECT row_id, book, row_pos, symbol, sc_exp_date, sc_strike_price, sc_book_price, sc_dte
FROM positions
WHERE sc_dte <= 0 AND sc_intrinsic_value = 0 AND NOT (CAST(sc_intrinsic_value AS VARCHAR) LIKE '%nan')
"""

ASSIGNED_SHORT_CALLS_SQL = """
SELECT row_id, book, row_pos, symbol, sc_exp_date, sc_intrinsic_value, sc_dte
FROM positions
WHERE sc_dte <= 0 AND sc_intrinsic_value > 0 AND NOT (CAST(sc_intrinsic_value AS VARCHAR) LIKE '%nan')
"""

SELECTED_POSITIONS_SQL = """
SELECT p.row_id, p.book, p.row_pos, p.symbol
FROM positions p
WHERE EXISTS (SELECT 1 FROM sheet_state s
              WHERE s.kind = 'selected' AND s.book = p.book
                AND p.row_pos >= s.start_pos AND p.row_pos < s.end_pos)
"""

VISIBLE_POSITIONS_SQL = """
SELECT p.row_id, p.book, p.row_pos, p.symbol
FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM sheet_state s
                  WHERE s.kind = 'hidden' AND s.book = p.book
                    AND p.row_pos >= s.start_pos AND p.row_pos < s.end_pos)
"""
