"""Patches of positions: named columns of single rows, and blocks of a book's sheet.

Every patch is checked before anything is written, and one that does not fit
changes nothing at all. Nulls in a patch are values and are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that a row patch, and a block, can write.
ROW_COLUMNS = ["holding", "last_price", "sc_exp_date", "sc_qty", "sc_current_ask", "notes"]
BLOCK_COLUMNS = ["holding", "last_price", "sc_current_ask", "notes"]

BLOCK = ["block_id", "book", "start_row"]


def checked_row_patches(patches: DataFrame, positions: DataFrame) -> DataFrame:
    """Every patch with ``reason``: null if it can be applied, else the first test that fails.

    The tests are unknown_row, repeated_row (another patch names the row too)
    and unknown_column. Repeats are counted before the shuffle.
    """
    repeated = (patches.where(F.col("row_id").isNotNull()).groupBy("row_id").count()
                .where("count > 1").select("row_id", F.lit(True).alias("_repeated")))
    known = positions.select("row_id", F.lit(True).alias("_known"))
    fits = F.forall("set_columns", lambda c: F.coalesce(c.isin(ROW_COLUMNS), F.lit(False)))
    return (patches.join(known, "row_id", "left").join(repeated, "row_id", "left")
            .withColumn("reason", F.when(F.col("_known").isNull(), "unknown_row")
                        .when(F.col("_repeated"), "repeated_row")
                        .when(~F.coalesce(fits, F.lit(True)), "unknown_column"))
            .select(*patches.columns, "reason"))


def apply_row_patches(positions: DataFrame, checked: DataFrame) -> DataFrame:
    """Positions with the columns that fitting patches name set to the patches' values."""
    fitting = checked.where("reason is null").select(
        "row_id", F.col("set_columns").alias("_set"), *[F.col(c).alias(f"_new_{c}") for c in ROW_COLUMNS])
    written = {c: F.when(F.array_contains("_set", c), F.col(f"_new_{c}")).otherwise(F.col(c))
               for c in ROW_COLUMNS}
    return positions.join(fitting, "row_id", "left").withColumns(written).select(*positions.columns)


def checked_blocks(patches: DataFrame, positions: DataFrame) -> DataFrame:
    """Every block (``block_id``, ``book``, ``start_row``) with ``reason``.

    ``reason`` is null if the block fits its book's sheet, else negative_start
    or past_end (which an unknown book has everywhere).
    """
    sheets = positions.groupBy("book").agg(F.count(F.lit(1)).alias("_sheet_rows"))
    end = F.col("start_row") + F.col("rows")
    return (patches.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("rows")).join(sheets, "book", "left")
            .select(*BLOCK, F.when(F.col("start_row") < 0, "negative_start")
                    .when(end > F.coalesce("_sheet_rows", F.lit(0)), "past_end").alias("reason")))


def apply_blocks(positions: DataFrame, patches: DataFrame, checked: DataFrame) -> DataFrame:
    """Positions overwritten by the fitting blocks, the later one where two overlap.

    A block's rows are numbered in their own order, so a block is one group;
    one that fits is no longer than its book's sheet.
    """
    fitting = patches.join(checked.where("reason is null").select(*BLOCK), BLOCK)
    nth = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("patch_pos", "patch_row_id")) - 1
    last = (fitting.withColumn("row_pos", F.col("start_row") + nth).groupBy("book", "row_pos")
            .agg(F.max(F.struct("block_id", "start_row", *BLOCK_COLUMNS)).alias("_new")))
    written = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c))
               for c in BLOCK_COLUMNS}
    return (positions.join(last, ["book", "row_pos"], "left").withColumns(written)
            .select(*positions.columns))


def rejects(checked_rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """All patches and blocks that cannot be applied: kind, id, book, start_row, reason."""
    rows = checked_rows.select(F.lit("row").alias("kind"), F.col("patch_id").alias("id"),
                               F.lit(None).cast("string").alias("book"),
                               F.lit(None).cast("long").alias("start_row"), "reason")
    found = blocks.select(F.lit("block").alias("kind"), F.col("block_id").alias("id"), "book", "start_row", "reason")
    return rows.unionByName(found).where("reason is not null")
