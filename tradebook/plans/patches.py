"""Jobs that apply patch tables to the positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradebook.operators import patches
from tradebook.plans.common import positions_of, table
from tradebook.session import work_dir
from tradebook.sources import versions


def patch_rejects(spark: SparkSession, data_dir: str, *, positions_path: str | None = None) -> DataFrame:
    """Row patches and sheet blocks that cannot be applied, with the first reason."""
    positions = positions_of(spark, data_dir, positions_path)
    return patches.rejects(
        patches.checked_row_patches(table(spark, data_dir, "row_patches", clean=False), positions),
        patches.checked_blocks(table(spark, data_dir, "sheet_patches", clean=False), positions))


def patch_positions(spark: SparkSession, data_dir: str, *, positions_path: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Check all row patches, write the rejected ones, then the patched positions version."""
    root = out_dir or work_dir(spark, "tradebook", "patch_positions")
    positions = positions_of(spark, data_dir, positions_path)
    checked = spark.read.parquet(versions.write_version(
        patches.checked_row_patches(table(spark, data_dir, "row_patches", clean=False), positions),
        f"{root}/checks"))
    versions.write_version(checked.where("reason is not null"), f"{root}/rejects")
    return spark.read.parquet(versions.write_version(
        patches.apply_row_patches(positions, checked), f"{root}/versions"))


def update_slice(spark: SparkSession, data_dir: str, *, positions_path: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Check all sheet blocks, write the rejected ones, then the overwritten positions version."""
    root = out_dir or work_dir(spark, "tradebook", "update_slice")
    positions = positions_of(spark, data_dir, positions_path)
    blocks = table(spark, data_dir, "sheet_patches", clean=False)
    checked = spark.read.parquet(versions.write_version(
        patches.checked_blocks(blocks, positions), f"{root}/checks"))
    versions.write_version(checked.where("reason is not null"), f"{root}/rejects")
    path = versions.write_version(patches.apply_blocks(positions, blocks, checked), f"{root}/versions")
    return spark.read.parquet(path).select("row_id", "book", "row_pos", *patches.BLOCK_COLUMNS)
