"""Ingest keeps every input row: clean plus quarantined equals the input."""

import os

import pytest
from pyspark.sql import functions as F

from tradebook.plans import ingest as ingest_jobs
from tradebook.sources import ingest, versions
from tradebook.sources.tables import KEYS, read_table


@pytest.mark.parametrize("name", ["positions", "ledger"])
def test_clean_plus_quarantine_is_the_input(spark, data_root, name):
    raw = read_table(spark, os.path.join(data_root, "odd"), name, clean=False)
    clean, quarantined = ingest.split_by_keys(raw, KEYS[name], ("book", "row_pos"))
    assert clean.count() + quarantined.count() == raw.count()
    assert clean.groupBy("book", "row_pos").count().where(F.col("count") > 1).count() == 0


def test_keyed_ingest_quarantines_null_keys_and_repeats(spark):
    # Made-up rows: a null key, a repeated (book, row_pos) and two clean rows.
    raw = spark.createDataFrame(
        [(1, "B", 0, float("nan")), (2, "B", 1, 1.0), (3, "B", 1, 2.0), (None, "B", 2, 3.0),
         (5, "B", 3, 4.0)],
        "row_id long, book string, row_pos long, last_price double")
    clean, quarantined = ingest.split_by_keys(raw, ("row_id", "book", "row_pos"), ("book", "row_pos"))
    assert sorted((r.row_id, r.last_price) for r in clean.collect()) == [(1, None), (5, 4.0)]
    assert sorted((r.row_pos, r.reason) for r in quarantined.collect()) == [
        (1, "repeated_position"), (1, "repeated_position"), (2, "null_key")]


def test_bars_are_written_by_trading_day(spark, data_root, scratch):
    out = os.path.join(scratch, "bars")
    got = ingest_jobs.ingest_bars(spark, os.path.join(data_root, "odd"), out_dir=out)
    raw = read_table(spark, os.path.join(data_root, "odd"), "bars")
    assert got.count() == raw.select("bar_id").distinct().count()
    path = versions.latest_version(spark, f"{out}/versions")
    days = [d for d in os.listdir(path.replace("file:", "")) if d.startswith("trade_day=")]
    assert len(days) >= 10


def test_sources_read_csv_json_and_catalog_tables_under_the_schema(spark, data_root, scratch):
    from tradebook.sources.tables import read_source, refresh
    src = read_table(spark, os.path.join(data_root, "sf0.001"), "sheet_state", clean=False)
    src.write.option("header", True).csv(f"{scratch}/sheet.csv")
    src.write.json(f"{scratch}/sheet.json")
    src.createOrReplaceTempView("sheet_state_view")
    want = sorted(tuple(r) for r in src.collect())
    for source, fmt in [(f"{scratch}/sheet.csv", "csv"), (f"{scratch}/sheet.json", "json"),
                        ("sheet_state_view", "table")]:
        got = read_source(spark, source, "sheet_state", fmt=fmt)
        assert got.schema == src.schema and sorted(tuple(r) for r in got.collect()) == want
    refresh(spark, f"{scratch}/sheet.json")
