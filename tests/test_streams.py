"""Streams resume from their checkpoint and agree with the batch jobs."""

import os

from pyspark.sql import functions as F

from tests.oracle import _norm
from tradebook.operators import exports
from tradebook.sources.tables import read_table
from tradebook.streaming import jobs


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


def test_export_stream_resumes_without_reapplying(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01")
    feed_dir = os.path.join(scratch, "data")
    read_table(spark, src, "positions", clean=False).write.parquet(f"{feed_dir}/positions.parquet")
    docs = read_table(spark, src, "price_exports", clean=False)
    newest_first = docs.orderBy(F.col("created").desc()).limit(2)
    older = docs.join(newest_first.select("export_id"), "export_id", "left_anti")
    # The newest documents arrive first, the older ones later: late arrivals must not win.
    newest_first.write.mode("append").parquet(f"{feed_dir}/price_exports.parquet")
    run = os.path.join(scratch, "run")
    first = _rows(jobs.stream_apply_exports(spark, feed_dir, run_root=run))
    older.write.mode("append").parquet(f"{feed_dir}/price_exports.parquet")
    second = _rows(jobs.stream_apply_exports(spark, feed_dir, run_root=run))
    batches = len([d for d in os.listdir(f"{run}/changes") if d.startswith("batch=")])
    third = _rows(jobs.stream_apply_exports(spark, feed_dir, run_root=run))
    assert batches == len([d for d in os.listdir(f"{run}/changes") if d.startswith("batch=")])
    whole = _rows(exports.apply_exported_prices(
        read_table(spark, src, "positions", clean=False),
        read_table(spark, src, "price_exports")).select(
            "row_id", "book", "last_price", "sc_current_ask", "sp_current_ask",
            "lc_contract_value", "lp_contract_value"))
    assert second == third == whole
    assert len(first) == len(whole)


def test_last_close_stream_matches_batch_per_day(spark, data_root):
    from tradebook.functions.time import market_date
    d = os.path.join(data_root, "odd")
    got = _rows(jobs.stream_last_close(spark, d))
    bars = read_table(spark, d, "bars").where(F.col("close_price").isNotNull())
    want = _rows(bars.groupBy("ticker", market_date("ts").alias("day"))
                 .agg(F.max(F.struct("ts", "bar_id", "close_price")).alias("b"))
                 .select("ticker", "day", "b.close_price", "b.ts", "b.bar_id"))
    assert got == want


def test_streams_over_empty_feeds_return_empty_results(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    feed_dir = os.path.join(scratch, "empty")
    for name in ("positions", "bars", "option_chain", "position_edits", "price_exports"):
        df = read_table(spark, src, name, clean=False)
        if name == "positions":
            df.write.parquet(f"{feed_dir}/{name}.parquet")
        else:
            df.limit(0).write.parquet(f"{feed_dir}/{name}.parquet")
    assert jobs.stream_last_close(spark, feed_dir).count() == 0
    assert jobs.stream_latest_chain_quotes(spark, feed_dir).count() == 0
    assert jobs.stream_position_edits(spark, feed_dir).count() == 0
    applied = jobs.stream_apply_exports(spark, feed_dir)
    assert applied.count() == read_table(spark, src, "positions").count()


def test_bounded_micro_batches_give_the_same_last_closes(spark, data_root, scratch):
    from tradebook.functions.time import market_date
    src = os.path.join(data_root, "sf0.01")
    feed_dir = os.path.join(scratch, "bars_feed")
    bars = read_table(spark, src, "bars", clean=False)
    # Four part files, streamed one per micro-batch, newest day first.
    for day in (20, 19, 18, 17):
        part = bars.where(F.dayofmonth("ts") == day) if day != 17 else bars.where(F.dayofmonth("ts") <= 17)
        part.write.mode("append").parquet(f"{feed_dir}/bars.parquet")
    run = os.path.join(scratch, "run")
    got = _rows(jobs.stream_last_close(spark, feed_dir, run_root=run, max_files_per_trigger=1))
    batches = [d for d in os.listdir(f"{run}/changes") if d.startswith("batch=")]
    clean = read_table(spark, src, "bars").where(F.col("close_price").isNotNull())
    want = _rows(clean.groupBy("ticker", market_date("ts").alias("day"))
                 .agg(F.max(F.struct("ts", "bar_id", "close_price")).alias("b"))
                 .select("ticker", "day", "b.close_price", "b.ts", "b.bar_id"))
    assert len(batches) >= 4 and got == want


def test_export_stream_reports_unparseable_payloads(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    feed_dir = os.path.join(scratch, "feed")
    read_table(spark, src, "positions", clean=False).write.parquet(f"{feed_dir}/positions.parquet")
    docs = read_table(spark, src, "price_exports", clean=False)
    docs.write.mode("append").parquet(f"{feed_dir}/price_exports.parquet")
    run = os.path.join(scratch, "run")
    before = _rows(jobs.stream_apply_exports(spark, feed_dir, run_root=run))
    # Made-up truncated document, newer than every real one, for the first book.
    book = docs.select("book").first().book
    spark.createDataFrame([(999, book, "2099-01-01T00:00:00", '{"identity": {"wkb": "x"')],
                          docs.schema).write.mode("append").parquet(f"{feed_dir}/price_exports.parquet")
    after = _rows(jobs.stream_apply_exports(spark, feed_dir, run_root=run))
    rejects = spark.read.parquet(f"{run}/rejects").collect()
    assert [r.export_id for r in rejects] == [999]
    assert after == before


def test_edit_stream_writes_the_same_rejects_as_the_batch_job(spark, data_root, scratch):
    from tradebook.operators import edits
    d = os.path.join(data_root, "odd")
    run = os.path.join(scratch, "run")
    jobs.stream_position_edits(spark, d, run_root=run).count()
    streamed = {(r.edit_id, r.reason) for r in spark.read.parquet(f"{run}/rejects").collect()}
    batch = {(r.edit_id, r.reason) for r in edits.edit_rejects(
        read_table(spark, d, "position_edits"), read_table(spark, d, "positions", clean=False)).collect()}
    assert streamed == batch and batch
