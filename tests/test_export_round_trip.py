"""Export documents round-trip: write, read back, apply to positions, verify."""

import os

from pyspark.sql import functions as F

from tradebook.operators import exports
from tradebook.plans import exports as export_jobs
from tradebook.sources import versions
from tradebook.sources.tables import read_table


def test_written_documents_apply_and_verify(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "exports")
    sections = export_jobs.export_prices(spark, d, created="2026-11-20T22:00:00", out_dir=out)
    books = [r.book for r in read_table(spark, d, "positions").select("book").distinct().collect()]
    assert sections.count() == 5 * len(books)
    assert sections.where(F.col("total") != F.col("succeeded") + F.col("failed")).count() == 0

    folder = versions.latest_version(spark, f"{out}/documents")
    docs = (spark.read.text(folder).withColumnRenamed("value", "payload")
            .withColumn("export_id", F.xxhash64("book"))
            .withColumn("created", F.lit("2026-11-20T22:00:00")))
    parsed = exports.parse_exports(docs)
    assert parsed.where(~F.col("usable")).count() == 0
    assert parsed.count() == len(books)
    assert sorted(r.book for r in parsed.select("book").collect()) == sorted(books)

    positions = read_table(spark, d, "positions", clean=False)
    applied = exports.apply_exported_prices(positions, docs)
    checked = exports.verify_price_writes(applied, docs)
    bad = checked.where(F.col("status") != "ok")
    assert checked.count() > 0 and bad.count() == 0
