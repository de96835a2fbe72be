"""Hand-written cases: late and odd input, patches, and updates that build on each other."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tradebook.functions.symbols import decode_position_symbol
from tradebook.operators import calendar, edits, exports, patches, summaries
from tradebook.plans import book, ingest
from tradebook.plans import exports as export_jobs
from tradebook.sources import versions
from tradebook.sources.tables import read_table, schema_of
from tradebook.streaming import feeds, jobs

DAY = dt.date(2026, 11, 20)


def _table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def _bar(n, day, close):
    at = dt.datetime(2026, day.month, day.day, 16, 0, tzinfo=dt.timezone.utc)
    return {"bar_id": n, "ticker": "QX", "ts": at, "close_price": close, "volume": 1}


def test_a_bar_that_comes_weeks_late_counts_and_compaction_keeps_the_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(feeds, "COMPACT_AFTER", 1)
    feed, run = f"{scratch}/feed", f"{scratch}/run"
    for n, day in enumerate([DAY, DAY - dt.timedelta(1), DAY - dt.timedelta(30)]):
        _table(spark, "bars", [_bar(n, day, 10.0 + n)]).write.mode("append").parquet(f"{feed}/bars.parquet")
        got = {r.day: r.close_price for r in jobs.stream_last_close(spark, feed, run_root=run).collect()}
        assert len(got) == n + 1 and got[day] == 10.0 + n
    assert os.path.isdir(f"{run}/snapshots")
    assert {r.day: r.close_price for r in jobs.stream_last_close(spark, feed, run_root=run).collect()} == got


def test_last_trading_day_before_a_closure_of_twelve_days(spark):
    closed = [(dt.date(2026, 6, 1) + dt.timedelta(n), "closed") for n in range(12)]
    days = spark.createDataFrame([(dt.date(2026, 6, 12),)], "day date")
    found = calendar.last_trading_day_of(days, spark.createDataFrame(closed, "day date, name string"))
    assert found.where("day = '2026-06-12'").first().last_trading_day == dt.date(2026, 5, 29)


def test_suffix_ending_in_a_carriage_return_is_bad(spark):
    df = spark.createDataFrame([("ABC_5\r",), ("ABC_5\n",), ("ABC_5",)], "symbol string")
    assert [r[0] for r in df.select(decode_position_symbol("symbol")["bad_suffix"]).collect()] == [True, True, False]


def test_null_column_name_is_an_unknown_column(spark):
    pos = _table(spark, "positions", [{"row_id": 1, "book": "B", "row_pos": 0}])
    rows = _table(spark, "position_edits", [{"edit_id": 1, "book": "B", "row_id": 1},
                                            {"edit_id": 2, "book": "B", "row_id": 1, "new_value": "x"}])
    assert {r.reason for r in edits.checked_edits(rows, pos).collect()} == {"unknown_column"}


def _payload(price):
    section = {"prices": [{"symbol": "QX", "price": price}]}
    return json.dumps({"identity": {"wkb": "w"}} | dict.fromkeys(
        ["equity", "short_calls", "short_puts", "long_calls", "long_puts"], section))


def test_text_after_a_document_makes_it_unusable(spark):
    rows = [{"export_id": n, "book": "B", "created": f"2026-11-20T10:0{n}:00", "payload": p}
            for n, p in enumerate([_payload(1.0), _payload(2.0) + " x", _payload(3.0) + "," + _payload(4.0)])]
    table = _table(spark, "price_exports", rows)
    assert [r.export_id for r in exports.parse_exports(table).where("usable").collect()] == [0]
    assert {r.price for r in exports.current_prices(table).collect()} == {1.0}


def test_summary_row_where_no_outcome_has_a_key(spark):
    rows = spark.createDataFrame([("B", "equity", 1, 0, None, None, None, False)],
                                 "book string, section string, row_id long, row_pos long, symbol string, "
                                 "key string, price double, success boolean")
    row = summaries.run_summary(rows).first()
    assert (row.total, row.failed, row.updated, row.success_rate) == (0, [], 0, 0.0)


def test_ingest_of_an_empty_bar_table(spark, scratch):
    _table(spark, "bars", []).write.parquet(f"{scratch}/bars.parquet")
    assert ingest.ingest_bars(spark, scratch, out_dir=f"{scratch}/out").count() == 0


def test_ingest_writes_about_one_file_for_each_expiry(spark, scratch):
    days = [dt.date(2026, 1, 1) + dt.timedelta(n) for n in range(12)]
    rows = [{"quote_row_id": n, "fetch_id": 1, "expiry": days[n % 12], "contract_symbol": f"C{n}"} for n in range(2400)]
    _table(spark, "option_chain", rows).repartition(6).write.parquet(f"{scratch}/option_chain.parquet")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        assert ingest.ingest_option_chain(spark, scratch, out_dir=f"{scratch}/out").count() == 2400
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [f for _, _, names in os.walk(f"{scratch}/out") for f in names if f.endswith(".parquet")]
    assert len(files) <= 24


def _sheet(spark):
    return _table(spark, "positions", [{"row_id": n, "book": b, "row_pos": n % 10, "notes": f"n{n}", "last_price": 1.0}
                                       for b, at in (("A", 10), ("B", 20)) for n in range(at, at + 4)])


def test_row_patches_write_named_columns_and_nulls_only(spark):
    rows = [{"patch_id": 1, "row_id": 10, "set_columns": ["notes", "notes"], "last_price": 9.0},
            {"patch_id": 2, "row_id": 11, "set_columns": ["last_price"], "last_price": 2.0},
            {"patch_id": 3, "row_id": 11, "set_columns": ["book"]},
            {"patch_id": 4, "row_id": None, "set_columns": ["notes"]},
            {"patch_id": 5, "row_id": 12, "set_columns": ["Notes"], "notes": "x"},
            {"patch_id": 6, "row_id": 13, "set_columns": None, "notes": "x"}]
    checked = patches.checked_row_patches(_table(spark, "row_patches", rows), _sheet(spark))
    assert {r.patch_id: r.reason for r in checked.collect()} == {
        1: None, 2: "repeated_row", 3: "repeated_row", 4: "unknown_row", 5: "unknown_column", 6: None}
    got = {r.row_id: (r.notes, r.last_price) for r in patches.apply_row_patches(_sheet(spark), checked).collect()}
    assert got == {n: (None if n == 10 else f"n{n}", 1.0) for n in (*range(10, 14), *range(20, 24))}


def test_blocks_follow_their_order_stay_in_their_book_and_must_fit(spark):
    def block(block_id, book, start, notes):
        return [{"patch_row_id": 100 * block_id + n, "block_id": block_id, "book": book, "start_row": start,
                 "patch_pos": 10 * n, "notes": t} for n, t in enumerate(notes)]

    rows = _table(spark, "sheet_patches", block(1, "A", 1, ["a", "b"]) + block(2, "A", 2, ["c", None])
                  + block(3, "A", 3, ["x", "x"]) + block(4, "B", -1, ["x"]) + block(5, "Z", 0, ["x"]))
    checked = patches.checked_blocks(rows, _sheet(spark))
    assert {r.block_id: r.reason for r in checked.collect()} == {
        1: None, 2: None, 3: "past_end", 4: "negative_start", 5: "past_end"}
    got = [r.notes for r in patches.apply_blocks(_sheet(spark), rows, checked).orderBy("row_id").collect()]
    assert got == ["n10", "a", "c", None, "n20", "n21", "n22", "n23"]


def test_chained_updates_all_survive(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    original = {r.row_id: r for r in read_table(spark, data, "positions").collect()}
    edited = {r.row_id: r for r in book.apply_position_edits(spark, data, out_dir=f"{scratch}/a").collect()}
    export_jobs.apply_exported_prices(spark, data, out_dir=f"{scratch}/b",
                                      positions_path=versions.latest_version(spark, f"{scratch}/a/versions"))
    final = {r.row_id: r for r in spark.read.parquet(versions.latest_version(spark, f"{scratch}/b/versions")).collect()}
    changed = [i for i in edited if edited[i].notes != original[i].notes or edited[i].holding != original[i].holding]
    assert changed and all((final[i].notes, final[i].holding) == (edited[i].notes, edited[i].holding) for i in edited)
    whole = {r.row_id: r for r in book.end_of_day_book(spark, data, out_dir=f"{scratch}/c").collect()}
    assert all((whole[i].notes, whole[i].holding, whole[i].last_price == final[i].last_price or final[i].last_price != final[i].last_price)
               == (final[i].notes, final[i].holding, True) for i in final)
