"""Worked cases of the runs that change the books, of their reviews, and of what they may read or refuse."""

import contextlib
import datetime as dt
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from tradebook.operators import closeout, exports, options, positions, review, summaries
from tradebook.plans import book
from tradebook.plans import exports as export_jobs
from tradebook.plans import review as review_jobs
from tradebook.sources import versions
from tradebook.sources.tables import read_table, schema_of
from tradebook.streaming import jobs

DAY = dt.date(2026, 11, 20)
CALL = "QX261120C00050000"


def _table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def _folder(spark, scratch, **tables):
    """A data folder with the given rows, and empty tables for the rest."""
    for name in ("positions", "ledger", "equity_quotes", "bars", "option_chain", "position_edits", "price_exports",
                 "market_holidays"):
        _table(spark, name, tables.get(name, [])).write.parquet(f"{scratch}/data/{name}.parquet")
    return f"{scratch}/data"


def _expired(n, symbol, value, **more):
    return {"row_id": n, "book": "B", "row_pos": n, "symbol": symbol, "sc_dte": 0, "sc_intrinsic_value": value,
            "sc_exp_date": DAY, "sc_strike_price": 50.0, "last_price": 51.5, **more}


def _leg(n, symbol, campaign=1):
    return {"leg_id": n, "book": "B", "row_pos": n, "symbol": symbol, "campaign_id": campaign, "leg_type": "SC",
            "exp_date": DAY, "strike_price": 50.0, "qty": 1}


def test_assigned_calls_take_legs_that_worthless_ones_leave(spark, scratch):
    folder = _folder(spark, scratch,
                     positions=[_expired(0, "QX_1.1", 1.5), _expired(1, "QX_1.2", 0.0), _expired(2, "QX_1.3", 1.5),
                                _expired(3, "ZV", 2.0, last_price=float("nan")), _expired(4, "ZV", None)],
                     ledger=[_leg(10, "QX"), _leg(11, "QX"), _leg(12, "ZV", 2)])
    found = {r.row_id: r for r in book.close_assigned_short_calls(spark, folder, out_dir=f"{scratch}/out").collect()}
    # Row 1 expired worthless and comes first, though row 0 stands above it; without book prices it needs
    # a choice of two legs, so it stays open and the assigned rows meet the same choice.
    assert {n: (r.status, r.leg_id) for n, r in found.items()} == {
        0: ("missing_premium", None), 2: ("missing_premium", None), 3: ("closed", 12)}
    assert tuple(found[3])[5:] == ("OPEX", "Assignment", None, dt.datetime(2026, 11, 20, 21, 0))
    ledger = {r.leg_id: r for r in versions.read_latest(spark, f"{scratch}/out/ledger").collect()}
    assert [ledger[n].is_closed for n in (10, 11, 12)] == [None, None, "Y"]
    cleared = {r.row_id: r.sc_exp_date for r in versions.read_latest(spark, f"{scratch}/out/positions").collect()}
    assert cleared == {0: DAY, 1: DAY, 2: DAY, 3: None, 4: DAY}
    with pytest.raises(RuntimeError):
        book.close_assigned_short_calls(spark, folder, strict=True, out_dir=f"{scratch}/strict")


def test_no_leg_is_closed_twice(spark, scratch):
    folder = _folder(spark, scratch, positions=[_expired(0, "QX", 3.0), _expired(1, "QX", 0.0)], ledger=[_leg(10, "QX")])
    found = book.close_assigned_short_calls(spark, folder, out_dir=f"{scratch}/out").collect()
    assert [(r.row_id, r.status) for r in found] == [(0, "no_open_leg")]
    (leg,) = versions.read_latest(spark, f"{scratch}/out/ledger").collect()
    assert (leg.is_closed, leg.exit_trade) == ("Y", "Expiration")


def test_repricing_keeps_old_prices_where_it_finds_none(spark, scratch):
    rows = [{"row_id": 1, "book": "B", "row_pos": 0, "symbol": "QX", "holding": "5", "last_price": 1.0},
            {"row_id": 2, "book": "B", "row_pos": 1, "symbol": "QX", "last_price": 2.0, "sc_symbol": CALL, "notes": "mine"},
            {"row_id": 3, "book": "B", "row_pos": 2, "symbol": "ZV", "holding": "5", "last_price": 3.0, "sc_current_ask": 4.0},
            {"row_id": 4, "book": "C", "row_pos": 0, "symbol": "QX", "last_price": 5.0}]
    at = dt.datetime(2026, 11, 20, 20, 0)
    folder = _folder(spark, scratch, positions=rows,
                     equity_quotes=[{"quote_id": 1, "ticker": "QX", "quoted_at": at, "last_price": 61.5}],
                     option_chain=[{"quote_row_id": 1, "fetch_id": 1, "fetched_at": at, "underlying": "QX", "expiry": DAY,
                                    "call_put": "C", "contract_symbol": CALL, "strike": 50.0, "bid": 1.0, "ask": 1.2}])
    found = export_jobs.reprice_books(spark, folder, out_dir=f"{scratch}/out").collect()
    assert sorted((r.row_id, r.last_price, r.sc_current_ask, r.written) for r in found) == [
        (1, 61.5, None, 1), (2, 61.5, 1.2, 2), (3, 3.0, 4.0, 0), (4, 5.0, None, 0)]
    written = {r.row_id: r for r in versions.read_latest(spark, f"{scratch}/out/positions").collect()}
    assert written[2].notes == "mine" and written[2].sc_symbol == CALL
    assert versions.read_latest(spark, f"{scratch}/out/run_summary").count() == 2


def test_changes_name_the_last_update_and_leave_out_what_was_set_back(spark):
    state = lambda *rows: spark.createDataFrame(
        [(n, "B", n, *r) for n, r in enumerate(rows)],
        "row_id long, book string, row_pos long, last_price double, sc_exp_date date, notes string")
    before = state((1.0, DAY, "a"), (float("nan"), None, ""), (2.0, DAY, "x"))
    first = state((5.0, DAY, "b"), (None, None, None), (3.0, DAY, "x"))
    last = state((5.0000001, None, "B"), (None, None, None), (2.0, DAY, "x"))
    found = review.cell_changes(before, {"edits": first, "close_out": last}).collect()
    assert sorted(map(tuple, found)) == [
        (0, "last_price", "B", 1.0, 5.0000001, None, None, "edits"),
        (0, "notes", "B", None, None, "a", "B", "close_out"),
        (0, "sc_exp_date", "B", None, None, "2026-11-20", None, "close_out"),
        (1, "notes", "B", None, None, "", None, "edits")]


def test_changes_put_into_the_positions_give_the_end_of_day_book(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    changes = {(r.row_id, r.column_name): r for r in review_jobs.end_of_day_changes(spark, folder).collect()}
    stored = {r.row_id: r.asDict() for r in read_table(spark, folder, "positions").collect()}
    assert {r.changed_by for r in changes.values()} >= {"edits", "exports", "buyback_limits"}
    for (row, column), change in changes.items():
        old = stored[row][column]
        text = isinstance(old, (str, dt.date)) or change.old_text is not None or change.new_text is not None
        assert (str(old) if text and old is not None else old) == (change.old_text if text else change.old_number)
        stored[row][column] = change.new_text if text else change.new_number
    for row in book.end_of_day_book(spark, folder).collect():
        for column, value in row.asDict().items():
            now = stored[row.row_id][column]
            if isinstance(value, float) and value == value and now is not None:
                assert now == pytest.approx(value, abs=1e-6)
            else:
                assert str(now) == str(None if value != value else value)


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, scratch):
    call = {"row_id": 1, "book": "B", "row_pos": 0, "symbol": "QX", "sc_symbol": CALL, "sc_exp_date": DAY,
            "sc_book_date": dt.date(2026, 10, 21), "sc_book_price": 0.35}
    line = lambda n, fetch, day, ask, bid=0.01: {
        "quote_row_id": n, "fetch_id": fetch, "fetched_at": dt.datetime(2026, *day, 15, 0), "underlying": "QX",
        "expiry": DAY, "call_put": "C", "contract_symbol": CALL, "strike": 50.0, "bid": bid, "ask": ask}
    # 20 % of the premium is 0.07 until the middle of the term, then 10 % is 0.035.
    lines = [line(9, 5, (11, 10), 0.03), line(8, 4, (11, 6), 0.07), line(3, 2, (11, 2), 0.01), line(2, 2, (11, 2), 0.5),
             line(5, 3, (11, 5), 0.07), line(1, 1, (10, 20), 0.01), line(6, 6, (11, 1), None, None)]
    folder = _folder(spark, scratch, positions=[call])
    for n, late in enumerate(lines):
        _table(spark, "option_chain", [late]).write.mode("append").parquet(f"{folder}/option_chain.parquet")
        found = [(r.fetch_id, r.ask) for r in jobs.stream_buyback_alerts(spark, folder, run_root=f"{scratch}/run").collect()]
        assert found == {0: [(5, 0.03)], 1: [(5, 0.03)], 2: [(2, 0.01)], 3: [(5, 0.03)]}.get(n, [(3, 0.07)])


def _payload():
    section = {"symbol_column": "Symbol", "target_column": "Last Price", "prices": [{"symbol": "QX", "price": 1.5}],
               "summary": {"total": 1, "succeeded": 1, "failed": 0, "failed_symbols": []}}
    return json.dumps({"identity": {"wkb": "w", "wks": "s", "tbl": "t", "created": "c"},
                       **{name: section for _, name, *_ in summaries.EXPORT_SECTIONS}})


def test_only_one_whole_json_document_is_usable(spark):
    good = _payload()
    # Deliberately broken in one way each.
    bad = [good + "]", good + "] stray", good + "}", good + " stray", good + "," + good, good[:-1], "[" + good + "]",
           good.replace('"', "'"), good.replace("1.5", "NaN", 1), good + '}, "e": {', "null", "", None]
    rows = [(n, "B", "2026-11-20T10:00:00", p) for n, p in enumerate([good, f"\n {good} \n", *bad])]
    parsed = exports.parse_exports(spark.createDataFrame(rows, "export_id long, book string, created string, payload string"))
    assert sorted(r.export_id for r in parsed.where("usable").collect()) == [0, 1]


def test_equal_and_overlapping_ranges_cover_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(positions, "RANGE_CHUNK", 64)
    rows = spark.range(500).select(F.lit("B").alias("book"), F.col("id").alias("row_pos"))
    ranges = [(0, 300)] * 200 + [(50, 320), (310, 330), (400, 400), (480, 999), (-5, 2), (90, 10)]
    state = spark.createDataFrame([("B", a, b) for a, b in ranges], "book string, start_pos long, end_pos long")
    covered = [r.row_pos for r in positions.covered_positions(rows, state).collect()]
    assert sorted(covered) == [*range(330), *range(480, 500)]


def test_only_requested_expiries_of_an_ingested_chain_are_read(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    chain = read_table(spark, folder, "option_chain")
    chain.write.partitionBy("expiry").parquet(f"{scratch}/chain")
    sheet = read_table(spark, folder, "positions").where("sc_strike_price > 0")
    stored = spark.read.parquet(f"{scratch}/chain")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        options.chain_lookup(sheet, stored).explain()
    assert "dynamicpruning" in plan.getvalue()
    assert sorted(options.chain_lookup(sheet, stored).collect(), key=str) == sorted(
        options.chain_lookup(sheet, chain).collect(), key=str)


def test_an_infinite_ask_by_hand_is_above_any_limit(spark, scratch):
    call = {"row_id": 1, "book": "B", "row_pos": 0, "symbol": "QX", "sc_symbol": CALL, "sc_exp_date": DAY,
            "sc_book_date": dt.date(2026, 11, 1), "sc_book_price": 1.0, "sc_current_ask": 0.01}
    edit = {"edit_id": 1, "book": "B", "row_id": 1, "column_name": "sc_current_ask", "new_value": "Infinity",
            "edited_at": dt.datetime(2026, 11, 20, 12, 0), "editor": "desk"}
    folder = _folder(spark, scratch, positions=[call], position_edits=[edit])
    (row,) = book.buyback_with_overrides(spark, folder).collect()
    assert (row.ask_source, row.should_buy_back) == ("override", False)


def test_exit_values_follow_the_event(spark):
    audit = spark.createDataFrame([(7, "closed", DAY, 9.5)], "leg_id long, status string, sc_exp_date date, last_price double")
    (leg,) = closeout.close_legs(_table(spark, "ledger", [_leg(7, "QX")]), audit, "exercise").collect()
    assert (leg.exit_trade, leg.exit_und_price) == ("Exercise", 9.5)
