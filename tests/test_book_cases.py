"""Worked cases of the book's rules on small made-up tables."""

import datetime as dt


from tradebook.operators import buyback, closeout, equity, ledger, options, summaries
from tradebook.sources.tables import schema_of

DAY = dt.date(2026, 11, 20)


def _table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_campaign_leg_counts_tell_open_from_closed(spark):
    legs = [("SC", "Y"), ("SC", None), ("SC", "y"), ("LNG", ""), ("LP", "Y")]
    led = _table(spark, "ledger", [
        {"leg_id": i, "book": "B", "row_pos": i, "symbol": "ZV", "campaign_id": 5, "leg_type": k,
         "is_closed": closed} for i, (k, closed) in enumerate(legs)])
    got = {r.leg_type: (r.legs, r.open_legs, r.closed_legs)
           for r in ledger.campaign_leg_counts(led).collect()}
    assert got == {"SC": (3, 2, 1), "LNG": (1, 1, 0), "LP": (1, 0, 1)}


def _quotes(spark, rows):
    return _table(spark, "equity_quotes", [
        dict(quote_id=i, ticker=t, quoted_at=dt.datetime(2026, 11, 20, 20, 0), last_price=p)
        for i, (t, p) in enumerate(rows)])


def test_one_lookup_per_ticker_fans_out_to_its_rows(spark):
    pos = _table(spark, "positions", [
        {"row_id": 1, "book": "B", "row_pos": 0, "symbol": "KR_2", "holding": "10"},
        {"row_id": 2, "book": "B", "row_pos": 1, "symbol": "KR_6.3", "holding": "10"}])
    marks = equity.active_equity_marks(pos, _quotes(spark, [("KR", 55.5)])).collect()
    assert sorted((r.row_id, r.ticker, r.price) for r in marks) == [(1, "KR", 55.5), (2, "KR", 55.5)]
    requests = equity.ticker_requests(pos).collect()
    assert [(r.ticker, r.rows, r.row_ids) for r in requests] == [("KR", 2, [1, 2])]


def test_run_summary_counts_distinct_keys(spark):
    pos = _table(spark, "positions", [
        {"row_id": 1, "book": "B", "row_pos": 0, "symbol": "AAPL", "holding": "1"},
        {"row_id": 2, "book": "B", "row_pos": 1, "symbol": "ZZZZ", "holding": "1"},
        {"row_id": 3, "book": "B", "row_pos": 2, "symbol": "ZZZZ_2", "holding": "1"}])
    bars = _table(spark, "bars", [])
    marks = equity.price_equities(pos, _quotes(spark, [("AAPL", 200.0)]), bars, DAY)
    empty = spark.createDataFrame([], "book string, section string, row_id long, row_pos long, "
                                      "symbol string, occ string, price double, success boolean")
    r = summaries.run_summary(summaries.outcomes(marks, empty)).collect()[0]
    assert (r.total, r.failed, r.updated, r.success_rate) == (2, ["ZZZZ"], 1, 0.5)


def _bars(spark, closes):
    return _table(spark, "bars", [
        dict(bar_id=i, ticker=t, ts=dt.datetime(2026, 11, 20, 20, 58 + i % 2, tzinfo=dt.timezone.utc),
             close_price=c, volume=1) for i, (t, c) in enumerate(closes)])


def test_fallback_is_all_or_nothing_per_book(spark):
    pos = _table(spark, "positions", [
        {"row_id": 1, "book": "A", "row_pos": 0, "symbol": "AAPL", "holding": "1"},
        {"row_id": 2, "book": "A", "row_pos": 1, "symbol": "BAD", "holding": "1"},
        {"row_id": 3, "book": "B", "row_pos": 0, "symbol": "MSFT", "holding": "1"}])
    bars = _bars(spark, [("MSFT", 100.0), ("MSFT", 101.5), ("BAD", 7.0), ("AAPL", None)])
    got = {(r.book, r.ticker): (r.used_fallback, r.price)
           for r in equity.price_fallback(pos, _quotes(spark, [("AAPL", 150.0)]), bars, DAY).collect()}
    assert got == {("A", "AAPL"): (False, 150.0), ("A", "BAD"): (False, None),
                   ("B", "MSFT"): (True, 101.5)}


def test_shorts_take_the_ask_and_longs_the_bid(spark):
    exp = dt.date(2026, 9, 18)
    occ = {s: f"AAPL260918{cp}00200000" for s, cp in [("SC", "C"), ("SP", "P")]}
    occ_long = {s: f"AAPL260918{cp}00210000" for s, cp in [("LC", "C"), ("LP", "P")]}
    pos = _table(spark, "positions", [
        {"row_id": 1, "book": "B", "row_pos": 0, "sc_symbol": occ["SC"], "sp_symbol": occ["SP"],
         "lc_symbol": occ_long["LC"], "lp_symbol": occ_long["LP"]},
        {"row_id": 2, "book": "B", "row_pos": 1, "sc_symbol": "NOT-AN-OCC"}])
    quotes = [(occ["SC"], 1.10, 1.25), (occ["SP"], 0.80, 0.95), (occ_long["LC"], 2.40, 2.60),
              (occ_long["LP"], 1.70, 1.85)]
    chain = _table(spark, "option_chain", [
        dict(quote_row_id=i, fetch_id=1, fetched_at=dt.datetime(2026, 11, 20, 15, 0), underlying="AAPL",
             expiry=exp, call_put=o[10], contract_symbol=o, strike=0.0, bid=b, ask=a)
        for i, (o, b, a) in enumerate(quotes)])
    got = {r.section: r.price for r in options.price_options(pos, chain).collect()}
    assert got == {"SC": 1.25, "SP": 0.95, "LC": 2.40, "LP": 1.70}


def _closeout(spark, rows, legs):
    pos = _table(spark, "positions", [
        dict(row_id=i, book="B", row_pos=i, symbol=s, sc_dte=0, sc_intrinsic_value=0.0,
             sc_exp_date=e, sc_strike_price=k, sc_book_price=bp, last_price=15.3)
        for i, (s, e, k, bp) in enumerate(rows)])
    led = _table(spark, "ledger", [
        dict(leg_id=10 + j, book="B", row_pos=j, symbol="ABC", campaign_id=4, leg_type="SC",
             is_closed="", exp_date=e, strike_price=k, entry_trade=t)
        for j, (e, k, t) in enumerate(legs)])
    return pos, led, {r.row_id: (r.status, r.leg_id) for r in closeout.close_out(pos, led).collect()}


def test_nearest_premium_wins_among_matching_legs(spark):
    e = dt.date(2026, 11, 20)
    legs = [(e, 64.0, "STO 3 Nov-26 $64.00 C @ 4.41"), (e, 64.0, "STO 3 Nov-26 $64.00 C @ 3.18"),
            (e, 64.0, "STO 3 Nov-26 $64.00 C @ 4.62")]
    _, _, got = _closeout(spark, [("ABC_4.1", e, 64.0, 4.50)], legs)
    assert got == {0: ("closed", 10)}


def test_single_leg_wins_without_a_premium(spark):
    e = dt.date(2026, 11, 20)
    _, _, got = _closeout(spark, [("ABC_4.1", e, 115.0, None)], [(e, 115.0, "STO junk")])
    assert got == {0: ("closed", 10)}


def test_tranche_failures_are_told_apart(spark):
    e, other = dt.date(2026, 11, 20), dt.date(2026, 12, 18)
    rows = [("ABC_4.1", e, 115.0, 1.0), ("ABC_4.2", e, 120.0, 1.0), ("ABC_4.3", e, 115.0, None)]
    legs = [(other, 115.0, "x @ 1.00"), (e, 115.0, "x @ 1.00"), (e, 115.0, "x @ 2.00")]
    _, _, got = _closeout(spark, rows, legs)
    assert got == {0: ("closed", 11), 1: ("no_strike_match", None), 2: ("closed", 12)}
    _, _, got = _closeout(spark, [("ABC_4.1", e, 115.0, 1.0)], [(other, 115.0, "x @ 1")])
    assert got == {0: ("no_expiry_match", None)}
    _, _, got = _closeout(spark, [("ABC_4.1", e, 115.0, None)],
                          [(e, 115.0, "x @ 1"), (e, 115.0, "x @ 2")])
    assert got == {0: ("missing_premium", None)}


def test_closing_changes_only_the_matched_leg(spark):
    e = dt.date(2026, 6, 19)
    pos, led, got = _closeout(spark, [("ABC_4.1", e, 18.0, 0.31)],
                              [(e, 20.0, "STO 20 Jun-26 $20.00 C @ 0.40"),
                               (e, 18.0, "STO 20 Jun-26 $18.00 C @ 0.31")])
    assert got == {0: ("closed", 11)}
    closed = {r.leg_id: r for r in closeout.close_legs(led, closeout.close_out(pos, led)).collect()}
    assert closed[10].is_closed == "" and closed[10].exit_trigger is None
    r = closed[11]
    assert (r.is_closed, r.exit_trigger, r.exit_trade, r.exit_und_price) == ("Y", "OPEX", "Expiration", 15.3)
    assert r.exit_fill_time == dt.datetime(2026, 6, 19, 20, 0)


def test_verification_sample_is_the_first_priced_row(spark):
    marks = spark.createDataFrame(
        [("B", 1, 0, None, False), ("B", 2, 3, 123.45, True), ("B", 3, 5, 9.0, True)],
        "book string, row_id long, row_pos long, price double, success boolean")
    r = summaries.verification_sample(marks, first_row=2).collect()[0]
    assert (r.row_id, r.sheet_row, r.expected_price) == (2, 5, 123.45)


def test_buyback_override_replaces_the_ask(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2026, 3, 2), dt.date(2026, 3, 22), 0.20, 0.05, 0.0),
         (2, dt.date(2026, 3, 2), dt.date(2026, 3, 22), 0.20, 0.05, 0.03)],
        "row_id long, sc_book_date date, sc_exp_date date, sc_book_price double, ask double, "
        "ask_override double")
    out = buyback.screen(rows, spark.createDataFrame([], "day date, name string"),
                         dt.date(2026, 3, 5), override="ask_override")
    assert {r.row_id: r.should_buy_back for r in out.collect()} == {1: False, 2: True}
