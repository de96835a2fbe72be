"""Reports and lookups with results worked out by hand, on small made-up tables."""

import datetime as dt

import pytest

from tradebook.operators import (buyback, calendar, equity, ledger, options, positions, summaries)
from tradebook.sources.tables import schema_of

NAN = float("nan")
NEAR, FAR = dt.date(2026, 11, 27), dt.date(2026, 12, 18)


def _table(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_expired_and_assigned_short_calls(spark):
    cases = [(0, 0.0), (-3, 0.0), (1, 0.0), (None, 0.0), (0, None), (0, NAN), (0, 2.5), (-1, 0.01), (4, 2.5), (0, -1.0)]
    table = _table(spark, "positions", [{"row_id": n, "book": "B", "row_pos": n, "sc_dte": d, "sc_intrinsic_value": v}
                                        for n, (d, v) in enumerate(cases)])
    assert _rows(positions.expired_short_calls(table), "row_id") == {(0,), (1,)}
    assert _rows(positions.assigned_short_calls(table), "row_id") == {(6,), (7,)}


@pytest.fixture(scope="module")
def legs(spark):
    rows = [("A", "QX", 3, "SC", "Y", NEAR, 10.0, 4), ("A", "QX", 7, "SC", None, NEAR, 10.0, 2),
            ("A", "QX", 7, "SC", "y", NEAR, 12.0, None), ("A", "QX", 7, "SP", "", NEAR, 10.0, 9),
            ("A", "QX ", 9, "SC", "", FAR, 10.0, 1), ("B", "QX", None, "SC", "N", FAR, None, 5)]
    names = ("book", "symbol", "campaign_id", "leg_type", "is_closed", "exp_date", "strike_price", "qty")
    return _table(spark, "ledger", [dict(zip(names, r), leg_id=n, row_pos=n) for n, r in enumerate(rows)])


def test_latest_campaign_counts_closed_legs_and_skips_symbols_without_one(legs):
    assert _rows(ledger.latest_campaign(legs), "book", "symbol", "max_campaign_id", "legs") == {
        ("A", "QX", 7, 4), ("A", "QX ", 9, 1)}


def test_open_short_calls_by_expiry(legs):
    assert _rows(ledger.open_short_calls_by_expiry(legs), "book", "exp_date", "legs", "contracts", "symbols") == {
        ("A", NEAR, 2, 2, 1), ("A", FAR, 1, 1, 1), ("B", FAR, 1, 5, 1)}


def test_last_trading_days_over_a_weekend_and_a_holiday(spark):
    holidays = spark.createDataFrame([(dt.date(2026, 11, 26), "closed")], "day date, name string")
    found = calendar.last_trading_days(spark, holidays, dt.date(2026, 11, 25), dt.date(2026, 11, 29))
    day = lambda n: dt.date(2026, 11, n)
    assert _rows(found, "day", "is_trading_day", "last_trading_day") == {
        (day(25), True, day(25)), (day(26), False, day(25)), (day(27), True, day(27)),
        (day(28), False, day(27)), (day(29), False, day(27))}


def test_best_equity_price_takes_the_first_usable_field(spark):
    quotes = _table(spark, "equity_quotes", [
        {"quote_id": 1, "ticker": "QX", "last_price": NAN, "regular_market_price": 5.0, "previous_close": 4.0},
        {"quote_id": 2, "ticker": "QX", "last_price_alt": 0.0, "current_price": 7.0}, {"quote_id": 3, "ticker": "QX"}])
    assert _rows(equity.best_equity_price(quotes), "quote_id", "price", "source") == {
        (1, 5.0, "regular_market_price"), (2, 0.0, "last_price_alt"), (3, None, None)}


def _contract(strike, kind="C"):
    return f"QX{FAR:%y%m%d}{kind}{strike * 1000:08d}"


@pytest.fixture(scope="module")
def market(spark):
    """Three legs on the sheet; their chain lists one contract twice, one with one side only, and one not at all."""
    sheet = _table(spark, "positions", [
        {"row_id": 1, "book": "B", "row_pos": 0, "sc_symbol": _contract(10), "lp_symbol": _contract(20, "P"),
         "sc_exp_date": FAR, "sc_book_date": dt.date(2026, 11, 18), "sc_book_price": 1.0, "sc_current_ask": 9.0},
        {"row_id": 2, "book": "B", "row_pos": 1, "sc_symbol": _contract(30), "sc_exp_date": FAR,
         "sc_book_date": dt.date(2026, 11, 18), "sc_book_price": 1.0, "sc_current_ask": 0.2}])
    lines = [(_contract(10), 0.10, 0.15), (_contract(10), 0.30, 0.40), (_contract(20, "P"), 2.5, None)]
    chain = _table(spark, "option_chain", [
        {"quote_row_id": n, "fetch_id": 4, "fetched_at": dt.datetime(2026, 11, 20, 15), "underlying": "QX", "expiry": FAR,
         "call_put": c[-9], "contract_symbol": c, "strike": 0.0, "bid": b, "ask": a} for n, (c, b, a) in enumerate(lines)])
    return sheet, chain


def test_faults_of_the_stored_chains(market):
    sheet, chain = market
    assert _rows(options.one_sided_quotes(sheet, chain), "occ", "missing_side", "present_price") == {
        (_contract(20, "P"), "ask", 2.5)}
    assert _rows(options.missing_chain_contracts(sheet, chain), "section", "occ", "legs", "chain_exists") == {
        ("SC", _contract(30), 1, True)}
    assert _rows(options.duplicate_chain_contracts(chain), "fetch_id", "contract_symbol", "lines", "first_quote_row_id") == {
        (4, _contract(10), 2, 0)}


def test_buyback_takes_the_chains_ask_where_it_has_one(spark, market):
    sheet, chain = market
    found = buyback.buyback_after_repricing(sheet, options.price_options(sheet, chain),
                                            spark.createDataFrame([], "day date, name string"), dt.date(2026, 11, 20))
    assert _rows(found, "row_id", "ask", "ask_source", "max_buyback", "should_buy_back") == {
        (1, 0.15, "chain", 0.2, True), (2, 0.2, "sheet", 0.2, True)}


def test_section_summary_keeps_repeats_in_sheet_order_and_lists_empty_sections(spark):
    rows = spark.createDataFrame(
        [("B", "equity", 3, 2, "QX", "QX", None, False), ("B", "equity", 1, 0, "QX", "QX", None, False),
         ("B", "equity", 2, 1, "AB", "AB", 4.0, True)],
        "book string, section string, row_id long, row_pos long, symbol string, key string, price double, success boolean")
    found = {r.section: r for r in summaries.section_counts(rows, rows).collect()}
    assert set(found) == {"equity", "SC", "SP", "LC", "LP"}
    assert (found["equity"].total, found["equity"].succeeded, found["equity"].failed_symbols) == (3, 1, ["QX", "QX"])
    assert (found["LP"].total, found["LP"].prices, found["LP"].failed_symbols) == (0, [], [])
