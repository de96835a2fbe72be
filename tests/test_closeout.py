"""The close-out fold against a plain sequential model of the same rules."""

import datetime as dt
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradebook.operators.closeout import close_out
from tradebook.plans.common import table
from tradebook.sources.tables import schema_of


def _rows(spark, name, rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
Q = Decimal("0.0001")


def _premium(text):
    if text is None:
        return Decimal(0).quantize(Q)
    nums = [t for t in text.split() if NUMBER.fullmatch(t)]
    return Decimal(nums[-1]).quantize(Q, ROUND_HALF_UP) if nums else Decimal(0).quantize(Q)


def _blank(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def sequential_model(pos: pd.DataFrame, led: pd.DataFrame) -> set:
    """Walk the expired rows of each book in sheet order, one at a time."""
    led = led.astype(object).where(led.notna(), None)
    pos = pos.astype(object).where(pos.notna(), None)
    by_campaign = {}
    highest = {}
    for r in led.itertuples():
        if r.campaign_id is not None:
            by_campaign.setdefault((r.book, r.symbol, r.campaign_id), []).append(r)
            key = (r.book, r.symbol)
            highest[key] = max(highest.get(key, r.campaign_id), r.campaign_id)
    used, out = set(), set()
    expired = [r for r in pos.itertuples()
               if r.sc_dte is not None and r.sc_dte <= 0 and r.sc_intrinsic_value is not None
               and r.sc_intrinsic_value == 0 and r.sc_exp_date is not None]
    for r in sorted(expired, key=lambda r: (r.book, r.row_pos)):
        sym = r.symbol
        if sym is None or sym == "":
            out.add((r.row_id, "bad_symbol", None))
            continue
        if "_" in sym:
            ticker, suffix = sym.split("_", 1)
            head = suffix.split(".", 1)[0]
            if not re.fullmatch(r"[0-9]+", head) or int(head) == 0 or int(head) > 2**31 - 1:
                out.add((r.row_id, "bad_symbol", None))
                continue
            cid, tranche = int(head), "." in suffix
        else:
            ticker, cid, tranche = sym, highest.get((r.book, sym)), False
        legs = by_campaign.get((r.book, ticker, cid))
        if not legs:
            out.add((r.row_id, "unknown_trade", None))
            continue
        cands = sorted((l for l in legs if l.leg_type == "SC" and l.is_closed != "Y"
                        and l.leg_id not in used), key=lambda l: l.row_pos)
        status, leg = None, None
        if not cands:
            status = "no_open_leg"
        elif not tranche:
            status, leg = ("ambiguous", None) if len(cands) > 1 else ("closed", cands[0].leg_id)
        else:
            m1 = [l for l in cands if l.exp_date == r.sc_exp_date]
            m2 = [l for l in m1 if l.strike_price is not None and l.strike_price == r.sc_strike_price]
            if not m1:
                status = "no_expiry_match"
            elif not m2:
                status = "no_strike_match"
            elif len(m2) == 1:
                status, leg = "closed", m2[0].leg_id
            elif _blank(r.sc_book_price):
                status = "missing_premium"
            else:
                book = Decimal(repr(r.sc_book_price)).quantize(Q, ROUND_HALF_UP)
                best = min(m2, key=lambda l: (abs(_premium(l.entry_trade) - book), l.row_pos))
                status, leg = "closed", best.leg_id
        if status == "closed":
            used.add(leg)
        out.add((r.row_id, status, leg))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_matches_sequential_model(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    audit = close_out(table(spark, d, "positions"), table(spark, d, "ledger"))
    got = {(r.row_id, r.status, r.leg_id) for r in audit.select("row_id", "status", "leg_id").collect()}
    pos = pd.read_parquet(os.path.join(d, "positions.parquet"))
    led = pd.read_parquet(os.path.join(d, "ledger.parquet"))
    want = sequential_model(pos, led)
    assert got == want


def test_contested_tranche_rows_take_different_legs(spark):
    # Made-up book: two tranche rows compete for two legs with one expiry and strike.
    positions = spark.createDataFrame(
        [(1, "B", 0, "ABC_4.1", 0, 0.0, "2026-11-20", 10.0, 1.10, 5.0),
         (2, "B", 1, "ABC_4.2", 0, 0.0, "2026-11-20", 10.0, 1.00, 5.0)],
        "row_id long, book string, row_pos long, symbol string, sc_dte int, "
        "sc_intrinsic_value double, sc_exp_date string, sc_strike_price double, "
        "sc_book_price double, last_price double").withColumn("sc_exp_date", F.to_date("sc_exp_date"))
    ledger = spark.createDataFrame(
        [(10, "B", 0, "ABC", 4, "SC", "", "2026-11-20", 10.0, "STO 1 Nov-26 $10.00 C @ 1.00"),
         (11, "B", 1, "ABC", 4, "SC", None, "2026-11-20", 10.0, "STO 1 Nov-26 $10.00 C @ 2.00")],
        "leg_id long, book string, row_pos long, symbol string, campaign_id int, leg_type string, "
        "is_closed string, exp_date string, strike_price double, entry_trade string"
    ).withColumn("exp_date", F.to_date("exp_date"))
    got = {(r.row_id, r.status, r.leg_id) for r in close_out(positions, ledger).collect()}
    assert got == {(1, "closed", 10), (2, "closed", 11)}


def test_simple_row_with_two_open_legs_is_ambiguous(spark):
    # Made-up book: a non-tranche row and two open short calls in its campaign.
    positions = spark.createDataFrame(
        [(1, "B", 0, "ABC_4", 0, 0.0, 10.0, 1.0, 5.0)],
        "row_id long, book string, row_pos long, symbol string, sc_dte int, "
        "sc_intrinsic_value double, sc_strike_price double, sc_book_price double, last_price double"
    ).withColumn("sc_exp_date", F.to_date(F.lit("2026-11-20")))
    ledger = spark.createDataFrame(
        [(10, "B", 0, "ABC", 4, "SC", "", 10.0, "x @ 1.00"),
         (11, "B", 1, "ABC", 4, "SC", "N", 10.0, "x @ 2.00")],
        "leg_id long, book string, row_pos long, symbol string, campaign_id int, leg_type string, "
        "is_closed string, strike_price double, entry_trade string"
    ).withColumn("exp_date", F.to_date(F.lit("2026-11-20")))
    got = [(r.row_id, r.status, r.leg_id) for r in close_out(positions, ledger).collect()]
    assert got == [(1, "ambiguous", None)]


def test_a_split_campaign_tells_why_rows_stay_open(spark):
    """Tranche rows of two expiries and strikes; each takes a leg until its strike, its expiry, then all are used up."""
    one, two = dt.date(2026, 11, 13), dt.date(2026, 11, 20)
    rows = [(one, 10.0, "closed"), (one, 10.0, "no_strike_match"), (one, 11.0, "closed"), (one, 11.0, "no_expiry_match"),
            (two, 12.0, "no_strike_match"), (two, 10.0, "closed"), (two, 10.0, "no_open_leg"), (one, None, "no_open_leg")]
    positions = _rows(spark, "positions", [
        {"row_id": n, "book": "B", "row_pos": n, "symbol": f"QX_1.{n}", "sc_dte": 0, "sc_intrinsic_value": 0.0,
         "sc_exp_date": e, "sc_strike_price": k} for n, (e, k, _) in enumerate(rows)])
    ledger = _rows(spark, "ledger", [
        {"leg_id": n, "book": "B", "row_pos": n, "symbol": "QX", "campaign_id": 1, "leg_type": "SC", "exp_date": e,
         "strike_price": k} for n, (e, k) in enumerate([(one, 10.0), (one, 11.0), (two, 10.0)])])
    found = {r.row_id: r.status for r in close_out(positions, ledger).collect()}
    assert found == {n: status for n, (_, _, status) in enumerate(rows)}
