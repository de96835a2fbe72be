"""Random contested campaigns: the fold equals the sequential model, and invariants hold."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_closeout import sequential_model
from tradebook.operators.closeout import clear_closed, close_legs, close_out
from tradebook.sources.tables import schema_of

EXPIRIES = [dt.date(2026, 11, 13), dt.date(2026, 11, 20)]
STRIKES = [10.0, 12.5]

row = st.fixed_dictionaries({
    "suffix": st.sampled_from(["", "_1", "_2", "_1.1", "_1.2", "_2.1", "_X", "_0"]),
    "exp": st.sampled_from(EXPIRIES),
    "strike": st.sampled_from(STRIKES),
    "book_price": st.sampled_from([None, 0.5, 1.0, 1.25]),
})
leg = st.fixed_dictionaries({
    "campaign": st.sampled_from([1, 2]),
    "closed": st.sampled_from(["", None, "Y", "y"]),
    "exp": st.sampled_from(EXPIRIES),
    "strike": st.sampled_from(STRIKES),
    "premium": st.sampled_from(["0.50", "1.00", "1.00", "1.50", "N/A"]),
})


def _frames(spark, rows, legs):
    # Made-up book "B" holding ticker ABC: positions and ledger legs from the drawn cases.
    pos = [dict(row_id=i, book="B", row_pos=i, symbol="ABC" + r["suffix"], sc_dte=0,
                sc_intrinsic_value=0.0, sc_exp_date=r["exp"], sc_strike_price=r["strike"],
                sc_book_price=r["book_price"], last_price=11.0) for i, r in enumerate(rows)]
    led = [dict(leg_id=100 + j, book="B", row_pos=j, symbol="ABC", campaign_id=l["campaign"],
                leg_type="SC", is_closed=l["closed"], exp_date=l["exp"], strike_price=l["strike"],
                qty=1, entry_trade=f"STO 1 Nov-26 C @ {l['premium']}", guid_lookup="g")
           for j, l in enumerate(legs)]
    pschema, lschema = schema_of("positions"), schema_of("ledger")
    pdf = spark.createDataFrame([tuple(p.get(n) for n in pschema.fieldNames()) for p in pos], pschema)
    ldf = spark.createDataFrame([tuple(x.get(n) for n in lschema.fieldNames()) for x in led], lschema)
    return pdf, ldf, pd.DataFrame(pos), pd.DataFrame(led)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=6), legs=st.lists(leg, min_size=0, max_size=6))
def test_fold_matches_model_and_keeps_invariants(spark, rows, legs):
    pdf, ldf, ppd, lpd = _frames(spark, rows, legs)
    audit = close_out(pdf.repartition(3), ldf.repartition(2)).cache()
    got = {(r.row_id, r.status, r.leg_id) for r in audit.select("row_id", "status", "leg_id").collect()}
    assert got == sequential_model(ppd, lpd)
    closed = [r.leg_id for r in audit.where(F.col("status") == "closed").collect()]
    assert len(closed) == len(set(closed))
    new_ledger = close_legs(ldf, audit)
    newly = {r.leg_id for r in new_ledger.join(ldf.select("leg_id", F.col("is_closed").alias("was")),
                                               "leg_id").where(~F.col("was").eqNullSafe("Y")
                                                               & (F.col("is_closed") == "Y")).collect()}
    assert newly == set(closed)
    cleared = {r.row_id for r in clear_closed(pdf, audit).where(F.col("sc_exp_date").isNull()).collect()}
    assert cleared == {r.row_id for r in audit.where(F.col("status") == "closed").collect()}
    audit.unpersist()
