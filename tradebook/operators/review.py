"""What to look at before the books are run, and what a run has changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tradebook.operators.buyback import SCREEN_BUYBACKS_SQL
from tradebook.operators.closeout import UNCLOSED_SHORT_CALLS_SQL
from tradebook.operators.equity import PRICE_EQUITIES_SQL
from tradebook.operators.options import DECODE_CONTRACTS_SQL, PRICE_OPTIONS_SQL

# Numbers that differ by no more are the same.
TOLERANCE = 1e-6


def exceptions(equity_marks: DataFrame, leg_rejects: DataFrame, option_marks: DataFrame, screened: DataFrame,
               audits: DataFrame) -> DataFrame:
    """One row per position and failing check: row_id, check_name, book, row_pos, symbol, problem.

    The checks are the stock's price, each option leg's symbol and price, the
    buy-back limit, and the match of an expired call with its ledger leg.
    ``audits`` has the rows of all close-outs.
    """
    found = [
        equity_marks.where(~F.col("success")).withColumns({"check_name": F.lit("equity"), "problem": F.lit("no_price")}),
        leg_rejects.withColumns({"check_name": F.col("section"), "problem": F.lit("bad_symbol")}),
        option_marks.where(~F.col("success")).withColumns({"check_name": F.col("section"), "problem": F.lit("no_price")}),
        screened.where(F.col("error").isNotNull()).withColumns(
            {"check_name": F.lit("buyback"), "problem": F.lit("no_limit")}),
        audits.where(F.col("status") != "closed").withColumns(
            {"check_name": F.lit("close_out"), "problem": F.col("status")}),
    ]
    columns = ["row_id", "check_name", "book", "row_pos", "symbol", "problem"]
    return reduce(DataFrame.union, [f.select(*columns) for f in found])


def _differs(a: Column, b: Column, number: bool) -> Column:
    if not number:
        return ~a.eqNullSafe(b)
    a, b = (F.nanvl(c.cast("double"), F.lit(None).cast("double")) for c in (a, b))
    return ~a.eqNullSafe(b) & F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(True))


def cell_changes(before: DataFrame, updates: dict[str, DataFrame]) -> DataFrame:
    """Every cell that differs between ``before`` and the last of ``updates``.

    ``updates`` maps each update's name to the whole table as it left it, in
    order, with unique ``row_id``. ``changed_by`` is the last update that
    changed the cell. Null and NaN are equal, and so are numbers within
    :data:`TOLERANCE`; text and dates are compared exactly. Numbers come as
    ``old_number`` and ``new_number``, all else as ``old_text`` and ``new_text``.
    """
    names = list(updates)
    columns = [f for f in before.schema.fields if f.name not in ("row_id", "book", "row_pos")]
    steps = [before, *updates.values()]
    states = [t.select("row_id", *(["book"] if n == 0 else []), F.struct(*[f.name for f in columns]).alias(f"state{n}"))
              for n, t in enumerate(steps)]
    joined = reduce(lambda a, b: a.join(b, "row_id"), states)
    cells = []
    for field in columns:
        number = isinstance(field.dataType, NumericType)
        values = [F.col(f"state{n}")[field.name] for n in range(len(steps))]
        changed_by = F.coalesce(*[F.when(_differs(values[n], values[n + 1], number), names[n])
                                  for n in reversed(range(len(names)))])
        kind, other = ("double", "string") if number else ("string", "double")
        old, new, none = values[0].cast(kind), values[-1].cast(kind), F.lit(None).cast(other)
        pairs = [old, new, none, none] if number else [none, none, old, new]
        named = [p.alias(c) for p, c in zip(pairs, ("old_number", "new_number", "old_text", "new_text"))]
        cells.append(F.when(_differs(values[0], values[-1], number),
                            F.struct(F.lit(field.name).alias("column_name"), *named, changed_by.alias("changed_by"))))
    return (joined.select("row_id", "book", F.inline(F.array_compact(F.array(*cells))))
            .select("row_id", "column_name", "book", "old_number", "new_number", "old_text", "new_text", "changed_by"))


# Reference SQL (DuckDB) for the exceptions, over that of the runs themselves.

BOOK_EXCEPTIONS_SQL = f"""
WITH legs AS (
  SELECT row_id, book, row_pos, unnest(['SC', 'SP', 'LC', 'LP']) AS section,
         unnest([sc_symbol, sp_symbol, lc_symbol, lp_symbol]) AS symbol FROM positions)
SELECT row_id, 'equity' AS check_name, p.book, row_pos, p.symbol, 'no_price' AS problem
FROM ({PRICE_EQUITIES_SQL}) JOIN positions p USING (row_id) WHERE NOT success
UNION ALL
SELECT row_id, section, book, row_pos, symbol, 'bad_symbol'
FROM legs JOIN ({DECODE_CONTRACTS_SQL}) USING (symbol) WHERE NOT valid
UNION ALL
SELECT row_id, section, p.book, row_pos, o.symbol, 'no_price'
FROM ({PRICE_OPTIONS_SQL}) o JOIN positions p USING (row_id) WHERE NOT success
UNION ALL
SELECT row_id, 'buyback', p.book, row_pos, p.symbol, 'no_limit'
FROM ({SCREEN_BUYBACKS_SQL}) JOIN positions p USING (row_id) WHERE error IS NOT NULL
UNION ALL
SELECT row_id, 'close_out', book, row_pos, symbol, status FROM ({UNCLOSED_SHORT_CALLS_SQL})
"""
