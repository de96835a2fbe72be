"""The cell-edit feed: validate edits, pick the winner per cell, merge into positions.

An edit targets the row with its ``row_id`` or, when that is null, the row of
its book at ``row_pos``. Its column must be a positions column other than the
keys, spelled exactly. A null value sets the cell to null; otherwise the
trimmed text must cast to the column's type (text columns take the value as
given). Per target cell, the valid edit with the latest ``edited_at``, then
the largest ``edit_id``, wins. Rows equal in ``edit_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradebook.functions.columns import strip_ws
from tradebook.sources.tables import schema_of

KEY_COLUMNS = ("row_id", "book", "row_pos")
EDITABLE = {f.name: f.dataType for f in schema_of("positions").fields if f.name not in KEY_COLUMNS}


def _castable(column_name: Column, value: Column) -> Column:
    """Whether a non-null value fits its column's type."""
    expr = None
    for name, dtype in EDITABLE.items():
        fits = F.lit(True) if isinstance(dtype, StringType) else strip_ws(value).try_cast(dtype).isNotNull()
        expr = F.when(column_name == name, fits) if expr is None else expr.when(column_name == name, fits)
    return expr.otherwise(F.lit(False))


def checked_edits(edits: DataFrame, positions: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Every distinct edit with its target row (``target_row_id``) and ``reason``.

    ``reason`` is null for a valid edit, else the first failing test:
    no_target, unknown_row, unknown_column, bad_value. Targets resolve by two
    equi-joins (on ``row_id``, and on ``(book, row_pos)``), never by a scan.
    Exact repeats collapse unless ``dedupe`` is off (a stream whose later
    steps are insensitive to repeats need not keep every edit id in state).
    """
    distinct = edits.dropDuplicates(["edit_id"]) if dedupe else edits
    by_id = (distinct.where(F.col("row_id").isNotNull())
             .join(positions.select(F.col("row_id"), F.col("row_id").alias("target_row_id")),
                   "row_id", "left"))
    by_pos = (distinct.where(F.col("row_id").isNull())
              .join(positions.select("book", "row_pos", F.col("row_id").alias("target_row_id")),
                    ["book", "row_pos"], "left"))
    targeted = by_id.unionByName(by_pos)
    reason = (F.when(F.col("row_id").isNull() & F.col("row_pos").isNull(), "no_target")
              .when(F.col("target_row_id").isNull(), "unknown_row")
              .when(~F.coalesce(F.col("column_name").isin(list(EDITABLE)), F.lit(False)), "unknown_column")
              .when(F.col("new_value").isNotNull()
                    & ~_castable(F.col("column_name"), F.col("new_value")), "bad_value"))
    return targeted.withColumn("reason", reason)


def edit_rejects(edits: DataFrame, positions: DataFrame) -> DataFrame:
    """Edits that cannot be applied, with the first reason."""
    return (checked_edits(edits, positions).where(F.col("reason").isNotNull())
            .select("edit_id", "book", "column_name", "reason"))


def winning_edits(checked: DataFrame) -> DataFrame:
    """Per target cell, the winning valid edit: (row_id, column_name, value, edited_at, edit_id).

    A partial aggregate (``max`` over a struct) so a much-edited cell costs
    one row per task before the shuffle.
    """
    valid = checked.where(F.col("reason").isNull())
    won = (valid.groupBy(F.col("target_row_id").alias("row_id"), "column_name")
           .agg(F.max(F.struct("edited_at", "edit_id", "new_value")).alias("w")))
    return won.select("row_id", "column_name", F.col("w.new_value").alias("value"),
                      F.col("w.edited_at").alias("edited_at"), F.col("w.edit_id").alias("edit_id"))


def apply_winners(positions: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge winning cell values into the positions; all other cells unchanged.

    The long (row, column, value) winners are pivoted to one row per edited
    position with a struct per column (null when that column is unedited, so
    an edit to null is told apart from no edit), then left-joined by row_id.
    """
    wide = (winners.groupBy("row_id")
            .agg(*[F.max(F.when(F.col("column_name") == c, F.struct(F.col("value").alias("v"))))
                   .alias(f"_e_{c}") for c in EDITABLE]))
    joined = positions.join(wide, "row_id", "left")
    updates = {}
    for c, dtype in EDITABLE.items():
        new = F.col(f"_e_{c}.v")
        if not isinstance(dtype, StringType):
            new = strip_ws(new).try_cast(dtype)
        updates[c] = F.when(F.col(f"_e_{c}").isNotNull(), new).otherwise(F.col(c))
    return joined.withColumns(updates).select(*positions.columns)


def apply_position_edits(positions: DataFrame, edits: DataFrame) -> DataFrame:
    """Positions with every valid edit's winning value merged in."""
    return apply_winners(positions, winning_edits(checked_edits(edits, positions)))


# Reference SQL (DuckDB) for the jobs above, generated from the positions
# schema so both sides know the same editable columns and types.

def _duck_type(dtype) -> str:
    return {"double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT", "date": "DATE"}[dtype.simpleString()]


_TRIM = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"


def _fits_sql() -> str:
    parts = []
    for name, dtype in EDITABLE.items():
        if isinstance(dtype, StringType):
            parts.append(f"WHEN '{name}' THEN true")
        else:
            parts.append(f"WHEN '{name}' THEN TRY_CAST({_TRIM.format(v='new_value')} AS "
                         f"{_duck_type(dtype)}) IS NOT NULL")
    return "CASE column_name " + " ".join(parts) + " ELSE false END"


_CHECKED_CTE = f"""
e AS (SELECT DISTINCT * FROM position_edits),
t AS (
  SELECT e.*, COALESCE(p1.row_id, p2.row_id) AS target
  FROM e
  LEFT JOIN positions p1 ON e.row_id IS NOT NULL AND p1.row_id = e.row_id
  LEFT JOIN positions p2 ON e.row_id IS NULL AND p2.book = e.book AND p2.row_pos = e.row_pos),
c AS (
  SELECT t.*, CASE
    WHEN row_id IS NULL AND row_pos IS NULL THEN 'no_target'
    WHEN target IS NULL THEN 'unknown_row'
    WHEN column_name NOT IN ({", ".join(f"'{n}'" for n in EDITABLE)}) THEN 'unknown_column'
    WHEN new_value IS NOT NULL AND NOT ({_fits_sql()}) THEN 'bad_value' END AS reason
  FROM t)
"""

EDIT_REJECTS_SQL = f"""
WITH {_CHECKED_CTE}
SELECT edit_id, book, column_name, reason FROM c WHERE reason IS NOT NULL
"""


def _applied_select() -> str:
    cols = []
    for f in schema_of("positions").fields:
        if f.name in KEY_COLUMNS:
            cols.append(f"p.{f.name}")
            continue
        new = f"w.v_{f.name}" if isinstance(f.dataType, StringType) else \
            f"TRY_CAST({_TRIM.format(v='w.v_' + f.name)} AS {_duck_type(f.dataType)})"
        cols.append(f"CASE WHEN w.h_{f.name} THEN {new} ELSE p.{f.name} END AS {f.name}")
    return ",\n       ".join(cols)


APPLY_POSITION_EDITS_SQL = f"""
WITH {_CHECKED_CTE},
win AS (
  SELECT target AS row_id, column_name, new_value AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY target, column_name
                                 ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM c WHERE reason IS NULL) WHERE rn = 1),
w AS (
  SELECT row_id,
         {", ".join(f"bool_or(column_name = '{n}') AS h_{n}, max(value) FILTER (WHERE column_name = '{n}') AS v_{n}" for n in EDITABLE)}
  FROM win GROUP BY row_id)
SELECT {_applied_select()}
FROM positions p LEFT JOIN w USING (row_id)
"""
