"""Random edit feeds against a plain Python model of validation and last write wins."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradebook.operators import edits
from tradebook.sources.tables import schema_of

COLUMNS = ["last_price", "holding", "notes", "sc_qty", "Last Price", "row_id", " notes"]
VALUES = [None, "1.5", " 2 ", "n/a", "7", "x", "-3"]
TIMES = [dt.datetime(2026, 11, 20, 13, m) for m in (0, 1, 2)]
ROWS = 5

edit = st.tuples(st.integers(1, 12), st.sampled_from([None, 0, 1, 2, 99]),
                 st.sampled_from([None, 0, 3, 4, 9]), st.sampled_from(COLUMNS),
                 st.sampled_from(VALUES), st.sampled_from(TIMES))


def _fits(column, value):
    kind = {"last_price": float, "sc_qty": int}.get(column)
    if value is None or kind is None:
        return True
    try:
        kind(value.strip())
        return True
    except ValueError:
        return False


def model(feed):
    # Made-up feed: one row per edit_id (copies share everything but the first wins here).
    first = {}
    for e in feed:
        first.setdefault(e[0], e)
    rejects, winners = {}, {}
    for edit_id, row_id, row_pos, column, value, at in first.values():
        if row_id is None and row_pos is None:
            reason = "no_target"
        elif (row_id if row_id is not None else row_pos) not in range(ROWS):
            reason = "unknown_row"
        elif column not in ("last_price", "holding", "notes", "sc_qty"):
            reason = "unknown_column"
        elif not _fits(column, value):
            reason = "bad_value"
        else:
            reason = None
        if reason:
            rejects[edit_id] = reason
            continue
        target = row_id if row_id is not None else row_pos
        key = (target, column)
        if key not in winners or (at, edit_id) > winners[key][:2]:
            winners[key] = (at, edit_id, value)
    return rejects, winners


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=st.lists(edit, min_size=1, max_size=25, unique_by=lambda e: e[0]),
       repeats=st.lists(st.integers(0, 24), max_size=5))
def test_edits_match_the_model(spark, feed, repeats):
    feed = feed + [feed[i % len(feed)] for i in repeats]  # exact repeats of some edits
    schema = schema_of("positions")
    pos = spark.createDataFrame(
        [tuple({"row_id": i, "book": "B", "row_pos": i, "holding": "1", "last_price": 1.0,
                "notes": "n", "sc_qty": 1}.get(n) for n in schema.fieldNames()) for i in range(ROWS)],
        schema)
    ed = spark.createDataFrame([(e[0], "B", e[1], e[2], e[3], e[4], e[5]) for e in feed],
                               "edit_id long, book string, row_id long, row_pos long, "
                               "column_name string, new_value string, edited_at timestamp")
    rejects, winners = model(feed)
    assert {r.edit_id: r.reason for r in edits.edit_rejects(ed, pos).collect()} == rejects
    won = {(r.row_id, r.column_name): (r.edited_at, r.edit_id, r.value)
           for r in edits.winning_edits(edits.checked_edits(ed, pos)).collect()}
    assert won == winners
    merged = {r.row_id: r for r in edits.apply_position_edits(pos, ed).collect()}
    for (row, column), (_, _, value) in winners.items():
        kind = {"last_price": float, "sc_qty": int}.get(column)
        want = value if kind is None or value is None else kind(value.strip())
        assert getattr(merged[row], column) == want
