"""Computing columns from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts handed to a worker function at a time: the memory it needs follows
# these, not the batch that Spark sends.
TEXTS_AT_ONCE = 500
# Bytes of a batch that Spark sends, unless the session sets fewer. Texts vary
# in length too much to bound a batch by its rows. A worker keeps many times the
# memory of its largest batch, also when later jobs use it.
BATCH_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()),
          "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def rows_where(docs: DataFrame, score: Callable[[DataFrame], DataFrame], condition: str,
               needed: tuple[str, ...] = ("text",)) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on what ``score`` adds to them.

    ``score`` sees the columns ``needed`` under their names and all others
    under names of their own, so none is replaced by a result that is called alike.
    """
    names = [c if c in needed else f"own_{n}" for n, c in enumerate(docs.columns)]
    return score(docs.toDF(*names)).where(condition).select(*names).toDF(*docs.columns)


def with_text_columns(docs: DataFrame, make: Callable[[], Callable[[list], Iterable[tuple]]],
                      columns: dict[str, str], text: str = "text", kind: str = "string") -> DataFrame:
    """``docs`` with ``columns`` (name to type) computed from each whole value of ``text``.

    ``make`` runs once in each task and returns the function that maps a list
    of values (None for null) to one tuple per value. ``kind`` is the type that
    the values are cast to. Only the text travels to
    Python; all other columns stay in the JVM. An input column that has the
    name of a computed one is replaced. The session's Arrow batches are limited
    to :data:`BATCH_BYTES`.
    """
    limit = docs.sparkSession.conf.get(_BATCH_SETTING)
    if not limit.isdigit() or int(limit) > BATCH_BYTES:
        docs.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    types = {name: _ARROW[t] for name, t in columns.items()}

    @F.arrow_udf(", ".join(f"{name} {t}" for name, t in columns.items()))
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            rows = [row for at in range(0, len(batch), TEXTS_AT_ONCE)
                    for row in work(batch.slice(at, TEXTS_AT_ONCE).to_pylist())]
            values = zip(*rows) if rows else [[] for _ in types]
            yield pa.StructArray.from_arrays(
                [pa.array(v, t) for v, t in zip(values, types.values())], list(types))

    result = free_name(docs, "computed")
    kept = [c for c in docs.columns if c.lower() not in {n.lower() for n in columns}]
    # Marked non-deterministic so that a later filter on a result does not
    # make Spark compute it twice.
    return (docs.withColumn(result, computed.asNondeterministic()(F.col(text).cast(kind)))
            .select(*[F.col(f"`{c}`") for c in kept],
                    *[F.col(result)[name].alias(name) for name in columns]))
