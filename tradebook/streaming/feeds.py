"""Structured Streaming plumbing shared by the incremental jobs.

A feed is a folder of Parquet files read with ``readStream`` under the
table's declared schema. Each job keeps its checkpoint and its outputs under
one run folder. Every micro-batch is reduced to the winning row of each key
and written to ``changes/batch=<id>``, overwriting that batch's folder, so a
batch replayed after a failure rewrites the same rows instead of adding them
twice. The current result is all changes reduced by the same rule, which does
not depend on order, so replays, late rows and repeats cannot change it
beyond the rule.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradebook.session import work_dir
from tradebook.sources.tables import schema_of, table_path


# Batches read beside a snapshot before the next one is written.
COMPACT_AFTER = 20


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers in the names of the folders ``<prefix><number>`` under ``path``."""
    if not _is_dir(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix)]


def feed(spark: SparkSession, data_dir: str, name: str, *,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """The table under ``data_dir`` as a stream, under its declared schema.

    A table folder (``<name>.parquet/`` holding part files that keep
    arriving) is watched as is; a single file is picked out of ``data_dir``.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_folder(spark: SparkSession, job: str, run_root: str | None) -> str:
    """The folder of one run: given (to resume it after a restart) or new."""
    return run_root or work_dir(spark, "tradebook", "streams", job, uuid.uuid4().hex)


def follow(spark: SparkSession, stream: DataFrame, root: str, reduce: Callable[[DataFrame], DataFrame],
           *, partition_by: list[str] | None = None) -> DataFrame:
    """Process all new rows of ``stream`` and return the winners of all rows so far.

    ``reduce`` keeps the winning row of each key, whatever the order, and takes
    its own results too. Each micro-batch is reduced by itself and written, so
    there is no state to hold or to forget: a row may come years late. Once
    :data:`COMPACT_AFTER` batches lie beside the last snapshot, winners are
    written as the next one, and later reads start from it.
    """
    empty = spark.createDataFrame([], stream.schema)
    schema = reduce(empty).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        (reduce(batch).write.mode("overwrite").partitionBy(*(partition_by or []))
         .parquet(f"{root}/changes/batch={batch_id}"))

    run_until_caught_up(stream.writeStream.foreachBatch(write), f"{root}/checkpoint")
    snapshots = [n for n in _numbered(spark, f"{root}/snapshots", "upto=") if
                 _exists(spark, f"{root}/snapshots/upto={n}/_SUCCESS")]
    upto = max(snapshots, default=-1)
    later = sorted(n for n in _numbered(spark, f"{root}/changes", "batch=") if n > upto)
    paths = ([f"{root}/snapshots/upto={upto}"] if snapshots else []) + [f"{root}/changes/batch={n}" for n in later]
    parts = [spark.read.schema(schema).parquet(p) for p in paths]
    winners = reduce(functools.reduce(DataFrame.unionByName, parts)) if parts else spark.createDataFrame([], schema)
    if len(later) <= COMPACT_AFTER:
        return winners
    path = f"{root}/snapshots/upto={later[-1]}"
    winners.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
    return spark.read.schema(schema).parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
