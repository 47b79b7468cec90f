"""Intermediate tables and Arrow functions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import scratch_path

#: Text that a function gets at a time; its arrays take about ten times as much memory.
SLICE_BYTES = 2 << 20


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``staged`` writes within this block when it ends, but for those with ``keep``."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return it read back.

    What follows then starts from files that every executor sees, so a lost
    executor costs only its own tasks, and Spark knows the table's real size
    when it chooses how to join it. ``passing_tables`` limits its life.
    """
    path = scratch_path(df.sparkSession, name)
    if not keep and (made := _passing.get()) is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, for tasks that write files of their own, and the path in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < batch.num_rows:
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(low, high - low)
        low = high


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup the batches of a sorted partition so that rows with equal keys stay together."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[key].to_numpy() for key in keys]
        if waiting and last != tuple(c[0] for c in columns):
            yield pa.concat_batches(waiting)
            waiting = []
        last = tuple(c[-1] for c in columns)
        other = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield pa.concat_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.concat_batches(waiting)


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers for later tasks, and they would hold on to it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, column: str = "text") -> DataFrame:
    """Apply ``function`` to slices of the Arrow batches of ``df``; None gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                if (made := function(part)) is not None:
                    yield made
            batch = part = made = None
            release_memory()

    return df.mapInArrow(run, schema)


def text_hash(text_column: str) -> Column:
    """Tells apart the texts of rows that share an id; places in a text are only right for that text."""
    return F.hash(F.col(f"`{text_column}`"))


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and text columns under fixed names, whatever else the table holds."""
    return docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
