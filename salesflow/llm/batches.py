"""Moving text between Spark and NumPy in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.session import work_dir

SLICE_BYTES = 1 << 20


def as_binary(texts: pa.Array) -> pa.Array:
    """``texts`` as UTF-8 bytes, a null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_binary array on end, and where each text starts
    and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` as large_binary in runs of about ``max_bytes`` (a longer text
    is a run of its own), each with the position of its first text.  After the
    last one, memory that Arrow no longer uses goes back to the system: Python
    workers outlive their tasks and would hold on to it."""
    whole = as_binary(texts)
    _, offsets = buffers(whole)
    at = 0
    while at < len(whole):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, whole.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()


def text_column(function: Callable[[pa.Array], pa.Array], returns: str, text: Column) -> Column:
    """A column that ``function`` computes from runs of texts (as bytes).

    The function is marked non-deterministic so that Spark computes it once per
    row, also when a later filter uses its result.
    """

    def apply(texts: pa.Array) -> pa.Array:
        parts = [function(part) for _, part in slices(texts)]
        return pa.concat_arrays(parts) if parts else function(as_binary(texts))

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, returns).asNondeterministic()(text)


def spread(df: DataFrame) -> DataFrame:
    """``df`` in at least as many partitions as there are cores, so that work
    on a few files that Spark cannot split still uses them all."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back, so
    that later steps neither repeat it nor depend on an executor's disk."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
