"""Work on whole groups of rows, many small ones to a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.batches import stored


def by_group(df: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """``df`` with all rows of a group in one partition, next to each other."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition in order, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.logical_or.reduce([c[1:] != c[:-1] for c in columns]) if batch.num_rows > 1 else np.empty(0, bool)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def with_lowest(edges: DataFrame, low: DataFrame) -> DataFrame:
    """``edges`` with the column ``low`` of their node ``a``.

    Joined by the inverted id: both sides are then shuffled for the join alone,
    and adaptive execution can split a node with very many neighbours.  By the id
    itself, the grouping behind ``low`` would share its stage and prevent that.
    """
    inverted = F.bitwise_not("a").alias("_inverted")
    return edges.select("*", inverted).join(low.select(inverted, "low"), "_inverted").drop("_inverted")


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of an undirected graph with edges (a, b) between
    integer ids.

    Returns ``node`` and ``component`` (its smallest node) for every node but
    the smallest of each component.  Each round hangs a node's larger neighbours
    on its smallest one, then the smaller ones, until every component is a
    star; rounds grow with the logarithm of the longest path.  Each round's
    edges are written to the shared work folder.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), name
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        large = with_lowest(both, low).where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = with_lowest(large, low).select(b.alias("a"), F.col("low").alias("b")).where(a != b)
        edges = stored(small.union(low.select("a", F.col("low").alias("b"))).distinct(), name)
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(a.alias("node"), b.alias("component"))
        state = now
