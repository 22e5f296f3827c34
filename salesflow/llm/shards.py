"""A uniform shuffle into shards of exact size.

How many rows go from each partition of the input to each shard is drawn first,
as in a deal of one shuffled deck: by halving the list of partitions again and
again and drawing, from a hypergeometric distribution, what each half sends to
every shard.  Each draw has a seed of its own, so a task works out its own counts
without the others.  It permutes its rows, sends them off, and the rows of a
shard are permuted once more where they arrive.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.batches import stored
from salesflow.sources import load

SHARDS = 40
CELL_ROWS = 50_000
NUMPY_LIMIT = 1_000_000_000


def hypergeometric(pick: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good ones, without putting any back.

    NumPy draws from fewer than a billion.  For more, the number of good items if
    each is taken by chance is kept with the likelihood that the rest are bad.
    """
    if not drawn or not good or not bad:
        return drawn if not bad else 0
    if good + bad < NUMPY_LIMIT:
        return int(pick.hypergeometric(good, bad, drawn))
    if good > bad:
        return drawn - hypergeometric(pick, bad, good, drawn)
    share = drawn / (good + bad)
    if share == 1:
        return good

    def log_chance(k: int) -> float:
        return (
            math.lgamma(bad + 1) - math.lgamma(k + 1) - math.lgamma(bad - k + 1) + k * math.log(share) + (bad - k) * math.log1p(-share)
        )

    best = log_chance(min(bad, int((bad + 1) * share)))
    while True:
        count = int(pick.binomial(good, share))
        if 0 <= drawn - count <= bad and math.log(1 - pick.random()) <= log_chance(drawn - count) - best:
            return count


def counts_to_shards(starts: np.ndarray, sizes: list[int], part: int, seed: int) -> list[int]:
    """How many rows partition ``part`` sends to each shard.

    ``starts`` are the partitions' first rows in the whole, and the end; ``sizes``
    are the shards' rows, as many in all.
    """
    low, high, left = 0, len(starts) - 1, list(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        pick = np.random.default_rng([seed, low, high])
        rest, drawn, first = int(starts[high] - starts[low]), int(starts[middle] - starts[low]), []
        for size in left:
            first.append(hypergeometric(pick, size, rest - size, drawn))
            rest, drawn = rest - size, drawn - first[-1]
        if part < middle:
            high, left = middle, first
        else:
            low, left = middle, [a - b for a, b in zip(left, first)]
    return left


@lru_cache(maxsize=4)
def dealt(counts: tuple[int, ...], cells: int, number: int, seed: int) -> np.ndarray:
    """For each row of a partition its shard, its cell there, and its place in the
    order of that cell, as three lines.  Kept for the next batch of rows."""
    pick = np.random.default_rng([seed, number])
    shard = pick.permutation(np.repeat(np.arange(len(counts)), counts))
    return np.stack([shard, pick.integers(0, cells, len(shard)), pick.integers(0, 1 << 62, len(shard))])


def shuffled_shards(
    df: DataFrame, shards: int = SHARDS, seed: int = 0, into: str = "place", cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Deal the rows of ``df`` at random into shards of equal size, give or take one.

    Adds the struct ``into`` with ``shard`` (from 0) and ``slot``, the row's place
    there, from 0 without gaps; a column of that name is replaced.  Every order of
    the rows is as likely as any other.  What the rows hold doesn't matter: nulls
    and equal rows are dealt like all others, and an empty table stays empty.

    The rows are written once with their numbers, so a repeated task deals them
    the same way.  Within a shard they are dealt by chance to cells of about
    ``cell_rows``, so no task holds a whole shard.
    """
    local = F.monotonically_increasing_id()
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != into]).alias("row")
    rows = stored(
        df.select(row, F.spark_partition_id().alias("part"), local.bitwiseAND((1 << 33) - 1).alias("at")), "rows"
    )
    found = {r.part: r.n for r in rows.groupBy("part").agg(F.count("*").alias("n")).collect()}
    parts = np.array(sorted(found), np.int64)
    starts = np.concatenate([[0], np.cumsum([found[p] for p in parts.tolist()])]).astype(np.int64)
    total = int(starts[-1])
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    cells = max(1, -(-total // (shards * cell_rows)))

    def place(part: pa.Array, at: pa.Array) -> pa.Array:
        part, at = part.to_numpy(), at.to_numpy()
        out = np.empty((3, len(part)), np.int64)
        for p in np.unique(part).tolist():
            mine, number = part == p, int(np.searchsorted(parts, p))
            counts = counts_to_shards(starts, sizes, number, seed)
            out[:, mine] = dealt(tuple(counts), cells, number, seed)[:, at[mine]]
        return pa.StructArray.from_arrays([pa.array(v) for v in out], ["shard", "cell", "order"])

    place.__annotations__ = {"part": pa.Array, "at": pa.Array, "return": pa.Array}
    to = F.arrow_udf(place, "shard bigint, cell bigint, order bigint").asNondeterministic()
    filled = rows.select("part", "at", to("part", "at").alias("to")).groupBy("to.shard", "to.cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = filled.select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    sent = rows.withColumn("to", to("part", "at")).select("row", "part", "at", "to.*")
    arrived = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order", "part", "at")) - 1
    placed = sent.withColumn("slot", arrived).join(before, ["shard", "cell"])
    slot = F.struct(F.col("shard").cast("int").alias("shard"), (F.col("before") + F.col("slot")).alias("slot"))
    return placed.select("row.*", slot.alias(into))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most.

    Returns doc_id, size (bytes of the text and 16), text_crc32, law (what is
    equal: ``rows``), shard, slot and grown_shard (always null: another number of
    shards deals all rows anew).  A null text has no bytes.
    """
    placed = shuffled_shards(load(spark, root, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "place.shard",
        "place.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
