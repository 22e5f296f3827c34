"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes are its hash; vectors
at a small angle agree in most signs.  Several tables of such hashes put near
vectors into a common bucket, where their exact cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import spread, stored
from salesflow.llm.groups import by_group, components, runs
from salesflow.sources import load

COSINE = 0.9
MISSED = 0.002
BUCKET_ROWS = 64
BLOCK_ROWS = 1024
SKETCH_BITS = 512


def hash_plan(vectors: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a hash and number of tables for ``vectors`` rows.

    Bits grow with the logarithm of the rows, which holds a bucket's size; the
    tables are as many as it takes to miss a pair at ``cosine`` with a
    probability of ``missed`` at most.
    """
    bits = min(30, max(4, round(math.log2(max(vectors, 1) / BUCKET_ROWS + 1))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-together))


def packed(column: str, double: bool):
    """The vector's components as bytes; null for one that links with nothing."""
    kind = np.float64 if double else np.float32

    def pack(vectors: pa.Array) -> pa.Array:
        out = []
        for value in vectors:
            row = value.values.to_numpy(zero_copy_only=False) if value.is_valid else np.empty(0)
            fine = len(row) and np.isfinite(row).all() and row.any() and not value.values.null_count
            out.append(row.astype(kind).tobytes() if fine else None)
        return pa.array(out, pa.binary())

    pack.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(pack, "binary").asNondeterministic()(F.col(column))


def matrix(values: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1)


def hash_codes(signs: pa.Array | pa.ChunkedArray, bits: int, tables: int) -> np.ndarray:
    """Each row's codes in the first ``tables`` tables, from its packed signs."""
    ones = np.unpackbits(matrix(signs, np.uint8), axis=1, count=tables * bits).reshape(-1, tables, bits)
    codes = np.zeros(ones.shape[:2], np.int32)
    for bit in range(bits):
        codes |= ones[:, :, bit].astype(np.int32) << bit
    return codes


def differences(sketches: np.ndarray) -> np.ndarray:
    """In how many bits each pair of rows differs."""
    words = np.zeros((len(sketches), -(-sketches.shape[1] // 8) * 8), np.uint8)
    words[:, : sketches.shape[1]] = sketches
    count = np.zeros((len(words), len(words)), np.uint16)
    for word in words.view(np.uint64).T:
        count += np.bitwise_count(word[:, None] ^ word)
    return count


def likely_differences(signs: int, cosine: float) -> float:
    """How many of ``signs`` signs differ at most between vectors at ``cosine``:
    five standard deviations above the mean, exceeded by one pair in a million."""
    share = math.acos(cosine) / math.pi
    return signs * share + 5 * math.sqrt(signs * share * (1 - share))


def between_blocks(links: np.ndarray, group: pa.Table) -> np.ndarray:
    """``links`` without those of a row to itself and, where two blocks meet,
    without those inside either."""
    np.fill_diagonal(links, False)
    if group["low"][0] != group["high"][0]:
        block = group["block"].to_numpy()
        links &= block[:, None] != block
    return links


def first_met(links: np.ndarray, codes: np.ndarray, slot: int) -> np.ndarray:
    """Those ``links`` whose rows share no bucket of a table before ``slot``."""
    first = links.copy()
    for table in codes.T[:slot]:
        first &= table[:, None] != table
    return first


def linked(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of rows of unit vectors have at least this cosine."""
    return vectors @ vectors.T >= cosine


def local_components(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it reaches."""
    label = np.arange(len(links))
    while True:
        low = np.minimum(label, np.where(links, label, len(links)).min(axis=1))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def near_vectors(
    embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE
) -> DataFrame:
    """Link vectors with at least ``cosine`` and find the connected groups.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest id reachable by links) and kept (whether that is the row's own).
    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing, nor do rows without id or vectors of another
    length.  Rows that share an id count as separate vectors.

    Equal vectors are compared once.  A bucket with more than 1,024 different
    vectors is dealt into blocks, and every pair of blocks is a task's group of
    its own.  A pair that meets in several tables counts in the first, so a
    vector is sent at most once for each other one that it resembles, and not
    at all if there is none.
    """
    double = "double" in embeddings.schema[embedding].dataType.simpleString()
    kind = np.float64 if double else np.float32
    vector = packed(embedding, double)
    rows = stored(
        spread(embeddings.select(F.col(vec_id).alias("vec_id"), embedding)).select("vec_id", vector.alias("vector")).select(
            "vec_id", F.when(F.col("vec_id").isNotNull(), F.col("vector")).alias("vector")
        ).withColumn("copy", F.md5("vector")),
        "vectors",
    )
    bits, tables = hash_plan(rows.agg(F.approx_count_distinct("copy")).first()[0], cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch.column("vector")]) // np.dtype(kind).itemsize
            for size in np.unique(sizes).tolist():
                if size not in planes:
                    planes[size] = np.random.Generator(np.random.PCG64(size)).standard_normal((size, tables * bits))
                part = batch.filter(pa.array(sizes == size))
                signs = np.packbits(matrix(part.column("vector"), kind).astype(np.float64) @ planes[size] > 0, axis=1)
                more = [pa.array(np.full(len(part), size, np.int32)), pa.array([s.tobytes() for s in signs], pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *more], [*part.schema.names, "size", "signs"])

    different = stored(
        rows.where(F.col("copy").isNotNull())
        .groupBy("copy")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector"))
        .withColumn("code", F.xxhash64("copy"))
        .mapInArrow(sign, "copy string, id bigint, n bigint, vector binary, code bigint, size int, signs binary"),
        "vectors",
    )
    sketch_bytes = -(-min(tables, max(1, SKETCH_BITS // bits)) * bits // 8)
    most = likely_differences(min(tables * bits, 8 * sketch_bytes), cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = hash_codes(batch.column("signs"), bits, tables)
            sketches = pa.array([s[:sketch_bytes] for s in batch.column("signs").to_pylist()], pa.binary())
            for table in range(tables):
                place = [pa.array(np.full(len(batch), table, np.int32)), pa.array(codes[:, table])]
                yield pa.RecordBatch.from_arrays(
                    [*place, *(batch.column(c) for c in ("size", "id", "code")), sketches],
                    ["slot", "bucket", "size", "id", "code", "sketch"],
                )

    keyed = spread(different.select("size", "id", "code", "signs")).mapInArrow(
        hashed, "slot int, bucket int, size int, id bigint, code bigint, sketch binary"
    )
    place = ["slot", "bucket", "size"]
    crowded = (
        keyed.groupBy(*place)
        .agg(F.count("*").alias("rows"))
        .where(F.col("rows") > BLOCK_ROWS)
        .select(*place, F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (
        keyed.join(crowded, place, "left")
        .withColumn("block", F.pmod("code", blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    keys = [*place, "low", "high"]

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys):
            if len(group) < 2:
                continue
            near = between_blocks(differences(matrix(group["sketch"], np.uint8)) <= most, group)
            some = np.flatnonzero(near.any(axis=1))
            if len(some):
                group = group.take(pa.array(some))
                codes = hash_codes(group["sketch"], bits, min(tables, 8 * sketch_bytes // bits))
                new = first_met(near[np.ix_(some, some)], codes, group["slot"][0].as_py())
                yield from group.filter(pa.array(new.any(axis=1))).drop_columns(["sketch"]).combine_chunks().to_batches()

    chosen = by_group(dealt, keys).mapInArrow(
        promising, "slot int, bucket int, size int, id bigint, code bigint, block int, low int, high int"
    )
    whole = chosen.join(different.select("id", "code", "n", "vector", "signs"), ["id", "code"]).drop("code")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, keys):
            values = matrix(group["vector"], kind).astype(np.float64)
            values /= np.abs(values).max(axis=1, keepdims=True)
            values /= np.sqrt((values * values).sum(axis=1, keepdims=True))
            links = between_blocks(linked(values, cosine), group)
            some = np.flatnonzero(links.any(axis=1))
            if not len(some):
                continue
            links = links[np.ix_(some, some)]
            first = first_met(links, hash_codes(group["signs"].take(pa.array(some)), bits, tables), group["slot"][0].as_py())
            ids, n = group["id"].to_numpy()[some], group["n"].to_numpy()[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(first @ n), pa.array(ids[local_components(links)])], ["id", "links", "near"]
            )

    found = stored(by_group(whole, keys).mapInArrow(compare, "id bigint, links bigint, near bigint"), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")), "vector-groups")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        different.select("copy", "id", "n")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("copy", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.select("vec_id", "copy").join(classes, "copy", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal vectors (cosine 0.9 or more) among all embeddings."""
    return near_vectors(load(spark, root, "embeddings"))
