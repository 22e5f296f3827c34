"""Whitening embeddings: components of equal variance without correlation.

Spark adds up the scatter of the centred vectors, a matrix as wide as a vector.
Its pivoted Cholesky factor shows the rank; Jacobi rotations then turn the
factor's columns until they stand at right angles.  Their squared norms are the
eigenvalues and their directions the components, with no need to form or
diagonalise the covariance itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import spread, stored
from salesflow.sources import load

STEPS = 64
SHIFT = 1_000_000
LARGEST = float(1 << 46)


def grid(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows of ``vectors`` that are whole, and each one's components as
    integers: floor(64 * c) + 1,000,000.  Whole are vectors with components, none
    of them null, non-finite or so large (2**46 steps) that sums could overflow."""
    vectors = vectors.cast(pa.large_list(vectors.type.value_type))
    offsets = vectors.offsets.to_numpy()
    flat = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False) * STEPS
    with np.errstate(invalid="ignore"):
        bad = np.concatenate([[0], np.cumsum(~(np.abs(flat) < LARGEST))])
    fine = vectors.is_valid().to_numpy(zero_copy_only=False) & (bad[offsets[1:]] == bad[offsets[:-1]]) & (offsets[1:] > offsets[:-1])
    rows = np.flatnonzero(fine)
    return rows, [np.floor(flat[offsets[k] : offsets[k + 1]]).astype(np.int64) + SHIFT for k in rows.tolist()]


def of_size(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`grid` for the vectors of ``size`` components, as one matrix."""
    rows, values = grid(vectors)
    right = [k for k, v in enumerate(values) if len(v) == size]
    return rows[right], np.array([values[k] for k in right], np.int64).reshape(len(right), size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L of a positive semi-definite matrix, with L @ L.T equal to it
    and as many columns as its rank; rows in the matrix's order."""
    rest = matrix.astype(np.float64)
    factor = np.zeros_like(rest)
    limit = len(rest) * np.finfo(np.float64).eps * max(rest.diagonal().max(initial=0), 0)
    for k in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= limit:
            return factor[:, :k]
        factor[:, k] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, k], factor[:, k])
        rest[pivot, :] = rest[:, pivot] = 0
    return factor


def rotated(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns turned to right angles by Jacobi rotations.

    In each step every column meets one other, so all pairs turn at once; a sweep
    brings every pair together.  A few sweeps suffice; it fails if ``sweeps`` don't.
    """
    out = factor if factor.shape[1] % 2 == 0 else np.hstack([factor, np.zeros((len(factor), 1))])
    n = out.shape[1]
    order = np.arange(n)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(max(n - 1, 0)):
            left, right = order[: n // 2], order[n // 2 :][::-1]
            a, b = out[:, left], out[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-15 * scale
            worst = max(worst, float((np.abs(ab[turn]) / scale[turn]).max(initial=0)))
            half = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.sqrt(1 + half * half)), 0)
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            out = out.copy()
            out[:, left], out[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-13:
            return out
    raise ArithmeticError("the rotations did not converge")


@dataclass
class Whitening:
    """What :func:`fit` learned: ``n`` vectors with sums ``total`` per dimension;
    unit ``components`` as columns, their variances and their shares of all variance."""

    n: int
    total: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame) -> Whitening:
    """Learn from all whole vectors of the one column of ``vectors``.

    If lengths differ, the most frequent one counts (of several the longest) and
    vectors of other lengths are left out.  Only sums per dimension and one matrix
    of the vectors' width come to Spark's driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, list[int]]] = {}
        for batch in batches:
            _, values = grid(batch.column(0))
            for size in {len(v) for v in values}:
                part = np.array([v for v in values if len(v) == size], np.int64).reshape(-1, size)
                n, total = held.get(size, (0, [0] * size))
                held[size] = n + len(part), [a + b for a, b in zip(total, part.sum(axis=0).tolist())]
        rows = [{"size": s, "place": k, "n": n, "total": str(t)} for s, (n, total) in held.items() for k, t in enumerate(total)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("size", pa.int64()), ("place", pa.int64()), ("n", pa.int64()), ("total", pa.string())]))

    whole = vectors.mapInArrow(sums, "size bigint, place bigint, n bigint, total string")
    found = whole.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    n, size = max(((r.n, r["size"]) for r in found), default=(0, 0))
    total = [int(r.total) for r in sorted(found, key=lambda r: r.place) if r["size"] == size]
    if not n:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0))
    middle = np.array([t // n for t in total], np.int64)
    rest = np.array([(t % n) / n for t in total])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((size, size))
        for batch in batches:
            centred = (of_size(batch.column(0), size)[1] - middle) - rest
            matrix += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(matrix.tolist())], ["place", "products"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, products in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines[place] = lines.get(place, 0) + products.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int64()), pa.array([v.tolist() for v in lines.values()], pa.list_(pa.float64()))], ["place", "products"])

    kind = "place bigint, products array<double>"
    lines = vectors.mapInArrow(scatter, kind).repartition("place").mapInArrow(added, kind).collect()
    covariance = np.array([r.products for r in sorted(lines)]) / n
    turned = rotated(pivoted_cholesky(covariance))
    variances = (turned * turned).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > 0]
    variances = variances[order]
    return Whitening(n, total, turned[:, order] / np.sqrt(variances), variances, variances / covariance.trace())


def whiten(
    embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 32
) -> tuple[DataFrame, Whitening]:
    """Project all whole vectors on their first ``components`` components, scaled
    to variance 1.  Returns the table and what was learned.

    The table is stored: vec_id, ``deviation`` (the exact sum over dimensions of
    (n * x - sum of x)**2, as decimal) and ``whitened``, an array.  It is shorter
    than ``components`` if the vectors vary in fewer directions.  Null and empty
    vectors and those with null or non-finite components are left out; equal rows
    all count.
    """
    column = spread(embeddings.select(F.col(vec_id).alias("vec_id"), embedding))
    model = fit(column.select(embedding))
    size, n = len(model.total), model.n
    weights = model.components[:, :components] / np.sqrt(model.variances[:components])
    total = np.array(model.total, object)
    middle = np.array([t // n for t in model.total], np.int64)
    rest = np.array([(t % n) / n for t in model.total])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = of_size(batch.column(1), size)
            far = float(np.abs(x - middle).max(initial=0) + 1) * n
            # Integers of 64 bits hold the sum of squares, or else Python's take over.
            exact = n * (x - middle) - (total - n * middle).astype(np.int64) if far * far * size < 2**62 else n * x.astype(object) - total
            deviation = [str(d) for d in (exact * exact).sum(axis=1).tolist()]
            whitened = ((x - middle) - rest) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(deviation, pa.string()), pa.array(whitened.tolist(), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    id_type = column.schema["vec_id"].dataType.simpleString()
    projected = column.mapInArrow(project, f"vec_id {id_type}, deviation string, whitened array<double>")
    return stored(projected.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")), "whitened"), model


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column ``whitened`` is from the identity:
    the largest absolute difference of an entry.  0 for no rows or components."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                values = np.hstack([values, np.ones((len(values), 1))])
                total = total + values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array([] if isinstance(total, int) else [total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    parts = whitened.select("whitened").mapInArrow(products, "sums array<double>")
    entries = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    side = round(len(entries) ** 0.5)
    if side < 2:
        return 0.0
    sums = np.array([r["sum"] for r in sorted(entries)]).reshape(side, side)
    n, mean = sums[-1, -1], sums[-1, :-1] / sums[-1, -1]
    return float(np.abs(sums[:-1, :-1] / n - np.outer(mean, mean) - np.eye(side - 1)).max())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in up to 32 uncorrelated components of variance 1.

    Returns a row for each vector and component: vec_id, component (from 1, the
    one of most variance), n (vectors learned from), deviation (squared distance
    from the mean, times n squared; null beyond 64 bits), whitened, explained
    (the component's share of all variance) and identity_error (see there).
    """
    rows, model = whiten(load(spark, root, "embeddings"))
    shares = F.array(*[F.lit(float(e)) for e in model.explained[:32]]).cast("array<double>")
    return rows.select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(identity_error(rows)).alias("identity_error"),
    )
