"""Text quality by positive-unlabelled learning.

A logistic model over the style of a text is fitted to trusted good documents
and to unlabelled ones, of which an estimated share is good too.  It minimises
the non-negative unbiased risk: the loss of taking unlabelled texts for bad, less
the part of it that their good ones cause, but never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import buffers, slices, spread, text_column
from salesflow.llm.language import held_out
from salesflow.sources import load

LABELLED_ROWS = 12_000
UNLABELLED_ROWS = 24_000
STEPS = 3_000
THRESHOLD = 0.7

# Kinds of bytes: letters by case, digits, beyond ASCII, spaces, line ends, and groups of punctuation.
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",", b";:", b"!",
    b"?", b"'\"`", b"()[]{}", b"<>/\\", b"|", b"*", b"#", b"$", b"%", b"&", b"@", b"-_=+~^",
]
OTHER = len(KINDS)
KIND = np.full(256, OTHER, np.int64)
for _number, _members in enumerate(KINDS):
    KIND[list(_members)] = _number
PAIRS = (OTHER + 1) ** 2
REPEATS = 4


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: the shares of neighbouring pairs of byte kinds,
    how much of its lines and words repeats, and its length, each at most about 1."""
    out = np.zeros((len(texts), PAIRS + REPEATS), np.float32)
    data, offsets = buffers(texts)
    kinds = KIND[data]
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end - start > 1:
            pairs = kinds[start : end - 1] * (OTHER + 1) + kinds[start + 1 : end]
            out[k, :PAIRS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / (end - start - 1))
        text = data[start:end].tobytes()
        words, lines = text.split(), text.split(b"\n")
        out[k, PAIRS:] = (
            1 - len(set(words)) / max(len(words), 1),
            1 - len(set(lines)) / max(len(lines), 1),
            np.log1p(len(words)) / 10,
            np.log1p(len(text) / max(len(words), 1)) / 5,
        )
    return out


@dataclass
class Model:
    """A linear score of standardised features and its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The estimated probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(rows) + self.shift, -50, 50)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, seed: int = 5) -> Model:
    """Minimise the non-negative risk by stochastic gradient steps (Adam)."""
    everything = np.concatenate([trusted, unlabelled])
    model = Model(everything.mean(axis=0), everything.std(axis=0) + 1e-2, np.zeros(everything.shape[1] + 1))
    good, mixed = (np.hstack([(x - model.mean) / model.scale, np.ones((len(x), 1))]) for x in (trusted, unlabelled))
    random = np.random.Generator(np.random.PCG64(seed))
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        p, u = (x[random.integers(0, len(x), 512)] for x in (good, mixed))
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ model.weights, -50, 50))) for x in (p, u))
        # Sigmoid loss: bounded, so that a few odd texts can't rule the fit.
        slope_p, slope_u = (p.T @ (at_p * (1 - at_p)) / len(p), u.T @ (at_u * (1 - at_u)) / len(u))
        negative = at_u.mean() - prior * at_p.mean()
        gradient = -prior * slope_p + (slope_u - prior * slope_p) if negative >= 0 else prior * slope_p - slope_u
        gradient += 1e-4 * np.append(model.weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        model.weights -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def calibrate(model: Model, rows: np.ndarray, labels: np.ndarray) -> Model:
    """Fit slope and shift of the score to labelled rows by Newton steps."""
    raw = model.raw(rows)
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -50, 50)))
        gradient = x.T @ (p - labels) + 0.01 * (theta - [1, 0])
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
    if theta[0] > 0:
        model.slope, model.shift = float(theta[0]), float(theta[1])
    return model


def sampled_features(docs: DataFrame, sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and quality (NaN without label) of the texts that ``sample`` names."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(0)):
                values = pa.array([row.tobytes() for row in features(part)], pa.binary())
                yield pa.RecordBatch.from_arrays([values, batch.column(1).slice(at, len(part))], ["features", "quality"])

    chosen = docs.join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("double"))
    table = chosen.mapInArrow(compute, "features binary, quality double").toArrow()
    values = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, PAIRS + REPEATS)
    return values, table["quality"].to_numpy().astype(float)


def learn_quality(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS
) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    About ``labelled_rows`` texts with a label and ``unlabelled_rows`` others are
    used at most, chosen by a hash of their ids; this bounds what reaches the
    driver.  The class prior is the share of good rows among the labelled ones.
    The labelled bad rows only calibrate the score.  If every text has a label,
    the same texts with their labels hidden are the unlabelled ones.  Without any
    good row every score is that share (0.5 without labels).
    """
    texts = docs.where(F.col("text").isNotNull())
    known = texts.select("doc_id").join(labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]), "doc_id", "left")
    labelled = F.col("quality").isNotNull()
    total = known.agg(F.count_if(labelled), F.count_if(~labelled)).first()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    limits = [int(min(1, most / max(n, 1)) * (1 << 30)) for most, n in zip((labelled_rows, unlabelled_rows), total)]
    values, quality = sampled_features(texts, known.where(place < F.when(labelled, limits[0]).otherwise(limits[1])))
    given = ~np.isnan(quality)
    target = quality[given]
    prior = float(target.mean()) if len(target) else 0.5
    if not target.any():
        width = PAIRS + REPEATS
        shift = float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
        return Model(np.zeros(width), np.ones(width), np.zeros(width + 1), 1.0, shift)
    unlabelled = values if given.all() else values[~given]
    return calibrate(fit(values[quality == 1], unlabelled, prior), values[given], target)


def with_quality(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the column ``into``: how likely each whole text is good, from 0 to 1.
    A null text scores as an empty one."""

    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)), pa.float64())

    return docs.withColumn(into, text_column(rate, "double", F.col(text)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from the labels of three quarters of them.

    Returns doc_id, held_out (not learned from), score and predicted (score of
    0.7 or more).
    """
    docs = load(spark, root, "documents").select("doc_id", "text")
    out = held_out("doc_id", 4, 2)
    model = learn_quality(docs.where(~out), load(spark, root, "labels").where(~out))
    return with_quality(spread(docs), model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
