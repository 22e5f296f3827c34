"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters, with word
edges) of a language by rank.  A document's own list is compared with every
profile by out-of-place distance: how far each n-gram's rank is from its rank
in the profile.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.batches import slices, spread, text_column
from salesflow.sources import load

RANKS = 400
UNKNOWN = "und"
EDGE = (1 << 21) - 1
PIECE = 1 << 20
LETTERS = np.array([chr(i).isalpha() for i in range(0x32400)] + [False])


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the letters in ``text``, as integers in order,
    and how often each occurs.  Very long texts are counted piece by piece; a
    word cut by the end of a piece counts as two."""
    found = []
    whole = text.decode("utf-8", "replace").lower()
    for at in range(0, len(whole), PIECE):
        points = np.frombuffer(whole[at : at + PIECE].encode("utf-32-le", "replace"), np.uint32)
        letter = LETTERS[np.minimum(points, len(LETTERS) - 1)]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        line = np.full(int(kept.sum()) + 2, EDGE, np.int64)
        line[1:-1] = np.where(letter, points, EDGE)[kept]
        real = line != EDGE
        pairs = line[:-1] | line[1:] << 21
        triples = pairs[:-1] | line[2:] << 42
        grams = np.concatenate([line[real], pairs[real[:-1] | real[1:]], triples[real[1:-1]]])
        found.append(np.unique(grams, return_counts=True))
    if len(found) == 1:
        return found[0]
    codes = np.concatenate([c for c, _ in found]) if found else np.empty(0, np.int64)
    codes, where = np.unique(codes, return_inverse=True)
    weights = np.concatenate([n for _, n in found]) if found else np.empty(0)
    return codes, np.bincount(where, weights, len(codes)).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """The most frequent n-grams first; ties in order of the n-gram."""
    return codes[np.lexsort((codes, -counts))[:ranks]]


def learn_profiles(rows: DataFrame, text: str = "text", language: str = "lang", ranks: int = RANKS) -> dict[str, list[int]]:
    """The profile of every language named in ``rows``.

    N-grams are counted over all whole texts; what reaches the driver is
    ``ranks`` integers for each language.  Rows without text or language teach
    nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for at, part in slices(batch.column(0)):
                here = names[at : at + len(part)]
                for name in sorted(set(here)):
                    picked = part.filter(pa.array(here == name)).to_pylist()
                    codes, counts = gram_counts(b" ".join(picked))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                        ["language", "gram", "n"],
                    )

    labelled = rows.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = spread(labelled).mapInArrow(count, "language string, gram bigint, n bigint")
    first = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= ranks)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.select("language", "rank", "gram").collect()):
        profiles.setdefault(row.language, []).append(row.gram)
    return profiles


def with_language(
    docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", into: str = "language", ranks: int = RANKS
) -> DataFrame:
    """Add the struct column ``into`` (``name``, ``score``) to ``docs``.

    A text that is null or has no letter, or any text when no profile was
    learned, is ``und`` with score 0.  The score is 1 for a perfect match of
    ranks and 0 if the document shares no n-gram with the profile.  On equal
    distance the name that sorts first wins.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.empty(0, np.int64)]))
    table = np.full((len(known) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        table[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def identify(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for value in texts.to_pylist():
            top = ranked(*gram_counts(value), ranks)
            if not len(top) or not names:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.searchsorted(known, top)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
            rank = table[at]
            distance = np.where(rank < 0, ranks, np.abs(rank - np.arange(len(top))[:, None])).sum(axis=0)
            best = int(distance.argmin())
            found.append(names[best])
            scores.append(1 - float(distance[best]) / (ranks * len(top)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return docs.withColumn(into, text_column(identify, "name string, score double", F.col(text)))


def has_letters(text: str = "text") -> Column:
    """Whether a text has any letter; a null text has none."""
    return text_column(lambda texts: pa.array([len(gram_counts(t)[0]) > 0 for t in texts.to_pylist()], pa.bool_()), "boolean", F.col(text))


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a row belongs to the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Returns doc_id, held_out (not learned from), lang_pred and score.
    """
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    out = held_out("doc_id", 3, 1)
    profiles = learn_profiles(docs.where(~out))
    return with_language(spread(docs.select("doc_id", "text")), profiles).select(
        "doc_id", out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score")
    )
