"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text and decides, from the few bytes
before a word, whether a chunk begins there.  The same passage is therefore cut
alike wherever it stands, whatever precedes it.  Chunks are told apart by
digest; a run of chunks that occurred before is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import as_binary, buffers, slices, spread, unused
from salesflow.llm.words import mix, span_hashes
from salesflow.sources import load

GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 16, 256, dtype=np.uint16)
REACH = 16
SHORTEST = 12
LONGEST = 128
PASSAGE_WORDS = 16
SPACES = np.isin(np.arange(256), [9, 10, 13, 32])
# First two UTF-8 bytes of characters in scripts that put no spaces between words:
# Thai to Tibetan, Myanmar, Khmer, kana, and Chinese characters.
UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE9BF), (0xF0A0, 0xF0B3)):
    UNSPACED[_low : _high + 1] = True


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every byte's random value, doubled with
    each byte that follows, so that 16 bytes count."""
    hashes = GEAR[data]
    for distance in (1, 2, 4, 8):
        later = hashes.copy()
        later[distance:] += hashes[:-distance] << np.uint16(distance)
        hashes = later
    return hashes


def half_words(data: np.ndarray) -> np.ndarray:
    """Twice the number of words that end before each byte, and in all.  Two
    characters of a script without spaces count as a word."""
    count = 2 * SPACES[data].astype(np.int64)
    count[:-1] += UNSPACED[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]
    return np.concatenate([[0], np.cumsum(count)])


def chunk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every chunk of ``texts`` (large_binary, no nulls), a digest of it
    and the next chunk, and the first chunk of each text.  The last chunk of a
    text is digested alone.

    About every fourth word begins a chunk, or in text without spaces about
    every twelfth character beyond the Latin ones, or else every 256th.
    """
    data, offsets = buffers(texts)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    before = gear_hashes(data)[:-1]
    after, last = data[1:], data[:-1]
    begins = SPACES[last] & ~SPACES[after] & (before < 1 << 14)
    begins |= (after >= 0xE0) & (before < (1 << 16) // 12)
    begins |= ((after < 0x80) | (after >= 0xC0)) & (before < 1 << 8)
    cuts = np.flatnonzero(begins) + 1
    text = np.searchsorted(offsets, cuts, "right") - 1
    cuts = cuts[cuts - offsets[text] >= REACH]
    cuts = cuts[np.diff(cuts, prepend=-SHORTEST) >= SHORTEST]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts = np.union1d(filled, cuts)
    gaps = np.diff(np.append(starts, len(data)))
    many = np.where(gaps > 2 * LONGEST, gaps // LONGEST, 0)
    if many.any():
        words = np.append(np.flatnonzero(SPACES[last] & ~SPACES[after]) + 1, len(data))
        part = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        more = words[np.searchsorted(words, np.repeat(starts, many) + part * LONGEST)]
        starts = np.union1d(starts, more[more < np.repeat(starts + gaps, many)])
    digests = span_hashes(data, starts, np.append(starts[1:], len(data)))
    first = np.searchsorted(starts, offsets)
    follows = np.append(digests[1:], digests[:1])
    follows[first[1:][first[1:] > first[:-1]] - 1] = 0
    return starts, mix(digests * np.uint64(3) + follows), first


def without_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "deduplicated", words: int = PASSAGE_WORDS
) -> DataFrame:
    """Add the struct column ``into`` to ``docs``: ``text`` without passages
    that occurred before, and the ``spans`` removed (start and end in bytes).

    A passage stays where the smallest ``doc_id`` has it, or first within that
    text, and goes everywhere else.  Whole chunks go, in runs of at least
    ``words`` words, so a passage of 50 words is found although its edges, up to
    the next cut, stay.  Where a script has no spaces between words, two
    characters count as one.  A null text stays null.  The text of a row without id
    stays too and isn't compared.  Rows that share an id count as one document,
    of which each keeps its text.
    """

    def list_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                starts, digests, first = chunk(part)
                row = np.repeat(np.arange(len(part)), np.diff(first))
                order = np.lexsort((digests, row))
                fresh = np.concatenate([[True], (digests[order][1:] != digests[order][:-1]) | (row[order][1:] != row[order][:-1])])
                one = order[fresh[: len(order)]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[one] + at)), pa.array(digests[one].view(np.int64))], ["_doc", "_digest"]
                )

    known = docs.where(F.col(doc_id).isNotNull() & (F.length(text) > 0))
    chunks = spread(known.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))).mapInArrow(
        list_chunks, "_doc bigint, _digest bigint"
    )
    owners = chunks.groupBy("_digest").agg(F.min("_doc").alias("_low"), F.max("_doc").alias("_high"))
    owners = owners.where(F.col("_low") < F.col("_high")).select("_digest", "_low")
    repeated = (
        chunks.join(owners, "_digest").where(F.col("_doc") > F.col("_low"))
        .groupBy("_doc").agg(F.collect_set("_digest").alias("_repeated"))
    )

    def remove(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out: list[dict | None] = []
        for at, part in slices(texts):
            starts, digests, first = chunk(part)
            data, offsets = buffers(part)
            halves = half_words(data)
            for k in range(len(part)):
                if not texts[at + k].is_valid:
                    out.append({"text": None, "spans": []})
                    continue
                mine, base = digests[first[k] : first[k + 1]], offsets[k]
                gone = np.ones(len(mine), bool)
                gone[np.unique(mine, return_index=True)[1]] = False
                if repeated[at + k].is_valid:
                    gone |= np.isin(mine.view(np.int64), repeated[at + k].values.to_numpy())
                gone[1:] |= gone[:-1]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                bounds = np.append(starts[first[k] : first[k + 1]], offsets[k + 1])[edge]
                runs = bounds.reshape(-1, 2)
                runs = runs[halves[runs[:, 1]] - halves[runs[:, 0]] + 2 * (runs[:, 1] == offsets[k + 1]) >= 2 * words]
                kept = np.append(base, runs.ravel()).tolist() + [offsets[k + 1]]
                value = b"".join(data[a:b].tobytes() for a, b in zip(kept[::2], kept[1::2]))
                spans = [{"start": int(a - base), "end": int(b - base)} for a, b in runs]
                out.append({"text": value.decode("utf-8", "replace"), "spans": spans})
        return pa.array(out, REMOVED)

    remove.__annotations__ = {"texts": pa.Array, "repeated": pa.Array, "return": pa.Array}
    result = F.arrow_udf(remove, "text string, spans array<struct<start:bigint,end:bigint>>").asNondeterministic()
    doc, mine = unused(docs, "_doc"), unused(docs, "_repeated")
    return (
        docs.join(repeated.toDF(doc, mine), F.col(doc_id) == F.col(doc), "left")
        .withColumn(into, result(F.col(text), F.col(mine)))
        .drop(doc, mine)
    )


REMOVED = pa.struct(
    {"text": pa.string(), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))}
)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages from documents that an earlier document has.

    Returns doc_id, n_bytes, n_removed, spans and the remaining text.
    """
    found = without_passages(load(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("deduplicated.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        "deduplicated.spans",
        "deduplicated.text",
    )
