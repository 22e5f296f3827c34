"""Exact removal of repeated substrings by sorting suffixes in buckets.

A string of 200 bytes that occurs twice contains a cover sample: the position
in it whose next 64 bytes have the smallest hash.  Equal strings have equal
samples at equal offsets, which is what a difference cover gives suffix
sorting, at an eighth of its density.  All strings with the same sample form a
bucket.  Only buckets whose sample occurs twice are built, one at a time.

In a bucket the samples are ranked once by the text that follows and once by
the text before, read backwards.  Two strings are equal if the ranks of their
samples tie for long enough on both sides, so no string is ever compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.batches import as_binary, buffers, slices
from salesflow.llm.groups import by_group
from salesflow.llm.words import STEP, VALUES, mix, powers, span_hashes
from salesflow.sources import load

LENGTH = 200
SAMPLE = 64
SPAN = LENGTH - SAMPLE + 1
STRETCH = 1 << 16
BUCKET_ROWS = 10_000
HELD_BYTES = 2 << 20


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def samples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cover samples of one text: each one's hash and position, and the
    first string that it stands for and how many follow each other."""
    found: list[tuple[np.ndarray, ...]] = []
    inverse = powers(pow(STEP, -1, 1 << 64), STRETCH + LENGTH)
    step = powers(STEP, STRETCH + LENGTH)
    for start in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[start : start + STRETCH + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(VALUES[part] * step[: len(part)], out=sums[1:])
        hashes = mix((sums[SAMPLE:] - sums[:-SAMPLE]) * inverse[: len(sums) - SAMPLE])
        place = np.arange(len(hashes), dtype=np.uint64)
        low = window_minimum((hashes & ~np.uint64(0x1FFFF)) | place, SPAN) & np.uint64(0x1FFFF)
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        at = low[first].astype(np.int64)
        found.append((hashes[at].view(np.int64), at + start, first + start, np.diff(np.append(first, len(low)))))
    if not found:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found))  # type: ignore[return-value]


def sample_hashes(texts: pa.Array) -> pa.Array:
    """The distinct sample hashes of each text, and how often each occurs in it."""
    counts, hashes, times = [0], [], []
    data, offsets = buffers(as_binary(texts))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        value, many = np.unique(samples(data[start:end])[0], return_counts=True)
        counts.append(counts[-1] + len(value))
        hashes.append(value)
        times.append(many)
    pairs = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.empty(0, np.int64), *hashes])), pa.array(np.concatenate([np.empty(0, np.int64), *times]))],
        ["sample", "times"],
    )
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pairs)


def ranks(keys: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every row of a byte matrix, and for each rank how many bytes
    after the first ``skip`` it has in common with the rank before (-1: the
    first ``skip`` differ)."""
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable")
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    ordered = keys[order]
    differ = ordered[1:] != ordered[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1]) - skip
    return rank, np.concatenate([[-1], np.maximum(common, -1)])


def repeated_strings(bucket: np.ndarray, before: np.ndarray, many: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For whole buckets: which strings occur more than once.

    Row ``r`` has ``many[r]`` strings; the first starts ``before[r]`` bytes ahead
    of the row's sample, at the start of ``texts[r]``.  Returns a matrix by row
    and distance ahead of the sample.
    """
    rows = len(texts)
    lengths = np.array([len(t) for t in texts])
    margin = bytes(LENGTH)
    flat = np.frombuffer(margin + b"".join(texts) + margin, np.uint8)
    at = np.cumsum(lengths) - lengths + before + LENGTH
    head = bucket.astype(">i8").view(np.uint8).reshape(rows, 8)
    right = sliding_window_view(flat, LENGTH)[at]
    right[np.arange(LENGTH) >= (lengths - before)[:, None]] = 0
    left = sliding_window_view(flat[::-1], SPAN - 1)[len(flat) - at]
    left[np.arange(SPAN - 1) >= before[:, None]] = 0
    right_rank, right_common = ranks(np.concatenate([head, right], axis=1), 8)
    left_rank, left_common = ranks(np.concatenate([head, left], axis=1), 8)
    found = np.zeros((rows, SPAN), bool)
    for ahead in range(SPAN):
        some = np.flatnonzero((before >= ahead) & (before - many < ahead))
        if len(some) < 2:
            continue
        after = np.cumsum(right_common < LENGTH - ahead)[right_rank[some]]
        prior = np.cumsum(left_common < ahead)[left_rank[some]]
        pair = after * (rows + 1) + prior
        order = np.argsort(pair, kind="stable")
        same = pair[order][1:] == pair[order][:-1]
        found[some[order[1:][same]], ahead] = True
        found[some[order[:-1][same]], ahead] = True
    return found


def open_strings(table: pa.Table, found: np.ndarray, texts: list[bytes]) -> pa.Array:
    """What other blocks of the same bucket need to know of each row.

    Lists a 128-bit hash of every different string, with its start if it occurs
    once here, so that it is still open whether it repeats.
    """
    rows = np.flatnonzero((table["blocks"].to_numpy() > 1) & np.array([len(t) > 0 for t in texts], bool))
    many, before, start = (table[c].to_numpy()[rows] for c in ("many", "before", "start"))
    lengths = np.array([len(texts[k]) for k in rows], np.int64)
    row = np.repeat(np.arange(len(rows)), many)
    place = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    begin = (np.cumsum(lengths) - lengths)[row] + place
    data = np.frombuffer(b"".join(texts[k] for k in rows), np.uint8)
    x, y = (span_hashes(d, begin, begin + LENGTH).view(np.int64) for d in (data, data + np.uint8(101)))
    known = found[rows[row], before[row] - place]
    order = np.lexsort((y, x))
    first = np.ones(len(order), bool)
    first[order[1:]] = (x[order][1:] != x[order][:-1]) | (y[order][1:] != y[order][:-1])
    kept = np.flatnonzero(first | ~known)
    values = [pa.array(x[kept]), pa.array(y[kept]), pa.array((start[row] + place)[kept], mask=known[kept])]
    offsets = np.searchsorted(rows[row[kept]], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["x", "y", "start"]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeated strings of whole buckets, or blocks of large ones, a few
    megabytes at a time."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        bucket, before, many = (table[c].to_numpy() for c in ("sample", "before", "many"))
        texts = table["text"].to_pylist()
        open_ = np.array([len(t) > 0 for t in texts])
        ahead = before[:, None] - np.arange(SPAN)
        found = (ahead >= 0) & (ahead < many[:, None])
        if open_.any():
            found[open_] = repeated_strings(bucket[open_], before[open_], many[open_], [t for t in texts if t])
        # Strings in order of their start are those ever less far ahead of the sample.
        flags = np.zeros((len(texts), SPAN + 2), np.int8)
        flags[:, 1:-1] = found[:, ::-1]
        edge = np.diff(flags, axis=1)
        row, begin = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1]
        first = table["start"].to_numpy()[row] + before[row] - (SPAN - 1) + begin
        pairs = pa.StructArray.from_arrays([pa.array(first), pa.array(first + end - begin - 1 + LENGTH)], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), pairs)
        strings = open_strings(table, found, texts)
        return pa.RecordBatch.from_arrays([*(table[c].combine_chunks() for c in ("a", "b")), spans, strings], ["a", "b", "spans", "strings"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            held.append(part)
            size += part.nbytes
            if size < HELD_BYTES:
                continue
            table = pa.Table.from_batches(held)
            bucket, block = table["sample"].to_numpy(), table["block"].to_numpy()
            whole = int(((bucket == bucket[-1]) & (block == block[-1])).argmax())
            if whole:
                yield solve(table.slice(0, whole))
                held, size = table.slice(whole).to_batches(), table.slice(whole).nbytes
    if held:
        yield solve(pa.Table.from_batches(held))


FOUND = "a bigint, b bigint, spans array<struct<start:bigint,end:bigint>>, strings array<struct<x:bigint,y:bigint,start:bigint>>"


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text every byte covered by a 200-byte string that also
    starts anywhere else, in the same text or another.

    Returns doc_id, n_bytes, n_removed, ``spans`` (start and end of each maximal
    removed run, in bytes) and kept_sha256 (of the rest).  Overlapping occurrences
    count, and all are judged on the input.  A null text is empty.  Ids are only
    passed on, so they may be null or repeat.

    Equal texts are handled once.  The texts are shuffled once, and all steps read
    that copy, so that its disk space isn't needed for each.  A bucket with more
    than 10,000 rows, be they from many texts or one, is dealt into blocks.
    Hashes of their different strings, spread over all tasks, then show which
    occur in several blocks.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), value.alias("text"))
    key = [F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")]
    # Each use below takes all columns: Spark would shuffle the texts again for one with fewer.
    texts = rows.select(*key, "text").groupBy("a", "b").agg(F.first("text").alias("text"), F.count("*").alias("copies"))

    def list_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(2)):
                pairs = sample_hashes(part)
                source = pa.array(np.repeat(np.arange(len(part)), np.diff(pairs.offsets.to_numpy())) + at)
                sample, times = pairs.flatten().flatten()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(source), batch.column(1).take(source), sample, times], ["a", "b", "sample", "times"]
                )

    listed = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(list_samples, "a bigint, b bigint, sample bigint, times bigint")
    wanted = (
        listed.withColumn("n", F.sum("times").over(Window.partitionBy("sample"))).where(F.col("n") > 1)
        .groupBy("a", "b").agg(F.collect_list(F.struct("sample", F.ceil(F.col("n") / BUCKET_ROWS).alias("blocks"))).alias("wanted"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = np.frombuffer(as_binary(batch.column(2).slice(k, 1))[0].as_py(), np.uint8)
                sample, place, first, many = samples(data)
                wish = batch.column(4)[k].values
                known = wish.field("sample").to_numpy()
                order = np.argsort(known)
                at = order[np.minimum(np.searchsorted(known[order], sample), len(known) - 1)]
                chosen = np.flatnonzero(known[at] == sample)
                blocks = wish.field("blocks").to_numpy()[at[chosen]].copy()
                sample, place, first, many = sample[chosen], place[chosen], first[chosen], many[chosen]
                n = len(chosen)
                a, b = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                # Rows are dealt by text and place, so that one long text fills no block alone.
                block = (mix((first + np.int64(b)).view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
                pieces = [data[s : s + m + LENGTH - 1].tobytes() for s, m in zip(first.tolist(), many.tolist())]
                if len(np.unique(sample)) < n:
                    # In a text that repeats itself, equal rows settle each other: two stay, the
                    # others carry no text and are spread over all tasks.
                    times: dict[tuple[int, bytes], int] = {}
                    for r, piece in enumerate(pieces):
                        same = (int(sample[r]), piece)
                        times[same] = times.get(same, 0) + 1
                        if times[same] > 2:
                            pieces[r], sample[r], blocks[r] = b"", sample[r] ^ (int(first[r]) << 20), 1
                            block[r] = 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, a)), pa.array(np.full(n, b)), pa.array(sample), pa.array(first),
                        pa.array(place - first), pa.array(many), pa.array(pieces, pa.binary()), pa.array(blocks), pa.array(block),
                    ],
                    ["a", "b", "sample", "start", "before", "many", "text", "blocks", "block"],
                )

    fields = "a bigint, b bigint, sample bigint, start bigint, before bigint, many bigint, text binary, blocks bigint, block bigint"
    pieces = texts.join(wanted, ["a", "b"]).mapInArrow(cut, fields)
    found = by_group(pieces, ["sample", "block"]).mapInArrow(_compare, FOUND)
    # Spans are settled; strings, without an end, only repeat if several blocks have them.  Both take the
    # same way, so that no bucket is stored or compared twice.  Text and start spread the spans over all tasks.
    settled = F.transform("spans", lambda s: F.struct(F.col("a").alias("x"), s.start.alias("y"), s.start.alias("start"), s.end.alias("end")))
    unsettled = F.transform("strings", lambda s: s.withField("end", F.lit(None).cast("long")))
    parts = found.select("a", "b", F.explode(F.concat(settled, unsettled)).alias("s")).select("a", "b", "s.*")
    parts = parts.withColumn("n", F.count("*").over(Window.partitionBy("x", "y", "end")))
    spans = (
        parts.where(F.col("end").isNotNull() | ((F.col("n") > 1) & F.col("start").isNotNull()))
        .groupBy("a", "b").agg(F.collect_list(F.struct("start", F.coalesce("end", F.col("start") + LENGTH).alias("end"))).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, copies in enumerate(batch.column(3).to_pylist()):
                data = as_binary(batch.column(2).slice(k, 1))[0].as_py()
                change = np.zeros(len(data) + 1, np.int64)
                if copies > 1 and len(data) >= LENGTH:
                    change[0] = 1
                elif batch.column(4)[k].is_valid:
                    pairs = batch.column(4)[k].values
                    np.add.at(change, pairs.field("start").to_numpy(), 1)
                    np.add.at(change, pairs.field("end").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = [{"start": int(s), "end": int(e)} for s, e in zip(edge[::2], edge[1::2])]
                out.append(
                    {
                        "a": batch.column(0)[k].as_py(), "b": batch.column(1)[k].as_py(), "n_bytes": len(data),
                        "n_removed": len(data) - len(kept), "spans": runs, "kept_sha256": hashlib.sha256(kept).hexdigest(),
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema=REMOVED)

    results = texts.join(spans, ["a", "b"], "left").mapInArrow(
        remove, "a bigint, b bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept_sha256 string"
    )
    return rows.select("doc_id", *key).join(results, ["a", "b"]).select("doc_id", "n_bytes", "n_removed", "spans", "kept_sha256")


REMOVED = pa.schema(
    {
        "a": pa.int64(), "b": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "kept_sha256": pa.string(),
    }
)


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated 200-byte strings from all documents.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    found = without_repeats(load(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
