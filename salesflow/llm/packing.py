"""Packing documents into training sequences of a fixed length.

Token pieces are dealt into groups of bounded size.  Each group is packed
largest piece first into the fullest sequence with room; then local search
moves pieces, or exchanges one for one or two for one, between sequences that
aren't full.  A change counts if it increases the sum of squared fills, which
drains the emptiest sequences until they can go.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.llm.batches import slices, spread, stored
from salesflow.llm.tokens import encoder, tokenizer_spec
from salesflow.sources import load

CAPACITY = 4096
GROUP_PIECES = 5_000
NARROW = 32
SLICE = 2 << 20


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut those
    longer than ``capacity``: doc_id, piece, start, length and ids_crc32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        for batch in batches:
            for at, part in slices(batch.column(1), SLICE):
                ids, offsets = tokens.encode(part, end_id)
                lengths = np.diff(offsets)
                many = -(-lengths // capacity)
                row = np.repeat(np.arange(len(part)), many)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                begin = offsets[row] + piece * capacity
                end = np.minimum(begin + capacity, offsets[row + 1])
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + at)),
                        pa.array(piece, pa.int32()),
                        pa.array(begin - offsets[row], pa.int64()),
                        pa.array(end - begin, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: longest first, each into the bin with
    the least room that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            number, room = len(bins), capacity
            bins.append([])
        bins[number].append(i)
        left = room - lengths[i]
        by_room[left].append(number)
        rooms |= 1 << left
    return bins


def pairs(members: list[int], size: np.ndarray) -> np.ndarray:
    """Pairs of a bin's pieces as two rows, with every sum that two of them have."""
    ordered = np.array(sorted(members, key=lambda k: size[k]), np.int64)
    values = size[ordered]
    # Two pieces of each size give all sums.
    some = ordered[np.concatenate([[True, True], values[2:] != values[:-2]])[: len(ordered)]]
    return some[np.stack(np.triu_indices(len(some), 1))]


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Drain the emptiest bins by moves and exchanges with others that have
    room, and drop those that become empty.

    Ends when no bin has a change left that increases the sum of squared fills,
    or when the bins are as few as their total, or the pieces over half a bin,
    allow.  Every change increases that sum, so the search ends.  It looks at the
    emptiest bins first and at more of them while those have no change left.
    """
    size = np.array(lengths, np.int64)
    least = max(-(-int(size.sum()) // capacity), int((2 * size > capacity).sum()))
    fill = np.array([size[b].sum() for b in bins], np.int64)
    owner = np.empty(len(size), np.int64)
    for number, members in enumerate(bins):
        owner[members] = number
    width = NARROW
    while (fill > 0).sum() > least:
        underfull = [int(b) for b in np.argsort(fill, kind="stable") if 0 < fill[b] < capacity]
        single = np.concatenate([bins[b] for b in underfull])
        double = np.concatenate([pairs(bins[b], size) for b in underfull], axis=1)
        changed = False
        for source in underfull[:width]:
            while fill[source] and _better(source, underfull, single, double, bins, size, fill, owner, capacity):
                changed = True
        if not changed and width >= len(underfull):
            break
        width = max(NARROW, width // 2) if changed else 2 * width
    return [b for b in bins if b]


def _better(
    source: int, underfull: list[int], single: np.ndarray, double: np.ndarray, bins: list[list[int]],
    size: np.ndarray, fill: np.ndarray, owner: np.ndarray, capacity: int,
) -> bool:
    """Make the change that moves most tokens out of ``source``; whether there was one.

    ``source`` gives one piece or two.  It takes nothing, a piece of ``single``,
    or, for one piece, a pair of ``double`` that is still in one bin.
    """
    mine = np.array(bins[source])[:, None]
    two = pairs(bins[source], size).T
    whole = double[:, owner[double[0]] == owner[double[1]]]
    nothing = np.empty((len(underfull), 0), np.int64)
    best, choice = 0, None
    for given, taken, target in [
        (mine, nothing, np.array(underfull)),
        (mine, single[:, None], owner[single]),
        (two, single[:, None], owner[single]),
        (mine, whole.T, owner[whole[0]]),
    ]:
        if not len(given) or not len(taken):
            continue
        amounts, back = size[given].sum(axis=1), size[taken].sum(axis=1)
        order = np.argsort(amounts)
        # The most that fits into each target beside what it keeps.
        most = np.searchsorted(amounts[order], back + capacity - fill[target], "right") - 1
        gain = np.where(most >= 0, amounts[order[most]] - back, 0)
        gain[(target == source) | (fill[target] + gain <= fill[source])] = 0
        k = int(gain.argmax())
        if gain[k] > best:
            best, choice = int(gain[k]), (given[order[most[k]]].tolist(), taken[k].tolist(), int(target[k]))
    if choice is None:
        return False
    given, taken, target = choice
    bins[source] = [k for k in bins[source] if k not in given] + taken
    bins[target] = [k for k in bins[target] if k not in taken] + given
    owner[given], owner[taken] = target, source
    fill[source] -= best
    fill[target] += best
    return True


def _packed_groups(dealt: DataFrame, schema: StructType, capacity: int, first: int) -> DataFrame:
    """Pack the pieces of each ``_group``; sequences are numbered from ``first``."""

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset, full = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), np.empty(len(lengths), bool)
        for number, members in enumerate(bins):
            at = 0
            for k in members:
                sequence[k], offset[k] = first + (key[0].as_py() << 20) + number, at
                at += lengths[k]
            full[members] = at == capacity
        packed = table.drop_columns("_group")
        for name, values in (("sequence_id", sequence), ("offset", offset), ("_full", full)):
            packed = packed.append_column(name, pa.array(values))
        return packed

    return dealt.groupBy("_group").applyInArrow(fit, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a stored table with a
    column ``length`` of 1 to ``capacity``); sequences have no gaps.

    Groups hold about ``group_pieces`` rows whatever the input's size, so a task's
    memory is bounded.  The pieces of all sequences that aren't full are dealt
    anew and packed again, until they fit one group or no longer halve.
    """
    schema = StructType([*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint, _full boolean")])
    done, left, rows = [], pieces, pieces.count()
    while True:
        groups = max(1, -(-rows // group_pieces))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        packed = stored(_packed_groups(dealt, schema, capacity, len(done) << 58), "sequences")
        before, rows = rows, packed.where(~F.col("_full")).count()
        if groups == 1 or not rows or 2 * rows > before:
            return reduce(DataFrame.union, [*done, packed]).drop("_full")
        done.append(packed.where("_full"))
        left = packed.where(~F.col("_full")).select(*pieces.columns)


def packed_documents(docs: DataFrame, spec: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``docs`` and pack them; a null or empty text is its end id alone."""
    return pack(stored(token_pieces(spread(docs.select("doc_id", "text")), spec, end_id, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.
    """
    return packed_documents(load(spark, root, "documents"), tokenizer_spec("word_bpe_49k.json"), end_id=1)
