"""Benchmark decontamination by Wu-Manber search for many word windows.

Every window of consecutive benchmark words is a pattern.  The search steps
through a text by blocks of up to three words.  A shift table, filled from the
patterns, says how far the search may skip after each block; only a block that
can end a pattern stops it.  There the block's hash selects the patterns with
that ending, and comparing all words confirms an occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import as_binary, spread, text_column
from salesflow.llm.words import Words, combine, words_of
from salesflow.sources import load

WINDOW = 13
BLOCK_WORDS = 3
TABLE_BITS = 18
STRIDE = 256
PATTERNS_AT_ONCE = 500_000


@dataclass
class PatternTable:
    """Patterns of one length, sorted by the hash of their last block."""

    length: int
    block: int
    shifts: np.ndarray
    endings: np.ndarray
    hashes: np.ndarray
    texts: list[bytes]
    items: np.ndarray


def pattern_tables(texts: list[str | None], first_item: int = 0, window: int = WINDOW) -> list[PatternTable]:
    """Search tables for the windows of ``texts``; text ``i`` is item
    ``first_item + i``.  A text with fewer words than ``window`` is one pattern;
    a text without words has none."""
    words = words_of(as_binary(pa.array(texts, pa.string())))
    counts = np.diff(words.first)
    tables = []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        chosen = np.flatnonzero(counts >= window if length == window else counts == length)
        starts = np.concatenate([np.arange(words.first[i], words.first[i + 1] - length + 1) for i in chosen])
        items = np.repeat(chosen, counts[chosen] - length + 1) + first_item
        block = min(BLOCK_WORDS, length)
        blocks = combine(words.hashes, block)
        endings = blocks[starts + length - block]
        order = np.argsort(endings, kind="stable")
        starts, items = starts[order], items[order]
        shifts = np.full(1 << TABLE_BITS, length - block + 1, np.uint8 if length < 256 else np.int64)
        for at in range(length - block + 1):
            slot = blocks[starts + at] >> np.uint64(64 - TABLE_BITS)
            np.minimum.at(shifts, slot.astype(np.int64), length - block - at)
        tables.append(
            PatternTable(
                length,
                block,
                shifts,
                endings[order],
                words.hashes[starts[:, None] + np.arange(length)],
                [words.joined(s, s + length) for s in starts],
                items,
            )
        )
    return tables


def stops(blocks: np.ndarray, table: PatternTable) -> np.ndarray:
    """Positions of blocks that can end a pattern.  Many searches run side by
    side, each over a stride of positions, and every one skips by the shift of
    the block that it stands on."""
    at = np.arange(table.length - table.block, len(blocks), STRIDE)
    limit = np.minimum(at + STRIDE, len(blocks))
    found = []
    while len(at):
        shift = table.shifts[(blocks[at] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        found.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < limit
        at, limit = at[going], limit[going]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def occurrences(words: Words, table: PatternTable) -> tuple[np.ndarray, np.ndarray]:
    """First word and item of every occurrence of a pattern within one text."""
    blocks = combine(words.hashes, table.block)
    ends = stops(blocks, table)
    low = np.searchsorted(table.endings, blocks[ends], "left")
    many = np.searchsorted(table.endings, blocks[ends], "right") - low
    starts = np.repeat(ends - (table.length - table.block), many)
    patterns = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    text = np.searchsorted(words.first, starts, "right")
    right = starts + table.length <= words.first[np.minimum(text, len(words.first) - 1)]
    starts, patterns = starts[right], patterns[right]
    for k in range(table.length):
        right = words.hashes[starts + k] == table.hashes[patterns, k]
        starts, patterns = starts[right], patterns[right]
    places, where = np.unique(starts, return_inverse=True)
    read = [words.joined(s, s + table.length) for s in places]
    right = np.array([read[i] == table.texts[p] for i, p in zip(where, patterns)], bool)
    return starts[right], table.items[patterns[right]]


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", into: str = "overlap",
    window: int = WINDOW, patterns_at_once: int = PATTERNS_AT_ONCE,
) -> DataFrame:
    """Add the struct column ``into`` to ``docs``: ``n_words`` of the text,
    ``n_hit`` words inside any benchmark window, and the ``items`` (distinct
    ids as text, sorted) whose windows occur.

    The benchmark is read in groups of rows whose texts hold about
    ``patterns_at_once`` windows at most; tasks load one group's tables at a
    time, so memory doesn't depend on the benchmark's size.  A null text has no
    words.  Windows of an item without id mark words, but no item is listed.
    Items that share an id count as one.
    """
    context = docs.sparkSession.sparkContext
    groups: list[tuple[Broadcast, list[str | None]]] = []
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text))
    for name, value in rows.toLocalIterator():
        ids.append(name)
        texts.append(value)
        size += len(value or "") // 2 + 1
        if size > patterns_at_once:
            groups.append((context.broadcast(pattern_tables(texts, window=window)), ids))
            ids, texts, size = [], [], 0
    if texts:
        groups.append((context.broadcast(pattern_tables(texts, window=window)), ids))

    def search(values: pa.Array) -> pa.Array:
        words = words_of(values)
        marks = np.zeros(len(words.hashes) + 1, np.int64)
        names: list[set[str]] = [set() for _ in range(len(values))]
        for tables, owners in groups:
            for table in tables.value:
                starts, items = occurrences(words, table)
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + table.length, -1)
                of = np.searchsorted(words.first, starts, "right") - 1
                for doc, item in np.unique(np.stack([of, items], axis=1), axis=0).tolist():
                    names[doc].add(owners[item])
            if len(groups) > 1:  # a broadcast keeps its value once it is read
                vars(tables).pop("_value", None)
        hit = np.concatenate([[0], np.cumsum(np.cumsum(marks[:-1]) > 0)])
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(hit[words.first[1:]] - hit[words.first[:-1]], pa.int64()),
                pa.array([sorted(n - {None}) for n in names], pa.list_(pa.string())),
            ],
            ["n_words", "n_hit", "items"],
        )

    return docs.withColumn(into, text_column(search, "n_words bigint, n_hit bigint, items array<string>", F.col(text)))


def is_contaminated(overlap: str = "overlap"):
    """Whether benchmark windows cover at least a twentieth of the words."""
    hit, words = F.col(f"{overlap}.n_hit"), F.col(f"{overlap}.n_words")
    return (hit > 0) & (20 * hit >= words)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted as text and joined by commas) and contaminated.
    """
    docs = spread(load(spark, root, "documents").select("doc_id", "text"))
    found = with_overlap(docs, load(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
