"""Shared beginnings of conversations, as the nodes of a prefix tree.

Conversations are sorted by their turns, so those that begin alike stand next
to each other.  The number of turns that neighbours share tells where each
prefix starts; a sparse table of range minima over these numbers lets every
prefix find both ends of its run of conversations by binary search, all of them
at once.  The sorted rows are cut into blocks; a prefix that reaches a block's
edge is put together from its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.batches import stored
from salesflow.llm.groups import by_group, runs
from salesflow.operators.joins import broadcast_if_small
from salesflow.sources import load

BLOCK_ROWS = 50_000
DIGEST = 16
NODE = (
    "key binary, part bigint, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string"
)


class RangeMinimum:
    """Minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) <= 2 * len(values):
            low, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(low[:-step], low[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range ``first`` to ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def last(self, row: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last place up to which all values after ``row`` are ``bound`` or more."""
        row = row.copy()
        for k in reversed(range(len(self.levels))):
            fits = row + (1 << k) < len(self.levels[0])
            fits[fits] = self.levels[k][row[fits] + 1] >= bound[fits]
            row[fits] += 1 << k
        return row

    def first(self, row: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from which all values up to ``row``, but its own, are ``bound`` or more."""
        row = row.copy()
        for k in reversed(range(len(self.levels))):
            fits = row - (1 << k) >= 0
            fits[fits] = self.levels[k][row[fits] - (1 << k) + 1] >= bound[fits]
            row[fits] -= 1 << k
        return row


def shared_turns(digests: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the one before it."""
    out = np.zeros(len(length), np.int64)
    active, depth = np.arange(1, len(length)), 0
    while len(active):
        active = active[np.minimum(length[active], length[active - 1]) > depth]
        active = active[(digests[start[active] + depth] == digests[start[active - 1] + depth]).all(axis=1)]
        depth += 1
        out[active] = depth
    return out


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a sequence, the empty one first."""
    state, out = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(path), DIGEST):
        state.update(path[at : at + DIGEST])
        out.append(state.copy().digest())
    return out


def block_nodes(block: pa.Table) -> pa.RecordBatch:
    """The prefixes of one block of sorted sequences, as rows of ``NODE``.

    The block may begin with the last sequence of the one before (``ghost``).
    A prefix that the first sequence continues or the last one might hand on has
    a ``key``; its counts are those of this block, and add up over the blocks.
    """
    block = block.combine_chunks()
    paths = block["path"].to_pylist()
    ghosts = int(block["ghost"][0].as_py())
    length = np.array([len(p) // DIGEST for p in paths], np.int64)
    start = np.cumsum(length) - length
    shared = shared_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), start, length)
    ended = np.concatenate([[-1], length[:-1]])[ghosts:]
    paths, length, start, shared = paths[ghosts:], length[ghosts:], start[ghosts:], shared[ghosts:]
    if not ghosts:
        shared[0] = -1
    conv = block["conv_id"].to_numpy()[ghosts:]
    sizes = pa.compute.list_flatten(block["sizes"]).to_numpy()
    total = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    # Every prefix that begins in this block, and all of the first sequence's.
    begins = np.concatenate([[0], shared[1:] + 1])
    many = length + 1 - begins
    at = np.cumsum(many) - many
    row = np.repeat(np.arange(len(length)), many)
    depth = np.arange(len(row)) - at[row] + begins[row]
    continued = (row == 0) & (depth <= shared[0])
    near = RangeMinimum(shared)
    end = near.last(row, depth)
    parent_row = near.first(row, depth - 1)
    parent = np.where(depth > 0, at[parent_row] + depth - 1 - begins[parent_row], -1)

    # A new sequence is a leaf until the next one goes on from its end.
    new = np.concatenate([[0], np.cumsum(length > shared)])
    grown = np.concatenate([[0], np.cumsum((length > shared) & (shared == ended))])
    saved = np.concatenate([[0], np.cumsum(total[start + np.maximum(shared, 0)] - total[start])])
    inner = np.where(continued, row, row + 1)
    before = total[start[row] + np.maximum(depth - 1, 0)] - total[start[row]]
    same = np.concatenate([[False], (shared[1:] == length[1:]) & (length[1:] == length[:-1])])
    copies = np.diff(np.append(np.flatnonzero(~same), len(same)))
    ends = np.zeros(len(length), np.int64)
    ends[~same] = copies
    n_ends = np.where(depth == length[row], ends[row], 0)

    edge = continued | (end == len(length) - 1)
    outer = [prefix_keys(paths[0]), prefix_keys(paths[-1])]
    key = np.full(len(row), None, object)
    for k in np.flatnonzero(edge).tolist():
        key[k] = outer[0 if continued[k] else 1][depth[k]]
    names = np.full(len(row), "", object)
    texts = conv.astype(str)
    for k in np.flatnonzero(n_ends).tolist():
        names[k] = ",".join(texts[row[k] : row[k] + n_ends[k]])
    nothing = hashlib.sha256().hexdigest()
    hashes = [None if e else hashlib.sha256(n.encode()).hexdigest() if n else nothing for e, n in zip(edge.tolist(), names)]
    least = RangeMinimum(conv).least(row, end)
    up = np.maximum(parent, 0)
    known = (parent >= 0) & ~edge[up]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key, pa.binary()),
            pa.array(np.full(len(row), block["part"][0].as_py())),
            pa.array(np.where((parent >= 0) & ~known, key[up], None), pa.binary()),
            pa.array(least),
            pa.array(depth),
            pa.array(least[up], mask=~known),
            pa.array(end - row + 1),
            pa.array(np.bincount(parent[(parent >= 0) & ~continued], minlength=len(row))),
            pa.array(new[end + 1] - new[row] - grown[end + 1] + grown[inner]),
            pa.array(saved[end + 1] - saved[inner] - (end + 1 - inner) * before),
            pa.array(np.where(edge, names, None), pa.string()),
            pa.array(hashes, pa.string()),
        ],
        [f.split()[0] for f in NODE.split(", ")],
    )


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each key, which come one after another in order."""
    held: dict | None = None

    def finished(node: dict) -> pa.RecordBatch:
        digest = node.pop("digest").hexdigest()
        return pa.RecordBatch.from_pylist([node | {"ends": None, "ends_sha256": digest}], schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if held and held["key"] != part["key"]:
                yield finished(held)
                held = None
            if held is None:
                held = part | {"digest": hashlib.sha256(part["ends"].encode()), "ends": part["ends"] != ""}
                continue
            if part["ends"]:
                held["digest"].update((("," if held["ends"] else "") + part["ends"]).encode())
                held["ends"] = True
            held["conv_id"] = min(held["conv_id"], part["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                held[name] += part[name]
    if held:
        yield finished(held)


def prefix_tree(sequences: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All distinct prefixes of ``sequences``: conv_id (bigint), ``path`` (a
    16-byte digest for each turn, on end) and ``sizes`` (their tokens, as bigints).

    Returns a row for each prefix, the empty one included: conv_id (its smallest
    member), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (prefixes below or at it that nothing continues), saved_tokens
    (tokens of repeated turns from its last one on) and ends_sha256 (of the ids
    of members that end there, ascending, with commas).  No sequences have no
    prefixes.

    A task holds one block of ``block_rows`` sequences, however many begin alike.
    """
    order = ["path", "conv_id"]
    local = F.monotonically_increasing_id()
    ranged = stored(
        sequences.select("conv_id", "path", "sizes")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.floor(local.bitwiseAND((1 << 33) - 1) / block_rows)),
        "sequences",
    )
    last = ranged.groupBy("part").agg(F.max(F.struct(*order, "sizes")).alias("last"))
    ghosts = last.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "last.*", F.lit(True).alias("ghost"))
    blocks = ranged.withColumn("ghost", F.lit(False)).unionByName(ghosts.where(F.col("part").isNotNull()))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["part"]):
            yield block_nodes(block)

    sorted_blocks = by_group(blocks.withColumn("place", ~F.col("ghost")), ["part"], "place", *order)
    found = stored(sorted_blocks.mapInArrow(nodes, NODE), "prefixes")
    inside, edges = found.where(F.col("key").isNull()), found.where(F.col("key").isNotNull())
    whole = stored(by_group(edges, ["key"], "part").mapInArrow(_joined, NODE), "prefixes")
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = inside.where(F.col("parent_key").isNotNull()).unionByName(whole)
    named = below.join(broadcast_if_small(parents), "parent_key", "left").withColumn("parent_conv_id", F.col("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inside.where(F.col("parent_key").isNull()).select(*columns).unionByName(named.select(*columns))


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``turns``, an array of digest (hex)
    and size (code points of the text) in order of turn.

    A null turn comes first; equal turns are in order of role, of the first 64
    characters of the text and then of the digest.  A null role or text is empty;
    rows without conv_id are left out.  Texts are reduced to that before rows move.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("head"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.digest.alias("digest"), t["size"].alias("size"))).alias("turns")
    )


def with_shared_heads(sequences: DataFrame, family: int = 100, longest: int = 5) -> DataFrame:
    """Replace the first turns of each conversation by those of the first one
    in its family of ``family`` ids; how many, 0 to ``longest``, depends on its id."""
    head = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(longest + 1)).cast("int")
    base = F.col("conv_id") - F.col("conv_id") % family
    heads = sequences.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("_base"), F.slice("turns", 1, longest).alias("_head")
    )
    shared = F.slice(F.coalesce("_head", F.array().cast(sequences.schema["turns"].dataType)), F.lit(1), head)
    own = F.slice("turns", head + 1, F.greatest(F.size("turns") - head, F.lit(0)))
    joined = sequences.withColumn("_base", base).join(heads, "_base", "left")
    return joined.select("conv_id", F.concat(shared, own).alias("turns"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, each begun as the first one of its
    hundred: what a cache of shared beginnings would save."""
    turns = with_shared_heads(turn_sequences(load(spark, root, "conversations")))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t.digest), ""))
    return prefix_tree(turns.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes")))
