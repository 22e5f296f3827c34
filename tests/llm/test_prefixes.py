"""The prefix tree of conversations against a dictionary of all prefixes."""

import collections
import hashlib
import random
import zlib

import pytest
from tests.support import data_dir

from salesflow.llm import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(sequences: dict[int, tuple]) -> list[tuple]:
    """Nodes of the tree of ``sequences`` (conv_id to tuple of (role, text))."""
    members = collections.defaultdict(list)
    for conv, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
    out = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(sequences[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        out.append((convs[0], len(prefix), parent, len(convs), len(children[prefix]), leaves[prefix], saved[prefix],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rebuilt(rows: list[tuple]) -> dict[int, tuple]:
    """Conversations with the first turns of the first one of their hundred."""
    own = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in own.items()}
    head = {conv: zlib.crc32(str(conv).encode()) % 6 for conv in own}
    return {conv: own.get(conv - conv % 100, ())[: head[conv]] + turns[head[conv] :] for conv, turns in own.items()}


def same(df, sequences) -> None:
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, df.select(*COLUMNS).collect()), key=key) == sorted(expected(sequences), key=key)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_conversation_prefixes(spark, name):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    same(prefix_tree.conversation_prefixes(spark, data_dir(name)), rebuilt(rows))


@pytest.mark.parametrize("block_rows", [1, 3, 50_000])
def test_prefixes_across_blocks(spark, block_rows):
    # Turns made up for the test: many equal conversations, one long one, some without turns.
    pick = random.Random(3)
    sequences = {k: tuple(("user", "ab c"[: pick.randint(0, 2)]) for _ in range(pick.randint(0, 4))) for k in range(150)}
    sequences |= {k: (("user", "hello"), ("assistant", "yes")) for k in range(200, 260)}
    sequences |= {300: (("user", "ä"),) * 400, 301: (("user", "ä"),) * 399, -7: (("user", "hello"),)}
    digest = lambda turn: hashlib.md5(repr(turn).encode()).digest()
    rows = [(conv, bytearray(b"".join(map(digest, turns))), [len(t[1]) for t in turns]) for conv, turns in sequences.items()]
    df = spark.createDataFrame(rows, "conv_id bigint, path binary, sizes array<bigint>").repartition(4)
    same(prefix_tree.prefix_tree(df, block_rows), sequences)


def test_odd_conversations(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, path int"
    # Turns made up for the test.
    rows = [(5, 0, None, None, 1), (5, None, "user", "x" * 100_000, 1), (None, 1, "user", "lost", 1), (105, 1, "user", "", 1), (5, 0, None, None, 2)]
    turns = prefix_tree.turn_sequences(spark.createDataFrame(rows, schema))
    assert {r.conv_id: [t["size"] for t in r.turns] for r in turns.collect()} == {5: [100_000, 0, 0], 105: [0]}
    empty = spark.createDataFrame([], "conv_id bigint, path binary, sizes array<bigint>")
    assert prefix_tree.prefix_tree(empty).collect() == []
