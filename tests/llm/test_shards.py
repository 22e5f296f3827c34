"""The shuffle into shards: nothing lost, exact sizes, and every order alike."""

import collections
import zlib

import numpy as np
import pytest
from tests.support import data_dir

from salesflow.llm import shards


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sharded_documents(spark, name):
    rows = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()
    want = sorted((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in rows)
    got = shards.sharded_documents(spark, data_dir(name)).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.law == "rows" and r.grown_shard is None
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(40)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("cell_rows", [2, 50_000])
def test_shards_of_odd_rows(spark, cell_rows):
    df = spark.createDataFrame([(None, 1, 2, "x" * 1_500_000 if k == 3 else None) for k in range(23)], "`a.b` int, shard int, slot int, place string")
    got = shards.shuffled_shards(df.repartition(5), 4, cell_rows=cell_rows)
    assert got.columns == ["a.b", "shard", "slot", "place"]
    places = sorted((r.place.shard, r.place.slot) for r in got.collect())
    assert places == [(s, k) for s in range(4) for k in range(6 if s < 3 else 5)]
    assert shards.shuffled_shards(df.limit(0), 4).collect() == []


def test_counts_add_up_and_follow_their_distribution():
    starts, sizes = np.array([0, 5, 5, 9, 20]), [7, 7, 6]
    seen = collections.Counter()
    for seed in range(3000):
        table = np.array([shards.counts_to_shards(starts, sizes, p, seed) for p in range(4)])
        assert (table.sum(axis=0) == sizes).all() and (table.sum(axis=1) == np.diff(starts)).all()
        seen[int(table[0, 0])] += 1
    # 5 rows of 20, of which 7 go to the first shard.
    chance = {k: np.prod([1.0]) * _choose(7, k) * _choose(13, 5 - k) / _choose(20, 5) for k in range(6)}
    assert all(abs(seen[k] / 3000 - p) < 0.04 for k, p in chance.items())


def _choose(n: int, k: int) -> float:
    return float(np.prod([(n - i) / (k - i) for i in range(k)]))


def test_draws_beyond_a_billion(monkeypatch):
    pick = np.random.default_rng(1)
    small = [pick.hypergeometric(300, 700, 200) for _ in range(4000)]
    monkeypatch.setattr(shards, "NUMPY_LIMIT", 1)
    for good, bad, turn in ((300, 700, False), (700, 300, True)):
        drawn = np.array([shards.hypergeometric(pick, good, bad, 200) for _ in range(4000)])
        drawn = 200 - drawn if turn else drawn
        assert abs(drawn.mean() - np.mean(small)) < 0.5 and abs(drawn.std() - np.std(small)) < 0.3
    many = [shards.hypergeometric(pick, 10**10, 3 * 10**10, 4 * 10**9) for _ in range(50)]
    assert abs(np.mean(many) - 10**9) < 10**5
    assert shards.hypergeometric(pick, 5, 9, 14) == 5 and shards.hypergeometric(pick, 5, 0, 3) == 3
