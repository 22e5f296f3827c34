"""Operators with one right answer, against brute force."""

import collections
import hashlib
import itertools
import os
import pathlib
import random
import string
import zlib

import numpy as np
import pytest
from pyspark.accumulators import AccumulatorParam
from tests.llm.rows import SCHEMA, documents, prose, words
from tokenizers import Tokenizer

from salesflow.llm import decontaminate, id_files, licenses, near_text, packing, suffix_repeats, vectors
from salesflow.llm.groups import components
from salesflow.llm.tokens import encoder, tokenizer_spec
from salesflow.session import work_dir


def covered(texts: list[bytes], length: int = 200) -> list[np.ndarray]:
    counts = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = True
        out.append(gone)
    return out


@pytest.mark.parametrize("bucket_rows", [10_000, 2])
def test_repeated_substrings(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(suffix_repeats, "BUCKET_ROWS", bucket_rows)
    rows = documents() + [(None, prose(1, 300)), (3, "again")]
    got = suffix_repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = [(t or "").encode() for _, t in rows]
    want = []
    for (doc, _), text, gone in zip(rows, texts, covered(texts)):
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want.append((doc, len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in got), key=key) == sorted(want, key=key)


def test_no_comparison_holds_a_whole_large_bucket(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(suffix_repeats, "HELD_BYTES", 1)
    rows = [
        {"a": k, "b": k, "sample": 5, "start": 0, "before": 0, "many": 1, "text": prose(k, 90).encode()[:200], "blocks": 4, "block": k // 10}
        for k in range(40)
    ]
    batches = [pa.RecordBatch.from_pylist(rows[at : at + 10]) for at in range(0, 40, 10)]
    assert [b.num_rows for b in suffix_repeats._compare(iter(batches))] == [10] * 4


def test_a_text_that_repeats_itself_is_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_repeats, "BUCKET_ROWS", 50)
    sizes = spark.sparkContext.accumulator(0, Largest())
    compare = suffix_repeats._compare

    def counted(batches):
        batches = list(batches)
        blocks = collections.Counter(
            (s, b) for x in batches for s, b in zip(x.column("sample").to_pylist(), x.column("block").to_pylist())
        )
        sizes.add(max(blocks.values(), default=0))
        yield from compare(iter(batches))

    monkeypatch.setattr(suffix_repeats, "_compare", counted)
    passage = prose(1, 40)[:210]
    text = "".join(f"{passage} {prose(k, 12)} " for k in range(2, 600))
    (got,) = suffix_repeats.without_repeats(spark.createDataFrame([(1, text)], SCHEMA)).collect()
    data = np.frombuffer(text.encode(), np.uint8)
    gone = covered([text.encode()])[0]
    assert got.kept_sha256 == hashlib.sha256(data[~gone].tobytes()).hexdigest() and got.n_removed == gone.sum() > 100_000
    assert 1 < sizes.value < 100


def test_repeated_substrings_shuffle_the_texts_once(spark):
    # Random letters made up for the test: they hardly compress, so files show how often they were written.
    make = random.Random(7)
    rows = [(k, "".join(make.choices(string.ascii_letters + string.digits, k=4000))) for k in range(2000)]
    rows += [(2000 + k, rows[k][1][:1000] + rows[k + 1][1][:1000]) for k in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {p: p.stat().st_size for f in folders for p in pathlib.Path(f).rglob("shuffle_*.data")}
    before = shuffled()
    assert suffix_repeats.without_repeats(docs).where("n_removed > 0").count() == 201
    written = sum(size for path, size in shuffled().items() if path not in before)
    size = sum(len(text) for _, text in rows)
    assert 0.7 * size < written < 1.7 * size


class Largest(AccumulatorParam):
    def zero(self, value):
        return 0

    def addInPlace(self, value1, value2):
        return max(value1, value2)


@pytest.mark.parametrize("at_once", [500_000, 30])
def test_benchmark_overlap(spark, at_once):
    item = prose(20, 40)
    items = [(1, item), (10, prose(21, 13)), (2, "Two words"), (3, None), (4, "?"), (5, "zz"), (None, "one"), (6, item)]
    rows = documents() + [(900, prose(22, 60) + ", " + item.upper() + "; two WORDS"), (901, prose(21, 13)), (902, "two\nwords")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], SCHEMA + ", n_words int")
    found = decontaminate.with_overlap(docs, spark.createDataFrame(items, "item_id bigint, text string"), patterns_at_once=at_once)
    patterns = collections.defaultdict(set)
    for name, text in items:
        w = words(text)
        for k in range(max(len(w) - 12, min(len(w), 1))):
            patterns[tuple(w[k : k + 13])].add(name)
    for row in found.collect():
        w, hit, names = words(row.text), set(), set()
        for pattern, owners in patterns.items():
            for k in range(len(w) - len(pattern) + 1):
                if tuple(w[k : k + len(pattern)]) == pattern:
                    hit.update(range(k, k + len(pattern)))
                    names |= owners
        assert (row.overlap.n_words, row.overlap.n_hit) == (len(w), len(hit))
        assert row.overlap["items"] == sorted(str(n) for n in names - {None})


def test_benchmark_without_items(spark):
    docs = spark.createDataFrame([(1, "some text")], SCHEMA)
    found = decontaminate.with_overlap(docs, spark.createDataFrame([], "item_id bigint, text string"))
    assert found.select("overlap.n_hit", "overlap.items").first() == (0, [])


def encoded(name: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    import pyarrow as pa

    # Made up for the test: odd spaces, control characters and marks.
    texts = [
        "", " ", "  a  b ", "a\nb c", "\n\n x", "x \x01 y z", "a \x01", "\x01\x01 b c\x01d e", "a\x1c b \x85 c\xa0 d", "1 22 333",
        "it's we'll 's ,'s", " \u0301a b\u0301 \u0301 c", "ΑΣ ΑΣ. b", "<|endoftext|> a<|endoftext|>", "日本 語" * 50, prose(7, 400),
    ]
    ids, offsets = encoder(tokenizer_spec(name)).encode(pa.array([t.encode() for t in texts], pa.large_binary()), 1)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[start:end].tolist() == encoded(name, text, 1).tolist()


def test_id_files(spark):
    rows = documents() + [(1, "<|endoftext|> is text here")]
    folder = work_dir(spark, "test-ids")
    files = id_files.write_id_files(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, tokenizer_spec("byte_bpe_50k.json"), 2)
    got = sorted(map(tuple, id_files.read_id_files(files, folder).collect()))
    want, at = [], 0
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = encoded("byte_bpe_50k.json", text, 2)
        want.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == want


def test_id_file_reads_any_part(tmp_path):
    import pyarrow as pa

    ids = np.random.default_rng(0).integers(0, 50_000, 1000).astype(np.uint32)
    with open(tmp_path / "ids", "wb") as file:
        writer = id_files.IdWriter(file, block_ids=64)
        writer.add(pa.array([5, None]), ids[:700], np.array([0, 0, 700]))
        writer.add(pa.array([6]), ids[700:], np.array([0, 300]))
        writer.close()
    reader = id_files.IdReader(pa.OSFile(str(tmp_path / "ids")))
    for start, stop in ((0, 1000), (63, 65), (128, 128), (999, 1000), (1, 640)):
        assert (reader.ids(start, stop) == ids[start:stop]).all()
    assert reader.documents.to_pydict() == {"id": [5, None, 6], "n": [0, 700, 300]}


def test_packing(spark):
    rows = documents()
    got = packing.packed_documents(spark.createDataFrame(rows, SCHEMA), tokenizer_spec("word_bpe_49k.json"), 1).toPandas()
    want = []
    for doc, text in rows:
        ids = encoded("word_bpe_49k.json", text, 1)
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            want.append([doc, at // 4096, at, len(part), zlib.crc32(part.tobytes())])
    assert sorted(got[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist()) == sorted(want)
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 4096
    assert got.sequence_id.nunique() == -(-got.length.sum() // 4096)


def test_local_search_empties_a_bin():
    lengths = [6, 3, 5, 4, 4, 5, 3]
    poor = [[0, 1], [2, 3], [4, 5], [6]]
    assert len(packing.improve([b[:] for b in poor], lengths, 10)) == 3
    moved = packing.improve([[0], [1], [2]], [4, 4, 2], 10)
    assert sorted(k for b in moved for k in b) == [0, 1, 2] and len(moved) == 1


def test_local_search_goes_on_until_no_change_is_left():
    pick = random.Random(5)
    lengths = [pick.randint(900, 1700) for _ in range(1500)]
    bins = packing.improve(packing.best_fit(lengths, 4096), lengths, 4096)
    assert sorted(k for b in bins for k in b) == list(range(1500))
    fills = [sum(lengths[k] for k in b) for b in bins]
    assert max(fills) <= 4096 and len(bins) <= 1.015 * sum(lengths) / 4096
    for a, fill in zip(bins, fills):
        for b, other in zip(bins, fills):
            if a is not b and fill <= other < 4096:
                gains = [lengths[x] - sum(lengths[y] for y in back) for x in a for n in range(3) for back in itertools.combinations(b, n)]
                gains += [lengths[x] + lengths[z] - lengths[y] for x, z in itertools.combinations(a, 2) for y in b]
                assert not any(0 < g <= 4096 - other for g in gains)


def test_unfilled_sequences_are_packed_again_across_groups(spark):
    lengths = [1000, 3096] * 30 + [1024] * 9
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "doc_id bigint, length bigint")
    got = packing.pack(pieces.repartition(3), group_pieces=12).toPandas()
    assert sorted(got.doc_id) == list(range(69)) and got.groupby("sequence_id").length.sum().max() <= 4096
    alone = packing.pack(pieces.repartition(3), group_pieces=69).toPandas()
    assert alone.sequence_id.nunique() == 33 and got.sequence_id.nunique() <= 38


def test_licenses(spark):
    rows = documents() + [
        (800, prose(30, 90) + " released under the MIT license " + prose(31, 50)), (801, "ALL RIGHTS RESERVED"),
        (802, "all rights were reserved"), (803, "Licensed under CC BY-NC 4.0. All rights reserved."),
    ]
    got = {r.doc_id: r.licenses for r in licenses.with_licenses(spark.createDataFrame(rows, SCHEMA)).collect() if r.licenses}
    assert got == {800: ["mit"], 801: ["all-rights-reserved"], 803: ["all-rights-reserved", "cc-by-nc-4.0"]}


def drifting(texts: int) -> list[tuple[int, str]]:
    """Texts in chains: each differs from the one before in a few words."""
    rows = []
    for k in range(texts):
        if k % 12 == 0:
            text = prose(1000, 100).split() + prose(1001 + k, 60).split()
        at = 100 + 5 * (k % 12)
        text = text[:at] + prose(2000 + k, 5 + k % 4).split() + text[at + 5 :]
        rows.append((5000 + k * 7919 % 1000, " ".join(text)))
    return rows


def test_every_notice_is_told_from_the_others():
    import pyarrow as pa

    grant = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License"
    usual = grant + " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [(name, text) for name, notices in licenses.NOTICES.items() for text in notices] + [
        ("gpl-2.0", usual.format("General Public", 2)), ("gpl-3.0", usual.format("General Public", 3)),
        ("agpl-3.0", usual.format("Affero General Public", 3)), ("lgpl-2.1", usual.format("Lesser General Public", 2.1)),
        ("gpl", grant.format("General Public")), ("mit", "// SPDX-License-Identifier: MIT"),
        ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0-only"), ("apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
        ("bsd", "SPDX-License-Identifier: BSD-3-Clause"), ("cc-by-nc-sa-4.0", "Licensed under CC BY-NC-SA 4.0."),
        ("cc-by-sa-3.0", "Licensed under CC BY-SA 3.0."), ("mit", "Licensed under the MIT License."),
    ]
    assert {"lgpl-3.0", "mpl-2.0", "isc", "cc0-1.0", "unlicense"} <= set(licenses.NOTICES)
    rows = pa.array([f"{prose(1, 30)} {text} {prose(2, 30)}".encode() for _, text in texts], pa.large_binary())
    assert licenses.find_notices(rows, licenses.template_groups(licenses.NOTICES)) == [{name} for name, _ in texts]


@pytest.mark.parametrize("edges", [[], [(4, 4)], [(k, k + 1) for k in range(60)], [(500, k) for k in range(400)] + [(900, 901), (901, 500), (950, 940)]])
def test_components(spark, edges):
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint"), "test").collect()}
    low = {n: n for e in edges for n in e}
    for _ in low:
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    assert got == {n: c for n, c in low.items() if n != c}


@pytest.mark.parametrize("block_bytes", [24 << 20, 4000])
def test_near_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_text, "BLOCK_BYTES", block_bytes)
    rows = documents() + drifting(96) + [(None, prose(1, 300)), (None, None)]
    got = {r.doc_id: (r.class_id, r.kept) for r in near_text.near_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    bags = {}
    for doc, text in rows[:-2]:
        w = words(text)
        bags[doc] = collections.Counter(tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1))))
    low = {doc: doc for doc in bags}
    linked = [
        (a, b) for a, x in bags.items() for b, y in bags.items() if sum((x & y).values()) >= 0.8 * max(sum((x | y).values()), 1)
    ]
    for _ in bags:
        for a, b in linked:
            low[a] = min(low[a], low[b])
    assert got.pop(None) == (None, True)
    assert got == {doc: (c, doc == c) for doc, c in low.items()}


@pytest.mark.parametrize("block_bytes", [1000, 15])
def test_members_of_two_groups_meet(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_text, "BLOCK_BYTES", block_bytes)
    placed = [(1, 10, 7, 1, True), (2, 10, 7, 1, False), (3, 10, 7, 3, True), (4, 10, 7, 3, False)]
    rows = spark.createDataFrame(placed, "doc_id bigint, bytes bigint, band bigint, group bigint, head boolean")
    tasks = collections.defaultdict(set)
    for row in near_text.unsettled(rows).collect():
        tasks[row.proposed, row.block].add(row.doc_id)
    assert all(any(pair <= task for task in tasks.values()) for pair in ({1, 4}, {2, 3}, {2, 4}))


def test_addresses_of_id_files():
    assert id_files.arrow_address("s3a://bucket/ids") == "s3://bucket/ids"
    assert id_files.arrow_address("file:/work/s3a://ids") == "file:/work/s3a://ids"


def test_near_vectors(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(40, 16))
    values = [*base, *(base[:20] + random.normal(size=(20, 16)) * 0.1), *([base[0]] * 30), base[1] * 2]
    rows = [(k * 2, [float(v) for v in np.float32(x)]) for k, x in enumerate(values)]
    rows += [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [1.0, None]), (505, [1.0, 1.0]), (506, [1.0, 1.1])]
    got = {r[0]: tuple(r[1:]) for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = np.array([x[1] for x in rows[: len(values)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    low = np.arange(len(unit))
    for _ in range(len(unit)):
        low = np.where(near, low, len(unit)).min(axis=1)
    for k in range(len(unit)):
        assert got[2 * k] == (near[k].sum() - 1, 2 * low[k], low[k] == k)
    assert [got[k] for k in (500, 501, 502, 503, 504)] == [(0, k, True) for k in (500, 501, 502, 503, 504)]
    assert got[505] == (1, 505, True) and got[506] == (1, 505, False)


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_links_between_many_near_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(7)
    base = random.normal(size=(2500, 32))
    values = np.float32([*base, *(base[:1500] + random.normal(size=(1500, 32)) * 0.4), *(base[0] + random.normal(size=(200, 32)) * 0.25)])
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(rows).collect()}
    unit = values.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(got[k] <= n for k, n in enumerate(links))
    assert links.sum() > 20_000 and sum(got.values()) >= 0.995 * links.sum()


def test_pipeline_keeps_columns_whatever_their_names(spark, tmp_path):
    import corpus_pipeline

    extra = ["language", "_language", "rest", "_doc", "_repeated", "overlap", "Overlap2", "component", "node", "kept"]
    rows = [(d, t, "en", "web", len(t or ""), *range(len(extra))) for d, t in documents()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} int" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, prose(20, 40))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for data in (docs, docs.limit(0)):
        kept = data
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.columns == docs.columns
            assert all(tuple(r) == tuple(range(len(extra))) for r in kept.select(*extra).distinct().collect())
        assert (kept.count() > 0) == (data is docs)
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == kept.count()
