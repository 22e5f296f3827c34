"""Learned and approximate operators, the pipeline, and empty tables."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents, prose

from salesflow.llm import chunks, id_files, language, near_text, quality, suffix_repeats, vectors
from salesflow.llm.tokens import tokenizer_spec
from salesflow.session import work_dir

TONGUES = {"xa": "ba ko re mi tu la", "xb": "sch ung der eit auf ßen", "xc": "ção nho lhe que ãos vel"}


def test_languages_are_told_apart(spark):
    rows = [(k * 10 + n, prose(k * 3 + n, 5 + 3 * k, s), name) for k in range(30) for n, (name, s) in enumerate(TONGUES.items())]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    profiles = language.learn_profiles(docs.where("doc_id % 20 < 10"))
    assert sorted(profiles) == sorted(TONGUES)
    tested = language.with_language(docs.where("doc_id % 20 >= 10"), profiles)
    assert tested.where(F.col("language.name") == F.col("lang")).count() >= 0.95 * 45
    odd = language.with_language(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], SCHEMA), profiles)
    assert {tuple(r.language) for r in odd.collect()} == {("und", 0.0)}


def test_quality_from_positive_and_unlabelled(spark):
    # Made-up texts: bad ones are shouted, good ones are plain.
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "!! ")) for k in range(600)]
    docs = spark.createDataFrame(rows + [(9000, None)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 400, 2)], "doc_id bigint, quality int")
    scored = quality.with_quality(docs, quality.learn_quality(docs.where("doc_id < 500"), labels)).where("doc_id >= 500").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scored if r.text) >= 95
    assert all(0 <= r.score <= 1 for r in scored)
    nothing = quality.learn_quality(docs, labels.limit(0))
    assert quality.with_quality(docs.limit(1), nothing).first().score == pytest.approx(0.5)


def test_quality_when_every_text_has_a_label(spark):
    # Made-up texts: bad ones are shouted, good ones are plain.
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "!! "), int(k % 3 > 0)) for k in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA + ", quality int")
    model = quality.learn_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = quality.with_quality(docs, model).collect()
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in scored) >= 285


def test_repeated_passage_goes_from_the_later_document(spark):
    passage = prose(50, 55)
    rows = [(k, prose(60 + k, 80) + " " + passage + " " + prose(90 + k, 60)) for k in range(8)] + [(20, prose(70_000, 150))]
    found = {r.doc_id: r for r in chunks.without_passages(spark.createDataFrame(rows + [(None, rows[0][1]), (30, None)], SCHEMA)).collect()}
    middle = " ".join(passage.split()[20:35])
    assert found[0].deduplicated.text == rows[0][1] and found[20].deduplicated.text == rows[8][1]
    for k in range(1, 8):
        assert middle not in found[k].deduplicated.text
        assert prose(60 + k, 80)[:400] in found[k].deduplicated.text
    assert found[None].deduplicated.text == rows[0][1] and found[30].deduplicated.text is None


def test_repeated_passage_without_spaces(spark):
    # Made-up strings of Chinese characters and of Thai letters.
    for low, high in ((0x4E00, 0x9000), (0x0E01, 0x0E2E)):
        pick = random.Random(low)
        own, passage, other = ("".join(chr(pick.randint(low, high)) for _ in range(n)) for n in (300, 600, 300))
        found = chunks.without_passages(spark.createDataFrame([(1, own + passage), (2, other + passage)], SCHEMA)).collect()
        left = {r.doc_id: r.deduplicated.text for r in found}
        assert left[1] == own + passage
        assert left[2].startswith(other) and passage[100:500] not in left[2] and len(left[2]) < 500


def test_passages_in_odd_texts(spark):
    rows = documents()
    for row in chunks.without_passages(spark.createDataFrame(rows, SCHEMA)).collect():
        data = (row.text or "").encode()
        for span in reversed(row.deduplicated.spans):
            data = data[: span.start] + data[span.end :]
        assert (row.deduplicated.text or "") == data.decode()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_text.near_documents(docs).count() == 0
    assert suffix_repeats.without_repeats(docs).count() == 0
    assert chunks.without_passages(docs).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert language.with_language(docs, language.learn_profiles(docs.withColumn("lang", F.lit("x")))).count() == 0
    folder = work_dir(spark, "test-empty")
    assert id_files.read_id_files(id_files.write_id_files(docs, folder, tokenizer_spec("byte_bpe_50k.json"), 2), folder).count() == 0


def test_documents_stay_without_any_named_language(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "12 !?"), (3, None), (4, "漢字")], SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = [(1000 + k, prose(500 + k, 150), "xa", "web", 0, k) for k in range(20)]
    item = prose(900, 40)
    others = [(d, t, None, None, None, 0) for d, t in documents()] + [(2000, item + " end", "xa", "web", 0, 1)]
    fields = SCHEMA + ", lang string, source string, n_chars bigint, language int"
    spark.createDataFrame(clean + others, fields).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        docs = kept
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert all(rows[d] == t for d, t, *_ in clean)
    assert 2000 not in rows and 10 not in rows and 24 not in rows  # benchmark, copy, null
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(rows)
