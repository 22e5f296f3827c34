"""A cleaning pipeline from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, so a lost executor never costs more than one stage.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import stored, unused
from salesflow.llm.chunks import without_passages
from salesflow.llm.decontaminate import is_contaminated, with_overlap
from salesflow.llm.language import UNKNOWN, has_letters, learn_profiles, with_language
from salesflow.llm.near_text import near_documents
from salesflow.llm.packing import packed_documents
from salesflow.llm.tokens import tokenizer_spec
from salesflow.sources import load


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or without any letter, which have no language.
    The others stay, also if no document names a language to learn."""
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(has_letters())
    language = unused(docs, "language")
    return with_language(docs, profiles, into=language).where(F.col(language)["name"] != UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = near_documents(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; documents of which
    nothing is left go."""
    into = unused(docs, "rest")
    changed, text = without_passages(docs, into=into), F.col(into)["text"]
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    rest = changed.where((F.trim(text) != "") | (F.size(F.col(into)["spans"]) == 0))
    return rest.select(*(columns[c].alias(c) if c in columns else c for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    overlap = unused(docs, "overlap")
    found = with_overlap(docs, load(spark, sf_dir, "benchmark"), into=overlap)
    return found.where(~is_contaminated(overlap)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return packed_documents(docs, tokenizer_spec("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a dataset folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
