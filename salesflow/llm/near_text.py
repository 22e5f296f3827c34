"""Near-duplicate documents by weighted MinHash of their word shingles.

A document is a multiset of runs of five words.  Its signature follows
BagMinHash: every shingle is the source of Poisson processes over dyadic ranges
of weight, each point falls on one register of the signature, and a register
keeps its earliest point.  A point beyond the shingle's own weight doesn't
count.  Two signatures agree in a register with a probability equal to the
weighted Jaccard similarity.  Bands of registers propose groups of documents,
and exact multiset overlap decides within them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import as_binary, spread, stored, text_column
from salesflow.llm.groups import by_group, components, runs
from salesflow.llm.words import combine, mix, words_of
from salesflow.sources import load

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 6
BLOCK_BYTES = 24 << 20


@dataclass
class Bags:
    """Multisets of shingles: ``hashes`` and ``counts`` of text ``i`` lie from
    ``first[i]`` to ``first[i + 1]``, in order of the hash."""

    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    def of(self) -> np.ndarray:
        """The text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def totals(self) -> np.ndarray:
        """The number of shingles of each text, repeats included."""
        sums = np.concatenate([[0], np.cumsum(self.counts)])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def bags_of(texts: pa.Array, shingle: int = SHINGLE) -> Bags:
    """The shingles of each text.  One with fewer words than a shingle has all
    its words as a single one; one without words has none."""
    words = words_of(texts)
    counts = np.diff(words.first)
    hashes, owners = [], []
    for n in range(1, shingle + 1):
        chosen = np.flatnonzero(counts >= n if n == shingle else counts == n)
        if not len(chosen):
            continue
        many = counts[chosen] - n + 1
        start = np.repeat(words.first[chosen] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        hashes.append(combine(words.hashes, n)[start])
        owners.append(np.repeat(chosen, many))
    if not hashes:
        return Bags(np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    value, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])])
    at = np.flatnonzero(new)
    return Bags(value[at], np.diff(np.append(at, len(value))), np.searchsorted(owner[at], np.arange(len(texts) + 1)))


def uniform(seed: np.ndarray) -> np.ndarray:
    """A number above 0 and up to 1 for each seed."""
    return ((mix(seed) >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def signatures(bags: Bags, registers: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``registers`` point times for each text that has shingles;
    infinite for the others."""
    texts = len(bags.first) - 1
    out = np.full((texts, registers), np.inf)
    weight = bags.totals()
    owner = bags.of()
    # Dyadic ranges of weight below each count: up to 1, 2, 4, 8 and so on.
    levels = np.ceil(np.log2(bags.counts)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(owner)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1).astype(np.float64)
    seed = mix(bags.hashes[source] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    reach, owner = bags.counts[source] - low, owner[source]
    # Late points matter only while a register is empty, which few are by this time.
    until = np.where(weight > 0, (np.log(registers) + 4) * registers / np.maximum(weight, 1), 0)
    todo = np.flatnonzero(weight > 0)
    while len(todo):
        busy = np.zeros(texts, bool)
        busy[todo] = True
        out[todo] = np.inf
        live = np.flatnonzero(busy[owner])
        time = np.zeros(len(live))
        step = 0
        while len(live):
            step += 1
            point = seed[live] + np.uint64((step * 0xD1B54A32D192ED03) % (1 << 64))
            time = time - np.log(uniform(point)) / width[live]
            early = time <= until[owner[live]]
            live, time, point = live[early], time[early], point[early]
            counts = uniform(point ^ np.uint64(0x5851F42D4C957F2D)) * width[live] <= reach[live]
            register = (mix(point ^ np.uint64(0x14057B7EF767814F)) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(out.reshape(-1), (owner[live] * registers + register)[counts], time[counts])
        todo = todo[np.isinf(out[todo]).any(axis=1)]
        until[todo] *= 2
    return out


def sketch(texts: pa.Array) -> pa.Array:
    """For each text a digest of its bag and a hash of every band; null for a
    text without words."""
    bags = bags_of(texts)
    times = signatures(bags).view(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), times.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + times[:, :, k])
    count = bags.counts.astype(np.uint64)
    digest = np.zeros((len(texts), 2), np.uint64)
    for k in range(2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(bags.hashes + np.uint64(k + 1)) * count)])
        digest[:, k] = sums[bags.first[1:]] - sums[bags.first[:-1]]
    empty = pa.array(bags.first[1:] == bags.first[:-1])
    bands = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
    return pa.StructArray.from_arrays(
        [pa.array([d.tobytes() for d in digest], pa.binary()), bands], ["bag", "bands"], mask=empty
    )


def link_groups(bags: Bags, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Connected groups of texts by exact weighted Jaccard similarity.

    Returns each text's group (the position of one member) and whether a text
    stands for its group.  Starting with the most typical one, a text is
    compared with all that share a shingle with it.  Distance (one minus
    similarity) obeys the triangle inequality, so the texts linked to it need
    no comparison of their own if nothing else lies within twice the distance
    of a link, and texts in the first text's group never need one once all
    others had theirs.
    """
    texts = len(bags.first) - 1
    total = bags.totals()
    owner = bags.of()
    distinct, term = np.unique(bags.hashes, return_inverse=True)
    order = np.argsort(term, kind="stable")
    posted, count = owner[order], bags.counts[order]
    begin = np.searchsorted(term[order], np.arange(len(distinct) + 1))
    common = np.diff(begin)
    typical = np.bincount(owner, common[term] * bags.counts, texts) / np.maximum(total, 1)
    group, done, head = np.arange(texts), np.zeros(texts, bool), np.zeros(texts, bool)
    reach = 1 - 2 * (1 - similarity)
    first = -1
    for text in np.argsort(-typical, kind="stable").tolist():
        if done[text] or group[text] == (group[first] if first >= 0 else -1):
            continue
        first = text if first < 0 else first
        terms = term[bags.first[text] : bags.first[text + 1]]
        many = common[terms]
        at = np.repeat(begin[terms] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        mine = np.repeat(bags.counts[bags.first[text] : bags.first[text + 1]], many)
        shared = np.bincount(posted[at], np.minimum(count[at], mine), texts)
        alike = shared / np.maximum(total + total[text] - shared, 1)
        near = alike >= similarity
        near[text] = done[text] = True
        if not ((alike >= reach - 1e-9) & ~near).any():
            done |= near
        merged = np.unique(group[near])
        head[text] = len(merged) > 1 or not head[group == group[text]].any()
        group[np.isin(group, merged)] = merged[0]
    missing = np.setdiff1d(group, group[head])
    head[missing] = True
    return group, head


def unsettled(placed: DataFrame) -> DataFrame:
    """Where to compare documents that share a band but no group yet.

    ``placed`` has doc_id, bytes, band, group and ``head`` (whether the document
    was compared with all other heads).  Returns doc_id, proposed (a band), block
    and blocks.  A band too large for one task is dealt into blocks.  Every two
    of them meet, but for two of the band's largest group or two of heads.
    """
    sizes = placed.groupBy("band", "group").agg(F.sum("bytes").alias("bytes"), F.bool_and("head").alias("heads"))
    mixed = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("bytes", "group")).alias("main"), F.count("*").alias("groups"), F.bool_and("heads").alias("heads"))
        .where((F.col("groups") > 1) & ~F.col("heads"))
    )
    kind = F.when(F.col("group") == F.col("main.group"), 0).when(F.col("head"), 1).otherwise(2)
    rows = placed.join(mixed.select("band", "main"), "band").select("doc_id", "bytes", "band", kind.alias("kind"))
    needed = [F.ceil(F.sum(F.when(F.col("kind") == k, F.col("bytes")).otherwise(0)) / BLOCK_BYTES) for k in range(3)]
    widths = rows.groupBy("band").agg(
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"), F.sum("bytes").alias("bytes"), F.array(*needed).alias("width")
    )
    # Bands with the same members are compared once.
    widths = widths.groupBy("members", "bytes").agg(F.min(F.struct("band", "width")).alias("one")).select("one.*", "bytes")
    first = F.array(F.lit(0), F.col("width")[0], F.col("width")[0] + F.col("width")[1])
    whole = F.col("bytes") <= BLOCK_BYTES
    total = F.when(whole, 1).otherwise(F.col("width")[0] + F.col("width")[1] + F.col("width")[2])
    own = F.when(whole, 0).otherwise(F.get(first, F.col("kind")) + F.pmod(F.xxhash64("doc_id"), F.get("width", F.col("kind"))))
    other_kind = F.when(F.col("other") < first[1], 0).when(F.col("other") < first[2], 1).otherwise(2)
    return (
        rows.drop("bytes").join(widths, "band")
        .withColumn("own", own).withColumn("total", total.cast("bigint"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1)))
        .where(whole | (F.col("kind") != other_kind) | (F.col("kind") == 2))
        .select(
            "doc_id", F.col("band").alias("proposed"),
            (F.least("own", "other") * F.col("total") + F.greatest("own", "other")).alias("block"), F.lit(1).alias("blocks"),
        )
    )


def near_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingles have a weighted Jaccard similarity of 0.8
    or more, directly or through others.

    Returns ``doc_id``, ``class_id`` (the smallest id of the group) and ``kept``
    (whether that is the row's own id).  A document without words, or without
    id, is a group of its own.  Rows that share an id share a group.

    Documents with equal bags are compared once.  Two linked documents share a
    band with a probability of at least 0.999.  A proposed group too large for
    one task is dealt into blocks; documents that stand for the groups found in
    the blocks are then compared across them, and last all that share a band but
    aren't in one group by then.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(
        spread(rows).select("doc_id", F.octet_length("text").alias("bytes"), text_column(sketch, "bag binary, bands array<bigint>", F.col("text")).alias("s"))
        .select("doc_id", "bytes", F.when(F.col("doc_id").isNotNull(), F.col("s.bag")).alias("bag"), "s.bands"),
        "sketches",
    )
    alone = sketches.where(F.col("bag").isNotNull())
    different = alone.groupBy("bag").agg(F.min(F.struct("doc_id", "bytes", "bands")).alias("one")).select("bag", "one.*")
    different = stored(different, "different-bags")
    banded = different.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = shared.where(F.col("low") < F.col("high")).select("band", "low")
    proposed = components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")), "proposed")
    members = proposed.union(proposed.select("component", "component").distinct()).toDF("doc_id", "proposed")
    sized = different.groupBy("doc_id").agg(F.sum("bytes").alias("bytes")).join(members, "doc_id")
    blocks = sized.groupBy("proposed").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    dealt = members.join(blocks, "proposed").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    schema = "doc_id bigint, grouped bigint, proposed bigint, text string"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, ["proposed", "block"]):
            ids = part["doc_id"].to_numpy()
            texts = as_binary(part["text"].combine_chunks())
            group, head = link_groups(bags_of(texts))
            again = head & (part["blocks"].to_numpy() > 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids),
                    pa.array(ids[group]),
                    part["proposed"].combine_chunks(),
                    pa.array([t.as_py() if k else None for t, k in zip(texts, again)], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "grouped", "proposed", "text"],
            )

    texts = rows.join(dealt, "doc_id")
    found = stored(by_group(texts, ["proposed", "block"]).mapInArrow(compare, schema), "linked")
    heads = found.where(F.col("text").isNotNull())
    width = heads.groupBy("proposed").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    across = (
        heads.join(width, "proposed")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("block", F.least(block, "other") * F.col("blocks") + F.greatest(block, "other"))
        .select("doc_id", "proposed", "block", F.lit(1).alias("blocks"), "text")
    )
    second = by_group(across, ["proposed", "block"]).mapInArrow(compare, schema)
    links = found.select("doc_id", "grouped").union(second.select("doc_id", "grouped"))
    groups = components(links.select(F.col("doc_id").alias("a"), F.col("grouped").alias("b")), "near-groups")
    large = blocks.where(F.col("blocks") > 1)
    if not large.isEmpty():
        compared = found.groupBy("doc_id").agg(F.bool_and(F.col("text").isNotNull()).alias("head"))
        placed = (
            members.join(large, "proposed").join(different, "doc_id").join(compared, "doc_id")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "bytes", F.explode("bands").alias("band"), F.coalesce("component", "doc_id").alias("group"), "head")
        )
        open_ = stored(unsettled(stored(placed, "placed")), "unsettled")
        third = by_group(rows.join(open_, "doc_id"), ["proposed", "block"]).mapInArrow(compare, schema)
        groups = components(third.select("doc_id", "grouped").union(groups).toDF("a", "b"), "near-groups")
    classes = (
        different.select("bag", F.col("doc_id").alias("node"))
        .join(groups, "node", "left")
        .select("bag", F.coalesce("component", "node").alias("class_id"))
    )
    return sketches.select("doc_id", "bag").join(classes, "bag", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents among all documents."""
    return near_documents(load(spark, root, "documents"))
