"""Near-duplicate texts by consistent weighted sampling.

A text is a weighted set of five-word shingles: how often each occurs, times how
rare its words are in the corpus.  Improved consistent weighted sampling draws
from that set so that two texts agree in a draw with a probability equal to their
weighted Jaccard similarity.  Draws are grouped to bands; texts that agree in a
whole band are candidates.  Coarse profiles of both sets rule out candidates that
cannot be similar, and the others are verified on their full weighted sets.
Verified links are joined to classes.
"""

from __future__ import annotations

import functools
import math
import re
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiowatch.llm.texts import (
    RecentCache,
    documents,
    hashed_words,
    in_small_batches,
    kept_in_worker,
    sized,
    text_identity,
    text_udf,
)
from cardiowatch.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Allowance for sums of weights that were added in another order.
ROUNDING = 1e-6
BANDS, BAND_ROWS = 20, 5
#: Words in fewer than this share of texts all count as equally rare, which
#: bounds the table of word frequencies: no more than 1 / share times the mean
#: number of distinct words of a text can be more frequent.
RARE_SHARE = 0.01
#: Bins that the shingles of a text are dealt to by hash; a profile is the weight in each.
PROFILE_BINS = 128
#: Sketches hold eight bits per draw, half of which differ where two draws do.
SKETCH_LONGS = -(-BANDS * BAND_ROWS // 8)
POOL = 1 << 15
WORD = re.compile(r"\w+")


def word_rarity(docs: DataFrame, text: str) -> dict[str, float]:
    """The weight of every word that is not rare: 1 if all texts have it, rising with the logarithm of its rarity.

    Rare words weigh 1.5.  The narrow range keeps the weighted similarity close
    to the shared part of the text, also within a large group of near copies
    whose own words are frequent because of it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    total = docs.count()
    frequent = (docs.select(F.explode_outer(words).alias("word")).groupBy("word").count()
                .where((F.col("count") >= max(2, RARE_SHARE * total)) & F.col("word").isNotNull()))
    return {r.word: 1 + 0.5 * math.log(total / r["count"]) / -math.log(RARE_SHARE) for r in frequent.collect()}


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word of a text in order, whatever its case."""
    hashes = hashed_words(np.frombuffer(text.lower().encode("utf-32-le"), np.uint32))[2]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


class WeightedSets:
    """Weighted shingle sets of texts and samples from them."""

    def __init__(self, rarity: dict[str, float]):
        weights = {word_hashes(word)[0]: weight for word, weight in rarity.items() if WORD.fullmatch(word)}
        self.frequent = np.array(sorted(weights), np.uint64)
        self.weights = np.array([*(weights[h] for h in sorted(weights)), 1.5])
        random = np.random.default_rng(20)
        shape = (POOL, BANDS * BAND_ROWS)
        self.r = random.gamma(2, size=shape).astype(np.float32)
        self.log_c = np.log(random.gamma(2, size=shape)).astype(np.float32)
        self.beta = random.random(shape, np.float32)

    def rarity_of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.frequent, hashes)
        at[np.append(self.frequent, np.uint64(0))[at] != hashes] = len(self.frequent)
        return self.weights[at]

    def shingles(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes in ascending order, and their weights; a text of fewer words is one shingle."""
        hashes = word_hashes(text or "")
        if not len(hashes):
            return np.zeros(0, np.uint64), np.zeros(0)
        rarity = self.rarity_of(hashes)
        n = min(SHINGLE_WORDS, len(hashes))
        count = len(hashes) - n + 1
        mixed, weight = np.zeros(count, np.uint64), np.zeros(count)
        for i in range(n):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
            weight += rarity[i:i + count]
        distinct, first, times = np.unique(mixed, return_index=True, return_counts=True)
        return distinct, weight[first] / n * times

    def draws(self, text: str | None) -> tuple[list[int], list[int]]:
        """One hash per band of draws, and a sketch of one byte per draw packed to longs; none for a text without words."""
        return self.draws_of(*self.shingles(text))

    def draws_of(self, hashes: np.ndarray, weights: np.ndarray) -> tuple[list[int], list[int]]:
        """``draws`` for a text's shingles."""
        if not len(hashes):
            return [], []
        least = np.full(BANDS * BAND_ROWS, np.inf, np.float32)
        drawn = np.zeros((2, BANDS * BAND_ROWS), np.uint64)
        every = np.arange(BANDS * BAND_ROWS)
        for start in range(0, len(hashes), 2048):
            part = hashes[start:start + 2048]
            at = (part >> np.uint64(40)).astype(np.intp) % POOL
            r, beta = self.r.take(at, axis=0), self.beta.take(at, axis=0)
            step = np.floor(np.log(weights[start:start + 2048]).astype(np.float32)[:, None] / r + beta)
            cost = self.log_c.take(at, axis=0) - r * (step - beta + 1)
            best = cost.argmin(axis=0)
            lower = cost[best, every] < least
            least = np.where(lower, cost[best, every], least)
            drawn = np.where(lower, [part[best], step[best, every].astype(np.int64).astype(np.uint64)], drawn)
        rows = np.ascontiguousarray(drawn.T.reshape(BANDS, -1))
        sketch = np.zeros(8 * SKETCH_LONGS, np.uint8)
        sketch[:len(every)] = ((drawn[0] ^ (drawn[1] << np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
        return ([xxhash.xxh64_intdigest(row.tobytes(), seed=i) - (1 << 63) for i, row in enumerate(rows)],
                sketch.view(np.int64).tolist())

    def similarity(self, one: tuple, other: tuple) -> float:
        """Weighted Jaccard similarity: the sum of smaller weights over the sum of larger ones."""
        _, at, to = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
        shared = np.minimum(one[1][at], other[1][to]).sum()
        return float(shared / (one[1].sum() + other[1].sum() - shared))


def profile(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """The weight of the shingles in each bin, in half precision; infinite if too large for it."""
    with np.errstate(over="ignore"):
        return np.bincount((hashes % np.uint64(PROFILE_BINS)).astype(np.intp), weights, PROFILE_BINS).astype(np.float16).tobytes()


def can_be_similar(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether texts with these profiles can reach the similarity.

    What two sets share in a bin weighs no more than the lighter of the two there.
    """
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.float16).reshape(-1, PROFILE_BINS).astype(np.float32) for x in (one, other))
    shared, total = np.minimum(a, b).sum(axis=1), a.sum(axis=1) + b.sum(axis=1)
    rounding = 1.002
    return pa.array((shared * (1 + SIMILARITY) * rounding >= SIMILARITY * total) | np.isinf(total))


def _shared_sets(shared: tuple[str, dict[str, float]]) -> WeightedSets:
    run, rarity = shared
    return kept_in_worker(("near duplicates", run), lambda: WeightedSets(rarity))


def differing_bits(one: str, other: str) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH_LONGS)), F.lit(0))


def similar_pairs(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """The pairs (``node``, ``leader``) whose texts reach the similarity."""
    both = (pairs.join(texts.withColumnRenamed("text", "text_a"), "node")
            .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("text_b")), "leader"))

    def convert(rows: list[dict]) -> pa.Array:
        sets = _shared_sets(rarity.value)
        known = RecentCache(sets.shingles, 100)
        return pa.array([sets.similarity(known[r["a"]], known[r["b"]]) for r in rows], pa.float64())

    likeness = text_udf(convert, "double")(F.struct(F.col("text_a").alias("a"), F.col("text_b").alias("b")))
    return both.select("node", "leader", likeness.alias("similarity")).where(F.col("similarity") >= SIMILARITY).select("node", "leader")


def telling_shingles(texts: DataFrame, rarity) -> DataFrame:
    """Shingles of which similar texts of different ``class`` share at least one.

    Similar texts share 0.8 of the weight of each.  With the shingles of all texts
    in one order, the first that two texts share is followed by all others they
    share, so it has 0.8 of either text's weight from there on.  The order begins
    with shingles of a single class, which link nothing, and goes on with the
    rarest.  A text with more than 0.2 of its weight in the former has no telling
    shingle, so many texts that are all somewhat alike make few pairs.

    Returns shingle, node, class, the weight of the text from the shingle on as
    ``rest``, and its whole weight as ``total``.
    """
    def convert(texts: list[str | None]) -> pa.Array:
        found = [_shared_sets(rarity.value).shingles(t) for t in texts]
        hashes, weights = (np.concatenate(column) for column in zip(*found))
        ends = np.cumsum([0, *(len(h) for h, _ in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([hashes.view(np.int64), weights], ["shingle", "weight"]))

    shingles = materialize(texts.select("node", "class", text_udf(convert, "array<struct<shingle:long,weight:double>>")("text").alias("all"))
                           .select("node", "class", F.inline("all")), "near-shingles")
    linking = (shingles.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"))
               .where("low < high").select("shingle", "texts"))
    from_here = F.sum("weight").over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")))
    return materialize(shingles.join(linking, "shingle").withColumn("rest", from_here)
                       .join(shingles.groupBy("node").agg(F.sum("weight").alias("total")), "node")
                       .where(F.col("rest") >= (SIMILARITY - ROUNDING) * F.col("total"))
                       .select("shingle", "node", "class", "rest", "total"), "near-telling")


def unjoined(members: DataFrame, links: list[DataFrame]) -> DataFrame:
    """The buckets that hold texts of several classes, with the ``class`` that the links give each text."""
    if links:
        classes = connected_classes(functools.reduce(DataFrame.unionByName, links))
        members = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    else:
        members = members.withColumn("class", F.col("node"))
    several = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("size"))
    return materialize(members.join(several.where("low < high").select("bucket", "size"), "bucket"), "near-buckets")


def candidate_links(members: DataFrame, texts_of, rarity) -> DataFrame | None:
    """Verified links that connect all similar texts that share a bucket; None if no bucket holds two.

    One link joins two classes, so texts that are connected already are not
    compared again.  All texts of a bucket are first compared with one leader: the
    text that shares most buckets with others, and then one picked at random, which
    differs from bucket to bucket.  Only texts that are still in different classes
    are compared pair by pair if they share a telling shingle, beginning with the
    nearest sketches of two classes.
    """
    links: list[DataFrame] = []
    possible = F.arrow_udf(can_be_similar, "boolean")("profile", "leader_profile")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs.select("node", "leader").distinct(), "near-pairs")
        return materialize(similar_pairs(pairs, texts_of(pairs), rarity), "near-links")

    columns = members.columns
    for most_shared in (True, False):
        apart = unjoined(members, links)
        if apart.isEmpty():
            return functools.reduce(DataFrame.unionByName, links) if links else None
        members = apart.select(columns)
        if most_shared:
            ranked = apart.join(apart.groupBy("node").agg(F.sum("size").alias("standing")), "node")
        else:
            ranked = apart.withColumn("standing", F.xxhash64("node", "bucket"))
        leaders = (ranked.groupBy("bucket").agg(F.max(F.struct("standing", "node", "profile", "class")).alias("top"))
                   .select("bucket", F.col("top.node").alias("leader"), F.col("top.profile").alias("leader_profile"),
                           F.col("top.class").alias("leader_class")))
        links.append(verified(apart.join(leaders, "bucket").where("class != leader_class").where(possible)))

    apart = unjoined(members, links)
    texts = apart.select("node", "class", "sketch", "profile").dropDuplicates(["node"])
    telling = telling_shingles(texts.select("node", "class").join(texts_of(apart.select("node", F.col("node").alias("leader"))), "node"), rarity)
    telling = telling.join(apart.select("bucket", "node"), "node")
    others = telling.select("bucket", "shingle", *(F.col(c).alias(f"leader_{c}") for c in ("class", "rest", "total")), F.col("node").alias("leader"))
    enough = F.least("rest", "leader_rest") * (1 + SIMILARITY) >= (SIMILARITY - ROUNDING) * (F.col("total") + F.col("leader_total"))
    pairs = (telling.join(others, ["bucket", "shingle"]).where("leader_class < class").where(enough)
             .select("node", "leader").distinct())
    pairs = materialize(pairs.join(texts, "node").join(texts.toDF(*(f"leader_{c}" for c in texts.columns)), F.col("leader") == F.col("leader_node"))
                        .where(possible).select("node", "leader", "class", "leader_class",
                                                differing_bits("sketch", "leader_sketch").alias("bits")), "near-apart")
    nearest = pairs.groupBy("class", "leader_class").agg(F.min(F.struct("bits", "node", "leader")).alias("pair")).select("pair.*")
    links.append(verified(nearest))
    classes = connected_classes(functools.reduce(DataFrame.unionByName, links))
    left = (pairs.join(classes.toDF("node", "one"), "node", "left").join(classes.toDF("leader", "other"), "leader", "left")
            .where("one is null or other is null or one != other").join(nearest, ["node", "leader"], "left_anti"))
    links.append(verified(left))
    return functools.reduce(DataFrame.unionByName, links)


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node is connected to, as (``node``, ``class``).

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains need few rounds.
    """
    edges = materialize(links.toDF("node", "other").unionByName(links.toDF("other", "node")).distinct(), "links")
    labels = materialize(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("class")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("class").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("class").alias("before"), F.least("class", "near").alias("class"))
        jump = labels.select(F.col("node").alias("class"), F.col("class").alias("further"))
        moved = materialize(lower.join(jump, "class").select("node", "before", F.least("class", "further").alias("class")), "labels")
        labels = moved.select("node", "class")
        if moved.where("before != class").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``class_id``, the smallest document id among a document's near duplicates, and ``first_copy``.

    Documents are near duplicates if their weighted Jaccard similarity is 0.8 or
    more, directly or through others.  Equal texts always share a class; null
    and wordless texts are alike only if equal.  ``first_copy`` marks one document
    of each class, the one with the smallest id; a row repeated with the same id
    and text is marked alike.  All rows and other columns stay; columns named
    like the new ones are replaced.
    """
    keyed = in_small_batches(docs).drop("class_id", "first_copy").withColumn("_node", F.coalesce(text_identity(text), F.lit(b"")))
    rarity = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, word_rarity(docs, text)))

    def convert(texts: list[str | None]) -> pa.Array:
        sets = _shared_sets(rarity.value)
        bands, sketches, profiles = zip(*((*sets.draws_of(*shingles), profile(*shingles)) for shingles in map(sets.shingles, texts)))
        return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                                           pa.array(profiles, pa.binary())], ["bands", "sketch", "profile"])

    draws = text_udf(convert, "struct<bands:array<long>,sketch:array<long>,profile:binary>")(F.col(text))
    drawn = materialize(keyed.select(F.col("_node").alias("node"), draws.alias("draws")).dropDuplicates(["node"]), "near-draws")
    buckets = drawn.select("node", F.posexplode("draws.bands").alias("band", "hash")).select(F.xxhash64("band", "hash").alias("bucket"), "node")
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(buckets.join(shared, "bucket").join(drawn.select("node", "draws.sketch", "draws.profile"), "node"), "near-shared")
    first = keyed.groupBy("_node").agg(F.min(doc_id).alias("_first"))

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select("node").unionByName(pairs.select(F.col("leader").alias("node"))).distinct()
        wanted = sized(materialize(wanted.join(first.withColumnRenamed("_node", "node"), "node"), "near-wanted"))
        return materialize(keyed.select(F.col("_node").alias("node"), F.col(doc_id).alias("_id"), F.col(text).alias("text"))
                           .join(wanted, "node").where(F.col("_id").eqNullSafe(F.col("_first")))
                           .select("node", "text").dropDuplicates(["node"]), "near-texts")

    links = candidate_links(members, texts_of, rarity)
    nodes = first.withColumn("class", F.col("_node"))
    if links is not None:
        found = connected_classes(links).toDF("_node", "_class")
        nodes = first.join(found, "_node", "left").withColumn("class", F.coalesce("_class", "_node")).drop("_class")
    nodes = materialize(nodes, "near-nodes")
    classes = nodes.groupBy("class").agg(F.min(F.struct(F.col("_first").isNull().alias("none"), "_first", "_node")).alias("top"))
    nodes = nodes.join(classes, "class").select("_node", F.col("top._first").alias("class_id"), (F.col("top._node") == F.col("_node")).alias("_leads"))
    return (keyed.join(nodes, "_node")
            .withColumn("first_copy", F.col("_leads") & F.col(doc_id).eqNullSafe(F.col("class_id"))).drop("_node", "_leads"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    found = near_duplicate_classes(documents(spark, tables_dir, "doc_id", "text"))
    return found.select("doc_id", "class_id", "first_copy")
