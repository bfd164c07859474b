"""Benchmark decontamination by winnowing.

Of every window of neighbouring k-gram hashes only the smallest is kept as a
fingerprint.  Two texts that share a span of at least ``k + window - 1`` words
share its fingerprint too, so a join on fingerprints misses no such span.  Around
each fingerprint hit the full spans are then compared word for word.  Everything
runs as DataFrame expressions.

Computed arrays are unnested with ``explode_outer``: for ``explode`` Spark adds a
filter that computes the whole array a second time, inside its own loops.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.texts import documents, sized, text_identity
from cardiowatch.session import materialize

#: Words are runs of ASCII letters and digits and of any other non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN_WORDS = 10
GRAM_WORDS = 5


def words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _gram(span: int) -> tuple[int, int]:
    """Words per hashed gram and grams per window for spans of ``span`` words."""
    gram = GRAM_WORDS if span > GRAM_WORDS else span
    return gram, span - gram + 1


def _each(n: Column, f) -> Column:
    """``f`` of 1 to ``n`` as an array; empty where n is not positive."""
    n = F.greatest(n, F.lit(0))
    return F.transform(F.slice(F.sequence(F.lit(0), n), F.lit(2), n), f)


def _grams(span: int) -> Column:
    """Hashes of all grams of the column ``words``; those of different span lengths never meet."""
    gram, _ = _gram(span)
    return _each(F.size("words") - (gram - 1), lambda i: F.xxhash64(F.lit(span), F.slice("words", i, gram)))


def _fingerprints(docs: DataFrame, spans: list[int]) -> DataFrame:
    """Add the distinct fingerprints of the column ``words`` for spans of each given length."""
    for span in spans:
        docs = docs.withColumn(f"grams_{span}", _grams(span))

    def smallest(span: int) -> Column:
        grams, (_, window) = F.col(f"grams_{span}"), _gram(span)
        return _each(F.size(grams) - (window - 1), lambda i: F.array_min(F.slice(grams, i, window)))

    kept = [smallest(s) if _gram(s)[1] > 1 else F.col(f"grams_{s}") for s in spans]
    return docs.withColumn("fingerprints", F.array_distinct(F.concat(*kept))).drop(*(f"grams_{s}" for s in spans))


def _window_text(start: Column, span: Column) -> Column:
    return F.array_join(F.slice("words", start, span), " ")


def _starts_around(span: int) -> Column:
    """Starts of all spans that hold a gram whose hash is in the column ``found``."""
    grams, window = F.col(f"grams_{span}"), _gram(span)[1]
    last = F.size("words") - (span - 1)
    shared = F.filter(_each(F.size(grams), lambda i: i), lambda i: F.array_contains("found", F.element_at(grams, i)))
    around = F.transform(shared, lambda i: F.sequence(F.greatest(i - (window - 1), F.lit(1)), F.least(i, last)))
    starts = F.transform(F.array_distinct(F.flatten(around)), lambda i: F.struct(
        i.alias("start"), F.lit(span).alias("span")))
    return F.when(last > 0, starts).otherwise(F.array())


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", span: int = SPAN_WORDS,
                  into: str = "contamination") -> DataFrame:
    """Add a struct of ``n_words``, ``n_hit`` and ``items`` to every document.

    A document word is hit if it lies in an occurrence of any ``span``
    consecutive words of a benchmark item; an item with fewer words counts as
    one span.  ``items`` are the ids, as sorted strings, of the items with such
    an occurrence.  Null and wordless texts have no words and no hits, on either
    side; items without an id mark words but are not listed.  All rows,
    repeated ones too, and all other columns stay.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(item_text).alias("words"))
    items = materialize(items.where(F.size("words") > 0)
                        .withColumn("span", F.least(F.size("words"), F.lit(span))), "benchmark-items")
    spans = sorted(r.span for r in items.select("span").distinct().collect())  # at most `span` values
    keyed = docs.withColumn("_text_id", text_identity(text))
    if not spans:
        return keyed.withColumn(into, F.struct(F.size(words(text)).cast("long").alias("n_words"),
                                               F.lit(0).cast("long").alias("n_hit"),
                                               F.array().cast("array<string>").alias("items"))).drop("_text_id")

    item_marks = reduce(DataFrame.unionByName, [
        _fingerprints(items.where(F.col("span") == s), [s]).select(F.explode_outer("fingerprints").alias("fingerprint"))
        for s in spans]).distinct()
    item_windows = (items.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("span") + 1)))
                    .groupBy("span", _window_text(F.col("start"), F.col("span")).alias("window"))
                    .agg(F.collect_set("item").alias("items")))
    item_marks = sized(materialize(item_marks, "benchmark-fingerprints"))
    item_windows = sized(materialize(item_windows, "benchmark-windows"))

    # texts that share a fingerprint, each once however many copies there are
    texts = keyed.select(F.col(doc_id).alias("_doc"), "_text_id", words(text).alias("words"))
    found = (_fingerprints(texts, spans).select("_text_id", "_doc", F.explode_outer("fingerprints").alias("fingerprint"))
             .join(item_marks, "fingerprint")
             .groupBy("_text_id").agg(F.min("_doc").alias("_doc"), F.collect_set("fingerprint").alias("found")))
    found = sized(materialize(found, "shared-fingerprints"))

    # the spans around every shared gram, compared in full
    candidates = (keyed.select(F.col(doc_id).alias("_doc"), "_text_id", text)
                  .join(found.withColumnRenamed("_doc", "_first"), "_text_id")
                  .where(F.col("_doc").eqNullSafe(F.col("_first")))
                  .select("_text_id", "found", words(text).alias("words")))
    for s in spans:
        candidates = candidates.withColumn(f"grams_{s}", _grams(s))
    starts = [_starts_around(s) for s in spans]
    hits = (candidates.select("_text_id", "words", F.concat(*starts).alias("starts"))
            .select("_text_id", F.explode_outer(F.transform("starts", lambda x: F.struct(
                x.start.alias("start"), x.span.alias("span"),
                _window_text(x.start, x.span).alias("window")))).alias("x"))
            .select("_text_id", "x.*").join(item_windows, ["span", "window"]))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(1).alias("next"), F.lit(0).cast("long").alias("total")),
        lambda done, x: F.struct(
            F.greatest(done.next, x.start + x.span).alias("next"),
            (done.total + F.greatest(x.start + x.span - F.greatest(done.next, x.start), F.lit(0))).alias("total")),
        lambda done: done.total)
    hits = (hits.groupBy("_text_id")
            .agg(F.collect_set(F.struct("start", "span")).alias("spans"), F.collect_set("items").alias("items"))
            .select("_text_id", covered.alias("_n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("_items")))
    return (keyed.join(sized(materialize(hits, "contaminated-texts")), "_text_id", "left")
            .withColumn(into, F.struct(
                F.size(words(text)).cast("long").alias("n_words"),
                F.coalesce("_n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("_items", F.array().cast("array<string>")).alias("items")))
            .drop("_text_id", "_n_hit", "_items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = contamination(documents(spark, tables_dir, "doc_id", "text"), benchmark)
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"))
