"""Deduplication of repeated passages by winnowing.

Every run of eight neighbouring words is hashed, and of each window of eight such
hashes the smallest is kept.  Which ones are kept depends on nothing but the words
in the window, so two copies of a passage keep the same hashes wherever they stand
and however they are punctuated.  The first and last gram of each sentence and line
are kept too, so copies of whole sentences match from end to end.  Equal hashes are grouped over the whole corpus,
and the occurrence in the earliest document stays.  Kept grams overlap or touch, so
each word of a repeated passage lies in a gram that occurs earlier; grams that touch
are joined and count if together they are long enough not to be chance.  The result
is spans in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiowatch.llm.texts import ODD, documents, hashed_words, in_small_batches, text_udf

#: Words of a gram and grams of a window, powers of two.  Windows are no longer
#: than grams, so that neighbouring grams always touch.
GRAM_WORDS = WINDOW = 8
SENTENCE_ENDS = np.array([ord(c) for c in ".!?\n"], np.uint32)
#: Words in touching repeated grams from which they are a repeated passage.  Up to
#: WINDOW - 1 words at each end of a passage can lie outside its grams, so every
#: passage of RUN_WORDS + 2 * (WINDOW - 1) = 38 words is found, and every passage of
#: whole sentences of RUN_WORDS.
RUN_WORDS = 24
#: Groups that the known repeats of one hash are dealt to.
SPREAD = 1000
GRAM_SCHEMA = "doc long, word int, start int, stop int, hash long, repeat int"


def kept_grams(words: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams kept of a text, given the hashes of its words and those that start a sentence."""
    grams, size = words, 1
    while size < GRAM_WORDS:
        grams = (grams[:-size] ^ (grams[:-size] >> np.uint64(29))) * np.uint64(ODD) + grams[size:]
        size *= 2
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # a gram is the smallest of some window if the largest minimum of all windows it lies in is its own hash
    if len(grams) < WINDOW:
        kept = grams == grams.min()
    else:
        kept = np.pad(_over_window(np.minimum, grams), WINDOW - 1)
        kept = _over_window(np.maximum, kept) == grams
    kept[[0, -1]] = True
    kept[opening[opening < len(kept)]] = True
    kept[opening[opening >= GRAM_WORDS] - GRAM_WORDS] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


def _over_window(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    size = 1
    while size < WINDOW:
        values = ufunc(values[:-size], values[size:])
        size *= 2
    return values


def cut_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept grams of each text with their first word's number, their offsets and hashes.

    ``repeat`` is 0 for the earliest occurrence of a hash among texts that are cut
    together, and a number that spreads them for the others, which are repeats whatever the other texts hold.
    """
    for batch in batches:
        tables = [np.zeros((5, 0), np.int64)]
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
            starts, stops, words = hashed_words(points)
            if len(words) >= GRAM_WORDS:
                opening = np.searchsorted(starts, np.flatnonzero(np.isin(points, SENTENCE_ENDS)))
                at, hashes = kept_grams(words, opening)
                tables.append(np.stack([np.full(len(at), doc), at, starts[at], stops[at + GRAM_WORDS - 1], hashes.view(np.int64)]))
        table = np.concatenate(tables, axis=1)
        table = np.append(table, [repeats(*table[[0, 1, 4]])], axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column.astype(kind)) for column, kind in zip(table, ("i8", "i4", "i4", "i4", "i8", "i4"))],
            names=["doc", "word", "start", "stop", "hash", "repeat"])


def repeats(doc: np.ndarray, word: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """0 for grams that are the earliest with their hash, and 1 to ``SPREAD`` for later ones."""
    order = np.lexsort((word, doc, hashes))
    opens = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    earliest = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    later = (doc[order] != doc[earliest]) | (word[order] != word[earliest])
    found = np.zeros(len(order), np.int64)
    found[order] = np.where(later, 1 + np.arange(len(order)) % SPREAD, 0)
    return found


def join_grams(grams: pa.Array) -> pa.Array:
    """The spans of touching grams that together have enough words, for lists of grams."""
    row = grams.value_parent_indices().to_numpy()
    word, start, stop = (x.to_numpy() for x in grams.flatten().flatten())
    order = np.lexsort((word, row))
    row, word, start, stop = row[order], word[order], start[order], stop[order]
    opens = np.ones(len(row) + 1, bool)
    opens[1:-1] = (row[1:] != row[:-1]) | (word[1:] > word[:-1] + GRAM_WORDS)
    first, last = np.flatnonzero(opens[:-1]), np.flatnonzero(opens[1:])
    long = word[last] + GRAM_WORDS - word[first] >= RUN_WORDS
    first, last = first[long], last[long]
    ends = np.searchsorted(row[first], np.arange(len(grams) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(start[first]), pa.array(stop[last])], ["start", "stop"]))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The passages of each document that occur earlier, by document id and position.

    Returns ``doc`` and ``repeated``, the spans (code points, end exclusive) in
    the original text, for documents that have any.  Rows with one id count as
    one document, and null as the smallest id.  Texts of fewer than eight words
    have no grams.
    """
    rows = in_small_batches(docs).select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("doc"), F.col(text).alias("text"))
    grams = rows.mapInArrow(cut_grams, GRAM_SCHEMA)
    place = F.rank().over(Window.partitionBy("hash", "repeat").orderBy("doc", "word"))
    later = grams.withColumn("place", place).where("repeat > 0 or place > 1")
    found = later.groupBy("doc").agg(F.collect_set(F.struct("word", "start", "stop")).alias("grams"))
    joined = F.arrow_udf(join_grams, "array<struct<start: int, stop: int>>")
    return found.select("doc", joined("grams").alias("repeated")).where(F.size("repeated") > 0)


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the given spans, which are sorted and do not overlap; null spans change nothing."""
    def cut(rows: list[dict]) -> pa.Array:
        out = []
        for r in rows:
            stops = [0, *(s["stop"] for s in r["spans"] or [])]
            starts = [*(s["start"] for s in r["spans"] or []), None]
            out.append(None if r["text"] is None else "".join(r["text"][a:b] for a, b in zip(stops, starts)))
        return pa.array(out, pa.string())

    return text_udf(cut, "string")(F.struct(text.alias("text"), spans.alias("spans")))


def documents_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the spans that repeat an earlier document, as start:end, and their total length."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    found = repeated_passages(docs).withColumnRenamed("doc", "doc_id")
    chars = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), F.coalesce(chars, F.lit(0).cast("long")).alias("repeated_chars"),
        F.coalesce(F.array_join(F.transform("repeated", lambda s: F.concat_ws(":", s.start, s.stop)), ","), F.lit("")).alias("spans"))
