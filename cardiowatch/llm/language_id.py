"""Language identification by rank-order profiles of character n-grams.

A language is described by its most frequent n-grams in order of frequency.  A
text gets the language whose order its own most frequent n-grams disturb least:
every n-gram adds the distance between its two ranks, or the full profile length
if the language's profile lacks it.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiowatch.llm.texts import documents, in_small_batches, kept_in_worker, text_udf

#: N-grams in a profile.
PROFILE_SIZE = 300
UNKNOWN = "und"
#: Bits of a code point; n-grams of up to three letters fit one 64-bit number.
POINT_BITS = 21
#: Characters of labelled texts whose n-grams are counted together.
COUNTED_CHARS = 1_000_000


def is_letter() -> np.ndarray:
    """Whether each code point is a letter.  The table takes the place of other operators' caches in the worker."""
    return kept_in_worker(("letters",), lambda: np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)]))


def ngrams(text: str) -> np.ndarray:
    """Codes of all 1- to 3-grams of a text's letters, with one blank (0) for whatever stands between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(is_letter()[points], points, 0).astype(np.uint64)
    letters = np.concatenate([[0], letters, [0]]).astype(np.uint64)
    letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
    bits = np.uint64(POINT_BITS)
    pairs = letters[:-1] << bits | letters[1:]
    triples = pairs[:-1] << bits | letters[2:]
    return np.concatenate([letters[letters != 0], pairs, triples]) if letters.any() else letters[:0]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language of labelled texts, for about ``COUNTED_CHARS`` characters at a time."""
    for batch in batches:
        grams, chars = defaultdict(list), 0
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            grams[lang].append(np.stack(np.unique(ngrams(text), return_counts=True)))
            chars += len(text)
            if chars >= COUNTED_CHARS:
                yield from summed(grams)
                grams, chars = defaultdict(list), 0
        yield from summed(grams)


def summed(grams: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One batch of total counts for each language."""
    for lang, parts in grams.items():
        codes, counts = np.concatenate(parts, axis=1)
        distinct, at = np.unique(codes, return_inverse=True)
        totals = np.bincount(at, counts.astype(float), len(distinct)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(totals)],
            names=["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The most frequent n-grams of each language over all labelled texts, most frequent first.

    Rows with a null text or language are left out, and languages whose texts
    have no letter get no profile.
    """
    rows = in_small_batches(labelled).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles = defaultdict(list)
    for r in counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect():
        profiles[r.lang].append(r.gram)
    return dict(profiles)


class LanguageRanker:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1)
        for i, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, np.array(profiles[lang], np.uint64)), i] = range(len(profiles[lang]))

    def rank(self, text: str | None) -> tuple[str, float]:
        """The closest language, and 1 less its distance as a share of the largest possible one."""
        codes, counts = np.unique(ngrams(text or ""), return_counts=True)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        top = codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (PROFILE_SIZE * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
                       into: str = "language") -> DataFrame:
    """Add a struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    ``lang`` is one of the profiled languages, the first by name among equals,
    or ``und`` with score 0 if the text is null or has no letter or there are no
    profiles.  All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)  # a few hundred numbers per language
    ranker: list[LanguageRanker] = []

    def convert(texts: list[str | None]) -> pa.Array:
        if not ranker:
            ranker.append(LanguageRanker(shared.value))
        found = [ranker[0].rank(t) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return in_small_batches(docs).withColumn(into, text_udf(convert, "lang string, score double")(F.col(text)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from profiles of two thirds of the labelled documents.

    A checksum of the document id holds out the remaining third, on which the
    accuracy can be measured.
    """
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language_profiles(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))
