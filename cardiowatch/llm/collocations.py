"""Mining of word collocations: phrases that occur often and more often than their parts suggest.

Most phrases of a large corpus are rare, so counting them all would shuffle far
more than the texts.  A first pass therefore finds out which phrases can be
frequent.  Every task counts hashes of its phrases, the counts are dealt out by
hash, and each hash partition merges them into a Misra-Gries summary: whenever it
holds more than ``CAPACITY`` phrases, all counts drop by the same amount and those
at zero are forgotten.  One drop by 1 takes more than ``CAPACITY`` occurrences
away, so with fewer than ``CAPACITY * min_count`` occurrences in a partition none
loses ``min_count``, and every frequent phrase survives.  There are as many
partitions as that takes, so the memory of a task stays the same at every size.
Shorter phrases go first: a longer one can be frequent only if its parts are.

A second pass counts the survivors exactly, from the words themselves.
"""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiowatch.llm.texts import documents, slices
from cardiowatch.session import materialize

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Phrases that a Misra-Gries summary holds.
CAPACITY = 1_000_000
#: Phrases that a task counts before it hands their counts on.
HELD = 1_500_000
#: Survivors that a task counts by name before it hands their counts on.
HELD_NAMES = 500_000
#: Words that a task counts survivors in, some 256 MB of text, if that leaves no core idle.
TASK_WORDS = 1 << 27
#: Bits of the filter of survivors that every task gets, 16 MB at every size of the corpus.
#: Unlucky phrases that pass it are dropped by their exact counts.
FILTER_BITS = 1 << 27
#: Bits of a hash that the first pass tells phrases apart by.  Two phrases with equal bits can only survive together.
HASH_MASK = np.uint64((1 << 40) - 1)
#: Characters of the texts that are taken apart together.
SLICE_CHARS = 1_000_000

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Takes a very long text apart where pieces end.
PARTS = re.compile(rf"[\s\S]{{0,{SLICE_CHARS}}}[{PIECE_ENDS.decode()}]|[^{PIECE_ENDS.decode()}]+")
BLANKS = b" \t"
WORD, BLANK, END = range(3)
KINDS = np.array([END if c in PIECE_ENDS else BLANK if c in BLANKS else WORD for c in range(256)], np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * ODD
    return hashes ^ (hashes >> np.uint64(29))


@dataclass
class Words:
    """The words of some texts in order: numbers into ``distinct``, and whether the next word is in the same piece."""

    numbers: np.ndarray
    distinct: pa.Array
    followed: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        data = np.frombuffer("\n".join(texts).encode(), np.uint8)
        kinds = KINDS[data]
        inside = kinds == WORD
        starts, stops = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
        ends = np.concatenate([[0], np.cumsum(stops - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(LOWER[data[inside]])]).dictionary_encode()
        piece = np.cumsum(kinds == END, dtype=np.int32)[starts]
        return cls(words.indices.to_numpy().astype(np.int64), words.dictionary, piece[1:] == piece[:-1])

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        if not len(self.distinct):
            return np.zeros(0, np.uint64)
        ends = np.frombuffer(self.distinct.buffers()[1], np.int64)[:len(self.distinct) + 1]
        data = np.frombuffer(self.distinct.buffers()[2], np.uint8)[:ends[-1]]
        place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
        powers = np.cumprod(np.full(place.max() + 1, ODD))
        return mixed(np.add.reduceat(mixed(data + np.uint64(seed)) * powers[place], ends[:-1]))


def phrase_hashes(words: Words, lang: str, longest: int, known: int, survivors: np.ndarray | None
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the positions of phrases that can be frequent, and their hashes.

    ``survivors`` tells which phrases of up to ``known`` words can.
    """
    single = words.hashes(int.from_bytes(lang.encode(), "big") % (1 << 61))[words.numbers]
    at, hashes = np.arange(len(single)), single
    for size in range(1, longest + 1):
        if size > 1:
            # both parts that lack one word must be left, and in one piece
            pairs = np.flatnonzero((at[1:] == at[:-1] + 1) & words.followed[at[:-1] + size - 2])
            at = at[pairs]
            hashes = mixed(hashes[pairs] * ODD + single[at + size - 1])
        if size <= known:
            bit = hashes % np.uint64(FILTER_BITS)
            left = (survivors[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, hashes = at[left], hashes[left]
        yield size, at, hashes


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts in slices of one language each."""
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[lang] += [text] if len(text) <= SLICE_CHARS else PARTS.findall(text)
        for lang, same in texts.items():
            for part in slices(same, SLICE_CHARS):
                yield lang, part


class Summary:
    """Counts of phrase hashes, sorted by hash."""

    def __init__(self):
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lost = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        hashes, counts = np.concatenate([self.hashes, hashes]), np.concatenate([self.counts, counts])
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        self.hashes = hashes[first]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts

    def shrink(self, capacity: int, min_count: int) -> None:
        """Lower all counts until no more than ``capacity`` are left, but never by ``min_count`` in total."""
        if len(self.counts) > capacity:
            cut = np.partition(self.counts, -capacity - 1)[-capacity - 1]
            cut = min(cut, min_count - 1 - self.lost)
            left = self.counts > cut
            self.hashes, self.counts = self.hashes[left], self.counts[left] - cut
            self.lost += cut


def _table(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["phrase", "n"][:len(columns)])


def possibly_frequent(texts: DataFrame, sizes: range, survivors: np.ndarray | None, occurrences: int,
                      min_count: int) -> np.ndarray:
    """The filter of survivors with those phrases of the given sizes that can occur ``min_count`` times.

    ``survivors`` is the filter for shorter phrases, ``occurrences`` a bound on the words in the texts.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Summary()
        for lang, part in grouped(batches):
            found = list(phrase_hashes(Words.of(part), lang, sizes[-1], sizes[0] - 1, shared.value))
            hashes = np.concatenate([h for size, _, h in found if size in sizes]) & HASH_MASK
            held.add(hashes, np.ones(len(hashes), np.int64))
            if len(held.hashes) > HELD:
                yield _table(held.hashes.view(np.int64), held.counts)
                held = Summary()
        yield _table(held.hashes.view(np.int64), held.counts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = Summary()
        waiting, rows = [], 0
        for batch in batches:
            waiting.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            rows += batch.num_rows
            if rows >= CAPACITY:
                merged.add(*map(np.concatenate, zip(*waiting)))
                merged.shrink(CAPACITY, min_count)
                waiting, rows = [], 0
        if waiting:
            merged.add(*map(np.concatenate, zip(*waiting)))
        yield _table(merged.hashes[merged.counts + merged.lost >= min_count].view(np.int64))

    # half of what a summary can take, as hashes do not spread evenly
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     2 * occurrences * len(sizes) // (CAPACITY * min_count) + 1)
    left = (texts.mapInArrow(count, "phrase long, n long").repartition(partitions, "phrase")
            .mapInArrow(merge, "phrase long"))
    bit = F.col("phrase").bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmaps number bits and buckets from 1
    buckets = left.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()  # at most FILTER_BITS in all
    bits = np.zeros(FILTER_BITS // 8, np.uint8) if survivors is None else survivors.copy()
    for bucket in buckets:
        at = (bucket["bucket"] - 1) * 4096
        bits[at:at + 4096] |= np.frombuffer(bucket["bits"], np.uint8)
    return bits


def _counted(phrases: Counter[tuple[str, str]]) -> pa.RecordBatch:
    langs, names = zip(*phrases) if phrases else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(names, pa.string()), pa.array(phrases.values(), pa.int64())],
                                      names=["lang", "phrase", "n"])


def counted_phrases(batches: Iterator[pa.RecordBatch], survivors: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the surviving phrases in all texts of a task, one row for each up to ``HELD_NAMES``.

    Beyond that the rarer half is handed on early: common phrases would soon be back.
    """
    held: Counter[tuple[str, str]] = Counter()
    for lang, part in grouped(batches):
        words = Words.of(part)
        spelled = words.distinct.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        held[lang, ""] += len(words.numbers)
        same = np.zeros(len(words.numbers), np.int64)  # equal for equal phrases that start at these words
        names = np.array([""], object)
        for size, at, _ in phrase_hashes(words, lang, longest, longest, survivors):
            last = words.numbers[at + size - 1]
            distinct, numbers, n = np.unique(same[at] << 32 | last, return_inverse=True, return_counts=True)
            ends = spelled[distinct & 0xFFFFFFFF]
            names = ends if size == 1 else names[distinct >> 32] + " " + ends
            same[at] = numbers
            for phrase, times in zip(names.tolist(), n.tolist()):
                held[lang, phrase] += times
        if len(held) > HELD_NAMES:
            usual = statistics.median_low(held.values())
            yield _counted(Counter({phrase: n for phrase, n in held.items() if n <= usual}))
            held = Counter({phrase: n for phrase, n in held.items() if n > usual})
    yield _counted(held)


def partial_counts(texts: DataFrame, survivors: np.ndarray, longest: int, occurrences: int) -> DataFrame:
    """Counts of the surviving phrases as (lang, phrase, n), to be added up; the empty phrase stands for all words.

    Every task hands on a row for each phrase it finds, and frequent phrases are
    found nearly everywhere.  Texts are therefore counted in few large tasks, or
    rows would grow with the number of input splits times that of phrases.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return counted_phrases(batches, shared.value, longest)

    tasks = max(context.defaultParallelism, occurrences // TASK_WORDS + 1)
    return texts.coalesce(tasks).mapInArrow(count, "lang string, phrase string, n long")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: phrases of 2 to ``max_words`` words with ``min_count`` occurrences.

    Words are what blanks and tabs separate, with A-Z in lower case; no phrase
    goes across ``. , ; : ! ?`` or a line end.  A phrase is as strong as its
    weakest cut: 1000 times its count ``a`` and the words ``n`` of the language,
    over the counts ``l`` and ``r`` of both parts, rounded down.  A phrase that
    occurs only inside one longer phrase is left out.

    Returns lang, rank, phrase, a, l, r, n and score.  Ties go to the more frequent
    phrase and then to the first in byte order.  A null text is empty, a null
    language is ``und``; repeated rows count as often as they stand there.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col(text).alias("text")).where("text != ''")
    # every word but the last of a text takes two bytes or more
    occurrences = texts.select(F.sum((F.octet_length("text") + 1) / 2)).first()[0] or 0
    survivors = None
    for sizes in (range(1, 2), range(2, 3), range(3, max_words + 1)):
        if sizes and sizes[0] <= max_words:
            survivors = possibly_frequent(texts, sizes, survivors, int(occurrences), min_count)
    counts = partial_counts(texts, survivors, max_words, int(occurrences)).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = materialize(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase-counts")
    return strongest(counts, top)


def strongest(counts: DataFrame, top: int) -> DataFrame:
    """The collocations among counted phrases (lang, phrase, n), all parts of a phrase included."""
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("size(words) > 1")

    def joined(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    inner = (phrases.where("size(words) > 2")
             .select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
             .groupBy("lang", joined("start", F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    alone = phrases.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                       joined(F.col("k") + 1, F.size("words")).alias("right"))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "total", "l", "r")}  # products may pass 64 bits
    score = F.expr("({a} * {total} * 1000BD) div ({l} * {r})".format(**exact))
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(documents(spark, tables_dir, "text", "lang"))
