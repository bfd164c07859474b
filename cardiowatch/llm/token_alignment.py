"""Alignment of two tokenizers over a corpus: which tokens of one cover the text of which tokens of the other.

Both tokenizers encode the same text.  Where tokens of both end at the same byte
the text is cut, which gives the smallest groups of tokens with equal bytes, and
tokens of a group that overlap are linked.  How many documents link a pair of ids
tells how firmly the two belong together.

Most groups are one token on each side with the same bytes.  A table, made once
from the two vocabularies, names for each id of the first the id of the second with
the same bytes; such links are counted in vectors as long as the first vocabulary.
Only the links of the other groups are counted as pairs by a shuffle.

Texts are encoded in chunks between single spaces.  Neither tokenizer lets a token
reach across such a place, so chunks are aligned once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.texts import RecentCache, documents, kept_in_worker, read_bytes, slices, tokenizer_path
from cardiowatch.llm.token_counts import PRE_TOKEN
from cardiowatch.session import materialize

SPACE_SIGN = "\u2581"
#: A single space with other characters on both sides.
BETWEEN_CHUNKS = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"\A | \s|\s | \Z")
#: Chunks that a worker remembers, and the longest one it does.
CACHE_ENTRIES = 300_000
LONGEST_REMEMBERED = 100
#: A link is the id of the first tokenizer shifted by these bits, and the id of the second.
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1

ALIGNED = ("doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<int>, same_times array<int>, other array<long>, other_times array<int>")


def piece_vocabulary(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model; none for control pieces."""
    ids = range(pieces.get_piece_size())
    return [b"" if pieces.is_control(i) or pieces.is_unknown(i) else bytes([int(pieces.id_to_piece(i)[1:-1], 16)])
            if pieces.is_byte(i) else pieces.id_to_piece(i).replace(SPACE_SIGN, " ").encode() for i in ids]


class Aligner:
    """Aligns the chunks of texts; a worker keeps one, so what it remembers serves every batch."""

    def __init__(self, rank_file: bytes, model: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.a = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        bytes_b = piece_vocabulary(self.b)
        if any(b" " in v.lstrip(b" ") for v in bytes_b):
            raise ValueError("the sentencepiece model has pieces with a space after other characters")
        self.size_a, self.size_b = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(v) for v in bytes_b])
        self.same_bytes = np.full(len(self.size_a), -1)
        id_of = {v: i for i, v in enumerate(bytes_b) if v}
        for token, rank in ranks.items():
            self.size_a[rank] = len(token)
            self.same_bytes[rank] = id_of.get(token, -1)
        self.known = RecentCache(self.align_one, CACHE_ENTRIES)

    def align_one(self, chunk: str) -> tuple[str, bytes, bytes] | None:
        return self.align([chunk])[0]

    def align(self, chunks: list[str]) -> list[tuple[str, bytes, bytes] | None]:
        """For each chunk: its groups as text, numbers of tokens of both and of groups, and links.

        None for a chunk with the sign U+2581: it stands for a space in pieces, which
        therefore do not spell such a chunk.  All others they do, by single bytes if need be.
        """
        encode = self.a.encode_ordinary
        ids_a = [encode(" " + c) for c in chunks]
        ids_b = self.b.encode(chunks, num_threads=1)
        changed = [SPACE_SIGN in c for c in chunks]
        if any(changed):
            ids_a, ids_b = ([x for x, c in zip(ids, changed) if not c] for ids in (ids_a, ids_b))
        found = self.groups(ids_a, ids_b)
        return [None if c else next(found) for c in changed]

    def groups(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> Iterator[tuple[str, bytes, bytes]]:
        """Both lists hold ids of the same chunks, so that the places where tokens end can be compared in one go."""
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        names_a, names_b = a.tolist(), b.tolist()
        text, i, j = [], 0, 0
        for k, m in zip((np.searchsorted(ends_a, cuts) + 1).tolist(), (np.searchsorted(ends_b, cuts) + 1).tolist()):
            if k - i == m - j == 1:
                text.append(f"{names_a[i]}|{names_b[j]}")
            else:
                text.append(",".join(map(str, names_a[i:k])) + "|" + ",".join(map(str, names_b[j:m])))
            i, j = k, m
        # the tokens of b from the first that ends after a token of a starts to the first that ends where it ends or later
        first = np.searchsorted(ends_b, ends_a - self.size_a[a], "right")
        times = np.searchsorted(ends_b, ends_a) + 1 - first
        after = np.cumsum(times)
        links = np.repeat(a, times) << ID_BITS | b[np.arange(times.sum()) - np.repeat(after - times - first, times)]
        links = links.tobytes()

        last_a, last_b = (np.cumsum([len(x) for x in ids]) - 1 for ids in (ids_a, ids_b))
        group_ends = np.searchsorted(cuts, ends_a[last_a]) + 1
        numbers = np.diff(np.stack([last_a + 1, last_b + 1, group_ends], axis=1), axis=0, prepend=0)
        start, link = 0, 0
        for n, stop, next_link in zip(numbers, group_ends.tolist(), (8 * after[last_a]).tolist()):
            yield ";".join(text[start:stop]), n.tobytes(), links[link:next_link]
            start, link = stop, next_link

    def chunks(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text; what is new and short among them is aligned together and remembered."""
        split = [[] if not t else BETWEEN_CHUNKS.split(t) if OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        known, older = self.known, self.known.older
        new = [c for c in set().union(*split) if c not in known and c not in older and len(c) <= LONGEST_REMEMBERED]
        for chunk, aligned in zip(new, self.align(new)):
            self.known.remember(chunk, aligned)
        return split

    def document(self, chunks: list[str]) -> tuple | None:
        """The groups of one text, numbers of tokens of both and of groups, and all links."""
        if max(map(len, chunks)) <= LONGEST_REMEMBERED:
            found = list(map(self.known.__getitem__, chunks))
        else:
            found = [self.known[c] if len(c) <= LONGEST_REMEMBERED else self.align_one(c) for c in chunks]
        if None in found:
            return None
        numbers = np.frombuffer(b"".join([f[1] for f in found]), np.int64).reshape(-1, 3).sum(axis=0)
        return ";".join([f[0] for f in found]), numbers, np.frombuffer(b"".join([f[2] for f in found]), np.int64)

    def table(self, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        """One row of ``ALIGNED`` per text: links to the same bytes by their first id, other links in full."""
        rows = [self.document(c) if t else None for t, c in zip(texts, self.chunks(texts))]
        numbers = np.array([(*r[1], len(r[2])) if r else (0, 0, 0, 0) for r in rows], np.int64).reshape(-1, 4)
        digests = [hashlib.sha256(r[0].encode()).hexdigest() if r else "" for r in rows]
        links = [np.unique(r[2], return_counts=True) if r else NO_LINKS for r in rows]
        ends = np.cumsum([0] + [len(pairs) for pairs, _ in links])
        pairs, times = (np.concatenate(x) for x in zip(NO_LINKS, *links))
        same = self.same_bytes[pairs >> ID_BITS] == (pairs & ID_MASK)
        columns = [doc_ids, *(pa.array(numbers[:, i]) for i in range(4)), pa.array(digests, pa.string())]
        for chosen, values in ((same, (pairs >> ID_BITS).astype(np.int32)), (~same, pairs)):
            offsets = pa.array(np.append(0, np.cumsum(chosen))[ends].astype(np.int32))
            columns += [pa.ListArray.from_arrays(offsets, pa.array(x[chosen])) for x in (values, times.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                                                          "same", "same_times", "other", "other_times"])


NO_LINKS = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in lists of ids, counted in one vector."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(counts))
        found[:len(counts)] += counts
        counts = found
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["a", "n"])


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (A) and a sentencepiece model (B) on every whole text.

    Both encode a space and the text, without special tokens.  Returns one row per
    row of ``docs``: doc_id; n_a, n_b, n_groups and n_links of the text;
    groups_sha256, a digest of its groups as ``a1,a2|b1;a3|b2,b3``; n_best, its links
    to the id that most documents link with the id of A, ties included; count_sum,
    the documents that link the same pair, summed over its links.

    Null and empty texts, and those that the tokens of either side do not spell
    byte for byte, have no tokens: all numbers are 0 and the digest is empty.
    Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    files = read_bytes(rank_file), read_bytes(piece_file)
    shared = spark.sparkContext.broadcast(files)
    models = hashlib.md5(b"".join(files)).digest()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_in_worker(("alignment", models), lambda: Aligner(*shared.value))
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1).to_pylist()):
                yield aligner.table(batch.column(0).slice(done, len(texts)), texts)
                done += len(texts)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    aligned = rows.mapInArrow(align, ALIGNED.format(rows.schema["doc_id"].dataType.simpleString()))
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "token-alignment")

    same = aligned.select("same").mapInArrow(count_ids, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    links = aligned.select("row", F.explode(F.arrays_zip("other", "other_times")).alias("link")).select("row", "link.*")
    other = materialize(links.groupBy("other").agg(F.count("*").alias("n")), "token-links")
    of_a = F.shiftright("other", ID_BITS).alias("a")
    best = same.withColumn("same", F.col("n")).unionByName(other.select(of_a, "n"), allowMissingColumns=True)
    best = best.groupBy("a").agg(F.max("n").alias("best"), F.max("same").alias("same"))

    vectors = np.zeros((2, files[0].count(b"\n") + 1), np.int64)
    for r in best.collect():  # one row per id of the vocabulary
        vectors[:, r.a] = r.same or 0, r.best
    known = spark.sparkContext.broadcast(vectors)

    def add_up(ids: pa.Array, times: pa.Array) -> pa.Array:
        documents_with, most = known.value
        ends, ids, times = ids.offsets.to_numpy(), ids.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        sums = (np.append(0, np.cumsum(x))[ends] for x in (times * documents_with[ids], times * (documents_with[ids] == most[ids])))
        return pa.StructArray.from_arrays([pa.array(np.diff(x)) for x in sums], ["count_sum", "n_best"])

    counted = other.join(best.select("a", "best"), F.col("a") == of_a).select("other", "n", (F.col("n") == F.col("best")).alias("is_best"))
    others = links.join(counted, "other").groupBy("row").agg(
        F.sum(F.col("other_times") * F.col("n")).alias("count_sum"),
        F.sum(F.when(F.col("is_best"), F.col("other_times"))).alias("n_best"))
    sums = F.arrow_udf(add_up, "count_sum long, n_best long")("same", "same_times")
    both = aligned.withColumn("sums", sums).join(others, "row", "left")
    return both.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *[
        (F.col(f"sums.{c}") + F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how usual their links are in the corpus."""
    return align_tokens(documents(spark, tables_dir, "doc_id", "text"), tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_folder),
                        tokenizer_path("piece_bpe_32k.model", tokenizer_folder))
