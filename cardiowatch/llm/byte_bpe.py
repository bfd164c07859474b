"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts become one array of code points, and each code point a small class.  A
pre-token boundary depends on the class and on what came before, which eight
states describe; a class is therefore a function from state to state.  Such
functions compose associatively, so blocks of code points are summarised side by
side, the summaries are scanned, and all boundaries follow at once, with no
regular expression and no loop over single characters.  The slices between boundaries
go through a cache of merged pre-tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.texts import (
    RecentCache,
    documents,
    in_small_batches,
    kept_in_worker,
    read_bytes,
    slices,
    text_udf,
    tokenizer_path,
)

#: Classes of code points.  White space that is the last before other text is a
#: class of its own, and so is an apostrophe that may open 's 't 'm 'd (one more
#: letter) or 're 've 'll (two more).
LETTER, NUMBER, OTHER, SPACE_RUN, GLUE_SPACE, LAST_SPACE, SHORT_1, SHORT_2, TEXT_END, FILL = range(10)
#: States: what the code point before belongs to.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_GLUE, IN_SPACES, TWO_MORE, ONE_MORE = range(8)
N_STATES = 8
BLOCK = 256
#: Bytes from which a pre-token is merged through a heap.
LONG_PIECE = 64
#: Merged pre-tokens a worker keeps per generation of its cache.
CACHE_ENTRIES = 100_000
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """By class and state before: the state after, and whether a pre-token starts here."""
    after = np.zeros((10, N_STATES), np.uint8)
    starts = np.ones((10, N_STATES), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SPACE_RUN, IN_SPACES),
                        (GLUE_SPACE, AFTER_GLUE), (LAST_SPACE, CLOSED), (SHORT_1, ONE_MORE), (SHORT_2, TWO_MORE),
                        (TEXT_END, CLOSED)):
        after[kind] = state
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        starts[kind, [state, AFTER_GLUE]] = False
    starts[SPACE_RUN, IN_SPACES] = False
    for kind in (SHORT_1, SHORT_2):  # inside punctuation an apostrophe is punctuation
        after[kind, [IN_OTHER, AFTER_GLUE]] = IN_OTHER
        starts[kind, [IN_OTHER, AFTER_GLUE]] = False
    after[LETTER, [TWO_MORE, ONE_MORE]] = [ONE_MORE, CLOSED]
    starts[LETTER, [TWO_MORE, ONE_MORE]] = False
    after[FILL] = range(N_STATES)
    return after, starts


def compositions(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct functions that sequences of classes can make, and which one two of them make together.

    The first functions are those of the single classes, in their order.
    """
    functions = [tuple(row) for row in after.tolist()]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows while it is read
        for g in after.tolist():
            made = tuple(g[s] for s in f)
            if made not in known:
                known[made] = len(functions)
                functions.append(made)
    table = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.intp)
    return np.array(functions, np.intp), table


AFTER, STARTS = transitions()
FUNCTIONS, COMPOSED = compositions(AFTER)
_plain_classes: list[np.ndarray] = []


def plain_classes() -> np.ndarray:
    """Letter, number, white space or other, by code point, from Python's Unicode tables."""
    if not _plain_classes:
        first = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
                          for c in range(0x110000)], np.uint8)
        first[WHITE_SPACE] = SPACE_RUN
        _plain_classes.append(first)
    return _plain_classes[0]


def classify(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every code point; ``ends`` are the positions that separate texts."""
    kinds = plain_classes()[points]
    kinds[ends] = TEXT_END
    following = np.append(kinds[1:], TEXT_END)
    last = (kinds == SPACE_RUN) & (following != SPACE_RUN) & (following != TEXT_END)
    kinds[last] = np.where(points[last] == 32, GLUE_SPACE, LAST_SPACE)
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        padded = np.append(points, [0, 0])
        one, two = padded[marks + 1], padded[marks + 2]
        of = lambda letters: np.isin(one, [ord(c) for c in letters])
        kinds[marks[of("stmd")]] = SHORT_1
        kinds[marks[(of("rv") & (two == ord("e"))) | (of("l") & (two == ord("l")))]] = SHORT_2
    return kinds


def token_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, by a scan over composed transition functions."""
    n = len(kinds)
    blocks = np.full(-(-n // BLOCK) * BLOCK, FILL, np.uint8)
    blocks[:n] = kinds
    columns = np.ascontiguousarray(blocks.reshape(-1, BLOCK).T).astype(np.intp)
    table, width = COMPOSED.ravel(), len(COMPOSED)
    # within each block: the function of everything before a code point
    before = np.empty_like(columns)
    through = np.full(columns.shape[1], FILL)
    for i, column in enumerate(columns):
        before[i] = through
        through = table.take(through * width + column)
    # inclusive scan over blocks: after each step, through[i] covers twice as many blocks that end with i
    step = 1
    while step < len(through):
        through = np.concatenate([through[:step], table.take(through[:-step] * width + through[step:])])
        step *= 2
    entered = np.append(CLOSED, FUNCTIONS[through[:-1], CLOSED])
    state = FUNCTIONS.ravel().take(before * N_STATES + entered)
    return STARTS.ravel().take(columns * N_STATES + state).T.ravel()[:n]


def pre_tokens(texts: list[str]) -> Iterator[list[str]]:
    """The pre-tokens of each text, in order; joined they are the text."""
    joined = "\0".join(texts) + "\0"
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.flatnonzero(token_starts(classify(points, ends)))
    cuts = np.searchsorted(starts, ends).tolist()
    starts = starts.tolist()
    before = 0
    for cut in cuts:
        yield [joined[a:b] for a, b in zip(starts[before:cut], starts[before + 1:cut + 1])]
        before = cut + 1


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring parts, lowest rank first and leftmost among equals, until none can merge."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return merge_long(piece, ranks)
    cuts = list(range(len(piece) + 1))
    never = len(ranks)
    pairs = [ranks.get(piece[i:i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < never:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(piece[cuts[i]:cuts[i + 2]], never)
        if i:
            pairs[i - 1] = ranks.get(piece[cuts[i - 1]:cuts[i + 1]], never)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a heap, whose cost stays near linear for pieces of any length."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it is merged into the one before
    previous = list(range(-1, n - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if middle in (0, n) or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[start], end[middle] = stop, 0
        if stop < n:
            previous[stop] = start
        for first in (start, previous[start]):
            if first >= 0 and end[first] < n:
                last = end[end[first]]
                if (rank := ranks.get(piece[first:last])) is not None:
                    heapq.heappush(heap, (rank, first, last))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class ByteBpe:
    """Encoder and decoder for one table of merge ranks (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.cache = RecentCache(self.merge, CACHE_ENTRIES)

    def merge(self, piece: str) -> bytes:
        return np.array(merge_pairs(piece.encode("utf-8", "surrogatepass"), self.ranks), "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, packed as little-endian 32-bit integers."""
        for group in slices(texts):
            for pieces in pre_tokens(group):
                yield b"".join(map(self.cache.__getitem__, pieces))

    def token_bytes(self, packed: bytes) -> list[bytes]:
        return list(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(self.token_bytes(packed))


def shared_codec(rank_file: bytes) -> ByteBpe:
    return kept_in_worker(("byte BPE", hash(rank_file)), lambda: ByteBpe(rank_file))


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", into: str = "token_ids",
                 offsets: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as an array column.

    ``offsets`` names an optional second column with the byte offset in the
    UTF-8 text at which each token ends.  Null texts encode like empty ones, to
    no ids.  All rows and other columns stay; equally named columns are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_file))

    def convert(texts: list[str | None]) -> pa.Array:
        codec = shared_codec(shared.value)
        packed = list(codec.encode(texts))
        lengths = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int32)
        columns = [pa.ListArray.from_arrays(lengths, ids)]
        if offsets:
            ends = [np.cumsum([len(t) for t in codec.token_bytes(p)], dtype=np.int64) for p in packed]
            columns.append(pa.ListArray.from_arrays(lengths, np.concatenate([np.zeros(0, np.int64), *ends])))
        return pa.StructArray.from_arrays(columns, names=["ids", "ends"][:len(columns)])

    encoded = text_udf(convert, "ids array<int>" + (", ends array<long>" if offsets else ""))(F.col(text))
    work = in_small_batches(docs).withColumn("_encoded", encoded).withColumn(into, F.col("_encoded.ids"))
    if offsets:
        work = work.withColumn(offsets, F.col("_encoded.ends"))
    return work.drop("_encoded")


def decode_texts(docs: DataFrame, rank_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in column ``ids`` stand for; null ids decode to null."""
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_file))

    def convert(rows: list[list[int] | None]) -> pa.Array:
        tokens = shared_codec(shared.value).tokens
        return pa.array([None if r is None else b"".join(map(tokens.__getitem__, r)) for r in rows], pa.binary())

    return docs.withColumn(into, text_udf(convert, "binary")(F.col(ids)))


def encoding_digests(docs: DataFrame, rank_file: str, text: str = "text", into: str = "encoding") -> DataFrame:
    """Add a struct with the token count and the digests of a text's ids and of what they decode to.

    It encodes and decodes in one pass, so neither ids nor decoded bytes travel
    between processes.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(rank_file))

    def convert(texts: list[str | None]) -> pa.Array:
        codec = shared_codec(shared.value)
        counts, ids, decoded = [], [], []
        for packed in codec.encode(texts):
            counts.append(len(packed) // 4)
            ids.append(hashlib.sha256(packed).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(packed)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    returns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.withColumn(into, text_udf(convert, returns)(F.col(text)))


def encoded_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    encoded = encoding_digests(docs, rank_file or tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "encoding.*")
