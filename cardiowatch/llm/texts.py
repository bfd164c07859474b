"""Helpers shared by the text operators: tokenizer files, Arrow text batches, word hashes, row identity."""

from __future__ import annotations

import functools
import os
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class RecentCache(dict):
    """A dictionary that computes missing values and keeps those used lately.

    It holds at most ``entries`` values and as many of the generation before;
    what neither generation was asked for is forgotten.
    """

    def __init__(self, compute: Callable, entries: int):
        super().__init__()
        self.compute = compute
        self.entries = entries
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.remember(key, value)
        return value

    def remember(self, key, value) -> None:
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value


_kept: dict = {}


def kept_in_worker(key: tuple, make: Callable):
    """What ``make`` returns for ``key``, made once per Python worker so that its caches serve every batch.

    Spark reuses workers for later jobs.  A worker keeps only the object asked for
    last, so the caches of one operator do not fill memory while the next one runs.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def slices(texts: list[str | None], chars: int = 250_000) -> Iterator[list[str]]:
    """Consecutive groups of texts of about ``chars`` characters; null becomes empty, longer texts stay whole."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def text_udf(convert: Callable[[list[str | None]], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function that hands ``convert`` the texts of one Arrow batch at a time.

    Spark computes a deterministic column again for each filter on it, in a further
    Python worker for every task.  This one is marked so that it is computed once.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield convert(batch.to_pylist())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()


#: Spark's setting for the rows that Python gets at a time, and its value for texts.
#: The default of 10,000 long texts takes several copies of some 50 MB in every task.
BATCH_ROWS, TEXTS_IN_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; their session hands them to Python in small batches, unless it has a batch size of its own."""
    conf = docs.sparkSession.conf
    if conf.get(BATCH_ROWS, None) is None:
        conf.set(BATCH_ROWS, TEXTS_IN_BATCH)
    return docs


#: Multiplier of the word hashes, odd and so invertible.
ODD = 0x9E3779B97F4A7C15


@functools.cache
def letter_codes() -> np.ndarray:
    """A number for every code point: the same for both cases of a letter, 0 for what is no part of a word."""
    lower = (ord(c.lower()[0]) if c.isalnum() or c == "_" else 0 for c in map(chr, range(sys.maxunicode + 1)))
    codes = np.fromiter(lower, np.uint64, sys.maxunicode + 1) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def hashed_words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a text, given as code points, start and stop, and their hashes.

    Hashes are polynomials of the letters, whatever their case.
    """
    codes = letter_codes()[points]
    starts, stops = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False)).reshape(-1, 2).T
    power, inverse = (np.cumprod(np.full(len(codes), n, np.uint64)) for n in (ODD, pow(ODD, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power)])
    return starts, stops, (sums[stops] - sums[starts]) * inverse[starts]


def text_identity(text: str = "text") -> Column:
    """A 128-bit digest of a text, equal for equal texts and null for null."""
    return F.unhex(F.md5(F.col(text)))


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table of a folder, with only the named columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)


#: Rows up to which a counted table is sent whole to every executor.
BROADCAST_ROWS = 200_000


def sized(table: DataFrame) -> DataFrame:
    """Mark a written table of short rows for broadcast if its count allows it; otherwise joins shuffle it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
