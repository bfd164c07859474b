"""Line deduplication is compared with counting lines in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cardiowatch.llm.line_dedup import documents_without_common_lines, keep_bitmaps, keep_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def plain(docs, min_documents, keep_first, min_chars=1):
    places = defaultdict(set)
    for doc, text in set(docs):
        for i, line in enumerate((text or "").split("\n")):
            if len(key(line)) >= min_chars:
                places[key(line)].add((doc, text, i))
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for i, line in enumerate(lines):
            at = places.get(key(line), set())
            first = min(at, key=lambda p: (p[0], p[2]), default=None)
            common = len({p[:2] for p in at}) >= min_documents
            if not common or keep_first and first == (doc, text, i):
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def result(df):
    return [(r.doc_id, r.lines.n_lines, r.lines.n_dropped, r.text or "") for r in df.collect()]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    pool = ["Same line", " same LINE\t", "ÉTÉ", "été", "a", "", "  ", "x\x0b", *[f"own {i}" for i in range(60)]]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(150)]
    return rows + [(500, None), (501, ""), (502, "\n\n"), rows[3], (503, "long line " * 20000), (504, "same line\n" * 3000)]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("min_documents", [2, 10])
def test_matches_counting(spark, docs, keep_first, min_documents):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7).selectExpr("*", "1 as keep", "2 as doc")
    got = keep_lines(df, keep_bitmaps(df, keep_first=keep_first, min_documents=min_documents))
    assert sorted(result(got)) == sorted(plain(docs, min_documents, keep_first))
    assert got.columns == ["doc_id", "text", "keep", "doc", "lines"]


def test_nulls_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a\nb"), (1, "A")], "doc_id long, text string")
    got = keep_lines(df, keep_bitmaps(df, min_documents=3, keep_first=False))
    assert sorted(r.text for r in got.collect()) == ["", "", "b"]
    assert keep_lines(df.limit(0), keep_bitmaps(df.limit(0))).count() == 0


def test_documents_table(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in plain(docs, 10, False)]
    assert sorted(map(tuple, documents_without_common_lines(spark, odd_dir).collect())) == sorted(want)
