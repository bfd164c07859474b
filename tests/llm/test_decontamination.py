"""Contamination is compared with a word-by-word search over small texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cardiowatch.llm.decontamination import contaminated_documents, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(docs, items, span=10):
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - span, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + span]), set()).add(item)
    sizes = {len(k) for k in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (k := tuple(w[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(x) for x in windows[k] if x is not None}
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def result(df):
    return [(r.doc_id, r.contamination.n_words, r.contamination.n_hit, list(r.contamination["items"])) for r in df.collect()]


def by_row(rows):
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def texts():
    """Random texts over few words, so that spans overlap and repeat; items of 1 to 30 words."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "c1", "ñandú", "Äx", "don't"]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, make(rng.choice([7, 9, 10, 11, 14, 30]))) for i in range(30)]
    items += [(None, make(12)), (90, ""), (91, None), (92, "?!"), (93, items[0][1]), (94, "unique"), (10, make(10))]
    docs = []
    for i in range(60):
        planted = rng.choice([t for _, t in items if t])
        docs.append((i, f"{make(rng.randint(0, 40))}. {planted.upper()}\n{make(5)}"))
    docs += [(100, None), (101, ""), (102, "..."), (None, docs[0][1]), docs[1], docs[1], (103, "a " * 3000), (104, "so unique!")]
    return docs, items


def test_matches_search(spark, texts):
    docs, items = texts
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as words", "2 as fingerprints", "3 as item")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert by_row(result(contamination(df, bench))) == by_row(search(docs, items))


def test_shuffled_joins_give_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr("cardiowatch.llm.texts.BROADCAST_ROWS", -1)
    docs, items = texts
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert by_row(result(contamination(df, spark.createDataFrame(items, "item_id long, text string")))) == by_row(search(docs, items))


def test_empty_tables(spark, texts):
    docs, items = texts
    none = spark.createDataFrame([], "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert by_row(result(contamination(df, none))) == by_row((d, len(words(t)), 0, []) for d, t in docs)
    assert contamination(df.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_documents_table(spark, tables_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text").collect()]
    want = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in search(docs, items)]
    got = contaminated_documents(spark, tables_dir)
    assert by_row(map(tuple, got.collect())) == by_row(want)
    assert "Python" not in got._jdf.queryExecution().toString() and "Arrow" not in got._jdf.queryExecution().toString()
