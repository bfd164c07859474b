"""Collocations are compared with counting all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardiowatch.llm import collocations as C


def pieces(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n\x0b\x0c\r]", text)]


def plain(docs, min_count, top, max_words=5):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        for words in pieces(text):
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    longer = Counter()
    for (lang, phrase), n in counts.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                longer[lang, phrase[i:i + size]] = max(longer[lang, phrase[i:i + size]], n)
    found = []
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and a >= min_count and longer[lang, phrase] < a:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    rows, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    words = ["New", "york", "a", "ÉTÉ", "été", "of", "the", "x\xa0y", "▁", "日本", *(f"w{i}" for i in range(30))]
    texts = ["".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " a a a "]) for w in rng.choices(words, k=rng.randint(1, 60)))
             for _ in range(400)]
    rows = [(t, rng.choice(["en", "en", "fr", None])) for t in texts]
    return rows + [(None, "en"), ("", None), (" \t\n.,", "none"), ("alone", "one"), rows[0], rows[0],
                   ("New York of the w1 " * 3000, "en"), ("new york city, " * 3000, "long")]


def test_equals_plain_counting(spark, docs, monkeypatch):
    df = spark.createDataFrame(docs, "text string, lang string").withColumn("phrase", C.F.lit("clashing")).repartition(5)
    for min_count, top in ((10, 2000), (3, 7)):
        got = sorted(map(tuple, C.collocations(df, min_count=min_count, top=top).collect()))
        assert got == sorted(plain(docs, min_count, top))
        assert len(got) > 20


def test_products_beyond_64_bits(spark):
    many = 4 * 10**12
    counts = [("en", "", 10**13), ("en", "a", many), ("en", "b", many), ("en", "a b", many - 1)]
    row = C.strongest(spark.createDataFrame(counts, "lang string, phrase string, n long"), 10).first()
    assert row.score == 1000 * (many - 1) * 10**13 // many**2


def test_summaries_keep_every_frequent_phrase():
    rng = np.random.default_rng(1)
    frequent = np.arange(20, dtype=np.uint64)
    stream = np.concatenate([np.repeat(frequent, 50), rng.integers(100, 10**9, 20000).astype(np.uint64)])
    rng.shuffle(stream)
    merged = C.Summary()
    for part in np.split(stream, 100):
        merged.add(part, np.ones(len(part), np.int64))
        merged.shrink(len(stream) // 50 + 1, 50)
    assert set(frequent) <= set(merged.hashes[merged.counts + merged.lost >= 50])
    assert 0 < merged.lost < 50 and len(merged.hashes) <= len(stream) // 50 + 1


def test_very_long_texts_are_cut_between_pieces(monkeypatch):
    text = "a b, c d\n" * 50 + "x" * 200 + ". end"
    monkeypatch.setattr(C, "PARTS", re.compile(r"[\s\S]{0,40}[.,\n]|[^.,\n]+"))
    monkeypatch.setattr(C, "SLICE_CHARS", 40)
    batch = C.pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    parts = [p for _, group in C.grouped([batch]) for p in group]
    assert "".join(parts) == text and len(parts) > 10
    assert [w for p in parts for piece in pieces(p) for w in piece] == [w for piece in pieces(text) for w in piece]


def test_a_task_hands_on_each_phrase_once(monkeypatch):
    monkeypatch.setattr(C, "SLICE_CHARS", 10)
    batches = [C.pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": ["one two one two"] * 3})] * 4
    every = np.full(C.FILTER_BITS // 8, 255, np.uint8)
    rows = [tuple(r.values()) for b in C.counted_phrases(iter(batches), every, 2) for r in b.to_pylist()]
    assert sorted(rows) == [("en", "", 48), ("en", "one", 24), ("en", "one two", 24), ("en", "two", 24), ("en", "two one", 12)]


def test_full_tasks_keep_common_phrases(monkeypatch):
    monkeypatch.setattr(C, "SLICE_CHARS", 10)
    monkeypatch.setattr(C, "HELD_NAMES", 20)
    texts = [f"common common rare{i}" for i in range(100)]
    every = np.full(C.FILTER_BITS // 8, 255, np.uint8)
    batch = C.pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "text": texts})
    rows = [r for b in C.counted_phrases(iter([batch]), every, 1) for r in b.to_pylist()]
    assert [r["n"] for r in rows if r["phrase"] == "common"] == [200]
    assert sorted(r["phrase"] for r in rows) == sorted(["", "common", *(f"rare{i}" for i in range(100))])


def test_counted_rows_do_not_grow_with_the_splits_of_the_input(spark):
    texts = spark.range(400).selectExpr("'en' as lang", "'one two one two' as text").repartition(40)
    every = np.full(C.FILTER_BITS // 8, 255, np.uint8)
    rows = C.partial_counts(texts, every, 2, 1600).collect()
    assert len(rows) <= 5 * spark.sparkContext.defaultParallelism
    assert sum(r.n for r in rows if r.phrase == "one two") == 800


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
