"""Passages copied into other texts are found, and nothing else."""

from __future__ import annotations

import random

import numpy as np

from cardiowatch.llm.passage_dedup import documents_with_repeats, remove_spans, repeated_passages, repeats


def test_copied_passages(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    prose = lambda n: "".join(word() + rng.choice([" "] * 7 + [", ", ". ", ".\n"]) for _ in range(n))
    passages = [prose(70) for _ in range(5)]
    docs, planted = [], {}
    for i in range(80):
        text = prose(rng.randint(5, 200))
        if i % 2:
            passage = passages[i % 5]
            planted[i] = (len(text), len(text) + len(passage), i % 5)
            text += passage + prose(20)
        docs.append((i, text))
    docs += [(100, None), (101, ""), (102, docs[0][1]), (103, "so it is, " * 20000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as unit", "2 as hash")
    found = {r.doc: r.repeated for r in repeated_passages(df).collect()}
    first = {}
    for i, (start, stop, passage) in planted.items():
        if first.setdefault(passage, i) == i:
            assert i not in found
        else:
            (span,) = found.pop(i)
            assert start - 1 <= span.start and span.stop <= stop + 1 and span.stop - span.start > (stop - start) / 2
    assert sorted(found) == [102, 103]
    joined = df.join(repeated_passages(df).withColumnRenamed("doc", "doc_id"), "doc_id", "left")
    left = {r.doc_id: r.left for r in joined.select("doc_id", remove_spans(joined.text, joined.repeated).alias("left")).collect()}
    assert left[0] == docs[0][1] and left[100] is None and len(left[102].strip(".\n, ")) < 60
    assert repeated_passages(df.limit(0)).count() == 0


def test_passages_of_51_words_without_aligned_punctuation(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    docs, planted = [], {}
    for i in range(0, 300, 2):
        passage = [word() for _ in range(51)]
        for doc, mark in ((i, " "), (i + 1, rng.choice([" ", ", "]))):
            before, after = (" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(2))
            docs.append((doc, f"{before} {mark.join(passage)} {after}"))
            planted[doc] = (len(before) + 1, len(docs[-1][1]) - len(after) - 1)
    found = {r.doc: r.repeated for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sorted(found) == list(range(1, 300, 2))
    for doc, spans in found.items():
        (span,), (start, stop) = spans, planted[doc]
        assert start <= span.start and span.stop <= stop and span.stop - span.start >= (stop - start) * 0.7


def test_short_passages_of_whole_sentences(spark):
    rng = random.Random(10)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n)) + "."
    docs = []
    for i in range(0, 100, 2):
        passage = f"{prose(12)} {prose(12)}"
        docs += [(doc, f"{prose(30)} {passage} {prose(30)}") for doc in (i, i + 1)]
    found = {r.doc: r.repeated for r in repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sorted(found) == list(range(1, 100, 2)) and all(s.stop - s.start == 24 * 6 for (s,) in found.values())


def test_texts_are_cut_once(spark, capsys):
    repeated_passages(spark.createDataFrame([(1, "a")], "doc_id long, text string")).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_repeats_among_texts_cut_together():
    doc, word, hashes = np.array([[5, 3, 3, 3, 4, 9], [0, 7, 2, 2, 0, 1], [1, 1, 1, 1, 2, 2]])
    assert (repeats(doc, word, hashes) > 0).tolist() == [True, True, False, False, False, True]
    assert len(repeats(*np.zeros((3, 0), np.int64))) == 0


def test_documents_table(spark, odd_dir):
    rows = documents_with_repeats(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert any(r.n_repeated for r in rows) and all(bool(r.spans) == (r.n_repeated > 0) for r in rows)
