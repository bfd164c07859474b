"""Language identification is measured on documents that the profiles have not seen."""

from __future__ import annotations

import os

from cardiowatch.llm.language_id import document_languages, identify_languages, language_profiles


def test_held_out_accuracy(spark, tables_dir):
    folder = os.path.join(os.path.dirname(tables_dir), "sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, folder).collect()]
    assert len(rows) == len(known)
    unseen = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out]
    assert len(unseen) > 250 and sum(unseen) / len(unseen) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"),
                                      ("?", "xx"), ("no label", None)], "text string, lang string")
    profiles = language_profiles(labelled)
    assert sorted(profiles) == ["de", "en"]
    texts = [None, "", "123 !", "the dog", "THE DOG", "und der Hund " * 20000, "日本語"]
    df = spark.createDataFrame([(t, "old") for t in texts], "text string, language string")
    got = [(r.language.lang, r.language.score) for r in identify_languages(df, profiles).collect()]
    assert [g[0] for g in got[:6]] == ["und", "und", "und", "en", "en", "de"] and got[0][1] == 0
    assert got[6][1] < 0.2
    assert {r.language.lang for r in identify_languages(df, {}).collect()} == {"und"}
    assert language_profiles(labelled.limit(0)) == {}
