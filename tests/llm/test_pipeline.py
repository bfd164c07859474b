"""The corpus pipeline drops what its stages are for and keeps clean documents."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from cardiowatch.llm.texts import BATCH_ROWS, text_udf


def test_stages(spark, tmp_path):
    rng = random.Random(12)
    vocabulary = ["the", "house", "of", "and", "garden", "river", "stone", "with", "light", "under", "morning", "people"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "ly"]) for _ in range(n))
    clean = [(i, prose(80), "en", "web", 0) for i in range(40)]
    item = prose(20)
    docs = clean + [
        (100, clean[0][1], "en", None, None), (101, clean[1][1] + " more", None, "web", 0),
        (102, f"{prose(40)} {item} {prose(40)}", "en", "web", 0), (103, "12 !! 34", "en", "web", 0), (104, None, None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "river")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(40))


def test_odd_and_empty_tables(spark, odd_dir, tmp_path):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_stay_if_none_has_a_label(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, "a text", None, None, None), (2, "12 !", None, None, None), (3, None, None, None, None)], schema)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_stages_take_texts_in_small_batches(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, "a text", "en", None, None)], schema)

    def largest_batch():
        corpus_pipeline.known_language(spark, docs, "")
        sizes = spark.range(3000).coalesce(1).mapInArrow(
            lambda batches: (b.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
        return max(r.n for r in sizes.collect())

    before = spark.conf.get(BATCH_ROWS, None)
    try:
        spark.conf.unset(BATCH_ROWS)
        assert largest_batch() == 1000
        spark.conf.set(BATCH_ROWS, 2000)  # a size that the session names itself stays
        assert largest_batch() == 2000
    finally:
        spark.conf.unset(BATCH_ROWS) if before is None else spark.conf.set(BATCH_ROWS, before)


def test_texts_go_to_python_once_if_filtered_by_the_result(spark):
    handed = spark.sparkContext.accumulator(0)

    def convert(texts):
        handed.add(len(texts))
        return pa.array([len(t) for t in texts], pa.int64())

    docs = spark.createDataFrame([("a",), ("ab",), ("abc",)], "text string")
    found = docs.withColumn("size", text_udf(convert, "long")("text")).where("size > 1").select("text", "size")
    assert sorted(map(tuple, found.collect())) == [("ab", 2), ("abc", 3)]
    assert handed.value == 3
