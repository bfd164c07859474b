"""Top products are compared with all products in plain integers."""

from __future__ import annotations

import math
import random

import pytest

from cardiowatch.llm.top_products import integer_vectors, most_similar_vectors, top_products


def all_products(rows, k=10):
    usable = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows
              if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in usable:
        if q % 100 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("copies", [0, 400])
def test_matches_all_products(spark, copies, monkeypatch):
    monkeypatch.setattr("cardiowatch.llm.top_products.QUERY_BLOCK", 4)
    rng = random.Random(copies)
    rows = [(i, [rng.gauss(0, 1 + i % 3) for _ in range(12)]) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(1000, 1000 + copies)]
    rows += [(2000, None), (2001, [None] * 12), (2002, [math.nan] * 12), (2003, [math.inf] * 12), (2004, []), rows[0], rows[100]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as v")
    vectors = integer_vectors(table, "vec_id", "embedding")
    got = top_products(vectors, vectors.where("id % 100 = 0"))
    assert sorted(map(tuple, got.collect())) == all_products(rows)


def test_large_components_take_part(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(450)]
    rows += [(i, [1e5 + i % 3, *rows[i - 400][1][1:]]) for i in range(500, 530)]
    rows += [(i, [rng.choice([1e5, -1e5]) + rng.random() for _ in range(6)]) for i in range(600, 640)]
    rows += [(700, [2e6, 1.0, 0.0, 0.0, 0.0, 0.0]), (701, [-2e6, 0.0, 0.0, 0.0, 0.0, 0.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = top_products(vectors, vectors.where("id % 100 = 0"))
    assert sorted(map(tuple, got.collect())) == all_products(rows)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(100, [1.0]), (7, [2.0])], "vec_id long, embedding array<float>")
    vectors = integer_vectors(table, "vec_id", "embedding")
    assert list(map(tuple, top_products(vectors, vectors.where("id = 100")).collect())) == [(100, 1, 7, 2 * 1024 * 1024)]
    assert top_products(vectors, vectors.where("id = 8")).count() == 0
    assert top_products(vectors.limit(0), vectors).count() == 0


def test_embeddings_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, most_similar_vectors(spark, odd_dir).collect())) == all_products(rows)
