"""Constant tables inside expressions, and models that need them to be large."""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.lookup import look_up, search
from cardiowatch.operators.scoring import LogisticModel, score
from cardiowatch.streaming.jobs import score_by_release


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 51, 64, 1000])
def test_lookups_at_every_size(spark, size):
    rng = random.Random(size)
    table = {name: i / 7 for i, name in enumerate({rng.choice("aZé日🙂\"\\") + str(rng.randrange(10**6)) for _ in range(size)})}
    keys = [*table, None, "", "a", "zzz", "🙂"]
    found = spark.createDataFrame([(k,) for k in keys], "k string").select(look_up(F.col("k"), table).alias("v"))
    assert [r.v for r in found.collect()] == [table.get(k) for k in keys]


def test_search_counts_what_is_not_above(spark):
    values = sorted(random.Random(1).choices(range(50), k=77))
    df = spark.range(-1, 55).withColumn("n", search(F.col("id"), values, "bigint"))
    assert all(r.n == bisect_right(values, r.id) for r in df.collect())


def model(version: str, rng: random.Random, levels: list[str]) -> LogisticModel:
    m = LogisticModel(version=version, intercept=rng.uniform(-1, 1))
    for f in S.NUMERIC_FEATURES:
        m.numeric_fill[f], m.center[f], m.spread[f], m.numeric_weight[f] = (rng.uniform(1, 3) for _ in range(4))
    for f in S.CATEGORICAL_FEATURES:
        m.categorical_fill[f] = rng.choice(levels)
        m.level_weight[f] = {level: rng.uniform(-2, 2) for level in levels}
    return m


def plain_probability(m: LogisticModel, row) -> float:
    z = m.intercept
    for f in S.NUMERIC_FEATURES:
        x = m.numeric_fill[f] if row[f] is None or math.isnan(row[f]) else row[f]
        z += m.numeric_weight[f] * (x - m.center[f]) / m.spread[f]
    for f in S.CATEGORICAL_FEATURES:
        z += m.level_weight[f].get(m.categorical_fill[f] if row[f] is None else row[f], 0.0)
    return 1 / (1 + math.exp(-z))


def records(spark, levels: list[str], n: int = 300):
    rng = random.Random(4)
    rows = [(i, *(rng.choice([None, 0.0, float("nan"), rng.uniform(0, 9)]) for _ in S.NUMERIC_FEATURES),
             *(rng.choice([None, "unseen", *levels]) for _ in S.CATEGORICAL_FEATURES)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in S.NUMERIC_FEATURES)
                                 + ", " + ", ".join(f"{f} string" for f in S.CATEGORICAL_FEATURES))


def test_a_thousand_releases(spark):
    rng = random.Random(3)
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    models = {f"m{i}": model(f"m{i}", rng, ["M", "F", "Up"]) for i in range(1000)}
    micros = int(start.timestamp()) * 10**6
    releases = [(micros + i * 3600 * 10**6, f"m{i}") for i in range(1000)] + [(micros + 1001 * 3600 * 10**6, "without parameters")]
    at = F.lit(start - timedelta(hours=2)) + F.make_interval(hours=F.col("id").cast("int") * 4)
    rows = score_by_release(records(spark, ["M", "F", "Up"]).withColumn("kafka_timestamp", at), releases, models).collect()
    assert [r.model_version for r in rows[:3]] == [None, "m2", "m6"]
    assert rows[0].prediction is None and rows[0].probability is None
    assert rows[299].model_version == "without parameters" and rows[299].prediction_label is None
    for r in rows[1:250]:
        assert r.probability == pytest.approx(plain_probability(models[r.model_version], r), abs=1e-12)


def test_two_hundred_thousand_levels(spark):
    levels = [f"clinic {i}" for i in range(200_000)]
    m = model("wide", random.Random(6), ["M"])
    m.level_weight["Sex"] = {level: i / 1e5 - 1 for i, level in enumerate(levels)}
    for r in score(records(spark, levels), m).collect():
        assert r.probability == pytest.approx(plain_probability(m, r), abs=1e-12)
