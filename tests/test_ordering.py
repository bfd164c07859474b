"""Dense positions and running totals against plain Python, with a hot group and copies."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cardiowatch.operators.ordering import global_positions, running_totals


def _rows():
    rnd = random.Random(5)
    rows = [("hot", rnd.randrange(10_000), i) for i in range(3000)]
    rows += [("cold", rnd.randrange(100), 10_000 + i) for i in range(40)]
    rows += [(None, 7, 20_000 + i) for i in range(5)]
    rows += [("copy", 1, 30_000)] * 200  # identical rows of one key
    return rows


def test_global_positions_per_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k int, id int")
    got = global_positions(df, [F.col("k"), F.col("id")], group_by=["g"], out="pos", num_partitions=6).collect()
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["k"], r["id"], r["pos"]))
    for g, items in by_group.items():
        items.sort(key=lambda t: t[2])
        assert [p for _, _, p in items] == list(range(1, len(items) + 1)), g
        keys = [(k, i) for k, i, _ in items]
        assert keys == sorted(keys), g
    assert len(got) == len(rows)


def test_global_positions_descending_without_groups(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(500)], "k int, id int")
    got = global_positions(df, [F.col("k").desc(), F.col("id").asc()], out="pos", num_partitions=5).collect()
    ordered = sorted(got, key=lambda r: r["pos"])
    assert [(r["k"], r["id"]) for r in ordered] == sorted(((k, i) for k, i in ((r["k"], r["id"]) for r in got)),
                                                       key=lambda t: (-t[0], t[1]))


def test_running_totals(spark):
    data = [("a", v, w) for v, w in [(1.0, 2), (2.0, 1), (3.0, 5), (4.0, 1)]] + [("b", 10.0, 3), ("b", 5.0, 4)]
    df = spark.createDataFrame(data, "g string, v double, w long")
    got = {(r["g"], r["v"]): r["cum"] for r in running_totals(df, [F.col("v")], "w", group_by=["g"], out="cum", num_partitions=3).collect()}
    assert got == {("a", 1.0): 2, ("a", 2.0): 3, ("a", 3.0): 8, ("a", 4.0): 9, ("b", 5.0): 4, ("b", 10.0): 7}
