"""Dense 1-based positions under a total order, without a single-task window.

A ``row_number()`` window with no partition (or partitioned by a key that may
hold a third of the rows) funnels all those rows through one task.  Here the
rows are range-partitioned on (group, order) instead, so Spark's sampled range
bounds spread even a hot group over many tasks.  Each task numbers its rows
locally; a tiny per-task count table turns the local numbers into positions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiowatch.session import materialize


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ranged(df: DataFrame, order_by: list, group_by: list[str], n: int, purpose: str) -> DataFrame:
    """Range-partition on (group, order, salt), number rows per task, write once, read back."""
    keys = [F.col(g).asc_nulls_first() for g in group_by] + [_as_col(c) for c in order_by]
    staged = df.withColumn("_salt", F.rand(17)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            staged.repartitionByRange(n, *keys, F.col("_salt"))
            .sortWithinPartitions(*keys, F.col("_salt"))
            .withColumn("_task", F.spark_partition_id())
            .withColumn("_seq", F.monotonically_increasing_id())
            .drop("_salt")
        )
        return materialize(ranged, purpose)
    finally:
        staged.unpersist()


def global_positions(
    df: DataFrame,
    order_by: list,
    group_by: list[str] | None = None,
    out: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the row's 1-based position within its group under ``order_by``.

    ``order_by`` holds sort columns or sort expressions (``F.desc_nulls_last``
    ...) and must be a total order up to identical rows.  ``group_by`` names
    grouping columns; numbering restarts in every group.  Positions are the same
    for any input partitioning.
    """
    group_by = list(group_by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, order_by, group_by, n, "positions")
    per_task = ranged.groupBy("_task", *group_by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    renamed = per_task.select(
        F.col("_task").alias("_p_task"),
        *[F.col(g).alias(f"_p_group{i}") for i, g in enumerate(group_by)],
        "_first",
        "_before",
    )
    if not group_by:
        # One row per task: bounded by the partition count, safe to broadcast.
        renamed = F.broadcast(renamed)
    # Null group values are matched null-safely so they keep their rows.
    cond = [F.col("_task") == F.col("_p_task")] + [
        F.col(g).eqNullSafe(F.col(f"_p_group{i}")) for i, g in enumerate(group_by)
    ]
    joined = ranged.join(renamed, cond, "inner")
    return joined.withColumn(out, F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).drop(
        "_task", "_seq", "_first", "_before", "_p_task", *[f"_p_group{i}" for i in range(len(group_by))]
    )


def running_totals(
    df: DataFrame,
    order_by: list,
    weight: str,
    group_by: list[str] | None = None,
    out: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the row and every row before it in its group.

    Same layout as :func:`global_positions`: rows are range-partitioned on
    (group, order) and written once; each task sums its own rows in order and
    a per-task total table supplies what earlier tasks hold.
    """
    group_by = list(group_by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, order_by, group_by, n, "running-totals")
    in_task = Window.partitionBy("_task", *group_by).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(in_task))
    per_task = ranged.groupBy("_task", *group_by).agg(F.sum(weight).alias("_task_total"))
    earlier = Window.partitionBy(*group_by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_task_total").over(earlier), F.lit(0))).select(
        F.col("_task").alias("_p_task"), *[F.col(g).alias(f"_p_group{i}") for i, g in enumerate(group_by)], "_before"
    )
    if not group_by:
        per_task = F.broadcast(per_task)
    cond = [F.col("_task") == F.col("_p_task")] + [
        F.col(g).eqNullSafe(F.col(f"_p_group{i}")) for i, g in enumerate(group_by)
    ]
    joined = local.join(per_task, cond, "inner")
    return joined.withColumn(out, F.col("_before") + F.col("_local")).drop(
        "_task", "_seq", "_local", "_before", "_p_task", *[f"_p_group{i}" for i in range(len(group_by))]
    )
