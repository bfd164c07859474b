"""Health of the message topic: gaps, late arrivals, lag against a store.

Offsets are dense numbers inside each topic partition, and one partition may
carry a large share of all messages.  Sequence questions ("what comes next",
"what was the latest so far") are therefore answered per block of
``block_size`` consecutive offsets: each block is numbered by its own task,
and a small table with one row per block links neighbouring blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiowatch.operators.messages import POSITION

DEFAULT_BLOCK = 1 << 20


def _block(offset: Column, block_size: int) -> Column:
    return F.floor(offset / F.lit(block_size)).cast("long")


def distinct_offsets(messages: DataFrame, block_size: int = DEFAULT_BLOCK, carry: list[str] | None = None) -> DataFrame:
    """One row per (partition, offset) with its ``_block``, clustered by block.

    Redeliveries of a position are identical, so any copy's ``carry`` columns
    stand for the position.  The data is shuffled once, by (partition, block);
    the de-duplication and the per-block windows that follow reuse that layout.
    """
    carry = carry or []
    staged = messages.select(*POSITION, *carry).withColumn("_block", _block(F.col("kafka_offset"), block_size))
    staged = staged.repartition("kafka_partition", "_block")
    grouped = staged.groupBy("kafka_partition", "_block", "kafka_offset")
    if not carry:
        return grouped.agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")
    return grouped.agg(*[F.first(c).alias(c) for c in carry])


def offset_gaps(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Runs of missing offsets strictly between two present offsets, per partition."""
    d = distinct_offsets(messages, block_size)
    in_block = Window.partitionBy("kafka_partition", "_block").orderBy("kafka_offset")
    d = d.withColumn("_next", F.lead("kafka_offset").over(in_block))
    inner = d.where(F.col("_next").isNotNull()).select("kafka_partition", "kafka_offset", "_next")
    # The last offset of a block continues at the first offset of the next non-empty block.
    firsts = d.groupBy("kafka_partition", "_block").agg(F.min("kafka_offset").alias("_first"))
    firsts = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy("kafka_partition").orderBy("_block"))
    ).drop("_first")
    lasts = d.where(F.col("_next").isNull()).select("kafka_partition", "_block", "kafka_offset")
    across = lasts.join(firsts, ["kafka_partition", "_block"]).select(
        "kafka_partition", "kafka_offset", F.col("_next_first").alias("_next")
    )
    pairs = inner.unionByName(across).where(F.col("_next") > F.col("kafka_offset") + 1)
    return pairs.select(
        "kafka_partition",
        (F.col("kafka_offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("kafka_offset") - 1).alias("missing"),
    )


def late_messages(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Messages whose time is earlier than the latest time at a lower offset."""
    d = distinct_offsets(messages, block_size, carry=["kafka_timestamp"])
    before = (
        Window.partitionBy("kafka_partition", "_block").orderBy("kafka_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_prev_in_block", F.max("kafka_timestamp").over(before))
    blocks = d.groupBy("kafka_partition", "_block").agg(F.max("kafka_timestamp").alias("_block_max"))
    earlier_blocks = (
        Window.partitionBy("kafka_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_prev_blocks", F.max("_block_max").over(earlier_blocks)).drop("_block_max")
    d = d.join(blocks, ["kafka_partition", "_block"])
    prev = F.greatest("_prev_in_block", "_prev_blocks")
    d = d.withColumn("previous_max", prev).where(F.col("kafka_timestamp") < F.col("previous_max"))
    micros = F.unix_micros("previous_max") - F.unix_micros("kafka_timestamp")
    return d.select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "previous_max",
        (micros / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def partition_floors(messages: DataFrame) -> dict[int, int]:
    """Smallest retained offset of each topic partition (one small row per partition)."""
    rows = messages.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("m")).collect()
    return {r["kafka_partition"]: r["m"] for r in rows if r["kafka_partition"] is not None}


def stored_positions(store: DataFrame, floors: dict[int, int] | None = None) -> DataFrame:
    """Distinct (partition, offset) keys held by a store.

    With ``floors`` only offsets at or above each partition's smallest retained
    offset are read; the range predicates reach the Parquet scan, so history
    older than the topic's retention is skipped.
    """
    keys = store.select(*POSITION).where(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull())
    if floors is not None:
        cond = F.lit(False)
        for p, m in sorted(floors.items()):
            cond = cond | ((F.col("kafka_partition") == p) & (F.col("kafka_offset") >= m))
        keys = keys.where(cond)
    return keys.distinct()


def unstored(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Topic positions the store does not hold, with their message time."""
    floors = partition_floors(messages)
    topic = messages.select(*POSITION, "kafka_timestamp").dropDuplicates(POSITION)
    return topic.join(stored_positions(store, floors), POSITION, "left_anti")


def consumer_lag(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Per partition: topic offset range, distinct messages, stored high-water mark, pending."""
    floors = partition_floors(messages)
    topic = messages.select(*POSITION, "kafka_timestamp")
    per_partition = topic.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("earliest_offset"),
        F.max("kafka_offset").alias("latest_offset"),
        F.count_distinct("kafka_offset").alias("messages"),
        F.max("kafka_timestamp").alias("latest_timestamp"),
    )
    pending = (
        topic.select(*POSITION).distinct()
        .join(stored_positions(store, floors), POSITION, "left_anti")
        .groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("pending"))
    )
    stored = (
        store.where(F.col("kafka_partition").isNotNull())
        .groupBy("kafka_partition").agg(F.max("kafka_offset").alias("stored_latest_offset"))
    )
    out = per_partition.join(stored, "kafka_partition", "left").join(pending, "kafka_partition", "left")
    return out.select(
        "kafka_partition", "earliest_offset", "latest_offset", "messages", "stored_latest_offset",
        F.coalesce("pending", F.lit(0)).alias("pending"), "latest_timestamp",
    )
