"""Keyed, append-only stores that hold each record once (first write wins).

A record's key is its stream position (partition, offset) when both are known,
otherwise its (ingestion batch, position in batch).  The two kinds are tagged so
they never collide.  Inserting a batch is an anti-join against the stored keys
followed by an append: replaying a batch, or the whole topic after a lost
stream checkpoint, inserts nothing twice and never rewrites a stored row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators.ordering import global_positions
from cardiowatch.sources.tables import read_store

POSITION_KIND = "position"
BATCH_KIND = "batch"
KEY_COLUMNS = ["key_kind", "key_a", "key_b"]


def key_columns() -> dict[str, Column]:
    """``key_kind``, ``key_a`` and ``key_b`` of a stored or incoming record."""
    has_position = F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
    return {
        "key_kind": F.when(has_position, F.lit(POSITION_KIND)).otherwise(F.lit(BATCH_KIND)),
        "key_a": F.when(has_position, F.col("kafka_partition").cast("long")).otherwise(F.col("ingestion_batch_id")),
        "key_b": F.when(has_position, F.col("kafka_offset")).otherwise(F.col("batch_row_number")),
    }


def with_record_key(df: DataFrame) -> DataFrame:
    return df.withColumns(key_columns())


def duplicate_keys(store: DataFrame) -> DataFrame:
    """Keys held by two or more stored rows, with the ids of those rows.

    Keys are counted first; ids are gathered only for keys that repeat, so a
    healthy store ships nothing but counts.
    """
    keyed = with_record_key(store.select("record_id", *S.TRANSPORT_COLUMNS, "ingestion_batch_id", "batch_row_number"))
    keyed = keyed.select("record_id", *KEY_COLUMNS)
    repeated = keyed.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    ids = keyed.join(repeated.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi").groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("record_id")).alias("record_ids")
    )
    return repeated.join(ids, KEY_COLUMNS)


def add_ingest_audit(
    batch: DataFrame, batch_id: int, clock: Column | None = None, position_col: str = "batch_row_number"
) -> DataFrame:
    """Add ``ingestion_batch_id``, ``inserted_at`` and the 1-based batch position.

    Positions follow (partition, offset) and are assigned before any
    de-duplication; fields already present in ``batch`` are kept.
    """
    clock = F.current_timestamp() if clock is None else clock
    out = batch
    if "ingestion_batch_id" not in out.columns:
        out = out.withColumn("ingestion_batch_id", F.lit(batch_id).cast("long"))
    if "inserted_at" not in out.columns:
        out = out.withColumn("inserted_at", clock.cast("timestamp"))
    if position_col not in out.columns:
        order = [F.col("kafka_partition").asc_nulls_last(), F.col("kafka_offset").asc_nulls_last()]
        out = global_positions(out, order, out=position_col).withColumn(
            position_col, F.col(position_col).cast("long")
        )
    return out


def stored_keys(store: DataFrame) -> DataFrame:
    return with_record_key(
        store.select(*S.TRANSPORT_COLUMNS, "ingestion_batch_id", "batch_row_number")
    ).select(*KEY_COLUMNS).distinct()


@dataclass
class WriteCounts:
    received: int
    inserted: int
    matched: int
    duplicates: int


def write_accounting(batch: DataFrame, store: DataFrame) -> DataFrame:
    """One row: received, newly inserted and already present keys, and in-batch repeats."""
    keys = with_record_key(batch).select(*KEY_COLUMNS)
    per_key = keys.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    present = stored_keys(store).withColumn("_stored", F.lit(True))
    marked = per_key.join(present, KEY_COLUMNS, "left")
    return marked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("received"),
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
        F.count_if(F.col("_stored").isNotNull()).alias("matched"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicates"),
    )


def bounded_to(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows that could share a key with ``batch``.

    Position keys can only collide inside the batch's offset range of each
    partition (one small row per partition is collected to build the
    predicate); batch-kind keys are always kept.  The range predicates reach
    the Parquet scan, so stored history outside the batch's range is skipped.
    """
    ranges = (
        batch.where(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull())
        .groupBy("kafka_partition").agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"))
        .collect()
    )
    cond = F.col("kafka_partition").isNull() | F.col("kafka_offset").isNull()
    for r in ranges:
        cond = cond | (
            (F.col("kafka_partition") == r["kafka_partition"]) & F.col("kafka_offset").between(r["lo"], r["hi"])
        )
    return store.where(cond)


class KeyedStore:
    """An append-only Parquet store holding each record key once.

    ``base_paths`` are stores written earlier (read, never changed); new rows
    are appended below ``own_path``.  A batch is merged by anti-joining its
    keys against everything stored - restricted to the batch's offset range per
    partition, so the lookup does not scan all history - and appending the rest.
    Parquet appends commit atomically per job, so a retried batch either sees
    its earlier rows (and skips them) or none of them.  One writer per store.
    """

    def __init__(self, spark, schema, own_path: str, base_paths: list[str] | None = None):
        self.spark = spark
        self.schema = schema
        self.own_path = own_path
        self.base_paths = list(base_paths or [])

    def read(self) -> DataFrame:
        parts = [read_store(self.spark, p, self.schema) for p in self.base_paths + [self.own_path]]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_own(self) -> DataFrame:
        return read_store(self.spark, self.own_path, self.schema)

    def candidates_for(self, batch: DataFrame) -> DataFrame:
        """Stored rows whose key could collide with the batch's keys."""
        return bounded_to(self.read(), batch)

    def merge(self, batch: DataFrame) -> WriteCounts:
        """Append the batch's new keys; return received, inserted, matched and repeats.

        The batch is reduced to one row per key (the earliest in the batch) and
        marked against the stored keys in one pass; that small result is kept
        for the write and the counts, so the batch is shuffled once.
        """
        stored = stored_keys(self.candidates_for(batch)).withColumn("_stored", F.lit(True))
        cols = batch.columns
        keyed = with_record_key(batch)
        per_key = keyed.groupBy(*KEY_COLUMNS).agg(
            F.count(F.lit(1)).alias("_copies"),
            F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_row_number")).alias("_row"),
        )
        marked = per_key.join(stored, KEY_COLUMNS, "left").persist()
        try:
            counts = marked.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("received"),
                F.count_if(F.col("_stored").isNull()).alias("inserted"),
                F.count_if(F.col("_stored").isNotNull()).alias("matched"),
            ).first()
            if counts["inserted"] > 0:
                fresh = marked.where(F.col("_stored").isNull()).select("_row.*")
                if "record_id" in self.schema.fieldNames() and "record_id" not in fresh.columns:
                    fresh = fresh.withColumn("record_id", F.lit(None).cast("string"))
                fresh = fresh.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
                # Sorted files keep tight offset ranges per row group, so later
                # range-bounded lookups skip most of the stored history.
                fresh.sortWithinPartitions("kafka_partition", "kafka_offset").write.mode("append").parquet(self.own_path)
            received = counts["received"]
            distinct = counts["inserted"] + counts["matched"]
            return WriteCounts(received, counts["inserted"], counts["matched"], received - distinct)
        finally:
            marked.unpersist()
