"""Queries that audit, key and merge batches of decoded records into a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators import store as ST
from cardiowatch.operators.messages import decode_messages
from cardiowatch.operators.scoring import LogisticModel, load_model
from cardiowatch.session import new_work_dir
from cardiowatch.sources.tables import read_store, read_table, table_path
from cardiowatch.sources.versions import write_version


def _clock(clock: datetime | str | None):
    return F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")


def audited_batch(spark: SparkSession, tables_dir: str, batch_id: int = 0, clock: datetime | str | None = None) -> DataFrame:
    """All topic messages decoded and audited as one ingestion batch.

    Positions only need the stream position, so they are assigned on the raw
    envelopes; decoding then runs after the range shuffle, spread evenly over
    its tasks.
    """
    envelopes = read_table(spark, tables_dir, "intake_messages").select("value", *S.TRANSPORT_COLUMNS)
    audited = ST.add_ingest_audit(envelopes, batch_id, _clock(clock))
    return decode_messages(audited, keep=S.INGEST_AUDIT_COLUMNS)


def ingest_audit(spark: SparkSession, tables_dir: str, batch_id: int = 0, clock: datetime | str | None = None) -> DataFrame:
    """Batch id, insertion time and 1-based position (by partition, offset) of every message."""
    return audited_batch(spark, tables_dir, batch_id, clock).select(*S.DECODED_COLUMNS, *S.INGEST_AUDIT_COLUMNS)


def write_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, newly inserted and already stored keys of the topic against the record store."""
    batch = read_table(spark, tables_dir, "intake_messages").select(*S.TRANSPORT_COLUMNS)
    batch = batch.withColumn("ingestion_batch_id", F.lit(None).cast("long")).withColumn(
        "batch_row_number", F.lit(None).cast("long")
    )
    store = ST.bounded_to(read_table(spark, tables_dir, "record_store"), batch)
    return ST.write_accounting(batch, store)


WRITE_ACCOUNTING_SQL = """
WITH k AS (SELECT kafka_partition, kafka_offset, count(*) AS n FROM intake_messages GROUP BY 1, 2),
s AS (SELECT DISTINCT kafka_partition, kafka_offset FROM record_store
      WHERE kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL)
SELECT CAST(sum(n) AS BIGINT) AS received, CAST(count_if(s.kafka_offset IS NULL) AS BIGINT) AS inserted,
       CAST(count_if(s.kafka_offset IS NOT NULL) AS BIGINT) AS matched, CAST(sum(n) - count(*) AS BIGINT) AS duplicates
FROM k LEFT JOIN s USING (kafka_partition, kafka_offset)
"""


def keyed_sink(
    spark: SparkSession, tables_dir: str, batch_id: int = 0, clock: datetime | str | None = None,
    own_path: str | None = None,
) -> DataFrame:
    """Merge the audited topic batch into the record store and return the whole store.

    Stored rows are never changed; each batch key the store lacks adds one row
    (its ``record_id`` stays null until the store assigns one).  The new rows are
    appended below ``own_path``; merging the same batch again adds nothing.
    """
    store = ST.KeyedStore(
        spark, S.RECORD_STORE_SCHEMA, own_path or new_work_dir(spark, "record-store"),
        [table_path(tables_dir, "record_store")],
    )
    batch = audited_batch(spark, tables_dir, batch_id, clock)
    store.merge(batch)
    return store.read()


def rescored(store: DataFrame, model: LogisticModel, version: str) -> DataFrame:
    """Stored predictions scored again with ``model``; the earlier scores stay in ``previous_`` columns."""
    before = store.withColumns({
        "previous_version": F.col("model_version"), "previous_prediction": F.col("prediction"),
        "previous_probability": F.col("probability"),
    })
    return before.withColumns(model.score_columns()).withColumns({
        "model_version": F.lit(version), "processed_at": F.current_timestamp(),
        "changed": ~F.col("prediction").eqNullSafe(F.col("previous_prediction")),
    })


def rescore_store(
    spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3", store_path: str | None = None,
) -> DataFrame:
    """Score every stored prediction with ``model`` into a new version of the store; return what changed.

    The new version holds all rows and columns of the store and becomes the current one
    at ``store_path`` once it is complete.  The existing store is only read.
    """
    store = read_store(spark, table_path(tables_dir, "risk_store"), S.RISK_STORE_SCHEMA)
    new = rescored(store, load_model(spark, tables_dir, model), model)
    folder = write_version(new, store_path or new_work_dir(spark, "risk-store"))
    return spark.read.schema(new.schema).parquet(folder).select(
        "record_id", "prediction", "prediction_label", "probability", "model_version",
        "previous_version", "previous_prediction", "previous_probability", "changed")
