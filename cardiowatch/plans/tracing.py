"""Queries that follow exported rows through topic and stores, by file name and row number."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators import topic as TP
from cardiowatch.operators.messages import POSITION, decode_messages
from cardiowatch.session import materialize, new_work_dir
from cardiowatch.sources import csv_lines as CL
from cardiowatch.sources.tables import read_table

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- delivery
SOURCES = ["exported", "messages", "recorded", "predicted"]


def delivery_audit(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """How often each exported row stands in the topic and in both stores, and which rows were lost on the way.

    Each source is reduced to the identity of its rows, and all are counted in one
    aggregation.  A message delivered again at its position counts once.  The table at
    ``report_path`` tells how many records of each source name no file or row.
    """
    lines = read_table(spark, tables_dir, "intake_lines")
    messages = decode_messages(read_table(spark, tables_dir, "intake_messages")).select(*POSITION, *S.LINEAGE_COLUMNS)
    rows = {
        "exported": CL.numbered_rows(lines).withColumnRenamed("file_name", "source_file"),
        "messages": messages.dropDuplicates(POSITION),
        "recorded": read_table(spark, tables_dir, "record_store"),
        "predicted": read_table(spark, tables_dir, "risk_store"),
    }
    found = None
    for source in SOURCES:
        part = rows[source].select(*S.LINEAGE_COLUMNS, *[F.lit(int(s == source)).cast("long").alias(s) for s in SOURCES])
        found = part if found is None else found.unionAll(part)
    traceable = F.col("source_file").isNotNull() & F.col("row_number").isNotNull()
    identity = [F.when(traceable, F.col(c)).alias(c) for c in S.LINEAGE_COLUMNS]
    counted = materialize(found.groupBy(*identity).agg(*[F.sum(s).alias(s) for s in SOURCES]), "delivery")

    report_path = report_path or new_work_dir(spark, "untraceable")
    untraceable = counted.where("source_file is null").unpivot([], SOURCES, "source", "records")
    untraceable.coalesce(1).write.parquet(report_path)
    log.info("records without file or row: %s", report_path)

    exported = F.col("exported") > 0
    delivered = F.col("messages") + F.col("recorded") + F.col("predicted")
    return counted.where("source_file is not null").select(
        *S.LINEAGE_COLUMNS, exported.alias("exported"), "messages", "recorded", "predicted",
        (exported & (delivered == 0)).alias("lost"))


# --------------------------------------------------------------------------- training data
def received_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored records, and each message of the topic that the store does not hold yet."""
    stored = read_table(spark, tables_dir, "record_store").select("record_id", *S.DECODED_COLUMNS)
    messages = read_table(spark, tables_dir, "intake_messages")
    known = TP.stored_positions(stored, TP.partition_floors(messages))
    waiting = decode_messages(messages).dropDuplicates(POSITION).join(known, POSITION, "left_anti")
    return stored.unionByName(waiting.withColumn("record_id", F.lit(None).cast("string")))


def training_from_intake(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, report_path: str | None = None,
) -> DataFrame:
    """Write the labelled training table: every exported row ever received, once, as its latest message has it.

    Records without a file, a row number or a label of 0 or 1 are left out before the
    latest is chosen.  The table at ``report_path`` counts the records left out by
    reason, those replaced by a later one included.
    """
    reason = (F.when(F.col("source_file").isNull(), "no source file")
              .when(F.col("row_number").isNull(), "no row number")
              .when(~F.coalesce(F.col(S.TARGET).isin(0, 1), F.lit(False)), "no label"))
    records = received_records(spark, tables_dir).withColumn("reason", reason)
    usable = F.col("reason").isNull()
    last = F.lit(2**63 - 1)
    newest_first = F.struct(
        *[F.coalesce(-c.cast("long"), last) for c in (
            F.unix_micros("kafka_timestamp"), F.col("kafka_offset"), F.col("kafka_partition"))],
        F.col("record_id").isNull(), F.col("record_id"))
    row = F.struct(*S.LINEAGE_COLUMNS, *S.CLINICAL_COLUMNS, *POSITION, "kafka_timestamp")
    chosen = materialize(
        records.groupBy("reason", *[F.when(usable, F.col(c)).alias(f"_{c}") for c in S.LINEAGE_COLUMNS]).agg(
            F.count(F.lit(1)).alias("records"), F.min_by(F.when(usable, row), newest_first).alias("row")),
        "latest-records")

    out_path = out_path or new_work_dir(spark, "training-table")
    training = chosen.where(usable).select("row.*")
    training.write.parquet(out_path)
    report_path = report_path or new_work_dir(spark, "left-out-records")
    left_out = chosen.groupBy(F.coalesce("reason", F.lit("replaced by a later record")).alias("reason")).agg(
        F.sum(F.col("records") - usable.cast("int")).alias("records"))
    left_out.coalesce(1).write.parquet(report_path)
    log.info("training table: %s; records left out: %s", out_path, report_path)
    return spark.read.schema(training.schema).parquet(out_path)


TRAINING_FROM_INTAKE_STORED_SQL = """
SELECT source_file, row_number, Age, Sex, ChestPainType, RestingBP, Cholesterol, FastingBS, RestingECG, MaxHR,
       ExerciseAngina, Oldpeak, ST_Slope, HeartDisease, kafka_partition, kafka_offset, kafka_timestamp
FROM record_store WHERE source_file IS NOT NULL AND row_number IS NOT NULL AND HeartDisease IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY source_file, row_number
  ORDER BY kafka_timestamp DESC NULLS LAST, kafka_offset DESC NULLS LAST, kafka_partition DESC NULLS LAST, record_id) = 1
"""
