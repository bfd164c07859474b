"""Queries over the message topic: decoding, quality, volume and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions import jsoncodec as J
from cardiowatch.functions import text as TX
from cardiowatch.operators import topic as TP
from cardiowatch.operators.messages import POSITION, decode_messages, envelope_project as _envelope_project
from cardiowatch.operators.scoring import load_model
from cardiowatch.operators.store import duplicate_keys, key_columns
from cardiowatch.session import new_work_dir
from cardiowatch.sources.csv_lines import KINDS
from cardiowatch.sources.tables import read_store, read_table


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "intake_messages")


def envelope_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text with stream position and time, one row per message."""
    return _envelope_project(_topic(spark, tables_dir))


ENVELOPE_PROJECT_SQL = """
SELECT decode(value) AS json, kafka_timestamp, kafka_partition, kafka_offset FROM intake_messages
"""


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded against the clinical schema, with a ``malformed`` flag."""
    decoded = decode_messages(_topic(spark, tables_dir), with_malformed=True, keep=POSITION)
    return decoded.select(*POSITION, *S.PAYLOAD_COLUMNS, "malformed")


def quarantined(envelopes: DataFrame) -> DataFrame:
    """Distinct positions whose payload is not one JSON object, with the payload text.

    The flag is computed per message before the shuffle, so only quarantined
    messages are de-duplicated.
    """
    decoded = decode_messages(envelopes, with_malformed=True, keep=POSITION + ["value"])
    bad = decoded.where("malformed").select(
        *POSITION, "kafka_timestamp", F.col("value").cast("string").alias("payload")
    )
    return bad.dropDuplicates(POSITION)


def malformed_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Set malformed messages aside in their own table, each position once, and return that table.

    The quarantine table is written below the checkpoint root unless
    ``out_path`` names another place; the stores never see these messages.
    """
    out_path = out_path or new_work_dir(spark, "quarantine")
    kept = read_store(spark, out_path, QUARANTINE_SCHEMA).select(*POSITION)
    quarantined(_topic(spark, tables_dir)).join(kept, POSITION, "left_anti").write.mode("append").parquet(out_path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out_path)


QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, payload string"


def decode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload column: nulls, nulls among well-formed messages and NaN values.

    Each message is reduced to a handful of flags before positions are
    de-duplicated, so the shuffle carries flags, not payloads.
    """
    decoded = decode_messages(_topic(spark, tables_dir), with_malformed=True, keep=POSITION)
    flags = decoded.select(
        *POSITION,
        F.col("malformed").cast("int").alias("_malformed"),
        *[F.col(c).isNull().cast("int").alias(f"_null_{i}") for i, c in enumerate(S.PAYLOAD_COLUMNS)],
        F.isnan("Oldpeak").cast("int").alias("_nan"),
    ).dropDuplicates(POSITION)
    totals = flags.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_malformed"), F.lit(0)).alias("malformed"),
        *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(f"_null_{i}") for i in range(len(S.PAYLOAD_COLUMNS))],
        F.coalesce(F.sum("_nan"), F.lit(0)).alias("_nan"),
    )
    per_column = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_null_{i}").alias("nulls"),
            (F.col("_nan") if c == "Oldpeak" else F.lit(0).cast("long")).alias("nan_values"),
        )
        for i, c in enumerate(S.PAYLOAD_COLUMNS)
    ])
    rows = totals.select("messages", "malformed", F.inline(per_column))
    return rows.select(
        "column_name", F.col("messages").cast("long").alias("messages"), F.col("malformed").cast("long").alias("malformed"),
        F.col("nulls").cast("long").alias("nulls"),
        (F.col("nulls") - F.col("malformed")).cast("long").alias("nulls_in_wellformed"),
        F.col("nan_values").cast("long").alias("nan_values"),
    )


def messages_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, distinct rows, republications and time range per source file.

    Payloads are compared through their SHA-256 digest, so the shuffle carries
    32 bytes per message instead of the payload.
    """
    topic = _topic(spark, tables_dir)
    decoded = decode_messages(topic, keep=POSITION + ["value"]).select(
        *POSITION, "kafka_timestamp", "source_file", "row_number", F.unhex(F.sha2("value", 256)).alias("_digest")
    )
    positions = decoded.dropDuplicates(POSITION)
    return positions.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("row_number").alias("distinct_rows"),
        (F.count(F.lit(1)) - F.count_distinct("_digest")).alias("republished"),
        F.min("kafka_timestamp").alias("first_timestamp"),
        F.max("kafka_timestamp").alias("last_timestamp"),
    )


def republished_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published at two or more positions, byte for byte."""
    positions = _topic(spark, tables_dir).select(*POSITION, "kafka_timestamp", "value").dropDuplicates(POSITION)
    groups = positions.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("kafka_timestamp").alias("first_timestamp"),
        F.max("kafka_timestamp").alias("last_timestamp"),
    ).where(F.col("copies") >= 2)
    decoded = decode_messages(
        groups.withColumn("kafka_partition", F.lit(None).cast("int"))
        .withColumn("kafka_offset", F.lit(None).cast("long"))
        .withColumn("kafka_timestamp", F.lit(None).cast("timestamp")),
        keep=["value", "copies", "first_timestamp", "last_timestamp"],
    )
    return decoded.select("source_file", "row_number", "copies", "first_timestamp", "last_timestamp", "value")


REPUBLISHED_PAYLOADS_COUNT_SQL = """
SELECT count(*) FROM (
  SELECT value FROM (SELECT DISTINCT kafka_partition, kafka_offset, value FROM intake_messages)
  GROUP BY value HAVING count(*) >= 2)
"""


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each partition's offsets between its first and last retained offset."""
    return TP.offset_gaps(_topic(spark, tables_dir).select(*POSITION))


OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT kafka_partition, kafka_offset FROM intake_messages),
n AS (SELECT kafka_partition, kafka_offset,
             lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS nxt FROM d)
SELECT kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt > kafka_offset + 1
"""


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than the latest time already seen at a lower offset."""
    return TP.late_messages(_topic(spark, tables_dir).select(*POSITION, "kafka_timestamp"))


LATE_MESSAGES_SQL = """
WITH d AS (SELECT kafka_partition, kafka_offset, min(kafka_timestamp) AS kafka_timestamp
           FROM intake_messages GROUP BY 1, 2),
m AS (SELECT *, max(kafka_timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max FROM d)
SELECT kafka_partition, kafka_offset, kafka_timestamp, previous_max,
       (epoch_us(previous_max) - epoch_us(kafka_timestamp)) / 1000000.0 AS lateness_seconds
FROM m WHERE kafka_timestamp < previous_max
"""


def unstored_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic positions the prediction store does not yet hold."""
    store = read_table(spark, tables_dir, "risk_store")
    return TP.unstored(_topic(spark, tables_dir).select(*POSITION, "kafka_timestamp"), store)


UNSTORED_BACKLOG_SQL = """
SELECT DISTINCT m.kafka_partition, m.kafka_offset, m.kafka_timestamp FROM intake_messages m
WHERE NOT EXISTS (SELECT 1 FROM risk_store s
                  WHERE s.kafka_partition = m.kafka_partition AND s.kafka_offset = m.kafka_offset)
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets, distinct messages, stored high-water mark and pending."""
    store = read_table(spark, tables_dir, "risk_store")
    return TP.consumer_lag(_topic(spark, tables_dir).select(*POSITION, "kafka_timestamp"), store)


CONSUMER_LAG_SQL = """
WITH t AS (SELECT kafka_partition, min(kafka_offset) AS earliest_offset, max(kafka_offset) AS latest_offset,
                  CAST(count(DISTINCT kafka_offset) AS BIGINT) AS messages, max(kafka_timestamp) AS latest_timestamp
           FROM intake_messages GROUP BY 1),
s AS (SELECT kafka_partition, max(kafka_offset) AS stored_latest_offset FROM risk_store
      WHERE kafka_partition IS NOT NULL GROUP BY 1),
p AS (SELECT kafka_partition, CAST(count(*) AS BIGINT) AS pending FROM (
        SELECT DISTINCT kafka_partition, kafka_offset FROM intake_messages m
        WHERE NOT EXISTS (SELECT 1 FROM risk_store r
                          WHERE r.kafka_partition = m.kafka_partition AND r.kafka_offset = m.kafka_offset))
      GROUP BY 1)
SELECT t.kafka_partition, earliest_offset, latest_offset, messages, stored_latest_offset,
       coalesce(pending, 0) AS pending, latest_timestamp
FROM t LEFT JOIN s USING (kafka_partition) LEFT JOIN p USING (kafka_partition)
"""


def record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored record's tagged identity: stream position, else batch position."""
    store = read_table(spark, tables_dir, "risk_store")
    keys = key_columns()
    return store.select("record_id", keys["key_kind"].alias("key_kind"), keys["key_a"].alias("key_a"),
                        keys["key_b"].alias("key_b"))


RECORD_KEY_SQL = """
SELECT record_id,
       CASE WHEN kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL THEN 'position' ELSE 'batch' END AS key_kind,
       CASE WHEN kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL THEN CAST(kafka_partition AS BIGINT)
            ELSE ingestion_batch_id END AS key_a,
       CASE WHEN kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL THEN kafka_offset
            ELSE batch_row_number END AS key_b
FROM risk_store
"""


def store_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys stored more than once, with the ids of their rows."""
    return duplicate_keys(read_table(spark, tables_dir, "risk_store")).select(
        "key_kind", "key_a", "key_b", "copies", "record_ids"
    )


STORE_KEY_CHECK_SQL = f"""
WITH k AS ({RECORD_KEY_SQL})
SELECT key_kind, key_a, key_b, CAST(count(*) AS BIGINT) AS copies, list_sort(list(record_id)) AS record_ids
FROM k GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def shadow_scoring(
    spark: SparkSession, tables_dir: str, model_a: str = "lr_balanced_v2", model_b: str = "lr_balanced_v3"
) -> DataFrame:
    """Agreement of two models' predictions over the distinct incoming messages."""
    a = load_model(spark, tables_dir, model_a)
    b = load_model(spark, tables_dir, model_b)
    decoded = decode_messages(_topic(spark, tables_dir))
    sa, sb = a.score_columns(), b.score_columns()
    # Score first, then de-duplicate positions on the narrow scored rows.
    scored = decoded.select(
        *POSITION,
        sa["prediction"].alias("prediction_a"), sb["prediction"].alias("prediction_b"),
        (sb["probability"] - sa["probability"]).alias("_delta"),
    ).dropDuplicates(POSITION)
    return scored.groupBy("prediction_a", "prediction_b").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("_delta").alias("mean_delta")
    )


def scored_messages(spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3") -> DataFrame:
    """Every distinct topic position decoded and scored with a registered model.

    The batch form of the scoring stream: malformed messages are scored from
    all-null inputs (each takes its fill value), as the stream does.
    """
    m = load_model(spark, tables_dir, model)
    decoded = decode_messages(_topic(spark, tables_dir)).dropDuplicates(POSITION)
    return decoded.withColumns(m.score_columns()).withColumn("model_version", F.lit(model))


def repair_messages(spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3") -> DataFrame:
    """Recover features that decoding dropped though the message held them, and score those patients again.

    A text or number under the feature's name, whatever its letter case, goes through
    the rules for CSV cells, so ``"54"`` and ``"age": 54.0`` both give an age of 54.
    Only finite values count as recovered, and values that decoded stay as they are.
    """
    m = load_model(spark, tables_dir, model)
    decoded = decode_messages(_topic(spark, tables_dir), with_malformed=True, keep=POSITION + ["value"])
    text = J.payload_text(F.col("value"))
    incomplete = ~F.col("malformed") & F.greatest(*[F.col(f).isNull() for f in S.FEATURES])
    staged = decoded.withColumn("_text", F.when(incomplete, text))  # only these are read again
    staged = staged.withColumns({"_objects": J.top_level(F.col("_text")), "_kinds": J.value_kinds(F.col("_text"))})
    staged = staged.withColumn("_sent", J.sent_texts(S.FEATURES, F.col("_text"), F.col("_objects"), F.col("_kinds")))
    cells = {f"_new_{f}": F.get("_sent", F.lit(i)) for i, f in enumerate(S.FEATURES)}
    found = TX.with_coerced(staged, cells, {f"_new_{f}": KINDS[f] for f in S.FEATURES})

    def recovered(feature: str):
        value = F.col(f"_new_{feature}")
        good = value.isNotNull()
        if KINDS[feature] == "double":
            good = good & ~F.isnan(value) & (F.abs(value) != float("inf"))
        return F.col(feature).isNull() & good

    found = found.withColumn("recovered", F.array_compact(F.array(
        *[F.when(recovered(f), F.lit(f)) for f in sorted(S.FEATURES)])))
    features = [c for c in S.CLINICAL_COLUMNS if c in S.FEATURES]
    # Rows are chosen after copies are dropped: a filter before would parse every message once more.
    repaired = found.select(*POSITION, *features, *cells, "recovered").dropDuplicates(POSITION).where(F.size("recovered") > 0)
    repaired = repaired.withColumn("previous_probability", m.score_columns()["probability"]).withColumns(
        {f: F.when(F.array_contains("recovered", f), F.col(f"_new_{f}")).otherwise(F.col(f)) for f in features})
    return repaired.withColumns(m.score_columns()).select(
        *POSITION, *features, "recovered", "previous_probability", *S.SCORE_COLUMNS)


def feature_drift(spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3") -> DataFrame:
    """How far incoming messages drift from what a registered model was fitted on.

    Over the distinct topic positions, per feature: the share of missing
    inputs (null, or NaN for numbers; malformed messages count as missing),
    and for numeric features the mean of present values and its distance from
    the model's centre in units of its spread; for categorical features the
    share of present values that match none of the model's levels.  One scan
    and one aggregate over narrow per-message flags.
    """
    m = load_model(spark, tables_dir, model)
    decoded = decode_messages(_topic(spark, tables_dir)).dropDuplicates(POSITION)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in S.NUMERIC_FEATURES:
        d = F.col(f).cast("double")
        present = d.isNotNull() & ~F.isnan(d)
        aggs += [F.count_if(~present).alias(f"_miss_{f}"), F.avg(F.when(present, d)).alias(f"_mean_{f}")]
    for f in S.CATEGORICAL_FEATURES:
        levels = list(m.level_weight.get(f, {}))
        known = F.col(f).isin(levels) if levels else F.lit(False)
        aggs += [F.count_if(F.col(f).isNull()).alias(f"_miss_{f}"),
                 F.count_if(F.col(f).isNotNull() & ~known).alias(f"_unseen_{f}")]
    totals = decoded.agg(*aggs)
    n = F.col("_n")
    rows = []
    for f in S.NUMERIC_FEATURES:
        center, spread = m.center.get(f), m.spread.get(f)
        shift = (F.col(f"_mean_{f}") - F.lit(center)) / F.lit(spread) if center is not None and spread else F.lit(None)
        rows.append(F.struct(
            F.lit(f).alias("feature"), F.lit("numeric").alias("role"), n.alias("messages"),
            F.try_divide(F.col(f"_miss_{f}"), n).cast("double").alias("missing_share"),
            F.col(f"_mean_{f}").alias("mean"), shift.cast("double").alias("shift_in_spreads"),
            F.lit(None).cast("double").alias("unseen_share"),
        ))
    for f in S.CATEGORICAL_FEATURES:
        rows.append(F.struct(
            F.lit(f).alias("feature"), F.lit("categorical").alias("role"), n.alias("messages"),
            F.try_divide(F.col(f"_miss_{f}"), n).cast("double").alias("missing_share"),
            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("shift_in_spreads"),
            F.try_divide(F.col(f"_unseen_{f}"), n - F.col(f"_miss_{f}")).cast("double").alias("unseen_share"),
        ))
    return totals.select(F.inline(F.array(*rows)))
