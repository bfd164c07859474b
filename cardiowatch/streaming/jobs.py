"""Structured Streaming jobs: decode, store once, score, watch.

Every job reads the topic with :func:`cardiowatch.sources.topic.subscribe`,
decodes it with the same expressions as the batch queries and hands each
micro-batch to a ``foreachBatch`` writer.  Writers keep their state in tables
(keyed stores, a table of counted positions), not in the stream's state
store, so a job survives restarts and even a lost checkpoint without storing
anything twice, and the state grows with the data on shared storage instead
of in executor memory.  Plain output sinks write each micro-batch to its own
``batch=<id>`` folder with overwrite, so a batch that Spark re-runs after a
failure replaces its earlier output instead of duplicating it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import StreamingQueryException

from cardiowatch import schema as S
from cardiowatch.functions.lookup import constant_array, search
from cardiowatch.functions.times import utc_hour_start
from cardiowatch.operators import store as ST
from cardiowatch.operators.messages import POSITION, decode_messages
from cardiowatch.operators.scoring import LogisticModel, ModelSeries, load_model, load_registry_models
from cardiowatch.plans import intake
from cardiowatch.session import new_work_dir
from cardiowatch.sources.tables import read_store, read_table, table_path
from cardiowatch.sources.topic import FolderTopic, KafkaTopic, first_start, subscribe

log = logging.getLogger(__name__)

DEFAULT_TIMEOUT_SECONDS = 120
DEFAULT_INTERVAL = "5 seconds"
CONSOLE_ROWS = 50


@dataclass
class StreamSettings:
    """How a job runs: drain the backlog and stop (default) or run every interval.

    Draining takes as long as it needs unless ``timeout_seconds`` is given; an
    interval job stops after that time, by default two minutes.
    """

    trigger_mode: str = "available_now"
    interval: str = DEFAULT_INTERVAL
    timeout_seconds: float | None = None
    checkpoint: str | None = None
    #: The outcome of the latest run with these settings.
    outcome: StreamRun | None = None

    def drains(self) -> bool:
        return self.trigger_mode.strip().lower() in ("available_now", "availablenow", "available-now")

    def trigger(self) -> dict:
        return {"availableNow": True} if self.drains() else {"processingTime": self.interval}

    def limit(self) -> float | None:
        return self.timeout_seconds if self.drains() or self.timeout_seconds else DEFAULT_TIMEOUT_SECONDS


@dataclass
class StreamRun:
    """Outcome of one run: whether it had read all there was when it stopped, and per-batch counts."""

    drained: bool
    batches: list[dict] = field(default_factory=list)


def run_stream(stream: DataFrame, handle_batch, settings: StreamSettings, name: str) -> StreamRun:
    """Start ``stream`` with a ``foreachBatch`` writer and wait for it.

    A job that should drain the topic but runs into its time limit raises
    ``TimeoutError``, so its partial output is never taken for the whole.  The outcome
    is returned and stays in ``settings.outcome``.
    """
    spark = stream.sparkSession
    checkpoint = settings.checkpoint or new_work_dir(spark, f"{name}-checkpoint")
    run = settings.outcome = StreamRun(drained=False)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        info = handle_batch(batch_df, batch_id)
        if info is not None:
            run.batches.append({"batch_id": batch_id, **info})

    query = (
        stream.writeStream.queryName(f"{name}-{abs(hash(checkpoint)) % 10**8}")
        .option("checkpointLocation", checkpoint)
        .trigger(**settings.trigger())
        .foreachBatch(on_batch)
        .start()
    )
    limit = settings.limit()
    try:
        finished = query.awaitTermination(limit) if limit else query.awaitTermination() is None
    except StreamingQueryException as err:
        raise RuntimeError(f"stream {name} failed: {err}") from err
    waiting = query.status
    if not finished:
        query.stop()
        if settings.drains():
            raise TimeoutError(f"stream {name} has not drained the topic within {limit:.0f} s; "
                               f"a run with checkpoint {checkpoint} goes on from there")
        log.warning("stream %s stopped after %.0f s", name, limit)
    run.drained = finished or not (waiting["isDataAvailable"] or waiting["isTriggerActive"])
    return run


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch outputs below ``path`` with the given columns (empty when none)."""
    out = read_store(spark, path, schema)
    names = schema.fieldNames() if isinstance(schema, T.StructType) else [c.strip().split(" ")[0] for c in schema.split(",")]
    return out.select(*names)


def _topic_of(tables_dir: str, topic: KafkaTopic | FolderTopic | None) -> KafkaTopic | FolderTopic:
    """The given topic, or the tables folder's ``intake_messages`` table read as a topic.

    A stream takes a path with a pattern whether it leads to one file or to a
    folder of part files; a plain path must be a folder.
    """
    return topic or FolderTopic(f"{tables_dir.rstrip('/')}/intake_messages.parque[t]")


# --------------------------------------------------------------------------- decode
def decode_stream(spark: SparkSession, topic: KafkaTopic | FolderTopic, starting_offsets="earliest") -> DataFrame:
    """The topic as a stream of flat decoded records with their stream position."""
    return decode_messages(subscribe(spark, topic, starting_offsets))


def stream_decode(
    spark: SparkSession, tables_dir: str, topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None, out_path: str | None = None, show: bool = True,
) -> DataFrame:
    """Decode the topic as a stream, show each micro-batch and keep the records.

    Returns the decoded records the run wrote (one per message; nothing dropped).
    """
    settings = settings or StreamSettings()
    out_path = out_path or new_work_dir(spark, "decoded")

    def handle(batch: DataFrame, batch_id: int):
        if show:
            batch.show(CONSOLE_ROWS, truncate=False)
        write_batch(batch, out_path, batch_id)
        return {}

    run_stream(decode_stream(spark, _topic_of(tables_dir, topic)), handle, settings, "decode")
    return read_batches(spark, out_path, S.DECODED_SCHEMA)


def console_sink(
    spark: SparkSession, tables_dir: str, topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Print each decoded micro-batch (up to 50 rows, untruncated); return per-batch row counts."""
    settings = settings or StreamSettings()

    def handle(batch: DataFrame, batch_id: int):
        print(f"Batch: {batch_id}")
        batch.show(CONSOLE_ROWS, truncate=False)
        return {"rows": batch.count()}

    run = run_stream(decode_stream(spark, _topic_of(tables_dir, topic)), handle, settings, "console")
    return spark.createDataFrame([(b["batch_id"], b["rows"]) for b in run.batches], "batch_id bigint, rows bigint")


# --------------------------------------------------------------------------- subscribe
def stream_subscribe(
    spark: SparkSession, tables_dir: str, start: dict[int, int] | None = None,
    topic: KafkaTopic | FolderTopic | None = None, settings: StreamSettings | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Replay raw envelopes from per-partition starting offsets (earliest where absent).

    A run that goes on from a checkpoint keeps the starting offsets of its first run.
    """
    settings = settings or StreamSettings()
    out_path = out_path or new_work_dir(spark, "replay")
    start = start or "earliest"
    if settings.checkpoint:
        start = first_start(spark, settings.checkpoint, start)
    stream = subscribe(spark, _topic_of(tables_dir, topic), start)

    def handle(batch: DataFrame, batch_id: int):
        write_batch(batch.select("kafka_partition", "kafka_offset", "kafka_timestamp", "topic", "value"), out_path, batch_id)
        return {}

    run_stream(stream, handle, settings, "subscribe")
    return read_batches(spark, out_path, S.ENVELOPE_SCHEMA)


# --------------------------------------------------------------------------- store once
def stream_ingest(
    spark: SparkSession, tables_dir: str, topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None, own_path: str | None = None, quarantine_path: str | None = None,
) -> DataFrame:
    """Store each message once in the record store; return the rows this job added.

    Every non-empty micro-batch is decoded, audited (its id, the write time and
    positions by partition and offset) and merged with first-write-wins; the
    received, inserted and already-present counts of each batch are appended
    to ``<store>_accounting``.  With ``quarantine_path`` malformed messages go
    to that table instead of being stored as all-null records.
    """
    settings = settings or StreamSettings()
    store = ST.KeyedStore(spark, S.RECORD_STORE_SCHEMA, own_path or new_work_dir(spark, "records"),
                          [table_path(tables_dir, "record_store")])
    run = ingest_into(store, _decoded_stream(spark, _topic_of(tables_dir, topic)), settings, quarantine_path)
    log.info("ingest run drained=%s batches=%s", run.drained, run.batches)
    return store.read_own().drop("record_id")


ACCOUNTING_SCHEMA = "batch_id bigint, received bigint, inserted bigint, matched bigint, written_at timestamp"


def log_accounting(spark: SparkSession, path: str, batch_id: int, counts: ST.WriteCounts) -> dict:
    """Record one row of per-batch write counts in the store's accounting table."""
    row = [(batch_id, counts.received, counts.inserted, counts.matched)]
    write_batch(spark.createDataFrame(row, "batch_id bigint, received bigint, inserted bigint, matched bigint").withColumn(
        "written_at", F.current_timestamp()
    ), path, batch_id)
    return {"received": counts.received, "inserted": counts.inserted, "matched": counts.matched}


def split_malformed(batch: DataFrame, quarantine_path: str | None, batch_id: int = 0) -> DataFrame:
    """With a quarantine table, divert malformed messages there and keep the rest."""
    if quarantine_path is None:
        return batch.drop("malformed", "value")
    batch = batch.persist()
    bad = batch.where("malformed").select(
        *POSITION, "kafka_timestamp", F.col("value").cast("string").alias("payload")
    ).dropDuplicates(POSITION)
    write_batch(bad, quarantine_path, batch_id)
    return batch.where(~F.col("malformed")).drop("malformed", "value")


def stream_ingest_accounting(
    spark: SparkSession, tables_dir: str, topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None, own_path: str | None = None,
) -> DataFrame:
    """Run the ingest stream and return its per-batch received, inserted and already-present counts."""
    own_path = own_path or new_work_dir(spark, "records")
    stream_ingest(spark, tables_dir, topic=topic, settings=settings, own_path=own_path)
    return read_batches(spark, own_path + "_accounting", ACCOUNTING_SCHEMA)


def ingest_into(
    store: ST.KeyedStore, decoded: DataFrame, settings: StreamSettings, quarantine_path: str | None = None
) -> StreamRun:
    spark = decoded.sparkSession

    def handle(batch: DataFrame, batch_id: int):
        if batch.isEmpty():
            return None
        kept = split_malformed(batch, quarantine_path, batch_id)
        audited = ST.add_ingest_audit(kept, batch_id, F.current_timestamp())
        counts = store.merge(audited)
        batch.unpersist()
        return log_accounting(spark, store.own_path + "_accounting", batch_id, counts)

    return run_stream(decoded, handle, settings, "ingest")


def _decoded_stream(spark: SparkSession, topic: KafkaTopic | FolderTopic) -> DataFrame:
    """Decoded records that still carry the payload and its malformed flag."""
    return decode_messages(subscribe(spark, topic), with_malformed=True, keep=["value"])


def _registry(spark: SparkSession, tables_dir: str, versions: list[str] | None = None) -> dict[str, LogisticModel]:
    return load_registry_models(
        read_table(spark, tables_dir, "model_inputs"), read_table(spark, tables_dir, "model_terms"), versions
    )


def stream_score(
    spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3", model_version: str | None = None,
    topic: KafkaTopic | FolderTopic | None = None, settings: StreamSettings | None = None,
    own_path: str | None = None, quarantine_path: str | None = None,
) -> DataFrame:
    """Score each message once into the prediction store; return the rows this job added.

    The model is loaded from the registry for every non-empty micro-batch, so
    a replaced model applies from the next batch.  Stored rows are never
    rescored.  Per-batch counts go to ``<store>_accounting``; with
    ``quarantine_path`` malformed messages are set aside instead of scored.
    """
    settings = settings or StreamSettings()
    store = ST.KeyedStore(spark, S.RISK_STORE_SCHEMA, own_path or new_work_dir(spark, "predictions"),
                          [table_path(tables_dir, "risk_store")])
    score_into(store, tables_dir, _topic_of(tables_dir, topic), model, model_version or model, settings, quarantine_path)
    return store.read_own().select(*S.DECODED_COLUMNS, *S.SCORE_COLUMNS, "model_version", "processed_at",
                                   *S.INGEST_AUDIT_COLUMNS)


def score_into(
    store: ST.KeyedStore, tables_dir: str, topic: KafkaTopic | FolderTopic, model: str, version: str,
    settings: StreamSettings, quarantine_path: str | None = None,
) -> StreamRun:
    """Score the topic's messages into ``store``, each stream position once."""
    spark = store.spark

    def handle(batch: DataFrame, batch_id: int):
        if batch.isEmpty():
            return None
        fitted = load_model(spark, tables_dir, model)
        now = F.current_timestamp()
        kept = split_malformed(batch, quarantine_path, batch_id)
        audited = ST.add_ingest_audit(kept, batch_id, now)
        scored = audited.withColumns(fitted.score_columns()).withColumns(
            {"model_version": F.lit(version), "processed_at": now}
        )
        counts = store.merge(scored)
        batch.unpersist()
        return log_accounting(spark, store.own_path + "_accounting", batch_id, counts)

    return run_stream(_decoded_stream(spark, topic), handle, settings, "score")


# --------------------------------------------------------------------------- files to predictions
def csv_to_predictions(
    spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3", lines: DataFrame | None = None,
    topic: KafkaTopic | FolderTopic | None = None, settings: StreamSettings | None = None, own_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Publish every row of the usable CSV files, read the topic back as a stream and store one prediction a row.

    The topic and the store are new unless given.  Below ``report_path``, ``left_out``
    lists the files that lack required columns with what they lack, and ``run`` holds
    the number of messages sent and whether the stream was drained.
    """
    settings = settings or StreamSettings()
    topic = topic or FolderTopic(new_work_dir(spark, "csv-topic"))
    report_path = report_path or new_work_dir(spark, "csv-report")
    sent = intake.publish_files(spark, tables_dir, topic, f"{report_path}/left_out", lines=lines)
    store = ST.KeyedStore(spark, S.RISK_STORE_SCHEMA, own_path or new_work_dir(spark, "predictions"))
    run = score_into(store, tables_dir, topic, model, model, settings)
    outcome = spark.createDataFrame([(sent, run.drained)], "sent bigint, drained boolean")
    outcome.coalesce(1).write.parquet(f"{report_path}/run")
    log.info("published %s rows, drained=%s, report: %s", sent, run.drained, report_path)
    return store.read_own().select(*S.LINEAGE_COLUMNS, *S.CLINICAL_COLUMNS, *S.SCORE_COLUMNS, "model_version")


# --------------------------------------------------------------------------- model in force
def load_releases(spark: SparkSession, tables_dir: str) -> list[tuple[int, str]]:
    """All releases as (microseconds since 1970, version), earliest first."""
    rel = read_table(spark, tables_dir, "model_releases").where("released_at is not null")
    rows = rel.select(F.unix_micros("released_at").alias("at"), "model_version").distinct().collect()
    return sorted((r["at"], r["model_version"]) for r in rows)


def score_by_release(batch: DataFrame, releases: list[tuple[int, str]], models: dict[str, LogisticModel]) -> DataFrame:
    """Score each row with the model in force at its own timestamp (null before any release).

    The model is found by a search in the sorted release times, and its parameters
    by its place among them, so the plan is the same for three releases and for thousands.
    """
    versions = [version for _, version in releases]
    latest = search(F.unix_micros("kafka_timestamp"), [at for at, _ in releases], "bigint") - 1
    placed = batch.withColumn("_release", latest)
    series = ModelSeries([models.get(v) for v in versions], "_release")
    return placed.withColumns({
        "model_version": F.get(constant_array(versions, "string"), F.col("_release")), **series.score_columns(),
    }).drop("_release")


def stream_model_refresh(
    spark: SparkSession, tables_dir: str, topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None, out_path: str | None = None,
) -> DataFrame:
    """Score the stream with the model in force when each message arrived.

    Releases and parameters are re-read for every micro-batch, so a newly
    released model applies from the next batch without a restart.
    """
    settings = settings or StreamSettings()
    out_path = out_path or new_work_dir(spark, "refresh")

    def handle(batch: DataFrame, batch_id: int):
        if batch.isEmpty():
            return None
        releases = load_releases(spark, tables_dir)
        models = _registry(spark, tables_dir)
        scored = score_by_release(batch, releases, models)
        write_batch(scored.select(
            "kafka_partition", "kafka_offset", "kafka_timestamp", "model_version", "prediction", "prediction_label",
            "probability",
        ), out_path, batch_id)
        return {}

    run_stream(decode_stream(spark, _topic_of(tables_dir, topic)), handle, settings, "refresh")
    schema = ("kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, model_version string, "
              "prediction int, prediction_label string, probability double")
    return read_batches(spark, out_path, schema)


# --------------------------------------------------------------------------- alerts
ALERT_SCHEMA = ("payload string, source_file string, row_number int, probability double, kafka_partition int, "
                "kafka_offset bigint, kafka_timestamp timestamp")


def stream_alerts(
    spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3", topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None, alerts_path: str | None = None,
) -> DataFrame:
    """Raise one alert for each distinct payload that the model labels risk; return all alerts.

    Alerts are appended to the table at ``alerts_path``, next to a digest of their
    payload.  A micro-batch looks its own digests up there before it adds any, so a
    message sent again, a restart and even a lost checkpoint raise no second alert.
    Malformed messages raise none.  ``settings.outcome`` tells whether the stream was
    drained.  One job may write to an alert table at a time.
    """
    settings = settings or StreamSettings()
    alerts_path = alerts_path or new_work_dir(spark, "alerts")
    schema = "digest string, " + ALERT_SCHEMA
    raised_columns = [c.split()[0] for c in schema.split(", ")]

    def handle(batch: DataFrame, batch_id: int):
        if batch.isEmpty():
            return None
        risky = (batch.where("not malformed").withColumns(load_model(spark, tables_dir, model).score_columns())
                 .where("prediction = 1")
                 .withColumns({"payload": F.col("value").cast("string"), "digest": F.sha2("value", 256)})
                 .dropDuplicates(["digest"]))
        raised = read_store(spark, alerts_path, schema).select("digest")
        new = risky.join(raised, "digest", "left_anti").select(raised_columns)
        new.write.mode("append").parquet(alerts_path)
        return {}

    run = run_stream(_decoded_stream(spark, _topic_of(tables_dir, topic)), handle, settings, "alerts")
    log.info("alert run drained=%s", run.drained)
    return read_batches(spark, alerts_path, schema).drop("digest")


# --------------------------------------------------------------------------- hourly monitor
COUNTED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])


def stream_risk_by_hour(
    spark: SparkSession, tables_dir: str, model: str = "lr_balanced_v3", topic: KafkaTopic | FolderTopic | None = None,
    settings: StreamSettings | None = None, work_dir: str | None = None,
) -> DataFrame:
    """Running risk counts per hour of arrival; late messages update their own hour.

    Each micro-batch appends its not-yet-counted positions, scored and stamped
    with their hour, to a narrow keyed table in one atomic write; the hourly
    view sums that table.  No hour is ever closed, so no late row is dropped,
    and a replayed batch finds its positions already counted.
    """
    settings = settings or StreamSettings()
    counted = ST.KeyedStore(spark, COUNTED_SCHEMA, work_dir or new_work_dir(spark, "hourly"))

    def handle(batch: DataFrame, batch_id: int):
        if batch.isEmpty():
            return None
        m = _registry(spark, tables_dir, [model])[model]
        positions = batch.dropDuplicates(POSITION).persist()
        try:
            stored = counted.candidates_for(positions).select(*POSITION)
            fresh = positions.join(stored, POSITION, "left_anti").withColumns(m.score_columns())
            fresh.select(
                *POSITION, "kafka_timestamp", utc_hour_start(F.col("kafka_timestamp")).alias("hour_start"),
                "prediction", "probability",
            ).write.mode("append").parquet(counted.own_path)
        finally:
            positions.unpersist()
        return {}

    run_stream(decode_stream(spark, _topic_of(tables_dir, topic)), handle, settings, "hourly")
    return counted.read_own().groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("prediction") == 1).alias("risk"),
        F.count_if(F.col("prediction") != 1).alias("no_risk"), F.avg("probability").alias("mean_probability"),
    )
