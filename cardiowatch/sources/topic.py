"""The message topic as a source and a sink.

Two transports share one envelope (``value`` bytes plus partition, offset and
time): a Kafka topic, and a folder of Parquet envelope files that stands in for
it where no broker is reachable.  Jobs take a transport object, so the same
plan reads a broker in production and a folder in tests.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.lookup import constant_array
from cardiowatch.sources.tables import read_store

#: Kafka's number for the earliest retained offset.
EARLIEST = -2


@dataclass
class KafkaTopic:
    """A Kafka topic; ``options`` are passed to the Kafka source or sink as given.

    ``partitions`` is the topic's number of partitions, needed to start some of them
    at a given offset and the others at their earliest.
    """

    bootstrap_servers: str
    topic: str
    partitions: int = 0
    options: dict[str, str] = field(default_factory=dict)


@dataclass
class FolderTopic:
    """A folder of Parquet files holding message envelopes (``ENVELOPE_SCHEMA``).

    Messages published to it continue the offsets it holds, so one job may publish at a time.
    """

    path: str
    max_files_per_trigger: int | None = None
    file_glob: str | None = None


class PublishError(RuntimeError):
    """Raised when not every message reached the topic."""


def publish(messages: DataFrame, topic: KafkaTopic | FolderTopic) -> int:
    """Write one keyless message per row of ``messages`` (column ``value``); return the count sent.

    The count is observed on the write itself, so it is exactly what the sink
    accepted; any write failure fails the job.
    """
    obs = Observation("published")
    payload = messages.select(F.col("value").cast("binary").alias("value")).observe(obs, F.count(F.lit(1)).alias("sent"))
    if isinstance(topic, KafkaTopic):
        writer = payload.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
        writer = writer.option("topic", topic.topic).options(**topic.options)
        writer.save()
    else:
        name = topic.path.rstrip("/").rsplit("/", 1)[-1]
        stamped = payload.select(
            F.spark_partition_id().alias("kafka_partition"), next_offsets(messages.sparkSession, topic).alias("kafka_offset"),
            F.current_timestamp().alias("kafka_timestamp"), F.lit(name).alias("topic"), "value",
        )
        stamped.write.mode("append").parquet(topic.path)
    sent = obs.get.get("sent", 0)
    return int(sent)


def next_offsets(spark: SparkSession, topic: FolderTopic) -> Column:
    """The offset of each row to publish.

    Every task writes to the topic partition of its own number and counts on from the
    highest offset there, so offsets have no gaps and rows need no shuffle.
    """
    ends = read_store(spark, topic.path, S.ENVELOPE_SCHEMA).where("kafka_partition >= 0").groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("last")).collect()
    starts = [0] * (max((r["kafka_partition"] for r in ends), default=-1) + 1)
    for r in ends:
        starts[r["kafka_partition"]] = r["last"] + 1
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return F.coalesce(F.get(constant_array(starts, "bigint"), F.spark_partition_id()), F.lit(0)) + row_in_task


def first_start(spark: SparkSession, checkpoint: str, starting_offsets: dict[int, int] | str) -> dict[int, int] | str:
    """The starting positions of the first run with this checkpoint, which later runs keep whatever they ask for."""
    path = f"{checkpoint.rstrip('/')}/start"
    kept = read_store(spark, path, "start string").first()
    if kept is None:
        spark.createDataFrame([(json.dumps(starting_offsets),)], "start string").coalesce(1).write.parquet(path)
        return starting_offsets
    start = json.loads(kept["start"])
    return {int(p): o for p, o in start.items()} if isinstance(start, dict) else start


def read_folder_topic(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    reader = spark.read.schema(S.ENVELOPE_SCHEMA)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader.parquet(topic.path)


def subscribe(
    spark: SparkSession,
    topic: KafkaTopic | FolderTopic,
    starting_offsets: dict[int, int] | str = "earliest",
) -> DataFrame:
    """Stream the topic's envelopes under the record's column names.

    Reading starts at ``starting_offsets``: ``earliest``, ``latest`` or a map of
    partition to first offset, with the earliest for partitions that it lacks.  Later
    runs resume from the stream checkpoint and take the positions of the first, which
    ``first_start`` keeps.  Expired offsets are tolerated.
    """
    if isinstance(topic, KafkaTopic):
        if isinstance(starting_offsets, dict):
            starts = dict.fromkeys(range(topic.partitions), EARLIEST) | starting_offsets
            start = json.dumps({topic.topic: {str(p): o for p, o in starts.items()}})
        else:
            start = starting_offsets
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.topic)
            .option("startingOffsets", start)
            .option("failOnDataLoss", "false")
            .options(**topic.options)
            .load()
        )
        return raw.select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("kafka_timestamp"), "topic", "value",
        )
    reader = spark.readStream.schema(S.ENVELOPE_SCHEMA)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    stream = reader.parquet(topic.path)
    if isinstance(starting_offsets, dict) and starting_offsets:
        cond = F.lit(True)
        for p, o in starting_offsets.items():
            cond = F.when(F.col("kafka_partition") == p, F.col("kafka_offset") >= o).otherwise(cond)
        stream = stream.where(cond)
    return stream
