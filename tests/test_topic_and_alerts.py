"""Publishing, starting positions, alerts and store versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators.scoring import UnknownModelError, load_model
from cardiowatch.plans import messages as MQ
from cardiowatch.plans import store as SQ
from cardiowatch.sources.topic import FolderTopic, publish, read_folder_topic
from cardiowatch.sources.versions import current_folder
from cardiowatch.streaming import jobs as J


def _messages(spark, first: int, count: int, tasks: int):
    """Made-up messages that differ in their row number only."""
    rows = spark.range(first, first + count, 1, tasks)
    return rows.select(F.format_string('{"Age":60,"row_number":%d}', "id").alias("value"))


def test_published_messages_are_stored_once(spark, tmp_path):
    topic, own = FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/records"
    settings = J.StreamSettings(checkpoint=f"{tmp_path}/checkpoint")
    for first, count, tasks in ((0, 10, 3), (10, 7, 4)):
        assert publish(_messages(spark, first, count, tasks), topic) == count
        stored = J.stream_ingest(spark, f"{tmp_path}/none", topic=topic, settings=settings, own_path=own)
        assert sorted(r.row_number for r in stored.collect()) == list(range(first + count))
    for r in read_folder_topic(spark, topic).groupBy("kafka_partition").agg(F.sort_array(F.collect_list("kafka_offset")).alias("o")).collect():
        assert r.o == list(range(len(r.o)))


def test_starting_positions_hold_for_the_first_run(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    publish(_messages(spark, 0, 6, 1), topic)
    settings = J.StreamSettings(checkpoint=f"{tmp_path}/checkpoint")

    def replayed(start):
        out = J.stream_subscribe(spark, f"{tmp_path}/none", start, topic, settings, f"{tmp_path}/out")
        return sorted(r.kafka_offset for r in out.collect())

    assert replayed({0: 4}) == [4, 5]
    publish(_messages(spark, 6, 3, 1), topic)
    assert replayed({0: 8}) == [4, 5, 6, 7, 8]
    assert settings.outcome.drained


def test_alerts_are_raised_once(spark, odd_dir, tmp_path):
    path = f"{tmp_path}/alerts"
    alerts = J.stream_alerts(spark, odd_dir, alerts_path=path).collect()
    topic = spark.read.parquet(f"{odd_dir}/intake_messages.parquet")
    scored = MQ.decode_messages(topic, with_malformed=True, keep=["value"]).withColumns(
        load_model(spark, odd_dir, "lr_balanced_v3").score_columns())
    risky = scored.where("prediction = 1 and not malformed").select(F.col("value").cast("string").alias("payload"), "probability")
    expected = {r.payload: r.probability for r in risky.collect()}
    assert {r.payload: r.probability for r in alerts} == expected and len(alerts) == len(expected) > 0
    assert J.stream_alerts(spark, odd_dir, alerts_path=path).count() == len(alerts)  # as after a lost checkpoint


def test_second_quarantine_run_adds_nothing(spark, odd_dir, tmp_path):
    first = MQ.malformed_quarantine(spark, odd_dir, f"{tmp_path}/bad").count()
    assert MQ.malformed_quarantine(spark, odd_dir, f"{tmp_path}/bad").count() == first > 0


def test_rescoring_writes_a_new_version(spark, odd_dir, tmp_path):
    root = f"{tmp_path}/store"
    changes = {r.record_id: r for r in SQ.rescore_store(spark, odd_dir, store_path=root).collect()}
    old = {r.record_id: r for r in spark.read.parquet(f"{odd_dir}/risk_store.parquet").collect()}
    number, folder = current_folder(spark, root)
    new = spark.read.schema(S.RISK_STORE_SCHEMA).parquet(folder)
    assert number == 1 and changes.keys() == old.keys()
    scored = {"prediction", "prediction_label", "probability", "model_version", "processed_at"}
    for r in new.collect():
        before, change = old[r.record_id], changes[r.record_id]
        assert all(str(r[c]) == str(before[c]) for c in new.columns if c not in scored)
        assert (change.previous_version, change.previous_prediction) == (before.model_version, before.prediction)
        assert change.changed == (r.prediction != before.prediction) and r.model_version == "lr_balanced_v3"
    again = SQ.rescored(new, load_model(spark, odd_dir, "lr_balanced_v3"), "lr_balanced_v3")
    assert again.where("changed or abs(probability - previous_probability) > 1e-12").count() == 0
    with pytest.raises(UnknownModelError):
        SQ.rescore_store(spark, odd_dir, "no such model", root)
    assert current_folder(spark, root)[0] == 1
