"""Large tables are folders of part files; payloads, times and missing columns keep their meaning."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import normalized_rows
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.times import from_iso_utc, iso_utc, utc_hour_start
from cardiowatch.operators.messages import decode_messages
from cardiowatch.plans import modeling
from cardiowatch.streaming import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, tables_dir, tmp_path_factory):
    """The tables with the topic split into several part files."""
    out = str(tmp_path_factory.mktemp("parts"))
    for name in os.listdir(tables_dir):
        if name != "intake_messages.parquet":
            shutil.copy(os.path.join(tables_dir, name), out)
    spark.read.parquet(f"{tables_dir}/intake_messages.parquet").repartition(5).write.parquet(f"{out}/intake_messages.parquet")
    return out


WRITE_TIMES = {"inserted_at", "processed_at", "written_at", "ingestion_batch_id", "batch_row_number"}


@pytest.mark.parametrize("query", [
    jobs.stream_decode, jobs.stream_subscribe, jobs.stream_ingest, jobs.stream_ingest_accounting, jobs.stream_score,
    jobs.stream_model_refresh, jobs.stream_risk_by_hour, jobs.console_sink])
def test_streams_read_folders_of_part_files(spark, tables_dir, folder_tables, query):
    def rows(folder):
        df = query(spark, folder)
        return normalized_rows(df.select(*(c for c in df.columns if c not in WRITE_TIMES)).collect())

    assert rows(folder_tables) == rows(tables_dir) != []


def test_unfinished_stream_is_an_error(spark, tables_dir):
    with pytest.raises(TimeoutError):
        jobs.stream_decode(spark, tables_dir, settings=jobs.StreamSettings(timeout_seconds=0.01), show=False)


# Deliberately damaged payloads, made up for the test.
@pytest.mark.parametrize("payload, malformed, fields", [
    ('{"Age":54,"Sex":"M"}', False, {"Age": 54, "Sex": "M"}),
    ('{"Age":"54","Oldpeak":NaN,"Sex":"M"}', False, {"Age": None, "Oldpeak": "NaN", "Sex": "M"}),
    ('{"Oldpeak":"NaN","Age":54}', False, {"Oldpeak": None, "Age": 54}),
    ('{"Oldpeak":"Infinity","Age":54}', False, {"Oldpeak": None, "Age": 54}),
    ('{"n":{"Oldpeak":"1"},"Oldpeak":NaN}', False, {"Oldpeak": "NaN"}),
    ('{"n":{"Oldpeak":NaN},"Oldpeak":"NaN"}', False, {"Oldpeak": None}),
    ('{"Sex":1.50,"ST_Slope":"1.50","RestingECG":1e2,"ExerciseAngina":7}', False,
     {"Sex": "1.50", "ST_Slope": "1.50", "RestingECG": "1e2", "ExerciseAngina": "7"}),
    ('{"n":{"Sex":3.10},"Sex":1.50}', False, {"Sex": "1.50"}),
    ('{"Age":54} trailing', True, {"Age": None}),
    ('{"Age":54}]', True, {"Age": None}), ('{"Age":54}] x', True, {"Age": None}), ('{"Age":54},', True, {"Age": None}),
    ('{"Age":54}{"Age":55}', True, {"Age": None}),
    ('{"Age":54},{"Age":55}', True, {"Age": None}),
    ("{'Age':54}", True, {"Age": None}),
    ('[{"Age":54}]', True, {"Age": None}),
    ("null", True, {"Age": None}), ("", True, {"Age": None}), ('{"Age":54', True, {"Age": None}), ("{}", False, {"Age": None}),
])
def test_one_json_object(spark, payload, malformed, fields):
    row = [(0, 1, None, "t", payload.encode())]
    envelope = spark.createDataFrame(row, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp, topic string, value binary")
    got = decode_messages(envelope, with_malformed=True).first()
    assert got.malformed == malformed
    assert {k: str(got[k]).replace("nan", "NaN") if k == "Oldpeak" and got[k] is not None else got[k] for k in fields} == fields


def test_utc_times_in_any_session_zone(spark):
    """Every quarter hour around a change to daylight saving."""
    start = 1_772_928_000_000_000  # 2026-03-08 00:00 UTC
    times = spark.range(96).select(F.timestamp_micros(F.col("id") * 900_000_000 + start + F.col("id") % 2 * 5).alias("t"))
    shown = times.select(iso_utc("t").alias("text"), F.unix_micros("t").alias("t"), F.unix_micros(utc_hour_start(F.col("t"))).alias("hour"),
                         F.unix_micros(from_iso_utc(iso_utc(F.col("t")))).alias("back"))
    want = shown.collect()
    assert want[9].text == "2026-03-08T02:15:00.000005" and want[8].text == "2026-03-08T02:00:00"
    assert all(r.back == r.t and r.hour == r.t - r.t % 3_600_000_000 for r in want)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert shown.collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("column", ["Sex", "Age", S.TARGET])
def test_training_needs_every_column(spark, tables_dir, tmp_path, column):
    spark.read.parquet(f"{tables_dir}/cardiac_cases.parquet").drop(column).write.parquet(f"{tmp_path}/cardiac_cases.parquet")
    with pytest.raises(S.MissingColumnsError, match=column):
        modeling.training_run(spark, str(tmp_path))
