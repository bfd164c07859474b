"""Rows followed from exported files to predictions, repaired messages and reasons for a score."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest
from conftest import assert_same_rows, duckdb_rows, normalized_rows

from cardiowatch import schema as S
from cardiowatch.operators.scoring import load_model, score
from cardiowatch.plans import intake, messages, store, tracing, validation
from cardiowatch.streaming import jobs


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_delivery_audit_matches_a_plain_count(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    audit = tracing.delivery_audit(spark, path, f"{tmp_path}/report").collect()
    sent = {(r.kafka_partition, r.kafka_offset): r for r in messages.json_decode(spark, path).collect()}
    sources = {
        "exported": intake.csv_to_table(spark, path).collect(), "messages": sent.values(),
        "recorded": spark.read.parquet(f"{path}/record_store.parquet").collect(),
        "predicted": spark.read.parquet(f"{path}/risk_store.parquet").collect(),
    }
    counts = {name: Counter((r.source_file, r.row_number) for r in rows) for name, rows in sources.items()}
    every = {k for c in counts.values() for k in c if None not in k}
    expected = {(*k, counts["exported"][k] > 0, *[counts[s][k] for s in ("messages", "recorded", "predicted")]) for k in every}
    assert len(audit) == len(every) and {tuple(r)[:6] for r in audit} == expected
    assert all(r.lost == (r.exported and r.messages + r.recorded + r.predicted == 0) for r in audit)
    report = {r.source: r.records for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    for source, c in counts.items():
        assert report.get(source, 0) == sum(n for k, n in c.items() if None in k)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_training_table_is_the_same_once_all_messages_are_stored(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    training = tracing.training_from_intake(spark, path, f"{tmp_path}/training", f"{tmp_path}/report")
    everything = store.keyed_sink(spark, path)
    everything.write.parquet(f"{tmp_path}/tables/record_store.parquet")
    con_sql = tracing.TRAINING_FROM_INTAKE_STORED_SQL.replace(
        "FROM record_store", f"FROM read_parquet('{tmp_path}/tables/record_store.parquet/*.parquet')")
    assert_same_rows(training, duckdb_rows(path, con_sql))
    left_out = sum(r.records for r in spark.read.parquet(f"{tmp_path}/report").collect())
    assert left_out + training.count() == everything.count()


def test_files_become_predictions_once(spark, tables_dir, tmp_path):
    report = f"{tmp_path}/report"
    got = jobs.csv_to_predictions(spark, tables_dir, report_path=report)
    expected = score(intake.csv_to_table(spark, tables_dir), load_model(spark, tables_dir, "lr_balanced_v3"))
    assert_same_rows(got.drop("model_version"), expected.select(got.drop("model_version").columns).collect())
    run = spark.read.parquet(f"{report}/run").first()
    assert (run.sent, run.drained) == (got.count(), True)
    left_out = spark.read.parquet(f"{report}/left_out")
    assert normalized_rows(left_out.collect()) == normalized_rows(intake.csv_header_check(spark, tables_dir).collect())


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_reasons_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(validation.explain_risk(spark, path), duckdb_rows(path, validation.EXPLAIN_RISK_SQL))


def test_reasons_add_up_to_the_score(spark, tables_dir):
    model = load_model(spark, tables_dir, "lr_balanced_v3")
    rows = score(spark.read.parquet(f"{tables_dir}/risk_store.parquet").where("model_version = 'lr_balanced_v3'"), model)
    expected = {r.record_id: r.probability for r in rows.collect()}
    total = Counter()
    for r in validation.explain_risk(spark, tables_dir).collect():
        total[r.record_id] += r.contribution
    for record, probability in expected.items():
        assert 1 / (1 + math.exp(-total[record] - model.intercept)) == pytest.approx(probability, rel=1e-9)


# Made-up messages: the members that differ from a complete one, and what is recovered from them.
COMPLETE = {"Age": "54", "Sex": '"M"', "ChestPainType": '"ASY"', "RestingBP": "120", "Cholesterol": "200", "FastingBS": "0",
            "RestingECG": '"Normal"', "MaxHR": "150", "ExerciseAngina": '"N"', "Oldpeak": "1.5", "ST_Slope": '"Flat"'}
REPAIRS = [
    ({}, {}),
    ({"Age": '" 61 "'}, {"Age": 61}),
    ({"Age": "61.9"}, {"Age": 61}),
    ({"Age": None, "age": "61"}, {"Age": 61}),
    ({"Age": None, "age": "61", "AGE": "62"}, {}),
    ({"Age": "null", "age": "61"}, {}),
    ({"Age": "true"}, {}),
    ({"Age": "[61]"}, {}),
    ({"Oldpeak": '"2.5"', "MaxHR": '"1e2"'}, {"MaxHR": 100, "Oldpeak": 2.5}),
    ({"Oldpeak": '"nan"'}, {}),
    ({"Oldpeak": '"inf"'}, {}),
    ({"Sex": None, "SEX": '" F "'}, {"Sex": "F"}),
    ({"Sex": None, "SEX": "1.50"}, {"Sex": "1.50"}),
    ({"Sex": None, "SEX": "true"}, {}),
    ({"Sex": None, "SEX": "NaN"}, {}),
    ({"Sex": None, "SEX": '{"a":1}'}, {}),
    ({"Sex": None, "other": '{"Sex":"F"}'}, {}),
]


def test_dropped_values_are_recovered(spark, tables_dir, tmp_path):
    rows = []
    for offset, (changes, _) in enumerate(REPAIRS):
        members = {k: v for k, v in (COMPLETE | changes).items() if v is not None}
        text = "{" + ",".join(f'"{k}":{v}' for k, v in members.items()) + "}"
        rows += [(0, offset, datetime(2026, 1, 1), "t", text.encode())] * 2  # every message is delivered twice
    rows.append((0, len(REPAIRS), datetime(2026, 1, 1), "t", b'{"Age":"54"'))
    spark.createDataFrame(rows, S.ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/intake_messages.parquet")
    for table in ("model_inputs", "model_terms"):
        spark.read.parquet(f"{tables_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")

    repaired = messages.repair_messages(spark, str(tmp_path))
    got = {r.kafka_offset: r for r in repaired.collect()}
    assert repaired.count() == len(got)
    found = {offset: {f: r[f] for f in r.recovered} for offset, r in got.items()}
    assert found == {offset: values for offset, (_, values) in enumerate(REPAIRS) if values}
    assert got[8].recovered == ["MaxHR", "Oldpeak"]
    model = load_model(spark, tables_dir, "lr_balanced_v3")
    for r in score(repaired.drop(*S.SCORE_COLUMNS), model).collect():
        assert r.probability == got[r.kafka_offset].probability
        assert r.RestingBP == 120 and r.previous_probability != r.probability
