"""Small built inputs whose expected results are known in advance."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.times import iso_utc
from cardiowatch.operators import analytics as A
from cardiowatch.operators import features as FE
from cardiowatch.operators import training as TR
from cardiowatch.operators.messages import decode_messages
from cardiowatch.plans import intake
from cardiowatch.sources.topic import FolderTopic, publish, read_folder_topic

HEADER = "Age,Sex,ChestPainType,RestingBP,Cholesterol,FastingBS,RestingECG,MaxHR,ExerciseAngina,Oldpeak,ST_Slope,HeartDisease"
# Two clinical rows made up for the test, in the export layout.
ROWS = ["40,M,ATA,140,289,0,Normal,172,N,0,Up,0", "49,F,NAP,160,180,0,Normal,156,N,1,Flat,1"]


def _lines(spark, rows):
    data = [("heart.csv", 1, HEADER)] + [("heart.csv", i + 2, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no int, line string")


def test_two_rows_encode_with_lineage(spark):
    sent = intake.csv_messages(spark, "unused", lines=_lines(spark, ROWS)).orderBy("row_number").collect()
    docs = [json.loads(r["value"]) for r in sent]
    assert [d["row_number"] for d in docs] == [1, 2]
    assert docs[0]["Age"] == 40 and docs[0]["Oldpeak"] == 0.0 and docs[0]["source_file"] == "heart.csv"
    assert docs[1]["ST_Slope"] == "Flat" and docs[1]["HeartDisease"] == 1
    assert '"Age":40' in sent[0]["value"]


def test_republishing_rows_decodes_every_message(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    five = ROWS + ["50,M,ASY,130,250,1,ST,120,Y,2.5,Down,1"] * 3
    first = intake.csv_messages(spark, "unused", lines=_lines(spark, ROWS))
    second = intake.csv_messages(spark, "unused", lines=_lines(spark, five))
    assert publish(first.select(F.encode("value", "UTF-8").alias("value")), topic) == 2
    assert publish(second.select(F.encode("value", "UTF-8").alias("value")), topic) == 5
    decoded = decode_messages(read_folder_topic(spark, topic))
    assert decoded.count() == 7


def test_summary_of_25_predictions(spark):
    labels = [("risk",)] * 6 + [("no_risk",)] * 19
    store = spark.createDataFrame(labels, "prediction_label string")
    counts = A.label_counts(store).first()
    assert (counts["total"], counts["risk"], counts["no_risk"]) == (25, 6, 19)
    pct = store.agg(A.risk_percentage(F.count(F.lit(1)), F.count_if(A.is_risk())).alias("p")).first()["p"]
    assert pct == 24.0


def test_time_format(spark):
    df = spark.createDataFrame([(datetime(2026, 5, 17, 1, 54, 2, 509000),), (datetime(2026, 5, 17, 1, 54, 2),)], "t timestamp")
    assert [r[0] for r in df.select(iso_utc(F.col("t"))).collect()] == ["2026-05-17T01:54:02.509000", "2026-05-17T01:54:02"]


def test_balanced_weights_of_406_and_328(spark):
    df = spark.createDataFrame([(1,)] * 406 + [(0,)] * 328 + [(None,)] * 3, "HeartDisease int")
    w = {r["HeartDisease"]: r["weight"] for r in FE.balanced_weights(df).collect()}
    assert w[1] == pytest.approx(0.903941, abs=1e-6) and w[0] == pytest.approx(1.118902, abs=1e-6)


def test_metrics_of_the_published_confusion_matrix(spark):
    rows = [(1, 1)] * 95 + [(1, 0)] * 12 + [(0, 1)] * 7 + [(0, 0)] * 70
    m = TR.confusion_metrics(spark.createDataFrame(rows, "prediction int, HeartDisease int")).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (95, 12, 7, 70)
    assert m["accuracy"] == pytest.approx(165 / 184) and m["precision"] == pytest.approx(95 / 107)
    assert m["recall"] == pytest.approx(95 / 102) and m["f1"] == pytest.approx(190 / 209)
    none = TR.confusion_metrics(spark.createDataFrame([(0, 1), (0, 0)], "prediction int, HeartDisease int")).first()
    assert (none["precision"], none["recall"], none["f1"]) == (0.0, 0.0, 0.0)


def test_auc_edges(spark):
    tied = spark.createDataFrame([(0.3, 1), (0.3, 0), (0.3, 1)], "probability double, HeartDisease int")
    assert TR.exact_auc(tied) == pytest.approx(0.5)
    one_class = spark.createDataFrame([(0.3, 1), (0.9, 1)], "probability double, HeartDisease int")
    assert TR.exact_auc(one_class) is None
    ranked = spark.createDataFrame([(0.1, 0), (0.4, 1), (0.35, 0), (0.8, 1)], "probability double, HeartDisease int")
    assert TR.exact_auc(ranked) == pytest.approx(1.0)


def test_margin_zero_is_no_risk(spark):
    from cardiowatch.operators.scoring import LogisticModel, score

    m = LogisticModel(version="flat", intercept=0.0)
    out = score(spark.createDataFrame([(1,)], "Age int"), m).first()
    assert (out["prediction"], out["prediction_label"], out["probability"]) == (0, S.NO_RISK_LABEL, 0.5)


def test_unseen_category_gets_no_weight(spark):
    from cardiowatch.operators.scoring import LogisticModel, score

    m = LogisticModel(version="c", level_weight={"Sex": {"M": 2.0}}, categorical_fill={"Sex": "M"})
    rows = score(spark.createDataFrame([("zz",), (None,), ("M",)], "Sex string"), m).collect()
    assert [r["prediction"] for r in rows] == [0, 1, 1]


def test_split_with_a_singleton_class_is_unstratified(spark):
    rows = [(i, 1) for i in range(9)] + [(100, 0)]
    cases = spark.createDataFrame(rows, "case_id long, HeartDisease int")
    sides = {r["case_id"]: r["side"] for r in TR.split(cases, stratify=True).collect()}
    plain = {r["case_id"]: r["side"] for r in TR.split(cases, stratify=False).collect()}
    assert sides == plain and sum(1 for s in sides.values() if s == "test") == TR.test_size(10)


def test_single_class_cannot_train(spark):
    cases = spark.createDataFrame([(i, 40 + i, 1) for i in range(6)], "case_id long, Age int, HeartDisease int")
    for c in S.CLINICAL_COLUMNS:
        if c not in cases.columns:
            cases = cases.withColumn(c, F.lit(None).cast("double" if c == "Oldpeak" else "int" if c in S.INTEGER_COLUMNS else "string"))
    pre = FE.fit_preprocessing(cases)
    with pytest.raises(TR.TrainingDataError):
        TR.fit_logistic(cases, pre)


def test_moments_and_unseen_levels(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c"), (4.0, "a")], "Age double, Sex string")
    for c in S.NUMERIC_FEATURES[1:]:
        df = df.withColumn(c, F.lit(5.0))
    for c in S.CATEGORICAL_FEATURES[1:]:
        df = df.withColumn(c, F.lit("x"))
    pre = FE.fit_preprocessing(df)
    assert pre.means["Age"] == pytest.approx(2.5) and pre.stds["Age"] == pytest.approx(1.118034, abs=1e-6)
    assert pre.stds["RestingBP"] == 1.0
    new = spark.createDataFrame([("zz",)], "Sex string")
    for c in S.NUMERIC_FEATURES:
        new = new.withColumn(c, F.lit(5.0))
    for c in S.CATEGORICAL_FEATURES[1:]:
        new = new.withColumn(c, F.lit("x"))
    vec = new.select(pre.vector().alias("v")).first()["v"]
    sex_block = vec[len(S.NUMERIC_FEATURES):len(S.NUMERIC_FEATURES) + 3]
    assert sex_block == [0.0, 0.0, 0.0]
    assert vec[1] == 0.0


def test_label_folding(spark):
    store = spark.createDataFrame([("risk",), (None,), ("",)], "prediction_label string")
    assert {r["label"]: r["rows"] for r in A.label_distribution(store).collect()} == {"risk": 1, "unknown": 2}


def test_record_keys(spark):
    from cardiowatch.operators.store import with_record_key

    rows = [(0, 5, 1, 1), (1, 5, 1, 2), (None, 7, 3, 4), (2, None, 3, 5)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, ingestion_batch_id long, batch_row_number long")
    keys = [(r["key_kind"], r["key_a"], r["key_b"]) for r in with_record_key(df).collect()]
    assert keys == [("position", 0, 5), ("position", 1, 5), ("batch", 3, 4), ("batch", 3, 5)]


def test_file_without_header_line(spark):
    # A made-up export whose first line is absent.
    data = [("x.csv", 2, "40,M"), ("x.csv", 3, ""), ("heart.csv", 1, HEADER), ("heart.csv", 2, ROWS[0])]
    lines = spark.createDataFrame(data, "file_name string, line_no int, line string")
    missing = {r["file_name"]: r["missing"] for r in intake.csv_header_check(spark, "unused", lines=lines).collect()}
    assert missing == {"x.csv": sorted(S.CLINICAL_COLUMNS)}
    report = {r["file_name"]: r for r in intake.csv_file_report(spark, "unused", lines=lines).collect()}
    assert report["x.csv"]["header_ok"] is False and report["x.csv"]["blank_lines"] == 1
    assert report["heart.csv"]["header_ok"] is True and report["heart.csv"]["data_rows"] == 1
    assert intake.csv_to_table(spark, "unused", lines=lines).count() == 1
