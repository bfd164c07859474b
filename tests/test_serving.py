"""Serving and dashboard queries against SQL statements of what they return."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import assert_same_rows, duckdb_rows

from cardiowatch.operators import analytics as A
from cardiowatch.plans import serving as Q

CASES = [
    (Q.store_scan, Q.STORE_SCAN_SQL),
    (Q.label_filter, Q.LABEL_FILTER_SQL),
    (Q.label_counts, Q.LABEL_COUNTS_SQL),
    (Q.model_versions, Q.MODEL_VERSIONS_SQL),
    (Q.prediction_stats, Q.PREDICTION_STATS_SQL),
    (Q.risk_percentage, Q.RISK_PERCENTAGE_SQL),
    (Q.label_distribution, Q.LABEL_DISTRIBUTION_SQL),
    (Q.stats_table, Q.STATS_TABLE_SQL),
    (Q.summary_table, Q.SUMMARY_TABLE_SQL),
    (Q.top_probability, Q.TOP_PROBABILITY_SQL),
    (Q.risk_cases, Q.RISK_CASES_SQL),
    (Q.dashboard_predictions, Q.DASHBOARD_PREDICTIONS_SQL),
    (Q.dashboard_patients, Q.DASHBOARD_PATIENTS_SQL),
    (Q.slicer_detail, Q.SLICER_DETAIL_SQL),
    (Q.kpi_measures, Q.KPI_MEASURES_SQL),
    (Q.clinical_breakdown, Q.CLINICAL_BREAKDOWN_SQL),
    (Q.risk_by_age, Q.RISK_BY_AGE_SQL),
    (Q.probability_by_chest_pain, Q.PROBABILITY_BY_CHEST_PAIN_SQL),
    (Q.probability_by_sex, Q.PROBABILITY_BY_SEX_SQL),
    (Q.model_version_comparison, Q.MODEL_VERSION_COMPARISON_SQL),
    (Q.store_prediction_quality, Q.STORE_PREDICTION_QUALITY_SQL),
    (Q.score_calibration, Q.SCORE_CALIBRATION_SQL),
    (Q.risk_by_source_file, Q.RISK_BY_SOURCE_FILE_SQL),
    (Q.risk_by_processing_hour, Q.RISK_BY_PROCESSING_HOUR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(path, sql))


def test_pages_concatenate_to_the_full_order(spark, tables_dir):
    first = Q.latest_page(spark, tables_dir, limit=7, skip=0).first()
    second = Q.latest_page(spark, tables_dir, limit=7, skip=7).first()
    both = Q.latest_page(spark, tables_dir, limit=14, skip=0).first()
    assert [i["id"] for i in first["items"]] + [i["id"] for i in second["items"]] == [i["id"] for i in both["items"]]
    assert (first["limit"], first["skip"], first["count"]) == (7, 0, 7)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_pages_after_the_last_item_equal_skipped_ones(spark, request, folder):
    path = request.getfixturevalue(folder)
    size = 50
    seen, last = [], None
    for page in range(3):
        items = Q.latest_page(spark, path, limit=size, after=last).first()["items"]
        skipped = Q.latest_page(spark, path, limit=size, skip=page * size).first()["items"]
        assert [i["id"] for i in items] == [i["id"] for i in skipped]
        seen += [i["id"] for i in items]
        last = items[-1]
    assert len(set(seen)) == len(seen) == 3 * size


def test_order_after_a_row_with_nulls(spark):
    values = [None, 1, 2]
    rows = [(r and str(r), o, p, t and datetime(2026, 1, t)) for r in values for o in values for p in values for t in values]
    table = spark.createDataFrame(rows, "record_id string, kafka_offset long, kafka_partition int, processed_at timestamp")
    ordered = table.orderBy(*A.newest_first()).collect()
    for place in (0, 13, 40, 62, 80):
        rest = table.where(A.older_than(ordered[place].asDict())).orderBy(*A.newest_first()).collect()
        assert rest == ordered[place + 1:]


def test_page_clamping_and_label_rules(spark, tables_dir):
    assert Q.latest_page(spark, tables_dir, limit=0).first()["count"] == 1
    assert Q.latest_page(spark, tables_dir, limit=9999).first()["limit"] == 500
    assert Q.latest_page(spark, tables_dir, skip=-1).first()["skip"] == 0
    assert Q.latest_page(spark, tables_dir, skip=10**7).first()["count"] == 0
    page = Q.latest_page(spark, tables_dir, label="risk").first()
    assert all(i["prediction_label"] == "risk" for i in page["items"])
    with pytest.raises(ValueError):
        Q.latest_page(spark, tables_dir, label="RISK")
    with pytest.raises(ValueError):
        Q.label_filter(spark, tables_dir, "maybe")
    assert Q.label_filter(spark, tables_dir, "").count() == Q.store_scan(spark, tables_dir).count()
    patients = Q.patients_page(spark, tables_dir, limit=3).first()
    assert patients["count"] == 3 and "prediction" not in patients["items"][0].asDict()


def test_empty_store_summaries(spark, tmp_path):
    from cardiowatch import schema as S

    spark.createDataFrame([], S.RISK_STORE_SCHEMA).write.parquet(str(tmp_path / "risk_store.parquet"))
    stats = Q.prediction_stats(spark, str(tmp_path)).first()
    assert (stats["total"], stats["total_risk"], stats["total_no_risk"]) == (0, 0, 0)
    assert stats["average_probability"] is None and stats["latest_processed_at"] is None and stats["model_versions"] == []
    assert Q.risk_percentage(spark, str(tmp_path)).first()["risk_percentage"] == 0.0
    summary = Q.risk_summary(spark, str(tmp_path)).first()
    assert summary["total_records"] == 0 and summary["distribution"] == {} and summary["top_high_probability"] == []
    kpi = Q.kpi_measures(spark, str(tmp_path)).first()
    assert (kpi["rows"], kpi["risk_share"], kpi["mean_probability"]) == (0, 0.0, None)
    assert Q.stats_table(spark, str(tmp_path)).first()["model_versions"] == ""


def test_missing_store_reads_empty(spark, tmp_path):
    assert Q.store_scan(spark, str(tmp_path / "nowhere")).count() == 0


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_risk_summary_agrees_with_its_parts(spark, request, folder):
    path = request.getfixturevalue(folder)
    summary = Q.risk_summary(spark, path).first()
    counts = Q.label_counts(spark, path).first()
    assert (summary["total_records"], summary["risk"], summary["no_risk"]) == (counts["total"], counts["risk"], counts["no_risk"])
    dist = {r["label"]: r["rows"] for r in Q.label_distribution(spark, path).collect()}
    assert summary["distribution"] == dist
    top = [r["id"] for r in Q.top_probability(spark, path).orderBy("rank").collect()]
    assert [i["id"] for i in summary["top_high_probability"]] == top
    assert summary["risk_percentage"] == Q.risk_percentage(spark, path).first()["risk_percentage"]


def test_latest_page_json_matches_the_typed_page(spark, tables_dir):
    import json

    doc = json.loads(Q.latest_page_json(spark, tables_dir, limit=4, skip=2, label="no_risk").first()["json"])
    typed = Q.latest_page(spark, tables_dir, limit=4, skip=2, label="no_risk").first()
    assert (doc["limit"], doc["skip"], doc["count"], doc["prediction_label"]) == (4, 2, 4, "no_risk")
    assert [i["id"] for i in doc["items"]] == [i["id"] for i in typed["items"]]
    assert all(i["prediction_label"] == "no_risk" and "T" in i["processed_at"] for i in doc["items"])
    empty = json.loads(Q.latest_page_json(spark, tables_dir, skip=10**7).first()["json"])
    assert empty["items"] == [] and empty["count"] == 0 and empty["prediction_label"] is None


def test_slicers_filter_every_measure(spark, odd_dir):
    where = "WHERE prediction_label IN ('risk', '') AND Sex IN ('M') AND ChestPainType IN ('ASY', 'NAP') AND ST_Slope IN ('Flat', 'Up')"
    kpi_sql = Q.KPI_MEASURES_SQL.replace("FROM risk_store", f"FROM risk_store {where}")
    got = Q.kpi_measures(spark, odd_dir, labels=["risk", ""], sexes=["M"], chest_pains=["ASY", "NAP"], slopes=["Flat", "Up"])
    assert_same_rows(got, duckdb_rows(odd_dir, kpi_sql))
    detail_sql = Q.SLICER_DETAIL_SQL.replace("FROM risk_store", f"FROM risk_store {where}")
    detail = Q.slicer_detail(spark, odd_dir, labels=["risk", ""], sexes=["M"], chest_pains=["ASY", "NAP"], slopes=["Flat", "Up"])
    assert_same_rows(detail, duckdb_rows(odd_dir, detail_sql))
    nothing = Q.kpi_measures(spark, odd_dir, sexes=[]).first()
    assert (nothing["rows"], nothing["risk_share"], nothing["latest_prediction"]) == (0, 0.0, None)


@pytest.mark.parametrize("label", ["risk", "no_risk"])
def test_label_filter_with_a_label(spark, odd_dir, label):
    sql = Q.LABEL_FILTER_SQL + f" WHERE prediction_label = '{label}'"
    assert_same_rows(Q.label_filter(spark, odd_dir, label), duckdb_rows(odd_dir, sql))


def test_top_probability_k(spark, odd_dir):
    sql = Q.TOP_PROBABILITY_SQL.replace("LIMIT 5", "LIMIT 12")
    assert_same_rows(Q.top_probability(spark, odd_dir, k=12), duckdb_rows(odd_dir, sql))


def test_risk_by_age_bands(spark, odd_dir):
    sql = Q.RISK_BY_AGE_SQL.replace("SELECT Age,", "SELECT CAST(floor(Age / 10) * 10 AS INTEGER) AS Age,").replace(
        "GROUP BY Age", "GROUP BY 1")
    assert_same_rows(Q.risk_by_age(spark, odd_dir, band_width=10), duckdb_rows(odd_dir, sql))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_json_summaries_match_typed_ones(spark, request, folder):
    import json

    path = request.getfixturevalue(folder)
    stats = json.loads(Q.prediction_stats_json(spark, path).first()["json"])
    typed = Q.prediction_stats(spark, path).first()
    assert (stats["total"], stats["total_risk"], stats["model_versions"]) == (typed["total"], typed["total_risk"], typed["model_versions"])
    assert stats["latest_processed_at"].startswith(typed["latest_processed_at"].strftime("%Y-%m-%dT%H:%M:%S"))
    summary = json.loads(Q.risk_summary_json(spark, path).first()["json"])
    typed_summary = Q.risk_summary(spark, path).first()
    assert summary["distribution"] == typed_summary["distribution"]
    assert [i["id"] for i in summary["top_high_probability"]] == [i["id"] for i in typed_summary["top_high_probability"]]
    assert summary["risk_percentage"] == pytest.approx(typed_summary["risk_percentage"])


def test_json_summaries_of_an_empty_store(spark, tmp_path):
    import json

    from cardiowatch import schema as S

    spark.createDataFrame([], S.RISK_STORE_SCHEMA).write.parquet(str(tmp_path / "risk_store.parquet"))
    stats = json.loads(Q.prediction_stats_json(spark, str(tmp_path)).first()["json"])
    assert stats == {"total": 0, "total_risk": 0, "total_no_risk": 0, "average_probability": None,
                     "latest_processed_at": None, "model_versions": []}
    summary = json.loads(Q.risk_summary_json(spark, str(tmp_path)).first()["json"])
    assert summary["top_high_probability"] == [] and summary["distribution"] == {} and summary["risk_percentage"] == 0.0
