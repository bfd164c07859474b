"""Feature preparation, scoring, splitting, fitting and evaluation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from conftest import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators import features as FE
from cardiowatch.operators import training as TR
from cardiowatch.operators.artifact import ModelArtifactMissing, load_model_artifact
from cardiowatch.operators.scoring import score
from cardiowatch.plans import modeling as Q

SQL_CASES = [
    (Q.class_distribution, Q.CLASS_DISTRIBUTION_SQL),
    (Q.feature_project, Q.FEATURE_PROJECT_SQL),
    (Q.duplicate_cases, Q.DUPLICATE_CASES_SQL),
    (Q.balanced_weights, Q.BALANCED_WEIGHTS_SQL),
    (Q.impute_median, Q.IMPUTE_MEDIAN_SQL),
    (Q.standard_scale, Q.STANDARD_SCALE_SQL),
    (Q.impute_mode, Q.IMPUTE_MODE_SQL),
    (Q.one_hot, Q.ONE_HOT_SQL),
    (Q.score_risk, Q.SCORE_RISK_SQL),
    (Q.classification_metrics, Q.CLASSIFICATION_METRICS_SQL),
    (Q.roc_auc, Q.ROC_AUC_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duckdb_rows(path, sql))


def test_statistics_on_small_columns(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (3.0, "b"), (4.0, "a"), (None, "c"), (float("nan"), None), (None, None), (None, None)],
        "Age double, Sex string",
    )
    med = {r["feature"]: r["median"] for r in FE.exact_medians(df, ["Age"]).collect()}
    assert med["Age"] == 2.5
    mode = {r["feature"]: r["mode"] for r in FE.modes(df, ["Sex"]).collect()}
    assert mode["Sex"] == "a"
    constant = spark.createDataFrame([(5.0,), (5.0,)], "Age double")
    assert {r["feature"]: r["median"] for r in FE.exact_medians(constant, ["Age"]).collect()}["Age"] == 5.0
    empty = spark.createDataFrame([(None,)], "Age double")
    assert {r["feature"]: r["median"] for r in FE.exact_medians(empty, ["Age"]).collect()}["Age"] is None


def test_approx_median_rank_error(spark, tables_dir):
    exact = {r["feature"]: r["median"] for r in Q.impute_median(spark, tables_dir).collect()}
    approx = {r["feature"]: r["median"] for r in Q.impute_median_approx(spark, tables_dir).collect()}
    for f in S.NUMERIC_FEATURES:
        vals = sorted(v for (v,) in duckdb_rows(tables_dir, f"SELECT CAST({f} AS DOUBLE) FROM cardiac_cases WHERE {f} IS NOT NULL AND NOT isnan({f})"))
        m = len(vals)
        lo = sum(1 for v in vals if v < approx[f]) + 1
        hi = sum(1 for v in vals if v <= approx[f])
        assert lo - 0.001 * m <= m / 2 + 1 and hi + 0.001 * m >= m / 2 - 1, (f, exact[f], approx[f])


def test_test_sizes():
    assert [TR.test_size(n) for n in (5, 9, 10, 49, 50, 918)] == [2, 4, 3, 15, 10, 184]
    q = TR.class_quotas({1: 508, 0: 410}, 184)
    assert q == {1: 102, 0: 82}


@pytest.mark.parametrize("query", [Q.holdout_split, Q.stratified_split])
def test_split_is_exact_and_reproducible(spark, tables_dir, query):
    rows = {r["case_id"]: r["side"] for r in query(spark, tables_dir).collect()}
    n = duckdb_rows(tables_dir, "SELECT count(*) FROM cardiac_cases WHERE HeartDisease IN (0, 1)")[0][0]
    assert len(rows) == n
    assert sum(1 for s in rows.values() if s == "test") == TR.test_size(n)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["case_id"]: r["side"] for r in query(spark, tables_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == rows
    other = {r["case_id"]: r["side"] for r in query(spark, tables_dir, seed=7).collect()}
    assert other != rows


def test_stratified_split_keeps_class_shares(spark, tables_dir):
    sides = Q.stratified_split(spark, tables_dir)
    cases = spark.read.parquet(f"{tables_dir}/cardiac_cases.parquet")
    joined = sides.join(cases, "case_id").groupBy("HeartDisease").agg(
        {"case_id": "count", "side": "max"}
    ).collect()
    counts = {r["HeartDisease"]: r["count(case_id)"] for r in joined}
    n = sum(counts.values())
    test_total = TR.test_size(n)
    per_class = {r["HeartDisease"]: r["n"] for r in sides.join(cases, "case_id").where("side = 'test'").groupBy("HeartDisease").count().withColumnRenamed("count", "n").collect()}
    for c, rows in counts.items():
        assert abs(per_class.get(c, 0) - rows * test_total / n) <= 1


def _newton(x: np.ndarray, y: np.ndarray, s: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise 0.5*|beta|^2 + sum s*log(1+exp(-t*x.beta)) with an appended intercept column."""
    xa = np.hstack([x, np.ones((x.shape[0], 1))])
    t = np.where(y == 1, 1.0, -1.0)
    beta = np.zeros(xa.shape[1])
    for _ in range(iters):
        m = t * (xa @ beta)
        p = 1.0 / (1.0 + np.exp(m))
        grad = beta - xa.T @ (s * t * p)
        hess = np.eye(len(beta)) + (xa * (s * p * (1 - p))[:, None]).T @ xa
        beta = beta - np.linalg.solve(hess, grad)
    return beta


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_logistic_fit_matches_newton(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r["term"]: r["weight"] for r in Q.logistic_fit(spark, tables_dir).collect()}
    vec = Q.feature_vectors(spark, tables_dir).where("label IN (0, 1)")
    # Preprocessing of the fit is over labelled rows only; refit it the same way here.
    cases = TR.labelled(spark.read.parquet(f"{tables_dir}/cardiac_cases.parquet"))
    pre = FE.fit_preprocessing(cases)
    rows = cases.select(pre.vector().alias("v"), "HeartDisease").collect()
    x = np.array([r["v"] for r in rows])
    y = np.array([r["HeartDisease"] for r in rows])
    n, n1 = len(y), int(y.sum())
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta = _newton(x, y, s)
    names = pre.term_names() + ["intercept"]
    assert set(got) == set(names)
    for name, b in zip(names, beta):
        assert abs(got[name] - b) <= max(1e-5 * abs(b), 1e-7), (name, got[name], b)
    assert vec.count() == n


def test_model_roundtrip_and_missing_artifact(spark, tables_dir, tmp_path):
    rows = Q.model_roundtrip(spark, tables_dir, path=str(tmp_path / "art")).collect()
    terms = {(r["feature"], r["level"]): r["weight"] for r in rows if r["kind"] == "term"}
    reg = {(f, l): w for f, l, w in duckdb_rows(tables_dir, "SELECT feature, level, weight FROM model_terms WHERE model_version = 'lr_balanced_v3'")}
    assert terms == reg
    with pytest.raises(ModelArtifactMissing):
        load_model_artifact(spark, str(tmp_path / "nothing-here"))


def test_training_run(spark, tables_dir, tmp_path):
    row = Q.training_run(spark, tables_dir, out_dir=str(tmp_path / "run")).first()
    n = row["positives"] + row["negatives"]
    assert row["train_rows"] + row["test_rows"] == n
    assert row["test_rows"] == TR.test_size(n)
    rejected = duckdb_rows(tables_dir, "SELECT count(*) FROM cardiac_cases WHERE HeartDisease IS NULL OR HeartDisease NOT IN (0, 1)")[0][0]
    assert row["rejected_rows"] == rejected
    assert 0.0 <= row["accuracy"] <= 1.0 and row["roc_auc"] is not None
    assert (tmp_path / "run" / "report").exists()
    assert not math.isnan(row["f1"])


@pytest.mark.parametrize("version", ["lr_balanced_v1", "lr_balanced_v2"])
def test_score_risk_other_versions(spark, odd_dir, version):
    sql = Q.SCORE_RISK_SQL.replace("lr_balanced_v3", version)
    assert_same_rows(Q.score_risk(spark, odd_dir, model=version), duckdb_rows(odd_dir, sql))


def test_unknown_model_is_an_error(spark, tables_dir):
    from cardiowatch.operators.scoring import UnknownModelError

    with pytest.raises(UnknownModelError):
        Q.score_risk(spark, tables_dir, model="no_such_model")


def _made_up_cases(spark, n: int, levels: int):
    """Invented cases whose ``Sex`` holds ``levels`` different texts, a third of which raise the risk."""
    i = F.col("id")
    odd = F.crc32(i.cast("string"))
    return spark.range(n).select(
        i.alias("case_id"), *[(odd % (7 + k)).cast("double").alias(f) for k, f in enumerate(S.NUMERIC_FEATURES)],
        F.concat(F.lit("clinic "), (i % levels).cast("string")).alias("Sex"),
        *[(odd % 3).cast("string").alias(f) for f in S.CATEGORICAL_FEATURES[1:]],
        F.when(i % levels % 3 == 0, 1).otherwise(F.when(odd % 5 == 0, 1).otherwise(0)).alias("HeartDisease"))


def test_solvers_agree(spark, monkeypatch):
    cases = _made_up_cases(spark, 3000, 40)
    pre = FE.fit_preprocessing(cases)
    exact = dict(TR.model_terms(TR.fit_logistic(cases, pre), pre))
    monkeypatch.setattr(TR, "NEWTON_TERMS", 0)
    sparse = dict(TR.model_terms(TR.fit_logistic(cases, pre), pre))
    assert exact.keys() == sparse.keys() and len(exact) > 50
    assert all(sparse[t] == pytest.approx(w, rel=1e-5, abs=1e-6) for t, w in exact.items())


def test_a_feature_with_fifty_thousand_levels(spark):
    cases = _made_up_cases(spark, 150_000, 50_000)
    model = TR.fit_logistic(cases, FE.fit_preprocessing(cases), max_iter=8)
    assert len(model.level_weight["Sex"]) == 50_000
    metrics = TR.confusion_metrics(score(cases, model)).first()
    assert metrics["accuracy"] > 0.8
