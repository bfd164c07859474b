"""Cross-validation and alarm thresholds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from conftest import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators import features as FE
from cardiowatch.operators import training as TR
from cardiowatch.operators.scoring import score
from cardiowatch.plans import validation as V


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_operating_points_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(V.operating_points(spark, path), duckdb_rows(path, V.OPERATING_POINTS_SQL))


def test_cross_validation(spark, tables_dir, tmp_path):
    rows = {r.case_id: r for r in V.cross_validation(spark, tables_dir, folds=3, report_path=f"{tmp_path}/report").collect()}
    cases = spark.read.parquet(f"{tables_dir}/cardiac_cases.parquet").where("HeartDisease in (0, 1)")
    clinical = {r.case_id: tuple(map(str, r[1:])) for r in cases.select("case_id", *S.CLINICAL_COLUMNS).collect()}
    assert rows.keys() == clinical.keys()

    fold_of = defaultdict(set)
    for case, values in clinical.items():
        fold_of[values].add(rows[case].fold)
    assert all(len(f) == 1 for f in fold_of.values())  # copies share a fold
    per_class = Counter((values[-1], *f) for values, f in fold_of.items())
    for label in "01":
        sizes = [per_class[label, fold] for fold in (1, 2, 3)]
        assert max(sizes) - min(sizes) <= 1

    # fold 2 scored by a model fitted alone on the others
    folds = spark.createDataFrame([(c, r.fold) for c, r in rows.items()], "case_id long, fold int")
    dealt = cases.join(folds, "case_id")
    others = dealt.where("fold != 2")
    model = TR.fit_logistic(others, FE.fit_preprocessing(others))
    for r in score(dealt.where("fold = 2"), model).collect():
        assert rows[r.case_id].probability == pytest.approx(r.probability, rel=1e-6)
        assert rows[r.case_id].prediction == r.prediction

    report = spark.read.parquet(f"{tmp_path}/report").orderBy("fold").collect()
    assert [r.fold for r in report] == [1, 2, 3] and all(0.5 < r.roc_auc <= 1 for r in report)


def test_folds_do_not_depend_on_partitioning(spark, odd_dir):
    cases = spark.read.parquet(f"{odd_dir}/cardiac_cases.parquet")
    one = V.folds_of_cases(cases, 5, 42).select("case_id", "fold")
    other = V.folds_of_cases(cases.repartition(7, F.rand(1)), 5, 42).select("case_id", "fold")
    assert one.exceptAll(other).count() == 0 and one.count() == TR.labelled(cases).count()
