"""Queries that prepare features, fit, score and evaluate the risk model."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators import features as FE
from cardiowatch.operators import training as TR
from cardiowatch.operators.artifact import load_model_artifact, read_artifact, save_model
from cardiowatch.operators.scoring import load_model, score
from cardiowatch.session import new_work_dir
from cardiowatch.sources.tables import check_table_columns, read_table

log = logging.getLogger(__name__)

DEFAULT_MODEL = "lr_balanced_v3"


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cardiac_cases")


# --------------------------------------------------------------------------- checks before training
def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cases per target value, missing targets as their own row."""
    return _cases(spark, tables_dir).groupBy(S.TARGET).agg(F.count(F.lit(1)).alias("rows"))


CLASS_DISTRIBUTION_SQL = """
SELECT HeartDisease, CAST(count(*) AS BIGINT) AS rows FROM cardiac_cases GROUP BY 1
"""


def feature_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven model features of each case, numeric first, and the target."""
    return _cases(spark, tables_dir).select("case_id", *S.FEATURES, S.TARGET)


FEATURE_PROJECT_SQL = """
SELECT case_id, Age, RestingBP, Cholesterol, FastingBS, MaxHR, Oldpeak, Sex, ChestPainType, RestingECG,
       ExerciseAngina, ST_Slope, HeartDisease FROM cardiac_cases
"""


def duplicate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cases repeating the same twelve clinical values (nulls and NaN equal).

    Groups are counted first; case ids are gathered only for groups of two or
    more rows.
    """
    cases = _cases(spark, tables_dir)
    groups = cases.groupBy(*S.CLINICAL_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("case_id").alias("first_case_id")
    ).where(F.col("copies") >= 2)
    cond = [cases[c].eqNullSafe(groups[c]) for c in S.CLINICAL_COLUMNS]
    members = cases.join(groups, cond, "inner").select(groups["first_case_id"], cases["case_id"])
    ids = members.groupBy("first_case_id").agg(F.sort_array(F.collect_list("case_id")).alias("case_ids"))
    return groups.select("first_case_id", "copies").join(ids, "first_case_id")


DUPLICATE_CASES_SQL = """
SELECT min(case_id) AS first_case_id, CAST(count(*) AS BIGINT) AS copies, list_sort(list(case_id)) AS case_ids
FROM cardiac_cases
GROUP BY Age, Sex, ChestPainType, RestingBP, Cholesterol, FastingBS, RestingECG, MaxHR, ExerciseAngina,
         Oldpeak, ST_Slope, HeartDisease
HAVING count(*) >= 2
"""


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight ``n / (k * n_c)`` of each target class among rows labelled 0 or 1."""
    return FE.balanced_weights(_cases(spark, tables_dir).select(S.TARGET))


BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT HeartDisease, count(*) AS rows FROM cardiac_cases WHERE HeartDisease IN (0, 1) GROUP BY 1)
SELECT HeartDisease, CAST(rows AS BIGINT) AS rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight
FROM c
"""


# --------------------------------------------------------------------------- fitted statistics
def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric feature's present values."""
    return FE.exact_medians(_cases(spark, tables_dir)).select("feature", "median")


def _numeric_union(expr: str) -> str:
    return "\nUNION ALL ".join(f"SELECT '{f}' AS feature, {expr.format(f=f)} FROM cardiac_cases" for f in S.NUMERIC_FEATURES)


IMPUTE_MEDIAN_SQL = f"""
WITH long AS ({_numeric_union("CAST({f} AS DOUBLE) AS value")})
SELECT feature, median(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS median
FROM long GROUP BY feature
"""


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each numeric feature from a quantile sketch, for very large inputs."""
    return FE.approx_medians(_cases(spark, tables_dir)).select("feature", "median")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population std of each numeric feature after median filling."""
    cases = _cases(spark, tables_dir)
    medians = {r["feature"]: r["median"] for r in FE.exact_medians(cases).collect()}
    return FE.moments(cases, FE.Preprocessing(medians=medians))


STANDARD_SCALE_SQL = f"""
WITH long AS ({_numeric_union("CAST({f} AS DOUBLE) AS value")}),
med AS (SELECT feature, median(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS m FROM long GROUP BY 1),
filled AS (SELECT l.feature, CASE WHEN l.value IS NULL OR isnan(l.value) THEN med.m ELSE l.value END AS v
           FROM long l JOIN med USING (feature))
SELECT feature, avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 OR stddev_pop(v) IS NULL THEN 1.0 ELSE stddev_pop(v) END AS std
FROM filled GROUP BY feature
"""


def _categorical_union(expr: str) -> str:
    return "\nUNION ALL ".join(f"SELECT '{f}' AS feature, {expr.format(f=f)} FROM cardiac_cases" for f in S.CATEGORICAL_FEATURES)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature (ties to the smallest)."""
    return FE.modes(_cases(spark, tables_dir)).select("feature", "mode")


IMPUTE_MODE_SQL = f"""
WITH long AS ({_categorical_union("{f} AS value")}),
c AS (SELECT feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value COLLATE "C" ASC) AS k FROM c),
f AS (SELECT DISTINCT feature FROM long)
SELECT f.feature, r.value AS mode FROM f LEFT JOIN r ON r.feature = f.feature AND r.k = 1
"""


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted vocabulary of each categorical feature after mode filling."""
    cases = _cases(spark, tables_dir)
    fills = {r["feature"]: r["mode"] for r in FE.modes(cases).collect()}
    return FE.vocabularies(cases, fills).select("feature", "level", "position")


ONE_HOT_SQL = f"""
WITH long AS ({_categorical_union("{f} AS value")}),
d AS (SELECT DISTINCT feature, value AS level FROM long WHERE value IS NOT NULL)
SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level COLLATE "C") - 1 AS INTEGER) AS position
FROM d
"""


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's model vector: filled and scaled numerics, then indicators."""
    cases = _cases(spark, tables_dir)
    pre = FE.fit_preprocessing(cases)
    return cases.select("case_id", pre.vector().alias("features"), F.col(S.TARGET).alias("label"))


# --------------------------------------------------------------------------- splits
def holdout_split(spark: SparkSession, tables_dir: str, seed: int = TR.DEFAULT_SEED) -> DataFrame:
    """Seeded exact train/test split with the size-dependent test share."""
    return TR.split(_cases(spark, tables_dir), seed=seed, stratify=False)


def stratified_split(spark: SparkSession, tables_dir: str, seed: int = TR.DEFAULT_SEED) -> DataFrame:
    """Seeded exact split keeping class shares (plain split when a class is too small)."""
    return TR.split(_cases(spark, tables_dir), seed=seed, stratify=True)


# --------------------------------------------------------------------------- fitting
def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the class-balanced, L2-penalised logistic model on all labelled cases."""
    kept = TR.labelled(_cases(spark, tables_dir))
    pre = FE.fit_preprocessing(kept)
    model = TR.fit_logistic(kept, pre)
    return spark.createDataFrame(TR.model_terms(model, pre), "term string, weight double")


# --------------------------------------------------------------------------- scoring and evaluation
def score_risk(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Probability, prediction and label of every case under a registered model."""
    check_table_columns(spark, tables_dir, "cardiac_cases", ["case_id", *S.FEATURES])
    m = load_model(spark, tables_dir, model)
    return score(_cases(spark, tables_dir).select("case_id", *S.FEATURES), m).select(
        "case_id", "prediction", "prediction_label", "probability"
    )


_NUM_LONG = "\nUNION ALL ".join(
    f"SELECT case_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM cardiac_cases" for f in S.NUMERIC_FEATURES
)
_CAT_LONG = "\nUNION ALL ".join(
    f"SELECT case_id, '{f}' AS feature, {f} AS v FROM cardiac_cases" for f in S.CATEGORICAL_FEATURES
)
SCORE_RISK_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM model_inputs WHERE model_version = 'lr_balanced_v3'),
t AS (SELECT DISTINCT * FROM model_terms WHERE model_version = 'lr_balanced_v3'),
num AS ({_NUM_LONG}),
numc AS (
  SELECT n.case_id, sum(t.weight * ((CASE WHEN n.x IS NULL OR isnan(n.x) THEN CAST(i.fill_value AS DOUBLE)
                                         ELSE n.x END) - i.center) / i.spread) AS s
  FROM num n JOIN i ON i.feature = n.feature JOIN t ON t.feature = n.feature AND t.level IS NULL
  GROUP BY n.case_id),
cat AS ({_CAT_LONG}),
catc AS (
  SELECT c.case_id, sum(coalesce(t.weight, 0)) AS s
  FROM cat c JOIN i ON i.feature = c.feature
  LEFT JOIN t ON t.feature = c.feature AND t.level = coalesce(c.v, i.fill_value)
  GROUP BY c.case_id),
z AS (
  SELECT cc.case_id, cc.HeartDisease,
         (SELECT weight FROM t WHERE feature = 'intercept') + coalesce(numc.s, 0) + coalesce(catc.s, 0) AS z
  FROM cardiac_cases cc LEFT JOIN numc USING (case_id) LEFT JOIN catc USING (case_id))
SELECT case_id, CAST(CASE WHEN z > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CASE WHEN z > 0 THEN 'risk' ELSE 'no_risk' END AS prediction_label, 1 / (1 + exp(-z)) AS probability
FROM z
"""


def _scored_labelled(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    m = load_model(spark, tables_dir, model)
    kept = TR.labelled(_cases(spark, tables_dir)).select(*S.FEATURES, S.TARGET)
    return score(kept, m)


def classification_metrics(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of a registered model."""
    return TR.confusion_metrics(_scored_labelled(spark, tables_dir, model))


CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({SCORE_RISK_SQL}),
j AS (SELECT s.prediction, c.HeartDisease AS y FROM s JOIN cardiac_cases c USING (case_id) WHERE c.HeartDisease IN (0, 1)),
k AS (SELECT CAST(count_if(prediction = 1 AND y = 1) AS BIGINT) AS tp, CAST(count_if(prediction = 1 AND y = 0) AS BIGINT) AS fp,
             CAST(count_if(prediction = 0 AND y = 1) AS BIGINT) AS fn, CAST(count_if(prediction = 0 AND y = 0) AS BIGINT) AS tn FROM j)
SELECT tp, fp, fn, tn, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM k
"""


def roc_auc(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact area under the ROC curve of a registered model on the labelled cases."""
    auc = TR.exact_auc(_scored_labelled(spark, tables_dir, model))
    return spark.createDataFrame([(auc,)], "auc double")


ROC_AUC_SQL = f"""
WITH s AS ({SCORE_RISK_SQL}),
j AS (SELECT s.probability AS p, c.HeartDisease AS y FROM s JOIN cardiac_cases c USING (case_id) WHERE c.HeartDisease IN (0, 1)),
r AS (SELECT y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS mid FROM j),
a AS (SELECT sum(mid) FILTER (WHERE y = 1) AS rs, count_if(y = 1) AS np, count_if(y = 0) AS nn FROM r)
SELECT CASE WHEN np = 0 OR nn = 0 THEN NULL ELSE (rs - np * (np + 1) / 2.0) / (np * nn) END AS auc FROM a
"""


# --------------------------------------------------------------------------- artifacts and training
def model_roundtrip(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL, path: str | None = None) -> DataFrame:
    """Save a registered model as one artifact, load it back and return its parameter rows.

    The artifact is written below the shared checkpoint folder unless ``path``
    is given; loading it rebuilds the scoring model, and the rows returned are
    the ones read back from storage.
    """
    m = load_model(spark, tables_dir, model)
    path = path or new_work_dir(spark, "model") + "/artifact"
    save_model(spark, m, path)
    load_model_artifact(spark, path)
    return read_artifact(spark, path).withColumn("artifact", F.lit(path))


def training_run(spark: SparkSession, tables_dir: str, seed: int = TR.DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Validate, split, fit, evaluate on held-out rows, save the model and a run report.

    Returns one row of counts and test metrics; the metrics are computed by
    scoring the test rows with the saved artifact itself.
    """
    check_table_columns(spark, tables_dir, "cardiac_cases", ["case_id"] + S.CLINICAL_COLUMNS)
    cases = _cases(spark, tables_dir)
    counts = cases.agg(
        F.count_if(~F.col(S.TARGET).isin(0, 1) | F.col(S.TARGET).isNull()).alias("rejected"),
        F.count_if(F.col(S.TARGET) == 1).alias("pos"),
        F.count_if(F.col(S.TARGET) == 0).alias("neg"),
    ).first()
    rejected, pos, neg = counts["rejected"], counts["pos"], counts["neg"]
    if pos == 0 or neg == 0:
        raise TR.TrainingDataError("training needs labelled rows of both classes")
    if pos + neg < 5:
        log.warning("training on only %d labelled rows", pos + neg)
    with_side = TR.split(cases, seed=seed, stratify=True, keep_all=True)
    train = with_side.where(F.col("side") == "train").drop("side")
    test = with_side.where(F.col("side") == "test").drop("side")
    pre = FE.fit_preprocessing(train)
    model = TR.fit_logistic(train, pre)
    model.version = f"lr_balanced_{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    out_dir = out_dir or new_work_dir(spark, "training")
    artifact = save_model(spark, model, f"{out_dir}/model")
    saved = load_model_artifact(spark, artifact)
    scored = score(test, saved)
    metrics = TR.confusion_metrics(scored).first()
    auc = TR.exact_auc(scored)
    n_train, n_test = train.count(), test.count()
    generated_at = datetime.now(timezone.utc)
    report = {
        "dataset": {"rows": pos + neg + rejected, "rejected_rows": rejected, "train_rows": n_train,
                    "test_rows": n_test, "class_distribution": {"1": pos, "0": neg}},
        "model": {"version": model.version, "type": "logistic_regression", "class_weight": "balanced",
                  "penalty": "l2", "C": 1.0, "max_iter": 1000, "seed": seed},
        "metrics": {"accuracy": metrics["accuracy"], "precision": metrics["precision"],
                    "recall": metrics["recall"], "f1": metrics["f1"], "roc_auc": auc},
        "artifacts": {"model": artifact, "report": f"{out_dir}/report"},
        "generated_at": generated_at.replace(tzinfo=None).isoformat(),
    }
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")
    return spark.createDataFrame(
        [(rejected, n_train, n_test, pos, neg, metrics["accuracy"], metrics["precision"], metrics["recall"],
          metrics["f1"], auc, generated_at)],
        "rejected_rows bigint, train_rows bigint, test_rows bigint, positives bigint, negatives bigint, "
        "accuracy double, precision double, recall double, f1 double, roc_auc double, generated_at timestamp",
    )
