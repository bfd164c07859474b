"""Queries that tell how far the risk model can be trusted."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.lookup import look_up
from cardiowatch.operators import features as FE
from cardiowatch.operators import training as TR
from cardiowatch.operators.ordering import global_positions, running_totals
from cardiowatch.operators.scoring import ModelSeries, contributions, is_missing, load_registry_models
from cardiowatch.session import materialize, new_work_dir
from cardiowatch.sources.tables import read_table

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- cross-validation
def folds_of_cases(cases: DataFrame, folds: int, seed: int) -> DataFrame:
    """Give each labelled case a ``fold`` from 1 on.

    Cases that are equal in all clinical columns share one.  Distinct cases of each
    class are dealt out in the order of a seeded hash, so classes keep their shares
    and the partitioning has no influence.
    """
    kept = TR.labelled(cases)
    distinct = kept.select(S.CLINICAL_COLUMNS).distinct()
    order = [F.xxhash64(F.lit(seed), *S.CLINICAL_COLUMNS), *[F.col(c).asc_nulls_first() for c in S.FEATURES]]
    dealt = global_positions(distinct, order, group_by=[S.TARGET], out="_place").select(
        *[F.col(c).alias(f"_{c}") for c in S.CLINICAL_COLUMNS], ((F.col("_place") - 1) % folds + 1).cast("int").alias("fold"))
    same = [kept[c].eqNullSafe(dealt[f"_{c}"]) for c in S.CLINICAL_COLUMNS]
    return kept.join(dealt, same).select(kept["*"], "fold")


def cross_validated(cases: DataFrame, folds: int = 5, seed: int = TR.DEFAULT_SEED) -> DataFrame:
    """Score each labelled case with the model fitted on all other folds.

    Every fold has its own fills, scaling, vocabularies and class weights.  The
    models are fitted together, with one pass over the data a step.
    """
    dealt = materialize(folds_of_cases(cases, folds, seed), "folds")
    fitted, rows = [], None
    for fold in range(1, folds + 1):
        train = dealt.where(F.col("fold") != fold)
        weighted = TR.training_rows(train)
        fitted.append(FE.fit_preprocessing(train))
        own = TR.newton_rows(weighted, fitted[-1], fold - 1)
        rows = own if rows is None else rows.unionAll(own)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        betas = TR.newton(rows, {i: len(pre.terms()) + 1 for i, pre in enumerate(fitted)})
    finally:
        rows.unpersist()
    models = ModelSeries([TR.fitted_model(pre, betas[i]) for i, pre in enumerate(fitted)], "_model")
    return dealt.withColumn("_model", F.col("fold") - 1).withColumns(models.score_columns()).drop("_model")


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of each fold."""
    rows = []
    for fold in sorted(r["fold"] for r in scored.select("fold").distinct().collect()):
        part = scored.where(F.col("fold") == fold)
        m = TR.confusion_metrics(part).first()
        rows.append((fold, m["accuracy"], m["precision"], m["recall"], m["f1"], TR.exact_auc(part)))
    return scored.sparkSession.createDataFrame(
        rows, "fold int, accuracy double, precision double, recall double, f1 double, roc_auc double")


def cross_validation(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = TR.DEFAULT_SEED,
                     report_path: str | None = None) -> DataFrame:
    """Each labelled case with the probability from a model that never saw it; metrics per fold go to a report table."""
    scored = materialize(cross_validated(read_table(spark, tables_dir, "cardiac_cases"), folds, seed), "cross-validation")
    report_path = report_path or new_work_dir(spark, "validation-report")
    fold_metrics(scored).coalesce(1).write.parquet(report_path)
    log.info("metrics per fold: %s", report_path)
    return scored.select("case_id", "fold", F.col(S.TARGET).cast("int").alias("label"), "probability", "prediction")


# --------------------------------------------------------------------------- thresholds
def operating_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every possible alarm threshold would have caught and missed, for each model version.

    Rows are counted for each distinct probability first.  The sums from the highest
    probability down run over range-partitioned thresholds, so no version has to fit
    into one task.
    """
    known = read_table(spark, tables_dir, "risk_store").where(
        F.col(S.TARGET).isin(0, 1) & F.col("probability").isNotNull() & ~F.isnan("probability"))
    points = known.groupBy("model_version", F.col("probability").alias("threshold")).agg(
        F.struct(F.count_if(F.col(S.TARGET) == 1).alias("sick"), F.count_if(F.col(S.TARGET) == 0).alias("well")).alias("n"))
    points = points.select("model_version", "threshold", "n.sick", "n.well")
    down = [F.col("threshold").desc()]
    points = running_totals(points, down, "sick", ["model_version"], "tp")
    points = running_totals(points, down, "well", ["model_version"], "fp")
    totals = points.groupBy("model_version").agg(F.sum("sick").alias("all_sick"), F.sum("well").alias("all_well"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def share(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")

    return (points.join(totals, "model_version")
            .withColumns({"fn": F.col("all_sick") - tp, "tn": F.col("all_well") - fp})
            .select("model_version", "threshold", "tp", "fp", "fn", "tn", share(tp, tp + fn).alias("recall"),
                    share(tn, tn + fp).alias("specificity"), share(tp, tp + fp).alias("precision")))


OPERATING_POINTS_SQL = """
WITH k AS (SELECT model_version AS v, probability AS p, HeartDisease AS y FROM risk_store
           WHERE HeartDisease IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)),
g AS (SELECT v, p, count_if(y = 1) AS sick, count_if(y = 0) AS well FROM k GROUP BY v, p),
s AS (SELECT v, p, sum(sick) OVER w AS tp, sum(well) OVER w AS fp,
             sum(sick) OVER (PARTITION BY v) AS sick, sum(well) OVER (PARTITION BY v) AS well
      FROM g WINDOW w AS (PARTITION BY v ORDER BY p DESC))
SELECT v AS model_version, p AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(sick - tp AS BIGINT) AS fn, CAST(well - fp AS BIGINT) AS tn, coalesce(tp / nullif(sick, 0), 0.0) AS recall,
       coalesce((well - fp) / nullif(well, 0), 0.0) AS specificity, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision
FROM s
"""


# --------------------------------------------------------------------------- reasons
def explain_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature pushes a stored prediction towards risk under its own model, strongest first.

    All registered models are part of one expression, so the store is read once and
    never shuffled.  Predictions of a version that is not registered have no reasons.
    """
    models = load_registry_models(read_table(spark, tables_dir, "model_inputs"), read_table(spark, tables_dir, "model_terms"))
    place = look_up(F.col("model_version"), {version: i for i, version in enumerate(models)}).cast("int")
    store = read_table(spark, tables_dir, "risk_store").withColumn("_model", place).where("_model is not null")
    added = contributions(ModelSeries(list(models.values()), "_model"))
    # Sorting ascending by the negated contribution puts the strongest push first and breaks ties by name.
    reasons = F.array_sort(F.array(*[
        F.struct((0.0 - added[f]).alias("against"), F.lit(f).alias("feature"), is_missing(f, F.col(f)).alias("filled"))
        for f in S.FEATURES]))
    return store.select("record_id", F.posexplode(reasons).alias("place", "reason")).select(
        "record_id", "reason.feature", "reason.filled", (0.0 - F.col("reason.against")).alias("contribution"),
        (F.col("place") + 1).alias("rank"))


EXPLAIN_RISK_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM model_inputs), t AS (SELECT DISTINCT * FROM model_terms),
n AS (UNPIVOT (SELECT record_id, model_version, {", ".join(f"coalesce(CAST({c} AS DOUBLE), 'nan') AS {c}" for c in S.NUMERIC_FEATURES)}
               FROM risk_store) ON {", ".join(S.NUMERIC_FEATURES)} INTO NAME feature VALUE v),
c AS (SELECT * FROM (SELECT record_id, model_version, {", ".join(S.CATEGORICAL_FEATURES)} FROM risk_store)
      UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(S.CATEGORICAL_FEATURES)}))),
r AS (SELECT record_id, feature, isnan(v) AS filled,
             coalesce(weight * ((CASE WHEN isnan(v) THEN CAST(fill_value AS DOUBLE) ELSE v END - center) / spread), 0.0) AS contribution
      FROM n JOIN i USING (model_version, feature) LEFT JOIN t USING (model_version, feature)
      UNION ALL
      SELECT record_id, c.feature, v IS NULL, coalesce(weight, 0.0)
      FROM c JOIN i USING (model_version, feature) LEFT JOIN t
        ON t.model_version = c.model_version AND t.feature = c.feature AND t.level = coalesce(v, fill_value))
SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, feature) AS rank FROM r
"""
