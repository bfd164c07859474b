"""Queries the service and the dashboard run against the prediction store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.jsoncodec import json_number, json_object, json_string
from cardiowatch.functions.times import from_iso_utc, iso_utc, utc_hour_start
from cardiowatch.operators import analytics as A
from cardiowatch.sources.tables import read_store, read_table, table_path

# Columns of a stored prediction as the service serves it (all but the id and
# the batch position), in store order.
SERVED_FIELDS = [c.name for c in S.RISK_STORE_SCHEMA.fields if c.name not in ("record_id", "batch_row_number")]
# Served fields of the label filter, in the service's projection order.
PREDICTION_VIEW = S.CLINICAL_COLUMNS + [
    "source_file", "row_number", "prediction", "prediction_label", "probability", "model_version",
    "processed_at", "inserted_at", "ingestion_batch_id", "kafka_partition", "kafka_offset", "kafka_timestamp",
]
PATIENT_VIEW = S.CLINICAL_COLUMNS + ["source_file", "row_number"]


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_store")


# --------------------------------------------------------------------------- store_scan
def store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored prediction under the fixed schema, ``id`` first.

    A store that was never written reads as an empty table of the same shape.
    """
    store = read_store(spark, table_path(tables_dir, "risk_store"), S.RISK_STORE_SCHEMA)
    return store.select(F.col("record_id").alias("id"), *[c for c in store.columns if c != "record_id"])


STORE_SCAN_SQL = """
SELECT record_id AS id, * EXCLUDE (record_id) FROM risk_store
"""


# --------------------------------------------------------------------------- label_filter
def label_filter(spark: SparkSession, tables_dir: str, label: str | None = None) -> DataFrame:
    """Stored predictions with the given label, or all when no label is given.

    The label is validated before the store is touched; only ``risk`` and
    ``no_risk`` are accepted.  The filter reaches the Parquet scan.
    """
    label = A.check_label(label)
    store = A.label_filter(_store(spark, tables_dir), label)
    return store.select(F.col("record_id").alias("id"), *PREDICTION_VIEW)


LABEL_FILTER_SQL = """
SELECT record_id AS id, Age, Sex, ChestPainType, RestingBP, Cholesterol, FastingBS, RestingECG, MaxHR,
       ExerciseAngina, Oldpeak, ST_Slope, HeartDisease, source_file, row_number, prediction,
       prediction_label, probability, model_version, processed_at, inserted_at, ingestion_batch_id,
       kafka_partition, kafka_offset, kafka_timestamp
FROM risk_store
"""


# --------------------------------------------------------------------------- counts and stats
def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows and rows labelled exactly ``risk`` and ``no_risk``."""
    return A.label_counts(_store(spark, tables_dir).select("prediction_label"))


LABEL_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS no_risk
FROM risk_store
"""


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct model versions seen in the store, sorted (empty array when none)."""
    store = _store(spark, tables_dir).select("model_version")
    return store.agg(F.sort_array(F.collect_set("model_version")).alias("versions"))


MODEL_VERSIONS_SQL = """
SELECT coalesce(list_sort(list_distinct(list(model_version))), []::VARCHAR[]) AS versions FROM risk_store
"""


def prediction_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row: label counts, mean probability, latest time, versions."""
    return A.prediction_stats(_store(spark, tables_dir))


PREDICTION_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS total_risk,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS total_no_risk,
       avg(probability) AS average_probability,
       max(processed_at) AS latest_processed_at,
       coalesce(list_sort(list_distinct(list(model_version))), []::VARCHAR[]) AS model_versions
FROM risk_store
"""


def risk_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of stored rows labelled ``risk``; 0.0 on an empty store."""
    counts = A.label_counts(_store(spark, tables_dir).select("prediction_label"))
    return counts.select(A.risk_percentage(F.col("total"), F.col("risk")).alias("risk_percentage"))


RISK_PERCENTAGE_SQL = """
SELECT coalesce(count_if(prediction_label = 'risk') / nullif(count(*), 0) * 100, 0.0) AS risk_percentage
FROM risk_store
"""


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label; null and empty labels are summed under ``unknown``."""
    return A.label_distribution(_store(spark, tables_dir).select("prediction_label"))


LABEL_DISTRIBUTION_SQL = """
SELECT coalesce(nullif(prediction_label, ''), 'unknown') AS label, CAST(count(*) AS BIGINT) AS rows
FROM risk_store GROUP BY 1
"""


def stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's Stats table: the summary row with versions joined by ", "."""
    stats = A.prediction_stats(_store(spark, tables_dir))
    return stats.withColumn("model_versions", F.array_join("model_versions", ", "))


STATS_TABLE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS total_risk,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS total_no_risk,
       avg(probability) AS average_probability,
       max(processed_at) AS latest_processed_at,
       coalesce(array_to_string(list_sort(list_distinct(list(model_version))), ', '), '') AS model_versions
FROM risk_store
"""


def summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's RiskSummary table: totals, percentage and the two label counts.

    The distribution entries are null when their label has no rows.
    """
    counts = A.label_counts(_store(spark, tables_dir).select("prediction_label"))
    return counts.select(
        F.col("total").alias("total_records"),
        "risk",
        "no_risk",
        A.risk_percentage(F.col("total"), F.col("risk")).alias("risk_percentage"),
        F.nullif(F.col("risk"), F.lit(0)).alias("distribution_risk"),
        F.nullif(F.col("no_risk"), F.lit(0)).alias("distribution_no_risk"),
    )


SUMMARY_TABLE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS no_risk,
       coalesce(count_if(prediction_label = 'risk') / nullif(count(*), 0) * 100, 0.0) AS risk_percentage,
       CAST(nullif(count_if(prediction_label = 'risk'), 0) AS BIGINT) AS distribution_risk,
       CAST(nullif(count_if(prediction_label = 'no_risk'), 0) AS BIGINT) AS distribution_no_risk
FROM risk_store
"""


# --------------------------------------------------------------------------- top-k and pages
_NEWEST_SQL = ("processed_at DESC NULLS LAST, kafka_offset DESC NULLS LAST, "
               "kafka_partition DESC NULLS LAST, record_id ASC NULLS LAST")


def top_probability(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-probability predictions over all labels, totally ordered."""
    store = _store(spark, tables_dir)
    top = A.top_ordered(store, A.highest_first(), k)
    return top.select(
        "rank", F.col("record_id").alias("id"), "probability", "prediction_label", "processed_at",
        "model_version", "Age", "Sex", "ChestPainType", "kafka_partition", "kafka_offset",
    )


TOP_PROBABILITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY probability DESC NULLS LAST, {_NEWEST_SQL}) AS INTEGER) AS rank,
       record_id AS id, probability, prediction_label, processed_at, model_version, Age, Sex,
       ChestPainType, kafka_partition, kafka_offset
FROM risk_store
ORDER BY rank LIMIT 5
"""


def risk_cases(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    """The dashboard's newest ``risk`` predictions, narrowed to eight columns."""
    store = A.label_filter(_store(spark, tables_dir), S.RISK_LABEL)
    top = A.top_ordered(store, A.newest_first(), limit)
    return top.select(
        "rank", F.col("record_id").alias("id"), F.col("Age").cast("bigint").alias("Age"), "Sex",
        "ChestPainType", "prediction_label", "probability", "processed_at", "model_version",
    )


RISK_CASES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_SQL}) AS INTEGER) AS rank, record_id AS id,
       CAST(Age AS BIGINT) AS Age, Sex, ChestPainType, prediction_label, probability, processed_at,
       model_version
FROM risk_store WHERE prediction_label = 'risk'
ORDER BY rank LIMIT 500
"""


def _bigint_view(columns: list[str]) -> list:
    out = []
    for c in columns:
        if c in S.INTEGER_COLUMNS or c in ("row_number", "prediction", "kafka_partition", "kafka_offset"):
            out.append(F.col(c).cast("bigint").alias(c))
        else:
            out.append(F.col(c))
    return out


DASHBOARD_PREDICTION_COLUMNS = S.CLINICAL_COLUMNS + [
    "prediction", "prediction_label", "probability", "model_version", "processed_at", "inserted_at",
    "kafka_partition", "kafka_offset", "kafka_timestamp", "source_file", "row_number",
]


def dashboard_predictions(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    """The dashboard's Predictions table: the newest ``limit`` predictions, typed."""
    top = A.top_ordered(_store(spark, tables_dir), A.newest_first(), limit)
    return top.select("rank", F.col("record_id").alias("id"), *_bigint_view(DASHBOARD_PREDICTION_COLUMNS))


DASHBOARD_PREDICTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_SQL}) AS INTEGER) AS rank, record_id AS id,
       CAST(Age AS BIGINT) AS Age, Sex, ChestPainType, CAST(RestingBP AS BIGINT) AS RestingBP,
       CAST(Cholesterol AS BIGINT) AS Cholesterol, CAST(FastingBS AS BIGINT) AS FastingBS, RestingECG,
       CAST(MaxHR AS BIGINT) AS MaxHR, ExerciseAngina, Oldpeak, ST_Slope,
       CAST(HeartDisease AS BIGINT) AS HeartDisease, CAST(prediction AS BIGINT) AS prediction,
       prediction_label, probability, model_version, processed_at, inserted_at,
       CAST(kafka_partition AS BIGINT) AS kafka_partition, kafka_offset, kafka_timestamp, source_file,
       CAST(row_number AS BIGINT) AS row_number
FROM risk_store
ORDER BY rank LIMIT 500
"""


def dashboard_patients(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    """The dashboard's Patients table: clinical values of the newest ``limit`` rows."""
    top = A.top_ordered(_store(spark, tables_dir), A.newest_first(), limit)
    return top.select("rank", F.col("record_id").alias("id"), *_bigint_view(PATIENT_VIEW))


DASHBOARD_PATIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_NEWEST_SQL}) AS INTEGER) AS rank, record_id AS id,
       CAST(Age AS BIGINT) AS Age, Sex, ChestPainType, CAST(RestingBP AS BIGINT) AS RestingBP,
       CAST(Cholesterol AS BIGINT) AS Cholesterol, CAST(FastingBS AS BIGINT) AS FastingBS, RestingECG,
       CAST(MaxHR AS BIGINT) AS MaxHR, ExerciseAngina, Oldpeak, ST_Slope,
       CAST(HeartDisease AS BIGINT) AS HeartDisease, source_file, CAST(row_number AS BIGINT) AS row_number
FROM risk_store
ORDER BY rank LIMIT 500
"""


def patients_page(spark: SparkSession, tables_dir: str, limit: int | None = 50, skip: int = 0) -> DataFrame:
    """One page of the newest stored records in the patient projection.

    Same paging rules as :func:`latest_page` (limit clamped to 1..500, skip at
    least 0); items carry ``id`` and the twelve clinical and two lineage fields.
    """
    return latest_page(spark, tables_dir, limit, skip, None, fields=PATIENT_VIEW).drop("prediction_label")


def latest_page(
    spark: SparkSession, tables_dir: str, limit: int | None = 50, skip: int = 0,
    label: str | None = None, fields: list[str] | None = None, after: Row | None = None,
) -> DataFrame:
    """One page of the newest predictions as the service returns it.

    ``limit`` is clamped to 1..500 (50 when missing), ``skip`` to at least 0.
    The page is one row: ``items`` (array of served rows in order), ``limit``,
    ``skip``, ``count`` (the page size) and the echoed label.

    The cost of a page grows with ``skip``.  To read page after page, pass the last item
    of one as ``after`` of the next: a late page then costs no more than the first.
    """
    label = A.check_label(label)
    limit = 50 if limit is None else max(1, min(int(limit), A.MAX_PAGE))
    skip = max(0, int(skip or 0))
    store = A.label_filter(_store(spark, tables_dir), label)
    if after is not None:
        store = store.where(A.older_than(after.asDict() | {"record_id": after["id"]}))
    page = A.top_ordered(store, A.newest_first(), skip + limit, "_pos").where(F.col("_pos") > skip)
    item = F.struct(F.col("_pos"), F.col("record_id").alias("id"), *[F.col(c) for c in (fields or SERVED_FIELDS)])
    items = F.transform(F.array_sort(F.collect_list(item)), lambda x: x.dropFields("_pos"))
    return page.agg(items.alias("items")).select(
        "items", F.lit(limit).alias("limit"), F.lit(skip).alias("skip"),
        F.size("items").alias("count"), F.lit(label).cast("string").alias("prediction_label"),
    )


# --------------------------------------------------------------------------- slicers and groups
def slicer_detail(
    spark: SparkSession, tables_dir: str, labels: list[str] | None = None, sexes: list[str] | None = None,
    chest_pains: list[str] | None = None, slopes: list[str] | None = None,
) -> DataFrame:
    """Every stored prediction under the dashboard slicers, highest probability first."""
    kept = A.slicer_filter(_store(spark, tables_dir), labels, sexes, chest_pains, slopes).select(
        "record_id", "Age", "Sex", "ChestPainType", "prediction_label", "probability", "processed_at",
        "model_version", "kafka_offset", "kafka_partition", "ST_Slope",
    )
    ranked = A.ranked_all(kept, A.highest_first())
    return ranked.select(
        F.col("rank").cast("bigint").alias("rank"), F.col("record_id").alias("id"), "Age", "Sex",
        "ChestPainType", "prediction_label", "probability", "processed_at", "model_version",
    )


SLICER_DETAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY probability DESC NULLS LAST, {_NEWEST_SQL}) AS BIGINT) AS rank,
       record_id AS id, Age, Sex, ChestPainType, prediction_label, probability, processed_at, model_version
FROM risk_store
"""


def kpi_measures(
    spark: SparkSession, tables_dir: str, labels: list[str] | None = None, sexes: list[str] | None = None,
    chest_pains: list[str] | None = None, slopes: list[str] | None = None,
) -> DataFrame:
    """The dashboard's seven headline measures under the slicers, as one row."""
    kept = A.slicer_filter(_store(spark, tables_dir), labels, sexes, chest_pains, slopes)
    return kept.agg(*A.headline_aggs())


KPI_MEASURES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk_rows,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS no_risk_rows,
       coalesce(count_if(prediction_label = 'risk') / nullif(count(*), 0), 0.0) AS risk_share,
       avg(probability) AS mean_probability, max(probability) AS max_probability,
       max(processed_at) AS latest_prediction
FROM risk_store
"""

CATEGORICAL_VARIABLES = S.CATEGORICAL_FEATURES


def clinical_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures for every value of every categorical clinical variable.

    The five variables are unpivoted in one scan and aggregated together, so the
    store is read once and partially aggregated before the shuffle.
    """
    store = _store(spark, tables_dir).select(
        *CATEGORICAL_VARIABLES, "prediction_label", "probability", "processed_at"
    )
    long = store.unpivot(
        ["prediction_label", "probability", "processed_at"], CATEGORICAL_VARIABLES, "variable", "value"
    )
    return long.groupBy("variable", "value").agg(*A.headline_aggs())


CLINICAL_BREAKDOWN_SQL = """
WITH long AS (
  SELECT 'Sex' AS variable, Sex AS value, prediction_label, probability, processed_at FROM risk_store
  UNION ALL SELECT 'ChestPainType', ChestPainType, prediction_label, probability, processed_at FROM risk_store
  UNION ALL SELECT 'RestingECG', RestingECG, prediction_label, probability, processed_at FROM risk_store
  UNION ALL SELECT 'ExerciseAngina', ExerciseAngina, prediction_label, probability, processed_at FROM risk_store
  UNION ALL SELECT 'ST_Slope', ST_Slope, prediction_label, probability, processed_at FROM risk_store
)
SELECT variable, value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk_rows,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS no_risk_rows,
       coalesce(count_if(prediction_label = 'risk') / nullif(count(*), 0), 0.0) AS risk_share,
       avg(probability) AS mean_probability, max(probability) AS max_probability,
       max(processed_at) AS latest_prediction
FROM long GROUP BY variable, value
"""


def risk_by_age(spark: SparkSession, tables_dir: str, band_width: int | None = None) -> DataFrame:
    """Risk distribution per exact age (or per age band of ``band_width`` years)."""
    store = _store(spark, tables_dir).select("Age", "prediction_label")
    age = F.col("Age") if not band_width else (F.floor(F.col("Age") / band_width) * band_width).cast("int")
    rows = F.count(F.lit(1))
    risk = F.count_if(A.is_risk())
    return store.groupBy(age.alias("Age")).agg(
        rows.alias("rows"), risk.alias("risk_rows"), F.count_if(A.is_no_risk()).alias("no_risk_rows"),
        (risk / rows).cast("double").alias("risk_share"),
    )


RISK_BY_AGE_SQL = """
SELECT Age, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk_rows,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS no_risk_rows,
       count_if(prediction_label = 'risk') / count(*) AS risk_share
FROM risk_store GROUP BY Age
"""


def _mean_probability_by(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    store = _store(spark, tables_dir).select(column, "probability")
    return store.groupBy(column).agg(F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"))


def probability_by_chest_pain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean probability per chest pain type as stored."""
    return _mean_probability_by(spark, tables_dir, "ChestPainType")


PROBABILITY_BY_CHEST_PAIN_SQL = """
SELECT ChestPainType, CAST(count(*) AS BIGINT) AS rows, avg(probability) AS mean_probability
FROM risk_store GROUP BY ChestPainType
"""


def probability_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean probability per sex as stored."""
    return _mean_probability_by(spark, tables_dir, "Sex")


PROBABILITY_BY_SEX_SQL = """
SELECT Sex, CAST(count(*) AS BIGINT) AS rows, avg(probability) AS mean_probability
FROM risk_store GROUP BY Sex
"""


def model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, risk share, mean probability and active period of each model version."""
    store = _store(spark, tables_dir).select("model_version", "prediction_label", "probability", "processed_at")
    rows = F.count(F.lit(1))
    risk = F.count_if(A.is_risk())
    return store.groupBy("model_version").agg(
        rows.alias("rows"), risk.alias("risk_rows"), (risk / rows).cast("double").alias("risk_share"),
        F.avg("probability").alias("mean_probability"),
        F.min("processed_at").alias("first_processed_at"), F.max("processed_at").alias("last_processed_at"),
    )


MODEL_VERSION_COMPARISON_SQL = """
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk_rows,
       count_if(prediction_label = 'risk') / count(*) AS risk_share,
       avg(probability) AS mean_probability,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM risk_store GROUP BY model_version
"""


# --------------------------------------------------------------------------- quality of stored scores
def store_prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of stored predictions per version."""
    store = _store(spark, tables_dir).select("model_version", "prediction", "HeartDisease").where(
        F.col("HeartDisease").isin(0, 1) & F.col("prediction").isin(0, 1)
    )
    y, p = F.col("HeartDisease"), F.col("prediction")
    tp, fp = F.count_if((p == 1) & (y == 1)), F.count_if((p == 1) & (y == 0))
    fn, tn = F.count_if((p == 0) & (y == 1)), F.count_if((p == 0) & (y == 0))
    agg = store.groupBy("model_version").agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"))
    return agg.select(
        "model_version", "tp", "fp", "fn", "tn",
        _ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def _ratio(num, den):
    """``num / den`` as a double; 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")


STORE_PREDICTION_QUALITY_SQL = """
WITH c AS (
  SELECT model_version,
         CAST(count_if(prediction = 1 AND HeartDisease = 1) AS BIGINT) AS tp,
         CAST(count_if(prediction = 1 AND HeartDisease = 0) AS BIGINT) AS fp,
         CAST(count_if(prediction = 0 AND HeartDisease = 1) AS BIGINT) AS fn,
         CAST(count_if(prediction = 0 AND HeartDisease = 0) AS BIGINT) AS tn
  FROM risk_store WHERE HeartDisease IN (0, 1) AND prediction IN (0, 1) GROUP BY model_version
)
SELECT model_version, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM c
"""


def score_calibration(spark: SparkSession, tables_dir: str, bands: int = 10) -> DataFrame:
    """Mean predicted probability against the observed rate in equal-width bands."""
    store = _store(spark, tables_dir).select("probability", "HeartDisease").where(
        F.col("probability").isNotNull() & F.col("HeartDisease").isin(0, 1)
    )
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return store.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg(F.col("HeartDisease").cast("double")).alias("observed_rate"),
    )


SCORE_CALIBRATION_SQL = """
SELECT CAST(least(floor(probability * 10), 9) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS rows,
       avg(probability) AS mean_probability, avg(CAST(HeartDisease AS DOUBLE)) AS observed_rate
FROM risk_store WHERE probability IS NOT NULL AND HeartDisease IN (0, 1) GROUP BY 1
"""


def probability_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of stored probabilities (rank error at most 1/``accuracy``).

    A mergeable quantile sketch is built per task and combined, so no task ever
    holds more than the sketch.
    """
    store = _store(spark, tables_dir).select("probability").where(
        F.col("probability").isNotNull() & ~F.isnan("probability")
    )
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    sketch = store.agg(F.percentile_approx("probability", qs, accuracy).alias("values"))
    return sketch.select(
        F.posexplode(F.coalesce(F.col("values"), F.array_repeat(F.lit(None).cast("double"), len(qs))))
    ).select((F.array(*[F.lit(q) for q in qs])[F.col("pos")]).alias("q"), F.col("col").alias("value"))


# --------------------------------------------------------------------------- JSON documents
def document_json(fields: list[str]) -> Column:
    """JSON object text of a stored row as the service returns it: ``id`` and ``fields``.

    Timestamps become UTC ISO text (fraction only when non-zero), numbers stay
    unquoted, NaN is written as the NaN token and non-ASCII text as itself.
    """
    types = {f.name: f.dataType.typeName() for f in S.RISK_STORE_SCHEMA.fields}
    pairs = [("id", json_string(F.col("record_id")))]
    for name in fields:
        type_name = types[name]
        if type_name == "timestamp":
            value = json_string(iso_utc(F.col(name)))
        elif type_name in ("integer", "long", "double"):
            value = json_number(F.col(name))
        else:
            value = json_string(F.col(name))
        pairs.append((name, value))
    return json_object(pairs)


def serialize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored prediction as the JSON document the service returns."""
    store = _store(spark, tables_dir)
    return store.select(F.col("record_id").alias("id"), document_json(SERVED_FIELDS).alias("json"))


def latest_page_json(
    spark: SparkSession, tables_dir: str, limit: int | None = 50, skip: int = 0, label: str | None = None,
) -> DataFrame:
    """The predictions page as the service's JSON text: items, limit, skip, count and label.

    Same rows and rules as :func:`latest_page`; each item is a served document.
    """
    label = A.check_label(label)
    limit = 50 if limit is None else max(1, min(int(limit), A.MAX_PAGE))
    skip = max(0, int(skip or 0))
    store = A.label_filter(_store(spark, tables_dir), label)
    page = A.top_ordered(store, A.newest_first(), skip + limit, "_pos").where(F.col("_pos") > skip)
    docs = page.select(F.struct("_pos", document_json(PREDICTION_VIEW).alias("doc")).alias("d"))
    items = F.array_join(F.transform(F.array_sort(F.collect_list("d")), lambda x: x["doc"]), ",")
    label_json = json_string(F.lit(label).cast("string"))
    envelope = F.concat(
        F.lit('{"items":['), F.coalesce(items, F.lit("")), F.lit('],"limit":'), F.lit(str(limit)),
        F.lit(',"skip":'), F.lit(str(skip)), F.lit(',"count":'), F.count(F.lit(1)).cast("string"),
        F.lit(',"prediction_label":'), label_json, F.lit("}"),
    )
    return docs.agg(envelope.alias("json"))


def risk_summary(spark: SparkSession, tables_dir: str, top_k: int = 5) -> DataFrame:
    """The service's risk summary as one row.

    ``distribution`` maps each label (null and empty folded into ``unknown``) to
    its row count; ``top_high_probability`` holds the ``top_k`` most probable
    predictions over all labels in a total order.  Counts, percentage and the
    map all come from one aggregate of the per-label counts; the top list is a
    per-task top-k.  The two one-row parts are stacked and folded into a row.
    """
    store = _store(spark, tables_dir)
    per_label = A.label_distribution(store.select("prediction_label"))
    total = F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
    risk = F.coalesce(F.sum(F.when(F.col("label") == S.RISK_LABEL, F.col("rows"))), F.lit(0)).cast("long")
    no_risk = F.coalesce(F.sum(F.when(F.col("label") == S.NO_RISK_LABEL, F.col("rows"))), F.lit(0)).cast("long")
    counts = per_label.agg(
        total.alias("total_records"), risk.alias("risk"), no_risk.alias("no_risk"),
        A.risk_percentage(total, risk).alias("risk_percentage"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("label", "rows")))).alias("distribution"),
    )
    top = A.top_ordered(store, A.highest_first(), top_k).select(
        F.struct("rank", F.col("record_id").alias("id"), *SERVED_FIELDS).alias("item")
    ).agg(F.transform(F.array_sort(F.collect_list("item")), lambda x: x.dropFields("rank")).alias("top_high_probability"))
    stacked = counts.unionByName(top, allowMissingColumns=True)
    one = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in counts.columns + ["top_high_probability"]])
    return one.select(
        "total_records", "risk", "no_risk", "risk_percentage",
        F.coalesce("distribution", F.create_map().cast("map<string,bigint>")).alias("distribution"),
        F.coalesce("top_high_probability", F.array()).alias("top_high_probability"),
    )


def risk_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions per exported source file: volume, risk share, mean probability, time span."""
    store = _store(spark, tables_dir).select("source_file", "prediction_label", "probability", "processed_at")
    rows = F.count(F.lit(1))
    risk = F.count_if(A.is_risk())
    return store.groupBy("source_file").agg(
        rows.alias("rows"), risk.alias("risk_rows"), (risk / rows).cast("double").alias("risk_share"),
        F.avg("probability").alias("mean_probability"),
        F.min("processed_at").alias("first_processed_at"), F.max("processed_at").alias("last_processed_at"),
    )


RISK_BY_SOURCE_FILE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk_rows,
       count_if(prediction_label = 'risk') / count(*) AS risk_share, avg(probability) AS mean_probability,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM risk_store GROUP BY source_file
"""


def risk_by_processing_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions per UTC hour of scoring: records, risk and no-risk labels, mean probability."""
    store = _store(spark, tables_dir).select("processed_at", "prediction_label", "probability")
    return store.groupBy(utc_hour_start(F.col("processed_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(A.is_risk()).alias("risk"),
        F.count_if(A.is_no_risk()).alias("no_risk"), F.avg("probability").alias("mean_probability"),
    )


RISK_BY_PROCESSING_HOUR_SQL = """
SELECT date_trunc('hour', processed_at) AS hour_start, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(prediction_label = 'risk') AS BIGINT) AS risk,
       CAST(count_if(prediction_label = 'no_risk') AS BIGINT) AS no_risk, avg(probability) AS mean_probability
FROM risk_store GROUP BY 1
"""


def expand_documents(documents: DataFrame, json_col: str = "json") -> DataFrame:
    """Typed rows from served JSON documents (the inverse of :func:`serialize_rows`).

    ISO timestamps are read as UTC, NaN tokens become NaN and whole numbers bigint.
    This is how a dashboard turns the service's JSON into its Predictions, Patients
    and top-probability tables.
    """
    types = {"timestamp": "string", "int": "bigint"}
    served = [f for f in S.RISK_STORE_SCHEMA.fields if f.name in SERVED_FIELDS]
    text_schema = ", ".join(
        ["id string"]
        + [f"`{f.name}` {types.get(f.dataType.simpleString(), f.dataType.simpleString())}" for f in served]
    )
    parsed = documents.select(F.from_json(F.col(json_col), text_schema).alias("d"))
    cols = [F.col("d.id")]
    for f in served:
        c = F.col(f"d.`{f.name}`")
        cols.append((from_iso_utc(c) if f.dataType.typeName() == "timestamp" else c).alias(f.name))
    return parsed.select(*cols)


def expand_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table that a dashboard makes of the service's JSON documents, for every stored prediction."""
    lineage = ["source_file", "row_number"]
    return expand_documents(serialize_rows(spark, tables_dir)).select(
        "id", *[c for c in PREDICTION_VIEW if c not in lineage], *lineage)


EXPAND_ITEMS_SQL = """
SELECT record_id AS id, CAST(Age AS BIGINT) AS Age, Sex, ChestPainType, CAST(RestingBP AS BIGINT) AS RestingBP,
       CAST(Cholesterol AS BIGINT) AS Cholesterol, CAST(FastingBS AS BIGINT) AS FastingBS, RestingECG,
       CAST(MaxHR AS BIGINT) AS MaxHR, ExerciseAngina, Oldpeak, ST_Slope, CAST(HeartDisease AS BIGINT) AS HeartDisease,
       CAST(prediction AS BIGINT) AS prediction, prediction_label, probability, model_version, processed_at, inserted_at,
       ingestion_batch_id, CAST(kafka_partition AS BIGINT) AS kafka_partition, kafka_offset, kafka_timestamp, source_file,
       CAST(row_number AS BIGINT) AS row_number
FROM risk_store
"""


def prediction_stats_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store summary as the service's JSON text (ISO time, sorted versions)."""
    stats = A.prediction_stats(_store(spark, tables_dir))
    doc = json_object([
        ("total", json_number(F.col("total"))),
        ("total_risk", json_number(F.col("total_risk"))),
        ("total_no_risk", json_number(F.col("total_no_risk"))),
        ("average_probability", json_number(F.col("average_probability"))),
        ("latest_processed_at", json_string(iso_utc(F.col("latest_processed_at")))),
        ("model_versions", F.to_json(F.col("model_versions"))),
    ])
    return stats.select(doc.alias("json"))


def risk_summary_json(spark: SparkSession, tables_dir: str, top_k: int = 5) -> DataFrame:
    """The risk summary as the service's JSON text; top items are whole served documents."""
    summary = risk_summary(spark, tables_dir, top_k)
    top = A.top_ordered(_store(spark, tables_dir), A.highest_first(), top_k).select(
        F.struct("rank", document_json(SERVED_FIELDS).alias("doc")).alias("d")
    ).agg(F.array_join(F.transform(F.array_sort(F.collect_list("d")), lambda x: x["doc"]), ",").alias("_top"))
    stacked = summary.unionByName(top, allowMissingColumns=True)
    cols = ["total_records", "risk", "no_risk", "risk_percentage", "distribution", "_top"]
    one = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    doc = json_object([
        ("total_records", json_number(F.col("total_records"))),
        ("risk", json_number(F.col("risk"))),
        ("no_risk", json_number(F.col("no_risk"))),
        ("risk_percentage", json_number(F.col("risk_percentage"))),
        ("distribution", F.to_json(F.col("distribution"))),
        ("top_high_probability", F.concat(F.lit("["), F.coalesce(F.col("_top"), F.lit("")), F.lit("]"))),
    ])
    return one.select(doc.alias("json"))
