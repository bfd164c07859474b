"""Column names, roles and Spark schemas of the clinical record and its stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The six numeric model features, in model order (FastingBS is numeric).
NUMERIC_FEATURES = ["Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR", "Oldpeak"]
# The five categorical model features, in model order.
CATEGORICAL_FEATURES = ["Sex", "ChestPainType", "RestingECG", "ExerciseAngina", "ST_Slope"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGET = "HeartDisease"

# The twelve clinical columns in the order of the exported CSV files.
CLINICAL_COLUMNS = [
    "Age", "Sex", "ChestPainType", "RestingBP", "Cholesterol", "FastingBS",
    "RestingECG", "MaxHR", "ExerciseAngina", "Oldpeak", "ST_Slope", "HeartDisease",
]
INTEGER_COLUMNS = ["Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR", "HeartDisease"]
DOUBLE_COLUMNS = ["Oldpeak"]
TEXT_COLUMNS = ["Sex", "ChestPainType", "RestingECG", "ExerciseAngina", "ST_Slope"]

LINEAGE_COLUMNS = ["source_file", "row_number"]
PAYLOAD_COLUMNS = CLINICAL_COLUMNS + LINEAGE_COLUMNS
TRANSPORT_COLUMNS = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
DECODED_COLUMNS = PAYLOAD_COLUMNS + TRANSPORT_COLUMNS
INGEST_AUDIT_COLUMNS = ["ingestion_batch_id", "inserted_at", "batch_row_number"]
SCORE_COLUMNS = ["prediction", "prediction_label", "probability"]

RISK_LABEL = "risk"
NO_RISK_LABEL = "no_risk"


def _type_of(name: str) -> T.DataType:
    if name in INTEGER_COLUMNS or name == "row_number":
        return T.IntegerType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


CLINICAL_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in CLINICAL_COLUMNS])

# The JSON message payload: clinical values plus where the row came from.
PAYLOAD_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in PAYLOAD_COLUMNS])

# A topic message as the stream source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

DECODED_SCHEMA = T.StructType(
    list(PAYLOAD_SCHEMA.fields)
    + [
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)

_AUDIT_FIELDS = [
    T.StructField("ingestion_batch_id", T.LongType()),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("batch_row_number", T.LongType()),
]

# Record store: one row per stored message.
RECORD_STORE_SCHEMA = T.StructType(
    [T.StructField("record_id", T.StringType())] + list(DECODED_SCHEMA.fields) + _AUDIT_FIELDS
)

# Prediction store: a stored record with its score and model.
RISK_STORE_SCHEMA = T.StructType(
    [T.StructField("record_id", T.StringType())]
    + list(DECODED_SCHEMA.fields)
    + [
        T.StructField("ingestion_batch_id", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("prediction_label", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("batch_row_number", T.LongType()),
    ]
)

CASES_SCHEMA = T.StructType([T.StructField("case_id", T.LongType())] + list(CLINICAL_SCHEMA.fields))


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that a job requires."""

    def __init__(self, missing: list[str], what: str = "input"):
        self.missing = missing
        super().__init__(f"{what} is missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: list[str], what: str = "input") -> DataFrame:
    """Fail before planning when ``df`` lacks any of ``required`` (case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, what)
    return df
