"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cardiowatch import schema as S

REGISTRY_INPUTS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("fill_value", T.StringType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
])
REGISTRY_TERMS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])
RELEASES_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("notes", T.StringType()),
])
INTAKE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

KNOWN_SCHEMAS = {
    "intake_messages": S.ENVELOPE_SCHEMA,
    "risk_store": S.RISK_STORE_SCHEMA,
    "record_store": S.RECORD_STORE_SCHEMA,
    "intake_lines": INTAKE_LINES_SCHEMA,
    "cardiac_cases": S.CASES_SCHEMA,
    "model_releases": RELEASES_SCHEMA,
    "model_inputs": REGISTRY_INPUTS_SCHEMA,
    "model_terms": REGISTRY_TERMS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` under its fixed schema when it has one.

    Reading with the declared schema keeps column pruning and filter pushdown
    to the Parquet scan and avoids footer-based inference on every run.
    """
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def check_table_columns(spark: SparkSession, tables_dir: str, name: str, required: list[str]) -> None:
    """Fail when the files of table ``name`` lack any of ``required``.

    The files' own schema counts: under the declared one, a column that they
    lack would read as null.
    """
    S.require_columns(spark.read.parquet(table_path(tables_dir, name)), required, name)


def read_store(spark: SparkSession, path: str, store_schema: T.StructType | str) -> DataFrame:
    """Read a keyed store or job output; one that was never written reads as empty.

    ``store_schema`` is a ``StructType`` or a DDL string.
    """
    try:
        return spark.read.schema(store_schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], store_schema)
        raise


