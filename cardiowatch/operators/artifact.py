"""One-file-set model artifacts: preprocessing and weights saved together.

An artifact is a Parquet dataset of parameter rows in the registry's shape
(inputs and terms side by side, told apart by ``kind``).  It is written and
read with Spark, so it lives on the same shared storage as the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardiowatch.operators.scoring import LogisticModel, load_registry_models

ARTIFACT_SCHEMA = (
    "kind string, model_version string, feature string, role string, fill_value string, "
    "center double, spread double, level string, weight double"
)


class ModelArtifactMissing(FileNotFoundError):
    """Raised when a model artifact does not exist at the given path."""


def artifact_frame(spark: SparkSession, model: LogisticModel) -> DataFrame:
    rows = [("input", v, f, role, fill, c, s, None, None) for v, f, role, fill, c, s in model.input_rows()]
    rows += [("term", v, f, None, None, None, None, lvl, w) for v, f, lvl, w in model.term_rows()]
    return spark.createDataFrame(rows, ARTIFACT_SCHEMA)


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> str:
    """Write the model's parameters as one artifact at ``path`` (replacing it)."""
    artifact_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_artifact(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(ARTIFACT_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise ModelArtifactMissing(f"no model artifact at {path}") from err
        raise


def load_model_artifact(spark: SparkSession, path: str) -> LogisticModel:
    """Load the model saved at ``path``; a missing artifact is an error."""
    art = read_artifact(spark, path)
    inputs = art.where(F.col("kind") == "input").select("model_version", "feature", "role", "fill_value", "center", "spread")
    terms = art.where(F.col("kind") == "term").select("model_version", "feature", "level", "weight")
    models = load_registry_models(inputs, terms)
    if len(models) != 1:
        raise ValueError(f"artifact at {path} holds {len(models)} models, expected one")
    return next(iter(models.values()))
