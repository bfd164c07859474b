"""Risk scoring with logistic models compiled to one column expression.

A model is a small set of fitted parameters: per numeric feature a fill value,
a centre and a spread; per categorical feature a fill value; and weights for
numeric features, category levels and the intercept.  Scoring compiles them
into a single JVM expression, so a table or a stream is scored with no Python
and no join.  The expression does not grow with the levels of a category, nor
with the models that a series of releases brings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.lookup import constant_array, look_up
from cardiowatch.sources.tables import read_table


def contributions(model: LogisticModel | ModelSeries, cols: dict[str, Column] | None = None) -> dict[str, Column]:
    """What each feature adds to the margin: numeric weight x scaled value, or the weight of the matching level.

    A feature without a weight and a level that the model lacks add nothing; the
    column of a feature without any weight may be missing.
    """
    cols = cols or {}
    added = {name: F.lit(0.0) for name in [*S.NUMERIC_FEATURES, *S.CATEGORICAL_FEATURES]}
    for name in filter(model.weighs, S.NUMERIC_FEATURES):
        value = cols.get(name, F.col(name)).cast("double")
        filled = F.when(is_missing(name, value), model.parameter("numeric_fill", name)).otherwise(value)
        scaled = (filled - model.parameter("center", name)) / model.parameter("spread", name)
        weight = model.parameter("numeric_weight", name)
        added[name] = F.when(weight.isNull(), F.lit(0.0)).otherwise(weight * scaled)
    for name in filter(model.weighs, S.CATEGORICAL_FEATURES):
        value = F.coalesce(cols.get(name, F.col(name)).cast("string"), model.parameter("categorical_fill", name))
        added[name] = F.coalesce(model.weight_of_level(name, value), F.lit(0.0))
    return added


def is_missing(feature: str, value: Column) -> Column:
    """Whether the model's fill value stands in for ``value``."""
    return value.isNull() | F.isnan(value) if feature in S.NUMERIC_FEATURES else value.isNull()


def margin(model: LogisticModel | ModelSeries, cols: dict[str, Column] | None = None) -> Column:
    """The intercept and what every feature adds; above 0 means risk."""
    return sum(contributions(model, cols).values(), model.parameter("intercept"))


#: Type and default of each parameter.
PARAMETERS = {
    "intercept": ("double", None), "numeric_fill": ("double", None), "center": ("double", 0.0), "spread": ("double", 1.0),
    "numeric_weight": ("double", None), "categorical_fill": ("string", None),
}


@dataclass
class LogisticModel:
    """Preprocessing and weights of one fitted risk model."""

    version: str
    numeric_fill: dict[str, float] = field(default_factory=dict)
    center: dict[str, float] = field(default_factory=dict)
    spread: dict[str, float] = field(default_factory=dict)
    categorical_fill: dict[str, str] = field(default_factory=dict)
    numeric_weight: dict[str, float] = field(default_factory=dict)
    level_weight: dict[str, dict[str, float]] = field(default_factory=dict)
    intercept: float = 0.0

    # -- expressions ---------------------------------------------------------
    def weighs(self, feature: str) -> bool:
        """Whether the feature has any weight."""
        return feature in self.numeric_weight or bool(self.level_weight.get(feature))

    def value_of(self, name: str, feature: str | None = None) -> float | str | None:
        """One parameter; ``feature`` names whose, but for the intercept."""
        value = getattr(self, name)
        return value if feature is None else value.get(feature, PARAMETERS[name][1])

    def parameter(self, name: str, feature: str | None = None) -> Column:
        return F.lit(self.value_of(name, feature)).cast(PARAMETERS[name][0])

    def weight_of_level(self, feature: str, value: Column) -> Column:
        return look_up(value, self.level_weight.get(feature, {}))

    def score_columns(self, cols: dict[str, Column] | None = None) -> dict[str, Column]:
        """``prediction``, ``prediction_label`` and ``probability`` expressions."""
        return score_of_margin(margin(self, cols))

    # -- conversion ----------------------------------------------------------
    def input_rows(self) -> list[tuple]:
        rows = []
        for name in S.NUMERIC_FEATURES:
            if name in self.numeric_fill:
                rows.append((self.version, name, "numeric", _num_text(self.numeric_fill[name]),
                             self.center.get(name), self.spread.get(name)))
        for name in S.CATEGORICAL_FEATURES:
            if name in self.categorical_fill:
                rows.append((self.version, name, "categorical", self.categorical_fill[name], None, None))
        return rows

    def term_rows(self) -> list[tuple]:
        rows = [(self.version, "intercept", None, float(self.intercept))]
        rows += [(self.version, n, None, float(w)) for n, w in self.numeric_weight.items()]
        for n, levels in self.level_weight.items():
            rows += [(self.version, n, lvl, float(w)) for lvl, w in levels.items()]
        return rows


def score_of_margin(z: Column) -> dict[str, Column]:
    positive = z > 0
    return {
        "prediction": F.when(positive, F.lit(1)).otherwise(F.lit(0)),
        "prediction_label": F.when(positive, F.lit(S.RISK_LABEL)).otherwise(F.lit(S.NO_RISK_LABEL)),
        "probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-z)),
    }


@dataclass
class ModelSeries:
    """Many models in one expression; column ``place`` holds the number of each row's model in ``models``."""

    models: list[LogisticModel | None]
    place: str

    def weighs(self, feature: str) -> bool:
        return any(m.weighs(feature) for m in self.models if m)

    def parameter(self, name: str, feature: str | None = None) -> Column:
        values = [None if m is None else m.value_of(name, feature) for m in self.models]
        return F.get(constant_array(values, PARAMETERS[name][0]), F.col(self.place))

    def weight_of_level(self, feature: str, value: Column) -> Column:
        weights = {f"{i}/{level}": weight for i, m in enumerate(self.models) if m
                   for level, weight in m.level_weight.get(feature, {}).items()}
        return look_up(F.concat_ws("/", F.col(self.place).cast("string"), value), weights)

    def score_columns(self, cols: dict[str, Column] | None = None) -> dict[str, Column]:
        """The scores of each row's own model; null where it has none."""
        return {name: F.when(self.parameter("intercept").isNotNull(), score)
                for name, score in score_of_margin(margin(self, cols)).items()}


def _num_text(v: float | None) -> str | None:
    if v is None:
        return None
    return repr(float(v))


def model_from_rows(version: str, inputs: list, terms: list) -> LogisticModel:
    """Build a model from registry rows (``model_inputs`` / ``model_terms`` shape)."""
    m = LogisticModel(version=version)
    for r in inputs:
        if r["role"] == "numeric":
            m.numeric_fill[r["feature"]] = None if r["fill_value"] is None else float(r["fill_value"])
            m.center[r["feature"]] = 0.0 if r["center"] is None else float(r["center"])
            m.spread[r["feature"]] = 1.0 if r["spread"] is None else float(r["spread"])
        else:
            m.categorical_fill[r["feature"]] = r["fill_value"]
    for r in terms:
        if r["feature"] == "intercept":
            m.intercept = float(r["weight"])
        elif r["level"] is None:
            m.numeric_weight[r["feature"]] = float(r["weight"])
        else:
            m.level_weight.setdefault(r["feature"], {})[r["level"]] = float(r["weight"])
    return m


class UnknownModelError(LookupError):
    """Raised when a model version has no parameters in the registry."""


def load_registry_models(inputs: DataFrame, terms: DataFrame, versions: list[str] | None = None) -> dict[str, LogisticModel]:
    """Collect the parameters of the given versions (all when None); only fitted parameters reach the driver."""
    if versions is not None:
        inputs = inputs.where(F.col("model_version").isin(versions))
        terms = terms.where(F.col("model_version").isin(versions))
    by_version_inputs: dict[str, list] = {}
    by_version_terms: dict[str, list] = {}
    for r in inputs.collect():
        by_version_inputs.setdefault(r["model_version"], []).append(r)
    for r in terms.collect():
        by_version_terms.setdefault(r["model_version"], []).append(r)
    names = set(by_version_inputs) | set(by_version_terms)
    return {v: model_from_rows(v, by_version_inputs.get(v, []), by_version_terms.get(v, [])) for v in names}


def load_model(spark: SparkSession, tables_dir: str, version: str) -> LogisticModel:
    """Load one model version from the registry tables ``model_inputs``/``model_terms``."""
    models = load_registry_models(
        read_table(spark, tables_dir, "model_inputs"), read_table(spark, tables_dir, "model_terms"), [version]
    )
    if version not in models:
        raise UnknownModelError(f"model {version!r} is not in the registry")
    return models[version]


def score(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Append ``prediction``, ``prediction_label`` and ``probability`` to ``df``."""
    return df.withColumns(model.score_columns())


