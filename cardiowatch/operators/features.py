"""Fitting and applying the model's feature preparation on Spark.

Statistics are computed as distributed aggregates over a long (feature, value)
form of the table: the table is scanned once per fitting pass, each statistic is
partially aggregated before any shuffle, and only the fitted parameters (a few
numbers and category vocabularies per feature) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.functions.lookup import look_up
from cardiowatch.operators.ordering import global_positions, running_totals


def _present(c: Column) -> Column:
    """A numeric value is present when it is neither null nor NaN (0 is a value)."""
    return c.isNotNull() & ~F.isnan(c)


def numeric_long(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value) pairs of present numeric values."""
    wide = df.select(*[F.col(f).cast("double").alias(f) for f in features])
    long = wide.unpivot([], features, "feature", "value")
    return long.where(_present(F.col("value")))


def _feature_frame(df: DataFrame, features: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _order int")


def exact_medians(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Exact median of each numeric feature's present values (mean of the middle two).

    Values are first counted per distinct (feature, value) with map-side
    combining; running counts over the sorted distinct values then locate the
    middle ranks, with the ordered pass spread over many tasks by range
    partitioning, so neither a feature nor a frequent value lands in one task.
    """
    features = features or S.NUMERIC_FEATURES
    counts = numeric_long(df, features).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(counts, [F.col("value")], "_n", group_by=["feature"], out="_cum")
    totals = counts.groupBy("feature").agg(F.sum("_n").alias("_m"))
    ranked = (
        cum.join(totals, "feature")
        .withColumn("_lo", F.floor((F.col("_m") + 1) / 2))
        .withColumn("_hi", F.floor(F.col("_m") / 2) + 1)
    )

    def hit(rank: str) -> Column:
        return (F.col("_cum") - F.col("_n") < F.col(rank)) & (F.col(rank) <= F.col("_cum"))

    mids = ranked.where(hit("_lo") | hit("_hi")).groupBy("feature").agg(
        F.max(F.when(hit("_lo"), F.col("value"))).alias("_v1"),
        F.max(F.when(hit("_hi"), F.col("value"))).alias("_v2"),
    )
    out = _feature_frame(df, features).join(mids, "feature", "left")
    return out.select("feature", ((F.col("_v1") + F.col("_v2")) / 2).alias("median"), "_order")


def approx_medians(df: DataFrame, features: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Median of each numeric feature from a mergeable quantile sketch (rank error 1/accuracy)."""
    features = features or S.NUMERIC_FEATURES
    long = numeric_long(df, features)
    sketch = long.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    return _feature_frame(df, features).join(sketch, "feature", "left").select("feature", "median", "_order")


def modes(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Most frequent non-null value of each categorical feature; ties take the smallest."""
    features = features or S.CATEGORICAL_FEATURES
    wide = df.select(*[F.col(f).cast("string").alias(f) for f in features])
    long = wide.unpivot([], features, "feature", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("feature").agg(F.min_by("value", F.struct((-F.col("_n")).alias("k"), F.col("value").alias("v"))).alias("mode"))
    return _feature_frame(df, features).join(best, "feature", "left").select("feature", "mode", "_order")


def vocabularies(df: DataFrame, fills: dict[str, str | None], features: list[str] | None = None) -> DataFrame:
    """Distinct values of each categorical feature after mode filling, with their sorted position."""
    features = features or S.CATEGORICAL_FEATURES
    filled = df.select(*[F.coalesce(F.col(f).cast("string"), F.lit(fills.get(f))).alias(f) for f in features])
    long = filled.unpivot([], features, "feature", "level").where(F.col("level").isNotNull()).distinct()
    numbered = global_positions(long, [F.col("level")], group_by=["feature"], out="_pos")
    return numbered.withColumn("position", (F.col("_pos") - 1).cast("int")).drop("_pos")


@dataclass
class Preprocessing:
    """Fitted fill values, centring, scaling and vocabularies."""

    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    vocab: dict[str, list[str]] = field(default_factory=dict)

    def filled(self, name: str) -> Column:
        d = F.col(name).cast("double")
        return F.when(_present(d), d).otherwise(F.lit(self.medians.get(name)).cast("double"))

    def scaled(self, name: str) -> Column:
        return (self.filled(name) - F.lit(self.means[name])) / F.lit(self.stds[name])

    def category(self, name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(self.modes.get(name)))

    def vector(self) -> Column:
        """Numeric block (filled, scaled) then one indicator per vocabulary level."""
        parts = [F.array(*[self.scaled(n) for n in S.NUMERIC_FEATURES])]
        for n in S.CATEGORICAL_FEATURES:
            size, place = len(self.vocab.get(n, [])), self.position(n)
            parts.append(F.when(place.isNull(), F.array_repeat(F.lit(0.0), size)).otherwise(F.concat(
                F.array_repeat(F.lit(0.0), place), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), size - 1 - place))))
        return F.concat(*parts)

    def position(self, name: str) -> Column:
        """Place of a categorical value in its vocabulary, null if it is not there."""
        levels = {level: i for i, level in enumerate(self.vocab.get(name, []))}
        return look_up(self.category(name), levels).cast("int")

    def terms(self) -> list[tuple[str, str | None]]:
        """(feature, level) of each vector position; level is None for numeric features."""
        out: list[tuple[str, str | None]] = [(n, None) for n in S.NUMERIC_FEATURES]
        for n in S.CATEGORICAL_FEATURES:
            out += [(n, level) for level in self.vocab.get(n, [])]
        return out

    def term_names(self) -> list[str]:
        """Numeric feature names, then ``feature=level`` for each indicator."""
        return [f if level is None else f"{f}={level}" for f, level in self.terms()]


def fit_preprocessing(df: DataFrame) -> Preprocessing:
    """Fit medians, modes and vocabularies, then moments of the median-filled values."""
    medians = {r["feature"]: r["median"] for r in exact_medians(df).collect()}
    mode_rows = {r["feature"]: r["mode"] for r in modes(df).collect()}
    # The vocabulary becomes part of the model, so it is collected.
    filled = df.select(*[F.coalesce(F.col(f).cast("string"), F.lit(mode_rows.get(f))).alias(f)
                         for f in S.CATEGORICAL_FEATURES])
    rows = filled.unpivot([], S.CATEGORICAL_FEATURES, "feature", "level").where("level is not null").distinct().collect()
    vocab: dict[str, list[str]] = {}
    for r in rows:
        vocab.setdefault(r["feature"], []).append(r["level"])
    for f in vocab:
        vocab[f].sort(key=lambda v: v.encode("utf-8"))
    pre = Preprocessing(medians=medians, modes=mode_rows, vocab=vocab)
    stats = moments(df, pre).collect()
    for r in stats:
        pre.means[r["feature"]] = r["mean"]
        pre.stds[r["feature"]] = r["std"]
    return pre


def moments(df: DataFrame, pre: Preprocessing) -> DataFrame:
    """Mean and population standard deviation of each median-filled numeric feature.

    A constant column gets std 1, so its scaled values are 0.
    """
    filled = df.select(*[pre.filled(n).alias(n) for n in S.NUMERIC_FEATURES])
    agg = filled.agg(*[F.avg(n).alias(f"m_{i}") for i, n in enumerate(S.NUMERIC_FEATURES)],
                     *[F.stddev_pop(n).alias(f"s_{i}") for i, n in enumerate(S.NUMERIC_FEATURES)])
    rows = F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"m_{i}").alias("mean"),
                 F.when((F.col(f"s_{i}") == 0) | F.col(f"s_{i}").isNull(), F.lit(1.0)).otherwise(F.col(f"s_{i}")).alias("std"))
        for i, n in enumerate(S.NUMERIC_FEATURES)
    ])
    return agg.select(F.inline(rows))


def balanced_weights(labels: DataFrame, label_col: str = S.TARGET) -> DataFrame:
    """Per class: rows and weight ``n / (k * n_c)`` over rows labelled 0 or 1."""
    kept = labels.where(F.col(label_col).isin(0, 1))
    per_class = kept.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return per_class.withColumn(
        "weight", F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))
    )
