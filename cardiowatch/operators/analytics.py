"""Serving and dashboard measures over the prediction store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators.ordering import global_positions


def newest_first() -> list[Column]:
    """Newest first, with offset, partition and id breaking every tie."""
    return [
        F.col("processed_at").desc_nulls_last(),
        F.col("kafka_offset").desc_nulls_last(),
        F.col("kafka_partition").desc_nulls_last(),
        F.col("record_id").asc_nulls_last(),
    ]


def older_than(last: Mapping) -> Column:
    """Whether a row comes after ``last`` in the order of :func:`newest_first`.

    ``last`` maps the columns of that order to the values of one row.  Only
    comparisons with constants are used, so the Parquet scan can skip newer rows.
    """
    record = last["record_id"]
    later = F.lit(False) if record is None else F.col("record_id").isNull() | (F.col("record_id") > record)
    for name in ("kafka_partition", "kafka_offset", "processed_at"):
        column, value = F.col(name), last[name]
        later = column.isNull() & later if value is None else (
            (column < value) | column.isNull() | ((column == value) & later))
    return later


def highest_first() -> list[Column]:
    """Highest probability first, then newest first."""
    return [F.col("probability").desc_nulls_last()] + newest_first()


# Largest page a serving query returns.
MAX_PAGE = 500
DEFAULT_PAGE = 50

VALID_LABELS = (S.RISK_LABEL, S.NO_RISK_LABEL)


class InvalidLabelError(ValueError):
    """Raised for a label filter outside the two known labels."""


def is_risk(label: Column | None = None) -> Column:
    label = F.col("prediction_label") if label is None else label
    return label == F.lit(S.RISK_LABEL)


def is_no_risk(label: Column | None = None) -> Column:
    label = F.col("prediction_label") if label is None else label
    return label == F.lit(S.NO_RISK_LABEL)


def check_label(label: str | None) -> str | None:
    """Validate a label filter: None or empty means no filter."""
    if label is None or label == "":
        return None
    if label not in VALID_LABELS:
        raise InvalidLabelError(f"prediction_label must be one of {VALID_LABELS}, got {label!r}")
    return label


def label_filter(store: DataFrame, label: str | None) -> DataFrame:
    label = check_label(label)
    return store if label is None else store.where(F.col("prediction_label") == F.lit(label))


def slicer_filter(
    store: DataFrame,
    labels: list[str] | None = None,
    sexes: list[str] | None = None,
    chest_pains: list[str] | None = None,
    slopes: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose label, Sex, ChestPainType and ST_Slope are in the given lists.

    A None list is no filter; a null value never matches a list.
    """
    out = store
    for column, values in (
        ("prediction_label", labels),
        ("Sex", sexes),
        ("ChestPainType", chest_pains),
        ("ST_Slope", slopes),
    ):
        if values is not None:
            out = out.where(F.col(column).isin(list(values)))
    return out


def top_ordered(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    Planned as a per-task top-k merged into one small result
    (``TakeOrderedAndProject``); the numbering runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered 1..n under ``order`` without a single-task window."""
    return global_positions(df, order, out=rank_col)


def headline_aggs() -> list[Column]:
    """Rows, risk and no-risk rows, risk share, mean and max probability, latest time."""
    rows = F.count(F.lit(1))
    risk = F.count_if(is_risk())
    return [
        rows.alias("rows"),
        risk.alias("risk_rows"),
        F.count_if(is_no_risk()).alias("no_risk_rows"),
        F.coalesce(F.try_divide(risk, rows), F.lit(0.0)).cast("double").alias("risk_share"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
        F.max("processed_at").alias("latest_prediction"),
    ]


def prediction_stats(store: DataFrame) -> DataFrame:
    """One row: counts by label, mean probability, latest time, sorted versions."""
    return store.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_risk()).alias("total_risk"),
        F.count_if(is_no_risk()).alias("total_no_risk"),
        F.avg("probability").alias("average_probability"),
        F.max("processed_at").alias("latest_processed_at"),
        F.sort_array(F.collect_set("model_version")).alias("model_versions"),
    )


def label_counts(store: DataFrame) -> DataFrame:
    return store.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_risk()).alias("risk"),
        F.count_if(is_no_risk()).alias("no_risk"),
    )


def folded_label(label: Column | None = None) -> Column:
    """Null and empty labels are folded into ``unknown``."""
    label = F.col("prediction_label") if label is None else label
    return F.coalesce(F.nullif(label, F.lit("")), F.lit("unknown"))


def label_distribution(store: DataFrame) -> DataFrame:
    return store.groupBy(folded_label().alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def risk_percentage(total: Column, risk: Column) -> Column:
    """``risk / total * 100``, unrounded; 0.0 when there are no rows."""
    return F.coalesce(F.try_divide(risk, total) * F.lit(100.0), F.lit(0.0)).cast("double")
