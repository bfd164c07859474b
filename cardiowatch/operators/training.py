"""Splitting, fitting and evaluating the balanced logistic risk model."""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiowatch import schema as S
from cardiowatch.operators.features import Preprocessing
from cardiowatch.operators.ordering import global_positions
from cardiowatch.operators.scoring import LogisticModel

DEFAULT_SEED = 42


class TrainingDataError(ValueError):
    """Raised when labelled data cannot train a two-class model."""


def labelled(df: DataFrame, label_col: str = S.TARGET) -> DataFrame:
    """Rows whose target is 0 or 1."""
    return df.where(F.col(label_col).isin(0, 1))


def test_share(n: int) -> float:
    """Test share by data size: 0.4 below 10 rows, 0.3 below 50, else 0.2."""
    if n < 10:
        return 0.4
    if n < 50:
        return 0.3
    return 0.2


def test_size(n: int) -> int:
    return int(math.ceil(n * test_share(n) - 1e-9))


def _split_key(seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def class_quotas(class_rows: dict[int, int], total_test: int) -> dict[int, int]:
    """Largest-remainder test quota per class; quotas sum to ``total_test``."""
    n = sum(class_rows.values())
    exact = {c: r * total_test / n for c, r in class_rows.items()}
    quota = {c: int(math.floor(e)) for c, e in exact.items()}
    rest = total_test - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:rest]:
        quota[c] += 1
    return quota


def split(
    cases: DataFrame, seed: int = DEFAULT_SEED, stratify: bool = True, key: str = "case_id", label_col: str = S.TARGET,
    keep_all: bool = False,
) -> DataFrame:
    """Seeded exact train/test split of the labelled rows: ``key`` and ``side``.

    Rows are ordered by a seeded hash of their key (ties by key), numbered with
    :func:`global_positions` and the first ``quota`` rows become the test side;
    with stratification the numbering and quota are per class.  The outcome
    depends only on the seed and the rows, never on partitioning.  With
    ``keep_all`` every input column is carried along (no join back needed).
    """
    kept = labelled(cases, label_col)
    if not keep_all:
        kept = kept.select(key, label_col)
    counts = {r[label_col]: r["n"] for r in kept.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    total_test = test_size(n)
    order = [_split_key(seed, key), F.col(key)]
    if stratify and len(counts) == 2 and min(counts.values()) >= 2:
        quotas = class_quotas(counts, total_test)
        ranked = global_positions(kept, order, group_by=[label_col], out="_pos")
        quota_col = F.lit(None).cast("long")
        for c, q in quotas.items():
            quota_col = F.when(F.col(label_col) == c, F.lit(q)).otherwise(quota_col)
        is_test = F.col("_pos") <= quota_col
    else:
        ranked = global_positions(kept, order, out="_pos")
        is_test = F.col("_pos") <= F.lit(total_test)
    side = F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("side")
    if keep_all:
        return ranked.select(*kept.columns, side)
    return ranked.select(key, side)


def _newton_sums(betas: dict[int, np.ndarray]):
    """Per-task sums of the loss, its gradient and its Hessian for each model at its weights ``betas``.

    Runs inside ``mapInPandas`` on Arrow batches of (model, x, t, s): x the feature
    vector with a trailing 1, t = +-1 the class, s the sample weight.
    """

    def run(batches):
        sums = {model: np.zeros(1 + len(beta) + len(beta) ** 2) for model, beta in betas.items()}
        for pdf in batches:
            for model, part in pdf[pdf["model"].isin(list(betas))].groupby("model"):
                x = np.stack(part["x"].to_numpy())
                t = part["t"].to_numpy(dtype=float)
                w = part["s"].to_numpy(dtype=float)
                m = t * (x @ betas[model])
                q = 0.5 * (1.0 - np.tanh(0.5 * m))  # sigmoid(-m), stable for large |m|
                hess = (x * (w * q * (1.0 - q))[:, None]).T @ x
                sums[model] += np.concatenate([[np.sum(w * np.logaddexp(0.0, -m))], -x.T @ (w * t * q), hess.ravel()])
        yield pd.DataFrame({"model": list(sums), "sums": [v.tolist() for v in sums.values()]})

    return run


SUMS = "model int, sums array<double>"


def summed_up(parts: DataFrame) -> dict[int, np.ndarray]:
    """The sums of each model over all tasks, added up place by place inside Spark so that the driver gets only totals."""
    totals = parts.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("total")).toPandas()
    return {int(model): part.sort_values("pos")["total"].to_numpy() for model, part in totals.groupby("model")}


def newton(data: DataFrame, sizes: dict[int, int], max_iter: int = 1000, tol: float = 1e-12) -> dict[int, np.ndarray]:
    """Weights that minimise the penalised loss of each model; rows (model, x, t, s) say whose data they are.

    The objective is strictly convex, so Newton's method (with step halving as a
    safeguard) reaches its unique minimiser in a handful of passes.  One pass over
    the data serves all models.  The driver
    gets the total gradient and Hessian of each model and solves the small linear systems.
    """
    betas = {model: np.zeros(size) for model, size in sizes.items()}
    steps, objectives, open_models = dict(betas), dict.fromkeys(betas), set(betas)
    for _ in range(max_iter):
        parts = data.mapInPandas(_newton_sums({m: betas[m] for m in open_models}), SUMS)
        for model, sums in summed_up(parts).items():
            beta, d = betas[model], sizes[model]
            loss, grad, hess = np.split(sums, [1, d + 1])
            value = 0.5 * float(beta @ beta) + loss[0]
            if objectives[model] is not None and value > objectives[model] * (1 + 1e-15) + 1e-300:
                steps[model] = steps[model] / 2.0
                betas[model] = beta + steps[model]
            else:
                objectives[model] = value
                steps[model] = np.linalg.solve(np.eye(d) + hess.reshape(d, d), beta + grad)
                betas[model] = beta - steps[model]
            if np.max(np.abs(steps[model])) <= tol * max(1.0, float(np.max(np.abs(betas[model])))):
                open_models.remove(model)
        if not open_models:
            break
    return betas


def training_rows(train: DataFrame, label_col: str = S.TARGET) -> DataFrame:
    """The labelled rows with their class as ``t`` (+-1) and class-balancing weight ``n / (k * n_c)`` as ``s``."""
    kept = labelled(train, label_col)
    counts = {r[label_col]: r["n"] for r in kept.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise TrainingDataError("training needs rows of both classes")
    n = sum(counts.values())
    positive = F.col(label_col) == 1
    return kept.withColumns({
        "t": F.when(positive, F.lit(1.0)).otherwise(F.lit(-1.0)),
        "s": F.when(positive, F.lit(n / (2 * counts[1]))).otherwise(F.lit(n / (2 * counts[0]))),
    })


#: Terms up to which a model is fitted by Newton's method, whose matrix has the square of their number.
NEWTON_TERMS = 500


def _sparse_sums(beta: np.ndarray):
    """Per-task sums of the loss, its gradient and a bound on the diagonal of its Hessian at ``beta``.

    Runs inside ``mapInPandas`` on batches of (x, places, t, s): x the numeric
    features with a leading 1, places the weights in ``beta`` of the row's levels.
    """

    def run(batches):
        loss, grad, curve = 0.0, np.zeros(len(beta)), np.zeros(len(beta))
        for pdf in batches:
            if len(pdf):
                x, places = np.stack(pdf["x"].to_numpy()), np.stack(pdf["places"].to_numpy()).astype(int)
                t, w = pdf["t"].to_numpy(dtype=float), pdf["s"].to_numpy(dtype=float)
                numeric = x.shape[1]
                m = t * (x @ beta[:numeric] + beta[places].sum(axis=1))
                loss += np.sum(w * np.logaddexp(0.0, -m))
                pull = -w * t * 0.5 * (1.0 - np.tanh(0.5 * m))
                grad[:numeric] += x.T @ pull
                curve[:numeric] += (x * x).T @ w / 4
                for column in places.T:
                    grad += np.bincount(column, pull, len(beta))
                    curve += np.bincount(column, w / 4, len(beta))
        yield pd.DataFrame({"model": [0], "sums": [np.concatenate([[loss], grad, curve]).tolist()]})

    return run


def sparse_minimum(rows: DataFrame, pre: Preprocessing, max_iter: int, tol: float = 1e-8) -> np.ndarray:
    """The same minimum for models with many levels, by L-BFGS on the places of each row's levels."""
    starts = np.cumsum([1 + len(S.NUMERIC_FEATURES), *(len(pre.vocab.get(f, [])) for f in S.CATEGORICAL_FEATURES)])
    size = int(starts[-1])
    places = [pre.position(f) + int(start) for f, start in zip(S.CATEGORICAL_FEATURES, starts)]
    data = rows.select(F.array(F.lit(1.0), *[pre.scaled(f) for f in S.NUMERIC_FEATURES]).alias("x"),
                       F.filter(F.array(*places), lambda p: p.isNotNull()).alias("places"), "t", "s")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = summed_up(data.mapInPandas(_sparse_sums(beta), SUMS))[0]
        loss, grad, curve = np.split(sums, [1, size + 1])
        return loss[0] + 0.5 * float(beta @ beta), grad + beta, curve + 1

    try:
        beta = np.zeros(size)
        value, grad, curve = evaluate(beta)
        moves: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
        for _ in range(max_iter):
            down = _quasi_newton_step(grad, curve, moves)
            share = 1.0
            new_value, new_grad, _ = evaluate(beta + down)
            while new_value > value + 1e-4 * share * float(grad @ down) and share > 1e-6:
                share /= 2
                new_value, new_grad, _ = evaluate(beta + share * down)
            moves.append((share * down, new_grad - grad))
            beta, value, grad = beta + share * down, new_value, new_grad
            if np.max(np.abs(moves[-1][0])) <= tol * max(1.0, float(np.max(np.abs(beta)))):
                break
    finally:
        data.unpersist()
    return np.append(beta[1:], beta[0])


def _quasi_newton_step(grad: np.ndarray, curve: np.ndarray, moves: deque) -> np.ndarray:
    """Minus the gradient times an inverse Hessian estimated from the latest moves and what they changed in the gradient."""
    left, shares = grad.copy(), []
    for move, change in reversed(moves):
        shares.append((left @ move) / (change @ move))
        left -= shares[-1] * change
    left /= curve
    for (move, change), share in zip(moves, reversed(shares)):
        left += (share - (left @ change) / (change @ move)) * move
    return -left


def fit_logistic(
    train: DataFrame, pre: Preprocessing, label_col: str = S.TARGET, key: str = "case_id",
    max_iter: int = 1000, tol: float = 1e-12,
) -> LogisticModel:
    """Fit ``0.5 (|w|^2 + b^2) + sum s * log(1 + exp(-t (w.x + b)))``.

    ``s`` are the class-balancing weights and the intercept is penalised like every
    other weight.  Models of up to ``NEWTON_TERMS`` terms are exact to rounding;
    wider ones come from a solver that never builds that matrix, and are close to it.
    """
    rows = training_rows(train, label_col)
    size = len(pre.terms()) + 1
    if size > NEWTON_TERMS:
        return fitted_model(pre, sparse_minimum(rows, pre, max_iter))
    data = newton_rows(rows, pre, 0).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fitted_model(pre, newton(data, {0: size}, max_iter, tol)[0])
    finally:
        data.unpersist()


def newton_rows(rows: DataFrame, pre: Preprocessing, model: int) -> DataFrame:
    """Training rows as ``newton`` takes them."""
    return rows.select(F.lit(model).alias("model"), F.concat(pre.vector(), F.array(F.lit(1.0))).alias("x"), "t", "s")


def fitted_model(pre: Preprocessing, beta: np.ndarray) -> LogisticModel:
    """The model with these weights, in the order of ``pre.terms()`` with the intercept last."""
    model = LogisticModel(version="fitted")
    model.intercept = float(beta[-1])
    for (feature, level), w in zip(pre.terms(), beta[:-1]):
        if level is None:
            model.numeric_weight[feature] = float(w)
        else:
            model.level_weight.setdefault(feature, {})[level] = float(w)
    for f in S.NUMERIC_FEATURES:
        model.numeric_fill[f] = pre.medians.get(f)
        model.center[f] = pre.means[f]
        model.spread[f] = pre.stds[f]
    for f in S.CATEGORICAL_FEATURES:
        model.categorical_fill[f] = pre.modes.get(f)
    return model


def model_terms(model: LogisticModel, pre: Preprocessing) -> list[tuple[str, float]]:
    """(term, weight) pairs: numeric names, ``feature=level`` indicators, ``intercept``."""
    out = [(n, model.numeric_weight[n]) for n in S.NUMERIC_FEATURES]
    for f in S.CATEGORICAL_FEATURES:
        out += [(f"{f}={lvl}", model.level_weight.get(f, {}).get(lvl, 0.0)) for lvl in pre.vocab.get(f, [])]
    out.append(("intercept", model.intercept))
    return out


def confusion_metrics(scored: DataFrame, label_col: str = S.TARGET, pred_col: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, precision, recall, f1 (0.0 on a zero denominator)."""
    y, p = F.col(label_col), F.col(pred_col)
    counts = scored.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"), F.count_if((p == 0) & (y == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")

    return counts.select(
        "tp", "fp", "fn", "tn", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def exact_auc(scored: DataFrame, label_col: str = S.TARGET, prob_col: str = "probability") -> float | None:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half.

    None when either class is absent.  MLlib's evaluator with ``numBins=0``
    builds the curve over every distinct score (a distributed sort), whose area
    is exactly this pair statistic.
    """
    data = scored.select(F.col(prob_col).alias("score"), F.col(label_col).cast("double").alias("label"))
    counts = data.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(data))
