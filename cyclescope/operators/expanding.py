"""Models fitted again for every period on all earlier rows, in shared passes over the data.

Training sets nest: a row of 1990 trains the models of every later year. So a
Newton pass reads each row once and adds its terms to all models at the same time.
The plan is the same in every pass; coefficients reach the tasks as data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.operators.models import INTERCEPT, LogitFit, _finish, _Newton


def _sums(batch: pa.RecordBatch, features: Sequence[str], label: str, period: str, starts: np.ndarray,
          coef: np.ndarray) -> np.ndarray:
    """Log-likelihood, gradient and information of each model over the batch's rows before its start."""
    x = np.column_stack([np.ones(batch.num_rows), *[batch[f].to_numpy(zero_copy_only=False) for f in features]])
    y = batch[label].to_numpy(zero_copy_only=False).astype(float)[:, None]
    use = batch[period].to_numpy(zero_copy_only=False)[:, None] < starts
    eta = x @ coef.T
    shrunk = np.exp(-np.abs(eta))
    p = np.where(eta >= 0, 1.0, shrunk) / (1.0 + shrunk)
    likelihood = (use * (y * eta - np.maximum(eta, 0) - np.log1p(shrunk))).sum(axis=0)
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return np.column_stack([likelihood, (use * (y - p)).T @ x, (use * p * (1 - p)).T @ products])


def fit_expanding(
    df: DataFrame,
    models: Mapping[str, Sequence[str]],
    label: str,
    period: str,
    penalty: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-8,
) -> dict[tuple[str, int], LogitFit]:
    """A logistic fit for each model and each value of ``period`` but the first, on the rows of earlier periods.

    ``models`` names predictors by model, ``period`` is a whole number such as a year,
    and ``penalty`` is that of ``fit_logits``. Rows with a null in a predictor, the label or the
    period train nothing. Fits that see one class only come back without numbers.
    """
    features = sorted({f for names in models.values() for f in names})
    df = df.select(F.col(period).cast("bigint").alias(period), F.col(label).cast("double").alias(label),
                   *[F.col(f).cast("double").alias(f) for f in features]).dropna()
    # One row a period.
    counts = sorted((r[0], r.n, int(r.pos)) for r in df.groupBy(period).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos")).collect())
    states, sizes, n, pos = {}, {}, 0, 0
    for start, rows, positives in counts:
        for name, used in models.items():
            if n:
                sizes[name, start] = n, pos
                states[name, start] = state = _Newton(len(used) + 1, penalty, max_iter, tol)
                if pos in (0, n):
                    state.done, state.status = True, "one class"
        n, pos = n + rows, pos + positives
    width = len(features) + 1
    place = {name: [0, *[features.index(f) + 1 for f in used]] for name, used in models.items()}
    while active := [key for key, state in states.items() if not state.done]:
        starts, coef = np.array([start for _, start in active]), np.zeros((len(active), width))
        for i, (name, start) in enumerate(active):
            coef[i, place[name]] = states[name, start].candidate

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(_sums(batch, features, label, period, starts, coef) for batch in batches)
            if np.ndim(total):
                yield pa.record_batch({"fit": np.arange(len(total)), **{f"s{i}": column for i, column in enumerate(total.T.copy())}})

        names = [f"s{i}" for i in range(1 + width + width * width)]
        schema = "fit bigint, " + ", ".join(f"{name} double" for name in names)
        for row in df.mapInArrow(add, schema).groupBy("fit").agg(*[F.sum(s).alias(s) for s in names]).collect():
            key, sums = active[row.fit], np.array(row[1:])
            at = place[key[0]]
            information = sums[1 + width:].reshape(width, width)[np.ix_(at, at)]
            states[key].update(sums[1:1 + width][at], information, float(sums[0]))
    return {(name, start): _finish(name, [INTERCEPT, *models[name]], state, *sizes[name, start])
            for (name, start), state in states.items()}


def coefficient_table(spark: SparkSession, fits: Mapping[tuple[str, int], LogitFit], features: Sequence[str]) -> DataFrame:
    """A row per fit: model, period, train_rows, train_positives, intercept and a weight for each
    of ``features``, 0 where the model doesn't use it. Without a fit, all are null."""
    rows = []
    for (name, period), fit in fits.items():
        weight = dict(zip(fit.terms, map(float, fit.coef))) if fit.converged else None
        rows.append((name, period, fit.n, fit.n_positive, *[
            weight and weight.get(term, 0.0) for term in (INTERCEPT, *features)]))
    columns = ", ".join(f"w_{f} double" for f in features)
    return spark.createDataFrame(rows, f"model string, period int, train_rows bigint, train_positives bigint, intercept double, {columns}")
