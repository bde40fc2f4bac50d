"""Logistic regression by Newton's method, with the data kept in Spark.

Each Newton iteration is one aggregation job: every row adds its gradient and
information-matrix terms, the sums combine map-side, and only a k x k matrix
per model reaches the driver (k is the number of coefficients). Several
models over the same rows share each pass. Between passes the driver solves
the small linear system and sends the new coefficients back as literals.

The same update rule, run with NumPy inside a task, fits many small models in
parallel (``fit_logit_arrays``), for example one per area.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
# Two-sided 95% normal quantile used for coefficient intervals.
Z_95 = 1.959964


@dataclass(frozen=True)
class LogitSpec:
    """One model: its name, predictors, and optionally which rows it uses."""

    name: str
    features: tuple[str, ...]
    where: Column | None = None
    # L2 penalty (1 / C) and iteration cap for this model; None takes the call's values.
    penalty: float | None = None
    max_iter: int | None = None

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.features]


@dataclass
class LogitFit:
    """Result of one fit. Numbers are None when the fit failed."""

    name: str
    terms: list[str]
    n: int
    n_positive: int
    coef: np.ndarray | None = None
    cov: np.ndarray | None = None
    log_likelihood: float | None = None
    converged: bool = False
    iterations: int = 0
    status: str = ""

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def null_log_likelihood(self) -> float | None:
        """Log-likelihood of the intercept-only model (closed form)."""
        n, pos = self.n, self.n_positive
        if n == 0 or pos in (0, n):
            return None
        p = pos / n
        return pos * math.log(p) + (n - pos) * math.log(1 - p)

    def std_errors(self) -> np.ndarray | None:
        return None if self.cov is None else np.sqrt(np.diag(self.cov))


@dataclass
class _Newton:
    """Damped Newton iteration state for one model.

    ``penalty`` > 0 maximises ``c * loglik - 0.5 * |w|^2`` (the intercept is not
    penalised) with ``c = 1 / penalty``; 0 gives maximum likelihood.
    """

    k: int
    penalty: float = 0.0
    max_iter: int = 35
    tol: float = 1e-8
    candidate: np.ndarray = field(default=None)
    accepted: np.ndarray | None = None
    accepted_obj: float = -math.inf
    accepted_stats: tuple | None = None
    iterations: int = 0
    halvings: int = 0
    done: bool = False
    converged: bool = False
    status: str = ""

    def __post_init__(self):
        if self.candidate is None:
            self.candidate = np.zeros(self.k)

    def _objective(self, b: np.ndarray, ll: float) -> float:
        if self.penalty == 0.0:
            return ll
        return ll / self.penalty - 0.5 * float(np.dot(b[1:], b[1:]))

    def update(self, g: np.ndarray, h: np.ndarray, ll: float) -> None:
        """Take the sums at ``candidate`` and choose the next candidate."""
        obj = self._objective(self.candidate, ll)
        if not np.isfinite(obj):
            obj = -math.inf
        if self.accepted is not None and obj < self.accepted_obj - 1e-12 * (1 + abs(self.accepted_obj)):
            # Worse than the last accepted point: halve the step.
            self.halvings += 1
            if self.halvings > 40:
                self.done, self.status = True, "line search failed"
                return
            self.candidate = (self.accepted + self.candidate) / 2
            return
        self.halvings = 0
        self.accepted, self.accepted_obj = self.candidate, obj
        if self.penalty == 0.0:
            grad, info = g, h
        else:
            pen = np.eye(self.k)
            pen[0, 0] = 0.0
            c = 1.0 / self.penalty
            grad = c * g - pen @ self.accepted
            info = c * h + pen
        self.accepted_stats = (g, h, ll)
        # Every coefficient in units of its own standard error, so that neither the
        # solution nor the stopping rule depends on the units of the predictors.
        unit = np.sqrt(np.diag(info))
        try:
            step = np.linalg.solve(info / np.outer(unit, unit), grad / unit)
        except np.linalg.LinAlgError:
            step = np.full(self.k, np.nan)
        if not np.all(np.isfinite(step)):
            self.done, self.status = True, "singular information matrix"
            return
        small = np.max(np.abs(step)) <= self.tol * (1 + np.max(np.abs(self.accepted * unit)))
        step = step / unit
        if small:
            self.done, self.converged, self.status = True, True, "converged"
            return
        self.iterations += 1
        if self.iterations >= self.max_iter:
            self.done, self.status = True, "no convergence"
            return
        self.candidate = self.accepted + step


def _finish(spec_name: str, terms: list[str], state: _Newton, n: int, pos: int) -> LogitFit:
    fit = LogitFit(spec_name, terms, n, pos, iterations=state.iterations, status=state.status)
    if not state.converged or state.accepted_stats is None:
        return fit
    g, h, ll = state.accepted_stats
    if state.penalty == 0.0:
        unit = np.sqrt(np.diag(h))
        scaled = h / np.outer(unit, unit)
        try:
            if np.linalg.matrix_rank(scaled, hermitian=True) < len(unit):
                raise np.linalg.LinAlgError
            cov = np.linalg.inv(scaled) / np.outer(unit, unit)
        except np.linalg.LinAlgError:
            fit.status = "singular information matrix"
            return fit
        if not np.all(np.isfinite(cov)) or np.any(np.diag(cov) <= 0):
            fit.status = "singular information matrix"
            return fit
        fit.cov = cov
    fit.coef = state.accepted
    fit.log_likelihood = float(ll)
    fit.converged = True
    return fit


def _linear(b: np.ndarray, features: Sequence[str]) -> Column:
    eta = F.lit(float(b[0]))
    for coef, f in zip(b[1:], features):
        eta = eta + F.lit(float(coef)) * F.col(f)
    return eta


def _softplus(eta: Column) -> Column:
    # log(1 + exp(eta)) without overflow.
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def _pass_columns(spec: LogitSpec, b: np.ndarray, label: str, tag: str) -> dict[str, Column]:
    """Per-row terms of one model at coefficients ``b``: use flag, eta, p and weight."""
    eta = _linear(b, spec.features)
    use = F.lit(True) if spec.where is None else spec.where
    for f in spec.features:
        use = use & F.col(f).isNotNull()
    use = use & F.col(label).isNotNull()
    return {f"{tag}_use": use, f"{tag}_eta": eta}


def _pass_aggregates(spec: LogitSpec, label: str, tag: str) -> list[Column]:
    """Sums for one model over projected columns: n, positives, loglik, gradient, information."""
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in spec.features]
    y = F.col(label).cast("double")
    use, eta = F.col(f"{tag}_use"), F.col(f"{tag}_eta")
    p = F.col(f"{tag}_p")
    w = p * (F.lit(1.0) - p)

    def s(expr: Column, name: str) -> Column:
        return F.sum(F.when(use, expr)).alias(f"{tag}_{name}")

    aggs = [F.count_if(use).alias(f"{tag}_n"), s(y, "pos"), s(y * eta - _softplus(eta), "ll")]
    k = len(xs)
    for i in range(k):
        aggs.append(s(xs[i] * (y - p), f"g{i}"))
        for j in range(i, k):
            aggs.append(s(xs[i] * xs[j] * w, f"h{i}_{j}"))
    return aggs


def fit_logits(
    df: DataFrame,
    specs: Sequence[LogitSpec],
    label: str,
    penalty: float = 0.0,
    max_iter: int = 35,
    tol: float = 1e-8,
) -> dict[str, LogitFit]:
    """Fit several logistic models over the rows of ``df``, one Spark job per iteration.

    ``penalty`` = 1 / C gives the L2-penalised fit that minimises
    ``0.5 |w|^2 + C * sum(logloss)`` with a free intercept and unscaled
    predictors. A model whose rows hold one class, whose information matrix is
    singular, or which doesn't converge (complete separation) is returned with
    ``converged=False`` and no numbers.
    """
    states = {
        s.name: _Newton(
            len(s.terms),
            penalty if s.penalty is None else s.penalty,
            max_iter if s.max_iter is None else s.max_iter,
            tol,
        )
        for s in specs
    }
    counts: dict[str, tuple[int, int]] = {}
    by_name = {s.name: s for s in specs}
    tags = {s.name: f"m{i}" for i, s in enumerate(specs)}
    while True:
        active = [s for s in specs if not states[s.name].done]
        if not active:
            break
        # Linear predictors and probabilities are projected once per row, so the
        # aggregate only sums products of columns.
        cols: dict[str, Column] = {}
        for s in active:
            cols.update(_pass_columns(s, states[s.name].candidate, label, tags[s.name]))
        projected = df.withColumns(cols).withColumns({
            f"{tags[s.name]}_p": F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(f"{tags[s.name]}_eta")))
            for s in active
        })
        aggs = [a for s in active for a in _pass_aggregates(s, label, tags[s.name])]
        row = projected.agg(*aggs).collect()[0].asDict()
        for s in active:
            tag, st, k = tags[s.name], states[s.name], len(s.terms)
            n = int(row[f"{tag}_n"] or 0)
            pos = int(round(row[f"{tag}_pos"] or 0))
            counts[s.name] = (n, pos)
            if n == 0 or pos in (0, n):
                st.done, st.status = True, "one class"
                continue
            g = np.array([row[f"{tag}_g{i}"] for i in range(k)], dtype=float)
            h = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    h[i, j] = h[j, i] = row[f"{tag}_h{i}_{j}"]
            st.update(g, h, float(row[f"{tag}_ll"]))
    return {
        name: _finish(name, by_name[name].terms, st, *counts.get(name, (0, 0)))
        for name, st in states.items()
    }


def fit_logit_arrays(
    x: np.ndarray,
    y: np.ndarray,
    name: str = "model",
    terms: Sequence[str] | None = None,
    penalty: float = 0.0,
    max_iter: int = 35,
    tol: float = 1e-8,
) -> LogitFit:
    """The same Newton fit on in-memory arrays (``x`` without the intercept column).

    Meant for many small models fitted in parallel inside tasks, each group
    bounded in size (for example one area's quarters).
    """
    x = np.column_stack([np.ones(len(y)), np.asarray(x, dtype=float).reshape(len(y), -1)])
    y = np.asarray(y, dtype=float)
    k = x.shape[1]
    terms = list(terms) if terms is not None else [INTERCEPT] + [f"x{i}" for i in range(1, k)]
    n, pos = len(y), int(y.sum())
    st = _Newton(k, penalty, max_iter, tol)
    if n == 0 or pos in (0, n):
        st.status = "one class"
        return _finish(name, terms, st, n, pos)
    while not st.done:
        eta = x @ st.candidate
        p = 1.0 / (1.0 + np.exp(-eta))
        ll = float(np.sum(y * eta - (np.maximum(eta, 0) + np.log1p(np.exp(-np.abs(eta))))))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        st.update(g, h, ll)
    return _finish(name, terms, st, n, pos)


def probability(coef: Sequence[float] | None, features: Sequence[str]) -> Column:
    """P(class 1) = 1 / (1 + exp(-(b + w.x))) as a column; null without coefficients."""
    if coef is None:
        return F.lit(None).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(np.asarray(coef), features)))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-squared distribution (regularised upper incomplete gamma)."""
    if x <= 0:
        return 1.0
    return _gamma_q(df / 2.0, x / 2.0)


def _gamma_q(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h
