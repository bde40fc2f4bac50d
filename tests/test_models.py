import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclescope.operators.metrics import accuracy, model_names, roc_auc, roc_auc_binned, roc_points
from cyclescope.operators.models import LogitSpec, chi2_sf, fit_logit_arrays, fit_logits
from cyclescope.plans.study import class_quotas

# x = 0: 2 of 10 positive; x = 1: 6 of 10 positive.
BINARY = [(0.0, 1)] * 2 + [(0.0, 0)] * 8 + [(1.0, 1)] * 6 + [(1.0, 0)] * 4


@pytest.fixture(scope="module")
def binary(spark):
    return spark.createDataFrame(BINARY, "x double, y int")


def test_unpenalised_fit_matches_closed_form(binary):
    fit = fit_logits(binary, [LogitSpec("m", ("x",))], "y")["m"]
    assert fit.converged
    assert np.allclose(fit.coef, [-1.386294, 1.791759], atol=1e-6)
    assert np.allclose(fit.std_errors(), [0.790569, 1.020621], atol=1e-6)
    z = fit.coef[1] / fit.std_errors()[1]
    assert math.erfc(abs(z) / math.sqrt(2)) == pytest.approx(0.079164, abs=1e-6)
    assert -2 * fit.log_likelihood == pytest.approx(23.468282, abs=1e-6)
    assert -2 * fit.null_log_likelihood == pytest.approx(26.920467, abs=1e-6)
    assert 2 * fit.k - 2 * fit.log_likelihood == pytest.approx(27.468282, abs=1e-6)


def test_penalised_fit_matches_known_solution(binary):
    fit = fit_logits(binary, [LogitSpec("m", ("x",))], "y", penalty=1.0, max_iter=100)["m"]
    assert np.allclose(fit.coef, [-0.886283, 0.918775], atol=1e-6)


def test_distributed_and_in_task_fits_agree(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * [1.0, 50.0, 0.01]
    eta = 0.3 + x @ [0.8, -0.02, 40.0]
    y = (rng.random(300) < 1 / (1 + np.exp(-eta))).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)],
                               "a double, b double, c double, y int")
    dist = fit_logits(df, [LogitSpec("m", ("a", "b", "c"))], "y")["m"]
    local = fit_logit_arrays(x, y)
    assert dist.converged and local.converged
    assert np.allclose(dist.coef, local.coef, rtol=1e-7)
    assert np.allclose(dist.cov, local.cov, rtol=1e-6)


def test_separation_and_one_class_fail_cleanly(spark):
    separated = spark.createDataFrame([(float(i), int(i > 4)) for i in range(10)], "x double, y int")
    one_class = spark.createDataFrame([(float(i), 0) for i in range(10)], "x double, y int")
    fits = fit_logits(separated, [LogitSpec("sep", ("x",))], "y")
    fits.update(fit_logits(one_class, [LogitSpec("one", ("x",))], "y"))
    assert not fits["sep"].converged and fits["sep"].coef is None
    assert not fits["one"].converged and fits["one"].status == "one class"


def test_models_share_passes_and_filters(spark, binary):
    df = binary.withColumn("g", F.lit(1))
    fits = fit_logits(df, [LogitSpec("a", ("x",)), LogitSpec("b", ("x",), F.col("x") >= 0)], "y")
    assert np.allclose(fits["a"].coef, fits["b"].coef)


def test_auc_is_the_rank_statistic(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(200), 2)  # rounding makes ties
    labels = (rng.random(200) < scores).astype(int)
    pos, neg = scores[labels == 1], scores[labels == 0]
    expected = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    df = spark.createDataFrame([("m", float(s), int(t), int(s > 0.5)) for s, t in zip(scores, labels)],
                               "model string, score double, label int, predicted int")
    models = model_names(spark, ["m", "empty"])
    got = {r.model: r.auc for r in roc_auc(df, models).collect()}
    assert got["m"] == pytest.approx(expected, abs=1e-12) and got["empty"] is None
    binned = {r.model: r.auc for r in roc_auc_binned(df, models).collect()}
    assert abs(binned["m"] - expected) < 0.01
    acc = {r.model: r.accuracy for r in accuracy(df, models).collect()}
    assert acc["m"] == pytest.approx(np.mean((scores > 0.5).astype(int) == labels))
    assert acc["empty"] is None


def test_roc_points_thin_collinear_steps(spark):
    # Scores 0.9, 0.8, 0.7 each one positive: steps are equal, so 0.8 is dropped.
    rows = [("m", 0.9, 1), ("m", 0.8, 1), ("m", 0.7, 1), ("m", 0.6, 0), ("m", 0.6, 1), ("m", 0.2, 0)]
    df = spark.createDataFrame(rows, "model string, score double, label int")
    pts = [tuple(r) for r in roc_points(df, model_names(spark, ["m"])).orderBy("point").collect()]
    assert [p[1] for p in pts] == [0, 1, 2, 3, 4]
    assert pts[0][2] == math.inf
    assert [(p[2], p[3], p[4]) for p in pts[1:]] == [
        (0.9, 0.0, 0.25), (0.7, 0.0, 0.75), (0.6, 0.5, 1.0), (0.2, 1.0, 1.0)]


def test_class_quotas_match_the_worked_split():
    assert class_quotas({0: 89, 1: 5}) == {0: 27, 1: 2}
    assert sum(class_quotas({0: 7, 1: 3}).values()) == 3


def test_chi2_tail():
    assert chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_sf(10.0, 4) == pytest.approx(0.040428, abs=1e-6)
    assert chi2_sf(0.0, 2) == 1.0


def test_spread_change_model_matches_in_memory_fit(spark):
    import os

    from inputs import DATA_ROOT
    from cyclescope.plans.panel import labelled_panel
    from cyclescope.plans.study import spread_change_model

    data = os.path.join(DATA_ROOT, "sf0.1")
    got = {r.lag: r for r in spread_change_model(spark, data).collect()}
    pdf = labelled_panel(spark, data).toPandas().sort_values(["area_id", "quarter"], kind="stable")
    spread = pdf.groupby("area_id")["avg_yield_spread"]
    for lag in (1, 2):
        d = (spread.shift(lag) - spread.shift(lag + 1)).to_numpy()
        keep = ~np.isnan(d)
        fit = fit_logit_arrays(d[keep], pdf["recession"].to_numpy(float)[keep])
        assert got[lag].n == keep.sum()
        assert got[lag].converged == fit.converged
        if fit.converged:
            assert got[lag].estimate == pytest.approx(fit.coef[1], rel=1e-6)
            assert got[lag].std_error == pytest.approx(fit.std_errors()[1], rel=1e-6)
