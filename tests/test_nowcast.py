"""Probabilities of open quarters, compared with the same worked out row by row."""

import math

import pytest

from inputs import data_dir
from cyclescope.operators.models import fit_logit_arrays
from cyclescope.plans.nowcast import nowcast_rows, recession_nowcast
from cyclescope.plans.panel import PANEL_MEASURES, merged_panel
from cyclescope.plans.study import MODELS, ridge_logit_fit

GROWTH = "gdp_pct_change_quarterly"


def row_by_row(rows, weights):
    """{(model, area, quarter): probability} from panel rows and each model's intercept and weights."""
    out = {}
    for row in rows:
        if any(r["area_id"] == row["area_id"] and r[GROWTH] is not None and r["quarter"] >= row["quarter"] for r in rows):
            continue
        for model, features in MODELS.items():
            values, w = [row[f] for f in features], weights[model]
            known = None not in values and None not in w
            out[model, row["area_id"], row["quarter"]] = (
                1 / (1 + math.exp(-(w[0] + sum(a * b for a, b in zip(w[1:], values))))) if known else None)
    return out


def compare(got, expected):
    rows = got.collect()
    found = {(r.model, r.area_id, r.quarter): r.probability for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    for key, p in expected.items():
        assert found[key] == (None if p is None else pytest.approx(p, rel=1e-9)), key


def test_open_quarters_of_the_tables(spark):
    folder = data_dir("sf0.1")
    panel = [r.asDict() for r in merged_panel(spark, folder, every_year=True).collect()]
    trimmed = {tuple(r) for r in merged_panel(spark, folder).collect()}
    assert {tuple(r.values()) for r in panel if r["quarter"][:4] != "2025"} == trimmed
    assert any(r["quarter"][:4] == "2025" for r in panel)
    weights = {}
    for r in ridge_logit_fit(spark, folder).collect():
        weights.setdefault(r.model, []).append(r.coefficient)
    expected = row_by_row(panel, weights)
    assert any(p is not None for p in expected.values())
    compare(recession_nowcast(spark, folder), expected)


def test_gaps_missing_predictors_and_models_without_a_fit(spark):
    fits = {name: fit_logit_arrays([[i % 3 + j for j in range(len(features))] for i in range(12)], [0, 1, 1, 0] * 3, penalty=1.0)
            for name, features in MODELS.items()}
    fits["market"] = fit_logit_arrays([[1, 2, 3]] * 4, [0] * 4)
    assert not fits["market"].converged
    growth = {
        "gap": [1.0, None, 2.0, None, None],
        "never": [None] * 5,
        "closed": [None, None, None, None, 0.0],
    }
    rows = []
    for area, figures in growth.items():
        for i, figure in enumerate(figures):
            row = {"area_id": area, "quarter": f"202{4 + i // 4}-Q{i % 4 + 1}", **{m: 0.5 * i for m in PANEL_MEASURES}, GROWTH: figure}
            if i == 4:
                row["avg_oil"] = None
            rows.append(row)
    schema = "area_id string, quarter string, " + ", ".join(f"{m} double" for m in PANEL_MEASURES)
    make = lambda some: spark.createDataFrame([tuple(r[c] for c in ("area_id", "quarter", *PANEL_MEASURES)) for r in some], schema)
    expected = row_by_row(rows, {name: list(fit.coef) if fit.converged else [None] for name, fit in fits.items()})
    assert len(expected) == 3 * (2 + 5)
    assert expected["all", "gap", "2025-Q1"] is None and expected["spread", "gap", "2025-Q1"] is not None
    compare(nowcast_rows(make(rows), fits), expected)
    assert nowcast_rows(make([]), fits).collect() == []
