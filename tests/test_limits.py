"""Values at the limits of their types, and quarantines over several runs."""

import os

import numpy as np
import pytest

from inputs import DATA_ROOT, data_dir
from cyclescope.functions import to_number
from cyclescope.operators.metrics import model_names, roc_auc, roc_auc_binned
from cyclescope.operators.models import fit_logit_arrays
from cyclescope.plans import loads, panel, study, tables
from cyclescope.plans.observations import value_parse_rejects


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_final_newline_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12.5\n",), (" 12.5 ",)], "x string")
    assert [r[0] for r in rows.select(to_number("x")).collect()] == [None, 12.5]


def test_oil_means_of_ten_thousand_and_more_are_kept(spark):
    rows = spark.createDataFrame(
        [("oil", "a", "2020-01-02", 58_860.5), ("oil", "a", "2020-02-03", 1e13)],
        "name string, area_id string, date string, value double").selectExpr(
        "name", "area_id", "CAST(date AS date) AS date", "value")
    months = tables.oil_months(rows)
    assert [r.oil and float(r.oil) for r in months.rows.orderBy("date").collect()] == [58_860.5, None]
    assert [(r.mean, r.reason) for r in months.rejects.collect()] == [(1e13, "out of range")]


def test_closes_too_large_to_store_are_reported(spark):
    rows = spark.createDataFrame(
        [("f", 2, "m", "^A", "2020-03-31 00:00:00+00:00", 1e9), ("f", 3, "m", "^A", "2020-04-01 00:00:00+00:00", 5.0)],
        "file_name string, line_no bigint, market string, symbol string, date string, close double")
    assert [(r.line_no, r.reason) for r in tables.index_close_rows(rows).rejects.collect()] == [(2, "out of range")]


def test_zero_fill_does_not_hide_values_too_large_to_store(spark):
    current = spark.createDataFrame(
        [("gdp", "a", "e", "2020-01-01", 1e6), ("gdp", "a", "e", "2020-04-01", None)],
        "name string, area_id string, economy_id string, date string, value double").selectExpr(
        "name", "area_id", "economy_id", "CAST(date AS date) AS date", "value")
    rows = tables.gdp_growth_rows(current, None, None, with_annual=False, missing=0.0).orderBy("date").collect()
    assert [r.gdp_pct_change_quarterly for r in rows] == [None, 0]


def test_no_labelled_quarter_is_lost_to_large_oil_prices(spark):
    assert panel.labelled_panel(spark, data_dir("sf0.1")).count() == 1744


def test_null_values_are_not_called_empty(spark, scratch):
    row = lambda value: ("s", "2020-01-01", value, None, None)
    write(spark, f"{scratch}/rejects", "observations", [row(None), row(" "), row("1x"), row(".")],
          "series_id string, date string, value string, realtime_start date, landed_at timestamp_ntz")
    got = {r.value: r.reason for r in value_parse_rejects(spark, f"{scratch}/rejects").collect()}
    assert got == {None: "not a number", " ": "empty", "1x": "not a number", ".": "missing"}


def test_grades_are_rounded_once(spark):
    rows = spark.createDataFrame(
        [(1, "a", "b", "900-00-0000", "3.99499999999999"), (2, "a", "b", "900-00-0000", "9.99499999999999"),
         (3, "a", "b", "900-00-0000", "3.995")],
        "line_no bigint, last_name string, first_name string, ssn string, gpa string")
    valid, rejects = loads.roster_lines(rows)
    assert {r.line_no: str(r.gpa) for r in valid.collect()} == {1: "3.99", 2: "9.99", 3: "4.00"}
    assert rejects.count() == 0


def test_quote_rejects_survive_later_batches_and_reruns(spark, scratch):
    target = f"{scratch}/closes"
    schema = "file_name string, line_no bigint, market string, symbol string, date string, close double"
    good = "2020-03-31 00:00:00+00:00"
    first = [("a.csv", 2, "m", "^A", "N/A", 1.0), ("b.csv", 2, "m", "^B", good, 1.0), ("c.csv", 2, "m", "^C", "", 2.0)]
    rejected = lambda: {r.file_name for r in spark.read.parquet(f"{target}_quarantine").collect()}
    write(spark, f"{scratch}/quotes1", "index_quotes", first, schema)
    for _ in range(2):
        loads.quotes_incremental_append(spark, f"{scratch}/quotes1", target, files_per_batch=1)
        assert rejected() == {"a.csv", "c.csv"}
    write(spark, f"{scratch}/quotes2", "index_quotes", first + [("d.csv", 2, "m", "^D", "N/A", 1.0)], schema)
    loads.quotes_incremental_append(spark, f"{scratch}/quotes2", target)
    assert rejected() == {"a.csv", "c.csv", "d.csv"}


def test_observation_rejects_stay_exact_as_data_grows(spark, scratch):
    source = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(source):
        pytest.skip("needs the data set with irregular rows")
    obs = spark.read.parquet(f"{source}/observations.parquet")
    target, folder = f"{scratch}/vintages", f"{scratch}/growing"
    middle = obs.selectExpr("percentile_approx(unix_date(CAST(landed_at AS date)), 0.5)").first()[0]
    obs.where(f"unix_date(CAST(landed_at AS date)) <= {middle}").write.parquet(f"{folder}/1/observations.parquet")
    obs.write.parquet(f"{folder}/2/observations.parquet")
    for part in ("1", "2", "2"):
        loads.observation_latest_vintage_merge(spark, f"{folder}/{part}", target)
    assert spark.read.parquet(f"{target}_quarantine").count() == loads.vintage_rows(obs)[1].count() > 0


def test_fits_do_not_depend_on_the_units_of_predictors(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=400)
    y = (draw.random(400) < 1 / (1 + np.exp(-0.5 - x))).astype(float)
    small, large = fit_logit_arrays(x, y), fit_logit_arrays(x * 2e7, y)
    assert small.converged and large.converged
    assert np.allclose(large.coef * [1, 2e7], small.coef, rtol=1e-7)
    assert np.allclose(large.std_errors() * [1, 2e7], small.std_errors(), rtol=1e-6)
    assert fit_logit_arrays(x * 2e7, y, penalty=1.0).converged
    assert not fit_logit_arrays(x, (x > 0).astype(float)).converged
    assert not fit_logit_arrays(np.column_stack([x, 2 * x]), y).converged


def test_binned_auc_of_clustered_scores(spark):
    draw = np.random.default_rng(5)
    label = draw.integers(0, 2, 4000)
    score = np.where(draw.random(4000) < 0.01, 1.0, 1e-6 * (draw.normal(size=4000) + label))
    rows = spark.createDataFrame([("m", float(s), int(t)) for s, t in zip(score, label)],
                                 "model string, score double, label int")
    models = model_names(spark, ["m"])
    exact, binned = roc_auc(rows, models).first().auc, roc_auc_binned(rows, models, bins=200).first().auc
    assert abs(exact - binned) < 0.01


def test_model_comparison_keeps_the_points_of_every_model(spark, scratch):
    result = {r.model: r for r in study.recession_model_comparison(
        spark, data_dir("sf0.1"), target=f"{scratch}/points").collect()}
    points = spark.read.parquet(f"{scratch}/points").toPandas()
    assert set(points.model) == set(result)
    for model, own in points.groupby("model"):
        own = own.sort_values(["fpr", "tpr"])
        assert abs(np.trapezoid(own.tpr, own.fpr) - result[model].auc) < 1e-9
