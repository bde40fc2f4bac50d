import datetime as dt

from pyspark.sql import functions as F

from cyclescope.operators.cleaning import first_per_key, last_per_key
from cyclescope.operators.timeseries import (
    align_series,
    label_recession,
    monthly_last,
    monthly_mean,
    quarterly_mean,
    quarterly_mean_of_months,
    runs,
)
from cyclescope.plans.tables import index_close_rows

D = dt.date


def test_recession_label_needs_two_negative_rows(spark):
    growth = [-1.0, -1.0, None, -1.0, -1.0, 0.0, -1.0]
    df = spark.createDataFrame([(i, g) for i, g in enumerate(growth)], "i int, g double")
    got = [r.recession for r in label_recession(df, "g", ["i"]).orderBy("i").collect()]
    assert got == [0, 1, 0, 0, 1, 0, 0]


def test_recession_label_is_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, -1.0), ("a", 2, -2.0), ("b", 1, -1.0), ("b", 3, -1.0)], "k string, i int, g double"
    )
    got = {(r.k, r.i): r.recession for r in label_recession(df, "g", ["i"], keys=["k"]).collect()}
    assert got == {("a", 1): 0, ("a", 2): 1, ("b", 1): 0, ("b", 3): 1}


def test_monthly_last_keeps_earlier_values_and_empty_months(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 5), 1.0, 5.0), (D(2020, 1, 20), None, 6.0), (D(2020, 3, 2), 3.0, None)],
        "date date, a double, b double",
    )
    got = [tuple(r) for r in monthly_last(df, "date", ["a", "b"]).orderBy("date").collect()]
    assert got == [(D(2020, 1, 31), 1.0, 6.0), (D(2020, 2, 29), None, None),
                   (D(2020, 3, 31), 3.0, None)]


def test_mean_of_monthly_means_weighs_months_equally(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 1), 10.0), (D(2020, 1, 2), 20.0), (D(2020, 1, 3), 30.0), (D(2020, 2, 1), 60.0)],
        "date date, v double",
    )
    assert quarterly_mean_of_months(df, "date", ["v"]).first().v == 40.0
    assert quarterly_mean(df, "date", ["v"]).first().v == 30.0


def test_monthly_mean_keeps_all_null_month(spark):
    df = spark.createDataFrame([(D(2020, 1, 1), None), (D(2020, 2, 1), 2.0)], "date date, v double")
    got = {r.date: r.v for r in monthly_mean(df, "date", ["v"]).collect()}
    assert got == {D(2020, 1, 31): None, D(2020, 2, 29): 2.0}


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame(
        [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "z")], "k string, o int, v string"
    )
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"], ["v"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o"], ["v"]).collect()}
    assert first == {"k": "a", "j": "z"} and last == {"k": "c", "j": "z"}


def test_first_complete_close_wins(spark):
    rows = [("f_daily.csv", 2, "^A", "2020-01-02 00:00:00+00:00", None),
            ("f_daily.csv", 3, "^A", "2020-01-02 00:00:00+00:00", 7.0),
            ("f_revised.csv", 2, "^A", "2020-01-02 00:00:00+00:00", 9.0),
            ("f_daily.csv", 4, "^A", "bad", 5.0)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, symbol string, date string, "
                                     "close double")
    cleaned = index_close_rows(df)
    assert [(r.date, float(r.close)) for r in cleaned.rows.collect()] == [(D(2020, 1, 2), 7.0)]
    assert cleaned.rejects.count() == 1


def test_align_series_nulls_ambiguous_names(spark):
    df = spark.createDataFrame(
        [("a", D(2020, 1, 1), "x", 1.0), ("a", D(2020, 1, 1), "x", 2.0),
         ("a", D(2020, 1, 1), "y", 3.0), ("a", D(2020, 2, 1), "x", 4.0)],
        "area string, date date, name string, value double",
    )
    got = {r.date: (r.x, r.y) for r in align_series(df, "name", "value", ["x", "y"], ["area"]).collect()}
    assert got == {D(2020, 1, 1): (None, 3.0), D(2020, 2, 1): (4.0, None)}


def test_runs_ignore_date_gaps(spark):
    df = spark.createDataFrame(
        [("a", D(2020, 1, 1), 1), ("a", D(2020, 4, 1), 1), ("a", D(2021, 1, 1), 1),
         ("a", D(2021, 4, 1), 0), ("a", D(2021, 7, 1), 1)],
        "k string, date date, f int",
    )
    got = sorted(tuple(r) for r in runs(df, F.col("f") == 1, "date", ["k"]).collect())
    assert got == [("a", D(2020, 1, 1), D(2021, 1, 1), 3), ("a", D(2021, 7, 1), D(2021, 7, 1), 1)]
