"""Spark operators against straightforward pandas versions on generated inputs."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cyclescope.operators.timeseries import label_recession, monthly_last
from cyclescope.plans.observations import current_rows

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

growth_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30),
              st.one_of(st.none(), st.sampled_from([-2.0, -0.5, 0.0, 0.5, 1.0]))),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(growth_rows)
def test_label_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "k string, i int, g double")
    got = {(r.k, r.i): r.recession for r in label_recession(df, "g", ["i"], keys=["k"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "i", "g"]).sort_values(["k", "i"])
    prev = pdf.groupby("k")["g"].shift(1)
    pdf["r"] = ((pdf["g"] < 0) & (prev < 0)).astype(int)
    assert got == {(k, i): r for k, i, r in zip(pdf["k"], pdf["i"], pdf["r"])}


day_values = st.lists(
    st.tuples(st.integers(0, 120), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=1, max_size=30, unique_by=lambda r: r[0],
)


@SETTINGS
@given(day_values)
def test_month_end_last_matches_pandas(spark, rows):
    start = dt.date(2020, 1, 1)
    data = [(start + dt.timedelta(days=d), v) for d, v in rows]
    got = {r.date: r.v for r in monthly_last(
        spark.createDataFrame(data, "date date, v double"), "date", ["v"]).collect()}
    pdf = pd.DataFrame(data, columns=["date", "v"])
    pdf["date"] = pd.to_datetime(pdf["date"])
    expected = pdf.set_index("date").sort_index()["v"].resample("ME").last()
    assert {k.date(): (None if pd.isna(v) else v) for k, v in expected.items()} == got


vintages = st.lists(
    st.tuples(st.sampled_from(["s1", "s2"]), st.sampled_from(["2020-01-01", "01/01/2020", "bad"]),
              st.sampled_from(["1.0", "2.0", ".", None]), st.integers(0, 3), st.integers(0, 3)),
    min_size=1, max_size=25,
)


@SETTINGS
@given(vintages)
def test_latest_vintage_matches_pandas(spark, rows):
    base = dt.datetime(2021, 1, 1)
    data = [(s, d, v, (base + dt.timedelta(days=r)).date(), base + dt.timedelta(hours=h))
            for s, d, v, r, h in rows]
    df = spark.createDataFrame(
        data, "series_id string, date string, value string, realtime_start date, landed_at timestamp_ntz")
    got = {(r.series_id, r.date): r.value_text for r in current_rows(df).collect()}
    pdf = pd.DataFrame(data, columns=["series_id", "date", "value", "realtime_start", "landed_at"])
    pdf = pdf[pdf["date"] != "bad"].assign(day=dt.date(2020, 1, 1))
    pdf["vkey"] = pdf["value"].fillna("")
    pdf["has"] = pdf["value"].notna()
    best = pdf.sort_values(["realtime_start", "landed_at", "has", "vkey"]).groupby(
        ["series_id", "day"]).tail(1)
    assert got == {(s, d): v for s, d, v in zip(best["series_id"], best["day"], best["value"])}
