import datetime as dt

from cyclescope.functions import (
    parse_date,
    quarter_label,
    quarter_start,
    round_half_even,
    to_number,
    utc_date,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_to_number_reads_only_plain_decimals(spark):
    df = one_column(spark, [" 1.5 ", ".", "1,234", "1d", "NaN", "-2", "", None, "+3", "7."])
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [1.5, None, None, None, None, -2.0, None, None, None, None]


def test_utc_date_applies_the_offset(spark):
    df = one_column(spark, [
        "2020-03-31 21:00:00-05:00",   # next UTC day, next quarter
        "2020-03-31 00:00:00+09:00",   # previous UTC day
        "2020-03-31 16:00:00+00:00",
        "2020-02-30 00:00:00+00:00",   # no such day
        "N/A", "", "0000-00-00 00:00:00", None,
    ])
    got = [r[0] for r in df.select(utc_date("v")).collect()]
    assert got == [dt.date(2020, 4, 1), dt.date(2020, 3, 30), dt.date(2020, 3, 31),
                   None, None, None, None, None]


def test_utc_date_ignores_the_session_time_zone(spark):
    df = one_column(spark, ["2020-03-31 21:00:00-05:00"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("v")).first()[0] == dt.date(2020, 4, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_date_takes_exact_shapes(spark):
    df = one_column(spark, ["2020-01-05", "01/05/2020", "2020-1-5", "13/45/2019", "Date", "",
                            "2020-02-30"])
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [dt.date(2020, 1, 5), dt.date(2020, 1, 5), None, None, None, None, None]


def test_round_half_even_on_doubles(spark):
    df = one_column(spark, [0.125, 0.375, 1.005, -0.001], "double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got[:3] == [0.12, 0.38, 1.0]
    assert got[3] == 0.0


def test_quarter_label_round_trip(spark):
    df = one_column(spark, [dt.date(2020, 4, 1), dt.date(1999, 12, 31)], "date")
    rows = df.select(quarter_label("v").alias("q")).select("q", quarter_start("q")).collect()
    assert [tuple(r) for r in rows] == [("2020-Q2", dt.date(2020, 4, 1)),
                                        ("1999-Q4", dt.date(1999, 10, 1))]
