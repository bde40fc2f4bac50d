"""The cleaned, keyed source tables of the study and the reshaped inputs behind them.

Each table has a pure builder (``*_rows``: raw DataFrames in, clean rows and
rejects out) that other plans compose, and a job of the same name as the table
that writes it: quarantine first, key check on the staged rows, then a full
replace, returning the stored table read back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.functions import (
    as_decimal,
    format_regex,
    out_of_range,
    parse_date,
    to_number,
    utc_date,
    year_start,
)
from cyclescope.operators.cleaning import first_per_key
from cyclescope.operators.ordering import ordered_positions
from cyclescope.operators.timeseries import monthly_mean
from cyclescope.plans.observations import (
    CONSUMER_SERIES,
    CURRENT_OBSERVATIONS_CTE,
    NUMBER_SQL,
    load_current,
    observation_quarantine,
)
from cyclescope.sources.csv import csv_export
from cyclescope.sources.store import default_target, replace_table, write_quarantine
from cyclescope.sources.tables import read_table

# Outlook indicator carrying annual real output growth.
ANNUAL_GROWTH_INDICATOR = "Real output, constant prices, percent change"
# Years of the outlook report that the study uses, inclusive.
OUTLOOK_FIRST_YEAR, OUTLOOK_LAST_YEAR = 1980, 2025
# Housing workbooks: data sheet, anchor label in cell 1, rows from anchor to value row.
HOUSING_SHEET, HOUSING_MARKER, HOUSING_OFFSET = "Sheet 1", "Buyers", 4
SENTIMENT_SINCE = "1978-01-01"
OIL_SINCE = "1986-01-01"
CONSUMER_PANEL_SINCE = "1978-01-01"


class Cleaned(NamedTuple):
    """Clean rows of a table and the input rows rejected on the way, with a reason."""

    rows: DataFrame
    rejects: DataFrame


# --- index closes -----------------------------------------------------------------


def index_close_rows(quotes: DataFrame, within: Sequence[str] = ()) -> Cleaned:
    """One close per symbol and UTC date: the first complete row in file, line order.

    With columns to stay ``within``, such as the file name, there is one for each value of theirs.

    Rows with a null close go first; a date text that isn't a local timestamp
    with an offset is rejected, and a close too large for the table is reported. Later files (``*_revised.csv`` sorts after
    ``*_daily.csv``) never override an earlier row of the same key.
    """
    complete = quotes.where(F.col("close").isNotNull()).withColumn("_date", utc_date("date"))
    reason = F.when(F.col("_date").isNull(), "bad date").when(out_of_range("close", 14, 6), "out of range")
    rejects = complete.withColumn("reason", reason).where("reason IS NOT NULL").select(*quotes.columns, "reason")
    first = first_per_key(
        complete.where(F.col("_date").isNotNull()),
        [*within, "symbol", "_date"],
        ["file_name", "line_no"],
        ["close"],
    )
    rows = first.select(
        *within, "symbol", F.col("_date").alias("date"), as_decimal("close", 14, 6).alias("close")
    )
    return Cleaned(rows, rejects)


def index_close_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write the keyed index close table (symbol, date) and its quarantine."""
    target = target or default_target(spark, "index_close", data_dir)
    cleaned = index_close_rows(read_table(spark, data_dir, "index_quotes"))
    write_quarantine(cleaned.rejects, f"{target}_quarantine")
    return replace_table(cleaned.rows, target, key=["symbol", "date"])


# --- yield curves -----------------------------------------------------------------


def yield_rows(curves: DataFrame, short: str = "y_1mo", long: str = "y_5yr", within: Sequence[str] = ()) -> Cleaned:
    """Short and long yields and their spread per curve and date.

    Rows missing either yield or the date text are dropped first; then a date not
    in MM/dd/yyyy is rejected; then the first row per curve and date wins. Yields
    too large for the table are reported as well. With columns to stay ``within``, such
    as the file name, one row wins for each value of theirs.
    """
    typed = curves.withColumns(
        {"_short": to_number(short), "_long": to_number(long)}
    ).where(
        F.col("_short").isNotNull()
        & F.col("_long").isNotNull()
        & F.col("date").isNotNull()
        & (F.col("date") != "")
    ).withColumn("_date", parse_date("date", ["MM/dd/yyyy"]))
    large = out_of_range("_short", 10, 6) | out_of_range("_long", 10, 6) | out_of_range(
        F.col("_long") - F.col("_short"), 10, 6)
    reason = F.when(F.col("_date").isNull(), "bad date").when(large, "out of range")
    rejects = typed.withColumn("reason", reason).where("reason IS NOT NULL").select(*curves.columns, "reason")
    first = first_per_key(
        typed.where(F.col("_date").isNotNull()),
        [*within, "curve_id", "_date"],
        ["file_name", "line_no"],
        ["_short", "_long"],
    )
    rows = first.select(
        *within,
        "curve_id",
        F.col("_date").alias("date"),
        as_decimal("_short", 10, 6).alias("yield_1mo"),
        as_decimal("_long", 10, 6).alias("yield_5yr"),
        as_decimal(F.col("_long") - F.col("_short"), 10, 6).alias("yield_spread"),
    )
    return Cleaned(rows, rejects)


def yield_spread_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write the keyed yield table (curve_id, date) and its quarantine."""
    target = target or default_target(spark, "yield_spread", data_dir)
    cleaned = yield_rows(read_table(spark, data_dir, "yield_curves"))
    write_quarantine(cleaned.rejects, f"{target}_quarantine")
    return replace_table(cleaned.rows, target, key=["curve_id", "date"])


# --- annual outlook ---------------------------------------------------------------

_YEAR_COLUMN = re.compile(r"^y([0-9]{4})$")


def year_columns(df: DataFrame, first: int, last: int) -> list[str]:
    """Columns named y and four digits whose year lies in [first, last]."""
    out = []
    for c in df.columns:
        m = _YEAR_COLUMN.match(c)
        if m and first <= int(m.group(1)) <= last:
            out.append(c)
    return out


def years_to_rows(
    wide: DataFrame, ids: list[str], first: int = OUTLOOK_FIRST_YEAR, last: int = OUTLOOK_LAST_YEAR
) -> DataFrame:
    """One row per id and year from one column per year: ``(ids..., date, text)``.

    The date is January 1 of the year; non-year columns are dropped.
    """
    cols = year_columns(wide, first, last)
    long = wide.unpivot(ids, cols, "_year_col", "text")
    return long.select(
        *ids, year_start(F.substring("_year_col", 2, 4)).alias("date"), "text"
    )


def annual_outlook_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlook report as one row per country, indicator and year (1980 to 2025)."""
    return outlook_values(read_table(spark, data_dir, "outlook_wide"))


def outlook_values(wide: DataFrame) -> DataFrame:
    """(country, indicator, date, value) from an outlook report with one column per year.

    Exact repeated rows count once; if different rows share a country and
    indicator, that key's values are all null.
    """
    long = years_to_rows(wide.distinct(), ["country", "indicator"])
    return long.groupBy("country", "indicator", "date").agg(
        F.when(F.count(F.lit(1)) == 1, F.max(to_number("text"))).alias("value")
    )


def annual_growth(outlook: DataFrame, economies: DataFrame) -> DataFrame:
    """Annual real output growth per economy on January 1 dates.

    The report's country must equal the economy name exactly. Matching rows that
    disagree on a year's value give null for that year.
    """
    rows = outlook.where(F.col("indicator") == ANNUAL_GROWTH_INDICATOR)
    long = years_to_rows(rows.distinct(), ["country"])
    num = to_number("text")
    per_year = long.withColumn("_num", num).groupBy("country", "date").agg(
        F.when(
            (F.count("_num") == F.count(F.lit(1))) & (F.min("_num") == F.max("_num")),
            F.min("_num"),
        ).alias("annual")
    )
    names = economies.select("economy_id", F.col("economy_name").alias("country"))
    return per_year.join(names, "country").select("economy_id", "date", "annual")


# --- quarterly growth -------------------------------------------------------------


def gdp_growth_rows(
    current: DataFrame, economies: DataFrame, outlook: DataFrame, with_annual: bool = True,
    missing: float | None = None,
) -> DataFrame:
    """Quarterly growth per area and date, with annual growth on January 1 dates.

    ``current`` holds current observations with catalog names (at least the
    gdp series); without ``with_annual`` the outlook is not read at all. ``missing``
    takes the place of measures that are missing, but not of those too large to store.
    """
    gdp = current.where(F.col("name") == "gdp").select(
        "area_id", "economy_id", "date", F.col("value").alias("quarterly")
    )
    if with_annual:
        gdp = gdp.join(annual_growth(outlook, economies), ["economy_id", "date"], "left")
    else:
        gdp = gdp.withColumn("annual", F.lit(None).cast("double"))
    return gdp.select(
        "area_id",
        "date",
        as_decimal(F.coalesce("quarterly", F.lit(missing)), 10, 6).alias("gdp_pct_change_quarterly"),
        as_decimal(F.coalesce("annual", F.lit(missing)), 10, 6).alias("gdp_pct_change_annual"),
    )


def load_gdp_growth_rows(spark: SparkSession, data_dir: str, missing: float | None = None) -> DataFrame:
    return gdp_growth_rows(
        load_current(spark, data_dir, ["gdp"]),
        read_table(spark, data_dir, "economies"),
        read_table(spark, data_dir, "outlook_wide"),
        missing=missing,
    )


def series_quarantine(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Rows of the named catalog series whose date doesn't read, or whose value is too
    large for the DECIMAL(10,6) that their tables store."""
    catalog = read_table(spark, data_dir, "series_catalog")
    wanted = catalog.where(F.col("name").isin(names)).select("series_id")
    obs = read_table(spark, data_dir, "observations").join(wanted, "series_id", "left_semi")
    large = obs.where(parse_date("date").isNotNull() & out_of_range(to_number("value"), 10, 6))
    return observation_quarantine(obs, catalog).unionByName(large.withColumn("reason", F.lit("out of range")))


def gdp_growth_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write the keyed growth table (area_id, date) and its quarantine."""
    target = target or default_target(spark, "gdp_growth", data_dir)
    write_quarantine(series_quarantine(spark, data_dir, ["gdp"]), f"{target}_quarantine")
    return replace_table(load_gdp_growth_rows(spark, data_dir), target, key=["area_id", "date"])


def gdp_growth_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth table with every missing measure filled with zero (never carried forward)."""
    return load_gdp_growth_rows(spark, data_dir, missing=0.0)


# --- housing workbooks ------------------------------------------------------------


def first_present(cells: str, start: int) -> F.Column:
    """Leftmost non-null element of an array column from 0-based index ``start`` on."""
    tail = F.slice(F.col(cells), start + 1, F.greatest(F.size(cells) - start, F.lit(0)))
    return F.get(F.array_compact(tail), 0)


def housing_rows(grid: DataFrame) -> Cleaned:
    """Dated seller-versus-buyer difference per workbook from staggered monthly blocks.

    An anchor row has a date in cell 0 and the marker in cell 1; its value is the
    leftmost present cell from column 2 of the row ``HOUSING_OFFSET`` physical
    rows below, found by an equi-join on (file, sheet, row_idx) so a large
    workbook is spread over many tasks. The value row's label is never checked.
    """
    sheet = grid.where(F.col("sheet") == HOUSING_SHEET)
    cell0, cell1 = F.get(F.col("cells"), 0), F.get(F.col("cells"), 1)
    date_shape = format_regex("yyyy-MM-dd").removesuffix(r"\z") + r"( 00:00:00)?\z"
    anchors = sheet.where(cell0.isNotNull() & (cell1 == HOUSING_MARKER)).select(
        "file_name",
        "sheet",
        "row_idx",
        cell0.alias("date_text"),
        F.when(cell0.rlike(date_shape), F.try_to_date(F.substring(cell0, 1, 10), "yyyy-MM-dd")).alias("date"),
    )
    values = sheet.select(
        "file_name",
        "sheet",
        (F.col("row_idx") - HOUSING_OFFSET).alias("row_idx"),
        F.lit(True).alias("_row_found"),
        first_present("cells", 2).alias("value_text"),
    )
    paired = anchors.join(values, ["file_name", "sheet", "row_idx"], "left").withColumn(
        "value", to_number("value_text")
    )
    reason = (
        F.when(F.col("date").isNull(), F.lit("unreadable date"))
        .when(F.col("_row_found").isNull(), F.lit("value row absent"))
        .when(F.col("value_text").isNull(), F.lit("value row empty"))
        .when(F.col("value").isNull(), F.lit("value not a number"))
        .when(out_of_range("value", 10, 6), F.lit("value out of range"))
    )
    rejects = paired.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_name", "sheet", "row_idx", "date_text", "value_text", "reason"
    )
    first = first_per_key(
        paired.where(F.col("date").isNotNull()), ["file_name", "date"], ["row_idx"], ["value"]
    )
    rows = first.select(
        "file_name", "date", as_decimal("value", 10, 6).alias("sb_percentage_difference")
    )
    return Cleaned(rows, rejects)


def housing_balance_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write the keyed housing table (file_name, date) and the reported anchors."""
    target = target or default_target(spark, "housing_balance", data_dir)
    cleaned = housing_rows(read_table(spark, data_dir, "housing_sheets"))
    write_quarantine(cleaned.rejects, f"{target}_quarantine")
    return replace_table(cleaned.rows, target, key=["file_name", "date"])


def housing_csv_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export the housing table as CSV with a leading row index; returns the exported rows."""
    target = target or default_target(spark, "housing_balance_csv", data_dir)
    rows = housing_rows(read_table(spark, data_dir, "housing_sheets")).rows
    indexed = ordered_positions(rows, ["file_name", "date"], out="row_index")
    text = indexed.select(
        "row_index",
        "file_name",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("sb_percentage_difference").cast("string").alias("sb_percentage_difference"),
    )
    exported = csv_export(text, target, order=["row_index"])
    # An empty field in the file reads back as null; the export's text is empty.
    return exported.withColumn(
        "sb_percentage_difference", F.coalesce("sb_percentage_difference", F.lit(""))
    )


# --- sentiment and oil ------------------------------------------------------------


def sentiment_rows(current: DataFrame, since: str = SENTIMENT_SINCE) -> DataFrame:
    """Consumer sentiment per area and date from ``since`` on; null values stay."""
    cur = current.where(F.col("name") == "consumer_sentiment")
    return cur.where(F.col("date") >= F.lit(since).cast("date")).select(
        "area_id", "date", as_decimal("value", 10, 6).alias("consumer_sentiment")
    )


def sentiment_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write consumer sentiment per area and date from 1978 on; report bad dates."""
    target = target or default_target(spark, "consumer_sentiment", data_dir)
    write_quarantine(
        series_quarantine(spark, data_dir, ["consumer_sentiment"]), f"{target}_quarantine"
    )
    rows = sentiment_rows(load_current(spark, data_dir, ["consumer_sentiment"]))
    return replace_table(rows, target, key=["area_id", "date"])


def oil_months(current: DataFrame, since: str = OIL_SINCE) -> Cleaned:
    """Monthly mean oil price per area at month end: each date counted once.

    A mean too large for the stored DECIMAL(18,6) is stored as null and the
    month is reported with the mean it had.
    """
    cur = current.where(F.col("name") == "oil").select("area_id", "date", "value")
    monthly = monthly_mean(cur, "date", ["value"], keys=["area_id"]).where(
        F.col("date") >= F.lit(since).cast("date")
    )
    rows = monthly.select("area_id", "date", as_decimal("value", 18, 6).alias("oil"))
    rejects = monthly.where(out_of_range("value", 18, 6)).select(
        "area_id", "date", F.col("value").alias("mean"), F.lit("out of range").alias("reason")
    )
    return Cleaned(rows, rejects)


def oil_rows(current: DataFrame, since: str = OIL_SINCE) -> DataFrame:
    return oil_months(current, since).rows


def oil_monthly_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write the monthly oil table and export it as CSV with ISO dates."""
    target = target or default_target(spark, "oil_prices", data_dir)
    months = oil_months(load_current(spark, data_dir, ["oil"]))
    write_quarantine(months.rejects, f"{target}_quarantine")
    stored = replace_table(months.rows, target, key=["area_id", "date"])
    csv_export(stored, f"{target}_csv", order=["area_id", "date"])
    return stored


# --- consumer panel ---------------------------------------------------------------


def consumer_panel_rows(current: DataFrame, since: str = CONSUMER_PANEL_SINCE) -> DataFrame:
    """Month-end panel of the six consumer series; only months where all six are present."""
    cur = current.where(F.col("name").isin(list(CONSUMER_SERIES)))
    aggs = []
    for n in CONSUMER_SERIES:
        hit = (F.col("name") == n) & F.col("value").isNotNull()
        aggs.append(F.max(F.when(hit, F.struct("date", "value"))).getField("value").alias(n))
    monthly = cur.groupBy("area_id", F.last_day("date").alias("date")).agg(*aggs)
    complete = F.lit(True)
    for n in CONSUMER_SERIES:
        complete = complete & F.col(n).isNotNull()
    return monthly.where(complete & (F.col("date") >= F.lit(since).cast("date")))


def consumer_monthly_panel(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: build the consumer panel and export it as CSV; returns the panel."""
    target = target or default_target(spark, "consumer_panel_csv", data_dir)
    rows = consumer_panel_rows(load_current(spark, data_dir, list(CONSUMER_SERIES)))
    return csv_export(rows, target, order=["area_id", "date"])


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

UTC_DATE_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}$') "
    "THEN (TRY_STRPTIME(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') "
    "- (CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END) "
    "* (substr({c}, 21, 2)::INT * 60 + substr({c}, 24, 2)::INT) * INTERVAL 1 MINUTE)::DATE END"
)

INDEX_ROWS_CTE = f"""
index_rows AS (
  SELECT symbol, d AS date, TRY_CAST(round(close, 6) AS DECIMAL(14,6)) AS close FROM (
    SELECT symbol, {UTC_DATE_SQL.format(c='date')} AS d, close,
           row_number() OVER (PARTITION BY symbol, {UTC_DATE_SQL.format(c='date')} ORDER BY file_name, line_no) AS rn
    FROM index_quotes WHERE close IS NOT NULL
  ) WHERE rn = 1 AND d IS NOT NULL
)"""
INDEX_CLOSE_TABLE_SQL = f"WITH {INDEX_ROWS_CTE}\nSELECT * FROM index_rows"

YIELD_ROWS_CTE = f"""
y AS (
  SELECT curve_id, file_name, line_no, {NUMBER_SQL.format(c='y_1mo')} AS s, {NUMBER_SQL.format(c='y_5yr')} AS l,
    CASE WHEN regexp_matches(date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_STRPTIME(date, '%m/%d/%Y')::DATE END AS d
  FROM yield_curves
),
yield_rows AS (
  SELECT curve_id, d AS date, TRY_CAST(round(s, 6) AS DECIMAL(10,6)) AS yield_1mo, TRY_CAST(round(l, 6) AS DECIMAL(10,6)) AS yield_5yr,
         TRY_CAST(round(l - s, 6) AS DECIMAL(10,6)) AS yield_spread
  FROM (SELECT *, row_number() OVER (PARTITION BY curve_id, d ORDER BY file_name, line_no) AS rn
        FROM y WHERE s IS NOT NULL AND l IS NOT NULL AND d IS NOT NULL)
  WHERE rn = 1
)"""

YIELD_SPREAD_TABLE_SQL = f"WITH {YIELD_ROWS_CTE}\nSELECT * FROM yield_rows"

GDP_PARTS_CTE = f"""
outlook_long AS (
  SELECT country, make_date(substr(year_col, 2, 4)::INT, 1, 1) AS date, {NUMBER_SQL.format(c='text')} AS num
  FROM (SELECT DISTINCT * FROM outlook_wide WHERE indicator = 'Real output, constant prices, percent change')
  UNPIVOT INCLUDE NULLS (text FOR year_col IN (COLUMNS('^y(198[0-9]|199[0-9]|200[0-9]|201[0-9]|202[0-5])$')))
),
annual AS (
  SELECT e.economy_id, o.date,
    CASE WHEN count(o.num) = count(*) AND min(o.num) = max(o.num) THEN min(o.num) END AS annual
  FROM outlook_long o JOIN economies e ON e.economy_name = o.country
  GROUP BY ALL
),
gdp_rows AS (
  SELECT c.area_id, c.date, TRY_CAST(round(c.value, 6) AS DECIMAL(10,6)) AS gdp_pct_change_quarterly,
         TRY_CAST(round(a.annual, 6) AS DECIMAL(10,6)) AS gdp_pct_change_annual
  FROM cur c LEFT JOIN annual a ON a.economy_id = c.economy_id AND a.date = c.date
  WHERE c.name = 'gdp'
)"""
GDP_ROWS_CTE = f"{CURRENT_OBSERVATIONS_CTE},{GDP_PARTS_CTE}"

GDP_GROWTH_TABLE_SQL = f"WITH {GDP_ROWS_CTE}\nSELECT * FROM gdp_rows"

GDP_GROWTH_ZERO_FILL_SQL = f"""WITH {GDP_ROWS_CTE}
SELECT area_id, date, coalesce(gdp_pct_change_quarterly, 0)::DECIMAL(10,6) AS gdp_pct_change_quarterly,
       coalesce(gdp_pct_change_annual, 0)::DECIMAL(10,6) AS gdp_pct_change_annual FROM gdp_rows"""

HOUSING_ROWS_CTE = f"""
sheet AS (SELECT * FROM housing_sheets WHERE sheet = 'Sheet 1'),
anchors AS (
  SELECT file_name, row_idx, cells[1] AS t,
    CASE WHEN regexp_matches(cells[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?$')
         THEN TRY_STRPTIME(substr(cells[1], 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM sheet WHERE cells[1] IS NOT NULL AND cells[2] = 'Buyers'
),
paired AS (
  SELECT a.file_name, a.row_idx, a.d,
    {NUMBER_SQL.format(c='list_filter(v.cells[3:], lambda x: x IS NOT NULL)[1]')} AS value
  FROM anchors a LEFT JOIN sheet v ON v.file_name = a.file_name AND v.row_idx = a.row_idx + 4
),
housing_rows AS (
  SELECT file_name, d AS date, TRY_CAST(round(value, 6) AS DECIMAL(10,6)) AS sb_percentage_difference
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, d ORDER BY row_idx) AS rn
        FROM paired WHERE d IS NOT NULL) WHERE rn = 1
)"""

HOUSING_BALANCE_TABLE_SQL = f"WITH {HOUSING_ROWS_CTE}\nSELECT * FROM housing_rows"

HOUSING_CSV_EXPORT_SQL = f"""WITH {HOUSING_ROWS_CTE}
SELECT (row_number() OVER (ORDER BY file_name, date) - 1)::BIGINT AS row_index, file_name,
       strftime(date, '%Y-%m-%d') AS date, coalesce(sb_percentage_difference::VARCHAR, '') AS sb_percentage_difference
FROM housing_rows"""

SENTIMENT_TABLE_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, date, TRY_CAST(round(value, 6) AS DECIMAL(10,6)) AS consumer_sentiment
FROM cur WHERE name = 'consumer_sentiment' AND date >= DATE '1978-01-01'"""

OIL_PARTS_CTE = """
oil_rows AS (
  SELECT area_id, date, TRY_CAST(round(oil, 6) AS DECIMAL(18,6)) AS oil FROM (
    SELECT area_id, last_day(date) AS date, avg(value) AS oil FROM cur WHERE name = 'oil' GROUP BY ALL
  ) WHERE date >= DATE '1986-01-01'
)"""
OIL_ROWS_CTE = f"{CURRENT_OBSERVATIONS_CTE},{OIL_PARTS_CTE}"
SENTIMENT_PARTS_CTE = """
sentiment_rows AS (
  SELECT area_id, date, TRY_CAST(round(value, 6) AS DECIMAL(10,6)) AS consumer_sentiment
  FROM cur WHERE name = 'consumer_sentiment' AND date >= DATE '1978-01-01'
)"""

OIL_MONTHLY_TABLE_SQL = f"WITH {OIL_ROWS_CTE}\nSELECT * FROM oil_rows"

CONSUMER_MONTHLY_PANEL_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
m AS (
  SELECT area_id, last_day(date) AS date, """ + ",\n    ".join(
    f"arg_max(value, date) FILTER (WHERE name = '{n}' AND value IS NOT NULL) AS {n}"
    for n in CONSUMER_SERIES
) + """
  FROM cur GROUP BY ALL
)
SELECT * FROM m WHERE """ + " AND ".join(f"{n} IS NOT NULL" for n in CONSUMER_SERIES) + """
  AND date >= DATE '1978-01-01'"""

ANNUAL_OUTLOOK_LONG_SQL = f"""
WITH long AS (
  SELECT country, indicator, make_date(substr(year_col, 2, 4)::INT, 1, 1) AS date, {NUMBER_SQL.format(c='text')} AS num
  FROM (SELECT DISTINCT * FROM outlook_wide)
  UNPIVOT INCLUDE NULLS (text FOR year_col IN (COLUMNS('^y(198[0-9]|199[0-9]|200[0-9]|201[0-9]|202[0-5])$')))
)
SELECT country, indicator, date, CASE WHEN count(*) = 1 THEN max(num) END AS value
FROM long GROUP BY ALL"""
