"""Landed series observations: the current vintage per series and date, and the
series-level queries built on it.

Observations land with revisions, late rows and exact repeats. The *current*
row of a (series, date) key is the one with the latest ``realtime_start``, then
latest ``landed_at``, then greatest value text. Every series query starts from
that one shared sub-plan, so they all agree on what a value is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.functions import NUMBER_PATTERN, parse_date, to_number
from cyclescope.operators.cleaning import last_per_key
from cyclescope.operators.timeseries import (
    align_series,
    lag_rows,
    monthly_last,
    monthly_mean,
    quarterly_mean,
)
from cyclescope.sources.store import default_target, replace_table, write_quarantine
from cyclescope.sources.tables import read_table

# Catalog names of the nine series each area carries.
SERIES_NAMES = (
    "consumer_sentiment",
    "consumer_expectations",
    "current_conditions",
    "retail_sales",
    "pce",
    "income",
    "cpi",
    "oil",
    "gdp",
)
# The six consumer series of the monthly consumer panel.
CONSUMER_SERIES = (
    "consumer_sentiment",
    "consumer_expectations",
    "current_conditions",
    "retail_sales",
    "pce",
    "income",
)
# Which landed row is current for a (series, date) key, compared in this order.
VINTAGE_ORDER = ("realtime_start", "landed_at", "value")
CATALOG_COLUMNS = ("series_id", "name", "area_id", "economy_id", "frequency")


def with_obs_date(obs: DataFrame) -> DataFrame:
    """Add ``obs_date``: the period date read as yyyy-MM-dd or MM/dd/yyyy, else null."""
    return obs.withColumn("obs_date", parse_date("date"))


def current_rows(obs: DataFrame) -> DataFrame:
    """One row per (series_id, date) with readable date: the current vintage.

    Columns: series_id, date, value_text, value, realtime_start, landed_at.
    """
    dated = with_obs_date(obs).where(F.col("obs_date").isNotNull())
    latest = last_per_key(
        dated,
        ["series_id", "obs_date"],
        list(VINTAGE_ORDER),
        ["value", "realtime_start", "landed_at"],
    )
    return latest.select(
        "series_id",
        F.col("obs_date").alias("date"),
        F.col("value").alias("value_text"),
        to_number("value").alias("value"),
        "realtime_start",
        "landed_at",
    )


def catalog_of(catalog: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    cat = catalog.select(*CATALOG_COLUMNS)
    if names is not None:
        cat = cat.where(F.col("name").isin(list(names)))
    return cat


def current_observations(
    obs: DataFrame, catalog: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Current rows of catalogued series, with name, area and economy attached.

    With ``names`` only those series are read: a semi-join against the (small,
    filtered) catalog runs before the aggregation, so other series never shuffle.
    """
    cat = catalog_of(catalog, names)
    if names is not None:
        obs = obs.join(cat.select("series_id"), "series_id", "left_semi")
    return current_rows(obs).join(cat, "series_id")


def load_current(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    return current_observations(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
        names,
    )


def observation_quarantine(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed rows that can't enter the typed table, with a reason.

    'unknown series' when the series is not in the catalog, else 'bad date'.
    """
    known = catalog.select("series_id", F.lit(True).alias("_known"))
    tagged = with_obs_date(obs).join(known, "series_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown series"))
        .when(F.col("obs_date").isNull(), F.lit("bad date"))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *obs.columns, "reason"
    )


def observation_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows kept out of the typed series table: uncatalogued series or unreadable dates."""
    return observation_quarantine(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "series_catalog")
    )


def observations_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: write the typed table of current observations of every catalogued series,
    keyed by (series_id, date), and quarantine uncatalogued series and bad dates."""
    target = target or default_target(spark, "observations_typed", data_dir)
    write_quarantine(observation_quarantine_report(spark, data_dir), f"{target}_quarantine")
    rows = load_current(spark, data_dir).select("series_id", "name", "area_id", "date", "value")
    return replace_table(rows, target, key=["series_id", "date"])


def value_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose date or value doesn't read, with the reason, repeats included."""
    obs = read_table(spark, data_dir, "observations")
    value = F.col("value")
    reason = (
        F.when(parse_date("date").isNull(), F.lit("bad date"))
        .when(F.trim(value).rlike(NUMBER_PATTERN), F.lit(None).cast("string"))
        .when(value == F.lit("."), F.lit("missing"))
        .when(F.trim(value) == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("not a number"))
    )
    return obs.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "series_id", "date", "value", "realtime_start", "landed_at", "reason"
    )


def series_quarterly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of non-null values of every series per calendar quarter."""
    cur = load_current(spark, data_dir)
    q = quarterly_mean(cur, "date", ["value"], keys=["series_id"], counts=True)
    return q.select("series_id", "quarter", F.col("value").alias("mean"),
                    F.col("n_value").alias("n_values"))


def series_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every series per calendar month, dated at month end."""
    cur = load_current(spark, data_dir)
    return monthly_mean(cur, "date", ["value"], keys=["series_id"]).select(
        "series_id", "date", F.col("value").alias("mean")
    )


def series_quarterly_mean_of_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly mean of monthly means, so each month weighs the same."""
    monthly = series_monthly_mean(spark, data_dir)
    return quarterly_mean(monthly, "date", ["mean"], keys=["series_id"])


def series_month_end_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last non-null value per month on each series' gap-free monthly calendar."""
    cur = load_current(spark, data_dir)
    return monthly_last(cur, "date", ["value"], keys=["series_id"])


def series_alignment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine series of each area on one row per area and date (full outer alignment)."""
    cur = load_current(spark, data_dir)
    return align_series(cur, "name", "value", SERIES_NAMES, keys=["area_id"])


def lagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current observation with the date and value of the series' previous row."""
    cur = load_current(spark, data_dir).select("series_id", "date", "value")
    out = lag_rows(cur, ["date", "value"], ["date"], keys=["series_id"])
    return out.select("series_id", "date", "value", "prev_date", "prev_value")


def series_head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` observations of every series, in date order."""
    cur = load_current(spark, data_dir).select("series_id", "date", "value")
    up = Window.partitionBy("series_id").orderBy(F.col("date").asc())
    down = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    ranked = cur.withColumn("_up", F.row_number().over(up)).withColumn(
        "_down", F.row_number().over(down)
    ).where((F.col("_up") <= n) | (F.col("_down") <= n))
    head = ranked.where(F.col("_up") <= n).select(
        "series_id", F.lit("first").alias("end"), F.col("_up").alias("position"), "date", "value"
    )
    # Within the last n, position counts from the earliest of them.
    tail = ranked.where(F.col("_down") <= n).withColumn(
        "_size", F.least(F.count(F.lit(1)).over(Window.partitionBy("series_id")), F.lit(n))
    ).select(
        "series_id",
        F.lit("last").alias("end"),
        (F.col("_size") - F.col("_down") + 1).cast("int").alias("position"),
        "date",
        "value",
    )
    return head.unionByName(tail)


def series_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued series: date bounds, distinct dates, nulls, missing periods, late rows."""
    obs = read_table(spark, data_dir, "observations")
    catalog = read_table(spark, data_dir, "series_catalog").select("series_id", "frequency")
    dated = with_obs_date(obs).where(F.col("obs_date").isNotNull())
    late = dated.groupBy("series_id").agg(
        F.count_if(
            F.col("landed_at")
            > F.date_add("realtime_start", 365).cast("timestamp_ntz")
        ).alias("late")
    )
    cur = current_rows(obs)
    month_index = F.year("date") * 12 + F.month("date")
    quarter_index = F.year("date") * 4 + F.quarter("date")
    per = cur.groupBy("series_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        (F.max(month_index) - F.min(month_index) + 1 - F.count_distinct(month_index)).alias("_mgaps"),
        (F.max(quarter_index) - F.min(quarter_index) + 1 - F.count_distinct(quarter_index)).alias("_qgaps"),
    )
    freq = F.col("frequency")
    return (
        catalog.join(per, "series_id", "left")
        .join(late, "series_id", "left")
        .select(
            "series_id",
            "first_date",
            "last_date",
            F.coalesce("dates", F.lit(0)).alias("dates"),
            F.coalesce("nulls", F.lit(0)).alias("nulls"),
            F.when(freq == "Monthly", F.col("_mgaps"))
            .when(freq == "Quarterly", F.col("_qgaps"))
            .cast("bigint")
            .alias("gaps"),
            F.coalesce("late", F.lit(0)).alias("late"),
        )
    )


# --- reference SQL (DuckDB) over the raw tables, as an independent statement of
# what each query returns ---------------------------------------------------------

NUMBER_SQL = "CASE WHEN regexp_matches(trim({c}), '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
OBS_DATE_SQL = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME({c}, '%Y-%m-%d')::DATE "
    "WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({c}, '%m/%d/%Y')::DATE END"
)
CURRENT_OBSERVATIONS_CTE = f"""
obs_dated AS (
  SELECT *, {OBS_DATE_SQL.format(c='date')} AS obs_date FROM observations
),
current_obs AS (
  SELECT series_id, obs_date AS date, value AS value_text, {NUMBER_SQL.format(c='value')} AS value,
         realtime_start, landed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date
                                 ORDER BY realtime_start DESC, landed_at DESC, value DESC NULLS LAST) AS rn
    FROM obs_dated WHERE obs_date IS NOT NULL
  ) WHERE rn = 1
),
cur AS (
  SELECT c.series_id, s.name, s.area_id, s.economy_id, s.frequency, c.date, c.value_text, c.value
  FROM current_obs c JOIN series_catalog s USING (series_id)
)"""

OBSERVATIONS_INGEST_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT series_id, name, area_id, date, value FROM cur"""

VALUE_PARSE_REJECTS_SQL = f"""
SELECT series_id, date, value, realtime_start, landed_at,
  CASE WHEN ({OBS_DATE_SQL.format(c='date')}) IS NULL THEN 'bad date'
       WHEN value = '.' THEN 'missing'
       WHEN trim(value) = '' THEN 'empty'
       ELSE 'not a number' END AS reason
FROM observations
WHERE ({OBS_DATE_SQL.format(c='date')}) IS NULL
   OR value IS NULL OR NOT regexp_matches(trim(value), '^-?[0-9]+(\\.[0-9]+)?$')"""

SERIES_QUARTERLY_MEAN_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT series_id, year(date) || '-Q' || quarter(date) AS quarter, avg(value) AS mean, count(value) AS n_values
FROM cur GROUP BY ALL"""

SERIES_MONTHLY_MEAN_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT series_id, last_day(date) AS date, avg(value) AS mean FROM cur GROUP BY ALL"""

SERIES_QUARTERLY_MEAN_OF_MONTHS_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
monthly AS (SELECT series_id, last_day(date) AS date, avg(value) AS mean FROM cur GROUP BY ALL)
SELECT series_id, year(date) || '-Q' || quarter(date) AS quarter, avg(mean) AS mean FROM monthly GROUP BY ALL"""

SERIES_MONTH_END_LAST_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
bounds AS (SELECT series_id, min(date_trunc('month', date)) AS lo, max(date_trunc('month', date)) AS hi
           FROM cur GROUP BY series_id),
cal AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM bounds),
last_vals AS (SELECT series_id, date_trunc('month', date)::DATE AS m, arg_max(value, date) AS value
              FROM cur WHERE value IS NOT NULL GROUP BY ALL)
SELECT cal.series_id, last_day(cal.m) AS date, last_vals.value
FROM cal LEFT JOIN last_vals USING (series_id, m)"""

SERIES_ALIGNMENT_WIDE_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, date, """ + ",\n  ".join(
    f"CASE WHEN count(*) FILTER (WHERE name = '{n}') = 1 THEN max(value) FILTER (WHERE name = '{n}') END AS {n}"
    for n in SERIES_NAMES
) + "\nFROM cur GROUP BY area_id, date"

LAGGED_VALUES_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT series_id, date, value,
  lag(date) OVER (PARTITION BY series_id ORDER BY date) AS prev_date,
  lag(value) OVER (PARTITION BY series_id ORDER BY date) AS prev_value
FROM cur"""

SERIES_HEAD_TAIL_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
r AS (SELECT series_id, date, value,
        row_number() OVER (PARTITION BY series_id ORDER BY date) AS up,
        row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS down,
        count(*) OVER (PARTITION BY series_id) AS n FROM cur)
SELECT series_id, 'first' AS "end", up AS position, date, value FROM r WHERE up <= 5
UNION ALL
SELECT series_id, 'last', least(n, 5) - down + 1, date, value FROM r WHERE down <= 5"""

SERIES_COVERAGE_REPORT_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
per AS (SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*) AS dates,
          count(*) FILTER (WHERE value IS NULL) AS nulls,
          max(year(date)*12 + month(date)) - min(year(date)*12 + month(date)) + 1
            - count(DISTINCT year(date)*12 + month(date)) AS mg,
          max(year(date)*4 + quarter(date)) - min(year(date)*4 + quarter(date)) + 1
            - count(DISTINCT year(date)*4 + quarter(date)) AS qg
        FROM current_obs GROUP BY series_id),
late AS (SELECT series_id, count(*) FILTER (WHERE landed_at > (realtime_start + 365)::TIMESTAMP) AS late
         FROM obs_dated WHERE obs_date IS NOT NULL GROUP BY series_id)
SELECT s.series_id, first_date, last_date, coalesce(dates, 0) AS dates, coalesce(nulls, 0) AS nulls,
  CASE WHEN s.frequency = 'Monthly' THEN mg WHEN s.frequency = 'Quarterly' THEN qg END AS gaps,
  coalesce(late, 0) AS late
FROM series_catalog s LEFT JOIN per USING (series_id) LEFT JOIN late USING (series_id)"""

OBSERVATION_QUARANTINE_REPORT_SQL = f"""
SELECT o.series_id, o.date, o.value, o.realtime_start, o.landed_at,
  CASE WHEN s.series_id IS NULL THEN 'unknown series' ELSE 'bad date' END AS reason
FROM observations o LEFT JOIN (SELECT DISTINCT series_id FROM series_catalog) s USING (series_id)
WHERE s.series_id IS NULL OR ({OBS_DATE_SQL.format(c='o.date')}) IS NULL"""
