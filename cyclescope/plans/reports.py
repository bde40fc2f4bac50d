"""Load checks and inspection reports over the raw inputs and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.functions import parse_date, to_number, utc_date
from cyclescope.operators.ordering import ordered_positions, top_n_per_key
from cyclescope.operators.quality import key_violations, table_profile as profile_of
from cyclescope.plans.observations import (
    CONSUMER_SERIES,
    CURRENT_OBSERVATIONS_CTE,
    NUMBER_SQL,
    OBS_DATE_SQL,
    current_observations,
)
from cyclescope.plans.tables import (
    INDEX_ROWS_CTE,
    UTC_DATE_SQL,
    YIELD_ROWS_CTE,
    index_close_rows,
    yield_rows,
)
from cyclescope.sources.tables import INPUT_TABLES, read_table


def key_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated (entity, date) keys of the index, yield and observation inputs,
    taken as each cleaning job reads them, before one row per key is kept."""
    quotes = read_table(spark, data_dir, "index_quotes").where(F.col("close").isNotNull())
    index = quotes.select(F.col("symbol").alias("entity"), utc_date("date").alias("key_date"))
    curves = read_table(spark, data_dir, "yield_curves")
    kept = curves.where(
        to_number("y_1mo").isNotNull() & to_number("y_5yr").isNotNull()
        & F.col("date").isNotNull() & (F.col("date") != "")
    )
    yields = kept.select(
        F.col("curve_id").alias("entity"), parse_date("date", ["MM/dd/yyyy"]).alias("key_date")
    )
    obs = read_table(spark, data_dir, "observations").select(
        F.col("series_id").alias("entity"), parse_date("date").alias("key_date")
    )
    parts = [
        key_violations(df, ["entity", "key_date"]).select(F.lit(src).alias("source"), "*")
        for src, df in (("index", index), ("yields", yields), ("observations", obs))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "source", "entity", "key_date", "rows", "problem"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types and non-null counts of every input table."""
    parts = [profile_of(read_table(spark, data_dir, t), t) for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and consumer series: months of the area's monthly calendar without a value.

    The calendar spans the area's first to last month holding a row of any of
    the six series. Only counts are needed, so no calendar rows are built.
    """
    cur = current_observations(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "series_catalog"),
        CONSUMER_SERIES,
    ).withColumn("_month", F.year("date") * 12 + F.month("date"))
    span = cur.groupBy("area_id").agg(
        (F.max("_month") - F.min("_month") + 1).cast("bigint").alias("months")
    )
    present = cur.where(F.col("value").isNotNull()).groupBy("area_id", "name").agg(
        F.count_distinct("_month").alias("_present")
    )
    names = span.select(
        "area_id", "months", F.explode(F.array(*[F.lit(n) for n in CONSUMER_SERIES])).alias("name")
    )
    return names.join(present, ["area_id", "name"], "left").select(
        "area_id",
        "name",
        "months",
        (F.col("months") - F.coalesce("_present", F.lit(0))).alias("missing"),
    )


def latest_index_closes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent cleaned closes of every index symbol, newest first."""
    rows = index_close_rows(read_table(spark, data_dir, "index_quotes")).rows
    return top_n_per_key(rows, ["symbol"], [F.col("date").desc()], n).select(
        "symbol", F.col("rank").cast("int").alias("rank"), "date", "close"
    )


def latest_yields(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent cleaned yield rows of every curve, newest first."""
    rows = yield_rows(read_table(spark, data_dir, "yield_curves")).rows
    return top_n_per_key(rows, ["curve_id"], [F.col("date").desc()], n).select(
        "curve_id", F.col("rank").cast("int").alias("rank"), "date",
        "yield_1mo", "yield_5yr", "yield_spread",
    )


def quote_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive load-order positions from 0 for every complete quote row."""
    quotes = read_table(spark, data_dir, "index_quotes").where(F.col("close").isNotNull())
    return ordered_positions(
        quotes.select("file_name", "line_no"), ["file_name", "line_no"]
    ).select("file_name", "line_no", "position")


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

KEY_VIOLATION_REPORT_SQL = f"""
WITH keys AS (
  SELECT 'index' AS source, symbol AS entity, {UTC_DATE_SQL.format(c='date')} AS key_date
  FROM index_quotes WHERE close IS NOT NULL
  UNION ALL
  SELECT 'yields', curve_id, CASE WHEN regexp_matches(date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                                  THEN TRY_STRPTIME(date, '%m/%d/%Y')::DATE END
  FROM yield_curves
  WHERE {NUMBER_SQL.format(c='y_1mo')} IS NOT NULL AND {NUMBER_SQL.format(c='y_5yr')} IS NOT NULL
    AND date IS NOT NULL AND date <> ''
  UNION ALL
  SELECT 'observations', series_id, {OBS_DATE_SQL.format(c='date')} FROM observations
)
SELECT source, entity, key_date, count(*) AS rows,
  CASE WHEN entity IS NULL OR key_date IS NULL THEN 'null key' ELSE 'repeated key' END AS problem
FROM keys GROUP BY ALL
HAVING entity IS NULL OR key_date IS NULL OR count(*) > 1"""

MISSING_VALUE_COUNTS_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
c AS (SELECT *, year(date) * 12 + month(date) AS m FROM cur WHERE name IN (""" + ", ".join(
    f"'{n}'" for n in CONSUMER_SERIES) + """)),
span AS (SELECT area_id, max(m) - min(m) + 1 AS months FROM c GROUP BY area_id),
names AS (SELECT area_id, months, unnest([""" + ", ".join(f"'{n}'" for n in CONSUMER_SERIES) + """]) AS name FROM span),
present AS (SELECT area_id, name, count(DISTINCT m) AS p FROM c WHERE value IS NOT NULL GROUP BY ALL)
SELECT area_id, name, months, months - coalesce(p, 0) AS missing
FROM names LEFT JOIN present USING (area_id, name)"""

LATEST_INDEX_CLOSES_SQL = f"""WITH {INDEX_ROWS_CTE}
SELECT symbol, rank::INT AS rank, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rank FROM index_rows
) WHERE rank <= 5"""

LATEST_YIELDS_SQL = f"""WITH {YIELD_ROWS_CTE}
SELECT curve_id, rank::INT AS rank, date, yield_1mo, yield_5yr, yield_spread FROM (
  SELECT *, row_number() OVER (PARTITION BY curve_id ORDER BY date DESC) AS rank FROM yield_rows
) WHERE rank <= 5"""

QUOTE_ROW_POSITIONS_SQL = """
SELECT file_name, line_no, (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS position
FROM index_quotes WHERE close IS NOT NULL"""
