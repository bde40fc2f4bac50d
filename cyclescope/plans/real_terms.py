"""Monthly figures in constant prices, with their change from the same month a year before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.plans.observations import CURRENT_OBSERVATIONS_CTE, current_observations
from cyclescope.sources.tables import read_table

REAL_MEASURES = ("retail_sales", "pce", "oil")


def single_series(catalog: DataFrame) -> DataFrame:
    """The catalog without series of which an area has several of one name."""
    alone = catalog.groupBy("area_id", "name").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return catalog.join(alone.select("area_id", "name"), ["area_id", "name"], "left_semi")


def in_real_terms(monthly: DataFrame, measures: Sequence[str], price: str = "cpi", key: str = "area_id") -> DataFrame:
    """``measures`` at the prices of the key's latest month, and their percent change in a year.

    Only months with a price index above zero stay. The year-ago value is that of the same calendar
    month, wherever its row is, so missing months never shift the comparison.
    """
    rows = monthly.where(F.col(price) > 0)
    base = F.max(F.struct("date", price)).over(Window.partitionBy(key)).getField(price)
    month = F.year("date") * 12 + F.month("date")
    rows = rows.withColumn("_month", month).withColumns({f"real_{m}": F.col(m) * (base / F.col(price)) for m in measures})
    year_ago = Window.partitionBy(key).orderBy("_month").rangeBetween(-12, -12)

    def change(m: str) -> Column:
        then = F.max(f"real_{m}").over(year_ago)
        return F.when(then != 0, 100 * (F.col(f"real_{m}") / then - 1)).alias(f"real_{m}_change")

    return rows.select(key, "date", *[f"real_{m}" for m in measures], *[change(m) for m in measures])


def real_terms_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail sales, consumer spending and oil price per area and month in constant prices, with yearly change."""
    catalog = single_series(read_table(spark, data_dir, "series_catalog"))
    cur = current_observations(read_table(spark, data_dir, "observations"), catalog, [*REAL_MEASURES, "cpi"])
    last = lambda name: F.max(F.when((F.col("name") == name) & F.col("value").isNotNull(), F.struct("date", "value"))).getField("value")
    # One pass for all measures: the last number of the month, but the mean of the daily oil price.
    monthly = cur.groupBy("area_id", F.last_day("date").alias("month_end")).agg(
        *[last(name).alias(name) for name in ("retail_sales", "pce", "cpi")],
        F.avg(F.when(F.col("name") == "oil", F.col("value"))).alias("oil")).withColumnRenamed("month_end", "date")
    return in_real_terms(monthly, REAL_MEASURES)


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

_REAL = ", ".join(f"m.{name} * b.cpi / m.cpi AS real_{name}" for name in REAL_MEASURES)
_CHANGES = ", ".join(f"100 * (r.real_{name} / nullif(y.real_{name}, 0) - 1) AS real_{name}_change" for name in REAL_MEASURES)
REAL_TERMS_PANEL_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE},
alone AS (SELECT area_id, name FROM series_catalog GROUP BY ALL HAVING count(*) = 1),
monthly AS (
  SELECT area_id, last_day(date) AS date, avg(value) FILTER (WHERE name = 'oil') AS oil,
    {", ".join(f"arg_max(value, date) FILTER (WHERE name = '{n}' AND value IS NOT NULL) AS {n}" for n in ("retail_sales", "pce", "cpi"))}
  FROM cur JOIN alone USING (area_id, name) GROUP BY ALL
),
priced AS (SELECT * FROM monthly WHERE cpi > 0),
base AS (SELECT area_id, arg_max(cpi, date) AS cpi FROM priced GROUP BY area_id),
r AS (SELECT m.area_id, m.date, {_REAL} FROM priced m JOIN base b USING (area_id))
SELECT r.*, {_CHANGES}
FROM r LEFT JOIN r y ON y.area_id = r.area_id AND y.date = last_day((date_trunc('month', r.date) - INTERVAL 1 YEAR)::DATE)"""
