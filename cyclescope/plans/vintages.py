"""What was known on a given day: published figures, their revisions and the time they took."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.functions import to_number
from cyclescope.operators.cleaning import last_per_key
from cyclescope.operators.timeseries import runs
from cyclescope.plans.observations import OBS_DATE_SQL, NUMBER_SQL, catalog_of, with_obs_date
from cyclescope.plans.recession import EPISODES_CTE, recession_label_rows
from cyclescope.sources.store import stage
from cyclescope.sources.tables import read_table


def value_periods(obs: DataFrame, keys: list[str]) -> DataFrame:
    """The number that each observation had over time: keys, valid_from, value.

    A value holds from its ``realtime_start`` until the next one's. Of several rows
    published on one day the last to land counts, then the greatest text. ``value`` is
    null while the latest publication has no readable number. Rows without a publication day count never.
    """
    latest = last_per_key(obs.where("realtime_start IS NOT NULL"), [*keys, "realtime_start"], ["landed_at", "value"], ["value"])
    return latest.select(*keys, F.col("realtime_start").alias("valid_from"), to_number("value").alias("value"))


def recognition_days(labels: DataFrame, periods: DataFrame) -> DataFrame:
    """For each recession episode in ``labels``, the first day on which both quarters that
    define its start were known to shrink.

    ``periods`` has the growth known for each area and date; see ``value_periods``. The
    changes of both quarters are read in one ordered pass, each carrying the other's last state.
    """
    labels = labels.withColumn("previous", F.lag("date").over(Window.partitionBy("area_id").orderBy("date")))
    episodes = runs(labels, F.col("recession") == 1, "date", ["area_id"]).select(
        "area_id", F.col("first").alias("start_date"), F.col("last").alias("end_date"))
    episodes = episodes.join(labels.select("area_id", F.col("date").alias("start_date"), "previous"), ["area_id", "start_date"])
    watched = episodes.select("area_id", "start_date", F.explode(F.array(
        F.struct(F.lit(True).alias("is_start"), F.col("start_date").alias("date")),
        F.struct(F.lit(False).alias("is_start"), F.col("previous").alias("date")))).alias("q")).select(
        "area_id", "start_date", "q.is_start", "q.date")
    shrinks = F.coalesce(F.col("value") < 0, F.lit(False))
    changes = watched.join(periods, ["area_id", "date"]).groupBy("area_id", "start_date", "valid_from").agg(
        F.bool_or(F.when(F.col("is_start"), shrinks)).alias("start"), F.bool_or(F.when(~F.col("is_start"), shrinks)).alias("before"))
    so_far = Window.partitionBy("area_id", "start_date").orderBy("valid_from")
    known = changes.select("area_id", "start_date", "valid_from", *[
        F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("start", "before")])
    first = known.where("start AND before").groupBy("area_id", "start_date").agg(F.min("valid_from").alias("recognised_on"))
    return episodes.join(first, ["area_id", "start_date"], "left")


def recession_recognition_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recession episode, the first day on which published growth showed it, and how late that was."""
    obs, catalog = (read_table(spark, data_dir, name) for name in ("observations", "series_catalog"))
    gdp = catalog_of(catalog, ["gdp"]).select("series_id", "area_id")
    rows = with_obs_date(obs.join(gdp, "series_id")).where("obs_date IS NOT NULL").withColumn("date", F.col("obs_date"))
    found = recognition_days(stage(recession_label_rows(obs, catalog)), value_periods(rows, ["area_id", "date"]))
    quarter_end = F.last_day(F.add_months(F.trunc("end_date", "quarter"), 2))
    return found.select(
        "area_id", "start_date", "recognised_on", F.datediff("recognised_on", "start_date").alias("delay_days"),
        (F.col("recognised_on") > quarter_end).alias("after_end"))


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

RECESSION_RECOGNITION_DELAY_SQL = f"""WITH {EPISODES_CTE},
published AS (
  SELECT area_id, d AS date, realtime_start AS since, {NUMBER_SQL.format(c='value')} AS growth,
    lead(realtime_start, 1, DATE '9999-12-31') OVER (PARTITION BY area_id, d ORDER BY realtime_start) AS until
  FROM (SELECT c.area_id, {OBS_DATE_SQL.format(c='o.date')} AS d, o.realtime_start, o.value,
          row_number() OVER (PARTITION BY c.area_id, {OBS_DATE_SQL.format(c='o.date')}, o.realtime_start
                             ORDER BY o.landed_at DESC, o.value DESC NULLS LAST) AS rn
        FROM observations o JOIN series_catalog c USING (series_id) WHERE c.name = 'gdp')
  WHERE rn = 1 AND d IS NOT NULL
),
quarters AS (SELECT area_id, date, lag(date) OVER (PARTITION BY area_id ORDER BY date) AS previous FROM labels),
days AS (
  SELECT e.area_id, e.start_date, min(greatest(a.since, b.since)) AS day
  FROM episodes e JOIN quarters q ON q.area_id = e.area_id AND q.date = e.start_date
    JOIN published a ON a.area_id = e.area_id AND a.date = e.start_date AND a.growth < 0
    JOIN published b ON b.area_id = e.area_id AND b.date = q.previous AND b.growth < 0
  WHERE greatest(a.since, b.since) < least(a.until, b.until) GROUP BY ALL
)
SELECT e.area_id, e.start_date, day AS recognised_on, (day - e.start_date)::INT AS delay_days,
  day > last_day((date_trunc('quarter', e.end_date) + INTERVAL 2 MONTH)::DATE) AS after_end
FROM episodes e LEFT JOIN days USING (area_id, start_date)"""
