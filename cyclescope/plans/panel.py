"""Quarterly rollups of the six cleaned tables, the merged area panel and the
model-ready labelled panel.

The merged panel is one Catalyst plan: index closes, yields and observations are
each scanned and aggregated once, then joined onto the index spine. Rollups are
keyed (entity, quarter), so every join is on a key that the aggregate already
made unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from cyclescope.functions import (
    as_decimal,
    as_float32,
    label_year,
    month_end,
    parse_date,
    quarter_label,
    round_half_even,
)
from cyclescope.operators.cleaning import drop_incomplete
from cyclescope.operators.timeseries import label_recession, quarterly_mean
from cyclescope.plans import tables as source_tables
from cyclescope.plans.observations import load_current
from cyclescope.plans.tables import (
    gdp_growth_rows,
    housing_rows,
    index_close_rows,
    oil_rows,
    sentiment_rows,
    yield_rows,
)
from cyclescope.sources.store import (
    default_target,
    replace_table,
    stage,
    table_delete_where,
    table_drop_columns,
    table_materialize,
    table_update,
)
from cyclescope.sources.tables import read_table

# Rollups keep dates strictly after this day.
ROLLUP_AFTER = "2001-01-01"
# The merged panel starts at this quarter label and leaves out this year.
PANEL_FIRST_QUARTER = "2001-Q3"
PANEL_EXCLUDED_YEAR = "2025"
# Spine symbol and curve id of an area: prefix plus area id.
INDEX_PREFIX, CURVE_PREFIX = "^", "GOV"
# The seven measures of the merged panel, in column order.
PANEL_MEASURES = (
    "avg_sp500_close",
    "gdp_pct_change_quarterly",
    "avg_yield_1mo",
    "avg_yield_5yr",
    "avg_yield_spread",
    "avg_consumer_sentiment",
    "avg_oil",
)


@dataclass(frozen=True)
class RollupSource:
    """One cleaned table to roll up: its entity column and measures."""

    name: str
    entity: str
    measures: tuple[str, ...]


ROLLUP_SOURCES = (
    RollupSource("index", "symbol", ("close",)),
    RollupSource("gdp", "area_id", ("gdp_pct_change_quarterly", "gdp_pct_change_annual")),
    RollupSource("yields", "curve_id", ("yield_1mo", "yield_5yr", "yield_spread")),
    RollupSource("sentiment", "area_id", ("consumer_sentiment",)),
    RollupSource("oil", "area_id", ("oil",)),
    RollupSource("housing", "file_name", ("sb_percentage_difference",)),
)


# Catalog series the panel's observation-based sources read, in one shared pass.
PANEL_SERIES = ["gdp", "consumer_sentiment", "oil"]


def cleaned_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six cleaned tables, built from the raw inputs (lazy plans).

    Growth, sentiment and oil start from the same current observations, which
    are written once, because each table is then stored by an action of its own.
    """
    current = stage(load_current(spark, data_dir, PANEL_SERIES))
    return {
        "index": index_close_rows(read_table(spark, data_dir, "index_quotes")).rows,
        "gdp": gdp_growth_rows(
            current,
            read_table(spark, data_dir, "economies"),
            read_table(spark, data_dir, "outlook_wide"),
        ),
        "yields": yield_rows(read_table(spark, data_dir, "yield_curves")).rows,
        "sentiment": sentiment_rows(current),
        "oil": oil_rows(current),
        "housing": housing_rows(read_table(spark, data_dir, "housing_sheets")).rows,
    }


def rollup(df: DataFrame, source: RollupSource, after: str = ROLLUP_AFTER) -> DataFrame:
    """Quarterly mean per entity of each measure after ``after``, stored as FLOAT.

    Returns ``(entity, quarter, <measure>...)``, one row per entity and quarter
    holding at least one row.
    """
    recent = df.where(F.col("date") > F.lit(after).cast("date"))
    q = quarterly_mean(recent, "date", list(source.measures), keys=[source.entity])
    return q.select(
        F.col(source.entity).alias("entity"),
        "quarter",
        *[as_float32(m).alias(m) for m in source.measures],
    )


def rollups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = cleaned_sources(spark, data_dir)
    return {s.name: rollup(tables[s.name], s) for s in ROLLUP_SOURCES}


def series_quarters(current: DataFrame, after: str = ROLLUP_AFTER) -> DataFrame:
    """Growth, sentiment and oil per area (``entity``) and quarter, in one pass.

    The same numbers as the three separate rollups. Oil is a mean of monthly
    means, so everything is summed up by month first; growth and sentiment
    keep their sums and counts, by which every date weighs the same.
    """
    stored = as_decimal("value", 10, 6)
    recent = F.col("date") > F.lit(after).cast("date")
    aggs = [F.avg(F.when(F.col("name") == "oil", F.col("value"))).alias("oil")]
    for name in ("gdp", "consumer_sentiment"):
        value = F.when((F.col("name") == name) & recent, stored)
        aggs += [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")]
    months = current.groupBy("area_id", month_end("date").alias("date")).agg(*aggs).where(recent)
    mean = lambda name: as_float32(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")))
    return months.groupBy(F.col("area_id").alias("entity"), quarter_label("date").alias("quarter")).agg(
        mean("gdp").alias("gdp_pct_change_quarterly"),
        mean("consumer_sentiment").alias("consumer_sentiment"),
        as_float32(F.avg(as_decimal("oil", 18, 6))).alias("oil"),
    )


def rollups_long(wide: dict[str, DataFrame]) -> DataFrame:
    """Stack the six wide rollups into ``(source, entity, quarter, measure, value)``."""
    parts = []
    for s in ROLLUP_SOURCES:
        long = wide[s.name].unpivot(["entity", "quarter"], list(s.measures), "measure", "value")
        parts.append(long.select(F.lit(s.name).alias("source"), "entity", "quarter", "measure",
                                 F.col("value").cast("float").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarterly_rollup_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Job: write the six rollup tables, keyed by (entity, quarter); return them stacked."""
    target = target or default_target(spark, "quarterly", data_dir)
    stored = {
        s.name: replace_table(wide, f"{target}_{s.name}", key=["entity", "quarter"])
        for s, wide in zip(ROLLUP_SOURCES, rollups(spark, data_dir).values())
    }
    return rollups_long(stored)


def _attach(spine: DataFrame, wide: DataFrame, prefix: str, columns: dict[str, str]) -> DataFrame:
    """Left-join a rollup onto the area spine via entity = prefix + area_id."""
    if prefix:
        wide = wide.where(F.col("entity").startswith(prefix))
        area = F.substring(F.col("entity"), len(prefix) + 1, 1 << 20)
    else:
        # A plain rename keeps the rollup's partitioning on (entity, quarter), so
        # the join needs no new exchange for this side.
        area = F.col("entity")
    right = wide.select(
        area.alias("area_id"),
        "quarter",
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    return spine.join(right, ["area_id", "quarter"], "left")


def index_spine(index: DataFrame, first_quarter: str = PANEL_FIRST_QUARTER) -> DataFrame:
    """Areas and quarters of the panel: those for which the index rollup has a row."""
    return index.where(
        F.col("entity").startswith(INDEX_PREFIX) & (F.col("quarter") >= F.lit(first_quarter))
    ).select(
        F.substring("entity", len(INDEX_PREFIX) + 1, 1 << 20).alias("area_id"),
        "quarter",
        F.col("close").alias("avg_sp500_close"),
    )


YIELD_MEASURES = {
    "yield_1mo": "avg_yield_1mo",
    "yield_5yr": "avg_yield_5yr",
    "yield_spread": "avg_yield_spread",
}


def merged_panel(spark: SparkSession, data_dir: str, every_year: bool = False) -> DataFrame:
    """Area panel: index spine with growth, yields, sentiment and oil attached.

    Measures are the FLOAT rollups widened to double and rounded to two places,
    ties to even. Annual growth and housing aren't part of it and aren't read.
    ``every_year`` keeps the year that the study leaves out.
    """
    index, yields = (
        rollup(cleaned(read_table(spark, data_dir, table)).rows, source)
        for cleaned, table, source in (
            (index_close_rows, "index_quotes", ROLLUP_SOURCES[0]),
            (yield_rows, "yield_curves", ROLLUP_SOURCES[2]),
        )
    )
    spine = index_spine(index)
    if not every_year:
        spine = spine.where(label_year("quarter") != F.lit(PANEL_EXCLUDED_YEAR))
    panel = _attach(spine, series_quarters(load_current(spark, data_dir, PANEL_SERIES)), "", {
        "gdp_pct_change_quarterly": "gdp_pct_change_quarterly",
        "consumer_sentiment": "avg_consumer_sentiment",
        "oil": "avg_oil",
    })
    panel = _attach(panel, yields, CURVE_PREFIX, YIELD_MEASURES)
    return panel.select(
        "area_id", "quarter", *[round_half_even(m, 2).alias(m) for m in PANEL_MEASURES]
    )


def quarterly_merged_panel(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Job: write the merged area panel keyed by (area_id, quarter).

    Annual growth and housing are never joined in, 2025 is filtered out and the
    measures are rounded inside the one plan, so the stored table is written once
    in its final form rather than altered after loading.
    """
    target = target or default_target(spark, "quarterly_merged_economic_data", data_dir)
    return replace_table(merged_panel(spark, data_dir), target, key=["area_id", "quarter"])


# Measures that the full merged table has and the panel doesn't.
TRIMMED_MEASURES = ("gdp_pct_change_annual", "sb_percentage_difference")


def full_merged_rows(wide: dict[str, DataFrame]) -> DataFrame:
    """All nine unrounded measures per area and quarter, the panel's excluded year included.

    An area's housing figures come from the workbook named after it.
    """
    full = _attach(index_spine(wide["index"]), wide["gdp"], "", {
        m: m for m in ("gdp_pct_change_quarterly", "gdp_pct_change_annual")})
    full = _attach(full, wide["yields"], CURVE_PREFIX, YIELD_MEASURES)
    full = _attach(full, wide["sentiment"], "", {"consumer_sentiment": "avg_consumer_sentiment"})
    full = _attach(full, wide["oil"], "", {"oil": "avg_oil"})
    workbook = F.concat(F.lit("market_balance_"), F.lower("area_id"), F.lit(".xlsx"))
    full = full.withColumn("entity", workbook).join(wide["housing"], ["entity", "quarter"], "left")
    return full.select("area_id", "quarter", *PANEL_MEASURES, *TRIMMED_MEASURES)


def merged_table_edit_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: store the full merged table, trim it to the panel, and log the edits per area.

    Columns are dropped, a year is deleted and measures are rounded one after the
    other; each edit writes a table of its own beside ``target``, which holds the
    last one, so every state can be looked at afterwards. The log counts an area's
    rows at the start and the end, non-null values in the dropped columns, deleted
    rows, and values that rounding changed.
    """
    target = target or default_target(spark, "merged_edits", data_dir)
    key = ["area_id", "quarter"]
    measures = [*PANEL_MEASURES, *TRIMMED_MEASURES]
    schema = StructType([StructField(k, StringType()) for k in key]
                        + [StructField(m, FloatType()) for m in measures])
    full = table_materialize(full_merged_rows(rollups(spark, data_dir)), f"{target}_full", schema, key)
    table_drop_columns(spark, f"{target}_full", TRIMMED_MEASURES, f"{target}_trimmed")
    kept = table_delete_where(spark, f"{target}_trimmed",
                              label_year("quarter") == F.lit(PANEL_EXCLUDED_YEAR), f"{target}_kept")
    final = table_update(spark, f"{target}_kept",
                         {m: as_float32(round_half_even(m, 2)) for m in PANEL_MEASURES}, target)

    changed = sum((F.coalesce(F.col(f"kept.{m}") != F.col(f"final.{m}"), F.lit(False)).cast("bigint")
                   for m in PANEL_MEASURES), F.lit(0))
    after = kept.alias("kept").join(final.alias("final"), key).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum(changed).alias("values_rounded"))
    before = full.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count("gdp_pct_change_annual").alias("annual_dropped"),
        F.count("sb_percentage_difference").alias("housing_dropped"))
    log = before.join(after, "area_id", "left").na.fill(0, ["rows_after", "values_rounded"])
    return log.select("area_id", "rows_before", "annual_dropped", "housing_dropped",
                      (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
                      "values_rounded", "rows_after")


def area_economies(catalog: DataFrame) -> DataFrame:
    return catalog.select("area_id", "economy_id").distinct()


def flag_quarters(flags: DataFrame) -> DataFrame:
    """Outside recession flags with the quarter of their observation date."""
    return flags.withColumn(
        "quarter", quarter_label(parse_date("observation_date", ["yyyy-MM-dd"]))
    )


def labelled_panel_rows(
    panel: DataFrame,
    catalog: DataFrame,
    flags: DataFrame,
    first_quarter: str = PANEL_FIRST_QUARTER,
) -> DataFrame:
    """Label recessions on the merged panel, drop incomplete rows, attach the flags.

    Labelling precedes the null drop. The flag join carries no column, yet a
    quarter listed k times for the economy yields k copies of the row.
    """
    labelled = label_recession(panel, "gdp_pct_change_quarterly", ["quarter"], keys=["area_id"])
    complete = drop_incomplete(labelled, list(PANEL_MEASURES))
    with_economy = complete.join(area_economies(catalog), "area_id", "left")
    keys = flag_quarters(flags).select("economy_id", "quarter")
    joined = with_economy.join(keys, ["economy_id", "quarter"], "left")
    return joined.where(F.col("quarter") >= F.lit(first_quarter)).select(
        "area_id", "quarter", *PANEL_MEASURES, "recession"
    )


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready panel with the recession label; copies from repeated flags kept."""
    return labelled_panel_rows(
        merged_panel(spark, data_dir),
        read_table(spark, data_dir, "series_catalog"),
        read_table(spark, data_dir, "recession_flags"),
    )


def panel_quarterly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and merged quarter, each measure's change from the area's previous
    quarter row (null on the first row or where either value is missing): the
    changes a leading-indicator model would use as predictors."""
    merged = merged_panel(spark, data_dir)
    w = Window.partitionBy("area_id").orderBy("quarter")
    return merged.select(
        "area_id",
        "quarter",
        *[(F.col(m) - F.lag(m).over(w)).alias(f"change_{m}") for m in PANEL_MEASURES],
    )


def panel_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and measure: merged quarters, quarters missing it, incomplete quarters."""
    panel = merged_panel(spark, data_dir)
    any_null = F.lit(False)
    for m in PANEL_MEASURES:
        any_null = any_null | F.col(m).isNull()
    long = panel.withColumn("_incomplete", any_null).unpivot(
        ["area_id", "_incomplete"], list(PANEL_MEASURES), "measure", "value"
    )
    return long.groupBy("area_id", "measure").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_if(F.col("_incomplete")).alias("incomplete"),
    )


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

_ROLLUP_SQL = {
    "index": ("index_rows", "symbol", ("close",)),
    "gdp": ("gdp_rows", "area_id", ("gdp_pct_change_quarterly", "gdp_pct_change_annual")),
    "yields": ("yield_rows", "curve_id", ("yield_1mo", "yield_5yr", "yield_spread")),
    "sentiment": ("sentiment_rows", "area_id", ("consumer_sentiment",)),
    "oil": ("oil_rows", "area_id", ("oil",)),
    "housing": ("housing_rows", "file_name", ("sb_percentage_difference",)),
}


def _rollups_cte() -> str:
    t = source_tables
    parts = [t.CURRENT_OBSERVATIONS_CTE, t.GDP_PARTS_CTE, t.OIL_PARTS_CTE, t.SENTIMENT_PARTS_CTE,
             t.INDEX_ROWS_CTE, t.YIELD_ROWS_CTE, t.HOUSING_ROWS_CTE]
    for name, (table, entity, measures) in _ROLLUP_SQL.items():
        cols = ", ".join(f"avg({m})::FLOAT AS {m}" for m in measures)
        parts.append(f"""
r_{name} AS (
  SELECT {entity} AS entity, year(date) || '-Q' || quarter(date) AS quarter, {cols}
  FROM {table} WHERE date > DATE '2001-01-01' GROUP BY ALL
)""")
    return ",".join(parts)


ROLLUPS_CTE = _rollups_cte()

QUARTERLY_ROLLUP_TABLES_SQL = f"WITH {ROLLUPS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, entity, quarter, '{m}' AS measure, {m} AS value FROM r_{name}"
    for name, (_, _, measures) in _ROLLUP_SQL.items()
    for m in measures
)

MERGED_PANEL_CTE = f"""{ROLLUPS_CTE},
merged AS (
  SELECT substr(i.entity, 2) AS area_id, i.quarter,
    round_even(i.close::DOUBLE * 100, 0) / 100 AS avg_sp500_close,
    round_even(g.gdp_pct_change_quarterly::DOUBLE * 100, 0) / 100 AS gdp_pct_change_quarterly,
    round_even(y.yield_1mo::DOUBLE * 100, 0) / 100 AS avg_yield_1mo,
    round_even(y.yield_5yr::DOUBLE * 100, 0) / 100 AS avg_yield_5yr,
    round_even(y.yield_spread::DOUBLE * 100, 0) / 100 AS avg_yield_spread,
    round_even(s.consumer_sentiment::DOUBLE * 100, 0) / 100 AS avg_consumer_sentiment,
    round_even(o.oil::DOUBLE * 100, 0) / 100 AS avg_oil
  FROM r_index i
  LEFT JOIN r_gdp g ON g.entity = substr(i.entity, 2) AND g.quarter = i.quarter
  LEFT JOIN r_yields y ON y.entity = 'GOV' || substr(i.entity, 2) AND y.quarter = i.quarter
  LEFT JOIN r_sentiment s ON s.entity = substr(i.entity, 2) AND s.quarter = i.quarter
  LEFT JOIN r_oil o ON o.entity = substr(i.entity, 2) AND o.quarter = i.quarter
  WHERE i.entity LIKE '^%' AND i.quarter >= '2001-Q3' AND substr(i.quarter, 1, 4) <> '2025'
)"""

QUARTERLY_MERGED_PANEL_SQL = f"WITH {MERGED_PANEL_CTE}\nSELECT * FROM merged"

LABELLED_PANEL_CTE = f"""{MERGED_PANEL_CTE},
labelled AS (
  SELECT *, coalesce(gdp_pct_change_quarterly < 0
    AND lag(gdp_pct_change_quarterly) OVER (PARTITION BY area_id ORDER BY quarter) < 0, false)::INT AS recession
  FROM merged
),
area_econ AS (SELECT DISTINCT area_id, economy_id FROM series_catalog),
flag_q AS (
  SELECT economy_id, year(d) || '-Q' || quarter(d) AS quarter FROM (
    SELECT economy_id, CASE WHEN regexp_matches(observation_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      THEN TRY_STRPTIME(observation_date, '%Y-%m-%d')::DATE END AS d FROM recession_flags)
  WHERE d IS NOT NULL
),
labelled_panel AS (
  SELECT l.area_id, l.quarter, avg_sp500_close, gdp_pct_change_quarterly, avg_yield_1mo, avg_yield_5yr,
         avg_yield_spread, avg_consumer_sentiment, avg_oil, recession
  FROM labelled l LEFT JOIN area_econ a USING (area_id)
  LEFT JOIN flag_q f ON f.economy_id = a.economy_id AND f.quarter = l.quarter
  WHERE avg_sp500_close IS NOT NULL AND gdp_pct_change_quarterly IS NOT NULL AND avg_yield_1mo IS NOT NULL
    AND avg_yield_5yr IS NOT NULL AND avg_yield_spread IS NOT NULL AND avg_consumer_sentiment IS NOT NULL
    AND avg_oil IS NOT NULL AND l.quarter >= '2001-Q3'
)"""

LABELLED_PANEL_SQL = f"WITH {LABELLED_PANEL_CTE}\nSELECT * FROM labelled_panel"

PANEL_MISSING_MEASURES_SQL = f"""WITH {MERGED_PANEL_CTE},
flagged AS (
  SELECT *, (""" + " OR ".join(f"{m} IS NULL" for m in PANEL_MEASURES) + """) AS incomplete FROM merged
),
long AS (
  SELECT * FROM flagged UNPIVOT INCLUDE NULLS (value FOR measure IN (""" + ", ".join(PANEL_MEASURES) + """))
)
SELECT area_id, measure, count(*) AS quarters, count(*) FILTER (WHERE value IS NULL) AS missing,
       count(*) FILTER (WHERE incomplete) AS incomplete
FROM long GROUP BY ALL"""

PANEL_QUARTERLY_CHANGES_SQL = f"""WITH {MERGED_PANEL_CTE}
SELECT area_id, quarter, """ + ",\n  ".join(
    f"{m} - lag({m}) OVER (PARTITION BY area_id ORDER BY quarter) AS change_{m}" for m in PANEL_MEASURES
) + "\nFROM merged"

MERGED_TABLE_EDIT_LOG_SQL = f"""WITH {ROLLUPS_CTE},
full_rows AS (
  SELECT substr(i.entity, 2) AS area_id, i.quarter, g.gdp_pct_change_annual AS annual, h.sb_percentage_difference AS housing,
         [i.close, g.gdp_pct_change_quarterly, y.yield_1mo, y.yield_5yr, y.yield_spread, s.consumer_sentiment, o.oil] AS measures
  FROM r_index i
  LEFT JOIN r_gdp g ON g.entity = substr(i.entity, 2) AND g.quarter = i.quarter
  LEFT JOIN r_yields y ON y.entity = 'GOV' || substr(i.entity, 2) AND y.quarter = i.quarter
  LEFT JOIN r_sentiment s ON s.entity = substr(i.entity, 2) AND s.quarter = i.quarter
  LEFT JOIN r_oil o ON o.entity = substr(i.entity, 2) AND o.quarter = i.quarter
  LEFT JOIN r_housing h ON h.entity = 'market_balance_' || lower(substr(i.entity, 2)) || '.xlsx' AND h.quarter = i.quarter
  WHERE i.entity LIKE '^%' AND i.quarter >= '2001-Q3'
),
counted AS (
  SELECT *, substr(quarter, 1, 4) = '2025' AS gone,
    len(list_filter(measures, lambda x: x <> (round_even(x::DOUBLE * 100, 0) / 100)::FLOAT)) AS changed
  FROM full_rows
)
SELECT area_id, count(*) AS rows_before, count(annual) AS annual_dropped, count(housing) AS housing_dropped,
  count(*) FILTER (WHERE gone) AS rows_deleted,
  coalesce(sum(changed) FILTER (WHERE NOT gone), 0)::BIGINT AS values_rounded,
  count(*) FILTER (WHERE NOT gone) AS rows_after
FROM counted GROUP BY area_id"""
