"""Series published as tables in stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.functions import SIGNED_NUMBER_PATTERN, parse_date, to_number
from cyclescope.sources.html import html_table_rows as extract_rows
from cyclescope.sources.store import default_target, replace_table, stage, write_quarantine
from cyclescope.sources.tables import read_table
from cyclescope.sources.versions import TableSet
from cyclescope.plans.tables import Cleaned

# The data table is the second element (index 1) whose class holds this token.
TABLE_CLASS, TABLE_INDEX = "table", 1


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of each stored page's data table, with the header texts."""
    return extract_rows(read_table(spark, data_dir, "html_pages"), TABLE_CLASS, TABLE_INDEX)


def observation_rows(rows: DataFrame) -> Cleaned:
    """Valid rows (two or more cells, non-empty first cell) as (date, value); valid rows
    whose date doesn't read or whose value isn't a number are rejected with a reason."""
    first, second = F.get(F.col("cells"), 0), F.get(F.col("cells"), 1)
    valid = rows.where((F.size("cells") >= 2) & first.isNotNull() & (first != ""))
    typed = valid.withColumns({
        "date": parse_date(first, ["yyyy-MM-dd"]),
        "value": to_number(second, SIGNED_NUMBER_PATTERN),
    })
    reason = F.when(F.col("date").isNull(), F.lit("unreadable date")).when(
        F.col("value").isNull(), F.lit("non-numeric value")
    )
    checked = typed.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select("page_id", "row_idx", "date", "value")
    bad = checked.where(F.col("reason").isNotNull()).select(
        "page_id", "row_idx", "cells", "reason"
    )
    return Cleaned(good, bad)


def html_series_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: date and value rows of each page's data table; rows with an unreadable date
    or a non-numeric value are written to a report with the reason instead."""
    target = target or default_target(spark, "html_series", data_dir)
    rows = stage(html_table_rows(spark, data_dir))
    cleaned = observation_rows(rows)
    write_quarantine(cleaned.rejects, f"{target}_rejects")
    return replace_table(cleaned.rows, target, key=["page_id", "row_idx"])


def html_series_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows ``html_series_extract`` reports instead of returning, with a reason."""
    return observation_rows(html_table_rows(spark, data_dir)).rejects


def add_pages(tables: TableSet, pages: DataFrame) -> None:
    """Add the figures of pages that ``tables`` doesn't have yet, and report rows that give none.

    A page is known by its page_id and is parsed once, whenever and however often it comes.
    """
    seen = tables.read("pages")
    new = pages if seen is None else pages.join(seen, "page_id", "left_anti")
    source = F.substring_index("url", "?", 1).alias("source")
    loaded = stage(new.select("page_id", source, "fetched_at"))
    if loaded.isEmpty():
        return
    cleaned = observation_rows(stage(extract_rows(new, TABLE_CLASS, TABLE_INDEX)))
    tables.commit(append={"pages": loaded.select("page_id"), "figures": cleaned.rows.join(loaded, "page_id"),
                          "rejects": cleaned.rejects}, keys={"pages": ["page_id"], "figures": ["page_id", "row_idx"]})


def web_series_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: add new pages, and return one figure per web source and date: that of the page fetched last.

    ``figures`` above 1 tells that the pages showing a date disagree about it.
    """
    tables = TableSet(spark, target or default_target(spark, "web_series", data_dir))
    add_pages(tables, read_table(spark, data_dir, "html_pages"))
    rows = tables.read("figures")
    if rows is None:
        return spark.createDataFrame([], "source string, date date, value double, page_id bigint, pages bigint, figures bigint")
    newest = F.max(F.struct("fetched_at", "page_id", (-F.col("row_idx")).alias("first"), "value"))
    return rows.groupBy("source", "date").agg(
        newest.alias("newest"), F.count_distinct("page_id").alias("pages"), F.count_distinct("value").alias("figures")
    ).select("source", "date", "newest.value", "newest.page_id", "pages", "figures")
