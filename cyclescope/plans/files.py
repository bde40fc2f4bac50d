"""Checks of whole delivered files: refuse what can't be read, find repeated students."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.functions import is_number, parse_date, to_number, utc_date
from cyclescope.operators.cleaning import lowercase_columns
from cyclescope.plans.observations import NUMBER_SQL
from cyclescope.plans.tables import UTC_DATE_SQL
from cyclescope.sources.store import default_target, replace_table, stage, write_quarantine
from cyclescope.sources.tables import read_table

TENORS = ("y_1mo", "y_2mo", "y_3mo", "y_6mo", "y_1yr", "y_2yr", "y_3yr", "y_5yr", "y_7yr", "y_10yr", "y_20yr", "y_30yr")


def file_verdicts(lines: DataFrame, bad: Mapping[str, Column]) -> DataFrame:
    """Per file: lines, bad_lines, loaded, and where it first fails.

    ``bad`` says for each column, from left to right, when its value is unreadable.
    """
    found = F.coalesce(*[
        F.when(wrong, F.struct("line_no", F.lit(c).alias("column"), F.col(c).alias("text"))) for c, wrong in bad.items()])
    return lines.withColumn("_found", found).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_found").alias("bad_lines"), F.min("_found").alias("_first"),
    ).select(
        "file_name", "lines", "bad_lines", (F.col("bad_lines") == 0).alias("loaded"),
        F.col("_first.line_no").alias("first_bad_line"), F.col("_first.column").alias("bad_column"),
        F.col("_first.text").alias("bad_text"))


def strict_file_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: load price and yield files all or nothing, and tell where each refused file first fails.

    Files without an unreadable value are stored whole and typed in
    ``<target>_index`` and ``<target>_yields``; of other files no row is stored.
    """
    target = target or default_target(spark, "strict_files", data_dir)
    quotes = lowercase_columns(read_table(spark, data_dir, "index_quotes"))
    curves = lowercase_columns(read_table(spark, data_dir, "yield_curves"))
    quote_date, curve_date = utc_date("date"), parse_date("date", ["MM/dd/yyyy"])
    unread = {c: F.coalesce(~F.trim(c).isin("", "N/A") & ~is_number(c), F.lit(False)) for c in TENORS}
    jobs = (
        ("index", quotes, {"date": quote_date.isNull()}, {"date": quote_date}),
        ("yields", curves, {"date": curve_date.isNull()} | unread, {"date": curve_date} | {c: to_number(c) for c in TENORS}),
    )
    reports = []
    for source, lines, bad, typed in jobs:
        report = stage(file_verdicts(lines, bad))
        good = lines.join(report.where("loaded").select("file_name"), "file_name", "left_semi")
        replace_table(good.withColumns(typed), f"{target}_{source}")
        reports.append(report.select(F.lit(source).alias("source"), "*"))
    return reports[0].unionByName(reports[1])


def repeated_students(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Students on two or more roster lines, and the lines without a nine-digit ssn.

    ``student`` is the digits of ssn. Names are compared without outer spaces and
    case, grades by value; ``conflict`` tells that a student's lines disagree.
    """
    name = lambda c: F.lower(F.trim(F.coalesce(c, F.lit(""))))
    lines = roster.withColumn("student", F.regexp_replace("ssn", "[^0-9]", ""))
    known = F.coalesce(F.length("student") == 9, F.lit(False))
    # One row per student and distinct content first, so that exact repeats never pile up.
    distinct = lines.where(known).groupBy(
        "student", F.struct(name("last_name"), name("first_name")).alias("name"), to_number("gpa").alias("gpa")
    ).agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"))
    students = distinct.groupBy("student").agg(
        F.sum("lines").alias("lines"), F.min("first_line").alias("first_line"),
        F.size(F.collect_set("name")).cast("bigint").alias("names"),
        F.size(F.collect_set("gpa")).cast("bigint").alias("gpas"),
    ).where("lines > 1").withColumn("conflict", (F.col("names") > 1) | (F.col("gpas") > 1))
    return students, lines.where(~known).drop("student")


def repeated_student_report(roster: DataFrame, target: str) -> DataFrame:
    """Job: repeated students of a roster; lines without a nine-digit ssn go to ``<target>_quarantine``."""
    students, unknown = repeated_students(roster)
    write_quarantine(unknown, f"{target}_quarantine")
    return students


# --- reference SQL (DuckDB) over the raw tables -----------------------------------

_YIELD_DATE_SQL = ("CASE WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
                   "THEN TRY_STRPTIME(date, '%m/%d/%Y')::DATE END")
_BAD_TENORS_SQL = "\n    ".join(
    f"WHEN trim({c}) NOT IN ('', 'N/A') AND ({NUMBER_SQL.format(c=c)}) IS NULL THEN {{'c': '{c}', 't': {c}}}"
    for c in TENORS)
STRICT_FILE_LOAD_SQL = f"""
WITH lines AS (
  SELECT 'index' AS source, file_name, line_no,
    CASE WHEN ({UTC_DATE_SQL.format(c='date')}) IS NULL THEN {{'c': 'date', 't': date}} END AS bad
  FROM index_quotes
  UNION ALL
  SELECT 'yields', file_name, line_no, CASE WHEN ({_YIELD_DATE_SQL}) IS NULL THEN {{'c': 'date', 't': date}}
    {_BAD_TENORS_SQL} END
  FROM yield_curves
)
SELECT source, file_name, count(*) AS lines, count(bad) AS bad_lines, count(bad) = 0 AS loaded,
  min(line_no) FILTER (WHERE bad IS NOT NULL) AS first_bad_line,
  (arg_min(bad, line_no) FILTER (WHERE bad IS NOT NULL)).c AS bad_column,
  (arg_min(bad, line_no) FILTER (WHERE bad IS NOT NULL)).t AS bad_text
FROM lines GROUP BY source, file_name"""

REPEATED_STUDENTS_SQL = f"""
SELECT regexp_replace(ssn, '[^0-9]', '', 'g') AS student, count(*) AS lines, min(line_no) AS first_line,
  count(DISTINCT (lower(trim(coalesce(last_name, ''))), lower(trim(coalesce(first_name, ''))))) AS names,
  count(DISTINCT {NUMBER_SQL.format(c='gpa')}) AS gpas, names > 1 OR gpas > 1 AS conflict
FROM roster WHERE length(student) = 9 GROUP BY student HAVING count(*) > 1"""
