"""Appending deliveries to stored, keyed tables: whole files, and roster lines with lasting ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.operators.ordering import ordered_positions
from cyclescope.plans.loads import LOAD_BATCH_ROWS, roster_lines
from cyclescope.plans.tables import index_close_rows, yield_rows
from cyclescope.sources.store import default_target, stage
from cyclescope.sources.tables import read_table
from cyclescope.sources.versions import TableSet

# --- files that are stored whole or refused ---------------------------------------


def files_in_turn(keys: DataFrame, key: list[str]) -> DataFrame:
    """The file_names that get stored if files come one by one, in order of name, and one
    with a key that is stored already is refused. ``keys`` has a row per file and key.

    A file that is the first with each of its keys is stored whatever comes before
    it, and refuses all others that share one. Each pass settles such files and their
    rivals at once, so passes are as many as the longest row of files that hang on
    each other, mostly one or two.
    """
    accepted, left = keys.select("file_name").limit(0), stage(keys)
    while not left.isEmpty():
        first = F.min("file_name").over(Window.partitionBy(*key)) == F.col("file_name")
        stored = stage(left.select("file_name", first.alias("first")).groupBy("file_name").agg(
            F.bool_and("first").alias("stored")).where("stored").select("file_name"))
        taken = left.join(stored, "file_name", "left_semi").select(*key)
        settled = left.join(taken, key, "left_semi").select("file_name").distinct()
        accepted, left = accepted.unionByName(stored), stage(left.join(settled, "file_name", "left_anti"))
    return accepted


def _file_turns(rows: DataFrame, files: DataFrame, key: list[str], stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Rows of the files that can be stored, and a log row for every file."""
    rows = rows.withColumn("_misfit", F.greatest(F.lit(False), *[F.col(c).isNull() for c in rows.columns if c not in ("file_name", *key)]))
    before = rows.limit(0).select(*key, F.lit("").alias("_owner")) if stored is None else stored.select(*key, F.lit("").alias("_owner"))
    rows = stage(rows.join(before, key, "left"))
    out = rows.groupBy("file_name").agg(F.bool_or(F.col("_misfit") | F.col("_owner").isNotNull()).alias("out")).where("out")
    accepted = stage(files_in_turn(rows.join(out, "file_name", "left_anti").select("file_name", *key), key))
    good = rows.join(accepted, "file_name", "left_semi")
    owners = good.select(*key, F.col("file_name").alias("_new_owner"))
    # Stored before the file's turn: by an earlier run, or by a file that comes first.
    clash = F.coalesce(F.col("_owner").isNotNull() | (F.col("_new_owner") < F.col("file_name")), F.lit(False))
    counts = rows.join(owners, key, "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(clash).alias("clashes"), F.count_if("_misfit").alias("misfits"),
        F.min(F.when(clash, F.col("date"))).alias("first_clash"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    log = files.join(counts, "file_name", "left").select(
        "file_name", count("rows"), count("clashes"), count("misfits"),
        (F.coalesce(F.col("clashes") + F.col("misfits"), F.lit(0)) == 0).alias("appended"), "first_clash")
    return good.drop("_misfit", "_owner"), log


def keyed_file_appends(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: append price and yield files to the keyed tables ``index`` and ``yields``, each file whole or not at all.

    A file is refused if a key of it is stored already or a measure doesn't fit its
    column. The table ``log`` has a row for every file handled and tells why. Rows and
    log change in one commit, so a run after a stop goes on where the last commit was.
    """
    tables = TableSet(spark, target or default_target(spark, "keyed_files", data_dir))
    log = tables.read("log")
    appends, logs = {}, []
    for source, table, clean, key in (("index", "index_quotes", index_close_rows, ["symbol", "date"]),
                                      ("yields", "yield_curves", yield_rows, ["curve_id", "date"])):
        lines = read_table(spark, data_dir, table)
        files = lines.select("file_name").distinct()
        if log is not None:
            files = files.join(log.where(F.col("source") == source), "file_name", "left_anti")
        files = stage(files)
        if files.isEmpty():
            continue
        cleaned = clean(lines.join(files, "file_name", "left_semi"), within=["file_name"])
        appends[source], entries = _file_turns(cleaned.rows, files, key, tables.read(source))
        appends[f"{source}_quarantine"] = cleaned.rejects
        logs.append(entries.select(F.lit(source).alias("source"), "*"))
    if logs:
        appends["log"] = logs[0] if len(logs) == 1 else logs[0].unionByName(logs[1])
        tables.commit(append=appends, keys={"index": ["symbol", "date"], "yields": ["curve_id", "date"],
                                            "log": ["source", "file_name"]})
    found = tables.read("log")
    return found if found is not None else spark.createDataFrame([], LOG_SCHEMA)


LOG_SCHEMA = ("source string, file_name string, rows bigint, clashes bigint, misfits bigint, appended boolean, "
              "first_clash date")

# --- students with lasting ids ----------------------------------------------------


def append_students(tables: TableSet, roster: DataFrame, batch_rows: int = LOAD_BATCH_ROWS) -> None:
    """Add the roster's lines after the last one stored, ``batch_rows`` at a time.

    New students get the ids after the highest one stored, in order of their first
    line. The highest id and the last line are part of each batch's commit, so a
    job that goes on after a stop gives the same ids, and stored lines are never read again.
    Lines and students of all batches are numbered together, so the work grows with the lines and not with the batches.
    """
    marks = {"line": None, "id": 0} | tables.marks
    left = roster if marks["line"] is None else roster.where(F.col("line_no") > marks["line"])
    placed = ordered_positions(left, ["line_no"], out="place").withColumn("batch", F.floor(F.col("place") / batch_rows).cast("int"))
    last = {r.batch: r.line for r in placed.groupBy("batch").agg(F.max("line_no").alias("line")).collect()}
    if not any(line is not None for line in last.values()):
        return
    valid, rejects = roster_lines(placed, ["batch"])
    valid = valid.withColumn("student", F.regexp_replace("ssn", "[^0-9]", ""))
    known = F.coalesce(F.length("student") == 9, F.lit(False))
    unknown = valid.where(~known).select(*[F.col(c).cast("string") if c == "gpa" else F.col(c) for c in (
        "line_no", "batch", "last_name", "first_name", "ssn", "gpa")], F.lit("ssn without nine digits").alias("reason"))
    lines = valid.where(known).select("student", "line_no", "last_name", "first_name", "gpa", "batch")
    new = lines.groupBy("student").agg(F.min("line_no").alias("first_line"), F.min("batch").alias("batch"))
    stored = tables.read("students")
    if stored is not None:
        new = new.join(stored.select("student"), "student", "left_anti")
    new = stage(ordered_positions(new, ["first_line"], out="id", start=marks["id"] + 1).select("id", "student", "batch"))
    highest = {r.batch: r.id for r in new.groupBy("batch").agg(F.max("id").alias("id")).collect()}
    notes = []
    for batch in sorted(last):
        marks = {"line": last[batch], "id": highest.get(batch, marks["id"])}
        notes.append(marks)
    tables.commit_in_turn({"students": new, "lines": lines, "quarantine": rejects.unionByName(unknown)}, "batch", notes,
                          keys={"students": ["student"], "lines": ["line_no"]})


def student_register(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Job: append the roster's new lines, and return each student with a lasting id and the latest particulars."""
    tables = TableSet(spark, target or default_target(spark, "student_register", data_dir))
    append_students(tables, read_table(spark, data_dir, "roster"))
    students, lines = tables.read("students"), tables.read("lines")
    if students is None:
        return spark.createDataFrame([], REGISTER_SCHEMA)
    latest = lines.groupBy("student").agg(
        F.max(F.struct("line_no", "last_name", "first_name", "gpa")).alias("last"),
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))
    return students.join(latest, "student").select(
        "id", "student", "last.last_name", "last.first_name", "last.gpa", "first_line",
        F.col("last.line_no").alias("last_line"), "lines")


REGISTER_SCHEMA = ("id bigint, student string, last_name string, first_name string, gpa decimal(3,2), first_line bigint, "
                   "last_line bigint, lines bigint")

# --- reference SQL (DuckDB) over the raw tables -----------------------------------

STUDENT_REGISTER_SQL = """
WITH t AS (
  SELECT line_no, nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
         nullif(ssn, '') AS ssn, nullif(gpa, '') AS gpa, TRY_CAST(trim(gpa) AS DECIMAL(38,2)) AS g FROM roster
),
ok AS (
  SELECT *, regexp_replace(ssn, '[^0-9]', '', 'g') AS student FROM t
  WHERE coalesce(length(last_name), 0) <= 50 AND coalesce(length(first_name), 0) <= 50
    AND coalesce(length(ssn), 0) <= 11
    AND (gpa IS NULL OR (regexp_matches(trim(gpa), '^-?[0-9]+(\\.[0-9]+)?$') AND abs(g) <= 9.99))
),
s AS (
  SELECT student, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS lines
  FROM ok WHERE length(student) = 9 GROUP BY student
)
SELECT row_number() OVER (ORDER BY s.first_line) AS id, s.student, ok.last_name, ok.first_name, ok.g::DECIMAL(3,2) AS gpa,
  s.first_line, s.last_line, s.lines
FROM s JOIN ok ON ok.line_no = s.last_line"""
