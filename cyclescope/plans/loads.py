"""Loading jobs: bulk load with generated ids, latest-vintage upserts and
resumable incremental appends.

Each job is safe to rerun: a rerun of the same input leaves the stored table
as it was, which is what makes a job that stopped halfway safe to start again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclescope.functions import NUMBER_PATTERN, null_if_blank, parse_date, to_number
from cyclescope.operators.ordering import ordered_positions
from cyclescope.plans.observations import CURRENT_OBSERVATIONS_CTE
from cyclescope.plans.tables import INDEX_ROWS_CTE, index_close_rows
from cyclescope.sources.store import (
    append_rows,
    default_target,
    PARTITION,
    ensure_table,
    insert_new_keys,
    path_exists,
    stage,
    upsert_latest,
    write_quarantine,
    write_quarantine_parts,
)
from cyclescope.sources.jdbc import jdbc_bulk_load, jdbc_scan, jdbc_table_replace
from cyclescope.sources.tables import read_table

# --- roster bulk load -------------------------------------------------------------

ROSTER_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("last_name", StringType()),
    StructField("first_name", StringType()),
    StructField("ssn", StringType()),
    StructField("gpa", DecimalType(3, 2)),
])
# Column limits of the roster table: VARCHAR(50), VARCHAR(50), CHAR(11), DECIMAL(3,2).
NAME_MAX, SSN_MAX, GPA_LIMIT = 50, 11, 9.99
LOAD_BATCH_ROWS = 10000


def roster_lines(roster: DataFrame, also: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split roster lines into valid typed rows (without ids) and rejects with a reason.
    Both keep the columns ``also`` as they are."""
    text = roster.select(
        "line_no", *also,
        *[null_if_blank(c).alias(c) for c in ("last_name", "first_name", "ssn", "gpa")],
    )
    gpa_text = F.trim("gpa")
    # The cast rounds half up, once, on the exact decimal text and not on a binary double.
    gpa = gpa_text.try_cast("decimal(38,2)")
    numeric = gpa_text.rlike(NUMBER_PATTERN)
    reason = (
        F.when(F.length("last_name") > NAME_MAX, F.lit("last_name too long"))
        .when(F.length("first_name") > NAME_MAX, F.lit("first_name too long"))
        .when(F.length("ssn") > SSN_MAX, F.lit("ssn too long"))
        .when(F.col("gpa").isNotNull() & ~numeric, F.lit("gpa not a number"))
        .when(F.col("gpa").isNotNull() & (gpa.isNull() | (F.abs(gpa) > F.lit(GPA_LIMIT))),
              F.lit("gpa out of range"))
    )
    checked = text.withColumn("reason", reason).withColumn("_gpa", gpa)
    rejects = checked.where(F.col("reason").isNotNull()).drop("_gpa")
    valid = checked.where(F.col("reason").isNull()).select(
        "line_no", *also, "last_name", "first_name", "ssn",
        F.col("_gpa").cast("decimal(3,2)").alias("gpa"),
    )
    return valid, rejects


def roster_rows(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid roster rows with consecutive ids from 1 in line order, and the rejects."""
    valid, rejects = roster_lines(roster)
    with_ids = ordered_positions(valid, ["line_no"], out="id", start=1)
    return with_ids.select("id", "last_name", "first_name", "ssn", "gpa"), rejects


# Column types of the roster table when it is created in a relational database.
ROSTER_DDL = "last_name VARCHAR(50), first_name VARCHAR(50), ssn CHAR(11), gpa DECIMAL(3,2)"


def roster_bulk_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Job: recreate the roster table, append valid lines in batches of 10,000 rows,
    quarantine invalid ones, then read the row count back and compare.

    The table is a Parquet folder (``target``), or, with ``jdbc`` (``url``,
    ``table`` and connection options), a table in a relational database.
    """
    target = target or default_target(spark, "roster", data_dir)
    rows, rejects = roster_rows(read_table(spark, data_dir, "roster"))
    rows = stage(rows.select([F.col(f.name).cast(f.dataType) for f in ROSTER_SCHEMA.fields]))
    write_quarantine(rejects, f"{target}_quarantine")
    if jdbc is not None:
        return _roster_to_database(spark, rows, dict(jdbc))
    # Recreate: an empty typed table replaces whatever was there.
    spark.createDataFrame([], ROSTER_SCHEMA).write.mode("overwrite").parquet(target)
    expected = rows.count()
    rows.write.mode("append").option("maxRecordsPerFile", LOAD_BATCH_ROWS).parquet(target)
    stored = spark.read.schema(ROSTER_SCHEMA).parquet(target)
    got = stored.count()
    if got != expected:
        raise RuntimeError(f"roster load read back {got} rows, expected {expected}")
    return stored


def _roster_to_database(spark: SparkSession, rows: DataFrame, jdbc: dict) -> DataFrame:
    url, table = jdbc.pop("url"), jdbc.pop("table")
    expected = rows.count()
    # Recreate the table empty with its declared column types, then append in batches.
    jdbc_table_replace(rows.limit(0), url, table, column_types=ROSTER_DDL, options=jdbc)
    jdbc_bulk_load(rows, url, table, options=jdbc, batch_size=LOAD_BATCH_ROWS)
    stored = jdbc_scan(spark, url, table, options=jdbc)
    got = stored.count()
    if got != expected:
        raise RuntimeError(f"roster load read back {got} rows, expected {expected}")
    return stored


# --- latest-vintage upsert --------------------------------------------------------

VINTAGE_SCHEMA = StructType([
    StructField("series_id", StringType()),
    StructField("date", DateType()),
    StructField("value_text", StringType()),
    StructField("value", DoubleType()),
    StructField("realtime_start", DateType()),
    StructField("landed_at", TimestampNTZType()),
])
VINTAGE_COLUMNS = VINTAGE_SCHEMA.fieldNames()
STORED_VINTAGE_SCHEMA = StructType([*VINTAGE_SCHEMA.fields, StructField(PARTITION, IntegerType())])


def vintage_rows(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows in the stored series shape, and rows whose date doesn't read."""
    dated = obs.withColumn("_date", parse_date("date"))
    rejects = dated.where(F.col("_date").isNull()).select(
        *obs.columns, F.lit("bad date").alias("reason")
    )
    rows = dated.where(F.col("_date").isNotNull()).select(
        "series_id",
        F.col("_date").alias("date"),
        F.col("value").alias("value_text"),
        to_number("value").alias("value"),
        "realtime_start",
        "landed_at",
        F.year(F.col("_date")).alias(PARTITION),
    )
    return rows, rejects


VINTAGE_KEY = ["series_id", "date"]
VINTAGE_ORDER = ["realtime_start", "landed_at", "value_text"]


def merge_observation_batch(
    spark: SparkSession, target: str, batch: DataFrame
) -> DataFrame:
    """Upsert one batch of landed rows: a stored key changes only for a later vintage.

    A batch holds whole landing days. The quarantine has a part for each day, which
    the day's rejects replace, so it stays exact however days are grouped into
    batches and however often they are merged.
    """
    rows, rejects = vintage_rows(batch)
    write_quarantine_parts(rejects.withColumn("landed_day", F.to_date("landed_at")), f"{target}_quarantine", "landed_day")
    stored = upsert_latest(spark, target, rows, VINTAGE_KEY, VINTAGE_ORDER, partition=PARTITION)
    return stored.select(*VINTAGE_COLUMNS)


def observation_latest_vintage_merge(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 4
) -> DataFrame:
    """Job: merge all landed observations into the keyed series table, oldest landing
    days first, in ``batches`` contiguous runs of landing days."""
    target = target or default_target(spark, "observation_vintages", data_dir)
    obs = read_table(spark, data_dir, "observations").withColumn(
        "_day", F.col("landed_at").cast("date")
    )
    bounds = obs.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], VINTAGE_SCHEMA)
    lo, hi = bounds["lo"], bounds["hi"]
    span = (hi - lo).days + 1
    step = max(1, -(-span // batches))
    out = None
    for start in range(0, span, step):
        first = F.date_add(F.lit(lo), start)
        last = F.date_add(F.lit(lo), start + step)
        batch = obs.where((F.col("_day") >= first) & (F.col("_day") < last)).drop("_day")
        out = merge_observation_batch(spark, target, batch)
    return out


# --- incremental quote append -----------------------------------------------------

CLOSE_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("date", DateType()),
    StructField("close", DecimalType(14, 6)),
])
# Stored layout: the close table partitioned by year, so an append checks only
# the years it touches.
STORED_CLOSE_SCHEMA = StructType([*CLOSE_SCHEMA.fields, StructField(PARTITION, IntegerType())])
CLOSE_COLUMNS = CLOSE_SCHEMA.fieldNames()
LEDGER_SCHEMA = StructType([StructField("file_name", StringType())])


def append_new_keys(spark: SparkSession, target: str, rows: DataFrame) -> None:
    """Insert rows whose (symbol, date) is not stored yet; stored keys are never replaced."""
    insert_new_keys(spark, target, rows.withColumn(PARTITION, F.year("date")),
                    ["symbol", "date"], STORED_CLOSE_SCHEMA, partition=PARTITION)


def quotes_incremental_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Job: append index price files not loaded before to the keyed close table.

    The table is created only if absent. A ledger of loaded files lets a rerun
    skip them; a batch that stopped after its rows but before its ledger entry
    is redone, and the key anti-join keeps it from adding anything twice. Files
    of one batch are cleaned together: per key the first row in (file, line)
    order wins, which equals loading them one at a time in name order.
    """
    target = target or default_target(spark, "index_close_incremental", data_dir)
    ledger = f"{target}_loaded_files"
    ensure_table(spark, ledger, LEDGER_SCHEMA)
    quotes = read_table(spark, data_dir, "index_quotes")
    while True:
        loaded = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        pending = quotes.select("file_name").distinct().join(loaded, "file_name", "left_anti")
        if files_per_batch:
            pending = pending.orderBy("file_name").limit(files_per_batch)
        pending = stage(pending)
        if pending.isEmpty():
            break
        batch = quotes.join(pending, "file_name", "left_semi")
        cleaned = index_close_rows(batch)
        # Each file is loaded once, so each has its own part of the quarantine.
        write_quarantine_parts(cleaned.rejects, f"{target}_quarantine", "file_name")
        append_new_keys(spark, target, cleaned.rows)
        append_rows(pending, ledger)
        if not files_per_batch:
            break
    return read_closes(spark, target)


def read_closes(spark: SparkSession, target: str) -> DataFrame:
    """The stored close table in its published columns (empty if never written)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], CLOSE_SCHEMA)
    return spark.read.schema(STORED_CLOSE_SCHEMA).parquet(target).select(*CLOSE_COLUMNS)



# --- reference SQL (DuckDB) over the raw tables -----------------------------------

ROSTER_BULK_LOAD_SQL = """
WITH t AS (
  SELECT line_no, nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
         nullif(ssn, '') AS ssn, nullif(gpa, '') AS gpa FROM roster
),
v AS (
  SELECT *, TRY_CAST(trim(gpa) AS DECIMAL(38,2)) AS g FROM t
),
ok AS (
  SELECT * FROM v
  WHERE coalesce(length(last_name), 0) <= 50 AND coalesce(length(first_name), 0) <= 50
    AND coalesce(length(ssn), 0) <= 11
    AND (gpa IS NULL OR (regexp_matches(trim(gpa), '^-?[0-9]+(\\.[0-9]+)?$') AND abs(g) <= 9.99))
)
SELECT row_number() OVER (ORDER BY line_no)::BIGINT AS id, last_name, first_name, ssn, g::DECIMAL(3,2) AS gpa
FROM ok"""

OBSERVATION_LATEST_VINTAGE_MERGE_SQL = f"""WITH {CURRENT_OBSERVATIONS_CTE}
SELECT series_id, date, value_text, value, realtime_start, landed_at FROM current_obs"""

QUOTES_INCREMENTAL_APPEND_SQL = f"WITH {INDEX_ROWS_CTE}\nSELECT * FROM index_rows"
