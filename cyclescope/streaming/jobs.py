"""Streaming jobs: the input tables read as streams, kept current in keyed tables.

Every job is a ``readStream`` with a checkpoint location, so a restarted stream
resumes after the last committed micro-batch. Sinks are ``foreachBatch``
functions that are idempotent per batch (latest-vintage upserts, insert-if-
absent appends, key replacement), so a batch replayed after a failure leaves
the tables as they were. Each job runs with ``availableNow`` (everything
present, then stop) and returns its table; with another trigger the same
query runs continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cyclescope.functions import quarter_label
from cyclescope.operators.timeseries import runs
from cyclescope.plans.loads import (
    read_closes,
    VINTAGE_KEY,
    VINTAGE_ORDER,
    STORED_VINTAGE_SCHEMA,
    append_new_keys,
    vintage_rows,
)
from cyclescope.plans.observations import (
    OBSERVATIONS_INGEST_SQL,
    SERIES_QUARTERLY_MEAN_SQL,
    observation_quarantine,
)
from cyclescope.plans.tables import (
    INDEX_CLOSE_TABLE_SQL,
    YIELD_ROWS_CTE,
    index_close_rows,
    yield_rows,
)
from cyclescope.sources.store import (
    PARTITION,
    default_target,
    insert_new_keys,
    is_directory,
    path_exists,
    replace_keys,
    touched,
    upsert_latest,
    write_partitions,
)
from cyclescope.sources.tables import read_table, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a stream of its files, in file order."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, filtered to that one file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available in micro-batches, then stop.

    ``process`` runs several actions over its batch, which is computed once for all of them.
    """
    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(once)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


QUARTERLY_SCHEMA = (
    f"series_id string, quarter string, mean double, n_values bigint, {PARTITION} int"
)
LATENESS_SCHEMA = (
    f"series_id string, landing_month date, rows bigint, late bigint, max_delay_days int, "
    f"{PARTITION} int"
)


def _batch_part(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


# --- observations -----------------------------------------------------------------


def observations_stream_current(spark: SparkSession, data_dir: str,
                                target: str | None = None) -> DataFrame:
    """Current typed value of every catalogued series and date, kept from a stream."""
    target = target or default_target(spark, "observations_current_stream", data_dir)
    catalog = read_table(spark, data_dir, "series_catalog")
    ids = catalog.select("series_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        observation_quarantine(batch, catalog).write.mode("overwrite").parquet(
            _batch_part(f"{target}_quarantine", batch_id))
        rows, _ = vintage_rows(batch.join(ids, "series_id", "left_semi"))
        upsert_latest(session, target, rows, VINTAGE_KEY, VINTAGE_ORDER, partition=PARTITION)

    run_available(stream_table(spark, data_dir, "observations"), process, f"{target}_checkpoint")
    if not path_exists(spark, target):
        return spark.createDataFrame([], "series_id string, name string, area_id string, "
                                         "date date, value double")
    return spark.read.schema(STORED_VINTAGE_SCHEMA).parquet(target).join(catalog, "series_id").select(
        "series_id", "name", "area_id", "date", "value")


def observations_stream_quarterly_mean(spark: SparkSession, data_dir: str,
                                       target: str | None = None) -> DataFrame:
    """Quarterly mean and count per series, maintained as revisions stream in.

    Each batch updates the current-value table, then recomputes only the
    (series, quarter) groups it touched and replaces them.
    """
    target = target or default_target(spark, "observations_quarterly_stream", data_dir)
    current = f"{target}_current"
    ids = read_table(spark, data_dir, "series_catalog").select("series_id")
    # Typed before the batches are cut, so that a batch is kept typed for all its steps.
    typed, _ = vintage_rows(stream_table(spark, data_dir, "observations").join(ids, "series_id", "left_semi"))

    def process(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        grows = path_exists(session, current)
        upsert_latest(session, current, rows, VINTAGE_KEY, VINTAGE_ORDER, partition=PARTITION)
        values = (
            session.read.schema(STORED_VINTAGE_SCHEMA).parquet(current)
            .where(F.col(PARTITION).isin(touched(rows, PARTITION)))
            .withColumn("quarter", quarter_label("date"))
        )
        if grows:  # a new table has no other groups than the batch's
            groups = rows.select("series_id", quarter_label("date").alias("quarter")).distinct()
            values = values.join(groups, ["series_id", "quarter"], "left_semi")
        fresh = (
            values.groupBy("series_id", "quarter")
            .agg(F.avg("value").alias("mean"), F.count("value").alias("n_values"))
            .withColumn(PARTITION, F.substring("quarter", 1, 4).cast("int"))
        )
        if grows:  # replacing stored keys reads the new rows several times
            fresh.persist()
        try:
            replace_keys(session, target, fresh, ["series_id", "quarter"], partition=PARTITION)
        finally:
            fresh.unpersist()

    run_available(typed, process, f"{target}_checkpoint")
    if not path_exists(spark, target):
        return spark.createDataFrame([], "series_id string, quarter string, mean double, "
                                         "n_values bigint")
    return spark.read.schema(QUARTERLY_SCHEMA).parquet(target).select(
        "series_id", "quarter", "mean", "n_values")


LATENESS_DAYS = 30


def landing_lateness_report(spark: SparkSession, data_dir: str,
                            target: str | None = None) -> DataFrame:
    """Per series and landing month: rows landed, rows later than 30 days, longest delay.

    A streaming aggregation; its state store keeps the running counts, and each
    batch's updated groups replace their rows in the report table.
    """
    target = target or default_target(spark, "landing_lateness", data_dir)
    obs = stream_table(spark, data_dir, "observations")
    delay = F.datediff(F.col("landed_at").cast("date"), F.col("realtime_start"))
    report = obs.groupBy(
        "series_id", F.trunc(F.col("landed_at").cast("date"), "month").alias("landing_month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > LATENESS_DAYS).alias("late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn(PARTITION, F.year("landing_month"))
        if not path_exists(session, target):
            # The first batch may hold decades. A task that writes a range of months opens
            # files for a few years only, not one for every year.
            rows = rows.repartitionByRange("landing_month", "series_id")
        replace_keys(session, target, rows, ["series_id", "landing_month"], partition=PARTITION)

    run_available(report, process, f"{target}_checkpoint", output_mode="update")
    if not path_exists(spark, target):
        return spark.createDataFrame([], "series_id string, landing_month date, rows bigint, "
                                         "late bigint, max_delay_days int")
    return spark.read.schema(LATENESS_SCHEMA).parquet(target).select(
        "series_id", "landing_month", "rows", "late", "max_delay_days")


# --- index quotes -----------------------------------------------------------------


def quotes_stream_daily_close(spark: SparkSession, data_dir: str,
                              target: str | None = None) -> DataFrame:
    """One close per symbol and UTC date from a stream of price rows; first row wins."""
    target = target or default_target(spark, "index_close_stream", data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = index_close_rows(batch)
        cleaned.rejects.write.mode("overwrite").parquet(
            _batch_part(f"{target}_quarantine", batch_id))
        append_new_keys(batch.sparkSession, target, cleaned.rows)

    run_available(stream_table(spark, data_dir, "index_quotes"), process, f"{target}_checkpoint")
    return read_closes(spark, target)


# --- yield curves -----------------------------------------------------------------

YIELD_SCHEMA = StructType([
    StructField("curve_id", StringType()),
    StructField("date", DateType()),
    StructField("yield_1mo", DecimalType(10, 6)),
    StructField("yield_5yr", DecimalType(10, 6)),
    StructField("yield_spread", DecimalType(10, 6)),
])
# Both tables are split by a hash of the curve, so a batch reads and rewrites the
# buckets of its own curves only.
BUCKET, BUCKETS = "bucket", 64
STORED_YIELD_SCHEMA = StructType([*YIELD_SCHEMA.fields, StructField(BUCKET, IntegerType())])
SPELL_SCHEMA = StructType([
    StructField("curve_id", StringType()),
    StructField("date", DateType()),
    StructField("yield_spread", DecimalType(10, 6)),
    StructField("days", LongType()),
])
STORED_SPELL_SCHEMA = StructType([*SPELL_SCHEMA.fields, StructField(BUCKET, IntegerType())])


def curve_bucket() -> Column:
    return F.pmod(F.xxhash64("curve_id"), F.lit(BUCKETS)).cast("int")


def inversion_spells(yields: DataFrame) -> DataFrame:
    """Maximal runs of rows with a negative spread per curve, in date order:
    first date, its spread, and the run's length in rows."""
    r = runs(yields, F.col("yield_spread") < 0, "date", ["curve_id"], carry=["yield_spread"])
    return r.select("curve_id", F.col("first").alias("date"), "yield_spread",
                    F.col("rows").alias("days"))


def inversion_start_events(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Each day a curve turns inverted, with the spell's length, from a stream of
    yield rows. Each batch stores its new cleaned rows, then rebuilds the spells in
    the buckets of its curves (one curve's rows are calendar-bounded)."""
    target = target or default_target(spark, "inversion_starts", data_dir)
    cleaned_path = f"{target}_yields"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        cleaned = yield_rows(batch)
        cleaned.rejects.write.mode("overwrite").parquet(
            _batch_part(f"{target}_quarantine", batch_id))
        rows = cleaned.rows.withColumn(BUCKET, curve_bucket())
        insert_new_keys(session, cleaned_path, rows, ["curve_id", "date"], STORED_YIELD_SCHEMA,
                        partition=BUCKET)
        curves = session.read.schema(STORED_YIELD_SCHEMA).parquet(cleaned_path).where(
            F.col(BUCKET).isin(touched(rows, BUCKET)))
        # Stored rows never change, so a spell may grow or split but not vanish, and a
        # bucket that had spells is always written again.
        write_partitions(inversion_spells(curves).withColumn(BUCKET, curve_bucket()), target, BUCKET)

    run_available(stream_table(spark, data_dir, "yield_curves"), process, f"{target}_checkpoint")
    if not path_exists(spark, target):
        return spark.createDataFrame([], SPELL_SCHEMA)
    return spark.read.schema(STORED_SPELL_SCHEMA).parquet(target).select(*SPELL_SCHEMA.fieldNames())


# --- reference SQL (DuckDB): the final result after the whole input has streamed ---

# The final result after the whole input has streamed through equals the batch
# definitions, so the batch reference SQL applies unchanged.
OBSERVATIONS_STREAM_CURRENT_SQL = OBSERVATIONS_INGEST_SQL
OBSERVATIONS_STREAM_QUARTERLY_MEAN_SQL = SERIES_QUARTERLY_MEAN_SQL
QUOTES_STREAM_DAILY_CLOSE_SQL = INDEX_CLOSE_TABLE_SQL

LANDING_LATENESS_REPORT_SQL = """
SELECT series_id, date_trunc('month', landed_at::DATE)::DATE AS landing_month, count(*) AS rows,
  count(*) FILTER (WHERE landed_at::DATE - realtime_start > 30) AS late,
  max(landed_at::DATE - realtime_start)::INT AS max_delay_days
FROM observations GROUP BY ALL"""

INVERSION_START_EVENTS_SQL = f"""WITH {YIELD_ROWS_CTE},
r AS (
  SELECT *, sum(start) OVER (PARTITION BY curve_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run_id FROM (
    SELECT *, (yield_spread < 0 AND NOT coalesce(lag(yield_spread < 0) OVER (PARTITION BY curve_id ORDER BY date), false))::INT AS start
    FROM yield_rows)
)
SELECT curve_id, min(date) AS date, arg_min(yield_spread, date) AS yield_spread, count(*) AS days
FROM r WHERE yield_spread < 0 GROUP BY curve_id, run_id"""
