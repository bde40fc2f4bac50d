"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclescope.sources.tables import scratch_dir

#: Bytes that go to a Python task at a time. Spark's own bound counts rows, of any length.
BATCH_BYTES = 8 << 20


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once as Parquet and read them back.

    Cuts the lineage: later steps read finished files, so a lost executor costs
    its own tasks and never the steps before. Spark also knows the true size of
    the table, by which it decides whether a join may broadcast it.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a bigint ``key`` that is never null and in no two rows the same.

    It is the doc_id, if that is so itself. Otherwise rows are numbered and stored with their
    number, or a second reading could number them anew.
    """
    if dict(docs.dtypes)["doc_id"] in ("tinyint", "smallint", "int", "bigint") and docs.groupBy("doc_id").count().where(
            "doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id").cast("bigint"))
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")


def map_texts(
    docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` for rows with texts. Sets the session's bytes per Arrow batch to
    ``BATCH_BYTES``, so that long texts don't add up in memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs.mapInArrow(function, schema)
