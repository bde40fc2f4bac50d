"""Data-quality operators: key checks, missing-value counts and table profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Keys that would break a primary key: any null part, two or more rows, or a row in ``existing``.

    Returns ``(key..., rows, problem)`` with problem 'null key', 'repeated key' or 'stored key'.
    The count is a partial aggregation, so a hot key is combined map-side. Of
    ``existing``, whose own keys are unique, only the range of the new keys is read:
    the scan skips files and row groups outside it.
    """
    null_part = F.lit(False)
    for k in key:
        null_part = null_part | F.col(k).isNull()
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(null_part, F.lit("null key")).when(
        F.col("rows") > 1, F.lit("repeated key")
    )
    if existing is not None:
        ends = df.agg(*[f(k).alias(f"{name}_{i}") for i, k in enumerate(key) for name, f in (("low", F.min), ("high", F.max))]).first()
        for i, k in enumerate(key):
            existing = existing.where(F.col(k).between(F.lit(ends[f"low_{i}"]), F.lit(ends[f"high_{i}"])))
        counted = counted.join(existing.select(*key, F.lit(True).alias("_stored")), list(key), "left")
        problem = problem.when(F.col("_stored"), F.lit("stored key"))
    return counted.select(*key, "rows", problem.alias("problem")).where(F.col("problem").isNotNull())


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, type and non-null count of every column, in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [
            (table_name, f.name, i + 1, f.dataType.simpleString(), f"_nn{i}")
            for i, f in enumerate(df.schema.fields)
        ],
        "table_name string, column_name string, ordinal int, type string, _slot string",
    )
    slots = wide.unpivot(["_rows"], [f"_nn{i}" for i in range(len(df.columns))], "_slot", "non_null")
    return meta.join(slots, "_slot").select(
        "table_name",
        "column_name",
        "ordinal",
        "type",
        F.col("_rows").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
    )
