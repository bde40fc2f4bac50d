"""External relational databases over JDBC: parallel reads and batched appends.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here names a server or holds a login.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table. With a partition column and bounds, ``num_partitions``
    tasks each read one stride of it in parallel instead of one task reading all."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def jdbc_query(
    spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Run a query in the database and read its result (filters run there)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_bulk_load(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
    column_types: str | None = None,
    mode: str = "append",
) -> None:
    """Append ``df`` to a database table in multi-row batches of ``batch_size``.

    Each partition opens its own connection and sends its rows in batches;
    ``num_partitions`` caps the number of concurrent connections.
    ``column_types`` (for example ``"last_name VARCHAR(50)"``) sets the DDL if
    Spark creates the table.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode(mode)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_table_replace(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    options: Mapping[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Full refresh of a database table: drop and recreate it typed, then load it."""
    jdbc_bulk_load(df, url, table, options, batch_size, column_types=column_types,
                   mode="overwrite")
