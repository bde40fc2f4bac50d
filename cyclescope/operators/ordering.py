"""Ordering operators: global positions, ranks and top-k per key.

A window with no partition key runs in one task. ``ordered_positions`` instead
range-partitions the rows on the order, numbers rows inside each range, and
adds the total of all earlier ranges (and, within a group, of the group's rows
in earlier ranges). Only one count per (range, group) crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclescope.sources.tables import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _default_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    out: str = "position",
    start: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Consecutive positions from ``start`` in ``order`` (within ``keys`` if given).

    Ties in ``order`` are numbered in an arbitrary but consistent way. Works at
    any size: no partition holds more than its range of the order, whatever the
    key distribution.
    """
    n = ranges or _default_ranges(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    key_cols = [F.col(k) for k in keys]
    ranged = (
        df.repartitionByRange(n, *key_cols, *order_cols)
        .sortWithinPartitions(*key_cols, *order_cols)
        .withColumn("_range", F.spark_partition_id())
        # Within a partition, monotonically_increasing_id counts rows in their
        # order in its low 33 bits.
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    # Materialise once: the ids must be the same rows for the counts and the join.
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_range", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Number of (range, key) pairs is bounded by ranges x keys present in each
    # range, which is far below the row count.
    joined = ranged.join(offsets.select("_range", *keys, "_offset", "_first"), ["_range", *keys])
    return joined.withColumn(
        out, (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_range", "_local", "_offset", "_first")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``n`` rows per key in ``order``, numbered from 1.

    Spark plans this as a window group limit: each task keeps only its ``n``
    best rows per key before the shuffle, so a huge key moves ``n`` rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    sums: Sequence[str],
    keys: Sequence[str] = (),
    position: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Running (inclusive) totals of ``sums`` in ``order`` within ``keys``, plus a 0-based position.

    Cumulative column names are ``cum_<name>``. The order is split into ranges;
    each range is summed on its own (one task per range) and then shifted by the
    totals of the key's earlier ranges, so no task ever holds a whole key.
    """
    n = ranges or _default_ranges(df)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    w = Window.partitionBy("_range", *keys).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_pos", F.row_number().over(w) - 1).withColumns(
        {f"_cum_{s}": F.sum(s).over(running) for s in sums}
    )
    totals = ranged.groupBy("_range", *keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(s).alias(f"_t_{s}") for s in sums]
    )
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_range",
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
    )
    joined = local.join(offsets, ["_range", *keys])
    return joined.select(
        *[c for c in df.columns],
        (F.col("_off_n") + F.col("_pos")).cast("bigint").alias(position),
        *[(F.col(f"_off_{s}") + F.col(f"_cum_{s}")).alias(f"cum_{s}") for s in sums],
    )
