"""Resampling, alignment, lags, recession labels and runs over long series frames.

A series frame is long: ``(keys..., date, measures...)``. ``keys`` name the
series or entity, so one call handles any number of series, partitioned by key.
Windows here only ever run over one series *after* it holds one row per date,
so a window partition is bounded by the calendar, not by the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclescope.functions import month_end, quarter_label


def quarterly_mean(
    df: DataFrame,
    date: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    quarter: str = "quarter",
    counts: bool = False,
) -> DataFrame:
    """Mean of each measure per calendar quarter, skipping nulls.

    Emits only quarters holding at least one row; a quarter whose values are all
    null gives a null mean. With ``counts`` also gives ``n_<measure>``.
    """
    aggs = [F.avg(m).alias(m) for m in measures]
    if counts:
        aggs += [F.count(m).alias(f"n_{m}") for m in measures]
    return df.groupBy(*keys, quarter_label(date).alias(quarter)).agg(*aggs)


def monthly_mean(
    df: DataFrame, date: str, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Mean of each measure per calendar month, dated at month end.

    A month with rows whose values are all null stays, with a null mean; a month
    without rows gives no row.
    """
    return df.groupBy(*keys, month_end(date).alias(date)).agg(
        *[F.avg(m).alias(m) for m in measures]
    )


def quarterly_mean_of_months(
    df: DataFrame, date: str, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Daily to monthly means, then the mean of those per quarter: months weigh equally."""
    return quarterly_mean(monthly_mean(df, date, measures, keys), date, measures, keys)


def _last_present(value: str, date: str) -> Column:
    # max over (date, value) structs of present values: a trailing null never hides
    # an earlier value, unlike max_by(value, date).
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(date), F.col(value))))


def monthly_last(
    df: DataFrame,
    date: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Last non-null value of each measure per month on a gap-free monthly calendar.

    The calendar spans, per key, every month from the first to the last month
    holding a row (or is given). Rows are dated at month end; empty months keep
    null measures.
    """
    month = F.trunc(F.col(date), "month")
    monthly = df.groupBy(*keys, month.alias("_month")).agg(
        *[_last_present(m, date).alias(f"_l_{m}") for m in measures]
    )
    if calendar is None:
        calendar = month_calendar(df.select(*keys, month.alias("_month")), "_month", keys)
    else:
        calendar = calendar.select(*keys, F.trunc(F.col(date), "month").alias("_month"))
    return calendar.join(monthly, [*keys, "_month"], "left").select(
        *keys,
        F.last_day("_month").alias(date),
        *[F.col(f"_l_{m}").getField(m).alias(m) for m in measures],
    )


def month_calendar(df: DataFrame, month: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every month start from each key's first to its last month (from month starts)."""
    bounds = df.groupBy(*keys).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    return bounds.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias(month),
    )


def align_series(
    df: DataFrame,
    name: str,
    value: str,
    names: Sequence[str],
    keys: Sequence[str],
    date: str = "date",
) -> DataFrame:
    """Full outer alignment of named series on date: one column per name.

    A column is null where its series has no row or a null value, and also where
    two series of the same name both have a row (an ambiguous value).
    One aggregation, equivalent to chained full outer joins without the joins.
    """
    aggs = []
    for n in names:
        hit = F.col(name) == F.lit(n)
        aggs.append(
            F.when(F.count_if(hit) == 1, F.max(F.when(hit, F.col(value)))).alias(n)
        )
    return df.groupBy(*keys, date).agg(*aggs)


def lag_rows(
    df: DataFrame,
    cols: Sequence[str],
    order: Sequence[str],
    keys: Sequence[str] = (),
    n: int = 1,
    prefix: str = "prev_",
) -> DataFrame:
    """Add the value of each column ``n`` rows earlier in ``order`` within the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({f"{prefix}{c}": F.lag(c, n).over(w) for c in cols})


def label_recession(
    df: DataFrame, growth: str, order: Sequence[str], keys: Sequence[str] = (), out: str = "recession"
) -> DataFrame:
    """1 when growth is below zero in this row and in the previous row, else 0.

    "Previous" is the previous row in ``order`` within the key, even across a gap
    in dates. Zero is not negative; the first row and null growth give 0.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    g = F.col(growth)
    neg = (g < 0) & (F.lag(g).over(w) < 0)
    return df.withColumn(out, F.coalesce(neg, F.lit(False)).cast("int"))


def flag_runs(
    df: DataFrame,
    flag: Column,
    order: Sequence[str],
    keys: Sequence[str],
    run_id: str = "run_id",
) -> DataFrame:
    """Number maximal runs of adjacent rows (by ``order``) where ``flag`` is true.

    Rows inside a run get the run's id (the count of run starts so far); rows
    outside get null. Adjacency is by row order, so gaps in dates don't break runs.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    on = F.coalesce(flag, F.lit(False))
    starts = on & ~F.coalesce(F.lag(on).over(w), F.lit(False))
    return (
        df.withColumn("_on", on)
        .withColumn("_start", starts.cast("int"))
        .withColumn(
            run_id,
            F.when(
                F.col("_on"),
                F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            ),
        )
        .drop("_on", "_start")
    )


def runs(
    df: DataFrame,
    flag: Column,
    order: str,
    keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per run of flagged rows: its first and last ``order`` value and length.

    ``carry`` columns are taken from the run's first row.
    """
    numbered = flag_runs(df, flag, [order], keys).where(F.col("run_id").isNotNull())
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carry]))
    return numbered.groupBy(*keys, "run_id").agg(
        first.alias("_first"),
        F.max(order).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        *keys,
        F.col(f"_first.{order}").alias("first"),
        F.col("_last").alias("last"),
        F.col("_rows").alias("rows"),
        *[F.col(f"_first.{c}").alias(c) for c in carry],
    )
