"""Row selection and de-duplication operators.

Keeping "the first row per key in input order" or "the latest vintage per key"
is an aggregation with a struct ordering: it combines map-side before the
shuffle, so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def _ordering(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Expressed as ``min(struct(order..., keep...))`` so that the choice is
    deterministic (``dropDuplicates`` keeps an arbitrary row) and partially
    aggregated before the exchange.
    """
    ordering = _ordering(order)
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(ordering)],
        *[F.col(k).alias(k) for k in keep],
    )
    return df.groupBy(*key).agg(F.min(packed).alias("_first")).select(
        *key, *[F.col(f"_first.{k}").alias(k) for k in keep]
    )


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    keep: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (latest vintage)."""
    ordering = _ordering(order)
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(ordering)],
        *[F.col(k).alias(k) for k in keep],
    )
    return df.groupBy(*key).agg(F.max(packed).alias("_last")).select(
        *key, *[F.col(f"_last.{k}").alias(k) for k in keep]
    )
