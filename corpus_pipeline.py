"""From raw documents to training batches, stage by stage.

Each stage reads what the one before wrote. All but the last return documents
with their columns as they came; the last returns packed sequences. Rows with a
null doc_id, or one that other rows have too, are judged one by one like all others.
Further columns pass through under any name, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.contamination import find_contamination
from cyclescope.llm.exact import exact_duplicates
from cyclescope.llm.near import near_duplicates
from cyclescope.llm.packing import pack
from cyclescope.llm.stored import stored, with_row_key
from cyclescope.llm.toxicity import score_toxicity
from cyclescope.sources.tables import read_table


def _free_name(columns: list[str]) -> str:
    """A column name that none of ``columns`` has."""
    name = "row_key"
    while name in map(str.lower, columns):
        name += "_"
    return name


def _without(docs: DataFrame, rejected: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names.

    Ids may be null or repeated, so rows are judged by a key. ``rejected`` gets the
    rows as documents whose doc_id is that key, and the keys with the ids that were given; it
    returns the rejected keys as doc_id.
    """
    key = _free_name(docs.columns)
    rows = with_row_key(docs, key)
    gone = rejected(rows.select(F.col(key).alias("doc_id"), "text"), rows.select(F.col(key).alias("key"), F.col("doc_id").alias("id")))
    gone = stored(gone.select(F.col("doc_id").alias(key)), "rejected")
    return rows.join(gone, key, "left_anti").select(docs.columns)


def _all_but_one(ids: DataFrame, found: DataFrame, group: str, best: Column) -> DataFrame:
    """Keys, as doc_id, of all rows but the ``best`` of each group; ``best`` aggregates structs with a key."""
    members = stored(ids.join(found.select(F.col("doc_id").alias("key"), F.col(group).alias("group")), "key"), "members")
    kept = members.groupBy("group").agg(best.alias("best")).select("best.key")
    return members.join(kept, "key", "left_anti").select(F.col("key").alias("doc_id"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, doesn't reject."""
    labels = read_table(spark, data_dir, "labels")
    return _without(docs, lambda texts, ids: score_toxicity(texts, docs, labels).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id."""
    return _without(docs, lambda texts, ids: _all_but_one(
        ids, exact_duplicates(texts).where("group_size > 1"), "keep_id", F.max(F.struct("id", "key"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id that isn't null."""
    return _without(docs, lambda texts, ids: _all_but_one(
        ids, near_duplicates(texts), "component_id", F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _without(docs, lambda texts, ids: find_contamination(texts, benchmark).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bucket, batch and place of every sequence of the documents."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
