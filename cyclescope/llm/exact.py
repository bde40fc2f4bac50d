"""Exact duplicates through an extendible-hash index of text hashes on shared files.

The index has one entry per different text, in buckets that own ranges of hash
values. An overfull bucket is split in two, again and again, by one more leading
bit of the hash; the directory, as long as its deepest bucket needs, leads from
leading bits to buckets. Texts whose hash came up more than once go to the task that
owns their bucket. There they are compared byte by byte, and different texts under one
hash form a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.llm.stored import stored, with_row_key
from cyclescope.sources.tables import read_table

#: Hash values that a bucket holds before it is split. One task compares their texts.
BUCKET_KEYS = 5_000
#: Bits by which buckets may be deeper than evenly spread hash values need.
SPARE_BITS = 5
#: Shares in which the copies of a text are summed up before its owner gets them.
SHARES = 64


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """(slot, bucket, depth) for every slot of the directory, and its number of bits.

    ``keys`` has one row per hash value, in column ``key``. A bucket is named by its
    first slot. Only slot counts are regrouped here, a small fraction of the keys.
    """
    bits = (keys.count() // bucket_keys).bit_length() + SPARE_BITS
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot")).agg(F.count("*").alias("keys"))
    nodes = slots.select("keys", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bits)),
        lambda depth: F.struct(depth.alias("depth"), F.floor(
            F.col("slot") / F.pow(F.lit(2), bits - depth)).alias("prefix")))).alias("node"),
    ).groupBy("node.depth", "node.prefix").agg(F.sum("keys").alias("keys"))
    split = nodes.where((F.col("keys") > bucket_keys) & (F.col("depth") < bits)).select(
        (F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    root = keys.sparkSession.range(1).select(F.lit(0).alias("depth"), F.col("id").alias("prefix"))
    buckets = root.unionByName(split).join(split.select(
        (F.col("depth") - 1).alias("depth"), F.floor(F.col("prefix") / 2).alias("prefix")).distinct(),
        ["depth", "prefix"], "left_anti")
    width = F.pow(F.lit(2), bits - F.col("depth")).cast("bigint")
    return buckets.select("depth", (F.col("prefix") * width).alias("bucket"), width.alias("width")).select(
        F.explode(F.sequence("bucket", F.col("bucket") + F.col("width") - 1)).alias("slot"), "bucket", "depth"), bits


def exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, bucket.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the
    row with the largest doc_id stays, and one of them if several have it; a row without
    doc_id stays only if no equal text has one, and ``keep_id`` is null then. Other columns
    are ignored. An empty table gives no rows.

    Equal texts are summed up in ``SHARES`` before they reach the owner of their bucket,
    so a text that a third of all rows share is a few entries there.
    """
    docs = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "row").select(
        F.struct("doc_id", "row").alias("id"), "text", F.xxhash64("text").alias("key"))
    rows = stored(docs.select("id", "key", F.sha2("text", 256).alias("text_sha256")), "hashes")
    keys = stored(rows.groupBy("key").agg(
        F.count("*").alias("group_size"), F.max("id").alias("keep"), F.max("text_sha256").alias("text_sha256")), "keys")
    slots, bits = directory(keys, bucket_keys)
    slot = F.shiftrightunsigned("key", 64 - bits).alias("slot")
    owners = stored(keys.select("*", slot).join(slots, "slot").drop("slot", "depth"), "owners")

    shares = docs.join(owners.where("group_size > 1").select("key", "bucket"), "key").groupBy(
        F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share"), "bucket", "key", "text").agg(
        F.max("id").alias("keep"), F.count("*").alias("rows"))
    compared = shares.repartition("bucket").groupBy("bucket", "key", "text").agg(
        F.max("keep").alias("keep"), F.sum("rows").alias("group_size"))
    entry = ["bucket", "key", "text_sha256", "keep", "group_size"]
    index = stored(compared.withColumn("text_sha256", F.sha2("text", 256)).select(entry).unionByName(
        owners.where("group_size = 1").select(entry)), "index")
    return rows.join(index, ["key", "text_sha256"]).select(
        "id.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("id.row") == F.col("keep.row")).alias("kept"),
        "text_sha256", "bucket")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
