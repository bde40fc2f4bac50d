"""Dealing documents out to shards of near equal size through fixed virtual slots.

A document's slot is a hash of its id and never changes. A small, versioned map
leads from slots to shards. Rebalancing edits the map for a few slots, so only
their documents move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.llm.stored import stored
from cyclescope.sources.tables import read_table, scratch_dir

#: Virtual slots; fixed for the life of a data set.
SLOTS = 4096
SHARDS = 24
#: Bytes that a record needs besides its text.
RECORD_BYTES = 8


def even_map(shards: int = SHARDS, slots: int = SLOTS) -> list[int]:
    """The first version of a map: the shard of each slot, dealt in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(slot_map: Sequence[int], slot_bytes: Sequence[int], shards: int = SHARDS) -> list[int]:
    """The map with slots moved from the fullest to the emptiest shard while that
    brings the two closer. Also fills shards that are new, and no slot moves in vain."""
    slot_map = list(slot_map)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(slot_map):
        held[shard].append((slot_bytes[slot], slot))
    load = [(sum(size for size, _ in rows), shard) for shard, rows in enumerate(held)]
    while True:
        (low, light), (high, heavy) = min(load), max(load)
        gap = high - low
        moves = [x for x in held[heavy] if 0 < x[0] < gap]
        if not moves:
            return slot_map
        size, slot = min(moves, key=lambda x: abs(gap - 2 * x[0]))
        held[heavy].remove((size, slot))
        held[light].append((size, slot))
        slot_map[slot] = light
        load[heavy], load[light] = (high - size, heavy), (low + size, light)


def _by_slot(values: Sequence[int], slot: Column) -> Column:
    """The value of each slot, from one constant."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), slot)


def save_map(spark: SparkSession, path: str, version: int, slot_map: Sequence[int]) -> None:
    """Store one version of a map; a version is written once and never changed."""
    spark.range(len(slot_map)).select(
        F.col("id").alias("slot"), _by_slot(slot_map, F.col("id").cast("int")).cast("int").alias("shard")
    ).coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """The latest version of a stored map, or the one asked for."""
    rows = spark.read.parquet(path)
    version = rows.agg(F.max("version")).first()[0] if version is None else version
    return [r.shard for r in rows.where(F.col("version") == version).orderBy("slot").collect()]


def shard_documents(docs: DataFrame, map_path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot.

    Shards get near equal numbers of bytes (``law`` is 'bytes'): a text's UTF-8 bytes,
    none if it is null, plus ``RECORD_BYTES``. ``slot`` is the document's place in its
    shard, from 0 without gaps. Rows without a doc_id share the slot that their text
    hashes to. Repeated rows each have a place. Other columns are ignored. An
    empty table gives no rows.

    ``map_path`` is a new folder for the versions of the slot map: version 0 deals
    slots in turn, version 1 is rebalanced by the bytes counted for each slot.
    Those totals, one per slot whatever the input, are all that the driver sees.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots))
        .cast("int").alias("virtual_slot")), "sizes")
    size, count = [0] * slots, [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect():
        size[r.virtual_slot], count[r.virtual_slot] = r.bytes, r.rows
    save_map(spark, map_path, 0, even_map(shards, slots))
    save_map(spark, map_path, 1, rebalanced(load_map(spark, map_path), size, shards))

    slot_map, before, filled = load_map(spark, map_path), [], [0] * shards
    for index, shard in enumerate(slot_map):
        before.append(filled[shard])
        filled[shard] += count[index]
    slot = F.col("virtual_slot")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), _by_slot(slot_map, slot).cast("int").alias("shard"),
        (place + _by_slot(before, slot)).cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each row of the whole ``documents`` table."""
    return shard_documents(read_table(spark, data_dir, "documents"), scratch_dir(spark, "slot-map"))
