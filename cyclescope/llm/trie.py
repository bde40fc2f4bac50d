"""Conversations as a trie: which beginnings they share, and what sharing them saves.

Sorted by their turns, conversations that begin alike lie side by side, so every
node of the trie is a run of rows. Tasks take ranges of that order and find all
runs of all depths with array operations. A run can go on in the next range; such
nodes get a name and their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclescope.llm.stored import stored
from cyclescope.sources.tables import checkpoint_dir

#: Bytes of a turn's name in a path.
_NAME = 16
#: Cells of one matrix. A conversation with more turns has a matrix to itself.
CELLS = 1 << 20
#: Conversations whose ids are joined into one text at a time.
_IDS = 100_000
_NOBODY = hashlib.sha256().hexdigest()
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string, name binary, parent_name binary")


class _Paths(NamedTuple):
    """Distinct conversations in order: turn names in a row, words per turn, members and their smallest id."""

    path: list[bytes]
    words: list[np.ndarray]
    members: list[int]
    smallest: list[int]
    ends: list[str]


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One item per distinct conversation from sorted rows, which hold some of its members each."""
    path, digest = None, None
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("path", "words", "members", "smallest", "ids"))):
            if row[0] != path:
                if path is not None:
                    yield path, words, members, smallest, digest.hexdigest()
                path, words, members, smallest = row[0], np.array(row[1], np.int64), 0, row[3]
                digest = hashlib.sha256()
            digest.update(("," if members else "").encode() + row[4].encode())
            members += row[2]
    if path is not None:
        yield path, words, members, smallest, digest.hexdigest()


def _blocks(rows: Iterator[tuple]) -> Iterator[_Paths]:
    """Consecutive conversations whose padded matrix has about ``CELLS`` cells at most."""
    block, longest = [], 0
    for row in rows:
        length = len(row[1]) + 1
        if block and (len(block) + 1) * max(longest, length) > CELLS:
            yield _Paths(*map(list, zip(*block)))
            block, longest = [], 0
        block.append(row)
        longest = max(longest, length)
    if block:
        yield _Paths(*map(list, zip(*block)))


def _turn_ids(paths: list[bytes], length: np.ndarray) -> np.ndarray:
    """A row of turn numbers per path, padded with 0. Column 0, the root, is 1 in all. Numbers rise as names do."""
    _, number = np.unique(np.frombuffer(b"".join(paths), f"S{_NAME}"), return_inverse=True)
    ids = np.zeros((len(paths), length.max() + 1), np.int64)
    ids[:, 0] = 1
    ids[:, 1:][np.arange(ids.shape[1] - 1) < length[:, None]] = number + 1
    return ids


def _prefix_names(path: bytes) -> list[bytes]:
    """A name for each beginning of ``path``, the empty one included."""
    digest, names = hashlib.md5(usedforsecurity=False), []
    for at in range(0, len(path) + 1, _NAME):
        names.append(digest.digest())
        digest.update(path[at:at + _NAME])
    return names


def _block_nodes(block: _Paths, before: bytes | None) -> Iterator[pa.RecordBatch]:
    """The nodes of some conversations, where ``before`` is the path that precedes them in the whole order."""
    paths = ([] if before is None else [before]) + block.path
    length = np.array([len(path) // _NAME for path in paths])
    ids = _turn_ids(paths, length)
    order = np.lexsort(ids.T[::-1])  # a path comes before those that continue it
    ids, length = ids[order], length[order]
    # True from the first column on in which a row differs from the one above.
    new = np.ones(ids.shape, bool)
    new[1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    continues = np.zeros(len(ids), np.int64)  # depth of the path above, if this row continues it
    above = np.r_[0, length[:-1]]
    extends = (length > above) & ~new[np.arange(len(ids)), above]
    continues[extends] = above[extends] + 1
    if before is not None:
        # The path above may be longer than all others.
        order, length, continues = order[1:] - 1, length[1:], continues[1:]
        ids, new = (cells[1:, :length.max() + 1] for cells in (ids, new))

    there = np.arange(ids.shape[1]) <= length[:, None]
    opens = new & there
    members = np.array(block.members)[order]
    smallest = np.array(block.smallest)[order]
    words = np.zeros(ids.shape, np.int64)
    words[:, 1:][there[:, 1:]] = np.concatenate([block.words[i] for i in order])
    # Every member but the first saves a node's words. Summed from the end, they belong to the subtree.
    saved = np.cumsum((words * (members[:, None] - opens))[:, ::-1], axis=1)[:, ::-1]
    first, last = _prefix_names(block.path[order[0]]), _prefix_names(block.path[order[-1]])
    parent, parent_names = None, {}
    for depth in range(ids.shape[1]):
        rows = np.flatnonzero(there[:, depth])
        starts = np.flatnonzero(opens[rows, depth])
        if not len(starts) or starts[0]:
            starts = np.r_[0, starts]
        top = rows[starts]
        add = lambda values: np.add.reduceat(values[rows], starts)
        # Nodes of the first and the last row may have members in other blocks.
        names = {}
        if depth <= length[0]:
            names[0] = first[depth]
        if depth <= length[-1]:
            names[len(starts) - 1] = last[depth]
        conv = np.minimum.reduceat(smallest[rows], starts)
        if parent is None:
            above, above_names = [None] * len(starts), [None] * len(starts)
        else:
            at = np.searchsorted(parent[0], top, side="right") - 1
            above = [None if i in parent_names else int(parent[1][i]) for i in at]
            above_names = [parent_names.get(i) for i in at]
        begins = opens[top, depth]
        yield pa.record_batch({
            "depth": pa.array(np.full(len(starts), depth, np.int32)), "conv_id": conv,
            "parent_conv_id": pa.array(above, pa.int64()), "n_convs": add(members),
            "n_children": add(opens[:, depth + 1].astype(np.int64)) if depth + 1 < ids.shape[1] else np.zeros(len(starts), np.int64),
            "n_leaves": add(1 - (depth < continues)), "saved_tokens": add(saved[:, depth]),
            "ends_sha256": pa.array([None if not new_ else block.ends[order[i]] if length[i] == depth else _NOBODY
                                     for i, new_ in zip(top, begins)], pa.string()),
            "name": pa.array([names.get(i) for i in range(len(starts))], pa.binary()),
            "parent_name": pa.array(above_names, pa.binary())})
        parent, parent_names = (top, conv), names


def _conversations(turns: DataFrame) -> DataFrame:
    """Rows of up to ``_IDS`` equal conversations: path, words, members, smallest, ids."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    said = F.when(F.col("turn").isNotNull(), F.struct(
        "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("name"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).alias("words")))
    # The texts stay behind: a turn is 16 bytes and a number from here on.
    convs = turns.where("conv_id IS NOT NULL").select("conv_id", said.alias("said")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("said"))
    return convs.select("conv_id", F.unhex(F.array_join("said.name", "")).alias("path"), F.col("said.words").alias("words")).groupBy(
        "path", "words", F.floor(F.col("conv_id") / _IDS).alias("part")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("smallest"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest of the conversations that begin so; depth: turns in the
    beginning; parent_conv_id: conv_id of the beginning that is a turn shorter (null at
    the root, the empty beginning); n_convs: conversations that begin so; n_children:
    distinct next turns; n_leaves: beginnings in the subtree that nothing continues;
    saved_tokens: words that needn't be read again if each node of the subtree is read
    once for all its conversations; ends_sha256: SHA-256 of the ids of the conversations
    that end here, rising and joined by commas.

    Turns are equal if role and text are; null is the same as empty. Turns with one
    number stand in an order that depends on their content alone, repeated rows
    included. A row without ``turn`` adds its conversation but no turn; a row
    without ``conv_id`` is left out, as are other columns. An empty table gives no rows.

    A conversation must fit into a task's memory without its texts, at some 40 bytes a turn.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    # Equal paths never part, so a task sees all members of a conversation.
    ranged = _conversations(turns).repartitionByRange("path").sortWithinPartitions("path", "part").withColumn(
        "task", F.spark_partition_id()).checkpoint()
    # One path per task.
    last = {row.task: bytes(row.path) for row in ranged.groupBy("task").agg(F.max("path").alias("path")).collect()}
    before = {task: last[max(earlier)] for task in last if (earlier := [t for t in last if t < task])}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        while first is not None and not first.num_rows:
            first = next(batches, None)
        if first is None:
            return
        path = before.get(first["task"][0].as_py())
        for block in _blocks(_distinct(batch for part in ([first], batches) for batch in part)):
            yield from _block_nodes(block, path)
            path = block.path[-1]

    found = stored(ranged.mapInArrow(nodes, _NODES), "trie-nodes")
    # Nodes at the ends of blocks: a path or two for each block.
    spanning = stored(found.where("name IS NOT NULL").groupBy("name", "depth", "parent_name").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in _SUMS],
        F.max("ends_sha256").alias("ends_sha256")), "spanning-nodes")
    parents = spanning.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent"))
    whole = found.where("name IS NULL").unionByName(spanning, allowMissingColumns=True)
    return whole.join(parents, "parent_name", "left").select(
        "conv_id", F.col("depth").cast("bigint"), F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
