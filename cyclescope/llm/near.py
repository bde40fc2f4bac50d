"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set holds its distinct five-word shingles. One hash function orders
all shingles; the ``k`` smallest of a set are its sketch. Inverted lists of the
retained values lead to documents that overlap, the joint sketch of two
documents estimates their similarity, and pairs that may reach the threshold are
compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.components import components
from cyclescope.llm.stored import map_texts, stored
from cyclescope.llm.words import FOLDED_WORDS, SMALL_PART_BYTES, mix, read_words, text_parts, windows
from cyclescope.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Similarity in percent from which documents are linked.
PERCENT = 75
#: Shingles retained in a sketch.
RETAINED = 32
#: Documents and shingles that one comparison task holds of each of its two blocks.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 500_000

_SKETCHES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>"


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. ``np.unique`` hashes integers before it sorts them, which
    takes several times as long for sets of a text's size."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text. A text of fewer words than a shingle
    has its whole word sequence as one; a text without words has none."""
    words = read_words(texts, FOLDED_WORDS)
    runs = windows(words.name, SHINGLE)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        out.append(_distinct(runs[a:b - SHINGLE + 1] if b - a >= SHINGLE
                             else windows(words.name[a:b], b - a, seed=b - a)) if b > a else runs[:0])
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, size=SMALL_PART_BYTES):
        sets = shingle_sets(part["text"])
        marks = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets])
        marks = marks.astype(np.uint64).reshape(-1, 2).view(np.int64)
        kept = [s[:RETAINED] for s in sets]
        ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        values = np.concatenate([*kept, np.empty(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(marks[:, 0]),
             pa.array(marks[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of membership matrices."""
    value, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(value)
    value, row = value[order], row[order]
    column = np.cumsum(np.r_[0, value[1:] != value[:-1]]) if len(value) else value.astype(np.int64)
    often = np.bincount(column)[column] > 1 if len(value) else np.empty(0, bool)
    row, column = row[often], np.unique(column[often], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        member = np.zeros((len(sets), min(width, int(column[b - 1]) - low + 1)), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        both += member @ member.T
    return both


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of non-empty sets reach ``PERCENT``.

    First the joint sketch: below the smaller of two sketches' largest values both
    are complete, so the share of common values there estimates the similarity.
    Sets without a partner within five standard errors are left out of the
    exact comparison.
    """
    sketches = [s[:RETAINED] for s in sets]
    reach = np.array([s[-1] if len(s) == RETAINED else np.uint64(2**64 - 1) for s in sketches])
    below = np.stack([np.searchsorted(s, reach, side="right") for s in sketches])
    shared = _overlaps(sketches)
    joint = below + below.T - shared
    limit = PERCENT / 100
    hopeful = shared / joint >= limit - 5 * np.sqrt(limit * (1 - limit) / joint)
    np.fill_diagonal(hopeful, False)
    linked = np.zeros_like(hopeful)
    rows = np.flatnonzero(hopeful.any(axis=1))
    if len(rows):
        chosen = [sets[i] for i in rows]
        size = np.array([len(s) for s in chosen], np.int64)
        common = _overlaps(chosen).astype(np.int64)
        enough = 100 * common >= PERCENT * (size[:, None] + size - common)
        linked[np.ix_(rows, rows)] = enough & hopeful[np.ix_(rows, rows)]
    return linked


def _links(group: pa.Table) -> pa.Table:
    """Links of one group of documents, reduced to one link per document and component."""
    ids = np.array(group["doc_id"])
    texts = group["text"].combine_chunks()
    sets = shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
    linked = similar(sets)
    np.fill_diagonal(linked, True)
    label, before = ids.copy(), None
    while before is None or (label != before).any():
        before = label
        label = np.array([label[row].min() for row in linked])
    there = label != ids
    return pa.table({"node": ids[there], "other": label[there]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets reach ``PERCENT`` similarity;
    ``component_id`` is the smallest doc_id that links lead to, and that document
    is kept. Documents without words (null, empty or blank text) have an empty
    set, no links, and are kept. ``doc_id`` must be unique and not null; other
    columns are ignored. An empty table gives no rows.

    Equal sets count as one from the start. Of a sketch, the rarest values lead
    to candidates: two sketches of similar sets share so many values that their
    rarest ones can't all differ, and a line that many documents quote is never
    what brings them together. Groups of candidates too large for a task are
    compared block by block.
    """
    docs = docs.select("doc_id", "text")
    found = stored(map_texts(docs, _sketches, _SKETCHES), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(found.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id")), "classes")
    ours = found.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id")

    values = ours.select("doc_id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    # Fewer common values than this are five standard errors away at the threshold.
    overlap = F.greatest(F.lit(1), F.floor(
        F.col("size") * PERCENT / 100 - 5 * F.sqrt(F.col("size") * PERCENT * (100 - PERCENT) / 10000)))
    rarest = (
        values.join(often, "value").groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("shared"))
        .withColumn("take", (F.size("shared") - overlap + 1).cast("int")).where("take > 0")
        .select("doc_id", F.explode(F.slice("shared", F.lit(1), F.col("take"))).alias("entry"))
        .select("doc_id", "entry.value"))
    rarest = stored(rarest, "lists")
    first = rarest.groupBy("value").agg(F.min("doc_id").alias("other"))
    groups = components(rarest.join(first, "value").select(F.col("doc_id").alias("node"), "other"))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    sized = groups.withColumnRenamed("node", "doc_id").join(ours.select("doc_id", "n_shingles"), "doc_id")
    blocks = sized.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    tasks = stored(sized.join(blocks, "root").select(
        "doc_id", "root", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    ).select("doc_id", "root", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b")), "tasks")
    # At scale these rows are far too many to broadcast, so smaller tables go the same way.
    links = docs.join(tasks.hint("merge"), "doc_id").groupBy("root", "a", "b").applyInArrow(
        _links, "node bigint, other bigint")
    roots = stored(components(links), "roots")

    reached = classes.join(roots, classes["first_id"] == roots["node"], "left").select(
        *same, F.coalesce("root", "first_id").alias("reached"))
    component = F.coalesce("reached", "doc_id")
    return found.drop("sketch").join(reached, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
