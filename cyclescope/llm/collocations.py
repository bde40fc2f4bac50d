"""Phrases whose words stand together more often than their parts would suggest.

Every phrase needs three kinds of counts: of its parts to the left and right of a
cut, and of the longer phrases around it. Sorted by its words from the front, a
phrase directly follows its own beginnings; sorted from the back, its own endings.
So two sorted streams of counts, each read once from start to end, give all
counts, and no table of phrases is ever looked up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.stored import map_texts, stored
from cyclescope.llm.words import PART_BYTES, mix, read_words, splitter
from cyclescope.operators.ordering import top_n_per_key
from cyclescope.sources.tables import checkpoint_dir, read_table

#: Occurrences a phrase needs, and phrases returned per language.
LEAST, TOP = 10, 2000
#: A phrase is dropped if a longer one around it has this share of its occurrences, in percent.
ABSORBED = 50
#: Parts of a language that are ranked apart before the rest is ranked together.
SLICES = 16
#: Slots of the filter of frequent pairs. It takes an eighth of that in bytes, whatever the corpus.
SLOTS = 1 << 27

_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_UPPER = bytes(range(65, 91))
#: A-Z in lower case, tabs as blanks, and all that ends a piece as a line end.
_PLAIN = bytes.maketrans(_UPPER + b"\t" + _ENDS, _UPPER.lower() + b" " + b"\n" * len(_ENDS))
_WORDS = splitter(b" \n")
_COUNTS = "lang string, phrase string, size int, n bigint"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and text in plain form, a few megabytes at a time and never cut inside a piece."""
    for batch in batches:
        langs = batch["lang"].fill_null("und")
        for lang in langs.unique():
            texts = batch["text"].filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()
            data = b"\n".join(text for text in texts if text).translate(_PLAIN)
            at = 0
            while at < len(data):
                end = data.find(b"\n", at + PART_BYTES) + 1 or len(data)
                yield lang.as_py(), data[at:end]
                at = end


def _pairs(lang: str, data: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words; a name for each word with its successor; and whether both are in one piece."""
    raw = np.frombuffer(data, np.uint8)
    text = pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, len(raw)])), pa.py_buffer(data))
    found = read_words(text, _WORDS)
    offsets = np.r_[0, np.cumsum(found.stop - found.start)].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(found.name), pa.py_buffer(offsets), pa.py_buffer(raw[_WORDS.is_word[raw]]))
    piece = np.searchsorted(np.flatnonzero(raw == 10), found.start)
    seed = np.uint64(zlib.crc32(lang.encode()))
    return words, mix(found.name[:-1] + mix(found.name[1:] + seed)), piece[1:] == piece[:-1]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, data in _pieces(batches):
        _, names, together = _pairs(lang, data)
        pair, n = np.unique(names[together], return_counts=True)
        yield pa.record_batch({"pair": pair.view(np.int64), "n": n})


def _frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit for each slot that a pair of words with ``least`` occurrences falls into."""
    slots = (map_texts(docs, _count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).select((F.col("pair").bitwiseAND(F.lit(SLOTS - 1)) + 1).alias("slot")))
    blocks = slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((SLOTS >> 15, 4096), np.uint8)
    for block in blocks.toLocalIterator():
        bits[block.block - 1] = np.frombuffer(block.bits, np.uint8)
    return bits.ravel()


def count_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Occurrences of words and of phrases of two and three words: lang, phrase, size, n.

    All words are returned, and of the phrases those with ``least`` occurrences. A
    phrase can't have them unless each pair of words in it does. So pairs are
    counted first, by name alone, and phrases are only spelt out where the filter of
    frequent pairs lets them pass. What it lets pass wrongly is counted and then left out.
    """
    docs = docs.select(F.col("lang").cast("string"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _pieces(batches):
            words, names, together = _pairs(lang, data)
            slot = (names & np.uint64(SLOTS - 1)).astype(np.int64)
            pair = together & (frequent.value[slot >> 3] >> (slot & 7) & 1).astype(bool)
            for size, begins in ((1, np.ones(len(words), bool)), (2, pair), (3, pair[:-1] & pair[1:])):
                parts = [words.slice(i, len(begins)).filter(pa.array(begins)) for i in range(size)]
                found = pc.binary_join_element_wise(*parts, " ").value_counts()
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(found), pa.string()), "phrase": found.field("values"),
                    "size": pa.array(np.full(len(found), size, np.int32)), "n": found.field("counts")})

    return map_texts(docs, count, _COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(
        (F.col("size") == 1) | (F.col("n") >= least))


def _runs(table: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of rows with equal language and first ``depth`` order words: where they start, the
    count of the phrase that is just these words, and the largest count of one that is a word longer."""
    starts = np.ones(table.num_rows, bool)
    starts[1:] = False
    for name in ("lang", "word1", "word2")[:depth + 1]:
        column = table[name].combine_chunks()
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(starts)
    size, n = table["size"].to_numpy(), table["n"].to_numpy()
    return starts, *(np.maximum.reduceat(np.where(size == s, n, 0), starts) for s in (depth, depth + 1))


def _run_key(table: pa.Table, row: int, depth: int) -> tuple:
    return tuple(table[name][row].as_py() for name in ("lang", "word1", "word2")[:depth + 1])


def _with_parts(phrases: DataFrame, side: str) -> DataFrame:
    """``phrases`` with the counts of their first (``side`` 'left') or last ('right') one and two words,
    ``<side>1`` and ``<side>2``, and of the most frequent phrase that is one word longer at the other
    end, ``<side>_longer``.

    The phrases are sorted over all tasks. A run of phrases can lie in several
    tasks; the counts of each task's first and last run are put together before use.
    """
    spark = phrases.sparkSession
    words = F.split("phrase", " ")
    words = words if side == "left" else F.reverse(words)
    order = ["lang", "word1", "word2", "word3"]
    checkpoint_dir(spark)
    ranged = phrases.select("*", *[F.coalesce(F.get(words, F.lit(i)), F.lit("")).alias(f"word{i + 1}") for i in range(3)])
    ranged = ranged.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for depth in (1, 2) if table else ():
            starts, own, longer = _runs(table, depth)
            for run in {0, len(starts) - 1}:
                key = _run_key(table, int(starts[run]), depth)
                yield pa.RecordBatch.from_pylist([{"key": list(key), "own": int(own[run]), "longer": int(longer[run])}])

    # Four rows a task at most.
    shared: dict[tuple, tuple[int, int]] = {}
    for row in ranged.mapInArrow(ends, "key array<string>, own bigint, longer bigint").collect():
        own, longer = shared.get(tuple(row.key), (0, 0))
        shared[tuple(row.key)] = max(own, row.own), max(longer, row.longer)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table:
            new = {}
            for depth in (1, 2):
                starts, own, longer = _runs(table, depth)
                for run in {0, len(starts) - 1}:
                    own[run], longer[run] = shared[_run_key(table, int(starts[run]), depth)]
                lengths = np.diff(np.r_[starts, table.num_rows])
                new[f"{side}{depth}"] = np.repeat(own, lengths)
            new[f"{side}_longer"] = np.repeat(longer, lengths)
            table = table.drop_columns(order[1:])
            for name, values in new.items():
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    schema = ", ".join(f"{name} {kind}" for name, kind in phrases.dtypes)
    return ranged.mapInArrow(parts, f"{schema}, {side}1 bigint, {side}2 bigint, {side}_longer bigint")


def find_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are read with A-Z in lower case. Words stand between blanks and tabs, and
    phrases of two or three words within the pieces between ``.,;:!?`` and line ends.
    A phrase needs ``least`` occurrences, ``a``. Cut in two, its parts occur ``l`` and
    ``r`` times by themselves; the score is a million times a * a / (l * r), rounded
    down, for the cut with the lowest score (of equal ones, the first). ``n`` counts the
    language's words. A phrase is left out if a longer one with ``least`` occurrences
    holds it and has at least ``absorbed`` percent of its occurrences.

    Equal scores are ranked by ``a``, then by the phrase's bytes. A null language is
    'und'. Null and empty texts have no words; repeated rows count each time; other
    columns are ignored. An empty table gives no rows.
    """
    counts = stored(count_phrases(docs, least), "phrases")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    rows = _with_parts(_with_parts(counts.where(F.col("n") >= least), "left"), "right")
    exact = lambda name: F.col(name).cast("decimal(38,0)")

    def cut(words: int, left: str, right: str):
        score = F.call_function("div", F.lit(1000000).cast("decimal(38,0)") * F.col("n") * F.col("n"), exact(left) * F.col(right))
        return F.struct(score.alias("score"), F.lit(words).alias("words"), F.col(left).alias("l"), F.col(right).alias("r"))

    best = F.when(F.col("size") == 2, cut(1, "left1", "right1")).otherwise(
        F.least(cut(1, "left1", "right2"), cut(2, "left2", "right1")))
    longer = F.when(F.col("size") == 2, F.greatest("left_longer", "right_longer")).otherwise(0)
    rows = rows.where((F.col("size") > 1) & ((longer == 0) | (100 * longer < absorbed * F.col("n")))).select(
        "lang", "phrase", F.col("n").alias("a"), best.alias("best"))
    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    # The best of each slice first, so that the last ranking gets the same few rows however many tasks there are.
    rows = top_n_per_key(rows.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))), ["lang", "slice"], order, top)
    rows = top_n_per_key(rows.drop("slice", "rank"), ["lang"], order, top)
    return rows.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of each language over the whole ``documents`` table."""
    return find_collocations(read_table(spark, data_dir, "documents"))
