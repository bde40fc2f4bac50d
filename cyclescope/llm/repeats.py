"""Removing long passages that an earlier document already has.

Texts are parsed by recompression: round after round, runs of one symbol and
then chosen pairs of symbols become new symbols, named after their content. The
inside of a repeated passage therefore parses into the same symbols wherever it
stands, in any document and any task. Symbols that several documents share show
where long repeats may lie, and only there are all windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.stored import map_texts, stored, with_row_key
from cyclescope.llm.words import PLAIN_WORDS, Words, column_bytes, mix, read_words, text_parts, windows
from cyclescope.operators.ordering import ordered_positions
from cyclescope.sources.tables import read_table

#: Consecutive words that make a repeat.
WINDOW = 50
#: Naming rounds. A symbol holds at most 2**ROUNDS words outside runs, and each side of
#: a window loses fewer than that, so most windows keep several symbols.
ROUNDS = 4

_U = np.uint64
_PARSED = ("doc_id bigint, n_words bigint, words_sha256 string, "
           "anchors array<struct<anchor: bigint, low: int, high: int>>")


def _parse(name: np.ndarray, opens: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Rename runs and pairs for ``ROUNDS`` rounds.

    ``opens`` marks the first word of each text. Window i covers symbols ``low[i]``
    to ``high[i]``; both move inwards past every symbol whose name may depend on
    words outside the window. Returns names, words per symbol, low and high.
    """
    words = np.ones(len(name), np.int64)
    for turn in range(ROUNDS):
        starts = opens.copy()
        starts[1:] |= name[1:] != name[:-1]
        at, run = np.flatnonzero(starts), np.cumsum(starts) - 1
        low, high = run[np.minimum(low, len(name) - 1)] + 1, run[np.maximum(high - 1, 0)]
        length = np.diff(at, append=len(name))
        name = np.where(length > 1, mix(name[at] + length.astype(_U)), name[at])
        words, opens = np.add.reduceat(words, at), opens[at]

        second = (mix(name + _U(turn + 1)) & _U(1)).astype(bool)
        joined = np.zeros(len(name), bool)
        joined[1:] = second[1:] & ~second[:-1] & ~opens[1:]
        at, pair = np.flatnonzero(~joined), np.cumsum(~joined) - 1
        first, last = np.minimum(low, len(name) - 1), np.maximum(high - 1, 0)
        empty = low >= high
        low, high = pair[first] + second[first], pair[last] + second[last]
        high = np.where(empty, low, high)
        whole = np.diff(at, append=len(name)) > 1
        other = name[np.minimum(at + 1, len(name) - 1)]
        name = np.where(whole, mix(name[at] * _U(3) + mix(other)), name[at])
        words, opens = np.add.reduceat(words, at), opens[at]
    return name, words, low, high


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window, one symbol that depends on the window's words alone.

    It is the longest certain symbol, by name among equals. Equal windows have
    equal anchors. A window without a certain symbol, such as one inside a long
    run, has its own name as anchor. Returns text, anchor, and first and last
    window for each stretch of windows with one anchor.
    """
    count = np.maximum(np.diff(words.first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    if not len(text):
        return text, text, text, text
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = words.first[text] + place
    opens = np.zeros(len(words.name), bool)
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    name, size, low, high = _parse(words.name, opens, begin, begin + WINDOW)
    rank = (_U(255) - np.minimum(size, 255).astype(_U) << _U(56)) | (name >> _U(8))
    many = np.maximum(high - low, 0)
    levels = [rank]
    while 2 ** len(levels) <= many.max():
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1], np.r_[levels[-1][half:], np.full(half, _U(2**64 - 1))]))
    anchor = np.empty(len(text), _U)
    level = np.frexp(many)[1] - 1
    for k, least in enumerate(levels):
        here = np.flatnonzero(level == k)
        anchor[here] = np.minimum(least[low[here]], least[high[here] - 2**k])
    alone = np.flatnonzero(many == 0)
    if len(alone):
        anchor[alone] = windows(words.name, WINDOW)[begin[alone]]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    at = np.flatnonzero(new)
    return text[at], anchor[at], place[at], place[np.r_[at[1:], len(text)] - 1]


def _digests(data: np.ndarray, words: Words, keep: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words, joined by one space."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    start, stop = words.start[keep], words.stop[keep]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[stop] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    gap = stop[:-1][text[1:] == text[:-1]]
    data = data.copy()
    data[gap], inside[gap] = 0x20, True
    length = np.bincount(text, stop - start + 1, len(words.first) - 1).astype(np.int64)
    ends = np.cumsum(np.maximum(length - 1, 0))
    joined = data[inside].tobytes()
    return [hashlib.sha256(joined[a:b]).hexdigest() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        words = read_words(part["text"], PLAIN_WORDS)
        data, _ = column_bytes(part["text"])
        text, anchor, low, high = anchors(words)
        found = pa.StructArray.from_arrays(
            [pa.array(anchor.astype(_U).view(np.int64)), pa.array(low.astype(np.int32)),
             pa.array(high.astype(np.int32))], names=["anchor", "low", "high"])
        ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(np.diff(words.first)),
             pa.array(_digests(data, words, np.ones(len(words.name), bool)), pa.string()),
             pa.ListArray.from_arrays(pa.array(ends), found)],
            names=["doc_id", "n_words", "words_sha256", "anchors"])


def _suspects(part: pa.RecordBatch, words: Words, row: int) -> np.ndarray:
    """Positions of the row's windows that hold a shared anchor."""
    edge = np.zeros(int(words.first[row + 1] - words.first[row]) + 1, np.int64)
    for stretch in part["stretches"][row].as_py():
        edge[stretch["low"]] += 1
        edge[stretch["high"] + 1] -= 1
    return np.flatnonzero(np.cumsum(edge))


def _window_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        words = read_words(part["text"], PLAIN_WORDS)
        for row, doc_id in enumerate(part["doc_id"]):
            own, at = words.name[words.first[row]:words.first[row + 1]], _suspects(part, words, row)
            name = windows(own, WINDOW)[at]
            _, once = np.unique(name, return_index=True)
            check = windows(own, WINDOW, seed=1)[at][once] >> _U(33)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(doc_id, len(once)), pa.array(name[once].view(np.int64)),
                 pa.array(check.astype(np.int32))], names=["doc_id", "name", "check"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        words = read_words(part["text"], PLAIN_WORDS)
        data, _ = column_bytes(part["text"])
        keep = np.ones(len(words.name), bool)
        for row in range(part.num_rows):
            first, end = words.first[row:row + 2]
            at = _suspects(part, words, row)
            name = windows(words.name[first:end], WINDOW)[at]
            own = part["own"][row].values
            own = np.empty(0, _U) if own is None else np.array(own, np.int64).view(_U)
            late = at[~np.isin(name, own)]
            edge = np.zeros(end - first + 1, np.int64)
            edge[late] += 1
            edge[late + WINDOW] -= 1
            keep[first:end] = np.cumsum(edge)[:-1] == 0
        gone = np.diff(np.r_[0, np.cumsum(~keep)][words.first])
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(gone), pa.array(_digests(data, words, keep), pa.string())],
            names=["doc_id", "gone", "rest"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed, kept_sha256.

    Words are runs of anything but ASCII white space. A word is removed when one of
    the windows of ``WINDOW`` words over it also stands in an earlier document:
    one with a smaller doc_id. Rows without an id come last; rows with equal ids follow
    each other in a fixed order. Windows are judged on the input. ``kept_sha256`` is the digest
    of the remaining words joined by one space. Null and empty texts, and texts
    shorter than a window, lose nothing. Other columns are ignored. An empty table gives no rows.

    Documents with equal word sequences are settled first: the later ones go
    whole, whatever their number, and only the first takes part in the search.
    """
    keyed = with_row_key(docs.select("doc_id", "text"), "row_key")
    ranks = stored(ordered_positions(
        keyed.select("row_key", "doc_id"), [F.col("doc_id").asc_nulls_last(), F.col("row_key")], out="rank")
        .select(F.col("row_key").alias("doc_id"), "rank", F.col("doc_id").alias("given_id")), "ranks")
    docs = keyed.select(F.col("row_key").alias("doc_id"), "text")
    parsed = stored(map_texts(docs, _parsed, _PARSED), "parsed")
    firsts = stored(parsed.select("doc_id", "words_sha256").join(ranks, "doc_id").groupBy("words_sha256").agg(
        F.min(F.struct("rank", "doc_id")).alias("first")), "firsts")
    entries = (
        parsed.where(F.size("anchors") > 0).join(firsts.select("first.doc_id"), "doc_id")
        .select("doc_id", F.inline("anchors")))
    shared = (entries.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("anchor"))
    stretches = stored(entries.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("low", "high")).alias("stretches")), "stretches")
    texts = stored(docs.join(stretches.select("doc_id").hint("merge"), "doc_id"), "texts").join(
        stretches.join(ranks, "doc_id"), "doc_id").select(F.col("rank").alias("doc_id"), "text", "stretches")

    # From here texts go by rank. The first with a window owns it; a document loses the windows it doesn't own.
    owners = (
        map_texts(texts, _window_names, "doc_id bigint, name bigint, check int")
        .groupBy("name", "check").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id").agg(F.collect_list("name").alias("own")))
    cut = map_texts(texts.join(owners, "doc_id", "left"), _removed, "doc_id bigint, gone bigint, rest string")

    cut = stored(cut.withColumnRenamed("doc_id", "rank"), "cut")
    copy = (F.col("first.rank") < F.col("rank")) & (F.col("n_words") >= WINDOW)
    return parsed.drop("anchors").join(ranks, "doc_id").join(firsts, "words_sha256").join(cut, "rank", "left").select(
        F.col("given_id").alias("doc_id"), "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("gone", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(
            F.coalesce("rest", "words_sha256")).alias("kept_sha256"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal takes from each row of the whole ``documents`` table."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
