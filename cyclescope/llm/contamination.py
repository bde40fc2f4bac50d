"""Finding benchmark texts in training documents with suffix arrays.

Each task builds the suffix array of its documents' words and binary-searches
every suffix of every benchmark item in it. That gives all places where an item's
words stand verbatim, and how far each match reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.stored import map_texts, stored
from cyclescope.llm.words import LETTER_WORDS, read_words, text_parts
from cyclescope.sources.tables import read_table

#: Consecutive item words that count as contamination.
WINDOW = 10
#: Benchmark text, in bytes, that is sent to the tasks at a time.
BLOCK_BYTES = 32 << 20


def _keys(symbols: np.ndarray, at: np.ndarray, depth: int, bits: int, fill: np.ndarray | None = None,
          top: bool = False) -> list[np.ndarray]:
    """The first ``depth`` symbols at each position, packed in order into a few integers.

    With ``fill``, symbols from ``fill`` on are taken as the lowest, or highest, value.
    """
    each = 63 // bits
    keys = []
    for low in range(0, depth, each):
        key = np.zeros(len(at), np.int64)
        for k in range(low, min(depth, low + each)):
            symbol = symbols[np.minimum(at + k, len(symbols) - 1)]
            if fill is not None:
                symbol = np.where(k < fill, symbol, (1 << bits) - 1 if top else 0)
            key = key << bits | symbol
        keys.append(key)
    return keys


def _bisect(keys: list[np.ndarray], sought: list[np.ndarray], right: bool) -> np.ndarray:
    """Where each sought key belongs among the sorted keys."""
    low = np.zeros(len(sought[0]), np.int64)
    high = np.full(len(sought[0]), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        before, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, sought):
            before |= equal & (key[middle] < want)
            equal &= key[middle] == want
        before |= equal & right
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def longest_runs(texts: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each place in ``texts``, the words that agree from there on with the item suffix that agrees longest.

    Both hold word numbers; 0 is a word that never agrees. Suffixes of both are ordered together, by
    one, two, four, ... words; the item suffixes next to a place in that order agree longest with it.
    """
    both = np.r_[np.where(texts > 0, texts + 1, 0), items + 1, 1]  # a 0 of one side differs from a 0 of the other
    longest = int(np.diff(np.flatnonzero(np.r_[0, items, 0] == 0)).max())
    ranks = [np.unique(both, return_inverse=True)[1]]
    while 1 << len(ranks) - 1 < longest and ranks[-1].max() + 1 < len(both):
        rank, ahead = ranks[-1], 1 << len(ranks) - 1
        after = np.zeros(len(both), np.int64)
        after[:-ahead] = rank[ahead:] + 1
        ranks.append(np.unique(rank * (len(both) + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1], kind="stable")
    own, at = order >= len(texts), np.arange(len(order))
    best = np.zeros(len(both), np.int64)
    for near in (np.maximum.accumulate(np.where(own, at, -1)),
                 np.minimum.accumulate(np.where(own, at, len(at))[::-1])[::-1]):
        there = ~own & (near >= 0) & (near < len(at))
        ours, theirs = order[there], order[near[there]]
        reach = np.zeros(len(ours), np.int64)
        for k in reversed(range(len(ranks))):
            x, y = (np.minimum(side + reach, len(both) - 1) for side in (ours, theirs))
            reach += (ranks[k][x] == ranks[k][y]).astype(np.int64) << k
        best[ours] = np.maximum(best[ours], reach)
    return best[:len(texts)]


class Benchmark:
    """Words of benchmark items, as numbers in the order of their names, and their different windows."""

    def __init__(self, item_ids: list, texts: pa.Array):
        words = read_words(texts, LETTER_WORDS)
        size = np.diff(words.first)
        self.item_ids = item_ids
        self.vocabulary, symbol = np.unique(words.name, return_inverse=True)
        self.bits = int(len(self.vocabulary) + 1).bit_length()
        item = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(item)) + item
        self.first = words.first + np.arange(len(size) + 1)
        self.symbols = np.zeros(len(item) + len(size) + 1, np.int64)  # 0 ends an item
        self.symbols[place] = symbol + 1
        # A suffix shorter than a window counts only if it is its whole item.
        left = np.repeat(words.first[1:], size) - np.arange(len(item))
        starts = (left >= WINDOW) | (left == size[item])
        place, item, length = place[starts], item[starts], np.minimum(left, WINDOW)[starts]
        # Suffixes that begin with the same window are sought once, for all their items.
        keys = _keys(self.symbols, place, WINDOW, self.bits, length)
        order = np.lexsort((item, *keys[::-1]))
        new = np.zeros(len(order), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        window, item = np.cumsum(new) - 1, item[order]
        once = new.copy()
        once[1:] |= item[1:] != item[:-1]
        self.items, self.bounds = item[once], np.searchsorted(window[once], np.arange(int(new.sum()) + 1))
        self.at, self.length = place[order[new]], length[order[new]]

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in ``symbols`` where a window stands, and the window's number. No two windows
        of one length stand at one place, so there are at most ``WINDOW`` of them."""
        none = np.empty(0, np.int64)
        if not len(self.at):
            return none, none
        # Only suffixes that begin with as many benchmark words as the shortest window can match.
        known = np.cumsum(np.r_[0, symbols > 0])
        least = int(self.length.min())
        array = np.flatnonzero(known[least:] - known[:-least] == least)
        if not len(array):
            return none, none
        keys = _keys(symbols, array, WINDOW, self.bits)
        order = np.lexsort(keys[::-1])
        array, keys = array[order], [k[order] for k in keys]
        low = _bisect(keys, _keys(self.symbols, self.at, WINDOW, self.bits, self.length), False)
        high = _bisect(keys, _keys(self.symbols, self.at, WINDOW, self.bits, self.length, True), True)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        return array[np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + low[window]], window

    def items_of(self, windows: np.ndarray) -> np.ndarray:
        """Numbers of the items that hold any of the windows."""
        return np.unique(np.concatenate([self.items[:0], *(
            self.items[self.bounds[w]:self.bounds[w + 1]] for w in np.unique(windows))]))


def _runs(covered: np.ndarray) -> np.ndarray:
    """Start and stop of each run of true values."""
    return np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)


def _searcher(benchmark) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Benchmark = benchmark.value
        for part in text_parts(batches):
            words = read_words(part["text"], LETTER_WORDS)
            size = np.diff(words.first)
            text = np.repeat(np.arange(len(size)), size)
            symbols = np.zeros(len(text) + len(size) + 1, np.int64)
            if len(items.vocabulary):
                near = np.minimum(np.searchsorted(items.vocabulary, words.name), len(items.vocabulary) - 1)
                symbols[np.arange(len(text)) + text] = np.where(items.vocabulary[near] == words.name, near + 1, 0)
            place, window = items.matches(symbols)
            edge = (np.bincount(place, minlength=len(symbols) + 1)
                    - np.bincount(place + items.length[window], minlength=len(symbols) + 1))
            covered = np.cumsum(edge) > 0
            first = words.first + np.arange(len(size) + 1)
            owner = np.searchsorted(first, place, side="right") - 1
            order = np.argsort(owner, kind="stable")
            owner, window = owner[order], window[order]
            spans, ids, longest = (part[k].to_pylist() for k in ("spans", "item_ids", "longest_match"))
            for i in np.unique(owner).tolist():
                held = items.items_of(window[slice(*np.searchsorted(owner, [i, i + 1]))])
                ids[i] = sorted({*ids[i], *(items.item_ids[k] for k in held)} - {None})
                own = covered[first[i]:first[i + 1] - 1]
                for span in spans[i]:
                    own[span["start"]:span["stop"]] = True
                spans[i] = [{"start": a, "stop": b} for a, b in _runs(own).tolist()]
                ours = symbols[first[i]:first[i + 1]]
                ours = ours[(ours > 0) | (np.r_[0, ours[:-1]] > 0)]
                theirs = np.concatenate([items.symbols[items.first[k]:items.first[k + 1]] for k in held])
                longest[i] = max(longest[i], int(longest_runs(ours, theirs).max()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text"], pa.array(size), pa.array(spans, part["spans"].type),
                 pa.array(ids, pa.list_(pa.string())), pa.array(longest, pa.int64())],
                names=["doc_id", "text", "n_words", "spans", "item_ids", "longest_match"])
    return search


_SPANS = "array<struct<start: bigint, stop: bigint>>"
_FOUND = f"n_words bigint, spans {_SPANS}, item_ids array<string>, longest_match bigint"


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated, item_ids, longest_match, spans.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. ``n_hit`` counts document words inside a verbatim occurrence of ``WINDOW``
    consecutive words of a benchmark item (``item_id``, ``text``), or of a whole
    shorter item; ``item_ids`` lists those items as sorted strings and
    ``longest_match`` is the longest verbatim match in words. ``spans`` are the runs of
    hit words, by the numbers of their first word and the word after them. Null and empty texts
    have no words, and items without words match nothing; words of an item whose
    id is null count as hits, but it isn't listed. Repeated rows each get
    their own result. Other columns are ignored. An empty table gives no rows.

    The benchmark goes to the tasks in blocks of ``BLOCK_BYTES``; each further block
    takes another pass, which adds to the matches of the passes before.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string"), F.col("text").alias("text"))
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = docs.select("doc_id", "text", F.array().cast(_SPANS).alias("spans"),
                        F.array().cast("array<string>").alias("item_ids"), F.lit(0).cast("bigint").alias("longest_match"))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = spark.sparkContext.broadcast(
            Benchmark([r.item_id for r in rows], pa.array([r.text for r in rows], pa.string())))
        search = _searcher(items)
        if block + 1 < blocks:
            found = stored(map_texts(found, search, f"doc_id bigint, text string, {_FOUND}"), "matches")
    # The texts end here: they need not go back to Spark.
    found = map_texts(found, lambda batches: (x.drop_columns(["text"]) for x in search(batches)),
                      f"doc_id bigint, {_FOUND}")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x["stop"] - x["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        "item_ids", "longest_match", "spans")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each row of the whole ``documents`` table."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
