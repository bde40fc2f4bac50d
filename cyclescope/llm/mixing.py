"""A training mix in which every source has its share of words.

A source's share rarely is a whole number of passes over its documents. The last,
partial pass is fitted by length: how many documents of each length to take is a
subset-sum problem over a small table of lengths, solved by dynamic programming,
and only then are documents drawn.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.stored import stored
from cyclescope.operators.ordering import ordered_positions
from cyclescope.sources.tables import read_table

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a document may be taken.
REPEATS = 3
#: Words of a budget that are fitted exactly; what exceeds them is shared out over all lengths first.
FITTED = 1 << 16


def fit_budget(length: np.ndarray, count: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each ``length`` to take, out of ``count``, for ``budget`` words in total.

    All lengths give about the same part of their documents. The sum is as near to
    the budget as the lengths allow.
    """
    total = int(length @ count)
    if budget >= total:
        return count.copy()
    # Room for one of the longest documents stays open, or the sum might not come near.
    even = max(0, budget - min(FITTED, int(length.max())))
    taken = np.array([int(c) * even // total for c in count], np.int64)
    left = budget - int(length @ taken)
    # Rounding down left about one document of each length, which can still be many words.
    order = np.random.default_rng(seed).permutation(len(length))
    for i in order:
        if left <= FITTED:
            break
        if taken[i] < count[i] and length[i] <= left:
            taken[i] += 1
            left -= int(length[i])
    # Bit s of `sums` is set if the documents seen so far can add up to s words.
    free = [i for i in order if taken[i] < count[i]]
    limit = (1 << 2 * left + 1) - 1  # beyond that, taking nothing is nearer
    sums, steps = 1, []
    for i in free:
        spare, part = min(int(count[i] - taken[i]), limit.bit_length() // int(length[i])), 1
        while spare and not sums >> left & 1:
            part = min(part, spare)
            steps.append((i, part, sums))
            sums |= sums << part * int(length[i]) & limit
            spare, part = spare - part, 2 * part
    below = (sums & (1 << left + 1) - 1).bit_length() - 1
    above = sums >> left
    at = left + (above & -above).bit_length() - 1 if above else below
    at = below if left - below <= at - left or not above else at
    for i, part, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += part
            at -= part * int(length[i])
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with number, the source's place in order, and target, its words in the mix.

    The targets add up to all words there are. They are in proportion to the weights,
    except that none exceeds ``repeats`` times its source; what is over goes to the others.
    """
    rows = ordered_positions(sizes, [F.col("source").isNull(), F.col("source")], out="number")
    rows = stored(rows.withColumns({
        "weight": F.element_at(F.lit(list(weights)), (F.col("number") % len(weights) + 1).cast("int")),
        "most": F.col("source_size") * repeats}), "sources")
    full, each = F.lit(False), 0.0
    while True:
        # Each pass fills further sources, or is the last.
        sums = rows.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, F.col("most"))).alias("given"),
                        F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not sums.weight or (sums.words - (sums.given or 0)) / sums.weight == each:
            break
        each = (sums.words - (sums.given or 0)) / sums.weight
        full = F.col("most") <= F.col("weight") * each
    return rows.select("source", "source_size", "number", F.when(full, F.col("most").cast("double")).otherwise(
        F.col("weight") * F.lit(each)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts the text's words and ``taken`` those that the mix takes, in
    ``copies`` of the whole text. ``source_size`` and ``target`` are the words of all documents of the
    source, and those that the mix should take; see ``source_targets``. Sources rank by
    name, null last. The same documents and seed give the same mix.

    Null and empty texts have no words and are taken 0 times more or less. Repeated rows
    and ids are taken as documents of their own. Other columns are ignored. An empty
    table gives no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")
    docs = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    sources = stored(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats), "targets")
    docs = docs.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        total, target = int(lengths.source_size.iloc[0]), float(lengths.target.iloc[0])
        passes = int(target // total)
        extra = fit_budget(lengths["size"].to_numpy(), lengths["count"].to_numpy(), round(target - passes * total), seed)
        return lengths[["number", "size"]].assign(passes=passes, extra=extra)

    # A source's lengths, not its documents, go to one task.
    lengths = docs.where("size > 0").groupBy("number", "source_size", "target", "size").count()
    picks = stored(lengths.groupBy("number").applyInPandas(
        fit, "number bigint, size bigint, passes bigint, extra bigint"), "picks")
    placed = ordered_positions(docs, [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], keys=["number", "size"], out="place")
    copies = F.coalesce(F.col("passes") + (F.col("place") < F.col("extra")).cast("bigint"), F.lit(0))
    return placed.join(picks, ["number", "size"], "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(read_table(spark, data_dir, "documents"))
