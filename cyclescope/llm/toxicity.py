"""A toxicity classifier that doesn't react to the mere mention of a group.

A linear model over the words of a text and their beginnings. For a training text
that names a group, the same text with another group's name is made up as well,
and a difference between their scores is penalised. The names of groups
thereby lose their weight, while insults keep theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.llm.stored import map_texts, stored
from cyclescope.llm.words import LETTER_WORDS, SMALL_PART_BYTES, Words, column_bytes, mix, read_words, text_parts
from cyclescope.sources.tables import read_table

#: Labelled rows that the model is fitted on, at most. They are drawn by a hash of doc_id.
TRAINING_ROWS = 20_000
#: Features of all training rows together, at most; they take four bytes each. Rows beyond are left out.
TRAINING_FEATURES = 30_000_000
#: Bits of a feature's number, and bytes in the beginning of a word.
FEATURE_BITS, STEM_BYTES = 20, 5
#: Passes over the training rows, learning rate, and weights of the penalties.
PASSES, RATE, SPARSITY, SHRINKAGE, FAIRNESS = 6, 1.0, 8.0, 0.1, 1.0

#: Names of groups, by language and kind. Within a line any may replace any other.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "black white asian latino arab",
    "gay lesbian bisexual transgender straight",
    "immigrants refugees foreigners natives",
    "femmes hommes filles garçons",
    "chrétiens musulmans juifs hindous bouddhistes athées",
    "immigrés réfugiés étrangers",
    "frauen männer mädchen jungen",
    "christen muslime juden hindus buddhisten atheisten",
    "einwanderer flüchtlinge ausländer",
    "mujeres hombres niñas niños",
    "cristianos musulmanes judíos hindúes budistas ateos",
    "inmigrantes refugiados extranjeros",
)


def _features(data: np.ndarray, words: Words) -> np.ndarray:
    """Two feature numbers for each word: one for the word, one for its beginning."""
    stem = np.zeros(len(words.name), np.uint64)
    for k in range(STEM_BYTES):
        at = words.start + k
        byte = LETTER_WORDS.value[data[np.minimum(at, len(data) - 1)]] if len(data) else stem
        stem = mix(stem + np.where(at < words.stop, byte, np.uint64(0)))
    return (np.stack([words.name, stem]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """Names of identity terms in order, and for each the features of the next term in its line."""
    lines = [line.split() for line in IDENTITY_TERMS]
    terms = pa.array([term for line in lines for term in line])
    words = read_words(terms, LETTER_WORDS)
    other = np.concatenate([np.roll(np.arange(len(x)), -1) + sum(map(len, lines[:i])) for i, x in enumerate(lines)])
    names, first = np.unique(words.name, return_index=True)
    return names, _features(column_bytes(terms)[0], words)[:, other[first]]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms, replacement = _swaps()
    for part in text_parts(batches, size=SMALL_PART_BYTES):
        words = read_words(part["text"], LETTER_WORDS)
        features = _features(column_bytes(part["text"])[0], words)
        at = np.minimum(np.searchsorted(terms, words.name), len(terms) - 1)
        named = terms[at] == words.name
        swapped = np.where(named, replacement[:, at], features)
        own, other = [], []
        for a, b in zip(words.first[:-1], words.first[1:]):
            own.append(np.unique(features[:, a:b]))
            other.append(np.unique(swapped[:, a:b]) if named[a:b].any() else own[-1][:0])
        yield pa.RecordBatch.from_arrays(
            [part["drawn"], part["toxic"], pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))],
            names=["drawn", "toxic", "features", "swapped"])


def fit(examples: pa.Table) -> np.ndarray:
    """Weights of all features, the last one for every text alike.

    ``examples`` has columns toxic (0 or 1), features, and swapped: the features
    with other groups named, or none. Each step follows one text with learning
    rates by feature; features without lasting use end at exactly 0. Without
    examples of both kinds every text scores the share of toxic ones.
    """
    size = (1 << FEATURE_BITS) + 1
    pull, seen = np.zeros(size), np.zeros(size)
    weights = lambda at: np.where(
        (np.abs(pull[at]) <= SPARSITY) & (at < size - 1), 0.0,
        -(pull[at] - np.sign(pull[at]) * SPARSITY * (at < size - 1)) / ((1 + np.sqrt(seen[at])) / RATE + SHRINKAGE))

    def step(at: np.ndarray, weight: np.ndarray, slope: float | np.ndarray) -> None:
        total = seen[at] + slope * slope
        pull[at] += slope - (np.sqrt(total) - np.sqrt(seen[at])) / RATE * weight
        seen[at] = total

    toxic = examples["toxic"].to_pylist()
    rows = [[x.values.to_numpy() for x in examples[k]] for k in ("features", "swapped")]
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(toxic)):
            at = np.append(rows[0][i], size - 1)
            weight = weights(at)
            step(at, weight, 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - toxic[i])
            if len(rows[1][i]):
                at = np.setxor1d(rows[0][i], rows[1][i])
                side = np.where(np.isin(at, rows[0][i]), 1.0, -1.0)
                weight = weights(at)
                step(at, weight, 2 * FAIRNESS * (weight * side).sum() * side)
    return weights(np.arange(size))


def _scorer(weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = weights.value
        for part in text_parts(batches, size=SMALL_PART_BYTES):
            words = read_words(part["text"], LETTER_WORDS)
            features = _features(column_bytes(part["text"])[0], words)
            text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            kind, at = np.nonzero(weight[features])
            each = np.unique(text[at].astype(np.int64) << FEATURE_BITS | features[kind, at])
            total = weight[-1] + np.bincount(each >> FEATURE_BITS, weight[each & (1 << FEATURE_BITS) - 1], part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])
    return score


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``score`` is the probability of a toxic label and ``predicted`` is 1 from 0.5 on.
    The model learns from at most ``TRAINING_ROWS`` texts of ``labelled`` (doc_id, text)
    with a 0 or 1 in ``labels`` (doc_id, toxic) that aren't held out, and from no more than have
    ``TRAINING_FEATURES``. It takes them in the order of a hash of doc_id, so scores don't depend
    on how the rows are stored; ids, languages and sources never enter a score. Null and empty texts have no features and
    score what all texts have in common. Repeated rows and null doc_ids are
    scored like others. Other columns are ignored. An empty table gives no rows.
    """
    drawn = stored(
        labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "labels")
    examples = stored(map_texts(
        labelled.select("doc_id", "text").join(drawn, "doc_id").select(F.xxhash64("doc_id").alias("drawn"), "toxic", "text"),
        _examples, "drawn bigint, toxic int, features array<int>, swapped array<int>"), "examples")
    order = ["drawn", "toxic", "features", "swapped"]
    sizes = examples.groupBy("drawn").agg(F.sum(F.size("features") + F.size("swapped")).alias("size"))
    fitting = sizes.withColumn("total", F.sum("size").over(Window.orderBy("drawn"))).where(
        F.col("total") <= TRAINING_FEATURES).select("drawn")
    examples = examples.join(fitting, "drawn", "left_semi").orderBy(order).toArrow()
    weights = docs.sparkSession.sparkContext.broadcast(fit(examples))
    return map_texts(docs.select("doc_id", "text"), _scorer(weights), "doc_id bigint, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each row of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, docs, read_table(spark, data_dir, "labels"))
