"""Batches of token sequences of similar length: bucket boundaries that waste the least padding.

A batch is padded to its bucket's boundary. The boundaries come from dynamic
programming over the histogram of all sequence lengths, which finds the best
choice and not just a good one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.llm.records import END_ID, TOKENIZER
from cyclescope.llm.stored import map_texts, stored
from cyclescope.llm.tokens import encoder
from cyclescope.llm.words import text_parts
from cyclescope.sources.tables import read_table

#: Longest sequence in tokens; a longer document is cut into several.
CONTEXT = 8192
#: Buckets, and tokens in a batch with its padding.
BUCKETS, BATCH_TOKENS = 16, 1 << 19
#: Tokens, about, whose sequences one task numbers.
SLICE_TOKENS = 1 << 23
#: Bytes of text that a task encodes at a time; a longer text stands alone.
ENCODED_BYTES = 1 << 20


def _cutter(tokenizer: str, context: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, size=ENCODED_BYTES):
            ids, bounds = encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids.astype(np.int32), bounds[1:], END_ID)
            first = bounds + np.arange(len(bounds))
            size = np.diff(first)
            parts = -(-size // context)
            doc = np.repeat(np.arange(len(size)), parts)
            part = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = part * context
            cuts = np.r_[first[doc] + start, first[-1]].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(part, pa.int32()), pa.array(start),
                 pa.array(np.diff(cuts)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids))],
                names=["doc_id", "part", "start", "length", "ids"])
    return cut


def boundaries(histogram: Mapping[int, int], buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` boundaries with the least padding in total, rising.

    ``histogram`` counts sequences by length. The last boundary is the longest length.
    """
    length = np.array(sorted(histogram), np.float64)
    if not len(length):
        return []
    count = np.r_[0, np.cumsum([histogram[int(x)] for x in length])].astype(np.float64)
    # cost[j]: tokens with padding of the j shortest lengths, in the buckets so far.
    cost = np.r_[0, np.full(len(length), np.inf)]
    choices = []
    for _ in range(min(buckets, len(length))):
        new, choice = np.full(len(cost), np.inf), np.zeros(len(cost), np.int64)
        new[0] = 0
        for j in range(1, len(cost)):
            total = cost[:j] + (count[j] - count[:j]) * length[j - 1]
            choice[j] = total.argmin()
            new[j] = total[choice[j]]
        cost = new
        choices.append(choice)
    out, j = [], len(length)
    for choice in reversed(choices):
        if j:
            out.append(int(length[j - 1]))
            j = int(choice[j])
    return out[::-1]


def pack(docs: DataFrame, tokenizer: str | None = None, context: int = CONTEXT, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: doc_id, part, start, length, ids, bucket, batch, place.

    ``ids`` are the token ids of a document and ``END_ID``. Up to ``context`` of them are
    one sequence; a longer document is cut every ``context`` ids, so no token is
    lost: its parts joined in order are all its ids. ``bucket`` is the length that the
    sequence is padded to; sequences of one bucket and ``batch`` are trained together,
    at their ``place``. A batch holds as many as fit into ``batch_tokens``, one at least;
    only the last batch of a bucket may hold fewer.

    ``tokenizer`` is the path of a tokenizer file that every executor can read, by
    default ``TOKENIZER`` in the folder that TOKENIZER_DIR names. Null and empty texts
    are a lone ``END_ID``. Null and repeated doc_ids and repeated rows are packed like
    others. Other columns are ignored. An empty table gives no rows. Which
    batch a sequence is in also depends on how the table is split into files.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = stored(map_texts(
        docs.select("doc_id", "text"), _cutter(tokenizer, context),
        "doc_id bigint, part int, start bigint, length int, ids array<int>",
    ).withColumn("row", F.monotonically_increasing_id()), "sequences")
    histogram = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    limits = boundaries(histogram, buckets) or [context]
    bucket = F.element_at(F.filter(F.lit(limits), lambda limit: limit >= F.col("length")), 1)
    slices = 1 + sum(length * count for length, count in histogram.items()) // SLICE_TOKENS
    # Rows without an id, or with the same, are spread by their number.
    order = F.xxhash64("doc_id", "part", "row")
    rows = rows.select("*", bucket.alias("bucket"), order.alias("order"), F.pmod(order, F.lit(slices)).alias("slice"))
    # Sequences are numbered within slices; a slice starts where those before it end.
    cells = rows.groupBy("bucket", "slice").count().select("bucket", "slice", (F.sum("count").over(
        Window.partitionBy("bucket").orderBy("slice")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("order", "row")) - 1
    each = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return rows.withColumn("number", number).join(cells, ["bucket", "slice"]).withColumn(
        "number", F.col("number") + F.col("before")).select(
        "doc_id", "part", "start", "length", "ids", "bucket", F.floor(F.col("number") / each).alias("batch"),
        (F.col("number") % each).cast("int").alias("place"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids, bucket, batch and place of every sequence of the whole ``documents`` table."""
    return pack(read_table(spark, data_dir, "documents"))
