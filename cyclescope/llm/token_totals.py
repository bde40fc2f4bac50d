"""Token counts of a growing corpus, kept up to date from its changes.

Totals are sums, so a change only adds to them: an insert its tokens, a delete
the same with a minus sign, a revision the old text's with a minus and the new
one's with a plus. No batch reads the corpus again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclescope.llm.stored import map_texts
from cyclescope.llm.tokens import encoder
from cyclescope.llm.words import text_parts

#: What each kind of change adds: +1 or -1 times the tokens of its text.
SIGNS = {"insert": 1, "update_postimage": 1, "delete": -1, "update_preimage": -1}


def _counter(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            own = encoder(tokenizer)
            _, bounds = own.encode(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["source"], part["lang"], part["sign"], pa.array(bounds[1:] - bounds[:-1]),
                 pa.repeat(own.sha256, part.num_rows)],
                names=["source", "lang", "sign", "tokens", "tokenizer"])
    return count


def _commit_file(spark: SparkSession, path: str, batch: int | str):
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/commits/{batch}")
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def commit_changes(changes: DataFrame, path: str, batch: int, tokenizer: str) -> bool:
    """Add one batch of changes to the totals under ``path``; False if it was there already.

    ``changes`` has change_type (a key of ``SIGNS``), source, lang and text: the deleted
    text for a delete, both texts for a revision. Null and empty texts have no
    tokens but count as documents; rows with another or no change_type add
    nothing; other columns are ignored. An empty batch is committed as well.

    The batch's sums go to a folder of their own, which the batch's commit file then
    names. The file appears with its content, by a rename, so a run that stops at any
    point counts not at all and can be repeated; an empty file counts as none. A batch has one file, so
    runs of it at the same time count once.
    """
    spark = changes.sparkSession
    store, commit = _commit_file(spark, path, batch)
    if store.exists(commit) and store.getFileStatus(commit).getLen():
        return False
    sign = F.coalesce(*[F.when(F.col("change_type") == kind, F.lit(x)) for kind, x in SIGNS.items()])
    attempt = uuid.uuid4().hex
    signed = changes.select("source", "lang", sign.alias("sign"), "text").where("sign IS NOT NULL")
    (map_texts(signed, _counter(tokenizer), "source string, lang string, sign int, tokens bigint, tokenizer string")
     .groupBy("source", "lang", "tokenizer")
     .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .write.parquet(f"{path.rstrip('/')}/sums/attempt={attempt}"))
    _, new = _commit_file(spark, path, f"_{attempt}")  # readers skip names that begin so
    out = store.create(new, False)
    out.write(attempt.encode())
    out.close()
    files, context = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    how = getattr(files, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE
    files.FileContext.getFileContext(store.getUri(), context).rename(
        store.makeQualified(new), store.makeQualified(commit), options)
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all committed batches.

    ``tokenizer`` is the SHA-256 of the tokenizer file's content, so counts of different
    versions never add up, whatever their files are called.
    Groups that changes have emptied are left out.
    """
    commits = spark.read.text(f"{path.rstrip('/')}/commits").select(F.col("value").alias("attempt"))
    sums = spark.read.schema(
        "source string, lang string, documents bigint, tokens bigint, tokenizer string, attempt string"
    ).parquet(f"{path.rstrip('/')}/sums")
    return sums.join(commits, "attempt", "left_semi").groupBy("source", "lang", "tokenizer").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0")
