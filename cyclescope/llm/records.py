"""Token ids as length-delimited binary records, with an index for shuffled reads.

A record frames one document:

    8 bytes   length of the payload
    4 bytes   masked checksum of these 8 bytes
    payload   one byte with the bytes per id (2 or 4), then the ids
    4 bytes   masked checksum of the payload

Numbers are little-endian. A checksum is a CRC-32, rotated right by 15 bits
plus a constant, so that data which holds checksums itself is safe to check.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclescope.llm.stored import map_texts, stored
from cyclescope.llm.tokens import encoder
from cyclescope.llm.words import text_parts
from cyclescope.sources.tables import read_table, scratch_dir

#: The id that ends a document.
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
_INDEX = "doc_id bigint, file string, offset bigint, size bigint, first_token bigint, n_tokens bigint"


def _checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record holding unsigned 16- or 32-bit ids."""
    payload = bytes([ids.itemsize]) + ids.astype(ids.dtype.newbyteorder("<")).tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", _checksum(length)) + payload + struct.pack("<I", _checksum(payload))


def unframe(record: bytes) -> np.ndarray:
    """The ids of a record. Raises ValueError if a length or checksum is wrong."""
    payload = record[12:-4]
    if (len(record) < 17 or struct.unpack("<QI", record[:12]) != (len(payload), _checksum(record[:8]))
            or struct.unpack("<I", record[-4:])[0] != _checksum(payload)):
        raise ValueError("damaged record")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


def _writer(folder: str, tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        # A repeated task writes another file; the index names those of finished tasks.
        name = f"{uuid.uuid4().hex}.records"
        offset = token = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for part in text_parts(batches):
                ids, bounds = encoder(tokenizer).encode(part["text"])
                end = np.array([END_ID], ids.dtype)
                size = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    record = frame(np.concatenate([ids[a:b], end]))
                    out.write(record)
                    size.append(len(record))
                size, count = np.array(size, np.int64), np.diff(bounds) + 1
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.repeat(name, len(size)), pa.array(offset + np.cumsum(size) - size),
                     pa.array(size), pa.array(token + np.cumsum(count) - count), pa.array(count)],
                    names=["doc_id", "file", "offset", "size", "first_token", "n_tokens"])
                offset, token = offset + int(size.sum()), token + int(count.sum())
    return write


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            count, crc = [], []
            for file, offset, size in zip(*(batch[k].to_pylist() for k in ("file", "offset", "size"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                ids = unframe(source.read_at(size, offset))
                count.append(len(ids))
                crc.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(count, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def write_records(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the token ids of all documents, and return the index of the records.

    Files in ``folder``, which all executors share, hold the documents in ascending
    order of doc_id (null first). The index has a row per document: doc_id, file,
    offset and size of the record in bytes, start (ids of all documents before it)
    and n_tokens. Each document ends with ``END_ID``; null and empty texts are that
    id alone. Repeated rows each have a record. Other columns are ignored. An
    empty table gives no rows. ``tokenizer`` is the path of a tokenizer file that
    every executor can read.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = stored(map_texts(ordered, _writer(folder, tokenizer), _INDEX), "offsets")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("tokens"))
    before = files.select("file", (F.sum("tokens").over(
        Window.orderBy(F.col("first_id").asc_nulls_first())) - F.col("tokens")).alias("before"))
    return rows.join(before, "file").select(
        "doc_id", "file", "offset", "size", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of the records that ``index`` names, from
    the files themselves. The checksum covers the ids as unsigned 32-bit integers."""
    return index.select("doc_id", "file", "offset", "size", "start").repartition("file").sortWithinPartitions(
        "file", "offset").mapInArrow(_reader(folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def record_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as records and read it back.

    ``tokenizer`` defaults to ``TOKENIZER`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = scratch_dir(spark, "records")
    return read_records(write_records(read_table(spark, data_dir, "documents"), folder, tokenizer), folder)
