"""Token sequences as length-delimited binary records, with an offset index.

Every data file holds one record after another: the payload's length (8 bytes),
a masked CRC-32 of the length (4), the payload, and a masked CRC-32 of the
payload (4), all little-endian. A payload is the document's id (8 bytes, signed),
the bytes per token id (1) and the token ids. A document without an id has 0 there,
and 128 added to the byte after it. Beside each data file lies an
index with the byte offset of every record, so that a reader can fetch records
in any order.

Files are numbered in ascending order of document id. They are written under a
name of their own and renamed when whole, so a repeated task replaces its file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a task remembers.
MAX_WORDS = 1_200_000
# Layouts: a payload's length and its sum, the sum after it, a payload's head.
_HEAD, _SUM, _PAYLOAD = "<QI", "<I", "<qB"
# Added to the bytes per token id if the document's id is null.
_NO_ID = 128


def masked_crc(data: bytes) -> int:
    """A CRC-32 turned and shifted, so that sums stored inside data stay distinct from sums of it."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class _WordIds(dict):
    """Packed ids of words between white space, which no token crosses."""

    def __init__(self, content: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: bytes) -> bytes:
        # The tokenizer splits letters from a mark after them, and folds case.
        text = word.decode()
        if text[-1:] in (".", ",") and text[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif "A" <= text[:1] <= "Z":
            ids = self[word[:1].lower() + word[1:]]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join([self[word] for word in text.split()])


@lru_cache(maxsize=2)
def _word_ids(content: str) -> _WordIds:
    return _WordIds(content)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; unknown kinds of storage raise an error."""
    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else "file://" + uri[5:])


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, text: str = "text") -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and write them in ascending
    order of ``doc_id`` to ``folder``, which must be new and on storage that all
    executors share.

    Returns one row per file: its number, name, records and token ids. A null
    text is empty. Null ids come first; rows with equal ids each get a record."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        end = np.array([end_id], words.kind).tobytes()
        store, path = _open(folder)
        own, offsets, tokens, number, at = f"{path}/_{uuid.uuid4().hex}", [], 0, None, 0
        data = None
        for batch in batches:
            for doc_id, value, part in zip(*(batch.column(i) for i in range(3))):
                if data is None:
                    number = part.as_py()
                    data = store.open_output_stream(own)
                ids = words.encode(value.as_py() or b"") + end
                head = (doc_id.as_py(), words.kind.itemsize) if doc_id.is_valid else (0, words.kind.itemsize + _NO_ID)
                payload = struct.pack(_PAYLOAD, *head) + ids
                size = struct.pack("<Q", len(payload))
                data.write(size + struct.pack(_SUM, masked_crc(size)) + payload + struct.pack(_SUM, masked_crc(payload)))
                offsets.append(at)
                at += len(size) + len(payload) + 8
                tokens += len(ids) // words.kind.itemsize
        if data is None:
            return
        data.close()
        name = f"part-{number:06d}"
        with store.open_output_stream(f"{own}.index") as index:
            index.write(np.array(offsets, "<u8").tobytes())
        store.move(f"{own}.index", f"{path}/{name}.index")
        store.move(own, f"{path}/{name}.records")
        yield pa.RecordBatch.from_pydict({"file": [number], "name": [name], "records": [len(offsets)],
                                          "tokens": [tokens]})

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (docs.select("doc_id", F.col(text).cast("binary").alias("text")).repartitionByRange(parts, "doc_id")
             .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
             .mapInArrow(write, "file long, name string, records long, tokens long").collect())
    return spark.createDataFrame(files, "file long, name string, records long, tokens long")


def read_records(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every record: the token ids as little-endian
    unsigned 32-bit integers, and how many ids stand before them in all files.
    A checksum that does not match raises an error."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")).collect()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{path}/{row['name']}.records") as data:
                    yield from _batches(data, row["start"])

    schema = "doc_id long, start long, ids binary"
    if not listed:
        return spark.createDataFrame([], schema)
    return (spark.createDataFrame(listed, "name string, start long").repartition(len(listed), "name")
            .mapInArrow(read, schema))


def _batches(data: pa.NativeFile, start: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The records of one file in batches of about ``size`` bytes."""
    rows: list[tuple[int, int, bytes]] = []
    held = 0
    while head := data.read(struct.calcsize(_HEAD)):
        length, crc = struct.unpack(_HEAD, head)
        payload = data.read(length) if crc == masked_crc(head[:8]) else b""
        if len(payload) != length or struct.unpack(_SUM, data.read(4))[0] != masked_crc(payload):
            raise ValueError("a record's checksum does not match")
        doc_id, width = struct.unpack_from(_PAYLOAD, payload)
        if width >= _NO_ID:
            doc_id, width = None, width - _NO_ID
        ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD)).astype("<u4")
        rows.append((doc_id, start, ids.tobytes()))
        start += len(ids)
        held += 4 * len(ids)
        if held > size:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
