"""Token ids of a corpus in binary files, in ascending ``doc_id`` order.

A file holds the ids of whole documents as Simple-8b words, followed by

* the first word of each block of 1,024 ids, and the number of words (int64),
* values too wide for a word (uint64),
* ``doc_id`` and number of ids of each document (int64 pairs),
* a footer of five int64: numbers of words, blocks, wide values, documents, ids.

Files are named by the tasks that finish, in a table that ``write_token_files``
returns; what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm import simple8b
from tallyloom.llm.bpe import LibraryEncoder, worker_encoder
from tallyloom.llm.common import as_batch, flat_map_rows, text_bytes, write_table
from tallyloom.session import arrow_uri, fresh_dir

IDS_PER_FILE = 64 << 20
IDS_PER_PACK = 512 * simple8b.BLOCK
FOOTER = 5 * 8
NO_DOC_ID = np.iinfo(np.int64).min


class TokenFile:
    """One file while it is written."""

    def __init__(self, filesystem, folder: str, name: str):
        self.name, self.out = name, filesystem.open_output_stream(f"{folder}/{name}")
        self.waiting, self.n_waiting, self.n_words, self.n_ids = [], 0, 0, 0
        self.offsets, self.escapes, self.n_escapes, self.docs = [], [], 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((NO_DOC_ID if doc_id is None else doc_id, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= IDS_PER_PACK:
            self.write_blocks(self.n_waiting - self.n_waiting % simple8b.BLOCK)

    def write_blocks(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint64)
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count
        words, offsets, escapes = simple8b.pack(ids[:count].astype(np.uint64))
        words[words < simple8b.ESCAPE_FROM] += np.uint64(self.n_escapes)
        self.out.write(words.astype("<u8").tobytes())
        self.offsets.append(offsets[:-1] + self.n_words)
        self.escapes.append(escapes)
        self.n_escapes += len(escapes)
        self.n_words += len(words)

    def close(self) -> None:
        self.write_blocks(self.n_waiting)
        offsets = np.concatenate([*self.offsets, [self.n_words]])
        for part, kind in (
            (offsets, "<i8"),
            (np.concatenate(self.escapes), "<u8"),
            (np.array(self.docs, np.int64), "<i8"),
            (np.array([self.n_words, len(offsets) - 1, self.n_escapes, len(self.docs), self.n_ids]), "<i8"),
        ):
            self.out.write(part.astype(kind).tobytes())
        self.out.close()


def write_token_files(docs: DataFrame, specification: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text with a tokenizers JSON specification and write the ids.

    ``end_id`` closes each document; a null or empty text has only that.
    Returns one row per file, ``file_no, path, n_docs, n_ids, start``, where
    ``start`` counts the ids in all files before it.  Rows without ``doc_id``
    come first; rows with equal ids follow each other in any order.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(specification)
    target = arrow_uri(spark, folder or fresh_dir(spark, "token_files"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        encoder = worker_encoder(LibraryEncoder, shared.value)
        filesystem, root = fs.FileSystem.from_uri(target)
        filesystem.create_dir(root, recursive=True)
        part, end = TaskContext.get().partitionId(), np.array([end_id], np.uint32)
        file, done = None, []

        def finish() -> None:
            done.append((part, len(done), f"{target}/{file.name}", len(file.docs), file.n_ids))
            file.close()

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                if file is None:
                    file = TokenFile(filesystem, root, f"{part:06d}-{uuid.uuid4().hex}.s8b")
                ids = np.frombuffer(encoder.encode(text.as_py()), np.uint32)
                file.add(doc_id.as_py(), np.concatenate([ids, end]))
                if file.n_ids >= IDS_PER_FILE:
                    finish()
                    file = None
        if file is not None:
            finish()
        if done:
            yield as_batch(done, schema)

    schema = pa.schema(
        [("part", pa.int32()), ("piece", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]
    )
    rows = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    files = write_table(
        rows.repartitionByRange(F.col("doc_id"))
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "part int, piece int, path string, n_docs long, n_ids long"),
        "token_file_list",
    )
    # One row per file of 64 million ids or per partition.
    order = Window.orderBy("part", "piece")
    before = F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return files.select(
        F.row_number().over(order).alias("file_no"), "path", "n_docs", "n_ids", F.coalesce(before, F.lit(0)).alias("start")
    )


def read_documents(source) -> Iterator[tuple[int | None, np.ndarray, bool]]:
    """``doc_id, ids, last`` of each document in an open file, long ones in several pieces."""
    size = source.size()

    def read(at: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(source.read_at(count * 8, at), kind)

    n_words, n_blocks, n_escapes, n_docs, _ = (int(x) for x in read(size - FOOTER, 5, "<i8"))
    at = n_words * 8
    offsets = read(at, n_blocks + 1, "<i8")
    escapes = read(at + (n_blocks + 1) * 8, n_escapes, "<u8")
    docs = read(at + (n_blocks + 1 + n_escapes) * 8, 2 * n_docs, "<i8").reshape(-1, 2)
    step = IDS_PER_PACK // simple8b.BLOCK
    ids, block = np.zeros(0, np.uint64), 0
    for doc_id, left in docs.tolist():
        doc_id = None if doc_id == NO_DOC_ID else doc_id
        while left > len(ids):
            if len(ids):
                yield doc_id, ids, False
            left -= len(ids)
            until = min(block + step, n_blocks)
            words = read(int(offsets[block]) * 8, int(offsets[until] - offsets[block]), "<u8")
            ids, block = simple8b.unpack(words, escapes), until
        yield doc_id, ids[:left], True
        ids = ids[left:]


def token_file_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in written files.

    ``start`` is its position in the ids of all files; ``ids_crc32`` is over
    its ids as little-endian unsigned 32-bit integers.
    """

    def make():
        from pyarrow import fs

        def documents(uri: str, start: int):
            filesystem, path = fs.FileSystem.from_uri(uri)
            crc, count = 0, 0
            with filesystem.open_input_file(path) as source:
                for doc_id, ids, last in read_documents(source):
                    crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    count += len(ids)
                    if last:
                        yield doc_id, start, count, crc
                        start, crc, count = start + count, 0, 0

        return documents

    # A number of partitions of its own: by their few bytes, all files would go to one task.
    each_file = files.select("path", "start").repartitionByRange(max(1, files.count()), "start")
    return flat_map_rows(each_file, make, "doc_id long, start long, n_tokens long, ids_crc32 long")
