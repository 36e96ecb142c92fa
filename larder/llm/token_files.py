"""Token files: documents' ids in the fewest bits, open to random access.

A file holds, in this order (all numbers little-endian):

* blocks of ``BLOCK`` ids, each packed with the vocabulary's bits per id and
  so of one size, but for the last, which is shorter;
* a table with a row per document: its id and where its tokens start, as two
  64-bit integers;
* a footer of six 64-bit integers: ``MAGIC``, bits per id, ids in a block,
  number of ids, number of documents, and where the document table starts.

Files are written by Spark's tasks through Arrow's file systems straight to a
folder that all machines share. A file appears under its own name only when it
is complete, so a task that is repeated leaves the same files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bit_packing import GROUP, bits_for, pack, unpack
from larder.llm.tokens import read_definition, text_encoder

MAGIC = 0x31304B4350534449
BLOCK = 1 << 16
FOOTER = 6 * 8
AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 256


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder as Spark names it, and the path in it.

    Works for local folders and what Arrow can open: ``hdfs``, ``s3`` (also as
    ``s3a`` and ``s3n``, which Spark calls it), ``gs`` and ``abfs``.
    """
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    if "://" in folder:
        return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))
    return fs.LocalFileSystem(), folder


class TokenFileWriter:
    def __init__(self, stream, vocabulary: int):
        self._stream, self._bits = stream, bits_for(vocabulary)
        self._rest = np.zeros(0, np.uint32)
        self._docs: list[np.ndarray] = []
        self.tokens = 0

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        starts = self.tokens + np.cumsum(sizes) - sizes
        self._docs.append(np.stack([doc_ids, starts], axis=1).astype("<i8"))
        self.tokens += len(ids)
        line = np.concatenate([self._rest, ids])
        whole = len(line) // BLOCK * BLOCK
        self._stream.write(pack(line[:whole], self._bits).astype("<u8").tobytes())
        self._rest = line[whole:]

    def close(self) -> int:
        """Finish the file; the number of its documents."""
        self._stream.write(pack(self._rest, self._bits).astype("<u8").tobytes())
        table = self._stream.tell()
        docs = np.concatenate(self._docs) if self._docs else np.zeros((0, 2), "<i8")
        self._stream.write(docs.tobytes())
        self._stream.write(np.array([MAGIC, self._bits, BLOCK, self.tokens, len(docs), table], "<i8").tobytes())
        self._stream.close()
        return len(docs)


class TokenFile:
    """Reads documents or any range of ids without reading the rest."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self._file = filesystem.open_input_file(path)
        size = self._file.size()
        magic, self._bits, self._block, self.tokens, n_docs, table = np.frombuffer(
            self._file.read_at(FOOTER, size - FOOTER), "<i8"
        ).tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        docs = np.frombuffer(self._file.read_at(n_docs * 16, table), "<i8").reshape(-1, 2)
        self.doc_ids, self.starts = docs[:, 0], docs[:, 1]
        self.sizes = np.diff(self.starts, append=self.tokens)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``; reads only the groups that hold them."""
        first, last = start // GROUP, -(-stop // GROUP)
        group = self._bits * 8  # bytes; blocks are whole groups, so groups lie in a row
        data = self._file.read_at((last - first) * group, first * group)
        return unpack(np.frombuffer(data, "<u8"), self._bits)[start - first * GROUP : stop - first * GROUP]

    def block(self, number: int) -> np.ndarray:
        return self.ids(number * self._block, min(self.tokens, (number + 1) * self._block))

    def document(self, row: int) -> np.ndarray:
        return self.ids(int(self.starts[row]), int(self.starts[row] + self.sizes[row]))

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, key: str = "doc_id") -> DataFrame:
    """Encode every text and write it, in ascending ``key`` order over all files.

    ``end`` is set after each document. Returns the files in order: ``part``,
    ``path``, ``n_docs``, ``n_tokens`` and ``start``, the number of ids in
    files before it. A null text is a document of the end id alone; documents
    with one key stand next to each other. An empty table gives no file.
    """
    spark, definition = docs.sparkSession, read_definition(tokenizer)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        filesystem, root = open_folder(folder)
        part = TaskContext.get().partitionId()
        path, attempt = f"{root}/part-{part:06d}.ids", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        writer = None
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                if writer is None:
                    filesystem.create_dir(root, recursive=True)
                    writer = TokenFileWriter(filesystem.open_output_stream(attempt), encoder.vocabulary)
                some = batch.slice(start, TEXTS_AT_ONCE)
                ids, sizes = encoder.encode(some.column(1).to_pylist(), end)
                keys = some.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
                writer.add(keys, sizes, ids)
        if writer is not None:
            n_docs = writer.close()
            filesystem.move(attempt, path)
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [writer.tokens]})

    written = rows.mapInArrow(write, "part long, path string, n_docs long, n_tokens long")
    files, start = [], 0
    for row in sorted(written.collect()):  # one row per file
        files.append((*row, start))
        start += row.n_tokens
    return spark.createDataFrame(files, "part long, path string, n_docs long, n_tokens long, start long")


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """A row per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` counts the ids of all documents before it in all files.
    ``token_ids`` are unsigned 32-bit little-endian integers.
    """
    schema = "doc_id long, start long, n_tokens long, token_ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(filesystem, row["path"])
                first = 0
                while first < len(file.doc_ids):
                    # as many documents as fit, one at least
                    last = max(first + 1, int(np.searchsorted(file.starts, file.starts[first] + AT_ONCE)))
                    begin = file.starts[first]
                    data = file.ids(int(begin), int(file.starts[last - 1] + file.sizes[last - 1])).astype("<u4").tobytes()
                    at = np.concatenate([file.starts[first:last] - begin, [len(data) // 4]]) * 4
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.doc_ids[first:last]),
                            pa.array(file.starts[first:last] + row["start"]),
                            pa.array(file.sizes[first:last]),
                            pa.array([data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "token_ids"],
                    )
                    first = last
                file.close()

    parts = max(1, files.count())
    return files.select("path", "start").repartition(parts).mapInArrow(read, schema)
