"""Token files: equal-length sequences in Arrow stream files.

The ids of all documents, each with an end id, form one stream in ascending
``doc_id`` order, cut into sequences of equal length.  A file holds one range of
documents.  Its record batches have three columns of fixed-size lists: ``ids``
(16 bits each, which vocabularies of up to 65,536 tokens fit), ``mask`` (false for
padding) and ``last`` (true for the last token of a document).  All batches but the
last have the same number of sequences and so the same size in bytes, which
lets a reader map a file into memory and reach any sequence without copying.

Null texts count as empty and hold the end id alone.  Rows with a null
``doc_id`` come first; rows with equal ids follow each other in order of text.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm.tokens import process_encoder
from screenwise.session import ship_library, work_root, written

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 0


def file_schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length)), ("last", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Appends documents to one token file, holding one batch in memory."""

    def __init__(self, sink, length: int = SEQUENCE_LENGTH):
        self.length, self.schema = length, file_schema(length)
        self._stream = pa.ipc.new_stream(sink, self.schema)
        self._room = length * BATCH_SEQUENCES
        self._parts: list[tuple[np.ndarray, ...]] = []
        self._waiting = 0

    def append(self, ids: np.ndarray) -> None:
        if ids.max() >= 2**16:
            raise ValueError("token ids need 16 bits at most")
        last = np.zeros(len(ids), dtype=bool)
        last[-1] = True
        self._add(ids.astype(np.uint16), np.ones(len(ids), dtype=bool), last)
        if self._waiting >= self._room:
            self._flush(self._waiting // self._room * self._room)

    def _add(self, *part: np.ndarray) -> None:
        self._parts.append(part)
        self._waiting += len(part[0])

    def _flush(self, size: int) -> None:
        columns = [np.concatenate(c) for c in zip(*self._parts, strict=True)]
        for at in range(0, size, self._room):
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(c[at : min(at + self._room, size)]), self.length) for c in columns]
            self._stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self._parts, self._waiting = [tuple(c[size:] for c in columns)], len(columns[0]) - size

    def close(self) -> None:
        if short := -self._waiting % self.length:
            self._add(np.zeros(short, np.uint16), np.zeros(short, dtype=bool), np.zeros(short, dtype=bool))
        if self._waiting:
            self._flush(self._waiting)
        self._stream.close()


class SequenceFile:
    """Random access to the sequences of one token file in a buffer or memory map."""

    def __init__(self, buffer: pa.Buffer):
        self._buffer = buffer
        reader = pa.BufferReader(buffer)
        self._schema = pa.ipc.read_schema(reader)
        self._start = reader.tell()
        first = pa.ipc.read_message(reader)
        self._step = reader.tell() - self._start if first is not None else 0

    @classmethod
    def open(cls, path: str) -> SequenceFile:
        return cls(pa.memory_map(path).read_buffer())

    def sequence(self, k: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of sequence ``k``, as views of the file."""
        batch, row = divmod(k, BATCH_SEQUENCES)
        message = pa.ipc.read_message(pa.BufferReader(self._buffer.slice(self._start + batch * self._step)))
        part = pa.ipc.read_record_batch(message, self._schema)
        length = part.schema.field("ids").type.list_size
        return part.column(0).values.slice(row * length, length), part.column(1).values.slice(row * length, length)


def write_token_files(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write all documents below the shared work folder.

    Returns one row per file: ``path``, ``first_id`` and the ``doc_ids`` in order.
    Each attempt of a task writes a file of its own, and only files of tasks that
    ended well are listed, so a lost executor leaves no half-written file behind
    in the result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = f"{work_root(spark)}/token-files-{uuid.uuid4().hex}"
    kind = dict(docs.dtypes)["doc_id"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, doc_ids = process_encoder(tokenizer), None, []
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                if writer is None:
                    store, place = fs.FileSystem.from_uri(folder)
                    store.create_dir(place)
                    path = f"{place}/{uuid.uuid4().hex}.arrows"
                    sink = store.open_output_stream(path)
                    writer = SequenceWriter(sink, length)
                for ids in encoder.encode(part.column(1).to_pylist()):
                    writer.append(np.frombuffer(ids + end, dtype="<u4"))
                doc_ids.append(part.column(0))
        if writer is not None:
            writer.close()
            sink.close()
            ids = pa.chunked_array(doc_ids).combine_chunks()
            lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            name = f"{folder}/{path.rpartition('/')[2]}"
            yield pa.RecordBatch.from_arrays([pa.array([name]), ids.slice(0, 1), lists], ["path", "first_id", "doc_ids"])

    parts = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(parts.mapInArrow(write, f"path string, first_id {kind}, doc_ids array<{kind}>"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold: per document ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``."""
    ship_library(files.sparkSession)
    kind = dict(files.dtypes)["first_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, doc_ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums, sizes, crc, size = [], [], 0, 0
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place) as source, pa.ipc.open_stream(source) as stream:
                    for part in stream:
                        ids, mask, last = (c.values.to_numpy(zero_copy_only=False) for c in part.columns)
                        ids = ids[mask].astype("<u4")
                        at = 0
                        for stop in (np.flatnonzero(last) + 1).tolist():
                            sums.append(zlib.crc32(ids[at:stop], crc))
                            sizes.append(size + stop - at)
                            at, crc, size = stop, 0, 0
                        crc, size = zlib.crc32(ids[at:], crc), size + len(ids) - at
                starts = np.cumsum([0, *sizes[:-1]])
                columns = [pa.array([path] * len(sizes)), doc_ids.values, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "doc_ids").repartition(max(1, files.count()), "path")
    found = spread.mapInArrow(read, f"path string, doc_id {kind}, start long, n_tokens long, ids_crc32 long")
    found = written(found, "token-file-documents")
    # One row per file; their order is that of their first documents.
    totals = {r["path"]: r["n"] for r in found.groupBy("path").agg(F.sum("n_tokens").alias("n")).collect()}
    order = [r["path"] for r in files.orderBy(F.col("first_id").asc_nulls_first()).select("path").collect()]
    before, offsets = 0, []
    for path in order:
        offsets.append((path, before))
        before += totals.get(path, 0)
    offset = files.sparkSession.createDataFrame(offsets, "path string, before long")
    return found.join(F.broadcast(offset), "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
