"""Packing token streams into training windows of a fixed length, in bounded space.

Each task reads its documents once and keeps a fixed number of open windows. A document's full
windows leave at once; its remainder goes into the open window that it fills best. When it fits
none, the fullest window is topped up with the remainder's head and leaves, and the rest opens a
window in its place. The windows still open at the end of every task are finally merged: their
pieces are packed end to end, a bounded number of tasks' windows at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.tokenizer import encoding, read_ranks
from storeflow.session import shared_dir

OPEN_WINDOWS = 32
#: Open windows of so many tasks are merged by one task.
MERGED_TASKS = 256
#: Pieces handed to Spark at a time.
BATCH = 4096

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
                    ("task", pa.int64())])


class Piece:
    """Tokens ``start`` to ``start + length`` of a document."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc: int | None, start: int, ids: np.ndarray, total: int):
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:at], self.total),
                Piece(self.doc, self.start + at, self.ids[at:], self.total))


class Packer:
    """Packs pieces into windows; ``full`` gets every finished window as a list of pieces."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.limit = window, open_windows
        self.open: list[list[Piece]] = []
        self.room: list[int] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.window:
            head, piece = piece.split(self.window)
            yield [head]
        size = len(piece.ids)
        if not size:
            return
        fits = [(room, i) for i, room in enumerate(self.room) if room >= size]
        if fits:
            room, i = min(fits)
            self.open[i].append(piece)
            self.room[i] = room - size
            if room == size:
                yield self._close(i)
        elif len(self.open) < self.limit:
            self.open.append([piece])
            self.room.append(self.window - size)
        else:
            i = self.room.index(min(self.room))
            head, rest = piece.split(self.room[i])
            self.open[i].append(head)
            yield self._close(i)
            self.open.append([rest])
            self.room.append(self.window - len(rest.ids))

    def _close(self, i: int) -> list[Piece]:
        self.room.pop(i)
        return self.open.pop(i)


def pack(documents: DataFrame, ranks_path: str, window: int = 1024, open_windows: int = OPEN_WINDOWS,
         end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenize ``documents`` (``doc_id, text``) and pack all tokens into sequences of ``window``.

    Every document ends with ``end_id``, so a null or empty text is that one token. The end-of-text token's
    name in a text is that token. Returns a row
    for each piece of a document: ``doc_id, start`` (the document's tokens before it), ``length,
    ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens, sequence_id, offset``
    (its place in the sequence) and ``ids`` (those numbers; null unless ``keep_ids``). Each token
    lies in exactly one piece; only the last sequence of every merging task is shorter than the
    window. Rows with equal ids are packed as separate documents.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary, task bigint"

    def tokenized(parts: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = encoding(ranks.value)
        for part in parts:
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"]):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                yield Piece(doc, 0, ids, len(ids))

    def fill(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = Packer(window, open_windows), TaskContext.get().partitionId()
        done = (closed for piece in tokenized(parts) for closed in packer.add(piece))
        yield from _batches(done, task << 40, task, keep_ids, None)
        yield from _batches(iter(packer.open), 0, task, True, -1)

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, 1)
        pieces = (Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]) for part in parts for r in part.to_pylist())
        done = (closed for piece in pieces for closed in packer.add(piece))
        first = (1 << 62) + (TaskContext.get().partitionId() << 40)
        yield from _batches((w for windows in (done, packer.open) for w in windows), first, 0, keep_ids, None)

    filled = documents.select("doc_id", "text").mapInArrow(fill, schema).checkpoint()
    open_ones = filled.filter("sequence_id = -1")
    tasks = max(1, -(-filled.rdd.getNumPartitions() // MERGED_TASKS))
    merged = (open_ones.repartitionByRange(tasks, "task").sortWithinPartitions("task", "doc_id", "start", "ids_crc32")
              .mapInArrow(merge, schema))
    return filled.filter("sequence_id != -1").unionByName(merged).drop("task")


def _batches(windows: Iterator[list[Piece]], first: int, task: int, keep_ids: bool, number: int | None) -> Iterator[pa.RecordBatch]:
    """Rows for the pieces of each window; the windows are numbered from ``first`` on, or all get
    ``number``."""
    rows: list[tuple] = []
    for n, pieces in enumerate(windows, first):
        offset = 0
        for piece in pieces:
            ids = piece.ids.tobytes()
            rows.append((piece.doc, piece.start, len(piece.ids), zlib.crc32(ids), piece.total, n if number is None else number,
                         offset, ids if keep_ids else None, task))
            offset += len(piece.ids)
        if len(rows) >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
