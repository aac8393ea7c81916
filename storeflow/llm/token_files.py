"""Token ids of whole corpora in compressed files that many tasks can read at once.

Ids are written with a range asymmetric numeral system (rANS). One table, counted over the whole
corpus and kept with the files, gives every id its share of the number range; frequent ids take few
bits. A file holds blocks that are decoded on their own. Inside a block, tokens are dealt over ``LANES``
interleaved coders, and every ``STEPS`` rows of tokens a checkpoint starts all coders afresh, so a
block's sections are encoded and decoded side by side in numpy, or one without the others. A
checksum over the encoded bytes tells a damaged block.

A folder of files has two Parquet tables:

* ``shares``: ``id, share``; all shares together are 2 to the power ``PRECISION``.
* ``blocks``: ``start`` (ids before the block), ``tokens, words`` (32-bit words, section by section),
  ``counts`` (words in each section), ``states`` (each section's coders), ``crc32``, and ``pieces``, the
  parts of documents that the block holds. Files and blocks are in the documents' order.
"""

from __future__ import annotations

import functools
import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import words
from storeflow.session import shared_dir

PRECISION = 20
LANES = 128
STEPS = 128
SECTION = LANES * STEPS
#: A block is closed once it holds so many tokens.
BLOCK = 8 * SECTION
#: Words whose ids a process remembers.
REMEMBERED = 1 << 20
MARKS = ".,!?;:$&%#*"
#: The least state of a coder between two tokens.
LOW = np.uint64(1 << 31)

PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])
PIECE_DDL = "doc_id:bigint,start:bigint,n_tokens:bigint,offset:bigint,length:bigint"


# ---------------------------------------------------------------- the code

class Shares:
    """Each id's part of the range 0 to 2**PRECISION, from ids in ascending order and their shares."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids = ids
        self.share = np.zeros(int(ids[-1]) + 1 if len(ids) else 1, np.uint64)
        self.first = self.share.copy()
        self.share[ids] = shares
        self.first[ids] = np.cumsum(shares) - shares
        self.id_at = np.repeat(ids, shares)


def shares_of(counts: np.ndarray) -> np.ndarray:
    """Shares in proportion to the counts, at least 1 each, with the sum 2**PRECISION."""
    if not len(counts):
        return counts.astype(np.int64)
    free = (1 << PRECISION) - len(counts)
    if free < 0:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    exact = counts / counts.sum() * free
    shares = 1 + exact.astype(np.int64)
    missing = (1 << PRECISION) - shares.sum()
    shares[np.argsort(np.floor(exact) - exact, kind="stable")[:missing]] += 1
    return shares


def encode(ids: np.ndarray, table: Shares) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, the number of words in each section, and the sections' coder states."""
    sections = -(-len(ids) // SECTION)
    share, first = np.full(sections * SECTION, 1 << PRECISION, np.uint64), np.zeros(sections * SECTION, np.uint64)
    # A share of the whole range leaves a coder as it is: the end of the last section costs nothing.
    share[:len(ids)], first[:len(ids)] = table.share[ids], table.first[ids]
    share, first = (v.reshape(sections, STEPS, LANES) for v in (share, first))
    state = np.full((sections, LANES), LOW)
    word, full = np.empty(share.shape, np.uint32), np.empty(share.shape, bool)
    for step in range(STEPS - 1, -1, -1):
        part = share[:, step]
        over = state >= part << np.uint64(63 - PRECISION)
        word[:, step], full[:, step] = state & np.uint64(0xFFFFFFFF), over
        state = np.where(over, state >> np.uint64(32), state)
        whole = state // part
        state = (whole << np.uint64(PRECISION)) + (state - whole * part) + first[:, step]
    return word[full], full.sum((1, 2)), state


def decode(word: np.ndarray, counts: np.ndarray, state: np.ndarray, table: Shares, tokens: int, sections: slice = slice(None)) -> np.ndarray:
    """The ids of a block of ``tokens`` ids, or of some of its sections."""
    place = (np.cumsum(counts) - counts)[sections, None]
    state = state[sections]
    found = np.empty((len(state), STEPS, LANES), table.id_at.dtype)
    word = np.append(word, np.uint32(0)).astype(np.uint64)
    for step in range(STEPS):
        slot = state & np.uint64((1 << PRECISION) - 1)
        ids = found[:, step] = table.id_at[slot]
        state = table.share[ids] * (state >> np.uint64(PRECISION)) + slot - table.first[ids]
        low = state < LOW
        read = np.cumsum(low, 1)
        # Past its last token a block has no more words; what is decoded there is cut off.
        following = word[np.minimum(place + read - 1, len(word) - 1)]
        state = np.where(low, state << np.uint64(32) | following, state)
        place = place + read[:, -1:]
    return found.reshape(-1)[:tokens - (sections.start or 0) * SECTION]


# ---------------------------------------------------------------- tokens

class Encoder:
    """Encodes texts word by word, for a tokenizer that drops white space and marks the ends of words.

    No token then spans two words, so each different word is encoded once. The ids of words are kept from
    text to text, as bytes of the array type ``kind``.
    """

    def __init__(self, definition: str, kind: str):
        self.tokenizer, self.kind, self.known = tokenizers.Tokenizer.from_str(definition), kind, {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.lowers = "Lowercase" in json.dumps(json.loads(definition)["normalizer"])
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def text(self, data: bytes) -> str:
        """A text as far in lower case as its ids don't depend on it, so that fewer words are different."""
        if self.lowers and b"\xcc" not in data:  # a combining mark may join a small letter only
            small = data.lower()
            if not any(token in small for token in self.added):
                data = small
        return data.decode()

    def __call__(self, texts: list[str]) -> list[bytes]:
        used, ends = [], [0]
        for text in texts:
            used += text.replace("\n", " ").split(" ")
            ends.append(len(used))
        found = list(map(self.known.get, used))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = {used[i] for i in missing}
        if len(self.known) + len(new) > REMEMBERED:
            # Frequent words are among those in use.
            self.known = {word: ids for word, ids in zip(used, found) if ids is not None}
        # Marks after letters are a word of their own.
        marked = {word: letters for word in new if (letters := word.rstrip(MARKS)) != word and letters.isalpha()}
        new.difference_update(marked)
        new.update(part for word, letters in marked.items() for part in (letters, word[len(letters):]) if part not in self.known)
        letters = [word for word in new if word.isalpha()]
        for i in range(0, len(letters), 64):
            self._encode_letters(letters[i:i + 64])
        self._encode([word for word in new if not word.isalpha()])
        for word, letters in marked.items():
            self.known[word] = self.known[letters] + self.known[word[len(letters):]]
        for i in missing:
            found[i] = self.known[used[i]]
        return [b"".join(found[a:b]) for a, b in zip(ends, ends[1:])]

    def _encode(self, found: list[str]) -> None:
        ids = self.tokenizer.encode_batch_fast(found, add_special_tokens=False)
        self.known.update(zip(found, (array(self.kind, i.ids).tobytes() for i in ids)))

    def _encode_letters(self, found: list[str]) -> None:
        """Encode words as one text, if each of them has one marked end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(found)], add_special_tokens=False)[0].ids, self.kind)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(found) or ends[-1] != len(ids):
            return self._encode(found)
        data, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
        self.known.update(zip(found, (data[a:b] for a, b in zip([0, *ends], ends))))


@functools.lru_cache(maxsize=2)
def _encoder(definition: str, kind: str) -> Encoder:
    return Encoder(definition, kind)


def _tokenize(documents: DataFrame, definition: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id, ids`` in ascending order of the document ids; each task's documents follow those of
    the task before it."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value, kind), array(kind, [end_id]).tobytes()
        for part in parts:
            for first, text, offsets in words.text_runs(part["text"]):
                texts = [encoder.text(text[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                ids = [found + end for found in encoder(texts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"].slice(first, len(ids)), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(read, "doc_id bigint, ids binary")


def _count(parts: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for part in parts:
        for ids in part["ids"]:
            found = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


# ---------------------------------------------------------------- files

def write(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Write the ids of all ``documents`` (``doc_id, text``) below a new ``folder``.

    The tokenizer must drop white space, as those with marked word ends do. Documents come in ascending
    order of their ids, null first, each followed by ``end_id``; a null or empty text is that id alone.
    Rows with equal ids are separate documents, ordered by their texts.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    kind = "H" if max(tokenizers.Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
    tokenized = _tokenize(documents, definition, end_id, kind).checkpoint()
    # One row for each id of the vocabulary, and one for each task.
    counts = tokenized.select("ids").mapInArrow(lambda parts: _count(parts, kind), "id bigint, n bigint").groupBy("id").agg(
        F.sum("n").alias("n")).orderBy("id").toArrow()
    sizes = tokenized.groupBy(F.spark_partition_id().alias("task")).agg(F.sum(F.octet_length("ids")).alias("n")).orderBy("task").collect()
    ids, shares = counts["id"].to_numpy(), shares_of(counts["n"].to_numpy())
    spark.createDataFrame(pa.table({"id": ids, "share": shares})).coalesce(1).write.parquet(f"{folder}/shares")
    width, before, starts = array(kind).itemsize, 0, {}
    for row in sizes:
        starts[row.task] = before
        before += row.n // width
    shared = spark.sparkContext.broadcast((Shares(ids, shares), starts))

    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts = shared.value
        at, held, size, pieces = starts.get(TaskContext.get().partitionId(), 0), [], 0, []
        for part in parts:
            for doc, ids in zip(part["doc_id"].to_pylist(), part["ids"]):
                ids, offset, start = np.frombuffer(ids.as_buffer(), kind), 0, at
                while offset < len(ids):
                    piece = ids[offset:offset + BLOCK - size]
                    held.append(piece)
                    pieces.append((doc, start, len(ids), offset, len(piece)))
                    offset, size, at = offset + len(piece), size + len(piece), at + len(piece)
                    if size == BLOCK:
                        yield _block(at - size, np.concatenate(held), pieces, table)
                        held, size, pieces = [], 0, []
        if size:
            yield _block(at - size, np.concatenate(held), pieces, table)

    schema = f"start bigint, tokens bigint, words binary, counts binary, states binary, crc32 bigint, pieces array<struct<{PIECE_DDL}>>"
    tokenized.mapInArrow(blocks, schema).write.parquet(f"{folder}/blocks")


def _block(start: int, ids: np.ndarray, pieces: list[tuple], table: Shares) -> pa.RecordBatch:
    word, counts, state = encode(ids, table)
    data = [word.astype("<u4").tobytes(), counts.astype("<u4").tobytes(), state.astype("<u8").tobytes()]
    listed = pa.array([[dict(zip((f.name for f in PIECE), piece)) for piece in pieces]], pa.list_(PIECE))
    columns = [pa.array([start]), pa.array([len(ids)]), *(pa.array([d], pa.binary()) for d in data), pa.array([zlib.crc32(b"".join(data))]), listed]
    return pa.RecordBatch.from_arrays(columns, names=["start", "tokens", "words", "counts", "states", "crc32", "pieces"])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start`` (ids of all documents before it), ``n_tokens, offset`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian 32-bit numbers) of every piece of a document.

    A document is in several pieces where blocks end inside it. A damaged block fails the job.
    """
    rows = spark.read.parquet(f"{folder}/shares").orderBy("id").toArrow()  # at most the vocabulary
    shared = spark.sparkContext.broadcast(Shares(rows["id"].to_numpy(), rows["share"].to_numpy()))

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for block in part.to_pylist():
                data = [block["words"], block["counts"], block["states"]]
                if zlib.crc32(b"".join(data)) != block["crc32"]:
                    raise ValueError(f"damaged block of token ids at {block['start']}")
                word, counts, state = (np.frombuffer(d, k) for d, k in zip(data, ("<u4", "<u4", "<u8")))
                ids = decode(word, counts.astype(np.int64), state.reshape(-1, LANES), shared.value, block["tokens"]).astype("<u4")
                ends = np.cumsum([0, *(p["length"] for p in block["pieces"])])
                found = pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                listed = pa.array(block["pieces"], PIECE)
                yield pa.RecordBatch.from_arrays([*listed.flatten(), found], names=[*(f.name for f in PIECE), "ids"])

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(pieces, PIECE_DDL.replace(":", " ") + ",ids binary")


# ---------------------------------------------------------------- checksums

def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo that of CRC-32; the highest bit is the constant term."""
    product = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
    return product


def joined_crc32(first: int, second: int, size: int) -> int:
    """CRC-32 of two byte strings one after the other, from theirs and the second one's size."""
    shift, power = 1 << 31, 1 << 23  # 1, and x to the power 8
    while size:
        if size & 1:
            shift = _times(power, shift)
        power, size = _times(power, power), size >> 1
    return _times(shift, first) ^ second


def checksums(pieces: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document. Pieces are summed up where they are
    decoded; only the sums of documents in several pieces are put together."""
    shared_dir(pieces.sparkSession)
    summed = pieces.select("doc_id", "start", "n_tokens", "offset", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in parts:
            whole = []
            for row in part.to_pylist():
                total = joined_crc32(total, row["ids_crc32"], 4 * row["length"]) if row["offset"] else row["ids_crc32"]
                if row["offset"] + row["length"] == row["n_tokens"]:
                    whole.append({**row, "ids_crc32": total})
            yield pa.RecordBatch.from_pylist(whole, part.schema)

    cut = summed.filter("length < n_tokens").repartition("start").sortWithinPartitions("start", "offset").mapInArrow(join, summed.schema)
    return summed.filter("length = n_tokens").unionByName(cut).select("doc_id", "start", "n_tokens", "ids_crc32")
