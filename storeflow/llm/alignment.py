"""Alignment of two tokenizers over the same texts.

Where a token of either tokenizer ends together with one of the other, a text is cut: the tokens in
between form a group. No token reaches over a space that follows another character, so texts are cut into
words there, and each different word of a block of texts is encoded and aligned once. A text's numbers
and groups are those of its words. (If the second tokenizer has tokens that do, a text is one word.)

In most groups one token faces another with the same bytes. A table from the ids of the first tokenizer
to those of the second with the same bytes tells such groups at once; they are counted in one vector as
long as the vocabulary. Only the pairs of tokens in all other groups are counted by a shuffle.

Corpus-wide counts then say how usual each link between two tokens is. The counts of frequent pairs,
at most ``FREQUENT``, are sent to every task; rarer pairs meet theirs in a join.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm import words
from storeflow.llm.tokenizer import encoding, read_ranks
from storeflow.session import shared_dir

FREQUENT = 1 << 20
#: Ids are kept as 16-bit numbers, which both vocabularies fit.
IDS = "<u2"
#: Pairs of ids that a task gathers before it passes on their counts.
GATHERED = 1 << 19
#: Texts that share their words, in bytes.
BLOCK_BYTES = 1 << 23
#: Words that are encoded, tokens that are aligned, and tokens or links of texts that are returned at a time.
ENCODED, ALIGNED, RETURNED = 1 << 14, 1 << 16, 1 << 19
#: The space before a word: both tokenizers encode it with what follows.
SPACE = re.compile(r"(?<=\S) (?!\Z)")
#: What follows a token: another one of its side, the other side, the next group or nothing.
MARKS = (",", "|", ";", "")


class Vocabularies(NamedTuple):
    """Lengths in bytes of both tokenizers' tokens, and the second's id with the bytes of the first's."""

    size_a: np.ndarray
    size_b: np.ndarray
    same: np.ndarray


class Block(NamedTuple):
    """Texts as numbers of their words, and the tokens of each different word."""

    row: int
    doc_id: pa.Array
    size: np.ndarray
    words: np.ndarray
    a: np.ndarray
    b: np.ndarray
    count_a: np.ndarray
    count_b: np.ndarray


class Aligned(NamedTuple):
    """Groups and links of a run of words; ``link_word`` tells each link's word."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_word: np.ndarray
    plain: np.ndarray


class PairCounts(NamedTuple):
    """Counts of the frequent pairs, by a key made of both ids, and the highest count of each second id."""

    key: np.ndarray
    count: np.ndarray
    best: np.ndarray


@functools.lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The second tokenizer and the bytes of its tokens. Control tokens have none."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    found = [b"" if processor.is_control(i) else bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
             else processor.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return processor, found


@functools.lru_cache(maxsize=2)
def vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    encoder, (processor, of_b) = encoding(ranks), _pieces(model)
    if max(encoder.n_vocab, len(of_b)) > 1 << 16:
        raise ValueError("a vocabulary has more than 65536 tokens")
    of_a = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    # Single bytes may also be fallback tokens: the token that stands for itself comes first.
    ids = {token: i for i, token in reversed(list(enumerate(of_b))) if token and not processor.is_byte(i)}
    return Vocabularies(np.array([len(t) for t in of_a]), np.array([len(t) for t in of_b]), np.array([ids.get(t, -1) for t in of_a]))


def align_tokens(a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray, known: Vocabularies) -> Aligned:
    """Align the tokens of several words at once; ``count_a`` and ``count_b`` are the words' numbers of
    tokens. Both token sequences of a word must have the same bytes."""
    end_a, end_b = np.cumsum(known.size_a[a]), np.cumsum(known.size_b[b])
    # Between two neighbouring ends of either kind lies the overlap of exactly one pair of tokens.
    ends = np.union1d(end_a, end_b)
    of_a, of_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
    both = (end_a[of_a] == ends) & (end_b[of_b] == ends)
    group = np.cumsum(both) - both
    group_a, group_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    group_a[of_a], group_b[of_b] = group, group
    links = np.bincount(group)
    plain = (links[group] == 1) & (known.same[a[of_a]] == b[of_b])
    word = np.searchsorted(np.cumsum(count_a), of_a, "right")
    return Aligned(group_a, group_b, a[of_a], b[of_b], word, plain)


def described(a: np.ndarray, b: np.ndarray, count_a: np.ndarray, count_b: np.ndarray, found: Aligned) -> pa.Array:
    """The groups of every word as text: ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = (np.r_[group[1:] != group[:-1], True][:len(group)] for group in (found.group_a, found.group_b))
    pieces = np.empty(len(a) + len(b), np.int64)
    pieces[np.arange(len(a)) + np.searchsorted(found.group_b, found.group_a)] = len(MARKS) * a + np.where(last_a, 1, 0)
    pieces[np.arange(len(b)) + np.searchsorted(found.group_a, found.group_b, "right")] = len(MARKS) * b + np.where(last_b, 2, 0)
    ends = _ends(count_a + count_b)
    pieces[ends[1:][count_a > 0] - 1] += 1  # nothing follows a word's last token
    return _joined(_numbers().take(pa.array(pieces)), ends, "")


@functools.lru_cache(maxsize=1)
def _numbers() -> pa.Array:
    return pa.array([f"{i}{mark}" for i in range(1 << 16) for mark in MARKS])


def _joined(pieces: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), separator)


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[0, sizes], dtype=np.int64)


def _runs(ends: np.ndarray, size: int) -> Iterator[slice]:
    """Neighbouring things that end at ``ends[1:]``, in runs of at most ``size`` or of one."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield slice(first, last)
        first = last


def tokenize(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """A row for each ``Block``. Texts have no words where a tokenizer's bytes differ from the text's with a space
    before it. Numbers are kept as 32 bits, ids as ``IDS``."""
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (processor, of_b) = encoding(shared.value[0]), _pieces(shared.value[1])
        cuts = -1 if any(b" " in token.lstrip(b" ") for token in of_b) else 0  # none, or all
        row = TaskContext.get().partitionId() << 40
        for part in parts:
            for first, text, offsets in words.text_runs(part["text"], BLOCK_BYTES):
                known: defaultdict[str, int] = defaultdict()
                known.default_factory = known.__len__
                texts = (text[i:j].tobytes().decode() for i, j in zip(offsets, offsets[1:]))
                found = [np.fromiter(map(known.__getitem__, SPACE.split(t, maxsplit=cuts) if t else ()), np.uint32) for t in texts]
                different = list(known)
                a, b, count_a, count_b = array("H"), array("H"), array("I"), array("I")
                for i in range(0, len(different), ENCODED):
                    some = different[i:i + ENCODED]
                    for word, ids_b in zip(some, processor.encode(some, num_threads=1)):
                        word = " " + word
                        ids_a = encoder.encode_ordinary(word) if b"".join([of_b[token] for token in ids_b]) == word.encode() else []
                        a.extend(ids_a)
                        b.extend(ids_b if ids_a else [])
                        count_a.append(len(ids_a))
                        count_b.append(len(ids_b) if ids_a else 0)
                changed = np.frombuffer(count_a, np.uint32) == 0
                if changed.any():
                    found = [t[:0] if changed[t].any() else t for t in found]
                sizes = np.array([len(t) for t in found], np.uint32)
                ids = part["doc_id"].slice(first, len(found))
                numbers = [v.tobytes() for v in (sizes, np.concatenate(found), a, b, count_a, count_b)]
                yield pa.RecordBatch.from_arrays([pa.array([row]), pa.ListArray.from_arrays([0, len(ids)], ids), *(pa.array([v], pa.binary()) for v in numbers)],
                                                 names=list(Block._fields))
                row += len(found)

    return documents.select("doc_id", "text").mapInArrow(
        read, "row bigint, doc_id array<bigint>, size binary, words binary, a binary, b binary, count_a binary, count_b binary")


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for part in parts:
        for i in range(len(part)):
            numbers = [np.frombuffer(part[c][i].as_buffer(), IDS if c in ("a", "b") else np.uint32) for c in Block._fields[2:]]
            yield Block(part["row"][i].as_py(), part["doc_id"][i].values, *numbers)


def _of_texts(of_words: np.ndarray, block: Block) -> np.ndarray:
    """The numbers of the block's words added up for each of its texts."""
    return np.diff(_ends(of_words[block.words])[_ends(block.size)])


def _aligned(block: Block, known: Vocabularies) -> Iterator[tuple[slice, np.ndarray, np.ndarray, Aligned]]:
    """Runs of the block's words with their ids and alignment."""
    ends_a, ends_b = _ends(block.count_a), _ends(block.count_b)
    for run in _runs(ends_a, ALIGNED):
        a, b = (ids[ends[run.start]:ends[run.stop]].astype(np.int64) for ids, ends in ((block.a, ends_a), (block.b, ends_b)))
        yield run, a, b, align_tokens(a, b, block.count_a[run], block.count_b[run], known)


def count_pairs(tokenized: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``a, b, n``: in how many places the tokens ``a`` and ``b`` overlap in the whole corpus."""
    shared = tokenized.sparkSession.sparkContext.broadcast((ranks, model))

    def batch(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in (a, b, n)], names=["a", "b", "n"])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(*shared.value)
        plain = np.zeros(len(known.size_a), np.int64)
        width, gathered, size = len(known.size_b), [np.zeros((2, 0), np.int64)], 0

        def irregular() -> pa.RecordBatch:
            key, times = np.concatenate(gathered, axis=1)
            del gathered[1:]
            key, at = np.unique(key, return_inverse=True)
            return batch(key // width, key % width, np.bincount(at, times, len(key)))

        for block in _blocks(parts):
            copies = np.bincount(block.words, minlength=len(block.count_a))
            for run, _, _, found in _aligned(block, known):
                times = copies[run][found.link_word]
                plain += np.bincount(found.link_a[found.plain], times[found.plain], len(plain)).astype(np.int64)
                other = ~found.plain & (times > 0)
                gathered.append(np.stack([(found.link_a * width + found.link_b)[other], times[other]]))
                size += gathered[-1].shape[1]
                if size >= GATHERED:
                    yield irregular()
                    size = 0
        yield irregular()
        ids = np.flatnonzero(plain)
        yield batch(ids, known.same[ids], plain[ids])

    return tokenized.mapInArrow(count, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))


def frequent_pairs(pairs: DataFrame, vocabulary_b: int, limit: int) -> tuple[PairCounts, int]:
    """The counts that every task needs, and the least count of a frequent pair."""
    sizes = pairs.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("pairs")).orderBy(F.desc("power")).collect()
    least, held = 1 << 62, 0
    for row in sizes:  # a row for each power of two
        held += row.pairs
        if held > limit:
            break
        least = 1 << row.power
    best = np.zeros(vocabulary_b, np.int64)
    highest = pairs.groupBy("b").agg(F.max("n").alias("n")).toArrow()  # at most the vocabulary
    best[highest["b"].to_numpy()] = highest["n"].to_numpy()
    rows = pairs.filter(F.col("n") >= least).toArrow()
    key = rows["a"].to_numpy() * vocabulary_b + rows["b"].to_numpy()
    order = np.argsort(key)
    return PairCounts(key[order], rows["n"].to_numpy()[order], best), least if held > limit else 0


def align(documents: DataFrame, ranks_path: str, model_path: str, keep: Callable[[Column], Column] = lambda groups: groups,
          frequent: int = FREQUENT) -> DataFrame:
    """Align both tokenizers over every text of ``documents`` (``doc_id, text``).

    The first is a byte-level BPE rank file, and reads each text with a space before it; the second is a
    sentencepiece model that adds the space itself. Returns, besides ``doc_id``, the numbers of tokens,
    groups and links (pairs of overlapping tokens) as ``n_a, n_b, n_groups, n_links``; ``n_best``, the
    links whose pair is the most frequent one of its second token in the corpus, ties included;
    ``count_sum``, the corpus-wide counts of all links' pairs added up; and ``groups``, all groups' ids as
    text: ``a1,a2|b1;a3|b2,b3``. ``keep`` says what to keep of ``groups``, which are longer than the texts.

    A null or empty text, and one that the second tokenizer changes, has no tokens: all numbers are 0
    and ``groups`` is empty. Rows with equal ids are aligned separately.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    ranks, model = read_ranks(ranks_path), read_ranks(model_path)
    vocabularies(ranks, model)
    tokenized = tokenize(documents, ranks, model).checkpoint()
    pairs = count_pairs(tokenized, ranks, model).checkpoint()
    width = len(_pieces(model)[1])
    counts, least = frequent_pairs(pairs, width, frequent)
    shared = spark.sparkContext.broadcast((ranks, model, counts))

    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def links(block: Block) -> Iterator[tuple]:
        """As ``_aligned``, with the count of every link's pair and whether it is known here."""
        ranks, model, counts = shared.value
        for run, a, b, found in _aligned(block, vocabularies(ranks, model)):
            key = found.link_a * width + found.link_b
            at = np.minimum(np.searchsorted(counts.key, key), max(0, len(counts.key) - 1))
            held = counts.key[at] == key if len(counts.key) else np.zeros(len(key), bool)
            yield run, a, b, found, np.where(held, counts.count[at] if len(counts.key) else 0, 0), held

    def summarise(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(parts):
            of_word, groups = np.zeros((len(columns), len(block.count_a)), np.int64), [pa.array([], pa.string())]
            of_word[0], of_word[1] = block.count_a, block.count_b
            for run, a, b, found, count, held in links(block):
                _, _, n_groups, n_links, n_best, total = of_word[:, run]
                count_a, count_b = block.count_a[run], block.count_b[run]
                filled = np.flatnonzero(count_a)
                n_groups[filled] = np.diff(np.r_[0, found.group_a[np.cumsum(count_a)[filled] - 1] + 1])
                best = held & (count == shared.value[2].best[found.link_b])
                n_links += np.bincount(found.link_word, minlength=len(count_a))
                n_best += np.bincount(found.link_word[best], minlength=len(count_a))
                np.add.at(total, found.link_word, count)
                groups.append(described(a, b, count_a, count_b, found))
            groups, ends = pa.concat_arrays(groups), _ends(block.size)
            of_text = np.stack([_of_texts(n, block) for n in of_word])
            for run in _runs(_ends(of_text[0] + of_text[1]), RETURNED):
                used = pa.array(block.words[ends[run.start]:ends[run.stop]])
                texts = _joined(groups.take(used), ends[run.start:run.stop + 1] - ends[run.start], ";")
                rows = np.arange(block.row + run.start, block.row + run.stop)
                yield pa.RecordBatch.from_arrays([pa.array(rows), block.doc_id[run], *(pa.array(n[run]) for n in of_text), texts],
                                                 names=["row", "doc_id", *columns, "groups"])

    def rare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(parts):
            missing = [np.zeros((3, 0), np.int64)]
            for run, _, _, found, _, held in links(block):
                missing.append(np.stack([run.start + found.link_word, found.link_a, found.link_b])[:, ~held])
            word, a, b = np.concatenate(missing, axis=1)
            number = np.bincount(word, minlength=len(block.count_a))
            start, ends = _ends(number), _ends(block.size)
            for run in _runs(_ends(_of_texts(number, block)), RETURNED):
                used = block.words[ends[run.start]:ends[run.stop]]
                row = np.repeat(np.arange(block.row + run.start, block.row + run.stop), block.size[run])
                # The links of each word in turn, wherever it stands.
                at = np.repeat(start[used] - _ends(number[used])[:-1], number[used])
                at += np.arange(len(at))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (np.repeat(row, number[used]), a[at], b[at])], names=["row", "a", "b"])

    summed = tokenized.mapInArrow(summarise, "row bigint, doc_id bigint, " + ", ".join(f"{c} bigint" for c in columns) + ", groups string").withColumn(
        "groups", keep(F.col("groups")))
    if least:
        # Each of these pairs is rare, so none gathers many rows.
        highest = pairs.groupBy("b").agg(F.max("n").alias("best"))
        known = pairs.filter(F.col("n") < least).join(highest, "b")
        more = tokenized.mapInArrow(rare, "row bigint, a bigint, b bigint").join(known, ["a", "b"]).groupBy("row").agg(
            F.count_if(F.col("n") == F.col("best")).alias("more_best"), F.sum("n").alias("more_count"))
        summed = summed.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))})
    return summed.select("doc_id", *columns, "groups")
