"""Log probabilities of texts under a maximum-entropy language model.

The probability of a token is that of its class given the tokens before it, times its share of its
class. The first factor is a softmax over hashed features: the words and word endings one to three
places back, alone, in pairs and skipping some. The second comes from exact counts over the whole
training corpus. Unseen words are one outcome, whose share of each class is the share of words seen
once (Good-Turing), so all outcomes add up to 1.

Training:

1. Word endings that stand next to the same endings form a class. Every task counts which endings
   stand side by side in its documents.
2. Every document is learned from in one of a few rounds. Tasks go over their documents of the round,
   each from the same weights; the mean of their gradient steps, by tokens, updates the weights.
3. All training tokens are counted. Counts of at most ``FREQUENT`` words are sent to every task.
   Rarer words of the texts meet their counts in a join.

What tasks count and learn are vectors of a fixed size. Spark adds them up slice by slice, so that only
their sum reaches the driver, whatever the number of tasks; no text does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm import words
from storeflow.session import shared_dir

CLASSES = 64
ENDINGS = 4096
#: A power of 2, and at most 1 << 16, as buckets are sorted as 16-bit numbers.
BUCKETS = 1 << 14
FREQUENT = 1 << 20
#: Endings are told apart by so many groups of endings on either side.
NEIGHBOURS = 64
ROUNDS = 3
#: Numbers of a vector that are added up together.
SLICE = 1 << 14
#: Tokens that are scored or learned from at a time.
STEP = 1 << 13
END = np.uint64(0x5D1F0C2B9A7E4631)
BEGIN = np.uint64(0x2C9B6E5A1F3D7081)


class Tokens(NamedTuple):
    """Tokens of a run of texts, the end of each text included."""

    word: np.ndarray
    ending: np.ndarray
    row: np.ndarray


class Model(NamedTuple):
    """Class of every ending, and a row of class weights for every feature."""

    classes: np.ndarray
    weights: np.ndarray


class Counts(NamedTuple):
    """Frequent words with their counts, by hash, and what each class holds."""

    word: np.ndarray
    count: np.ndarray
    least: int
    tokens: int
    distinct: int
    in_class: np.ndarray
    unseen: np.ndarray


def read_tokens(text: np.ndarray, offsets: np.ndarray) -> Tokens:
    start, end, count = words.spans(text, offsets)
    rows = np.arange(len(count))
    row = np.repeat(rows, count)
    places, ends = np.arange(len(start)) + row, np.cumsum(count) + rows
    word, ending, owner = (np.empty(len(start) + len(count), kind) for kind in (np.uint64, np.int64, np.int64))
    word[places], word[ends] = words.hashes(text, start, end), END
    ending[places] = words.hashes(text, np.maximum(end - 3, start), end) % np.uint64(ENDINGS - 1)
    ending[ends] = ENDINGS - 1
    owner[places], owner[ends] = row, rows
    return Tokens(word, ending, owner)


def features(tokens: Tokens) -> np.ndarray:
    """Buckets of what stands before each token, a row a token."""

    def back(values: np.ndarray, n: int) -> np.ndarray:
        moved = np.full(len(values), BEGIN)
        same = tokens.row[n:] == tokens.row[:-n]
        moved[n:][same] = values[:-n][same]
        return moved

    ending = tokens.ending.astype(np.uint64)
    word1, word2, ending1, ending2, ending3 = back(tokens.word, 1), back(tokens.word, 2), back(ending, 1), back(ending, 2), back(ending, 3)
    found = [word1, word2, ending1, ending2, words.mixed(ending1) + ending2, words.mixed(ending1) + ending3]
    return np.stack([words.mixed(f, n + 1) & np.uint64(BUCKETS - 1) for n, f in enumerate(found)], 1).astype(np.int64)


def class_chances(model: Model, found: np.ndarray) -> np.ndarray:
    """Probability of every class after each row of features."""
    score = model.weights.take(found[:, 0], 0)
    for column in found.T[1:]:
        score += model.weights.take(column, 0)
    score -= score.max(1, keepdims=True)
    np.exp(score, out=score)
    score /= score.sum(1, keepdims=True)
    return score


def add_up(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum of the vectors that tasks give as slices (``slice, numbers``), each added up by one task."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for place, numbers in zip(part["slice"].to_pylist(), part["numbers"]):
                numbers = np.frombuffer(numbers.as_buffer(), np.float32).astype(np.float64)
                total[place] = total[place] + numbers if place in total else numbers
        yield _slices(total)

    found = np.zeros(size, np.float32)
    for row in vectors.repartition("slice").mapInArrow(add, "slice int, numbers binary").toArrow().to_pylist():
        numbers = np.frombuffer(row["numbers"], np.float32)
        found[row["slice"] * SLICE:][:len(numbers)] = numbers
    return found


def _slices(numbers: dict[int, np.ndarray]) -> pa.RecordBatch:
    data = [n.astype(np.float32).tobytes() for n in numbers.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int32()), pa.array(data, pa.binary())], names=["slice", "numbers"])


def _sliced(vector: np.ndarray) -> pa.RecordBatch:
    return _slices({i: part for i in range(-(-len(vector) // SLICE)) if (part := vector[i * SLICE:(i + 1) * SLICE]).any()})


def count_neighbours(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each ending has an ending of each group before and after it."""
    width = 2 * NEIGHBOURS
    near = np.zeros(ENDINGS * width, np.int64)
    for part in parts:
        for _, text, offsets in words.text_runs(part["text"]):
            tokens = read_tokens(text, offsets)
            same = tokens.row[1:] == tokens.row[:-1]
            a, b = tokens.ending[:-1][same], tokens.ending[1:][same]
            for row, column in ((b, a % NEIGHBOURS), (a, NEIGHBOURS + b % NEIGHBOURS)):
                near += np.bincount(row * width + column, minlength=near.size)
    yield _sliced(near)


def classify(near: np.ndarray) -> np.ndarray:
    """Class of every ending by k-means over what stands next to it; unseen endings share one."""
    near = near.reshape(ENDINGS, 2 * NEIGHBOURS)
    total = near.sum(1)
    shape = np.sqrt(near / np.maximum(total, 1)[:, None])
    centres = shape[np.argsort(-total, kind="stable")[:CLASSES]].copy()
    for _ in range(12):
        chosen = (2 * shape @ centres.T - (centres**2).sum(1)).argmax(1)
        for i in range(CLASSES):
            if weight := total[chosen == i].sum():
                centres[i] = (shape[chosen == i] * total[chosen == i, None]).sum(0) / weight
    return chosen


def learn(model: Model, parts: Iterator[pa.RecordBatch], rate: float) -> tuple[np.ndarray, int]:
    """Change of the weights by one pass of gradient steps over a task's texts, and their tokens."""
    own = Model(model.classes, model.weights.copy())
    square, size = np.full(BUCKETS, 1e-2, np.float32), 0
    for part in parts:
        for _, text, offsets in words.text_runs(part["text"]):
            tokens = read_tokens(text, offsets)
            found, truth = features(tokens), model.classes[tokens.ending]
            size += len(truth)
            for i in range(0, len(truth), STEP):
                _step(own, square, found[i:i + STEP], truth[i:i + STEP], rate)
    return own.weights - model.weights, size


def _step(own: Model, square: np.ndarray, found: np.ndarray, truth: np.ndarray, rate: float) -> None:
    slope = class_chances(own, found)
    slope[np.arange(len(found)), truth] -= 1
    for column in found.T:
        # Numpy sorts 16-bit numbers much faster.
        order = np.argsort(column.astype(np.uint16), kind="stable")
        column = column[order]
        first = np.flatnonzero(np.diff(column, prepend=-1))
        rows, step = column[first], _sums(slope.take(order, 0), first)
        square[rows] += np.einsum("ij,ij->i", step, step) / CLASSES
        step *= (rate / np.sqrt(square[rows]))[:, None]
        own.weights[rows] -= step


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run of rows, from where the runs begin. Most runs are a single row."""
    ends = np.append(first[1:], len(values))
    total = values.take(first, 0)
    several = np.flatnonzero(ends - first > 1)
    for i, a, b in zip(several.tolist(), first[several].tolist(), ends[several].tolist()):
        values[a:b].sum(0, out=total[i])
    return total


def train(documents: DataFrame, rounds: int = ROUNDS, rate: float = 0.1) -> Model:
    """Learn classes and weights from all ``documents`` (``doc_id, text``), each in one of the rounds."""
    spark = documents.sparkSession
    vector = "slice int, numbers binary"
    classes = classify(add_up(documents.select("text").mapInArrow(count_neighbours, vector), ENDINGS * 2 * NEIGHBOURS))
    model = Model(classes, np.zeros((BUCKETS, CLASSES), np.float32))
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def step(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            change, size = learn(shared.value, parts, rate / (1 + turn))
            if size:
                yield _sliced(np.append(change * np.float32(size), np.float32(size)))

        own = documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == turn).select("text")
        change = add_up(own.mapInArrow(step, vector), BUCKETS * CLASSES + 1)
        model = Model(classes, model.weights + change[:-1].reshape(BUCKETS, CLASSES) / max(1.0, change[-1]))
    return model


def count_words(documents: DataFrame, model: Model) -> DataFrame:
    """``word`` (hash), ``class`` and count ``n`` of all distinct tokens of ``documents``."""
    classes = model.classes

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            runs = [read_tokens(text, offsets) for _, text, offsets in words.text_runs(part["text"])]
            if runs:
                word, at, n = np.unique(np.concatenate([r.word for r in runs]), return_index=True, return_counts=True)
                own = classes[np.concatenate([r.ending for r in runs])[at]]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(own), pa.array(n)], names=["word", "class", "n"])

    return documents.select("text").mapInArrow(count, "word bigint, class bigint, n bigint").groupBy("word").agg(
        F.first("class").alias("class"), F.sum("n").alias("n"))


def summarise(counted: DataFrame) -> Counts:
    """What every task needs to know of the counts."""
    sizes = counted.groupBy("class", F.least("n", F.lit(1 << 16)).alias("n")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).toArrow()  # at most CLASSES << 16 rows, far fewer in practice
    kind, n, distinct, tokens = (sizes[c].to_numpy() for c in ("class", "n", "words", "tokens"))
    by_count = np.bincount(n, distinct, 2) if len(n) else np.zeros(2)
    within = np.cumsum(by_count[::-1])[::-1] <= FREQUENT
    least = int(np.argmax(within)) if within.any() else 1 << 16
    frequent = counted.filter(F.col("n") >= max(1, least)).select("word", "n").toArrow()
    word = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    in_class = np.bincount(kind, tokens, CLASSES) if len(n) else np.zeros(CLASSES)
    once = np.bincount(kind, distinct * (n == 1), CLASSES) if len(n) else np.zeros(CLASSES)
    unseen = np.where(in_class > 0, (once + 0.5) / (in_class + 1), 1.0)
    return Counts(word[order], frequent["n"].to_numpy()[order], max(1, least), int(tokens.sum()), int(distinct.sum()), in_class, unseen)


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``documents`` (``doc_id, text``), learning from those not ``held_out``.

    Tokens are the words between ASCII white space, A to Z in lower case, and one end for each text;
    a null or empty text is that end alone. Returns ``doc_id, held_out, n_tokens, n_known`` (tokens
    seen in training), ``train_tokens, base_score`` (log10 probability by smoothed word frequencies)
    and ``score`` (by this model). Rows with equal ids are scored separately.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    marked = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = marked.filter(~F.col("held_out"))
    model = train(training)
    counted = count_words(training, model).checkpoint()
    counts = summarise(counted)
    shared = spark.sparkContext.broadcast((model, counts))
    floor = np.log10(counts.tokens + 0.5 * (counts.distinct + 1))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for part in parts:
            for first, text, offsets in words.text_runs(part["text"]):
                size = len(offsets) - 1
                yield _score_run(model, counts, read_tokens(text, offsets), row, part["doc_id"].slice(first, size), part["held_out"].slice(first, size))
                row += size

    # A text's frequent words are one row; each of its rare words is another, to meet its count.
    scored = marked.mapInArrow(read, "row bigint, doc_id bigint, held_out boolean, word bigint, n bigint, tokens bigint, known bigint, base double, seen double, unseen double")
    rare = counted.filter(F.col("n") < counts.least).select("word", F.col("n").alias("count"))
    count, n = F.coalesce("count", F.lit(0)), F.col("n")
    met = scored.join(rare, "word", "left").select(
        "row", "doc_id", "held_out", "tokens", (F.col("known") + F.when(count > 0, n).otherwise(0)).alias("known"),
        (F.col("base") + n * F.log10(count + 0.5)).alias("base"),
        F.when((count > 0) & (n > 0), F.col("seen") + n * F.log10(count)).otherwise(F.col("unseen")).alias("score"))
    return met.groupBy("row", "doc_id", "held_out").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score")
    ).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
             (F.col("base") - F.col("n_tokens") * F.lit(float(floor))).alias("base_score"), "score")


def _score_run(model: Model, counts: Counts, tokens: Tokens, row: int, ids: pa.Array, held_out: pa.Array) -> pa.RecordBatch:
    """A row for every text, with the sums over its frequent words, and one for each of its rare
    words. ``seen`` and ``unseen`` are what a rare word adds to the score in either case."""
    found, own = features(tokens), model.classes[tokens.ending]
    with np.errstate(divide="ignore"):
        share = np.log10((1 - counts.unseen) / counts.in_class)
    at = np.minimum(np.searchsorted(counts.word, tokens.word), max(0, len(counts.word) - 1))
    frequent = counts.word[at] == tokens.word if len(counts.word) else np.zeros(len(own), bool)
    seen, unseen = np.empty(len(own)), np.zeros(len(own))
    for i in range(0, len(own), STEP):
        part = slice(i, i + STEP)
        chance, rare = class_chances(model, found[part]), np.flatnonzero(~frequent[part])
        seen[part] = np.log10(np.maximum(chance[np.arange(len(chance)), own[part]], 1e-30)) + share[own[part]]
        unseen[i + rare] = np.log10(chance[rare] @ counts.unseen)
    count = counts.count[at[frequent]]
    size = len(ids)
    owner = tokens.row[frequent]
    tokens_of, known = np.bincount(tokens.row, minlength=size), np.bincount(owner, minlength=size)
    base, score = (np.bincount(owner, v, size).astype(float) for v in (np.log10(count + 0.5), seen[frequent] + np.log10(count)))
    order = np.flatnonzero(~frequent)
    order = order[np.lexsort((tokens.word[order], tokens.row[order]))]
    word, owner = tokens.word[order], tokens.row[order]
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])][:len(word)])
    zero = np.zeros(len(first))
    added = [np.add.reduceat(v[order], first) if len(first) else zero for v in (seen, unseen)]
    owner = np.r_[np.arange(size), owner[first]]
    rows = row + owner
    columns = [
        pa.array(rows), ids.take(pa.array(owner)), held_out.take(pa.array(owner)),
        # A text's own row gets a key that spreads; it has no words to count.
        pa.array(np.r_[words.mixed(rows[:size].astype(np.uint64), 9), word[first]].view(np.int64)),
        pa.array(np.r_[np.zeros(size, np.int64), np.diff(np.r_[first, len(word)])]),
        *(pa.array(np.r_[sums, zero.astype(sums.dtype)]) for sums in (tokens_of, known, base)),
        *(pa.array(np.r_[score, sums]) for sums in added)]
    return pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "held_out", "word", "n", "tokens", "known", "base", "seen", "unseen"])
