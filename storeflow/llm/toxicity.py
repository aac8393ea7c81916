"""Toxic documents by multiple-instance learning.

Labels say which documents are toxic, not where. Each sentence gets a probability from the words in
it, and a document is toxic unless all its sentences are clean: P = 1 - product of (1 - p). Fitting
that noisy-or to the document labels teaches the sentence model, which then also locates the
offending sentences.

A word is seen as itself and by its beginnings and endings, so inflected and compound forms of a
rare insult share what is learned. The model is a table of ``BUCKETS`` weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm import words

BUCKETS = 1 << 20
BEGINNINGS = (3, 4, 5, 6, 7)
ENDINGS = (4, 6)
#: True for the bytes that end a sentence.
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
#: A feature needs this much evidence (twice a log likelihood ratio) that it comes with toxicity.
LEAST_RATIO = 25.0
#: The model is fitted on at most so many labelled documents, chosen by a hash of their ids.
SAMPLE = 8000


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Words of a run of documents: their features, and where sentences and documents begin."""

    features: np.ndarray
    first_word: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


def read_sentences(text: np.ndarray, offsets: np.ndarray) -> Sentences:
    start, end, count = words.spans(text, offsets, words.NOT_ALPHANUMERIC)
    found = [words.hashes(text, start, end)]
    found += [words.mixed(words.hashes(text, start, np.minimum(start + n, end)), n) for n in BEGINNINGS]
    found += [words.mixed(words.hashes(text, np.maximum(end - n, start), end), 20 + n) for n in ENDINGS]
    features = (np.stack(found, 1) % np.uint64(BUCKETS)).astype(np.int32)
    document = np.repeat(np.arange(len(count)), count)
    ended = np.cumsum(SENTENCE_ENDS[text])
    sentence = ended[start] if len(start) else start
    new = np.flatnonzero(np.r_[True, (np.diff(sentence) != 0) | (np.diff(document) != 0)][:len(start)])
    last = np.r_[new[1:], len(start)][:len(new)] - 1
    return Sentences(features, new, document[new], start[new], end[last])


def sentence_scores(model: Model, found: Sentences) -> np.ndarray:
    """Log-odds of each sentence being toxic."""
    if not len(found.first_word):
        return np.zeros(0)
    return model.bias + np.add.reduceat(model.weights[found.features].sum(1, dtype=np.float64), found.first_word)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 300, rate: float = 0.05, penalty: float = 3e-5) -> Model:
    """Fit the noisy-or of sentence probabilities to document labels (0 or 1) by Adam.

    Only features that stand out in toxic documents get a weight: rare words would otherwise
    explain the labels of the few documents that hold them. Without both labels the model scores every document by the share of toxic ones.
    """
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4))
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    known = _telling(texts, toxic)
    buckets, column = np.flatnonzero(known), np.cumsum(known, dtype=np.int32) - 1
    # Only sentences with a telling word are told apart; the others all score the bias.
    owners, places, features, silent, base = [], [], [], np.zeros(len(toxic)), 0
    for first, text, offsets in words.text_runs(texts):
        found = read_sentences(text, offsets)
        telling = np.flatnonzero(known[found.features].any(1))
        spoken, place = np.unique(np.searchsorted(found.first_word, telling, "right") - 1, return_inverse=True)
        own = found.features[telling]
        features.append(np.where(known[own], column[own], np.int32(len(buckets))))
        places.append(place + base)
        owners.append(found.document[spoken] + first)
        silent += np.bincount(found.document + first, minlength=len(toxic)) - np.bincount(owners[-1], minlength=len(toxic))
        base += len(spoken)
    if not base:
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    owner, place, own = np.concatenate(owners), np.concatenate(places), np.concatenate(features)
    parameters = np.zeros(len(buckets) + 2)
    parameters[-1] = -5.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        bias = parameters[-1]
        score = np.clip(bias + np.bincount(place, parameters[own].sum(1), base), -30, 30)
        clean = np.bincount(owner, np.logaddexp(0, score), len(toxic)) + silent * np.logaddexp(0, bias)
        chance = np.clip(-np.expm1(-clean), 1e-9, 1 - 1e-9)
        pull = (1 - toxic) - toxic * (1 - chance) / chance
        by_sentence = pull[owner] / (1 + np.exp(-score))
        slope = np.bincount(own.ravel(), np.repeat(by_sentence[place], own.shape[1]), len(parameters)) / len(toxic) + penalty * parameters
        slope[-2:] = 0, (by_sentence.sum() + (pull * silent).sum() / (1 + np.exp(-bias))) / len(toxic)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(BUCKETS, np.float32)
    weights[buckets] = parameters[:-2]
    return Model(weights, float(parameters[-1]))


def _telling(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Which buckets toxic documents use more often than chance explains (likelihood ratio)."""
    used, used_in_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for first, text, offsets in words.text_runs(texts):
        found = read_sentences(text, offsets)
        document = np.repeat(found.document, np.diff(np.r_[found.first_word, len(found.features)]))
        owners, buckets = np.divmod(np.unique(document[:, None] * BUCKETS + found.features), BUCKETS)
        used += np.bincount(buckets, minlength=BUCKETS)
        used_in_toxic += np.bincount(buckets, toxic[first + owners], BUCKETS)
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (used_in_toxic * np.log(used_in_toxic / (used * share))
                     + np.nan_to_num((used - used_in_toxic) * np.log((used - used_in_toxic) / (used * (1 - share)))))
        return (used_in_toxic > share * used) & (ratio > LEAST_RATIO)


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on the labelled ``documents`` (``doc_id, text``); ``labels`` has ``doc_id, toxic``.

    At most ``sample`` labels are used. Rows without a label and null labels are left out; a null
    text counts as empty.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    # At most ``sample`` rows of two numbers.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    texts = rows["text"].combine_chunks()
    return fit(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) and texts.num_chunks else texts,
               np.asarray(rows["toxic"].to_pylist(), np.float64))


def document_scores(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; 0 for a text without words."""
    scores = np.zeros(len(texts))
    for first, text, offsets in words.text_runs(texts):
        found = read_sentences(text, offsets)
        clean = np.bincount(found.document, np.logaddexp(0, sentence_scores(model, found)), len(offsets) - 1)
        scores[first:first + len(offsets) - 1] = -np.expm1(-clean)
    return scores


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score``: the probability that each row of ``documents`` is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(document_scores(shared.value, part["text"]))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id bigint, score double")


def without_toxic(documents: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``least``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(document_scores(shared.value, part["text"]) < least))

    return documents.mapInArrow(keep, documents.schema)


def offending_sentences(documents: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """``doc_id, sentence, score`` of the sentences with a probability of at least ``least``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, found_ids, sentences, scores = part["doc_id"].to_pylist(), [], [], []
            for first, text, offsets in words.text_runs(part["text"]):
                found = read_sentences(text, offsets)
                chance = 1 / (1 + np.exp(-sentence_scores(shared.value, found)))
                for i in np.flatnonzero(chance >= least):
                    found_ids.append(ids[first + found.document[i]])
                    sentences.append(text[found.start[i]:found.end[i]].tobytes().decode())
                    scores.append(float(chance[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found_ids, pa.int64()), pa.array(sentences, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "sentence", "score"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id bigint, sentence string, score double")
