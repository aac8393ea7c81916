"""Language identification by fusing evidence.

For each text and language the model adds up what speaks for the language:

* the words and word endings of the text, by their frequencies in each language,
* the language that the markup declares, which is right in most cases but not all,
* the suffix of the address, by the languages found under that suffix,
* the host, by the languages of its other texts. Hosts with few texts lean on their domain, and
  domains with few on the whole corpus.

One more outcome is that the text is in none of these languages. Its words and endings are all
equally frequent, so it wins where they are rare in every language.

All frequencies are sums over the whole corpus that combine before they are shuffled, so a host or
language with very many texts costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm import words
from storeflow.session import shared_dir

BUCKETS = 1 << 16
#: Languages that fewer rows declare aren't modelled, however large the corpus.
LEAST_TEXTS = 3
#: Languages whose words a task counts at a time.
COUNTED = 64
#: A long text counts for no more than so many independent words.
EVIDENCE_WORDS = 12.0
#: Share of markup declarations that are taken to be right.
DECLARED_RIGHT = 0.9
#: Weight of the outcome that a text is in no known language, before its words are seen.
UNKNOWN = 0.1
#: The same if the text declares a known one. Unreadable texts often do, as templates declare one for all.
UNKNOWN_DECLARED = 0.05
#: True for every ASCII character that isn't a letter: digits tell no language.
NOT_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
#: Texts for which the wider group (domain, corpus) stands in when a host's languages are counted.
PRIOR_TEXTS = 5.0


def code(declared: Column) -> Column:
    """Language code of a declaration such as ``en-US``; null if it holds none."""
    return F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?:[-_\s]|$)", 1)), F.lit(""))


def _features(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and its ending, and the words of each row."""
    start, end, count = words.spans(text, offsets, NOT_LETTER)
    whole = words.hashes(text, start, end)
    endings = words.mixed(words.hashes(text, np.maximum(end - 3, start), end), 1)
    return (np.stack([whole, endings], 1) % np.uint64(BUCKETS)).astype(np.int64), count


class Frequencies(NamedTuple):
    """Log frequencies of a language's buckets, and that of all buckets it hasn't used, each against
    that in unknown text."""

    bucket: np.ndarray
    used: np.ndarray
    unused: float

    def whole(self) -> np.ndarray:
        found = np.full(BUCKETS, self.unused, np.float32)
        found[self.bucket] = self.used
        return found


def word_frequencies(texts: DataFrame, languages: list[str]) -> list[Frequencies]:
    """Frequency of the buckets in the texts that declare each language."""
    places = {language: i for i, language in enumerate(languages)}

    def batch(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        used = {i: np.flatnonzero(n) for i, n in found.items()}
        columns = [np.repeat(list(used), [len(b) for b in used.values()]), np.concatenate(list(used.values())),
                   np.concatenate([found[i][b] for i, b in used.items()])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["language", "bucket", "n"])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for part in parts:
            declared = np.array([places[c] for c in part["declared"].to_pylist()], np.int64)
            for first, text, offsets in words.text_runs(part["text"]):
                buckets, n = _features(text, offsets)
                language = np.repeat(declared[first:first + len(n)], n)
                for i in np.unique(language).tolist():
                    if i not in found and len(found) == COUNTED:
                        yield batch(found)
                        found = {}
                    found[i] = found.get(i, 0) + np.bincount(buckets[language == i].ravel(), minlength=BUCKETS)
        if found:
            yield batch(found)

    summed = texts.filter(F.col("declared").isin(languages)).select("text", "declared").mapInArrow(
        count, "language bigint, bucket bigint, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow().sort_by("language")  # at most BUCKETS rows a language
    language, bucket, n = (table[c].to_numpy() for c in ("language", "bucket", "n"))
    edges = np.searchsorted(language, np.arange(len(languages) + 1))
    frequencies = []
    for low, high in zip(edges[:-1], edges[1:]):
        total = n[low:high].sum() + 0.5 * BUCKETS
        frequencies.append(Frequencies(bucket[low:high].astype(np.int32), np.log((n[low:high] + 0.5) * BUCKETS / total).astype(np.float32), float(np.log(0.5 * BUCKETS / total))))
    return frequencies


def identify(documents: DataFrame, id_column: str = "doc_id", markup: str | None = "lang", host: str | None = "source",
             address: str | None = None, accept: float = 0.5) -> DataFrame:
    """Language of every row of ``documents`` (with a column ``text``).

    ``markup`` names the column with the declared language, ``address`` one with a URL, from which
    host and suffix are taken, and ``host`` one with the host itself; each may be missing, and a
    null says nothing. Declarations also teach the words of each language.

    Returns the id, ``language``, ``probability`` and ``accepted``: whether the text has words and
    its language at least the probability ``accept``. A text without words, such as one of digits,
    gets the language that the rest speaks for and isn't accepted. If no row declares a language, all
    languages are null.
    """
    shared_dir(documents.sparkSession)
    nothing = F.lit(None).cast("string")
    url_host = F.lower(F.regexp_extract(F.col(address), r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)) if address else nothing
    named = documents.select(
        F.col(id_column).alias("id"), "text", (code(F.col(markup)) if markup else nothing).alias("declared"),
        (F.col(host) if host else F.nullif(url_host, F.lit(""))).cast("string").alias("host"),
        F.nullif(F.regexp_extract(url_host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"))
    shares = named.groupBy("declared").agg(F.count(F.lit(1)).alias("n"))
    languages = [r.declared for r in shares.filter(F.col("declared").isNotNull() & (F.col("n") >= LEAST_TEXTS)).orderBy("declared").collect()]
    if not languages:
        return named.select(F.col("id").alias(id_column), nothing.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    read = _read_texts(named, languages)
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    read = read.withColumn("domain", F.when(domain != "", domain).otherwise(F.col("host"))).checkpoint()
    return _fuse(read, languages, accept).withColumnRenamed("id", id_column)


def _read_texts(named: DataFrame, languages: list[str]) -> DataFrame:
    """Without the text, but with its evidence for each language, its best language and whether it
    has words."""
    shared = named.sparkSession.sparkContext.broadcast(word_frequencies(named, languages))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            evidence, best, spoken = np.zeros((len(part), len(languages))), np.zeros(len(part), np.int64), np.zeros(len(part), bool)
            for first, text, offsets in words.text_runs(part["text"]):
                buckets, n = _features(text, offsets)
                row = np.repeat(np.arange(len(n)), n)
                weight = EVIDENCE_WORDS / (EVIDENCE_WORDS + n)
                rows = slice(first, first + len(n))
                for i, frequency in enumerate(shared.value):
                    evidence[rows, i] = np.bincount(row, frequency.whole()[buckets].sum(1), len(n)) * weight
                best[rows], spoken[rows] = evidence[rows].argmax(1), n > 0
            lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * len(languages), evidence.ravel())
            yield pa.RecordBatch.from_arrays(
                [part[c] for c in ("id", "declared", "host", "suffix")] + [lists, pa.array(best), pa.array(spoken)],
                names=["id", "declared", "host", "suffix", "evidence", "best", "spoken"])

    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(read, f"id {kind}, declared string, host string, suffix string, evidence array<double>, best bigint, spoken boolean")


def _fuse(read: DataFrame, languages: list[str], accept: float) -> DataFrame:
    """Add up the evidence. A text's own language is taken out of its host's counts."""
    size = len(languages)
    places = F.sequence(F.lit(0), F.lit(size - 1))
    own = F.transform(places, lambda i: (F.col("spoken") & (F.col("best") == i)).cast("double"))

    def counted(*keys: str) -> DataFrame:
        name = f"by_{keys[0]}" if keys else "by_all"
        found = read.groupBy(*keys, "best").agg(F.sum(F.col("spoken").cast("double")).alias("n"))
        listed = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.col("best").cast("int"), "n"))).alias("found"))
        return listed.select(*keys, F.transform(places, lambda i: F.coalesce(F.col("found")[i], F.lit(0.0))).alias(name))

    joined = read.crossJoin(F.broadcast(counted()))  # a single row
    for key in ("domain", "host", "suffix"):
        joined = joined.join(counted(key).filter(F.col(key).isNotNull()), key, "left")
    joined = joined.withColumn("own", own)
    prior = F.transform("by_all", lambda n: (n + 1.0) / (_total(F.col("by_all")) + size))
    joined = joined.withColumn("prior", prior)
    for key in ("domain", "host"):
        joined = joined.withColumn("prior", F.when(F.col(f"by_{key}").isNull(), F.col("prior")).otherwise(_smoothed(f"by_{key}", "prior")))
    joined = joined.withColumn("under", F.when(F.col("by_suffix").isNull(), F.transform("by_all", lambda n: F.lit(1.0)))
                               .otherwise(F.zip_with(_smoothed("by_suffix", "prior"), "prior", lambda a, b: a / b)))
    known = F.array(*[F.lit(c) for c in languages])
    declared = F.when(F.array_contains(known, F.col("declared")),
                      F.transform(known, lambda c: F.when(c == F.col("declared"), DECLARED_RIGHT).otherwise((1 - DECLARED_RIGHT) / max(1, size - 1)))
                      ).otherwise(F.transform(known, lambda c: F.lit(1.0)))
    weighed = F.zip_with(F.zip_with("evidence", F.zip_with("prior", "under", lambda a, b: a * b), lambda e, p: e + F.log(p)),
                         declared, lambda e, d: e + F.log(d))
    unknown = F.when(F.array_contains(known, F.col("declared")), UNKNOWN_DECLARED).otherwise(UNKNOWN)
    scored = joined.select("id", "spoken", weighed.alias("weighed"), F.log(unknown).alias("unknown")).withColumn("top", F.array_max("weighed"))
    chance = 1 / (F.aggregate("weighed", F.lit(0.0), lambda s, e: s + F.exp(e - F.col("top"))) + F.exp(F.col("unknown") - F.col("top")))
    return scored.select(
        "id", F.element_at(known, F.array_position("weighed", F.col("top")).cast("int")).alias("language"),
        chance.alias("probability"), (F.col("spoken") & (chance >= accept)).alias("accepted"))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)


def _smoothed(counts: str, prior: str) -> Column:
    """Shares in a group without the text itself, with the prior standing in for PRIOR_TEXTS texts."""
    others = F.zip_with(counts, "own", lambda n, o: n - o)
    rest = _total(F.col(counts)) - _total(F.col("own")) + PRIOR_TEXTS
    return F.zip_with(others, prior, lambda n, p: (n + PRIOR_TEXTS * p) / rest)
