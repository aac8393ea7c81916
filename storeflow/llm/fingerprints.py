"""SimHash fingerprints whose distance tells how alike two texts are.

The terms of a text are its pairs of neighbouring words. Each term's hash votes, with a weight that
grows as the root of the term's frequency, for or against every bit. The share of bits in which two
fingerprints differ grows with the angle between the texts' term weights, so its cosine estimates
their likeness.

Near copies are found by the first ``SEARCHED`` bits, in tables of permuted blocks
(:func:`storeflow.llm.hamming.near_links`). Of texts with 50 to 2,000 words, one changed word moves at most
``RADIUS`` of these bits in over nine of ten cases, while those of unrelated texts differ in about half.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.hints import broadcast_if_small
from storeflow.llm import words
from storeflow.llm.hamming import distance, near_links
from storeflow.session import new_folder

BITS = 256
SEARCHED = 64
RADIUS = 5
#: Any two of these blocks are the key of a table.
SEARCH_BLOCKS = RADIUS + 2
#: Terms whose votes are counted at a time.
STEP = 1 << 13


def fingerprint(text: str) -> np.ndarray:
    """``BITS`` bits as 64-bit words. A text of one word has it as its term; one without words has
    no votes and the fingerprint 0."""
    data = np.frombuffer(text.encode(), np.uint8)
    start, end, _ = words.spans(data, np.array([0, len(data)]), words.NOT_ALPHANUMERIC)
    found = words.hashes(data, start, end)
    terms, count = np.unique(words.mixed(found[:-1]) + found[1:] if len(found) > 1 else found, return_counts=True)
    weight, votes = np.sqrt(count, dtype=np.float32), np.zeros(BITS)
    for i in range(0, len(terms), STEP):
        hashed = np.stack([words.mixed(terms[i:i + STEP], n + 1) for n in range(BITS // 64)], 1)
        votes += weight[i:i + STEP] @ np.unpackbits(hashed.view(np.uint8), axis=1, bitorder="little").astype(np.float32)
    return np.packbits(2 * votes > weight.sum(dtype=np.float64), bitorder="little").view("<u8")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, about 0 for those of unrelated texts."""
    return max(0.0, float(np.cos(np.pi * distance(a, b) / BITS)))


def near_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect the ids of all ``fingerprints`` (``id, fingerprint``) of which the first
    ``SEARCHED`` bits differ in at most ``radius`` places."""
    return near_links(fingerprints.select("id", _searched()), radius, radius + SEARCH_BLOCKS - RADIUS, SEARCHED)


def _searched() -> Column:
    return F.substring("fingerprint", 1, SEARCHED // 8).alias("fingerprint")


def with_near_copies(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``rows`` (``doc_id, fingerprint`` and others) with ``near_copy``: whether another row has a near
    fingerprint, as :func:`near_fingerprints` finds them. Rows without an id only find those with equal
    bits."""
    classes = rows.select("doc_id", _searched()).groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("rows")).checkpoint()
    linked = near_fingerprints(classes, radius).select(F.explode(F.array("a", "b")).alias("id")).distinct()
    near = classes.join(linked, "id", "left_semi").unionByName(classes.filter("rows > 1").select("id", "fingerprint", "rows")).select(
        F.col("fingerprint").alias("_near")).distinct().checkpoint()
    return (rows.join(broadcast_if_small(near, near.count()), F.substring(rows["fingerprint"], 1, SEARCHED // 8) == F.col("_near"), "left")
            .withColumn("near_copy", F.col("_near").isNotNull()).drop("_near"))


SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double, edge string, text string")


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how near they are.

    The documents stand in a circle by descending ``doc_id``. The edited copy has the last half of
    the text's characters, rounded down, replaced by as many from the start of the next document,
    or all it has. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty. Rows with equal ids stand side by side,
    ordered by their texts; null ids stand last.

    The texts are sorted once. Each task compares its own; only the first and last document of
    every partition are matched up afterwards. What the tasks find is kept in compressed files.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "fingerprints")
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.repartitionByRange(order[0]).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id()).mapInArrow(
        _compare, SCHEMA + ", task int").write.parquet(folder)
    compared = spark.read.schema(SCHEMA + ", task int").parquet(folder)
    edges = compared.filter("edge is not null").select("task", "edge", "doc_id", "text")
    tasks = [r.task for r in edges.filter("edge = 'last'").select("task").orderBy("task").collect()]  # one a partition
    follows = spark.createDataFrame(list(zip(tasks, tasks[1:] + tasks[:1])), "task int, next int")
    last = edges.filter("edge = 'last'").join(F.broadcast(follows), "task").select("next", "doc_id", "text")
    first = edges.filter("edge = 'first'").select(F.col("task").alias("next"), F.col("text").alias("next_text"))
    matched = last.join(first, "next").select("doc_id", "text", "next_text").mapInArrow(_compare_pairs, SCHEMA)
    return compared.filter("edge is null").drop("task").unionByName(matched).drop("edge", "text")


def _row(doc: int | None, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = fingerprint(edited)
    return (doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes(), changed.tobytes(),
            likeness(own, changed), likeness(own, other), None, None)


def _batch(rows: list[tuple], task: int | None = None) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.string(), pa.string()]
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    if task is not None:
        columns, names = [*columns, pa.array([task] * len(rows), pa.int32())], [*names, "task"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next one of its partition; the first and last text go out as
    edges."""
    before, task = None, None
    for part in parts:
        rows = []
        for doc, text in zip(part["doc_id"].to_pylist(), part["text"]):
            text = text.as_py()
            own = fingerprint(text)
            if before is None:
                task = part["task"][0].as_py()
                rows.append((doc, *[None] * 6, "first", text))
            else:
                rows.append(_row(*before, text, own))
            before = doc, text, own
        if rows:
            yield _batch(rows, task)
    if before is not None:
        yield _batch([(before[0], *[None] * 6, "last", before[1])], task)


def _compare_pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        yield _batch([_row(r["doc_id"], r["text"], fingerprint(r["text"]), r["next_text"], fingerprint(r["next_text"]))
                      for r in part.to_pylist()])
