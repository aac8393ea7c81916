"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit for each of 64 places: whether most of its word shingles' hashes
have that bit. Documents with many shingles in common have fingerprints that differ in few bits.
Near ones are found through blocks of bits that they share (see :mod:`storeflow.llm.hamming`), and
chains of near fingerprints form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.components import connected_components
from storeflow.llm.hamming import near_links
from storeflow.session import shared_dir

SEED = 42
#: Shingles whose bits are counted at a time.
STEP = 1 << 15


def fingerprint(text: str | None, shingle: int) -> bytes:
    """Majority bits of the XXH64 hashes of a text's shingles, each as often as it occurs, as a
    big-endian number.

    Words are split at ASCII white space, A to Z in lower case. A text with fewer words than a
    shingle is one shingle; one without words has the fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return bytes(8)
    joined = b" ".join(found)
    begin = np.cumsum([0, *(len(word) + 1 for word in found)])
    size = min(shingle, len(found))
    low, high = begin[:len(found) - size + 1].tolist(), (begin[size:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for i in range(0, len(low), STEP):
        hashed = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(low[i:i + STEP], high[i:i + STEP])), "<u8")
        votes += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(2 * votes > len(low), bitorder="little").view("<u8").astype(">u8").tobytes()


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (8 bytes) of every row."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [fingerprint(text.as_py(), shingle) for text in part["text"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id bigint, fingerprint binary")


def group_near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4, blocks: int = 6) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``documents`` (``doc_id, text``).

    The component is the smallest id that can be reached over fingerprints with at most ``radius``
    different bits. Equal texts, among them all without words, always share one. A row without an
    id belongs to a component but links nothing, and is alone, with a null component, if no other
    row has its fingerprint.
    """
    shared_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    reached = connected_components(near_links(classes, radius, blocks))
    members = classes.join(reached, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
