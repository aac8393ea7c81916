"""Links between bit strings that differ in few places, without comparing all pairs.

A fingerprint of ``bits`` bits is cut into blocks. Two fingerprints that differ in at most
``radius`` bits agree in at least ``blocks - radius`` whole blocks, so they meet in the table of at
least one choice of that many blocks, with the agreeing bits as their key. Only fingerprints with
equal keys are compared.

Within a key, links are found by spreading from one fingerprint to
all others in reach that aren't linked yet: this leaves one link for each fingerprint instead of
one for each pair, and connects exactly what all links would connect. The fingerprints of a
key with more than ``TILE`` of them are compared tile by tile, in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.hints import broadcast_if_small
from storeflow.llm.words import mixed

TILE = 20_000


def block_masks(radius: int, blocks: int, bits: int) -> np.ndarray:
    """The bits that each table compares, as rows of 64-bit words: every choice of
    ``blocks - radius`` blocks."""
    edges = [round(i * bits / blocks) for i in range(blocks + 1)]
    tables = []
    for choice in combinations(range(blocks), blocks - radius):
        used = np.zeros(bits, np.uint8)
        for block in choice:
            used[edges[block]:edges[block + 1]] = 1
        tables.append(np.packbits(used, bitorder="little").view("<u8"))
    return np.array(tables)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Different bits of fingerprints held as rows of 64-bit words."""
    return np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)


def near_links(fingerprints: DataFrame, radius: int, blocks: int, bits: int = 64) -> DataFrame:
    """Links ``a, b`` between ids that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has ``id`` and ``fingerprint`` (binary, ``bits`` bits); equal fingerprints
    should come once. Two ids are connected by the result exactly if a chain of near fingerprints
    connects them. Rows with a null are left out.
    """
    masks = block_masks(radius, blocks, bits)

    def tables(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            value = _words(part["fingerprint"], bits)
            for i, mask in enumerate(masks):
                key = np.zeros(len(value), np.uint64)
                for word in (value & mask).T:
                    key = mixed(key ^ word, i + 1)
                # Half a hash is enough: fingerprints whose keys only happen to be equal are compared in vain.
                yield pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)), part["id"], part["fingerprint"]],
                                                 names=["key", "id", "fingerprint"])

    keyed = fingerprints.select(F.col("id").cast("bigint").alias("id"), "fingerprint").dropna().mapInArrow(
        tables, "key int, id bigint, fingerprint binary")
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(f"n > {TILE}").select(
        "key", F.expr(f"int(ceil(n / {TILE}))").alias("tiles")).checkpoint()
    tiled = keyed.join(broadcast_if_small(large, large.count()), "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    # A tile of a large key meets itself and each other tile once.
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.least(tile, other) * F.col("tiles") + F.greatest(tile, other))
    dealt = tiled.select("key", F.explode(pairs).alias("tiles"), "id", "fingerprint")
    return dealt.repartition("key", "tiles").sortWithinPartitions("key", "tiles", "id").mapInArrow(
        _linked(radius, bits), "a bigint, b bigint").distinct()


def _words(fingerprints: pa.Array, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(fingerprints.to_pylist()), "<u8").reshape(-1, bits // 64)


def _linked(radius: int, bits: int):
    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, value = np.zeros((0, 2), np.int64), np.zeros(0, np.int64), np.zeros((0, bits // 64), np.uint64)
        for part in parts:
            if not len(part):
                continue
            group = np.r_[group, np.stack([part["key"].to_numpy(), part["tiles"].to_numpy()], 1)]
            ids, value = np.r_[ids, part["id"].to_numpy()], np.r_[value, _words(part["fingerprint"], bits)]
            # The last group may go on in the next batch.
            other = np.flatnonzero((group != group[-1]).any(1))
            last = other[-1] + 1 if len(other) else 0
            yield _links(group[:last], ids[:last], value[:last], radius)
            group, ids, value = group[last:], ids[last:], value[last:]
        yield _links(group, ids, value, radius)

    return link


def _links(group: np.ndarray, ids: np.ndarray, value: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links of whole, adjoining groups: pairs all at once, larger groups one by one."""
    first = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(1)][:len(group)])
    size = np.diff(np.r_[first, len(group)])
    pair = first[size == 2]
    near = pair[distance(value[pair], value[pair + 1]) <= radius]
    links = [np.stack([near, near + 1])]
    links += [i + spread(value[i:i + n], radius) for i, n in zip(first[size > 2], size[size > 2])]
    a, b = ids[np.concatenate(links, 1)]
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def spread(value: np.ndarray, radius: int) -> np.ndarray:
    """Links, as two rows of places, that connect the fingerprints as all near pairs would."""
    left, links = np.arange(len(value)), [np.zeros((2, 0), np.int64)]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            place = reached.pop()
            near = distance(value[left], value[place]) <= radius
            if near.any():
                found = left[near]
                links.append(np.stack([np.full(len(found), place), found]))
                reached.extend(found)
                left = left[~near]
    return np.concatenate(links, 1)
