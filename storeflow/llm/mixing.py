"""Mixing sources to target weights in blocks of equal size.

Each source's documents are laid end to end in shards and cut into blocks of equally many words.
Sainte-Laguë apportionment gives every source a whole number of blocks near its target, then
spreads a source's blocks over its shards the same way. A seeded rule picks that many blocks in
each shard; beyond a shard's own blocks they are taken again.

Only the sources' sizes and the shards' sizes reach the driver. Which words of a document are taken
follows from its place in its shard, so no task sees more than one shard.
"""

from __future__ import annotations

import heapq
import random
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.hints import broadcast_if_small
from storeflow.llm import words
from storeflow.session import shared_dir

WORDS = r"[^\x20\x09-\x0D]+"
#: The corpus is cut into about so many shards at most, besides one for each source.
SHARDS = 10_000
#: A source whose target holds fewer blocks than this has smaller ones, down to single words.
LEAST_BLOCKS = 64
#: Primes above any number of blocks in a shard: stepping by one visits every block once.
STEPS = (2147483659, 2147483693, 2147483713, 2147483743, 2147483777, 2147483783, 2147483813)


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, limit: float) -> list[float]:
    """Split ``share`` times all sizes by weight; what exceeds ``limit`` times a source's size is
    shared again among the others by weight."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    rest = share * sum(sizes)
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > limit * sizes[i]}
        for i in full or free:
            targets[i] = limit * sizes[i] if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def apportion(claims: Sequence[float], seats: int, limits: Sequence[int]) -> list[int]:
    """Sainte-Laguë: the seats go one by one to the highest claim / (2 * seats held + 1), the
    first of equal ones, while a party holds fewer than its limit.

    Every party starts from what rounding its share surely leaves it, so that at most two steps a
    party remain.
    """
    share = max(0.0, seats - len(claims) / 2) / (sum(claims) or 1)
    held = [max(0, min(limit, int(claim * share - 0.5))) for claim, limit in zip(claims, limits)]
    queue = [(-claim / (2 * n + 1), i) for i, (claim, n, limit) in enumerate(zip(claims, held, limits)) if n < limit and claim > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heappush(queue, (-claims[i] / (2 * held[i] + 1), i))
    return held


def plan_mix(documents: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.5,
             limit: float = 2.0, block_words: int = 64, shard_words: int = 200_000, seed: int = 0) -> DataFrame:
    """What a mix takes of every document of ``documents`` (``doc_id, text, source``).

    ``weigh`` gives the weights of the sources, which it gets in code point order, null last. The
    mix holds ``share`` times all words, but at most ``limit`` times any source's.

    A shard holds about ``shard_words`` words, or more in a corpus of over ``SHARDS`` such shards.

    Returns ``doc_id, source, size, source_size, target, passes, ranges, taken``: the words of the
    document and of its source, the source's target, how often the document is taken as a whole,
    which word ranges are taken once more, and the number of words taken. Null and empty texts have
    no words and nothing taken of them. Rows with equal ids are separate documents. The same seed
    gives the same mix.
    """
    return _plan(documents, [], weigh, share, limit, block_words, shard_words, seed).select(
        "doc_id", "source", "size", "source_size", "target", "passes", "ranges", "taken")


def mix(documents: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.5,
        limit: float = 2.0, block_words: int = 64, shard_words: int = 200_000, seed: int = 0) -> DataFrame:
    """The mixed corpus that :func:`plan_mix` plans: a row for every pass over a document, with the
    columns of ``documents``.

    A last, partial pass holds the taken word ranges in order; ``n_chars`` follows the text.
    Documents of which nothing is taken are left out. Each row carries its own part of the plan, so
    ids may repeat or be null.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_chars")]
    planned = _plan(documents, ["text", F.struct(*rest).alias("rest")], weigh, share, limit, block_words, shard_words, seed)
    nothing = F.expr("cast(array() as array<array<struct<low:bigint,high:bigint>>>)")
    whole = F.expr("transform(sequence(1, int(passes)), i -> cast(null as array<struct<low:bigint,high:bigint>>))")
    parts = F.concat(F.when(F.col("passes") > 0, whole).otherwise(nothing), F.when(F.size("ranges") > 0, F.array("ranges")).otherwise(nothing))
    passes = planned.filter("taken > 0").select("text", "rest", F.explode(parts).alias("part"))
    cut = passes.mapInArrow(_cut, passes.schema)
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint").alias("n_chars")}
    return cut.select(*[own[c] if c in own else F.col(f"rest.`{c}`") for c in documents.columns])


def _plan(documents: DataFrame, carried: list[Column | str], weigh: Callable[[list[str | None]], Sequence[float]], share: float,
          limit: float, block_words: int, shard_words: int, seed: int) -> DataFrame:
    """The plan's columns for every row of ``documents``, beside those ``carried`` along."""
    spark = documents.sparkSession
    shared_dir(spark)
    measures = [
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(seed)).alias("place")]
    sized = documents.select(*measures).checkpoint()
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source))
    sizes = [r["size"] for r in sources]
    shard_words = max(shard_words, sum(sizes) // SHARDS)
    targets = target_sizes(sizes, weigh([r.source for r in sources]), share, limit)
    facts = spark.createDataFrame(
        [(r.source, r["size"], t, -(-r["size"] // shard_words) or 1) for r, t in zip(sources, targets)],
        "source string, source_size bigint, target double, shards bigint")

    def sharded(rows: DataFrame) -> DataFrame:
        return _with(rows, facts, len(sources), ["source"]).withColumn("shard", F.expr("pmod(place, shards)"))

    shards: dict[str | None, list] = {}
    for row in sharded(sized).groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("source", "shard").collect():
        shards.setdefault(row.source, []).append(row)
    quotas = apportion(targets, round(sum(targets) / block_words), [-int(-limit * n // block_words) for n in sizes])
    cells = []
    for row, quota, target in zip(sources, quotas, targets):
        own, words_each = shards[row.source], max(1, min(block_words, int(target / LEAST_BLOCKS)))
        if words_each < block_words:
            quota = round(target / words_each)
        blocks = [max(1, round(cell["size"] / words_each)) for cell in own]
        held = apportion([cell["size"] for cell in own], quota, [int(limit * n) for n in blocks])
        for cell, n, taken in zip(own, blocks, held):
            pick = random.Random(f"{seed} {row.source} {cell.shard}")
            cells.append((row.source, cell.shard, cell["size"], n, taken // n, taken % n, pick.choice(STEPS), pick.randrange(n)))
    chosen = spark.createDataFrame(cells, "source string, shard bigint, shard_size bigint, blocks bigint, passes bigint, "
                                          "extra bigint, step bigint, first bigint")
    rows = documents.select(*measures, *carried) if carried else sized
    order = ["place", "doc_id", "size", *(["text"] if carried else [])]
    before = Window.partitionBy("source", "shard").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = _with(sharded(rows).withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))), chosen, len(cells), ["source", "shard"])
    ranges = F.when((F.col("size") > 0) & (F.col("extra") > 0), _taken_blocks()).otherwise(F.expr("array()"))
    planned = placed.withColumn("ranges", ranges.cast("array<struct<low:bigint,high:bigint>>"))
    extra = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda n, r: n + r["high"] - r["low"])
    return planned.withColumn("taken", F.col("passes") * F.col("size") + extra)


def _with(rows: DataFrame, facts: DataFrame, count: int, keys: list[str]) -> DataFrame:
    """Join facts on keys that may be null."""
    facts = facts.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(broadcast_if_small(facts, count), same).drop(*[f"_{k}" for k in keys])


def _taken_blocks() -> Column:
    """The document's part of every picked block, as word ranges. Word w of a shard lies in block
    floor(((w + 1) * blocks - 1) / shard_size)."""
    return F.expr("""
        transform(
            filter(
                sequence(((start + 1) * blocks - 1) div shard_size, ((start + size) * blocks - 1) div shard_size),
                k -> (k * step + first) % blocks < extra),
            k -> struct(greatest(k * shard_size div blocks - start, 0L) as low,
                        least((k + 1) * shard_size div blocks - start, size) as high))""")


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text down to its word ranges; null ranges leave it whole."""
    for part in parts:
        kept = part["part"].to_pylist()
        for first, text, offsets in words.text_runs(part["text"]):
            start, end, count = words.spans(text, offsets)
            place, texts = np.r_[0, np.cumsum(count)], []
            for i, ranges in enumerate(kept[first:first + len(count)]):
                if ranges is None:
                    texts.append(text[offsets[i]:offsets[i + 1]].tobytes().decode())
                    continue
                pieces: list[list[int]] = []
                for low, high in ((place[i] + r["low"], place[i] + r["high"]) for r in ranges if r["high"] > r["low"]):
                    if pieces and pieces[-1][1] == low:
                        pieces[-1][1] = high
                    else:
                        pieces.append([low, high])
                texts.append(" ".join(text[start[low]:end[high - 1]].tobytes().decode() for low, high in pieces))
            run = part.slice(first, len(texts))
            yield run.set_column(run.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
