"""Token totals by source, language and tokenizer version, kept current by signed deltas.

A batch of changes is counted once and reduced to additive deltas: +1 document and +n tokens for an
insert, the negative for a delete, both for a revision. The deltas are committed as one batch of a
small table, and the totals are the sum of all committed batches, so no change ever recounts the
corpus. A batch id counts once: committing it again, after a crash or by mistake, changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.tokenizer import encoding, read_ranks
from storeflow.sources import batches

GROUP = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """``sign, source, lang, tokenizer, tokens`` of every row of ``changes`` and every tokenizer.

    ``changes`` has ``text, source, lang, sign``; sign is 1 for text that was added and -1 for text
    that was removed, so a revised document is two rows. ``tokenizers`` maps a version's name to
    its rank file. A null text has no tokens; null sources and languages are groups of their own.
    """
    ranks = {name: read_ranks(path) for name, path in tokenizers.items()}
    shared = changes.sparkSession.sparkContext.broadcast(ranks)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {name: encoding(data) for name, data in shared.value.items()}
        for part in parts:
            texts = part["text"].to_pylist()
            for name, encoder in encoders.items():
                tokens = [len(encoder.encode_ordinary(text)) if text else 0 for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["sign"], part["source"], part["lang"], pa.array([name] * len(part)), pa.array(tokens, pa.int64())],
                    names=["sign", *GROUP, "tokens"])

    narrow = changes.select("text", "source", "lang", F.col("sign").cast("int").alias("sign"))
    return narrow.mapInArrow(count, "sign int, source string, lang string, tokenizer string, tokens bigint")


def deltas(counted: DataFrame) -> DataFrame:
    """Additive totals of counted changes, one row per source, language and tokenizer version."""
    return counted.groupBy(*GROUP).agg(
        F.sum(F.col("sign").cast("bigint")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit(changes: DataFrame, ledger: str, batch_id: str, tokenizers: dict[str, str]) -> None:
    """Count ``changes`` and add them to the ledger folder, unless this batch was committed before."""
    batches.write(deltas(count_tokens(changes, tokenizers)), ledger, batch_id)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; groups that hold
    no document any more are left out."""
    return batches.read(spark, ledger, DELTA_SCHEMA).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 or tokens != 0")
