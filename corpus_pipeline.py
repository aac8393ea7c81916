"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir): the documents that the stage before it left, and the
folder that holds the other tables. All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.hints import broadcast_if_small
from storeflow.llm import language, mixing, near_duplicates, packing, queries, toxicity
from storeflow.session import new_folder, shared_dir

#: Documents with at least this score are dropped.
TOXIC = 0.5


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't among ``ids``; rows without one stay."""
    ids = ids.select(F.col(ids.columns[0]).alias("_dropped")).checkpoint()
    return docs.join(broadcast_if_small(ids, ids.count()), docs[key] == F.col("_dropped"), "left_anti")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells texts that share an id apart; null for rows without an id."""
    return docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words and those whose language can't be told. If no document declares
    a language, all stay."""
    keyed = with_key(docs)
    found = language.identify(keyed, "_key")
    return without(keyed, found.filter("language is not null and not accepted").select("_key").distinct(), "_key").drop("_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones among them."""
    return toxicity.without_toxic(docs, toxicity.train(docs, queries.table(spark, sf_dir, "labels")), TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of its rows
    if it repeats. Texts that share an id but no group are separate documents; rows without an id
    all stay."""
    keyed = with_key(docs)
    found = near_duplicates.group_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    groups = found.filter("doc_id is not null").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    ids = keyed.filter("_key is not null").groupBy("_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    members = ids.join(groups, "_key").checkpoint()
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key", "rows")).alias("first")).select("first.*").checkpoint()
    repeated = first.filter("rows > 1").select(F.col("_key").alias("_repeated")).checkpoint()
    dropped = members.join(first, "_key", "left_anti").select("_key").unionByName(repeated.toDF("_key"))
    others = without(keyed, dropped, "_key")
    once = keyed.join(broadcast_if_small(repeated, repeated.count()), keyed["_key"] == F.col("_repeated"), "left_semi")
    return others.unionByName(once.dropDuplicates(["_key"])).drop("_key")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight to 1.5 times the documents' words, none above twice its size."""
    return mixing.mix(docs, queries.mix_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return packing.pack(docs, queries.ranks_path(queries.RANKS))


STAGES = [
    ("language", drop_unreadable),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, writing what each of them leaves."""
    shared_dir(spark)
    docs = queries.table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
