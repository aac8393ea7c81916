"""The corpus operators as queries of (spark, folder), with the settings used in production.

The folder holds the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet. Rank files of
the tokenizers are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import alignment, extraction, fingerprints, language, language_model, mixing, near_duplicates, packing, search, token_counts, token_files, toxicity
from storeflow.session import new_folder

RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
#: Weights of the sources in code point order, over and over.
MIX_WEIGHTS = (5.0, 2.0, 1.0)
#: A document is called toxic from this score on.
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ranks_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_weights(sources: list[str | None]) -> list[float]:
    return [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(sources))]


def in_fold(folds: int, fold: int):
    """Whether the CRC-32 of the id's text leaves the remainder ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    return language.identify(table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its main text, markup, address suffix and host."""
    pages = table(spark, folder, "pages")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([\w-]+)", 1)
    texts = extraction.extract(pages.select("page_id", F.to_json(F.struct("url", declared.alias("lang"))).alias("url"), "html"))
    read = texts.select("page_id", "text", F.from_json("url", "url string, lang string").alias("of")).select("page_id", "text", "of.*")
    return language.identify(read, "page_id", markup="lang", host=None, address="url")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, over a new ledger that the
    documents enter as one batch of inserts."""
    ledger = new_folder(spark, "token-ledger")
    tokenizers = {name.partition(".")[0]: ranks_path(name) for name in (RANKS, MULTILINGUAL_RANKS)}
    token_counts.commit(table(spark, folder, "documents").withColumn("sign", F.lit(1)), ledger, "all documents", tokenizers)
    return token_counts.totals(spark, ledger)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document."""
    return mixing.plan_mix(table(spark, folder, "documents"), mix_weights).select(
        "doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1024 tokens."""
    return packing.pack(table(spark, folder, "documents"), ranks_path(RANKS), keep_ids=False).drop("ids")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out of training."""
    return language_model.score(table(spark, folder, "documents"), in_fold(5, 1))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, how near it is to those of an edited copy and of the next
    document, and whether another document is a near copy."""
    compared = fingerprints.compare_with_next(table(spark, folder, "documents"))
    return fingerprints.with_near_copies(compared).withColumns(
        {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    grouped = near_duplicates.group_near_duplicates(table(spark, folder, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.hex("fingerprint")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", search.quantised(F.col("embedding")).alias("vector"))
    return search.top_products(vectors, F.col("vec_id") % 20 == 0, 20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of a quarter of them are held out of training."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(documents, labels.filter(~in_fold(4, 2)))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", F.coalesce(in_fold(4, 2), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, number of tokens and their checksum, as read back from files of token ids
    that hold all documents."""
    files = new_folder(spark, "token-files")
    token_files.write(table(spark, folder, "documents"), ranks_path(WORD_TOKENIZER), files, end_id=2)
    return token_files.checksums(token_files.read(spark, files))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual that is in the corpus."""
    aligned = alignment.align(table(spark, folder, "documents"), ranks_path(RANKS), ranks_path(PIECES),
                              keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")
