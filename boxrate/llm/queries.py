"""Jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns a DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxrate.llm import centroids, embedding_neighbors, license_scan, main_text, manifest, ngram_join, page_layouts, piece_encoding, quality_rules, repeats, sharding, source_mix, token_records, warc
from boxrate.llm.scratch import shared_folder, stored

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 16
SEED = 2024
ARCHIVE_DATE = "2024-01-01T00:00:00Z"

#: Labelled pages that the extraction of main texts is trained on.
TRAINING_PAGES = 600

#: One document in so many is altered to try the proofs of the manifest.
ALTERED_ONE_IN = 5

#: Shares that differ from an equal split, by level of the source tree.
MIX_WEIGHTS = {"domain": {"reference": 2.0}, "lang": {"en": 6.0, "de": 2.0}}
#: Share of all tokens that the mix takes, so that the weights can take effect.
MIX_SHARE = 0.8


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the web pages to an archive, read it back and return what it says of each page."""
    index = warc.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), shared_folder(spark, "archive"), ARCHIVE_DATE)
    return warc.read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text again."""
    return piece_encoding.encoded(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}", check=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether to keep it."""
    return quality_rules.quality_report(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return ngram_join.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files, read them back and return where each document lies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_records.read_tokens(token_records.write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/{BYTE_TOKENIZER}", END_ID, shared_folder(spark, "tokens")))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return sharding.text_shards(spark.read.parquet(f"{folder}/documents.parquet"), SHARDS, SEED)


def source_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents taken to the target weights, and how many epochs take each."""
    mixed = mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"), epochs=4)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "copies")


def mixed_documents(docs: DataFrame, epochs: int) -> DataFrame:
    """``docs`` taken to the weights above. Sources with a number from 10 count as reference works, others as web."""
    number = F.regexp_extract("source", r"(\d+)$", 1)
    domain = F.when(F.try_to_number(number, F.lit("999999999")) >= 10, "reference").otherwise("web")
    return source_mix.mixed_sources(docs.withColumn("domain", domain), ["domain", "lang", "source"], MIX_WEIGHTS, MIX_SHARE, epochs, SEED)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return license_scan.license_report(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that an earlier document has."""
    return repeats.repeat_report(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return embedding_neighbors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in the manifest of its source and of the corpus, tried on texts of which some were altered.

    The texts of about a fifth of the documents are put in lower case before the trial,
    so those with capital letters must fail.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % ALTERED_ONE_IN == 0
    leaf = manifest.row_digest(*columns)
    tried = F.when(altered, manifest.row_digest(*columns[:-1], F.translate("text", letters, letters.lower()))).otherwise(leaf)
    leaves = stored(docs.select("doc_id", "source", leaf.alias("leaf"), tried.alias("tried")), "leaves")
    proofs = manifest.with_proofs(leaves, "source", "doc_id", "leaf").withColumn("folded_root", manifest.folded(F.col("tried"), F.col("witness")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.witness_text(F.col("witness")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, and how tight the clusters are."""
    return centroids.clustered(spark.read.parquet(f"{folder}/embeddings.parquet"), dimensions=64, clusters=8, rounds=10, seed=3)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    model = main_text.trained_model(spark, page_layouts.labelled_pages(TRAINING_PAGES, SEED), SEED)
    return main_text.main_texts(spark.read.parquet(f"{folder}/pages.parquet"), model)
