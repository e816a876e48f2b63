"""The corpus operators as queries over the tables of a folder.

Each function takes a session and a folder with ``documents.parquet`` and, where named, the tables
``labels`` and ``benchmark``, runs one operator over every row and whole text, and returns its full
result.  Long outputs, such as token ids, come back as lengths and checksums.  The tokenizer files
lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import decision_lists, decontamination, language_id, multi_match_join, near_duplicates, repeated_passages, resharding, secret_scan, site_boilerplate, token_store
from corvid.llm.byte_pair_encoding import encode_documents
from corvid.llm.stored import table
from corvid.session import fresh_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder with the public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that over a tenth of the pages of their source share."""
    return site_boilerplate.remove_boilerplate(table(spark, folder, "documents")).select("doc_id", "source", "text", "n_dropped_lines")


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from a new token store."""
    store = fresh_dir(spark, "token-store")
    token_store.write_tokens(table(spark, folder, "documents"), store, tokenizer_file("word_bpe_49k.json"))
    ids = token_store.read_tokens(spark, store)
    return ids.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 85 % alike."""
    return multi_match_join.similar_groups(table(spark, folder, "documents"), width=4, percent=85)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from the files they lie in to eight shards of nearly equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.col("_metadata.file_name").alias("file"))
    rows = resharding.rewrite_moved(resharding.reshard(docs, "file", 8), fresh_dir(spark, "shards"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return rows.select("doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def suspected_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials of known shapes, and places of random strings."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(secret_scan.SHAPES)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(F.col("base")), 256).alias("base_sha256"), secret_scan.spans_text(every).alias("spans"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the decoded text."""
    return digests(encode_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")))


def digests(encoded: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of encoded documents."""
    return encoded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether fixed checks and learned rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rules = decision_lists.learn_quality_rules(docs, table(spark, folder, "labels"))
    return decision_lists.quality_verdicts(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them by a checksum of the id."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the item and the share they contain."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select("doc_id", "item_id", "containment")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share with an earlier one."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))
