"""Prepares a corpus for training a language model.

The stages run in order over the table ``documents``: rules learned from labelled documents reject
poor ones, boilerplate lines go, one document of each group of near duplicates stays, documents that
contain benchmark items go, and the rest is encoded to token ids.  Each stage's result is written
to the session's shared folder and read by the next, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.llm.byte_pair_encoding import encode_documents
from corvid.llm.decision_lists import good_documents, learn_quality_rules
from corvid.llm.decontamination import remove_contaminated
from corvid.llm.near_duplicates import drop_near_duplicates
from corvid.llm.queries import digests, tokenizer_file
from corvid.llm.site_boilerplate import remove_boilerplate
from corvid.llm.stored import stored, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed checks and the rules learned from the table ``labels``."""
    rules = learn_quality_rules(docs, table(spark, folder, "labels"))
    return good_documents(docs, rules)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that are common on their source."""
    return remove_boilerplate(docs).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    return remove_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as bytes, with their number and digests."""
    encoded = encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return digests(encoded)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage over ``documents`` of ``folder`` and return the encoded documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
