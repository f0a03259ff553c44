"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before kept, and the folder of the
raw tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import queries, secret_scan, sequence_packing, simhash_dedup, source_mixing, toxicity
from strata.llm.shared import read_corpus, stored


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose expected severity of toxic language is too high."""
    return toxicity.without_toxic(documents, read_corpus(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_of_each(documents, shingle_words=4, max_bits=4)


def remove_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take live-looking credentials out of the texts."""
    return secret_scan.without_live_secrets(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents into a mix that favours small sources."""
    return source_mixing.in_mixed_order(documents, source_mixing.tempered_weights(documents))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence, in the order of the mix."""
    return sequence_packing.packed_in_order(documents, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    documents = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), f"corpus/{name}")
    return documents
