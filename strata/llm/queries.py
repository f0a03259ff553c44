"""Queries that apply the corpus operators to whole tables.

Each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    embedding_dedup, language_model, license_scan, merkle_manifest, secret_scan, sequence_packing, simhash_dedup, source_mixing,
    substring_dedup, tiered_packing, toxicity, vector_codes, vector_search,
)
from strata.llm.shared import read_corpus, stored, usable, with_group_sum


def tokenizer_file() -> str:
    """The packing tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that favours small sources."""
    documents = read_corpus(spark, data_dir, "documents")
    return source_mixing.mix_order(documents, source_mixing.tempered_weights(documents))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected."""
    documents = read_corpus(spark, data_dir, "documents")
    model = toxicity.fit_severity(documents, read_corpus(spark, data_dir, "labels"))
    scored = documents.select("doc_id", toxicity.severity(F.col("text"), model).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= toxicity.REJECT_SEVERITY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return sequence_packing.packed_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file())


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.simhash_groups(read_corpus(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of the finds of the trusted patterns."""
    found = secret_scan.scan_secrets(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with their labels."""
    found = license_scan.scan_licenses(read_corpus(spark, data_dir, "documents"))
    joined = lambda *labels: F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined("phrases.label").alias("base_labels"), joined("phrases.label", "spans.label").alias("labels"), "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(read_corpus(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out from training."""
    part = F.crc32(F.col("doc_id").cast("string")) % 10
    scored = language_model.score_documents(read_corpus(spark, data_dir, "documents"), part != 0)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth embedding with all others, in steps of 1/64."""
    embeddings = read_corpus(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    vectors = embeddings.select("vec_id", steps.alias("vector"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return vector_search.top_inner_products(queries, vectors, k=20).withColumn("score", F.col("score").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return embedding_dedup.embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf and path of every document, and whether half of them, without their line breaks, still verify."""
    documents = read_corpus(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changes = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    one_line = F.when(changes, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    records = stored(documents.select(
        "doc_id", F.col("source").alias("tree"), merkle_manifest.record_digest(*fields, "text").alias("digest"),
        merkle_manifest.record_digest(*fields, one_line).alias("found"),
    ), "merkle_manifest")
    proven = merkle_manifest.build_manifest(records, ["doc_id"]).select(
        "*", merkle_manifest.folded("found", "path").alias("folded"), merkle_manifest.siblings_digest("path").alias("proof"),
    )
    as_text = lambda digest: F.lower(F.hex(digest))
    return proven.select(
        "doc_id", as_text("digest").alias("leaf"), as_text("subroot").alias("subroot"), as_text("root").alias("root"),
        as_text("proof").alias("proof_sha256"), as_text("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def tiered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every part of every document in windows of 512 to 4096 tokens, and their training steps."""
    parts = tiered_packing.pack_windows(read_corpus(spark, data_dir, "documents"), tokenizer_file())
    parts = stored(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "tiered_packing")
    return tiered_packing.in_steps(parts).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with what the code loses, and a digest of the codebooks."""
    embeddings = read_corpus(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    rows, books = vector_codes.encode_vectors(embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return with_group_sum(stored(rows, "vector_codes"), "label", "error", "label_error").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
