"""Queries that run the operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` is a corpus directory containing the tables in ``corpus.TABLE_SCHEMAS``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.concurrency import run_concurrently
from ebbtide.llm import (
    cotraining,
    jaccard_join,
    language_model,
    mixing,
    packing,
    quality_rules,
    sharding,
    substring_dedup,
)
from ebbtide.llm.corpus import null_to_empty, read_corpus, normalize_whitespace
from ebbtide.llm.shingles import SimilaritySettings
from ebbtide.llm.tokenizing import tokenize_into_pieces

CLOSE_COPIES = SimilaritySettings(shingle_words=4, percent=85)
SHARDS = 40


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and base and current policy results."""
    ledger = quality_rules.apply_policy(
        quality_rules.build_quality_ledger(read_corpus(spark, data_dir))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    return ledger.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each policy."""
    return quality_rules.compute_rule_ablations(
        quality_rules.build_quality_ledger(read_corpus(spark, data_dir))
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.85 on 4-word shingles)."""
    return jaccard_join.find_similarity_groups(
        read_corpus(spark, data_dir), CLOSE_COPIES
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, and include a text checksum."""
    manifest = read_corpus(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        manifest, SHARDS, F.col("text_hash"), F.col("size")
    )
    return sharded.select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus(spark, data_dir)
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).ledger()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = substring_dedup.find_repeats(read_corpus(spark, data_dir))
    digest = F.sha2(normalize_whitespace("text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return language_model.score_against_rest(read_corpus(spark, data_dir))


def cotrained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities from its text and metadata.

    The two are modeled separately because well-written text can still be toxic. Filter on
    ``kept AND NOT is_toxic``.
    """
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    views = cotraining.extract_views(
        docs, cues=cotraining.select_keywords(docs, labels, "toxic")
    )
    training_jobs = [
        partial(cotraining.co_train, views, labels, label)
        for label in ("quality", "toxic")
    ]
    quality_model, toxicity_model = run_concurrently(spark, training_jobs)
    return cotraining.score_views(views, quality_model, toxic=toxicity_model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(read_corpus(spark, data_dir))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
