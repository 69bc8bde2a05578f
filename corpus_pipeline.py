"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared
checkpoint directory and read back as the next stage's ``docs``, so losing an executor never
recomputes an earlier stage. All stages except the last preserve the ``documents`` columns and any
extra input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import jaccard_join, mixing, packing, quality_rules, substring_dedup
from ebbtide.llm.corpus import read_corpus
from ebbtide.llm.tokenizing import tokenize_into_pieces
from ebbtide.sources.scratch import stored


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, such as those without text."""
    return quality_rules.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping each group's lowest id."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in a lower-id document, drop emptied rows, update ``n_chars``."""
    return substring_dedup.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3. A row appears up to three times with the same id."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per piece.

    Copies of a document created by source mixing are assigned to different sequences.
    """
    capacity = packing.Capacity(copies_apart=mixing.DEFAULT_SETTINGS.max_epochs)
    return packing.pack_pieces(tokenize_into_pieces(docs), capacity)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
