"""Test range sharding with sampled split points. All texts are synthetic."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import queries, sharding
from ebbtide.llm.corpus import read_corpus
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    with_clashing_columns,
)
from tests.support import rows


def get_shard_sizes(sharded, size_column):
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = defaultdict(int)
    for shard, slot, size in rows(sharded, "shard", "slot", size_column):
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return shard_sizes


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus with one hot text in a third of the rows and small, uneven other groups."""
    text_expr = "if(id % 3 = 0, repeat('hot', 50), repeat(concat(id DIV 6, ' '), id DIV 6 % 60 + 1))"
    return spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


@pytest.mark.parametrize("samples_per_range", [sharding.SAMPLES_PER_RANGE, 0.5])
def test_shards_are_balanced_and_only_hot_key_is_split(
    skewed, monkeypatch, samples_per_range
):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", samples_per_range)
    sharded = sharding.assign_shards(skewed, 10)
    sizes = get_shard_sizes(sharded, sharding.record_size())
    assert sizes == pytest.approx(
        dict.fromkeys(range(10), sum(sizes.values()) / 10), rel=0.06
    )
    shards_per_text = sharded.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert rows(shards_per_text.filter("shards > 1"), "text") == [("hot" * 50,)]


def test_shards_are_key_ranges_independent_of_input_partitioning(skewed):
    original_rows, repartitioned_rows = (
        rows(
            sharding.assign_shards(docs, 4, F.col("text")),
            "shard",
            "slot",
            "text",
            "doc_id",
        )
        for docs in (skewed, skewed.repartition(3))
    )
    assert (
        original_rows
        == repartitioned_rows
        == sorted(original_rows, key=lambda row: row[2:])
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    docs = with_clashing_columns(
        make_corpus(spark, texts * 2, [None, *range(1, len(texts))] * 2)
    )
    sharded = sharding.assign_shards(
        docs.withColumn("slot", F.lit("taken")), 40, F.col("text")
    )
    sharding.write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert set(get_shard_sizes(written, sharding.record_size())) <= set(range(40))
    assert rows(written.drop("shard", "slot")) == rows(docs)


def test_empty_corpus(spark):
    assert sharding.assign_shards(make_corpus(spark, []), 3).isEmpty()


def test_manifest_is_accurate_and_balanced_on_sample_data(spark, sample_dir):
    manifest = queries.balanced_shards(spark, sample_dir)
    corpus_rows = rows(
        read_corpus(spark, sample_dir), "doc_id", F.col("text").cast("binary")
    )
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in corpus_rows
    ]
    assert rows(manifest, "doc_id", "size", "text_crc32") == expected
    sizes = get_shard_sizes(manifest, "size").values()
    max_record_size = max(row[1] for row in expected)
    assert max(sizes) <= sum(sizes) / 40 + max_record_size
