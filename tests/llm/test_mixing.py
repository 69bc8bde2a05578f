"""Test per-source targets, the splitting tree and the mixed output. All texts are synthetic."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import mixing, queries
from ebbtide.llm.mixing import MixSettings
from ebbtide.llm.splitting_tree import sample_hypergeometric, split_quotas
from ebbtide.sources import scratch
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows, table

WEIGHTS = "source string, weight double"


def draw_many(spark, population, successes, draws, times):
    params = (F.lit(value).cast("long") for value in (population, successes, draws))
    return [
        hits
        for (hits,) in rows(
            spark.range(times), sample_hypergeometric(*params, F.col("id"))
        )
    ]


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(draw_many(spark, 12, 7, 8, times=20_000))
    pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {hits: n / 20_000 for hits, n in observed.items()} == pytest.approx(
        pmf, abs=0.012
    )
    large_population_samples = draw_many(spark, 10**6, 3 * 10**5, 5 * 10**5, times=400)
    assert fmean(large_population_samples) == pytest.approx(150_000, abs=40)
    assert pvariance(large_population_samples) == pytest.approx(52_500, rel=0.25)


@pytest.mark.parametrize("shards", [1, 7, 150])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = [(0, 3000), (1, 1), (2, 0), (3, 777)]
    splits = rows(
        split_quotas(table(spark, quotas, "stratum int, count bigint"), shards, seed=1)
    )
    blocks = [
        (stratum, start + n)
        for _, stratum, start, count in splits
        for n in range(count)
    ]
    assert sorted(blocks) == [
        (stratum, n) for stratum, count in quotas for n in range(count)
    ]
    shard_sizes = [
        sum(row[3] for row in splits if row[0] == shard) for shard in range(shards)
    ]
    assert sum(shard_sizes) == 3778 and max(shard_sizes) - min(shard_sizes) <= 1


@pytest.fixture(scope="module")
def docs(spark):
    """Return ten-word documents, most of them from a single source."""
    sources = ["B"] * 6000 + ["a"] * 100 + ["é"] * 1500 + [None] * 2400
    return make_corpus(spark, ["word " * 10] * len(sources), sources=sources)


def test_redistributes_capped_quota_and_mixes_sources_evenly_across_shards(docs):
    settings = MixSettings(shards=5, block_words=20)
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs), settings)
    per_source = mix.ledger().groupBy("source", "target")
    assert rows(per_source.agg(F.sum("taken"), F.min("copies"), F.max("copies"))) == [
        ("B", 26_000, 26_000, 0, 1),
        ("a", 3_000, 3_000, 3, 3),
        ("é", 45_000, 45_000, 3, 3),
        (None, 26_000, 26_000, 1, 2),
    ]
    placement_columns = ("shard", "position", "document.source", "document.doc_id")
    copies = rows(mix.copies, *placement_columns)
    assert [row[:2] for row in copies] == [
        (shard, n) for shard in range(5) for n in range(2000)
    ]
    for start in range(0, len(copies), 1000):
        chunk_sources = [row[2] for row in copies[start : start + 1000]]
        assert chunk_sources.count("é") == pytest.approx(450, abs=80)
    repartitioned_mix = mixing.plan_mix(
        docs.repartition(3), mixing.assign_cyclic_weights(docs), settings
    )
    assert rows(repartitioned_mix.copies, *placement_columns) == copies


def test_apply_mix_preserves_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "twin", "twin", "unwanted", "unlisted"]
    sources = [*[None] * (len(texts) - 2), "zero", "other"]
    ids = [*range(len(texts) - 4), None, None, 90, 91]
    corpus = with_clashing_columns(make_corpus(spark, texts, ids, sources))
    weights = table(
        spark, [(None, 0.5), (None, 0.5), ("zero", 0.0), ("absent", 9.0)], WEIGHTS
    )
    mixed = mixing.apply_mix(
        corpus, mixing.plan_mix(corpus, weights, MixSettings(9, max_epochs=2))
    )
    eligible = corpus.where(r"source IS NULL AND text RLIKE r'\S'")
    assert (mixed.columns, rows(mixed)) == (
        corpus.columns,
        rows(eligible.union(eligible)),
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus(spark, texts):
    blank_docs = make_corpus(spark, texts)
    ledger = mixing.plan_mix(
        blank_docs, mixing.assign_cyclic_weights(blank_docs)
    ).ledger()
    assert rows(ledger, "size", "target", "taken") == [(0, 0, 0)] * len(texts)


def test_meets_targets_on_sample_data_without_python_operators(
    spark, sample_dir, monkeypatch
):
    plans, original_stored = [], scratch.stored

    def stored_spy(df):
        plans.append(get_physical_plan(df))
        return original_stored(df)

    for module in (scratch, mixing):
        monkeypatch.setattr(module, "stored", stored_spy)
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        by_source[row.source].append(row)
    for group in by_source.values():
        assert (
            abs(sum(r.taken for r in group) - group[0].target)
            <= max(r.size for r in group) / 2
        )
        assert all(row.taken <= 3 * row.size for row in group)
    total_words = sum(group[0].source_size for group in by_source.values())
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(
        total_words
    )
    assert plans and not re.search("Python|Pandas|Arrow|RDD", "".join(plans))
