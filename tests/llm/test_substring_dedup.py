"""Test substring deduplication against a brute-force n-gram index. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import counting, queries, queries_sql, substring_dedup
from ebbtide.llm.corpus import normalize_whitespace
from ebbtide.llm.substring_dedup import SketchSettings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_corpus,
    generate_text,
    word_ngrams,
    with_clashing_columns,
    words_of,
)
from tests.support import get_physical_plan, rows


def brute_force_dedup(ids, texts, window):
    ranks = [math.inf if doc_id is None else doc_id for doc_id in ids]
    min_rank = {}
    for rank, text in zip(ranks, texts, strict=True):
        for ngram in word_ngrams(words_of(text), window):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for doc_id, rank, words in zip(ids, ranks, map(words_of, texts), strict=True):
        repeat_starts = [
            i
            for i, ngram in enumerate(word_ngrams(words, window))
            if min_rank[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        deduplicated = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated


@pytest.mark.parametrize(
    ("window", "sketch"),
    [
        pytest.param(13, SketchSettings(), id="defaults"),
        pytest.param(
            6, SketchSettings(depth=1, cells_per_byte=0), id="a saturated sketch"
        ),
        pytest.param(1, SketchSettings(depth=3, block_bytes=50_000), id="many blocks"),
    ],
)
def test_finds_all_repeats_for_any_sketch_settings(spark, window, sketch):
    rng = random.Random(window)
    passage = generate_text(9, 60)
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT[-400:]]
    texts += [generate_text(n, rng.randrange(80), vocabulary=2) for n in range(100)]
    texts += [
        f"{generate_text(n, 20)} {passage[rng.randrange(300) :]}"
        for n in range(100, 200)
    ]
    ids = [rng.choice([None, -(2**62), 2**62, *range(-60, 60)]) for _ in texts]
    result = substring_dedup.find_repeats(
        make_corpus(spark, texts, ids), window, sketch
    )
    actual = rows(
        result, "doc_id", "n_words", "n_removed", normalize_whitespace("text")
    )
    assert Counter(actual) == Counter(brute_force_dedup(ids, texts, window))


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = make_corpus(spark, ["a b c", " x\ta b\n c y\n\nz  a b c\n", "c y z q"])
    result = substring_dedup.find_repeats(docs, window=3)
    actual = {row.doc_id: (row.text, row.removed_spans) for row in result.collect()}
    assert actual == {
        0: ("a b c", []),
        1: (" x\ty\n\nz  ", [(1, 4), (6, 9)]),
        2: ("q", [(0, 3)]),
    }
    assert (
        get_physical_plan(result).count("ReusedExchange [doc_id") == 2
    ), "the texts are shuffled only once"


def test_removal_keeps_other_columns_and_drops_emptied_rows(spark):
    docs = with_clashing_columns(
        make_corpus(spark, ["a b c", "a b c", "a b c d", None, ""])
    )
    expected = docs.filter("doc_id <> 1").withColumn(
        "text", F.expr("if(doc_id = 2, 'd', text)")
    )
    deduplicated = substring_dedup.remove_repeats(docs, window=3)
    assert (deduplicated.columns, rows(deduplicated)) == (docs.columns, rows(expected))


def test_sketch_prunes_unique_ngrams_and_candidates_are_deduplicated_per_block(spark):
    docs = make_corpus(
        spark,
        [
            *(generate_text(n, 512) for n in range(100)),
            *[generate_text(100, 22)] * 5000,
        ],
    )
    blocks = counting.deal_blocks(docs.select("doc_id", "text"))
    candidates = substring_dedup.find_candidate_repeats(blocks, 13, SketchSettings())
    n_hashes = candidates.agg(F.sum(F.octet_length("hashes") / 8)).first()[0]
    assert 10 * blocks.count <= n_hashes < 0.05 * 100 * 500


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    texts = [
        *[generate_text(1, 40)] * 1000,
        *(f"{generate_text(n, 25)} {generate_text(1, 15)}" for n in range(2, 2002)),
    ]
    ids = [*[900] * 1000, *range(2000)]
    sketch = SketchSettings(block_bytes=30_000)
    docs = make_corpus(spark, texts, ids)
    blocks = counting.deal_blocks(docs, sketch.block_bytes)
    assert (
        max(Counter(rows(blocks.rows, "block")).values())
        < 2 * len(texts) / blocks.count
    )
    result = substring_dedup.find_repeats(docs, sketch=sketch)
    actual = rows(
        result, "doc_id", "n_words", "n_removed", normalize_whitespace("text")
    )
    assert Counter(actual) == Counter(brute_force_dedup(ids, texts, 13))


def test_empty_corpus(spark):
    assert substring_dedup.remove_repeats(make_corpus(spark, [])).isEmpty()


def test_matches_sql_on_sample_data(spark, sample_dir):
    passages = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(passages, queries_sql.REPEATED_PASSAGES, sample_dir)
