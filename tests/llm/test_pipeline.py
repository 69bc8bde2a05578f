"""Test the five pipeline stages end to end on synthetic documents with injected defects."""

from collections import Counter

import corpus_pipeline
from ebbtide.sources.scratch import stored
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows


def run_and_check_stages(spark, docs):
    """Return each stage's output, asserting that intermediate outputs keep the input schema."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or results[-1].dtypes == docs.dtypes
        results.append(stored(stage(spark, results[-1] if results else docs, "")))
    return results


def test_each_stage_produces_expected_output(spark):
    clean = [generate_text(seed, 100) for seed in range(100, 130)]
    passage = generate_text(7, 60)
    texts = [*clean, "too short", clean[0].upper(), clean[1], f"{clean[2]} edited"]
    texts += [
        f"{passage}\n{generate_text(8, 50)}",
        f"{passage}\n{generate_text(9, 50)}",
    ]
    sources = ["large" if i % 5 else "small" for i in range(len(texts))]
    filtered, deduplicated, trimmed, mixed, packed = run_and_check_stages(
        spark, make_corpus(spark, texts, sources=sources)
    )

    assert rows(filtered, "doc_id") == [(n,) for n in (*range(30), 32, 33, 34, 35)]
    assert rows(deduplicated, "doc_id") == [(n,) for n in (*range(30), 34, 35)]
    remaining = [*enumerate(clean), (34, texts[34]), (35, generate_text(9, 50))]
    assert rows(trimmed, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in remaining
    ]
    assert set(rows(mixed)) <= set(rows(trimmed))
    # The small source's share (two thirds of 3,160 words) exceeds its cap of 3 x 650 words.
    assert Counter(source for (source,) in rows(mixed, "source")) == {
        "small": 3 * 7,
        "large": 12,
    }
    assert rows(packed.filter("piece = 0"), "doc_id") == rows(mixed, "doc_id")
    assert (
        max(row[1] for row in rows(packed.groupBy("sequence_id").sum("length"))) <= 2048
    )
    assert set(Counter(rows(packed, "sequence_id", "doc_id", "piece")).values()) == {1}


def test_handles_edge_case_duplicate_and_long_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT] * 2
    ids = [*range(len(EDGE_CASE_TEXTS)), None] * 2
    docs = with_clashing_columns(make_corpus(spark, texts, ids, [None] * len(texts)))
    *_, mixed, packed = run_and_check_stages(spark, docs)
    assert rows(mixed, "doc_id", "text") == [(9, EDGE_CASE_TEXTS[9]), (None, LONG_TEXT)]
    assert rows(packed.filter("piece = 0"), "doc_id") == [(9,), (None,)]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and {"ids", "sequence_id", "offset"} <= set(packed.columns)
