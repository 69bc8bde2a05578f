"""Test Stupid Backoff scores against the recursive definition. All texts are synthetic."""

import math
from collections import Counter

import pytest

from ebbtide.llm import language_model, queries, queries_sql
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
from tests.support import assert_same_rows, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 3 * seed, vocabulary=9) for seed in range(30)),
]


def brute_force_score(text, training_texts, order):
    tokenized = [words_of(training_text) for training_text in training_texts]
    counts = Counter(
        ngram
        for words in tokenized
        for n in range(1, order + 1)
        for ngram in word_ngrams(words, n)
    )
    counts[()] = sum(map(len, tokenized))

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    ngrams = (
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    )
    return math.fsum(math.log10(score(ngram)) for ngram in ngrams)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (4, 600)])
def test_leave_one_out_scores_match_brute_force(spark, order, block_bytes):
    ids = [None, *((i + 1) // 2 for i in range(1, len(TEXTS)))]
    docs = with_clashing_columns(make_corpus(spark, TEXTS, ids))
    scores = language_model.score_against_rest(docs, order, block_bytes=block_bytes)
    expected = [
        (
            ids[i],
            len(words_of(text)),
            brute_force_score(text, TEXTS[:i] + TEXTS[i + 1 :], order),
        )
        for i, text in enumerate(TEXTS)
    ]
    assert_same_rows(rows(scores, "doc_id", "n_words", "log10_score"), expected)


def test_scores_new_documents_with_precomputed_ngram_counts(spark):
    model = language_model.count_ngrams(make_corpus(spark, TEXTS))
    texts = [None, TEXTS[-1], generate_text(99, 80, vocabulary=12), LONG_TEXT]
    scores = language_model.score_documents(make_corpus(spark, texts), model)
    actual = rows(scores, "doc_id", "log10_score", "perplexity")
    expected = [(i, brute_force_score(text, TEXTS, 3)) for i, text in enumerate(texts)]
    assert_same_rows([row[:2] for row in actual], expected)
    null_ppl, seen_ppl, similar_ppl, unrelated_ppl = (row[2] for row in actual)
    assert null_ppl is None and seen_ppl < similar_ppl < unrelated_ppl


def test_single_word_and_empty_corpus(spark):
    scores = language_model.score_against_rest(make_corpus(spark, ["word"]))
    assert_same_rows(rows(scores), [(0, 1, 1, 1, math.log10(0.4), 2.5)])
    assert language_model.score_against_rest(make_corpus(spark, [])).isEmpty()


def test_matches_sql_on_sample_data(spark, sample_dir):
    scores = queries.backoff_scores(spark, sample_dir)
    assert_matches_sql(scores, queries_sql.BACKOFF_SCORES, sample_dir)
