"""Test the quality ledger's rule flags. All texts, including low-quality ones, are synthetic."""

import random
from collections import Counter
from dataclasses import replace

from ebbtide.llm import quality_rules, queries, queries_sql
from ebbtide.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    MEASURES,
    QualityPolicy,
)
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
from tests.support import rows, count_shuffles

CLEAN_TEXT = generate_text(3, 60)
TEXT_VARIANTS = [
    CLEAN_TEXT,
    generate_text(3, 19),
    " ".join([CLEAN_TEXT] * 2),
    CLEAN_TEXT.replace(" ", " | "),
    CLEAN_TEXT.upper(),
    CLEAN_TEXT.upper().replace(" ", "!! "),
    CLEAN_TEXT.replace(" ", "\n"),
    "\n".join(str(1000 + number) for number in range(60)),
]


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices("ab  \n", k=rng.randrange(300))) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *noise,
        *(generate_text(n, 60, vocabulary=2) for n in range(20)),
    ]
    ids = [None, *(i // 2 for i in range(1, len(texts)))]
    ledger = quality_rules.build_quality_ledger(
        with_clashing_columns(make_corpus(spark, texts, ids))
    )
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert Counter(rows(ledger, "doc_id", *MEASURES[:5])) == Counter(expected)


def test_policies_apply_to_persisted_rule_flags(spark, tmp_path):
    quality_rules.build_quality_ledger(
        make_corpus(spark, TEXT_VARIANTS), str(tmp_path / "ledger")
    )
    ledger = spark.read.parquet(str(tmp_path / "ledger"))

    def get_passing_ids(policy):
        evaluated = quality_rules.apply_policy(ledger, policy)
        return [doc_id for (doc_id,) in rows(evaluated.filter("kept"), "doc_id")]

    assert get_passing_ids(BASE_POLICY) == [0, 3, 4, 5, 6, 7]
    assert get_passing_ids(CURRENT_POLICY) == [0, 6]
    assert get_passing_ids(replace(CURRENT_POLICY, version=3, tolerated=0)) == [0]
    assert get_passing_ids(QualityPolicy(0, hard=())) == list(range(len(TEXT_VARIANTS)))


def test_ablation_recovers_documents_rejected_only_by_that_rule(spark):
    report = quality_rules.compute_rule_ablations(
        quality_rules.build_quality_ledger(make_corpus(spark, TEXT_VARIANTS))
    )
    assert rows(report.filter("failing_documents > 0")) == [
        (1, "repetitive", 6, 1, 1, 120),
        (1, "too_short", 6, 1, 1, 19),
        (2, "exclamatory", 2, 1, 0, 0),
        (2, "mostly_capitals", 2, 2, 1, 60),
        (2, "mostly_digits", 2, 1, 1, 60),
        (2, "repetitive", 2, 1, 1, 120),
        (2, "short_lines", 2, 2, 1, 60),
        (2, "short_words", 2, 1, 0, 0),
        (2, "symbol_heavy", 2, 1, 1, 119),
        (2, "too_short", 2, 1, 1, 19),
    ]


def test_filter_preserves_all_columns_without_shuffle(spark):
    docs = with_clashing_columns(
        make_corpus(
            spark, [CLEAN_TEXT, CLEAN_TEXT, None, TEXT_VARIANTS[3]], [1, 1, 1, 2]
        )
    )
    filtered = quality_rules.filter_by_policy(docs)
    assert rows(filtered) == rows(docs.filter(docs.text == CLEAN_TEXT))
    assert count_shuffles(filtered) == 0


def test_empty_corpus(spark):
    assert quality_rules.compute_rule_ablations(
        quality_rules.build_quality_ledger(make_corpus(spark, []))
    ).isEmpty()


def test_matches_sql_on_sample_data(spark, sample_dir):
    ledger = queries.quality_ledger(spark, sample_dir)
    assert_matches_sql(ledger, queries_sql.QUALITY_MEASURES, sample_dir)
    assert ledger.filter("kept AND base_failed").isEmpty()
