"""Tests for similarity digests of statistically improbable features. All texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import arrays, fingerprints
from ebbtide.llm.fingerprints import (
    NUM_ENTROPY_CLASSES,
    MIN_WINS,
    WINDOW,
    digest,
    likeness,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    "y" * 31,
    "z" * 32,
    *(generate_text(seed, 9 * seed**2) for seed in range(15)),
]


def brute_force_entropy_classes(text):
    data = (text or "").encode()
    histograms = (
        Counter(data[offset : offset + WINDOW])
        for offset in range(len(data) - WINDOW + 1)
    )
    return [
        sum(round(8 * n * math.log2(n)) for n in histogram.values())
        for histogram in histograms
    ]


def brute_force_digest(text, ranks):
    data = (text or "").encode()
    ranked = [
        (ranks[class_id], offset)
        for offset, class_id in enumerate(brute_force_entropy_classes(text))
    ]
    window_ends = range(1, len(ranked) + WINDOW) if ranked else ()
    win_counts = Counter(
        min(ranked[max(0, end - WINDOW) : end])[1] for end in window_ends
    )
    features = [
        data[offset : offset + WINDOW]
        for offset in sorted(win_counts)
        if win_counts[offset] >= MIN_WINS
    ]
    features = list(dict.fromkeys(features or filter(None, [data])))
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for index, feature in enumerate(features):
        span = np.array([0]), np.array([len(feature)])
        (feature_hash,) = arrays.hash_ranges(
            np.frombuffer(feature, np.uint8), *span
        ).tolist()
        bloom_filters[
            index // 160, [feature_hash >> shift & 2047 for shift in range(0, 55, 11)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


@pytest.fixture(scope="module")
def ranks(spark):
    return fingerprints.rank_entropy_classes(make_corpus(spark, TEXTS))


def test_rolling_entropy_matches_brute_force():
    classes = fingerprints.compute_entropy_classes(
        *arrays.to_byte_buffer(pa.array(TEXTS))
    )
    assert classes[classes < NUM_ENTROPY_CLASSES].tolist() == [
        c for text in TEXTS for c in brute_force_entropy_classes(text)
    ]


def test_rarer_classes_rank_first_and_padding_last(ranks):
    class_counts = Counter(
        class_id for text in TEXTS for class_id in brute_force_entropy_classes(text)
    )
    high_entropy_classes = sorted(
        (class_id for class_id in class_counts if class_id <= 768),
        key=ranks.__getitem__,
    )
    assert [class_counts[class_id] for class_id in high_entropy_classes] == sorted(
        class_counts[class_id] for class_id in high_entropy_classes
    )
    assert (
        ranks[brute_force_entropy_classes("-" * 31 + "+")[0]]
        > ranks[high_entropy_classes[-1]]
    )


def test_digests_match_brute_force_regardless_of_adjacent_rows(spark, ranks):
    docs_df = with_clashing_columns(make_corpus(spark, TEXTS + TEXTS[::-1])).coalesce(2)
    fingerprinted_df = fingerprints.fingerprint(docs_df, ranks)
    assert fingerprinted_df.columns == [*docs_df.columns, "fingerprint"]
    actual = set(rows(fingerprinted_df, "text", "fingerprint"))
    assert actual == {(text, brute_force_digest(text, ranks)) for text in TEXTS}


def test_similarity_reflects_text_overlap(spark, ranks):
    text = generate_text(50, 500)
    unrelated_text = generate_text(51, 500)
    chunks = [text[offset : offset + 600] for offset in range(0, len(text), 600)]
    cases = [
        (text, text, 1, 1),
        (None, "", 1, 1),
        ("hi", "hi", 1, 1),
        ("hi", "ho", 0, 0),
        (text, None, 0, 0),
        (text, unrelated_text, 0, 0.03),
        (text, f"a new opening {text}", 0.9, 1),
        (text, "".join(random.Random(1).sample(chunks, len(chunks))), 0.7, 1),
        (text, text[:1450] + unrelated_text[:1450], 0.35, 0.6),
        (LONG_TEXT, LONG_TEXT[:720_000] + LONG_TEXT[720_000:].upper(), 0.45, 0.55),
    ]
    pairs_df = table(
        spark, cases, "one string, other string, least double, most double"
    )
    similarity = likeness(digest("one", ranks), digest("other", ranks))
    swapped_similarity = likeness(digest("other", ranks), digest("one", ranks))
    for min_score, max_score, score, swapped_score in rows(
        pairs_df, "least", "most", similarity, swapped_similarity
    ):
        assert min_score <= score <= max_score and score == pytest.approx(swapped_score)


def test_empty_corpus_returns_no_rows(spark):
    assert fingerprints.fingerprint(make_corpus(spark, [])).isEmpty()
