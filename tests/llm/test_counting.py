"""Tests for count table partitioning across corpus sizes. All texts are synthetic."""

from dataclasses import replace

import pytest

from ebbtide.llm import counting, language_model, substring_dedup
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.support import rows

TERABYTE = 10**12


@pytest.mark.parametrize("corpus_bytes", [1, TERABYTE // 30, TERABYTE, 100 * TERABYTE])
def test_block_size_meets_keys_per_row_target_up_to_100_tb(corpus_bytes):
    block_bytes = counting.choose_block_bytes(corpus_bytes)
    num_shards = max(1, corpus_bytes // block_bytes)
    assert (
        block_bytes / counting.BYTES_PER_WORD / num_shards > counting.KEYS_PER_ROW - 1
    )


def test_block_size_is_clamped():
    assert counting.choose_block_bytes(0) == counting.MIN_BLOCK_BYTES
    assert counting.choose_block_bytes(10_000 * TERABYTE) == counting.MAX_BLOCK_BYTES


@pytest.mark.parametrize(
    "apply", [substring_dedup.find_repeats, language_model.score_against_rest]
)
def test_partitioning_for_100_tb_gives_same_result(spark, monkeypatch, apply):
    docs_df = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_text(n % 3, 20)} {generate_text(n, 30, 9)}"
                for n in range(9)
            ),
        ],
    )
    expected = rows(apply(docs_df))
    original_deal_blocks = counting.deal_blocks
    block_bytes = counting.choose_block_bytes(100 * TERABYTE)

    monkeypatch.setattr(counting, "MIN_BLOCKS", 100 * TERABYTE // block_bytes)
    monkeypatch.setattr(
        counting,
        "deal_blocks",
        lambda *args: replace(original_deal_blocks(*args), mean_bytes=block_bytes),
    )
    assert rows(apply(docs_df)) == expected
