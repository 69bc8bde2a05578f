"""Stupid-backoff scores (Brants et al. 2007) from n-gram count tables.

Texts are exploded into n-grams of every order and joined to hash-partitioned count tables (see
:mod:`ebbtide.llm.counting`). The per-word log scores are then summed per document.

A word scores ``count(n-gram) / count(its first n - 1 words)`` for the longest n-gram ending in it
that occurs in the corpus, times ``backoff`` for each longer one that is missing. The empty n-gram
counts all words, and an unknown word backs off once more, to a count of 1. N-grams never cross
documents, so a text's first words start at a lower order without penalty. Words are case-sensitive.

Both scoring functions return one row per input row, regardless of id: ``doc_id``, ``n_words``,
``n_backoffs``, ``n_unknown``, ``log10_score`` and ``perplexity``. A null or empty text has a log
score of 0 and null perplexity. Texts are scored in full, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import counting
from ebbtide.llm.counting import Blocks, KeySpace, get_corpus_counts
from ebbtide.llm.words import WordIndex
from ebbtide.sources.scratch import stored

ORDER = 3
BACKOFF = 0.4
# At the minimum block size a shard holds about two million n-grams, giving a key collision rate of
# one in two million. The key space scales with the block size, up to the 64-bit limit.
KEYS_PER_SHARD = 2**42
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


@dataclass(frozen=True)
class NgramModel:
    """A count table whose layer ``n`` holds the n-grams, for ``n`` from 0 to ``order``."""

    counts: DataFrame
    order: int
    space: KeySpace


def count_ngrams(
    corpus: DataFrame, order: int = ORDER, block_bytes: int | None = None
) -> NgramModel:
    """Build a materialized n-gram count table from a corpus, for scoring other documents."""
    blocks = _blocks(corpus, block_bytes)
    key_space = _build_key_space(blocks)
    return NgramModel(
        stored(counting.merge(_count_ngrams_by_block(blocks, order, key_space))),
        order,
        key_space,
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    backoff: float = BACKOFF,
    block_bytes: int | None = None,
) -> DataFrame:
    """Score documents using the n-gram counts of another corpus."""
    blocks = _blocks(docs, block_bytes)
    partial_counts = _count_ngrams_by_block(blocks, model.order, model.space)
    return _sum_scores(blocks, partial_counts, model, backoff, leave_own_out=False)


def score_against_rest(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int | None = None,
) -> DataFrame:
    """Score each document against all the others (leave-one-out), including its duplicates.

    With its own counts included, a text would never back off and repetition would raise its score.
    An n-gram that occurs once cannot affect another document, so it is pruned from the table.
    """
    blocks = _blocks(docs, block_bytes)
    key_space = _build_key_space(blocks)
    partial_counts = _count_ngrams_by_block(blocks, order, key_space)
    model = NgramModel(counting.merge(partial_counts, min_count=2), order, key_space)
    return _sum_scores(blocks, partial_counts, model, backoff, leave_own_out=True)


def _blocks(docs: DataFrame, block_bytes: int | None) -> Blocks:
    return counting.deal_blocks(
        docs.select(F.col("doc_id").cast("long"), "text"), block_bytes
    )


def _build_key_space(blocks: Blocks) -> KeySpace:
    span = KEYS_PER_SHARD * max(1, round(blocks.mean_bytes / counting.MIN_BLOCK_BYTES))
    return KeySpace(blocks.count, min(span, (2**64 - 1) // blocks.count))


def _count_ngrams_by_block(
    blocks: Blocks, order: int, key_space: KeySpace
) -> DataFrame:
    if order < 1:
        raise ValueError("the order must be at least 1")

    def hash_ngrams(docs: pa.Table) -> Iterator[np.ndarray]:
        words = WordIndex(docs["text"])
        return (words.grams(n, words.window_ends(n)) for n in range(order + 1))

    return counting.count_hashes_by_block(blocks, hash_ngrams, key_space)


def _sum_scores(
    blocks: Blocks,
    partial_counts: DataFrame,
    model: NgramModel,
    backoff: float,
    leave_own_out: bool,
) -> DataFrame:
    order, key_space = model.order, model.space

    def get_ngram_counts(words: WordIndex, lookups: pa.Table, n: int) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or -1 if its context is too short."""
        ends = words.window_ends(n)
        hashes = words.grams(n, ends)
        corpus_counts = get_corpus_counts(hashes, lookups, n, key_space)
        if leave_own_out:
            corpus_counts -= np.minimum(
                words.times_in_text(hashes, ends), corpus_counts
            )
        counts = np.full(len(words), -1)
        counts[ends] = corpus_counts
        return counts

    def score_block(docs: pa.Table, lookups: pa.Table) -> pa.Table:
        words = WordIndex(docs["text"])
        context_counts = get_ngram_counts(words, lookups, 0)
        rel_freqs = 1 / np.maximum(context_counts, 1)
        backoffs = np.zeros(len(words), np.int16)
        is_known = np.zeros(len(words), bool)
        for n in range(1, order + 1):
            counts = get_ngram_counts(words, lookups, n)
            is_found = counts > 0
            np.divide(
                counts,
                np.maximum(context_counts, counts),
                out=rel_freqs,
                where=is_found,
            )
            backoffs = (backoffs + (counts == 0)) * ~is_found
            is_known |= is_found
            context_counts = np.roll(counts, 1)

        def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(words.owners, values, docs.num_rows).astype(dtype)

        columns = {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_backoffs": sum_by_document(backoffs, np.int64),
            "n_unknown": sum_by_document(~is_known, np.int64),
            "log10_score": sum_by_document(
                np.log10(rel_freqs) + backoffs * np.log10(backoff), float
            ),
        }
        return pa.table(columns)

    lookups = counting.lookup_counts(partial_counts, model.counts)
    scores = counting.apply_with_lookups(blocks, lookups, score_block, _SCORES_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )
