"""Heuristic quality rules, with results stored in a ledger of failure bitmasks.

Scanning the text is the only expensive step, so it happens once: :func:`build_quality_ledger`
records every metric and sets one bit per failed rule. A policy is a pair of masks over those bits,
so changing a policy, comparing versions or running rule ablations never rescans the text.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ebbtide.functions.columns import explode_rows, sum_or_zero
from ebbtide.llm import arrays
from ebbtide.llm.words import WordIndex
from ebbtide.sources.scratch import stored
from ebbtide.sources.tables import materialize

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by an n-gram that occurs more than once in the text
    "n_lines",  # non-blank lines
    "n_capitals",  # ASCII uppercase letters
    "n_digits",
    "n_exclamations",
)

# A rule takes the metrics struct and returns true if the document fails. Its position determines
# its bit, so append new rules at the end to keep existing ledgers valid.
Rules = Mapping[str, Callable[[Column], Column]]
RULES: Rules = {
    "too_short": lambda m: m.n_words < 20,
    "repetitive": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbol_heavy": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 50 * m.word_chars,
    "exclamatory": lambda m: 100 * m.n_exclamations > 50 * m.n_words,
    "mostly_digits": lambda m: 100 * m.n_digits > 50 * m.word_chars,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 12 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "short_lines": lambda m: m.n_words < 3 * m.n_lines,
}


def get_rule_mask(rule_names: Iterable[str], rules: Rules = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_rule = {name: 1 << position for position, name in enumerate(rules)}
    return sum(bit_by_rule[name] for name in set(rule_names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``hard`` rule or more than ``tolerated`` ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column, rules: Rules = RULES) -> Column:
        """Return a boolean column that is true where the document passes this policy."""
        hard_failures, soft_failures = (
            failure_bits.bitwiseAND(get_rule_mask(names, rules))
            for names in (self.hard, self.soft)
        )
        return (hard_failures == 0) & (F.bit_count(soft_failures) <= self.tolerated)


BASE_POLICY = QualityPolicy(1, hard=("too_short", "repetitive"))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, "symbol_heavy", "mostly_capitals", "exclamatory"),
    soft=(
        "mostly_digits",
        "short_words",
        "long_words",
        "repeated_lines",
        "short_lines",
    ),
    tolerated=1,
)


def build_quality_ledger(
    docs: DataFrame, path: str | None = None, rules: Rules = RULES
) -> DataFrame:
    """Materialize ``doc_id``, the ``MEASURES`` and ``failure_bits`` to ``path`` or scratch storage.

    Produces one row per input row regardless of id, and never truncates text. All metrics are 0
    for null text. Other columns are ignored. Requires no shuffle.
    """
    ledger = docs.select(
        "doc_id", _measure_texts(F.col("text")).alias("measures")
    ).select(
        "doc_id",
        "measures.*",
        _failure_bits(F.col("measures"), rules).alias("failure_bits"),
    )
    return materialize(ledger, path) if path else stored(ledger)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY, rules: Rules = RULES
) -> DataFrame:
    """Set the ``kept`` and ``policy_version`` columns on a ledger."""
    is_kept = policy.keeps(F.col("failure_bits"), rules)
    return ledger.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY, rules: Rules = RULES
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Evaluates rules inline to avoid a join."""
    return docs.filter(
        policy.keeps(_failure_bits(_measure_texts(F.col("text")), rules), rules)
    )


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Rules = RULES,
) -> DataFrame:
    """Count failures per policy and rule, and the documents and words recovered without the rule.

    The ledger is pre-aggregated by failure bitmask. An empty ledger produces no rows.
    """
    failure_bits = F.col("failure_bits")
    ablations = (
        {
            "policy_version": policy.version,
            "rule": name,
            "fails": failure_bits.bitwiseAND(get_rule_mask([name], rules)) != 0,
            "kept": policy.keeps(failure_bits, rules),
            "kept_without": policy.keeps(
                failure_bits.bitwiseAND(~get_rule_mask([name], rules)), rules
            ),
        }
        for policy in policies
        for name in (*policy.hard, *policy.soft)
    )
    is_regained = F.col("kept_without") & ~F.col("kept")
    return (
        ledger.groupBy(failure_bits)
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", explode_rows(ablations))
        .groupBy("policy_version", "rule")
        .agg(
            sum_or_zero(F.when(F.col("kept"), F.col("documents"))).alias(
                "kept_documents"
            ),
            sum_or_zero(F.when(F.col("fails"), F.col("documents"))).alias(
                "failing_documents"
            ),
            sum_or_zero(F.when(is_regained, F.col("documents"))).alias(
                "regained_documents"
            ),
            sum_or_zero(F.when(is_regained, F.col("words"))).alias("regained_words"),
        )
    )


def compute_measures(words: WordIndex) -> dict[str, np.ndarray]:
    """Compute the metrics listed in ``MEASURES`` for each text."""
    data = words.data

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return arrays.count_true(mask, words.text_bounds)

    word_bytes = np.diff(
        arrays.lengths_to_offsets(words.ends - words.starts)[words.bounds]
    )
    ngram_ends = words.window_ends(REPEAT_WINDOW)
    repeated_ends = ngram_ends[
        words.times_in_text(words.grams(REPEAT_WINDOW, ngram_ends), ngram_ends) > 1
    ]
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_matching_bytes(data & 0xC0 == 0x80),
        "n_symbols": count_matching_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": arrays.count_true(
            words.covered(REPEAT_WINDOW, repeated_ends), words.bounds
        ),
        "n_lines": n_lines,
        "n_capitals": count_matching_bytes(data - ord("A") < 26),
        "n_digits": count_matching_bytes(data - ord("0") < 10),
        "n_exclamations": count_matching_bytes(data == ord("!")),
    }


def _count_lines(words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_bounds[1:], newlines]))
    first_words = np.searchsorted(words.starts, starts)
    has_word = first_words < np.searchsorted(words.starts, ends)
    text_indices = words.owners[first_words[has_word]]
    hashes = arrays.hash_ranges(words.data, starts[has_word], ends[has_word])
    _, distinct_indices = arrays.group(arrays.salt_hashes(hashes, text_indices))
    n_texts = len(words.counts)
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        text_indices[distinct_indices], minlength=n_texts
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measure_texts(texts: pa.Array) -> pa.Array:
    batches = (
        pa.record_batch(compute_measures(WordIndex(texts[chunk])))
        for chunk in arrays.iter_chunk_slices(texts)
    )
    return pa.concat_arrays([batch.to_struct_array() for batch in batches])


def _failure_bits(measures: Column, rules: Rules) -> Column:
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = (
        F.when(rule(measures), 1 << position).otherwise(0)
        for position, rule in enumerate(rules.values())
    )
    return sum(bits, F.lit(0).cast("long"))
