"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re

import duckdb

from ebbtide.llm.corpus import TABLE_SCHEMAS, WORD_PATTERN
from tests.support import assert_same_rows, rows, table

# Extra columns whose names collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "block",
        "others",
        "measures",
        "count",
        "pool",
        "draw",
        "document",
    ),
    *("source_key", "text_hash", "stays", "tie", "n_words", "epoch", "_slice", "a.b"),
)


def words_of(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id):
    return "w" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no\u00a0break\u2003wide\x1cspace \x00 nul",
    "É é 漢字 \N{GRINNING FACE} <a|b> #1!",
    "same line\n\nsame line\n same line\nsame line\r\nsame line",
    "echo " * 40,
    f"  {generate_text(1, 30)}\n",
    f"  {generate_text(1, 30)}\n",
    "x" * 5000,
    None,
]
LONG_TEXT = generate_text(2, 250_000)


def make_corpus(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    records = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return table(spark, records, TABLE_SCHEMAS["documents"])


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, df[df.columns[0]] + 7))


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches a DuckDB query over ``data_dir`` on the query's columns."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        expected = result.fetchall()
    assert expected
    assert_same_rows(rows(df, *columns), expected)


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def min_reachable_nodes(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_similar_pairs(texts, shingle_size, threshold_percent):
    """Return each text's shingle set and all index pairs that meet the Jaccard threshold."""

    def build_shingles(text):
        words = words_of((text or "").encode().lower().decode())
        return (
            set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )

    shingle_sets = [build_shingles(text) for text in texts]
    pairs = [
        (i, j)
        for i, left in enumerate(shingle_sets)
        for j, right in enumerate(shingle_sets[:i])
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    return shingle_sets, pairs


def brute_force_components(texts, shingle_size, threshold_percent):
    """Return each text's index, shingle count and the lowest index in its connected component."""
    shingle_sets, edges = brute_force_similar_pairs(
        texts, shingle_size, threshold_percent
    )
    component_ids = min_reachable_nodes(range(len(texts)), edges)
    return [
        (index, len(shingles), component_ids[index])
        for index, shingles in enumerate(shingle_sets)
    ]
