"""Test the size-aware Jaccard join against a brute-force comparison. All texts are synthetic."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import jaccard_join, queries, queries_sql
from ebbtide.llm.components import connected_components
from ebbtide.llm.shingles import SimilaritySettings
from ebbtide.llm.tiling import TILE_ROWS, tiled_join
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    brute_force_components,
    brute_force_similar_pairs,
    make_corpus,
    min_reachable_nodes,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, table

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def generate_near_duplicates(seed):
    """Generate text clusters through successive edits, so many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(40):
        variants = [
            generate_text(
                cluster_id, rng.choice([1, 3, 6, 12, 25, 60, 120]), vocabulary=12
            ).split()
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(3), 12
            ).split()
            variants.append(words)
        texts += [" ".join(words) for words in rng.sample(variants, 10)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("shingle_words", "percent", "boundary"),
    [
        pytest.param(4, 85, None, id="by cost"),
        pytest.param(2, 70, 0, id="all heavy"),
        pytest.param(3, 50, 1000, id="all light"),
        pytest.param(2, 80, 22, id="links across the boundary"),
    ],
)
def test_components_match_brute_force_for_any_boundary(
    spark, shingle_words, percent, boundary
):
    texts = [*EDGE_CASE_TEXTS, *generate_near_duplicates(percent)]
    similarity = SimilaritySettings(shingle_words, percent)
    groups = jaccard_join.find_similarity_groups(
        make_corpus(spark, texts), similarity, boundary
    )
    assert rows(groups, *RESULT_COLUMNS) == brute_force_components(
        texts, shingle_words, percent
    )


@pytest.mark.parametrize(
    ("shingle_words", "percent", "boundary"), [(4, 85, None), (2, 70, 22)]
)
def test_similarity_join_returns_all_links_and_counts(
    spark, shingle_words, percent, boundary
):
    texts = [*EDGE_CASE_TEXTS, *generate_near_duplicates(percent)]
    sets, pairs = brute_force_similar_pairs(texts, shingle_words, percent)
    class_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    n_links = Counter(doc_id for pair in pairs for doc_id in pair)
    class_pairs = {
        tuple(sorted(class_ids[doc_id] for doc_id in pair)) for pair in pairs
    }

    docs = make_corpus(spark, texts)
    similarity = SimilaritySettings(shingle_words, percent)
    result = jaccard_join.similarity_join(docs, similarity, boundary, tile_entries=3)
    assert rows(result.members) == [
        (n, len(sets[n]), c, n_links[n]) for n, c in enumerate(class_ids)
    ]
    assert rows(result.links) == [
        (
            left,
            right,
            overlap := len(sets[left] & sets[right]),
            overlap / len(sets[left] | sets[right]),
        )
        for left, right in sorted(class_pairs)
        if left != right
    ]


def test_similarity_join_counts_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    docs = make_corpus(spark, [text, text, f"{text} more", None], [4, 4, None, 4])
    result = jaccard_join.similarity_join(with_clashing_columns(docs))
    expected = {(4, 96, 4, 2): 2, (None, 97, None, 2): 1, (4, 0, 4, 0): 1}
    assert Counter(rows(result.members)) == expected
    assert rows(result.links) == [(4, None, 96, 96 / 97)]


@pytest.mark.parametrize("tile_rows", [2, TILE_ROWS])
def test_second_pass_alone_finds_exact_components(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(
        jaccard_join, "tiled_join", partial(tiled_join, tile_rows=tile_rows)
    )
    empty_pairs = table(spark, [], "left bigint, right bigint")
    monkeypatch.setattr(jaccard_join, "_pairs_with_centres", lambda *_: empty_pairs)
    prefix = generate_text(1, 17, 10**6)
    borderline_texts = [f"{prefix} a", f"{prefix} b c", f"{prefix} d e f g"]
    texts = [*borderline_texts, *generate_near_duplicates(1)]
    groups = jaccard_join.find_similarity_groups(
        make_corpus(spark, texts), SimilaritySettings(1, 85), boundary=8
    )
    assert rows(groups, *RESULT_COLUMNS) == brute_force_components(texts, 1, 85)
    assert rows(groups, *RESULT_COLUMNS)[:3] == [(0, 18, 0), (1, 19, 0), (2, 21, 2)]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text(5, 150).split()
    pair_counts = []
    original_verify = jaccard_join._verified
    cluster = [
        " ".join([*words[: n % 150], f"v{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    texts = [*cluster, *[generate_text(6, 50)] * 1500, LONG_TEXT, f"{LONG_TEXT} end"]
    groups = jaccard_join.find_similarity_groups(make_corpus(spark, texts))
    sizes = Counter(rows(groups, "component_id", "component_size"))
    assert sizes == {(0, 1500): 1500, (1500, 1500): 1500, (3000, 2): 2}
    assert sum(pair_counts) < 5 * len(cluster)


def test_dissimilar_sets_in_large_bucket_are_pruned(spark, monkeypatch):
    pair_counts = []
    original_kind_pairs = jaccard_join._kind_pairs

    def kind_pairs_spy(*args):
        pairs = original_kind_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_kind_pairs", kind_pairs_spy)
    texts = [generate_text(seed, 40, vocabulary=90) for seed in range(600)]
    texts += [f"{text} extra" for text in texts[:20]]
    groups = jaccard_join.find_similarity_groups(
        make_corpus(spark, texts), SimilaritySettings(1, 80), boundary=0
    )
    assert rows(groups, *RESULT_COLUMNS) == brute_force_components(texts, 1, 80)
    assert 0 < sum(pair_counts) < len(texts)


def test_cluster_pairs_with_set_similar_to_only_one_member(spark):
    def make_member(component, node, parity):
        return 7, (component, 40, 40, True), node, [parity, 0, 0, 0]

    kind_type = "struct<component: bigint, size: bigint, room: bigint, scans: boolean>"
    cluster = [make_member(0, 0, 0), make_member(0, 1, 2**20 - 1)]
    records = [*cluster, make_member(2, 2, 2**21 - 1), make_member(3, 3, -(2**30))]
    schema = f"bucket bigint, kind {kind_type}, node bigint, parity array<bigint>"
    pairs = jaccard_join._kind_pairs(spark.createDataFrame(records, schema), 80)
    assert [(row.small.component, row.large.component) for row in pairs.collect()] == [
        (0, 2)
    ]


def test_dedup_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in (1, 2, 3))
    texts = [
        f"{text_a} more",
        text_a,
        text_a,
        text_b,
        text_c,
        text_c,
        f"{text_a} else",
        None,
        "",
    ]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [5, -3, -3, -3, None, None, None, 8, 9])
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(-3, text_a), (-3, text_b), (None, text_c), (8, None), (9, "")]
    assert Counter(rows(deduplicated, "doc_id", "text")) == Counter(expected)


def test_boundary_increases_with_posting_list_length(spark):
    sets = spark.range(1, 80).selectExpr(
        "id AS size", "0L AS n_lone", "id DIV 5 AS slack"
    )
    sets = sets.withColumn("prefix", F.sequence(F.lit(0), F.col("slack") + 1))
    short_list_boundary, long_list_boundary = (
        jaccard_join.choose_boundary(
            sets.withColumn("list_entries", F.lit(entries)), 80
        )
        for entries in (1.0, 5000.0)
    )
    assert short_list_boundary < long_list_boundary < 70


def test_empty_corpus(spark):
    assert jaccard_join.drop_near_duplicates(make_corpus(spark, [])).isEmpty()
    result = jaccard_join.similarity_join(make_corpus(spark, []))
    assert result.members.isEmpty() and result.links.isEmpty()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(200, 400)),
        (7, 7),
    ]
    component_ids = min_reachable_nodes(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(spark, [*edges, *edges, (3, None)], "a bigint, b bigint")
    )
    assert rows(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_matches_sql_on_sample_data(spark, sample_dir):
    groups = queries.jaccard_components(spark, sample_dir)
    assert_matches_sql(groups, queries_sql.JACCARD_COMPONENTS, sample_dir)
