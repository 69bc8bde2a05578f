"""Near-duplicate clustering with an exact, size-aware Jaccard join (after Deng, Tao and Li 2018).

Two shingle sets are *linked* if they meet the similarity threshold. Identical sets are deduplicated
first, and the distinct sets are then assigned to *buckets* by their rarest shingles:

- A *light* set, up to a boundary size, enumerates the two-shingle subsets of its prefix. Short
  texts consist of common phrases with long inverted lists, while few sets share a given pair.
- A *heavy* set would have too many subsets, so it scans the inverted lists of its prefix instead.
  The lists index the heavy sets and any light sets large enough to match them.
- The boundary is the size that minimizes the estimated combined cost.

A bucket may hold a cluster of near duplicates too large to enumerate pairwise. Each set is
therefore first compared with the centres of its buckets, which connects such clusters. All
remaining cross-component pairs that no exact bound prunes are then compared too. Every link is thus
either found or joins sets that are already connected, so the components are exact. Large buckets
are split into tiles so that no single task processes all of a bucket's pairs.

Use :func:`similarity_join` to get the links themselves rather than just the components.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import explode_rows, evaluate_once
from ebbtide.llm.components import connected_components
from ebbtide.llm.shingles import (
    PARITY_WORDS,
    SimilaritySettings,
    verified_overlap,
    profile_sets,
)
from ebbtide.llm.tiling import TILE_ROWS, tiled_join
from ebbtide.sources.scratch import broadcast_if_small, stored

NEAR_DUPLICATES = SimilaritySettings()
# A bucket entry is shuffled and sorted several times, which costs as much as this many comparisons.
ENTRY_COST = 200
# The boundary search stops at the size with this much slack, where a set has 120 subsets.
MAX_LIGHT_SLACK = 14
_LAST_ID = 2**63 - 1
_IDENTITY = ["doc_id", "text_hash"]
_KIND = ["component", "size", "room", "scans"]


@dataclass(frozen=True)
class SimilarityJoin:
    """All links in a corpus. Rows with identical sets form a *class*, keyed by its minimum id.

    - ``members``, per input row: ``doc_id``, ``n_shingles``, ``class_id``, and ``n_links``, the
      number of other rows that it matches, including its duplicates.
    - ``links``, per linked pair of classes: ``left_id``, ``right_id``, ``n_common``, ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = NEAR_DUPLICATES,
    boundary: int | None = None,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

    Each connected component is identified by its minimum id. A row with no words or null text is a
    singleton. Rows with duplicate ids are compared like any others, and ``component_id`` is null
    only if all ids in the component are null. Texts are read in full, and other columns are
    ignored. ``boundary`` overrides the cost-based choice and never changes the result.
    """
    return _assign_components(docs, similarity, boundary, block_bytes).select(
        _restore_null_id("doc_id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        _restore_null_id(F.coalesce("first_id", "doc_id")).alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = NEAR_DUPLICATES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, in each :func:`find_similarity_groups` group.

    Ties are broken by row hash, and exactly one row is kept even among exact duplicates.
    """
    is_first = (F.col("doc_id") == F.col("first_id")) & (
        F.col("text_hash") == F.col("first_hash")
    )
    duplicates = _assign_components(docs, similarity, None, block_bytes).filter(
        F.col("component_size") > 1
    )
    keep_flags = broadcast_if_small(
        duplicates.select(*_IDENTITY, is_first.alias("stays")).distinct()
    )
    flagged = docs.select(*_row_key_columns(), F.struct("*").alias("row")).join(
        keep_flags, _IDENTITY, "left"
    )
    tiebreak_window = Window.partitionBy(*_IDENTITY).orderBy(
        F.xxhash64(F.to_json("row"))
    )
    representatives = (
        flagged.filter("stays")
        .withColumn("tie", F.row_number().over(tiebreak_window))
        .filter("tie = 1")
    )
    return (
        flagged.filter(F.col("stays").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def similarity_join(
    docs: DataFrame,
    similarity: SimilaritySettings = NEAR_DUPLICATES,
    boundary: int | None = None,
    block_bytes: int | None = None,
    tile_entries: int = TILE_ROWS,
) -> SimilarityJoin:
    """Find all links between distinct sets, without expanding duplicates into pairs.

    Edge cases are handled as in :func:`find_similarity_groups`. Cost grows with the number of
    links, which is quadratic in cluster size, so prefer that function for deduplication.
    """
    profiles, sets, entries = _prepare_join_inputs(
        docs, similarity, boundary, block_bytes
    )
    bucket_entries = sets.select("node", "size", "parity", entries)
    candidates = _with_texts(
        _find_candidates_by_tile(bucket_entries, similarity.percent, tile_entries), sets
    )
    classes = sets.select("node", F.struct("first.doc_id", "size", "copies"))
    matches = stored(
        evaluate_once(
            candidates, n_common=verified_overlap("left_text", "right_text", similarity)
        )
        .filter(F.col("n_common") > 0)
        .select("left", "right", "n_common")
        .join(classes.toDF("left", "one"), "left")
        .join(classes.toDF("right", "other"), "right")
    )
    union_size = F.col("one.size") + F.col("other.size") - F.col("n_common")
    links = matches.select(
        _restore_null_id(F.least("one.doc_id", "other.doc_id")).alias("left_id"),
        _restore_null_id(F.greatest("one.doc_id", "other.doc_id")).alias("right_id"),
        "n_common",
        (F.col("n_common") / union_size).alias("jaccard"),
    )
    members = profiles.join(_count_links(sets, matches), "digest", "left").select(
        _restore_null_id("doc_id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        _restore_null_id(F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
    return SimilarityJoin(members, links)


def deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct candidate set, with its ``first`` row and ``copies``."""
    profile_cols = (
        "size",
        "n_lone",
        "slack",
        "prefix",
        "list_entries",
        "parity",
        "text",
    )
    return (
        profiles.filter(F.col("text").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct(*_IDENTITY)).alias("first"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in profile_cols),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .transform(stored)
    )


def choose_boundary(sets: DataFrame, percent: int) -> int:
    """Choose the light-set size limit that minimizes the estimated entry and list scan cost."""
    max_boundary = 100 * MAX_LIGHT_SLACK // max(100 - percent, 1)
    prefix_length = F.size("prefix")
    size_stats = (
        sets.filter(F.col("size") <= max_boundary)
        .groupBy("size")
        .agg(
            F.sum(prefix_length * (prefix_length - 1) / 2).alias("subsets"),
            F.sum(F.size(_indexed_prefix())).alias("listings"),
            F.sum("list_entries").alias("scanned"),
        )
        .collect()
    )

    def estimate_cost(stats: Row, boundary: int) -> float:
        if stats.size > boundary:
            return ENTRY_COST * stats.listings + stats.scanned
        is_indexed = 100 * stats.size >= percent * (boundary + 1)
        return ENTRY_COST * (stats.subsets + is_indexed * stats.listings)

    return min(
        range(max_boundary + 1),
        key=lambda boundary: sum(estimate_cost(row, boundary) for row in size_stats),
    )


def explode_bucket_entries(percent: int, boundary: int) -> Column:
    """Explode a set into entries of ``bucket``, ``room`` and whether it ``scans`` the bucket.

    ``room`` is an upper bound on the overlap with any set whose first shared bucket is this one.
    """
    size, prefix = F.col("size"), F.col("prefix")
    n_shared = size - F.col("n_lone")

    def make_entry(bucket: Column, max_overlap: Column, scans: Column) -> Column:
        return F.struct(
            bucket.alias("bucket"), max_overlap.alias("room"), scans.alias("scans")
        )

    def make_subset_entries(second: Column, pos: Column) -> Column:
        return F.transform(
            F.slice(prefix, 1, pos),
            lambda first: make_entry(
                F.xxhash64(first, second), n_shared - pos + 1, F.lit(True)
            ),
        )

    # Sets small enough to match on a single shingle may share no pair, so they must scan too.
    scans = (size > boundary) | (percent * size <= 100)
    is_indexed = scans | (100 * size >= percent * (boundary + 1))
    postings = F.transform(
        _indexed_prefix(),
        lambda shingle, pos: make_entry(shingle, n_shared - pos, scans),
    )
    subsets = F.flatten(F.transform(prefix, make_subset_entries))
    return F.inline(
        F.concat(
            F.when(is_indexed, postings).otherwise(F.array()),
            F.when(size <= boundary, subsets).otherwise(F.array()),
        )
    )


def _indexed_prefix() -> Column:
    """Return the prefix slice that contains the rarest shingle shared with any matching set."""
    return F.slice("prefix", 1, (F.col("slack") + 1 - F.col("n_lone")).cast("int"))


def _row_key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID))
    return [doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def _restore_null_id(doc_id: Column | str) -> Column:
    return F.nullif(doc_id, F.lit(_LAST_ID))


def _prepare_join_inputs(
    docs: DataFrame,
    similarity: SimilaritySettings,
    boundary: int | None,
    block_bytes: int | None,
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the row profiles, the distinct sets, and the generator column for bucket entries."""
    profiles = stored(
        profile_sets(docs.select(*_row_key_columns(), "text"), similarity, block_bytes)
    )
    sets = deduplicate_sets(profiles)
    boundary = (
        choose_boundary(sets, similarity.percent) if boundary is None else boundary
    )
    return profiles, sets, explode_bucket_entries(similarity.percent, boundary)


def _assign_components(
    docs: DataFrame,
    similarity: SimilaritySettings,
    boundary: int | None,
    block_bytes: int | None,
) -> DataFrame:
    """Return each row's key and set size, plus the component first row and size for candidates."""
    percent = similarity.percent
    profiles, sets, entries = _prepare_join_inputs(
        docs, similarity, boundary, block_bytes
    )

    centre_pairs = _pairs_with_centres(sets.select("node", "size", entries), percent)
    initial_components = connected_components(_verified(centre_pairs, sets, similarity))
    labelled_entries = _with_component(sets, initial_components).select(
        "node", "component", "size", "parity", entries
    )
    cross_links = _verified(
        _find_cross_component_candidates(labelled_entries, percent), sets, similarity
    )
    labelled_sets = _with_component(
        sets, connected_components(initial_components.union(cross_links))
    )

    components = labelled_sets.groupBy("component").agg(
        F.min("first")["doc_id"].alias("first_id"),
        F.min("first")["text_hash"].alias("first_hash"),
        F.sum("copies").alias("component_size"),
    )
    component_lookup = labelled_sets.select("digest", "component").join(
        broadcast_if_small(components), "component"
    )
    return profiles.select(*_IDENTITY, "size", "digest").join(
        component_lookup, "digest", "left"
    )


def _count_links(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``class_id`` and per-row ``n_links`` for each ``digest``."""
    endpoints = explode_rows(
        {"node": F.col(side), "rows": F.col(neighbour)["copies"]}
        for side, neighbour in (("left", "other"), ("right", "one"))
    )
    neighbour_counts = (
        matches.select(endpoints).groupBy("node").agg(F.sum("rows").alias("partners"))
    )
    n_links = F.col("copies") - 1 + F.zeroifnull("partners")
    return broadcast_if_small(
        sets.join(neighbour_counts, "node", "left").select(
            "digest", F.col("first.doc_id").alias("class_id"), n_links.alias("n_links")
        )
    )


def _with_component(sets: DataFrame, parents: DataFrame) -> DataFrame:
    return sets.join(parents, "node", "left").withColumn(
        "component", F.coalesce("parent", "node")
    )


def _passes_positional_filter(entry: Column, other: Column, percent: int) -> Column:
    """Check whether the overlap upper bound of two entries can meet the similarity threshold."""
    max_overlap = F.least(entry["room"], other["room"])
    return (100 + percent) * max_overlap >= percent * (entry["size"] + other["size"])


def _within_hamming_bound(
    diff_masks: Iterable[Column], total_size: Column, percent: int
) -> Column:
    """Check whether sets totalling ``total_size`` shingles can match, given their parity diffs."""
    return (100 + percent) * reduce(add, map(F.bit_count, diff_masks)) <= (
        100 - percent
    ) * total_size


def _passes_parity_filter(
    parity: Column, other_parity: Column, total_size: Column, percent: int
) -> Column:
    """Check whether two sets can match, based on their parity bits."""
    diff_masks = (
        parity[word].bitwiseXOR(other_parity[word]) for word in range(PARITY_WORDS)
    )
    return _within_hamming_bound(diff_masks, total_size, percent)


def _aggregate_parity_bounds() -> Column:
    """Aggregate a group's parity bits with bitwise AND (``all``) and bitwise OR (``some``)."""
    words = [F.col("parity")[word] for word in range(PARITY_WORDS)]
    and_masks, or_masks = (
        F.array(*map(agg_func, words)) for agg_func in (F.bit_and, F.bit_or)
    )
    return F.struct(and_masks.alias("all"), or_masks.alias("some"))


def _passes_group_parity_filter(
    group: Column, other: Column, total_size: Column, percent: int
) -> Column:
    """Check whether any pair across two groups can match, using bits that differ in every pair."""

    def exclusive_bits(left: Column, right: Column, word: int) -> Column:
        return left["all"][word].bitwiseAND(F.bitwise_not(right["some"][word]))

    diff_masks = (
        exclusive_bits(group, other, n).bitwiseOR(exclusive_bits(other, group, n))
        for n in range(PARITY_WORDS)
    )
    return _within_hamming_bound(diff_masks, total_size, percent)


def _pairs_with_centres(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each entry with its bucket's centre: the scanning set with the fewest rarer shingles."""
    entry = F.struct(
        (F.col("size") - F.col("room")).alias("rarer"), "node", "size", "room"
    )
    centres = (
        entries.groupBy("bucket")
        .agg(
            F.min(F.when(F.col("scans"), entry)).alias("centre"),
            F.count("*").alias("members"),
        )
        .filter((F.col("members") > 1) & F.col("centre").isNotNull())
    )
    candidates = entries.join(stored(centres), "bucket").filter(
        _passes_positional_filter(entry, F.col("centre"), percent)
    )
    return _distinct_pairs(candidates, "node", "centre.node")


def _find_cross_component_candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Find candidate pairs that share a bucket but belong to different components.

    Entries with the same component, size and overlap bound are grouped into one ``kind``. Kinds are
    compared first, so a cluster takes only a few rows regardless of its size.
    """
    is_mixed = F.min("component") < F.max("component")
    mixed_buckets = (
        entries.groupBy("bucket").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    members = stored(
        entries.join(broadcast_if_small(mixed_buckets), "bucket", "left_semi").select(
            "bucket", F.struct(*_KIND).alias("kind"), "node", "parity"
        )
    )
    smaller = members.toDF("bucket", "small", "node", "parity")
    larger = members.toDF("bucket", "large", "other", "other_parity")
    probes = stored(
        tiled_join(_kind_pairs(members, percent), smaller, ["bucket", "small"])
    )
    total_size = F.col("small.size") + F.col("large.size")
    passes_parity = _passes_parity_filter(
        F.col("parity"), F.col("other_parity"), total_size, percent
    )
    candidates = tiled_join(probes, larger, ["bucket", "large"]).filter(passes_parity)
    return _distinct_pairs(candidates, "node", "other")


def _kind_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return each bucket's candidate ``small``/``large`` kind pairs, pruned within each tile."""
    kinds = stored(
        members.groupBy("bucket", "kind").agg(_aggregate_parity_bounds().alias("bits"))
    )
    small, large = F.col("small"), F.col("large")
    smaller = kinds.toDF("bucket", "small", "small_bits").filter(
        _passes_positional_filter(small, small, percent)
    )
    total_size = small["size"] + large["size"]
    return stored(
        tiled_join(smaller, kinds.toDF("bucket", "large", "large_bits"), ["bucket"])
        .filter(_entry_sort_key(small) < _entry_sort_key(large))
        .filter(
            (small["component"] != large["component"])
            & (small["scans"] | large["scans"])
        )
        .filter(_passes_positional_filter(small, large, percent))
        .filter(
            _passes_group_parity_filter(
                F.col("small_bits"), F.col("large_bits"), total_size, percent
            )
        )
        .select("bucket", "small", "large")
    )


def _find_candidates_by_tile(
    entries: DataFrame, percent: int, tile_entries: int
) -> DataFrame:
    """Find same-bucket pairs that pass every exact bound, splitting large buckets across tasks."""
    shared_buckets = broadcast_if_small(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = stored(
        entries.join(shared_buckets, "bucket", "left_semi").select(
            "bucket", F.struct("node", "size", "room", "scans", "parity").alias("one")
        )
    )
    entry, other = F.col("one"), F.col("other")
    candidates = (
        tiled_join(members, members.toDF("bucket", "other"), ["bucket"], tile_entries)
        .filter((entry["node"] < other["node"]) & (entry["scans"] | other["scans"]))
        .filter(_passes_positional_filter(entry, other, percent))
        .filter(
            _passes_parity_filter(
                entry["parity"], other["parity"], entry["size"] + other["size"], percent
            )
        )
    )
    return _distinct_pairs(candidates, "one.node", "other.node")


def _entry_sort_key(kind: Column) -> Column:
    return F.struct(kind["size"].alias("size"), kind["component"].alias("component"))


def _distinct_pairs(candidates: DataFrame, node: str, other: str) -> DataFrame:
    pairs = candidates.select(
        F.least(node, other).alias("left"), F.greatest(node, other).alias("right")
    )
    return pairs.filter(F.col("left") < F.col("right")).distinct()


def _with_texts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left, right = (
        sets.select("node", "text").toDF(side, f"{side}_text") for side in pairs.columns
    )
    return pairs.join(left, "left").join(right, "right")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    is_link = verified_overlap("left_text", "right_text", similarity) > 0
    return _with_texts(pairs, sets).filter(is_link).select("left", "right")
