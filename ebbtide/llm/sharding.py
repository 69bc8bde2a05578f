"""Range-partition rows into size-balanced shards using sampled splitters.

Keys are sampled with probability proportional to size, and the sample's quantiles split the key
space into many more ranges than shards. Each range is then measured, and oversized ranges are
resampled and split again. Consecutive ranges are grouped into shards by their exact sizes. Rows
are numbered within each range, so no task has to sort a whole shard.
"""

from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ebbtide.functions.columns import constant_array, evaluate_once, sum_or_zero
from ebbtide.llm.corpus import null_to_empty, deterministic_uniform
from ebbtide.operators.ordering import with_slice
from ebbtide.sources.scratch import stored

RECORD_OVERHEAD = 16
RANGES_PER_SHARD = 64
RANGE_BYTES = 2**28
# These two limit the data collected to the driver: one row per range, plus the sample.
MAX_RANGES = 2**17
SAMPLES_PER_RANGE = 8
# Rows with the same key stay together up to about this fraction of a shard, or the size of the
# largest record if that is greater.
GROUP_SHARE = 0.02


def record_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus a fixed per-record overhead."""
    return F.octet_length(null_to_empty(text)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, preserving other columns.

    Shards and slots are ordered by ``key`` (an integer or string), then ``doc_id``, nulls first.
    The default key is a hash of the text, which randomizes the order but keeps duplicates
    adjacent. ``size`` defaults to :func:`record_size` and is clamped to at least 1. Rows with the
    same key and id always share a shard. Small inputs may leave some shards empty.
    """
    if not 0 < shards <= MAX_RANGES // 8:
        raise ValueError(f"the number of shards must be from 1 to {MAX_RANGES // 8}")
    group_key = F.xxhash64("text") if key is None else key
    records = docs.select(
        F.struct(
            group_key.alias("group"), F.col("doc_id").cast("long").alias("id")
        ).alias("key"),
        F.greatest(record_size() if size is None else size, F.lit(1))
        .cast("long")
        .alias("size"),
        F.struct("*").alias("row"),
    )
    key_stats = records.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    splitters, range_sizes, row_counts = _compute_balanced_ranges(
        stored(key_stats), shards, seed
    )
    shard_ids, slot_offsets = _assign_ranges_to_shards(range_sizes, row_counts, shards)

    row_number = F.row_number().over(Window.partitionBy("_slice").orderBy("key"))
    passthrough_columns = docs.drop("shard", "slot").columns
    return with_slice(records, "key", splitters).select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        F.get(constant_array(shard_ids, "int"), "_slice").alias("shard"),
        (
            F.get(constant_array(slot_offsets, "bigint"), "_slice") + row_number - 1
        ).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_balanced_ranges(
    keys: DataFrame, shards: int, seed: int
) -> tuple[list[dict], list[int], list[int]]:
    """Split until no range is oversized, then return the splitters, range sizes and row counts."""
    total_size, max_key_size = keys.agg(
        sum_or_zero("size"), F.coalesce(F.max("size"), F.lit(0))
    ).first()
    target_size = total_size / min(
        max(RANGES_PER_SHARD * shards, total_size // RANGE_BYTES), MAX_RANGES
    )
    group_limit = max(max_key_size, min(GROUP_SHARE * total_size / shards, RANGE_BYTES))
    sample_interval = target_size / SAMPLES_PER_RANGE
    splitters = []
    for attempt in count():
        sliced = with_slice(keys, "key", splitters)
        range_sizes, row_counts = [0] * (len(splitters) + 1), [0] * (len(splitters) + 1)
        for range_idx, *totals in (
            sliced.groupBy("_slice").sum("size", "rows").collect()
        ):
            range_sizes[range_idx], row_counts[range_idx] = totals
        is_oversized = [size > group_limit + 2 * target_size for size in range_sizes]
        if not any(is_oversized):
            return splitters, range_sizes, row_counts
        sample = (
            evaluate_once(
                sliced,
                overfull=F.get(constant_array(is_oversized, "boolean"), "_slice"),
            )
            .filter("overfull")
            .filter(
                deterministic_uniform(seed, F.lit(attempt), "key") * sample_interval
                < F.col("size")
            )
            .select("key.*", F.greatest("size", F.lit(sample_interval)).alias("weight"))
            .collect()
        )
        new_splitters = _choose_splitters(
            sorted(sample, key=_to_sort_key), target_size, group_limit
        )
        splitters = sorted(splitters + new_splitters, key=_to_sort_key)


def _to_sort_key(key: Row | dict) -> list:
    return [(key[name] is not None, key[name]) for name in ("group", "id")]


def _choose_splitters(
    sample: list[Row], target_size: float, group_limit: float
) -> list[dict]:
    """Choose splitters about ``target_size`` apart, splitting only groups above ``group_limit``."""
    splitters, range_weight = [], 0
    for group, group_rows in groupby(sample, key=lambda row: row.group):
        candidates = [
            (row.id if i else None, row.weight) for i, row in enumerate(group_rows)
        ]
        group_weight = sum(weight for _, weight in candidates)
        for doc_id, weight in (
            candidates if group_weight > group_limit else [(None, group_weight)]
        ):
            if range_weight and range_weight + weight > target_size:
                splitters.append({"group": group, "id": doc_id})
                range_weight = 0
            range_weight += weight
    return splitters


def _assign_ranges_to_shards(
    range_sizes: list[int], rows: list[int], shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by its midpoint, and the slot of its first row."""
    total_size = sum(range_sizes)
    shard_row_counts = [0] * shards
    shard_ids, slot_offsets = [], []
    for end, size, n_rows in zip(
        accumulate(range_sizes), range_sizes, rows, strict=True
    ):
        shard = min((2 * end - size) * shards // max(2 * total_size, 1), shards - 1)
        shard_ids.append(shard)
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    return shard_ids, slot_offsets
