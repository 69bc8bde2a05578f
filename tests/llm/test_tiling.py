"""Test the tiled join against a standard inner join."""

import pytest
from pyspark.sql import functions as F

from ebbtide.llm.tiling import tiled_join
from ebbtide.sources.scratch import stored
from tests.support import rows, table


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_matches_inner_join(spark, tile_rows):
    def make_input(value_column, rows_per_key):
        records = [
            (key, n // 2) for key, count in rows_per_key.items() for n in range(count)
        ]
        return table(spark, [*records, (1, None)], f"key bigint, {value_column} bigint")

    left = make_input("one", {1: 20, 2: 1, 3: 30, 4: 2, 5: 9, None: 8})
    right = make_input("other", {1: 25, 2: 30, 3: 1, 4: 2, 6: 9, None: 8})
    tiled = tiled_join(left, right, ["key"], tile_rows)
    assert (tiled.columns, rows(tiled)) == (
        ["key", "one", "other"],
        rows(left.join(right, "key")),
    )


def test_hot_key_is_spread_across_partitions(spark):
    left = stored(spark.range(600).selectExpr("0 key", "id one"))
    pairs = tiled_join(left, left.toDF("key", "other"), ["key"], tile_rows=50)
    partition_sizes = [
        n for _, n in rows(pairs.groupBy(F.spark_partition_id().alias("task")).count())
    ]
    assert sum(partition_sizes) == 600**2 and max(partition_sizes) < 600**2 / 4
