"""Hash bucketing of rows, such that each bucket fits in a task's memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.sources.scratch import broadcast_if_small, stored


def assign_hash_buckets(
    df: DataFrame,
    bucket_col: str,
    n_buckets: int,
    hash_expr: Column,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Add ``bucket_col``, assigning each row to one of ``n_buckets`` buckets by ``hash_expr``.

    Hashing cannot spread out heavily duplicated rows, so a bucket is redistributed row by row if
    its total ``weight``, excluding its heaviest row, exceeds twice its ``capacity``. Those rows are
    materialized so that task retries see the same bucket assignments.
    """

    def to_bucket(value: Column) -> Column:
        return F.pmod(value, F.lit(n_buckets)).cast("int")

    bucketed = df.withColumn(bucket_col, to_bucket(hash_expr))
    loads = bucketed.groupBy(bucket_col).agg(
        (F.sum(weight) - F.max(weight)).alias("load")
    )
    skewed_buckets = loads.filter(F.col("load") > 2 * capacity)
    if not skewed_buckets.count():
        return bucketed
    skewed_buckets = broadcast_if_small(skewed_buckets)
    row_bucket = to_bucket(F.xxhash64(F.monotonically_increasing_id()))
    rebalanced = stored(
        bucketed.join(skewed_buckets, bucket_col, "left_semi").withColumn(
            bucket_col, row_bucket
        )
    )
    return bucketed.join(skewed_buckets, bucket_col, "left_anti").unionByName(
        rebalanced
    )
