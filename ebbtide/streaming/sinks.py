"""Helpers for starting and awaiting streaming queries.

Every query resumes from its checkpoint directory. By default it processes the available data and
stops; with a trigger interval in ``every``, such as ``"5 minutes"``, it keeps running.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

POLL_SECONDS = 5
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint_path: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append every row of a stream to a Parquet table exactly once."""
    writer = _build_stream_writer(stream_df, checkpoint_path, every).format("parquet")
    return writer.partitionBy(*partition_by).start(path)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` per batch. It must be idempotent: the last batch may be replayed."""
    return (
        _build_stream_writer(stream_df, checkpoint_path, every)
        .outputMode(output_mode)
        .foreachBatch(batch_handler)
        .start()
    )


def with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in a new session whose aggregations use ``num_partitions`` state stores.

    A query keeps one state store per shuffle partition, and commits each on every batch.
    """
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS: num_partitions,
    }.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Await the query's termination on exit, or stop it if the block raises."""
    try:
        yield query
        query.awaitTermination()
    finally:
        query.stop()


def await_all_or_stop(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    pending = list(queries)
    try:
        while pending:
            pending = [
                query for query in pending if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def await_all_independently(*queries: StreamingQuery) -> None:
    """Wait for each query to finish or fail independently, then raise any failure."""
    try:
        for query in queries:
            with suppress(StreamingQueryException):
                query.awaitTermination()
        await_all_or_stop(*queries)
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
