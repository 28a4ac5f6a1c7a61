"""Starting streaming queries: drain-and-stop runs, standing runs and named outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    *,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    output_mode: str = "append",
    drain: bool = True,
    interval: str = "1 minute",
    partition_by: list[str] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` as query ``name`` resuming from ``checkpoint``.

    With ``drain`` the query processes everything pending and stops
    (``availableNow``); otherwise it keeps running with a trigger every ``interval``.
    Output goes to ``foreach_batch`` or, when ``path`` is given, to Parquet files there.

    ``state_partitions`` sets the shuffle width of the query's stateful operators when
    it first starts (the checkpoint keeps it from then on); by default the session's
    ``spark.sql.shuffle.partitions`` applies.
    """
    if state_partitions:
        session = stream.sparkSession
        previous = session.conf.get("spark.sql.shuffle.partitions")
        session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            return start(
                stream, name, checkpoint, foreach_batch=foreach_batch, path=path,
                output_mode=output_mode, drain=drain, interval=interval,
                partition_by=partition_by,
            )
        finally:
            session.conf.set("spark.sql.shuffle.partitions", previous)
    writer = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if partition_by:
        writer = writer.partitionBy(*partition_columns(partition_by))
    return writer.format("parquet").start(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a draining query; re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def partition_columns(partition_by) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)
