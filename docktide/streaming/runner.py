"""Run streaming queries, either until the available input is processed or indefinitely."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FLUSH_INTERVAL = "5 seconds"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose rows, number and load ID are stable across retries.

    The load ID includes the query ID that Spark stores in the checkpoint, so a query started from
    a new checkpoint never overwrites batches written by an earlier query.
    """

    rows: DataFrame
    number: int
    load_id: str


def configure_trigger(
    writer: DataStreamWriter, checkpoint: str, drain: bool
) -> DataStreamWriter:
    """Set the checkpoint and trigger: `availableNow` if `drain`, else every `FLUSH_INTERVAL`."""
    trigger = {"availableNow": True} if drain else {"processingTime": FLUSH_INTERVAL}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    drain: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler`, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return configure_trigger(writer, checkpoint, drain).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def run_for(start_query: Callable[[bool], StreamingQuery], seconds: float) -> None:
    """Run a query for `seconds`, then drain its backlog. `start_query` takes the `drain` flag."""
    query = start_query(False)
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
    finish(start_query(True))
