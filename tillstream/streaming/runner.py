"""Start, stop and await streaming queries.

Throughout this package, `every` is a trigger interval such as "2 minutes". If omitted, the query
uses `availableNow`: it processes all available input in as many batches as needed, then stops.
"""

import math
import time
from collections.abc import Callable
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import overridden
from tillstream.sources.store import Store

# Late data is never dropped, so state is never evicted and must be stored off-heap. These defaults
# apply only where the session has no value set.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Polling in Python rather than blocking in the JVM keeps Ctrl+C working.
_POLL_SECONDS = 0.05


class LiveTable(NamedTuple):
    """A streaming query and a function that reads the table it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        await_all_termination(self.query)
        return self.read()


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that records its progress in `checkpoint` and resumes from it on restart."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and a label for its writes.

    The label is an idempotency key: a retried batch gets the same label, so stores can skip writes
    they have already committed. A query started from a new checkpoint gets different labels.
    """
    query_id: Future[str] = Future()

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, f"{query_id.result()}-{batch_id}")

    spark = stream.sparkSession
    missing_conf = {
        k: v for k, v in _STATE_DEFAULTS.items() if spark.conf.get(k, None) is None
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_label)
    with overridden(spark, missing_conf):
        query = start(writer, checkpoint, every)
    query_id.set_result(query.id)
    return query


def start_upserts(
    stream: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into a store exactly once."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        if store.ends_with(label):
            # Spark commits a batch's state only when its rows are consumed, so force evaluation.
            batch.write.format("noop").mode("append").save()
        else:
            store.upsert(batch, label)

    return start_foreach_batch(stream, upsert_batch, checkpoint, every)


def await_all_termination(*queries: StreamingQuery, seconds: float = math.inf) -> bool:
    """Wait up to `seconds` for all queries to terminate, and return whether they did.

    If a query fails, the others are stopped and its exception is raised, so that downstream queries
    don't keep running on stale input. On restart, each resumes from its own checkpoint.
    """
    deadline = time.monotonic() + seconds
    while True:
        terminated = [query for query in queries if not query.isActive]
        if error := next(
            filter(None, (query.exception() for query in terminated)), None
        ):
            for query in queries:
                query.stop()
            raise error
        if len(terminated) == len(queries):
            for query in queries:
                query.awaitTermination()
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(_POLL_SECONDS)


def stop_after_batches(query: StreamingQuery, batches: int) -> None:
    """Stop a query after `batches` micro-batches. An in-flight batch is reprocessed on restart."""
    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(_POLL_SECONDS)
    if error := query.exception():
        raise error
    query.stop()
