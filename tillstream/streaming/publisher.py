"""Publish transactions to the sales topic."""

import logging

from pyspark.sql import DataFrame

from tillstream.operators import publishing
from tillstream.sources.topic import Topic
from tillstream.streaming import runner

log = logging.getLogger(__name__)


def publish(
    transactions: DataFrame,
    topic: Topic,
    checkpoint: str | None = None,
    every: str | None = None,
) -> int:
    """Publish a batch or streaming DataFrame, wait for delivery and return the message count.

    Streaming input requires a `checkpoint`. Delivery is at least once: an interrupted batch is
    resent in full. The history and alert stores are keyed by transaction, so duplicates are safe.
    """
    sent_count = 0

    def send_batch(messages: DataFrame, _label: str | None = None) -> None:
        nonlocal sent_count
        sent_count += topic.send(messages)
        log.info("%d messages sent", sent_count)

    messages = publishing.encode(transactions)
    if not messages.isStreaming:
        send_batch(messages)
    elif checkpoint is None:
        raise ValueError("Publishing a stream needs a checkpoint folder.")
    else:
        runner.await_all_termination(
            runner.start_foreach_batch(messages, send_batch, checkpoint, every)
        )
    return sent_count
