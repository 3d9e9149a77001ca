"""Load topic messages into the history store and quarantine those that cannot be decoded."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import decoding, history, positions
from tillstream.schemas import MESSAGE_COLUMNS
from tillstream.sources.scratch import checkpoint, staged
from tillstream.streaming import runner
from tillstream.workspace import Workspace

log = logging.getLogger(__name__)

POSITIONS = "msg_partition BIGINT, next_offset BIGINT"


def decode(messages: DataFrame) -> DataFrame:
    """Decode messages into documents, keeping the raw bytes of those with a rejection `reason`."""
    decoded = history.from_messages(
        decoding.parse(messages), *MESSAGE_COLUMNS, "reason"
    )
    return decoded.withColumn(
        "msg_value", F.expr("IF(reason IS NULL, NULL, msg_value)")
    )


def store(decoded: DataFrame, workspace: Workspace, label: str | None = None) -> None:
    """Upsert the output of `decode` into the quarantine and history stores."""
    rejected = decoded.filter("reason IS NOT NULL").select(*MESSAGE_COLUMNS, "reason")
    workspace.quarantine.upsert(rejected, label)
    workspace.history.upsert(decoded.filter("reason IS NULL"), label)


def load(messages: DataFrame, workspace: Workspace, label: str | None = None) -> None:
    """Load a batch of messages, staging the decoded rows so each is parsed only once."""
    with staged(decode(messages)) as decoded:
        store(decoded, workspace, label)


def start_history_loader(
    messages: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    reader: str = "history",
) -> StreamingQuery:
    """Start loading a message stream. A new `reader` name safely replays the whole topic."""
    return runner.start_foreach_batch(
        messages,
        lambda batch, label: load(batch, workspace, label),
        workspace.checkpoint(reader),
        every,
    )


def load_incremental(
    messages: DataFrame,
    documents: DataFrame,
    initial_offsets: DataFrame,
    workspace: Workspace,
) -> None:
    """Load new messages, starting from the workspace's committed offsets.

    The first run bootstraps from a history dump and its offsets. Each run records its planned end
    offsets before writing and commits them afterwards. If it fails in between, the next run first
    completes that same offset range, so no message is lost or counted twice.
    """
    committed, planned = (
        workspace.store(name, POSITIONS) for name in ("positions", "planned_end")
    )
    initial_offsets = checkpoint(initial_offsets)

    def get_start_offsets() -> DataFrame:
        return committed.read() if committed.exists() else initial_offsets

    def load_planned_range() -> None:
        label = f"range-{planned.commits()[-1].last}"
        if committed.ends_with(label):
            return
        unread = positions.unread(messages, get_start_offsets())
        decoded = decode(positions.already_read(unread, planned.read()))
        if not workspace.history.exists():
            decoded = decoded.unionByName(
                history.from_dump(documents), allowMissingColumns=True
            )
        with staged(decoded) as staged_df:
            store(staged_df, workspace, label)
        committed.replace(planned.read(), label)

    if planned.exists():
        load_planned_range()
    planned.replace(
        positions.advance_offsets(
            positions.unread(messages, get_start_offsets()), get_start_offsets()
        )
    )
    load_planned_range()


def log_history_size(workspace: Workspace) -> None:
    if log.isEnabledFor(logging.INFO):
        message_count, document_count = workspace.history_size().first()
        log.info(
            "%d messages stored, %d documents in the history",
            message_count,
            document_count,
        )
