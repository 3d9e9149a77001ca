"""Incrementally maintain aggregates over merged documents.

Summing messages would double-count resent sales and leave the old values of corrected ones in
place. Instead, a ledger stores the fields needed from each document, and each batch applies a
delta: the new aggregate of the affected documents minus their previous aggregate. The ledger is
sorted by id, so a small batch reads only the pages containing its documents. Revenue is stored as
`money.PARTIAL_SUM_COLUMNS`, so an extreme amount cannot fail the job and is retracted exactly once
it has been corrected.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.operators import history, report
from tillstream.operators.decoding import FIELD_TYPE, get_accepted_messages
from tillstream.operators.joins import build_key_filter
from tillstream.sources.scratch import cached
from tillstream.streaming import runner
from tillstream.workspace import Workspace


class RunningTotals:
    """Incrementally maintains the result of `summarise` over all documents in the `totals` store.

    `summarise` groups by `keys`, and its other columns must be additive across transactions. With
    `by_period`, the ledger is keyed by both transaction id and `period`.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        fields: Sequence[str],
        summarise: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        by_period: bool = False,
    ):
        ledger_keys = {"id_transacao": "STRING"} | (
            {"period": "TIMESTAMP"} if by_period else {}
        )
        column_types = ledger_keys | dict.fromkeys(fields, FIELD_TYPE)
        self.ledger = workspace.store(
            f"{name}_ledger",
            ", ".join(
                f"{column} {data_type}" for column, data_type in column_types.items()
            ),
            partial(history.merge_fields, columns=fields, keys=list(ledger_keys)),
            "id_transacao",
        )
        schema = summarise(self.ledger.scan([])).schema.toNullable()
        self.totals = workspace.store(name, schema, self._add_up, keys[-1])
        self.checkpoint = workspace.checkpoint(name)
        self.fields = fields
        self.summarise = summarise
        self.keys = keys
        self.measures = [column for column in schema.names if column not in keys]

    def apply(self, updates: DataFrame, label: str) -> None:
        """Apply decoded messages or documents to the totals. A retry completes a partial update."""
        if self.totals.ends_with(label):
            return
        self.ledger.upsert(updates, label)
        new_rows = self.ledger.latest_write()
        existing_rows = self.ledger.before_latest_write()
        if existing_rows is None:
            self.totals.add(self.summarise(new_rows), label)
            return
        affected_rows = build_key_filter(new_rows.select("id_transacao"))(existing_rows)
        with cached(self.ledger.merge(affected_rows)) as previous_state:
            additions = self.summarise(
                self.ledger.merge(previous_state.unionByName(new_rows))
            )
            retractions = self.summarise(previous_state).withColumns(
                {m: F.negative(m) for m in self.measures}
            )
            self.totals.upsert(additions.unionByName(retractions), label)

    def follow(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        updates = get_accepted_messages(messages, "id", *self.fields).select(
            "id_transacao", *self.fields
        )
        return runner.start_foreach_batch(updates, self.apply, self.checkpoint, every)

    def _add_up(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(*self.keys).agg(
            *(F.sum(m).alias(m) for m in self.measures)
        )


def start_category_totals(
    messages: DataFrame,
    documents: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> runner.LiveTable:
    """Maintain revenue by category, seeded from a history dump, alongside the opening totals."""
    fields = report.REPORT_FIELDS
    aggregator = RunningTotals(
        workspace, "category_totals", fields, report.tallies, ["categoria"]
    )
    opening_totals = workspace.store("opening_totals", aggregator.totals.schema)
    if not opening_totals.exists():
        with cached(history.select_dump_fields(documents, *fields)) as dump:
            aggregator.apply(dump, "opening")
            opening_totals.replace(report.tallies(dump))

    def read_totals() -> DataFrame:
        current_totals = aggregator.totals.read().filter("qtd_transacoes > 0")
        return report.compare_totals(opening_totals.read(), current_totals)

    return runner.LiveTable(aggregator.follow(messages, every), read_totals)


def start_customer_totals(
    messages: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> runner.LiveTable:
    """Maintain per-customer totals, reassigning a sale when a correction changes its customer."""
    summarise = partial(report.customer_tallies, threshold=threshold)
    aggregator = RunningTotals(
        workspace, "customer_totals", ("customer", "amount"), summarise, ["id_cliente"]
    )

    def read_totals() -> DataFrame:
        return report.round_to_cents(
            aggregator.totals.read().filter("qtd_transacoes > 0")
        )

    return runner.LiveTable(aggregator.follow(messages, every), read_totals)
