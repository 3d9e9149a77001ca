"""Output directory layout: stores, saved tables and consumer checkpoints."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.operators import alerts, history
from tillstream.sources.report_tables import ParquetReport
from tillstream.sources.scratch import resolve_output_folder
from tillstream.sources.store import KeyedStore, Store, save


class Workspace:
    """All outputs of a job or deployment. Reusing a directory resumes from its stored state.

    If `folder` is omitted, a new directory under `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)

    @property
    def alerts(self) -> Store:
        """The latest alert per key. Expired alerts remain unless the consumer enables expiry."""
        return self.store(
            "alerts", alerts.STORED_ALERTS_SCHEMA, alerts.latest_alerts, "chave"
        )

    @property
    def alert_progress(self) -> Store:
        """The message count and latest arrival time of an alert consumer with expiry enabled."""
        agg_exprs = ("sum(messages) AS messages", "max(clock) AS clock")
        schema = "messages BIGINT, clock TIMESTAMP"
        return self.store(
            "alert_progress", schema, lambda df: df.selectExpr(*agg_exprs)
        )

    @property
    def feed(self) -> Store:
        """The alert feed, with one row per message that triggered an alert."""
        return self.store("feed", alerts.FEED_SCHEMA)

    @property
    def history(self) -> Store:
        """The history store, with one merged document per transaction."""
        return self._history(history.merge_documents)

    def read_history(self, *fields: str) -> DataFrame:
        """Read the given known fields from every document, without merging the other fields."""

        def merge_selected_fields(documents: DataFrame) -> DataFrame:
            return history.merge_fields(history.unpack(documents), fields)

        return (
            self._history(merge_selected_fields).read().select("id_transacao", *fields)
        )

    def history_size(self) -> DataFrame:
        """Compute `history.size` using only the transaction ids and message counts."""

        def sum_message_counts(documents: DataFrame) -> DataFrame:
            return documents.groupBy("id_transacao").agg(
                F.sum("messages").alias("messages")
            )

        return history.size(self._history(sum_message_counts).read())

    @property
    def quarantine(self) -> Store:
        """Raw rejected messages and their rejection reasons."""
        schema = f"{schemas.MESSAGES_SCHEMA}, reason STRING"
        return self.store("quarantine", schema, lambda df: df.distinct())

    @property
    def verdicts(self) -> Store:
        """Fraud reviews that have a verdict."""
        return self.store(
            "verdicts", schemas.REVIEWS_SCHEMA, lambda df: df.distinct(), "id_transacao"
        )

    @property
    def report(self) -> ParquetReport:
        return ParquetReport(self.spark, self.path("report"))

    def create_views(self) -> None:
        """Register current snapshots of the stores as temporary views for `spark.sql`."""
        views = {
            "alertas": self.alerts.read().drop("position"),
            "feed": self.feed.read(),
            "transacoes": history.flatten(self.history.read()),
            "quarantine": self.quarantine.read(),
            "faturamento_por_categoria": self.report.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, consumer: str) -> str:
        """Return the checkpoint location for a streaming consumer."""
        return self.path(f"checkpoints/{consumer}")

    def store(
        self,
        name: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        key: str | None = None,
    ) -> Store:
        return Store(self.spark, self.path(name), schema, merge, key=key)

    def keyed_store(self, name: str, schema: str, keys: Sequence[str]) -> KeyedStore:
        return KeyedStore(self.spark, self.path(name), schema, keys)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a new version of a table and read it back."""
        return save(rows, self.path(name), partition_by)

    def _history(self, merge: Callable[[DataFrame], DataFrame]) -> Store:
        path = self.path("history")
        return Store(
            self.spark, path, history.HISTORY, merge, key="id_transacao", unique=True
        )
