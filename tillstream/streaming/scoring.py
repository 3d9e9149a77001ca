"""Score the sales stream for fraud and retrain the model as delayed review verdicts arrive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import times
from tillstream.learning import fraud, signals
from tillstream.operators.joins import lookup_join, build_key_filter
from tillstream.sources.scratch import cached
from tillstream.streaming import runner
from tillstream.workspace import Workspace

RETRAIN_SECONDS = 7 * 86_400
# Minimum number of labelled reviews per class required to train a model.
MIN_LABELS = 10

SCORES_SCHEMA = (
    "id_transacao STRING, vendido_em TIMESTAMP, model_version INT, score DOUBLE"
)


class FraudScorer:
    """Scores each sale once, using the latest available model version valid at the time of sale.

    Scores are assigned on arrival and never updated, so they depend on processing order: a sale
    processed ahead of the verdicts gets an older model version than it otherwise would.

    Whenever a review-time period closes, a new version is trained on the verdicts known at that
    cutoff. This prevents label leakage, even in a replay. Version 0 is the fixed-threshold
    baseline, also used for sales without a timestamp. Sales, verdicts, models and scores are all
    persisted across restarts.
    """

    def __init__(
        self,
        workspace: Workspace,
        retrain_seconds: int = RETRAIN_SECONDS,
        threshold: float = HIGH_VALUE_THRESHOLD,
    ):
        self.workspace = workspace
        self.retrain_seconds = retrain_seconds
        self.threshold = threshold
        self.sales = workspace.store(
            "described_sales", signals.SALE_FEATURES_SCHEMA, key="id_cliente"
        )
        self.verdicts = workspace.verdicts
        self.models = workspace.store("models", fraud.MODEL_SCHEMA)
        self.scores = workspace.store("scores", SCORES_SCHEMA)

    def follow(
        self, purchases: DataFrame, reviews: DataFrame, every: str | None = None
    ) -> runner.LiveTable:
        def process_batch(batch: DataFrame, label: str) -> None:
            with cached(batch):
                self.verdicts.upsert(batch.filter("fraude IS NOT NULL"), label)
                self._describe(
                    batch.filter("id_revisao IS NULL").select(purchases.columns), label
                )
            self._retrain(label)
            scored = fraud.score(
                self.sales.latest_write(), self.models.read(), self.threshold
            )
            self.scores.add(scored, label)

        events = purchases.unionByName(reviews, allowMissingColumns=True)
        query = runner.start_foreach_batch(
            events, process_batch, self.workspace.checkpoint("scoring"), every
        )
        return runner.LiveTable(query, self.scores.read)

    def _describe(self, purchases: DataFrame, label: str) -> None:
        """Compute and store features for new sales, using each customer's sales history."""
        if self.sales.ends_with(label):
            return
        if not self.sales.exists():
            self.sales.add(signals.compute_features(purchases), label)
            return
        # Duplicates share a customer id, so one lookup finds both duplicates and customer history.
        stored_sales = self.sales.scan(self.sales.commits()).select(purchases.columns)
        customer_history = build_key_filter(purchases.select("id_cliente"))(
            stored_sales
        )
        new_sales = purchases.distinct().join(
            customer_history, "id_transacao", "left_anti"
        )
        self.sales.add(signals.compute_features(new_sales, customer_history), label)

    def _retrain(self, label: str) -> None:
        """Train a model version for each period that has closed since the latest version."""
        sales = self.sales.scan(self.sales.commits())
        verdicts = self.verdicts.read()
        version_starts = fraud.get_version_start_times(self.models.read())
        if version_starts:
            # Most batches don't close a period, and file statistics are enough to detect that.
            next_cutoff = F.timestamp_micros(
                F.lit(version_starts[-1] + self.retrain_seconds * times.SECOND)
            )
            if verdicts.filter(F.col("revisado_em") >= next_cutoff).isEmpty():
                return
        # Only reviews of stored sales advance review time, so reviews can safely arrive first.
        matched_verdicts = lookup_join(
            verdicts, sales.select("id_transacao"), ["id_transacao"], "left_semi"
        )
        if cutoffs := self._due(matched_verdicts, version_starts):
            self.models.add(fraud.train(sales, verdicts, cutoffs), label)

    def _due(self, verdicts: DataFrame, version_starts: list[int]) -> list[datetime]:
        """Return the end times of periods closed by later reviews and due for a model version."""
        period_micros = self.retrain_seconds * times.SECOND
        period_end = F.unix_micros(
            times.ceil_timestamp(times.add_micros("revisado_em", 1), period_micros)
        )
        class_counts = F.count_if("fraude"), F.expr("count_if(NOT fraude)")
        closed_periods = sorted(
            verdicts.groupBy(period_end).agg(*class_counts).collect()
        )[:-1]
        cutoffs, fraud_total, legit_total = [], 0, 0
        for end, fraud_count, legit_count in closed_periods:
            fraud_total = fraud_total + fraud_count
            legit_total = legit_total + legit_count
            if min(fraud_total, legit_total) >= MIN_LABELS and all(
                end > start for start in version_starts
            ):
                cutoffs.append(datetime.fromtimestamp(end // times.SECOND, UTC))
        return cutoffs
