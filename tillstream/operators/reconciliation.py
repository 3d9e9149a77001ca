"""Reconcile checkout sales, the topic, and the history, alert and report stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.functions import fields, money
from tillstream.operators import positions
from tillstream.operators.alerts import KEY_PREFIX
from tillstream.operators.decoding import get_accepted_messages
from tillstream.operators.joins import lookup_join
from tillstream.schemas import MESSAGE_COLUMNS


def reconcile_sales_with_topic(sales: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each sale to a summary of its published messages and add a reconciliation `status`."""
    published = (
        get_accepted_messages(messages, "id", "amount")
        .groupBy("id_transacao")
        .agg(
            F.count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("amount").alias("amount"),
        )
        .withColumn("topic_amount", fields.as_double("amount"))
        .drop("amount")
    )
    status_sql = """CASE
        WHEN messages = 0 THEN 'unpublished'
        WHEN topic_amount <=> valor_total THEN 'same_amount'
        ELSE 'other_amount' END"""
    joined = sales.join(published, "id_transacao", "left").fillna(0, ["messages"])
    return joined.withColumn("status", F.expr(status_sql))


def find_lost_messages(
    messages: DataFrame, offsets: DataFrame, history: DataFrame
) -> DataFrame:
    """Return messages before the committed `offsets` whose id is missing from the history."""
    consumed = get_accepted_messages(positions.already_read(messages, offsets), "id")
    consumed = consumed.select(*MESSAGE_COLUMNS, "id_transacao")
    return lookup_join(
        consumed, history.select("id_transacao"), ["id_transacao"], "left_anti"
    )


def count_messages_by_transaction(messages: DataFrame) -> DataFrame:
    """Return the message count and the first and last arrival time per transaction.

    `messages` must already have an `id_transacao` column.
    """
    return messages.groupBy("id_transacao").agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def reconcile_alerts_with_history(
    alerts: DataFrame, history: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compare alert and history amounts for every key with an alert or a high-value document."""
    alert_amounts = alerts.select(
        "chave",
        fields.parse_number("valor_total").alias("alert_amount"),
        F.lit(True).alias("has_alert"),
    )
    history_amounts = history.filter("id_transacao IS NOT NULL").select(
        F.concat(F.lit(KEY_PREFIX), "id_transacao").alias("chave"),
        fields.coerce_to_double("amount").alias("history_amount"),
        fields.exceeds_threshold("amount", threshold).alias("is_high"),
    )
    status_sql = """CASE
        WHEN has_alert IS NULL THEN 'no_alert'
        WHEN is_high IS NULL THEN 'no_document'
        WHEN NOT is_high THEN 'no_longer_high'
        WHEN alert_amount = history_amount THEN 'confirmed'
        ELSE 'amount_changed' END AS status"""
    joined = alert_amounts.join(history_amounts, "chave", "full").filter(
        "has_alert OR is_high"
    )
    return joined.selectExpr("chave", "alert_amount", "history_amount", status_sql)


def reconcile_report_with_totals(
    stored_report: DataFrame, totals: DataFrame
) -> DataFrame:
    """Join the stored report to recomputed totals, adding a `status` and the revenue difference."""
    stored_report = stored_report.withColumnsRenamed(
        {"total_faturado": "stored_total", "qtd_transacoes": "stored_count"}
    )
    status_sql = """CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN qtd_transacoes IS NULL THEN 'stale'
        WHEN total_faturado = stored_total AND qtd_transacoes = stored_count THEN 'equal'
        ELSE 'differs' END"""
    revenue_diff = money.round_to_cents(
        "coalesce(total_faturado, 0) - coalesce(stored_total, 0)"
    )
    joined = totals.join(stored_report, "categoria", "full")
    return joined.withColumns({"status": F.expr(status_sql), "total_gap": revenue_diff})
