"""Incrementally maintain tables from the checkout sales stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import HIGH_VALUE_THRESHOLD
from tillstream.operators import customers, revenue
from tillstream.operators.sales import HAS_CUSTOMER_AND_TIME
from tillstream.streaming import runner
from tillstream.workspace import Workspace


def deduplicate_sales(purchases: DataFrame, *columns: str) -> DataFrame:
    """Select the transaction id and `columns` and deduplicate them, however late duplicates arrive.

    `dropDuplicates` would shuffle every duplicate of a sale to one task, whereas an aggregation
    combines them map-side first. A sale is new if it has appeared in only one micro-batch.
    """
    sales = purchases.select(
        "id_transacao", *columns, F.current_timestamp().alias("batch_time")
    )
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        sales.groupBy("id_transacao", *columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def start_hourly_revenue(
    purchases: DataFrame,
    workspace: Workspace,
    threshold: float = HIGH_VALUE_THRESHOLD,
    every: str | None = None,
) -> runner.LiveTable:
    """Maintain revenue by hour and category, writing only the hours affected by each batch."""
    store = workspace.store(
        "hourly_revenue", revenue.HOURLY_REVENUE_SCHEMA, revenue.merge_hours
    )
    sales = deduplicate_sales(purchases, "valor_total", "categoria", "vendido_em")
    increments = revenue.to_hourly_increments(sales, threshold)
    query = runner.start_upserts(
        increments, store, workspace.checkpoint("hourly_revenue"), every
    )
    return runner.LiveTable(query, store.read)


def start_sessions(
    purchases: DataFrame,
    workspace: Workspace,
    gap_seconds: int = customers.SESSION_GAP_SECONDS,
    every: str | None = None,
) -> runner.LiveTable:
    """Maintain each customer's shopping sessions, including open sessions.

    Spark's `session_window` requires a watermark, which would drop late sales. Instead, each
    batch's sessions are merged with the stored ones, so a late sale can merge two sessions.
    """
    store = workspace.store(
        "sessions",
        customers.SESSIONS_SCHEMA,
        lambda df: customers.merge_sessions(df, gap_seconds),
    )
    sales = deduplicate_sales(
        purchases.filter(HAS_CUSTOMER_AND_TIME),
        "id_cliente",
        "valor_total",
        "vendido_em",
    )
    sessions = customers.to_sessions(sales)
    query = runner.start_upserts(
        sessions, store, workspace.checkpoint("sessions"), every
    )
    return runner.LiveTable(query, store.read)
