"""Shared transformations and aggregates for checkout sales and fraud reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import categories, money

# Filter for sales that can be ordered chronologically per customer.
HAS_CUSTOMER_AND_TIME = "id_cliente IS NOT NULL AND vendido_em IS NOT NULL"


def deduplicate_sales(purchases: DataFrame, *columns: str) -> DataFrame:
    """Return one row per sale, with its id and the given columns.

    Rows with the same id are exact duplicates, so DISTINCT is sufficient. It runs as a hash
    aggregate, whereas `dropDuplicates` on the id would require a sort.
    """
    return purchases.select("id_transacao", *columns).distinct()


def fill_missing_category(purchases: DataFrame) -> DataFrame:
    """Fill missing `categoria` values with the unknown category."""
    return purchases.withColumn("categoria", categories.fill_unknown("categoria"))


def sum_revenue() -> Column:
    """Sum the exact revenue of a group of sales, including refunds."""
    return money.total_cents(money.round_to_cents("valor_total")).alias(
        "total_faturado"
    )


def sale_count() -> Column:
    return F.count("*").alias("qtd_transacoes")


def count_high_value(threshold: float) -> Column:
    return F.count_if(money.exceeds("valor_total", threshold)).alias("high_count")


def verdicts(reviews: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest non-null `fraude` label for each transaction."""
    latest_label = F.max_by("fraude", F.struct("revisado_em", "id_revisao")).alias(
        "fraude"
    )
    return (
        reviews.filter("fraude IS NOT NULL")
        .groupBy("id_transacao", *extra_keys)
        .agg(latest_label)
    )
