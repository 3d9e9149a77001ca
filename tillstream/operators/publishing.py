"""Serialize sales as keyed JSON messages and generate synthetic transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.defaults import SEED, HIGH_VALUE_THRESHOLD
from tillstream.functions import fields, money, times
from tillstream.functions.draws import RandomDraws
from tillstream.operators.decoding import FIELDS, get_accepted_messages

# Default distribution of synthetic sales: categories, customer ids, and amounts in cents.
CATEGORIES = (
    "Eletrônicos",
    "Livros",
    "Moda",
    "Casa e Cozinha",
    "Esportes",
    "Beleza",
    "Brinquedos",
    "Alimentos",
)
CUSTOMER_ID_RANGE = (1, 9_999)
NORMAL_CENTS_RANGE = (10_00, 500_00)
HIGH_VALUE_CENTS_RANGE = (500_01, 8_000_00)
HIGH_VALUE_FRACTION = 0.15

TEST_SALES_START_TIME = "2025-01-01T00:00:00Z"


def to_transactions(purchases: DataFrame) -> DataFrame:
    """Convert checkout rows to the published schema, with the sale time as an ISO 8601 string."""
    return purchases.withColumn("timestamp_text", times.to_iso("vendido_em")).drop(
        "vendido_em"
    )


def encode(transactions: DataFrame) -> DataFrame:
    """Serialize each transaction as a JSON message keyed by customer.

    Null fields are kept because a null overwrites the history value and a missing field doesn't.
    """
    record = F.expr(
        "struct(id_transacao, id_cliente, valor_total, categoria, timestamp_text AS `timestamp`)"
    )
    return transactions.select(
        F.expr("string(id_cliente)").alias("msg_key"),
        F.to_json(record, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Return accepted messages with the five transaction fields as consumers decode them."""
    return get_accepted_messages(messages, *FIELDS).select(
        "msg_key",
        F.col("doc").alias("msg_value"),
        "msg_partition",
        "id_transacao",
        fields.integer("customer").alias("id_cliente"),
        fields.as_double("amount").alias("valor_total"),
        fields.text("category").alias("categoria"),
        fields.text("sale_time").alias("timestamp_text"),
    )


def flag_high_value(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Add `alto_valor`: whether the amount is strictly above the threshold."""
    return sales.withColumn("alto_valor", money.exceeds("valor_total", threshold))


def add_sale_timestamps(
    df: DataFrame, start_time: str = TEST_SALES_START_TIME
) -> DataFrame:
    """Add the sale timestamp `vendido_em`, set to `row_no` seconds after `start_time`."""
    sold_at = times.add_micros(
        times.literal(start_time), F.col("row_no") * times.SECOND
    )
    return df.withColumn("vendido_em", sold_at)


def generate_transactions(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate a synthetic transaction per `row_no` and `vendido_em` in a batch or stream."""
    rng = RandomDraws(seed, "row_no")
    cents = F.when(
        rng.coin("band", HIGH_VALUE_FRACTION),
        rng.integer("high", *HIGH_VALUE_CENTS_RANGE),
    ).otherwise(rng.integer("ordinary", *NORMAL_CENTS_RANGE))
    return df.select(
        "row_no",
        rng.uuid("id").alias("id_transacao"),
        rng.integer("customer", *CUSTOMER_ID_RANGE).alias("id_cliente"),
        (cents / 100).alias("valor_total"),
        rng.choice("category", CATEGORIES).alias("categoria"),
        times.to_iso("vendido_em").alias("timestamp_text"),
    )
