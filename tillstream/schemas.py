"""Schemas of the input tables. Column names follow the shop's Portuguese source data."""

# The sales topic. `msg_value` is expected to be a UTF-8 JSON object.
MESSAGES_SCHEMA = (
    "msg_offset BIGINT, msg_partition BIGINT, msg_key STRING, msg_value BINARY, "
    "arrived_at TIMESTAMP"
)

# Sort key that defines a total ordering of messages across partitions.
POSITION_COLUMNS = ("arrived_at", "msg_partition", "msg_offset")

# Sales recorded at checkout. Rows with the same id are exact duplicates.
PURCHASES_SCHEMA = (
    "id_transacao STRING, id_cliente BIGINT, valor_total DOUBLE, categoria STRING, "
    "vendido_em TIMESTAMP"
)

# Transaction history dump, one JSON document per transaction id.
DOCUMENTS_SCHEMA = "doc_no BIGINT, id_transacao STRING, doc STRING"

# Alerts. A null `expires_at` means the alert never expires.
ALERTS_SCHEMA = (
    "chave STRING, id_transacao STRING, id_cliente STRING, valor_total STRING, "
    "categoria STRING, timestamp_text STRING, written_at TIMESTAMP, expires_at TIMESTAMP"
)

# The revenue report, one row per category.
REPORT_SCHEMA = (
    "categoria STRING, total_faturado DECIMAL(14,2), qtd_transacoes INT, "
    "atualizado_em TIMESTAMP_NTZ"
)

# Offsets committed by consumer groups. `next_offset` is the first offset not yet consumed.
COMMITS_SCHEMA = "reader_group STRING, msg_partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"

# The fraud team's reviews. A null `fraude` means the review is undecided.
REVIEWS_SCHEMA = (
    "id_revisao BIGINT, id_transacao STRING, fraude BOOLEAN, revisado_em TIMESTAMP"
)

TABLE_SCHEMAS = {
    "vendas_raw": MESSAGES_SCHEMA,
    "compras": PURCHASES_SCHEMA,
    "transacoes": DOCUMENTS_SCHEMA,
    "alertas": ALERTS_SCHEMA,
    "faturamento_por_categoria": REPORT_SCHEMA,
    "offset_commits": COMMITS_SCHEMA,
    "revisoes": REVIEWS_SCHEMA,
}

MESSAGE_COLUMNS = ("msg_offset", "msg_partition", "msg_key", "msg_value", "arrived_at")
