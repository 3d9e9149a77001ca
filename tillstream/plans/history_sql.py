"""DuckDB reference queries for the history jobs."""

from tillstream.plans.shared_sql import (
    MESSAGES_CTE,
    POSITIONS_CTE,
    STATES_CTE,
    STORED_CTE,
    build_merge_query,
    build_revenue_query,
)

HISTORY_RESUME = f"""
WITH {MESSAGES_CTE}, {STORED_CTE}, {POSITIONS_CTE},
applied AS (
    SELECT * FROM stored UNION ALL BY NAME
    SELECT * FROM accepted LEFT JOIN positions USING (msg_partition)
    WHERE coalesce(msg_offset >= next_offset, true)),
history AS ({build_merge_query("applied")}),
counts AS (
    SELECT id, count(DISTINCT seq) FILTER (seq > 0) AS messages_applied, min(seq) < 0 AS existed,
        count(DISTINCT name) AS field_count
    FROM applied LEFT JOIN (FROM accepted_entries UNION ALL FROM dumped_entries) USING (seq)
    GROUP BY 1)
SELECT h.id AS id_transacao,
    IF(existed, IF(messages_applied > 0, 'updated', 'untouched'), 'inserted') AS outcome,
    messages_applied, number_double AS valor_total, category AS categoria, field_count
FROM history h JOIN counts c ON h.id IS NOT DISTINCT FROM c.id"""

_LINEAGE = """
SELECT id AS id_transacao, name AS field_name, kind AS json_type, msg_partition, msg_offset,
    arrived_at, count(*) OVER field AS writes
FROM accepted JOIN accepted_entries USING (seq)
WINDOW field AS (PARTITION BY id, name)
QUALIFY seq = max(seq) OVER field"""

HISTORY_FIELD_LINEAGE = f"WITH {MESSAGES_CTE} {_LINEAGE}"

HISTORY_COMPACTION = f"""
WITH {MESSAGES_CTE}, lineage AS ({_LINEAGE})
SELECT msg_partition, msg_offset, arrived_at, id_transacao, count(*) AS fields_won
FROM lineage GROUP BY ALL
UNION ALL
SELECT msg_partition, msg_offset, arrived_at, id, 0
FROM accepted ANTI JOIN lineage ON id IS NOT DISTINCT FROM id_transacao
QUALIFY seq = max(seq) OVER (PARTITION BY id)"""

HISTORY_GROWTH = f"""
WITH {MESSAGES_CTE},
hours AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
        count(*) - count(reason) AS stored,
        count(*) FILTER (seq IN (SELECT min(seq) FROM accepted GROUP BY id)) AS new_documents
    FROM messages GROUP BY 1)
SELECT *, (sum(stored) OVER so_far)::BIGINT AS stored_total,
    (sum(new_documents) OVER so_far)::BIGINT AS history_size
FROM hours WINDOW so_far AS (ORDER BY hour_start)"""

HISTORY_VERSIONS = f"""
WITH {STATES_CTE},
changes AS (
    SELECT * FROM states
    QUALIFY lag({{'v': valor_total, 'c': categoria}}) OVER (PARTITION BY id ORDER BY seq)
        IS DISTINCT FROM {{'v': valor_total, 'c': categoria}})
SELECT id AS id_transacao, row_number() OVER in_order AS version_no, valor_total, categoria,
    arrived_at AS valid_from, lead(arrived_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY seq)"""

HISTORY_EXPORT_BY_DAY = rf"""
WITH {STORED_CTE}
SELECT sold_at::DATE AS sale_date, count(*) AS documents,
    count(DISTINCT customer)
        FILTER (customer_kind = 'number' AND regexp_full_match(customer, '-?\d+')) AS customers,
    count(number) AS priced, round(coalesce(sum(number), 0), 2)::DECIMAL(18,2) AS total_faturado
FROM stored GROUP BY 1"""

CROSS_PARTITION_CONFLICTS = f"""
WITH {MESSAGES_CTE},
writes AS (
    SELECT *, 'valor_total' AS field_name, [number::VARCHAR] AS boxed
    FROM accepted WHERE amount_kind IS NOT NULL
    UNION ALL
    SELECT *, 'categoria', [category] FROM accepted WHERE category_kind IS NOT NULL),
latest AS (
    SELECT * FROM writes
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id, field_name, msg_partition))
SELECT id AS id_transacao, field_name, count(*) AS partition_count,
    count(DISTINCT boxed) AS distinct_values, arg_max(msg_partition, seq) AS winning_partition
FROM latest GROUP BY 1, 2 HAVING distinct_values > 1"""

LOST_WRITE_AUDIT = f"""
WITH {MESSAGES_CTE}, {POSITIONS_CTE}
SELECT id AS id_transacao, count(*) AS messages,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM accepted JOIN positions USING (msg_partition)
ANTI JOIN transacoes t ON id IS NOT DISTINCT FROM t.id_transacao
WHERE msg_offset < next_offset GROUP BY 1"""

HISTORY_REPAIR = f"""
WITH {MESSAGES_CTE}, {STORED_CTE}, {POSITIONS_CTE},
lost AS (
    FROM accepted JOIN positions USING (msg_partition)
    ANTI JOIN transacoes t ON id IS NOT DISTINCT FROM t.id_transacao
    WHERE msg_offset < next_offset),
recovered AS ({build_merge_query("lost")}),
repaired AS (SELECT category, number FROM stored UNION ALL SELECT category, number FROM recovered)
SELECT categoria, coalesce(r.qtd_transacoes, 0) AS qtd_recovered,
    coalesce(r.total_faturado, 0) AS total_recovered, a.qtd_transacoes, a.total_faturado
FROM ({build_revenue_query("repaired")}) a LEFT JOIN ({build_revenue_query("recovered")}) r USING (categoria)"""
