"""DuckDB reference queries for the topic jobs."""

from tillstream.plans.shared_sql import MESSAGES_CTE, SALES_CTE

HIGH_VALUE_FLAG = (
    "SELECT *, coalesce(valor_total > 500, false) AS alto_valor FROM compras"
)

PUBLISH_RECONCILIATION = f"""
WITH {MESSAGES_CTE}, {SALES_CTE}
SELECT id_transacao, count(seq) AS messages, min(arrived_at) AS first_arrived_at,
    arg_max_null(number_double, seq) FILTER (amount_kind IS NOT NULL) AS topic_amount,
    CASE WHEN count(seq) = 0 THEN 'unpublished'
        WHEN topic_amount IS NOT DISTINCT FROM valor_total THEN 'same_amount'
        ELSE 'other_amount' END AS status
FROM sales LEFT JOIN accepted ON id = id_transacao
GROUP BY id_transacao, valor_total"""

_KNOWN_NAMES = "['id_transacao', 'id_cliente', 'valor_total', 'categoria', 'timestamp']"

DECODE_MESSAGES = rf"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, id AS id_transacao,
    IF(customer_kind = 'number' AND regexp_full_match(customer, '-?\d+'),
        try_cast(customer AS BIGINT), NULL) AS id_cliente,
    CASE WHEN a.amount_kind = 'string' THEN IF(lenient IS NULL, 'other_string', 'numeric_string')
        WHEN a.amount_kind IN ('array', 'object') THEN 'container'
        ELSE coalesce(a.amount_kind, 'absent') END AS amount_kind,
    CASE WHEN a.amount_kind IS NULL THEN 0
        WHEN a.amount_kind = 'boolean' THEN (a.amount = 'true')::INT
        ELSE lenient::DOUBLE END AS amount,
    category AS categoria, sold_at,
    (SELECT count(*) FROM accepted_entries e WHERE e.seq = a.seq AND name NOT IN {_KNOWN_NAMES})
        AS extra_fields
FROM accepted a"""

REJECTED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, arrived_at, reason, octet_length(msg_value) AS value_bytes
FROM messages WHERE reason IS NOT NULL"""

MESSAGE_VALIDATION = rf"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, concat_ws(',',
    IF(id_kind = 'string' AND regexp_replace(id, '[0-9a-f]', '0', 'g')
        = '00000000-0000-0000-0000-000000000000', NULL, 'id'),
    IF(customer_kind = 'number' AND regexp_full_match(customer, '\d+') AND customer != '0',
        NULL, 'customer'),
    IF(number > 0 AND number = round(number, 2), NULL, 'amount'),
    IF(category_kind = 'string' AND length(category) BETWEEN 1 AND 100, NULL, 'category'),
    IF(sold_at IS NOT NULL, NULL, 'time'),
    IF(msg_key = customer, NULL, 'key')) AS violations
FROM accepted WHERE violations != ''"""

SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE},
expected AS (SELECT seq, unnest({_KNOWN_NAMES}) AS name FROM accepted)
SELECT name AS field_name, coalesce(kind, 'absent') AS json_type, count(*) AS messages,
    count(*) / (SELECT count(*) FROM accepted) AS share,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM accepted_entries FULL JOIN expected USING (seq, name) JOIN accepted USING (seq)
GROUP BY 1, 2"""

ARRIVAL_LATENESS = f"""
WITH {MESSAGES_CTE},
delays AS (
    SELECT arrived_at::DATE AS arrival_date,
        floor((epoch_us(arrived_at) - epoch_us(sold_at)) * 0.000001)::BIGINT AS delay
    FROM accepted)
SELECT arrival_date, count(delay) AS timed, count(*) - timed AS untimed,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay > 120) AS over_2_minutes,
    count(*) FILTER (delay > 86400) AS over_1_day,
    list(delay ORDER BY delay)[(50 * timed + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(99 * timed + 99) // 100] AS p99_seconds,
    max(delay) AS max_seconds
FROM delays GROUP BY 1"""

RESENT_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, id AS id_transacao,
    row_number() OVER copies AS copy_no,
    (epoch_us(arrived_at) - epoch_us(min(arrived_at) OVER copies)) // 1000000 AS delay_seconds,
    lag(msg_value) OVER (PARTITION BY id ORDER BY seq) != msg_value AS after_change
FROM accepted
WINDOW copies AS (PARTITION BY msg_value ORDER BY seq)
QUALIFY copy_no > 1"""

PARTITION_HEALTH = """
WITH rows AS (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step,
        count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM vendas_raw)
SELECT msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (step > 1) AS gaps, coalesce(max(step) - 1, 0) AS largest_gap,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys,
    first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
    max(key_messages) AS top_key_messages
FROM rows GROUP BY 1"""

READER_LAG = """
WITH commits AS (
    SELECT *, lag(next_offset) OVER (
        PARTITION BY reader_group, msg_partition ORDER BY committed_at, next_offset) AS previous
    FROM offset_commits),
readers AS (
    SELECT reader_group, msg_partition,
        last(next_offset ORDER BY committed_at, next_offset) AS position,
        count(*) FILTER (next_offset < previous) AS rewinds
    FROM (SELECT DISTINCT reader_group FROM offset_commits)
    CROSS JOIN (SELECT DISTINCT msg_partition FROM vendas_raw)
    LEFT JOIN commits USING (reader_group, msg_partition)
    GROUP BY 1, 2)
SELECT reader_group, r.msg_partition, position AS next_offset, count(msg_offset) AS pending,
    min(arrived_at) AS oldest_pending_at, rewinds
FROM readers r LEFT JOIN vendas_raw m
    ON m.msg_partition = r.msg_partition AND coalesce(msg_offset >= position, true)
GROUP BY ALL"""
