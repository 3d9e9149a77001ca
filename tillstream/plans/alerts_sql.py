"""DuckDB reference queries for the alert jobs."""

from tillstream.plans.shared_sql import (
    ALERTING_CTE,
    HISTORY_CTE,
    MESSAGES_CTE,
    NUMERIC_PATTERN,
    STORED_CTE,
    label,
)

_LATEST_ALERTS = f"""
SELECT chave, {label("id", "desconhecido")} AS id_transacao, {label("customer")} AS id_cliente,
    amount AS valor_total, {label("category")} AS categoria, {label("stamp")} AS timestamp_text,
    arrived_at AS written_at, arrived_at + INTERVAL 24 HOURS AS expires_at
FROM alerting QUALIFY seq = max(seq) OVER (PARTITION BY chave)"""

HIGH_VALUE_MESSAGES = f"""
WITH {ALERTING_CTE}
SELECT arrived_at, msg_partition, msg_offset, chave, lenient::DOUBLE AS amount, doc FROM alerting"""

ALERT_STREAM = f"WITH {ALERTING_CTE} {_LATEST_ALERTS}"

ALERT_FEED_STREAM = f"""
WITH {ALERTING_CTE}
SELECT msg_partition, msg_offset, 'ALERTA salvo em ' || chave || ' (R$ ' || amount || ')' AS line
FROM alerting"""

ALERT_STORE_REPLAY = f"""
WITH {ALERTING_CTE}, fresh AS ({_LATEST_ALERTS}),
store AS (
    SELECT *, IF(chave IN (SELECT chave FROM alertas), 'replaced', 'inserted') AS outcome FROM fresh
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM alertas ANTI JOIN fresh USING (chave))
SELECT chave, outcome, categoria, written_at, expires_at,
    coalesce(expires_at > TIMESTAMPTZ '2025-04-07 00:00:00+00', true) AS is_live
FROM store"""

ACTIVE_ALERTS = """
WITH timed AS (
    SELECT *, epoch_us(expires_at) - epoch_us(TIMESTAMP '2025-03-03') AS micros FROM alertas)
SELECT * EXCLUDE (expires_at, micros), micros // 1000000 AS seconds_left
FROM timed WHERE micros IS NULL OR micros > 0"""

LIVE_ALERTS_HOURLY = f"""
WITH {ALERTING_CTE},
shown AS (
    SELECT chave, date_trunc('hour', arrived_at) + to_hours(later) AS as_of,
        arg_max(lenient, seq)::DECIMAL(38,18) AS amount
    FROM alerting, range(25) hours(later)
    WHERE as_of >= arrived_at AND as_of < arrived_at + INTERVAL 24 HOURS
    GROUP BY 1, 2)
SELECT as_of, count(*) AS live_alerts, round(sum(amount), 2)::DECIMAL(18,2) AS live_amount
FROM shown GROUP BY 1"""

OUTDATED_ALERTS = f"""
WITH {HISTORY_CTE},
last_high AS (SELECT * FROM accepted WHERE is_high QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT id AS id_transacao, a.lenient::DOUBLE AS alert_amount, a.arrived_at AS alerted_at,
    (SELECT min(arrived_at) FROM accepted later
        WHERE later.id = a.id AND later.seq > a.seq AND later.amount_kind IS NOT NULL)
        AS corrected_at,
    h.lenient::DOUBLE AS current_amount
FROM last_high a JOIN history h USING (id) WHERE NOT h.is_high"""

ALERT_HISTORY_RECONCILIATION = f"""
WITH {STORED_CTE},
keyed AS (SELECT *, 'fraude:' || id AS chave FROM stored WHERE id IS NOT NULL)
SELECT chave,
    IF(regexp_full_match(valor_total, '{NUMERIC_PATTERN}'), valor_total, NULL)::DOUBLE AS alert_amount,
    lenient::DOUBLE AS history_amount,
    CASE WHEN written_at IS NULL THEN 'no_alert' WHEN doc IS NULL THEN 'no_document'
        WHEN NOT is_high THEN 'no_longer_high' WHEN alert_amount = history_amount THEN 'confirmed'
        ELSE 'amount_changed' END AS status
FROM alertas FULL JOIN keyed USING (chave) WHERE written_at IS NOT NULL OR is_high"""

STREAM_ALERT_RATE = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTES, m.arrived_at) - to_minutes(10 * back) AS window_start,
    count(*) AS messages, count(m.reason) AS rejected, count(*) FILTER (is_high) AS alerts,
    alerts / nullif(count(*) - rejected, 0) AS alert_rate
FROM messages m LEFT JOIN accepted USING (seq), range(6) steps(back)
GROUP BY 1"""

STREAM_ALERT_EPISODES = f"""
WITH {ALERTING_CTE},
marked AS (
    SELECT *, arrived_at >= lag(arrived_at) OVER (PARTITION BY chave ORDER BY seq)
        + INTERVAL 24 HOURS AS reopens
    FROM alerting),
numbered AS (
    SELECT *, count(*) FILTER (reopens) OVER (PARTITION BY chave ORDER BY seq) AS episode
    FROM marked)
SELECT chave, min(arrived_at) AS opened_at, arg_min(lenient, seq)::DOUBLE AS first_amount,
    count(*) AS writes, max(arrived_at) + INTERVAL 24 HOURS AS expires_at
FROM numbered GROUP BY chave, episode"""

STREAM_ALERT_REVIEWS = f"""
WITH {ALERTING_CTE},
alerts AS (SELECT id, min(arrived_at) AS alerted_at FROM alerting WHERE id IS NOT NULL GROUP BY 1)
SELECT id AS id_transacao, alerted_at, count(DISTINCT id_revisao) AS reviews,
    first(r.fraude ORDER BY r.revisado_em, id_revisao) AS fraude,
    min(r.revisado_em) AS revisado_em
FROM alerts LEFT JOIN revisoes r ON r.id_transacao = id AND r.fraude IS NOT NULL
    AND r.revisado_em >= alerted_at AND r.revisado_em < alerted_at + INTERVAL 24 HOURS
GROUP BY 1, 2"""

ALERT_EXPIRY_STREAM = f"""
WITH {ALERTING_CTE}, fresh AS ({_LATEST_ALERTS}),
store AS (FROM fresh UNION ALL BY NAME FROM alertas ANTI JOIN fresh USING (chave))
SELECT chave, categoria, written_at, expires_at FROM store
WHERE coalesce(expires_at > (SELECT max(arrived_at) FROM vendas_raw), true)"""
