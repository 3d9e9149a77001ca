"""DuckDB reference queries for the fraud jobs."""

from tillstream.plans.shared_sql import MESSAGES_CTE, SALES_CTE, VERDICTS_CTE

_ATTRIBUTED = "sales WHERE id_cliente IS NOT NULL AND vendido_em IS NOT NULL"

PURCHASE_VELOCITY = f"""
WITH {SALES_CTE}
SELECT id_transacao, id_cliente, count(*) OVER ten_minutes AS sales_10m,
    (sum(cents) OVER ten_minutes)::DECIMAL(18,2) AS amount_10m,
    count(*) OVER one_day AS sales_24h,
    count(*) FILTER (valor_total > 500) OVER one_day AS high_24h
FROM {_ATTRIBUTED}
WINDOW ten_minutes AS (PARTITION BY id_cliente ORDER BY micros RANGE 600000000 PRECEDING),
    one_day AS (PARTITION BY id_cliente ORDER BY micros RANGE 86400000000 PRECEDING)"""

SPLIT_PURCHASES = f"""
WITH {SALES_CTE},
gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY id_cliente, filed ORDER BY micros) AS gap
    FROM {_ATTRIBUTED} AND valor_total > 0 AND valor_total <= 500),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000)
        OVER (PARTITION BY id_cliente, filed ORDER BY micros) AS run
    FROM gaps)
SELECT id_cliente, filed AS categoria, min(vendido_em) AS started_at, max(vendido_em) AS ended_at,
    count(*) AS sale_count, sum(cents)::DECIMAL(18,2) AS amount
FROM numbered GROUP BY id_cliente, filed, run HAVING amount > 500"""

DOUBLE_CHARGES = f"""
WITH {SALES_CTE}
SELECT id_transacao, id_cliente, valor_total, lag(id_transacao) OVER twins AS previous_id,
    (micros - lag(micros) OVER twins) // 1000 AS gap_ms
FROM {_ATTRIBUTED} AND valor_total > 0
WINDOW twins AS (PARTITION BY id_cliente, valor_total, categoria ORDER BY micros, id_transacao)
QUALIFY micros - lag(micros) OVER twins <= 60000000"""

CUSTOMER_AMOUNT_OUTLIERS = f"""
WITH {SALES_CTE}
SELECT id_transacao, id_cliente, valor_total, count(*) OVER past AS past_sales,
    avg(valor_total) OVER past AS past_mean, stddev_samp(valor_total) OVER past AS past_stddev,
    (valor_total - past_mean) / past_stddev AS z_score, valor_total > 500 AS alto_valor
FROM {_ATTRIBUTED} AND valor_total > 0
WINDOW past AS (
    PARTITION BY id_cliente ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY past_sales >= 5 AND min(cents) OVER past < max(cents) OVER past AND z_score > 3"""

ALERT_THRESHOLD_SWEEP = f"""
WITH {SALES_CTE}, {VERDICTS_CTE}
SELECT threshold::INT AS threshold, count(*) FILTER (cents > threshold) AS alerts,
    sum(IF(cents > threshold, cents, 0))::DECIMAL(18,2) AS alert_amount,
    count(*) FILTER (cents > threshold AND fraude) AS frauds_caught,
    count(*) FILTER (cents > threshold AND NOT fraude) AS false_alerts,
    count(*) FILTER (cents <= threshold AND fraude) AS frauds_missed,
    frauds_caught / nullif(frauds_caught + false_alerts, 0) AS hit_rate,
    frauds_caught / nullif(frauds_caught + frauds_missed, 0) AS recall
FROM generate_series(100, 8000, 100) thresholds(threshold)
LEFT JOIN (sales LEFT JOIN verdicts USING (id_transacao)) ON true
GROUP BY 1"""

ADAPTIVE_THRESHOLDS = f"""
WITH RECURSIVE {SALES_CTE},
passes AS (
    SELECT filed, 0 AS rounds, list(ln(valor_total)) AS logs
    FROM sales WHERE valor_total > 0 GROUP BY 1
    UNION ALL
    SELECT filed, rounds + 1, remaining
    FROM (
        SELECT *, [x FOR x IN logs IF abs(x - mean) <= reach] AS remaining
        FROM (SELECT *, list_avg(logs) AS mean, 3 * list_stddev_pop(logs) + 1e-12 AS reach
            FROM passes))
    WHERE len(remaining) < len(logs) AND list_min(logs) < list_max(logs)),
settled AS (
    SELECT filed, len(logs) AS kept, rounds,
        IF(list_min(logs) = list_max(logs), logs[1], list_avg(logs) + 3 * list_stddev_pop(logs))
            AS top
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY filed))
SELECT filed AS categoria, count(*) AS sale_count, kept, rounds, exp(top) AS threshold,
    count(*) FILTER (ln(valor_total) > top + 1e-12) AS alerts
FROM sales JOIN settled USING (filed) WHERE valor_total > 0
GROUP BY filed, kept, rounds, top"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE {MESSAGES_CTE},
uses AS (SELECT DISTINCT nullif(id, '') AS id, customer FROM accepted WHERE customer IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer AS one, b.customer AS other FROM uses a JOIN uses b USING (id)),
reach AS (
    SELECT DISTINCT customer, customer AS origin FROM uses
    UNION
    SELECT other, origin FROM reach JOIN links ON one = customer WHERE origin < other)
SELECT customer AS id_cliente, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY 1"""

FRAUD_RING_DISTANCE = f"""
WITH RECURSIVE {SALES_CTE}, {VERDICTS_CTE},
high AS (
    SELECT DISTINCT id_cliente, cents, categoria, date_trunc('minute', vendido_em) AS clock
    FROM {_ATTRIBUTED} AND valor_total > 500),
links AS MATERIALIZED (
    SELECT DISTINCT a.id_cliente AS one, b.id_cliente AS other
    FROM high a JOIN high b USING (cents, categoria, clock)),
reached(id_cliente, hops, nearest_source) USING KEY (id_cliente) AS (
    SELECT DISTINCT id_cliente, 0, id_cliente FROM sales JOIN verdicts USING (id_transacao)
    WHERE fraude AND id_cliente IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source) FROM reached JOIN links ON one = id_cliente
    WHERE other NOT IN (SELECT id_cliente FROM recurring.reached) GROUP BY 1)
SELECT * FROM reached"""
