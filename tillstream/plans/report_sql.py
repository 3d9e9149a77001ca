"""DuckDB reference queries for the report jobs."""

from tillstream.plans.shared_sql import (
    ALERTING_CTE,
    HISTORY_CTE,
    MESSAGES_CTE,
    SALES_CTE,
    STATES_CTE,
    STORED_CTE,
    build_merge_query,
    build_revenue_query,
)

_REPORT_COLUMNS = """categoria, total_faturado::DECIMAL(14,2) AS total_faturado,
    qtd_transacoes::INT AS qtd_transacoes"""
_RANK = "row_number() OVER (ORDER BY total_faturado DESC, categoria) AS revenue_rank"

REVENUE_BY_CATEGORY = f"WITH {STORED_CTE} {build_revenue_query('stored')}"

REVENUE_REPORT_REFRESH = f"""
WITH {STORED_CTE}, fresh AS ({build_revenue_query("stored")})
SELECT {_REPORT_COLUMNS}, atualizado_em, {_RANK}
FROM (
    SELECT *, TIMESTAMP '2025-04-07' AS atualizado_em FROM fresh
    UNION ALL BY NAME
    SELECT * FROM faturamento_por_categoria ANTI JOIN fresh USING (categoria))"""

TOPIC_TO_REVENUE_REPORT = f"""
WITH {HISTORY_CTE} SELECT {_REPORT_COLUMNS}, {_RANK} FROM ({build_revenue_query("history")})"""

# `since` and `until` are the indexes of the first and last refreshes that include a state.
SCHEDULED_REPORT_STREAM = f"""
WITH {STATES_CTE},
seen AS (
    SELECT coalesce(categoria, 'Desconhecida') AS filed, exact,
        (epoch_us(arrived_at) + 119999999) // 120000000 AS since,
        coalesce(epoch_us(replaced_at) - 1,
            (SELECT epoch_us(max(arrived_at)) + 119999999 FROM vendas_raw)) // 120000000 AS until
    FROM states WHERE since <= until
    QUALIFY until = max(until) OVER (PARTITION BY filed))
SELECT filed AS categoria, round(coalesce(sum(exact), 0), 2)::DECIMAL(14,2) AS total_faturado,
    count(*)::INT AS qtd_transacoes, make_timestamp(until * 120000000) AS atualizado_em
FROM seen GROUP BY filed, until"""

FAN_OUT_RUN = f"""
WITH {ALERTING_CTE}, history AS ({build_merge_query("accepted")}), report AS ({build_revenue_query("history")})
SELECT (SELECT count(*) FROM accepted) AS accepted,
    (SELECT count(reason) FROM messages) AS rejected,
    (SELECT count(*) FROM history) AS documents,
    (SELECT count(*) FROM alerting) AS alert_lines,
    (SELECT count(DISTINCT chave) FROM alerting) AS alert_keys,
    count(*) AS report_rows, coalesce(sum(qtd_transacoes), 0)::BIGINT AS report_transactions
FROM report"""

CHECKOUT_TO_REPORT = f"""
WITH {SALES_CTE}
SELECT {_REPORT_COLUMNS}, {_RANK}
FROM (
    SELECT filed AS categoria, sum(cents) AS total_faturado, count(*) AS qtd_transacoes
    FROM sales WHERE length(filed) <= 100 GROUP BY 1)"""

INCREMENTAL_REPORT_STREAM = f"""
WITH {MESSAGES_CTE}, {STORED_CTE},
history AS ({build_merge_query("(FROM stored UNION ALL BY NAME FROM accepted)")})
SELECT categoria,
    coalesce(opening.total_faturado, 0) AS total_before,
    coalesce(opening.qtd_transacoes, 0) AS qtd_before,
    coalesce(closing.total_faturado, 0) AS total_faturado,
    coalesce(closing.qtd_transacoes, 0) AS qtd_transacoes
FROM ({build_revenue_query("stored")}) opening FULL JOIN ({build_revenue_query("history")}) closing USING (categoria)"""

REPORT_DAILY_SNAPSHOTS = f"""
WITH {STATES_CTE}
SELECT snapshot_date, coalesce(categoria, 'Desconhecida') AS categoria,
    round(coalesce(sum(exact), 0), 2)::DECIMAL(18,2) AS total_faturado, count(*) AS qtd_transacoes
FROM (SELECT DISTINCT arrived_at::DATE AS snapshot_date FROM vendas_raw)
JOIN states ON arrived_at::DATE <= snapshot_date
    AND snapshot_date < coalesce(replaced_at::DATE, 'infinity')
GROUP BY 1, 2"""

REVENUE_RESTATEMENT = f"""
WITH {STATES_CTE},
marked AS (
    SELECT dated::DATE AS sale_date, exact, replaced_at IS NULL AS at_end,
        arrived_at::DATE <= sale_date AND (at_end OR sale_date < replaced_at::DATE) AS at_close
    FROM states WHERE dated IS NOT NULL)
SELECT sale_date, count(*) FILTER (at_close) AS close_count,
    round(coalesce(sum(exact) FILTER (at_close), 0), 2)::DECIMAL(18,2) AS close_total,
    count(*) FILTER (at_end) AS final_count,
    round(coalesce(sum(exact) FILTER (at_end), 0), 2)::DECIMAL(18,2) AS final_total
FROM marked WHERE at_close OR at_end GROUP BY 1"""

CATEGORY_MOVES = f"""
WITH {STATES_CTE},
steps AS (
    SELECT id, exact, coalesce(categoria, 'Desconhecida') AS to_category,
        lag(to_category) OVER in_order AS from_category, lag(exact) OVER in_order AS old_exact
    FROM states WINDOW in_order AS (PARTITION BY id ORDER BY seq))
SELECT from_category, to_category, count(*) AS moves, count(DISTINCT [id]) AS documents,
    round(coalesce(sum(old_exact), 0), 2)::DECIMAL(18,2) AS amount_out,
    round(coalesce(sum(exact), 0), 2)::DECIMAL(18,2) AS amount_in
FROM steps WHERE from_category != to_category GROUP BY 1, 2"""

REPORT_CONFORMANCE = """
WITH totals AS (
    SELECT coalesce(categoria, 'Desconhecida') AS categoria,
        coalesce(sum(valor_total::DECIMAL(24,2)), 0)::DECIMAL(24,2) AS total_faturado,
        count(*) AS qtd_transacoes
    FROM (SELECT DISTINCT * FROM compras) GROUP BY 1)
SELECT *, length(categoria) AS name_length,
    CASE WHEN name_length > 100 THEN 'category_too_long'
        WHEN abs(total_faturado) >= 1000000000000 THEN 'revenue_overflow'
        WHEN qtd_transacoes > 2147483647 THEN 'count_overflow' END AS problem
FROM totals"""

REPORT_DRIFT = f"""
WITH {STORED_CTE}
SELECT categoria, fresh.total_faturado, fresh.qtd_transacoes,
    old.total_faturado AS stored_total, old.qtd_transacoes AS stored_count, atualizado_em,
    CASE WHEN old.categoria IS NULL THEN 'missing' WHEN fresh.categoria IS NULL THEN 'stale'
        WHEN fresh.total_faturado = stored_total AND fresh.qtd_transacoes = stored_count
            THEN 'equal'
        ELSE 'differs' END AS status,
    (coalesce(fresh.total_faturado, 0) - coalesce(stored_total, 0))::DECIMAL(18,2) AS total_gap
FROM ({build_revenue_query("stored")}) fresh FULL JOIN faturamento_por_categoria old USING (categoria)"""

UNCOUNTED_REVENUE = f"""
WITH {STORED_CTE},
amounts AS (
    SELECT *, IF(amount_kind = 'string', lenient, NULL)::DECIMAL(38,18) AS as_text FROM stored)
SELECT coalesce(category, 'Desconhecida') AS categoria, count(number) AS numeric_docs,
    count(as_text) AS text_docs, count(*) - count(lenient) AS unusable_docs,
    round(coalesce(sum(number), 0), 2)::DECIMAL(18,2) AS counted_total,
    round(coalesce(sum(as_text), 0), 2)::DECIMAL(18,2) AS uncounted_total,
    count(*) FILTER (as_text > 500) AS high_text_docs
FROM amounts GROUP BY 1"""

# DuckDB has no canonical decomposition; `strip_accents` matches it for Latin, Greek and Cyrillic.
CATEGORY_SPELLINGS = rf"""
WITH {STORED_CTE},
names AS (
    SELECT category AS categoria, count(*) AS documents,
        trim(regexp_replace(lower(strip_accents(category)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS folded
    FROM stored WHERE category IS NOT NULL GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY folded) AS spellings,
    first_value(categoria) OVER (PARTITION BY folded ORDER BY documents DESC, categoria)
        AS preferred
FROM names"""

SYSTEM_TAKEOVER = f"""
WITH {ALERTING_CTE}, {STORED_CTE},
starts AS (
    SELECT reader_group, msg_partition, arg_max(next_offset, (committed_at, next_offset)) AS start
    FROM offset_commits GROUP BY ALL),
skipped AS (
    SELECT reader_group, seq FROM messages JOIN starts USING (msg_partition)
    WHERE msg_offset < start),
for_history AS (
    FROM messages ANTI JOIN (FROM skipped WHERE reader_group = 'historico') USING (seq)),
for_alerts AS (FROM messages ANTI JOIN (FROM skipped WHERE reader_group = 'alertas') USING (seq)),
applied AS (FROM stored UNION ALL BY NAME FROM accepted SEMI JOIN for_history USING (seq)),
history AS ({build_merge_query("applied")}),
fresh AS (
    SELECT chave, max(arrived_at) + INTERVAL 24 HOURS AS expires_at
    FROM alerting SEMI JOIN for_alerts USING (seq) GROUP BY 1),
store AS (FROM fresh UNION ALL BY NAME FROM alertas ANTI JOIN fresh USING (chave))
SELECT (SELECT count(*) FROM for_history) AS history_read,
    (SELECT count(*) FROM for_alerts) AS alerts_read,
    count(*) AS documents,
    round(coalesce(sum(number), 0), 2)::DECIMAL(18,2) AS total_faturado,
    (SELECT count(*) FROM store
        WHERE expires_at IS NULL OR expires_at > (SELECT max(arrived_at) FROM vendas_raw))
        AS live_alerts
FROM history"""
