"""DuckDB reference queries for the sales analysis jobs."""

from tillstream.plans.shared_sql import HISTORY_CTE, SALES_CTE

_FIGURES = "sum(cents)::DECIMAL(18,2) AS total_faturado, count(*) AS qtd_transacoes"
_HIGH_COUNT = "count(*) FILTER (valor_total > 500) AS high_count"

DAILY_CATEGORY_REVENUE = f"""
WITH {SALES_CTE},
days AS (
    SELECT filed AS categoria, vendido_em::DATE AS sale_date, {_FIGURES}
    FROM sales WHERE vendido_em IS NOT NULL GROUP BY 1, 2)
SELECT d.*,
    sum(p.total_faturado) FILTER (d.sale_date - p.sale_date < 7)::DECIMAL(18,2) AS total_7d,
    sum(p.total_faturado)::DECIMAL(18,2) AS running_total,
    max(p.total_faturado) FILTER (d.sale_date - p.sale_date = 7) AS week_before
FROM days d JOIN days p ON p.categoria = d.categoria AND p.sale_date <= d.sale_date
GROUP BY ALL"""

REVENUE_ROLLUP = f"""
WITH {SALES_CTE}
SELECT ['week_category', 'week', 'category', 'total'][grouping(week_start, filed) + 1] AS grain,
    week_start, filed AS categoria, {_FIGURES},
    sum(IF(valor_total > 500, cents, 0))::DECIMAL(18,2) AS high_total, {_HIGH_COUNT},
    count(DISTINCT id_cliente) AS customers
FROM (SELECT *, date_trunc('week', vendido_em)::DATE AS week_start FROM sales)
GROUP BY CUBE (week_start, filed) HAVING count(*) > 0"""

TOP_CUSTOMERS_BY_CATEGORY = f"""
WITH {SALES_CTE},
totals AS (
    SELECT filed, id_cliente, {_FIGURES}, sum(sum(cents)) OVER (PARTITION BY filed) AS whole
    FROM sales GROUP BY 1, 2)
SELECT filed AS categoria,
    row_number() OVER (PARTITION BY filed ORDER BY total_faturado DESC, id_cliente)
        AS customer_rank,
    id_cliente, total_faturado, qtd_transacoes,
    IF(whole > 0, total_faturado::DOUBLE / whole::DOUBLE, NULL) AS revenue_share
FROM totals WHERE id_cliente IS NOT NULL QUALIFY customer_rank <= 10"""

CUSTOMER_VALUE_RANKING = f"""
WITH {SALES_CTE},
customers AS (
    SELECT id_cliente, {_FIGURES}, {_HIGH_COUNT}, max(vendido_em) AS last_sale_at
    FROM sales WHERE id_cliente IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER best_first AS customer_rank,
    (sum(total_faturado) OVER best_first)::DECIMAL(18,2) AS running_total,
    running_total::DOUBLE / nullif(greatest(sum(total_faturado) OVER (), 0), 0) AS running_share
FROM customers WINDOW best_first AS (ORDER BY total_faturado DESC, id_cliente)"""

COHORT_REVENUE = f"""
WITH {SALES_CTE},
weeks AS (
    SELECT *, date_trunc('week', vendido_em)::DATE AS monday,
        min(monday) OVER (PARTITION BY id_cliente) AS cohort_week
    FROM sales WHERE id_cliente IS NOT NULL AND vendido_em IS NOT NULL),
sizes AS (SELECT cohort_week, count(DISTINCT id_cliente) AS cohort_size FROM weeks GROUP BY 1)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT id_cliente) AS active_customers, active_customers / cohort_size AS retention,
    sum(cents)::DECIMAL(18,2) AS total_faturado
FROM weeks JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3"""

STREAM_HOURLY_REVENUE = f"""
WITH {SALES_CTE}
SELECT date_trunc('hour', vendido_em) AS hour_start, filed AS categoria, {_FIGURES}, {_HIGH_COUNT}
FROM sales WHERE vendido_em IS NOT NULL GROUP BY 1, 2"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH {SALES_CTE},
gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY id_cliente ORDER BY micros) AS gap
    FROM sales WHERE id_cliente IS NOT NULL AND vendido_em IS NOT NULL),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800000000) OVER (PARTITION BY id_cliente ORDER BY micros) AS visit
    FROM gaps)
SELECT id_cliente, min(vendido_em) AS started_at, max(vendido_em) AS ended_at,
    count(*) AS qtd_transacoes, sum(cents)::DECIMAL(18,2) AS total_faturado,
    max(valor_total) AS largest_amount
FROM numbered GROUP BY id_cliente, visit"""

STREAM_CUSTOMER_TOTALS = f"""
WITH {HISTORY_CTE}
SELECT customer AS id_cliente, count(*) AS qtd_transacoes,
    round(coalesce(sum(number), 0), 2)::DECIMAL(18,2) AS total_faturado,
    count(*) FILTER (is_high) AS high_count
FROM history GROUP BY 1"""
