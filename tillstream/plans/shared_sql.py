"""Common table expressions shared by the DuckDB reference queries.

The queries favour readability over performance and share no logic with the Spark code. They assume
input tables registered as views of the same name, default job settings and the UTC time zone.
"""

NUMERIC_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

_FIELDS = {
    "id": "id_transacao",
    "customer": "id_cliente",
    "amount": "valor_total",
    "category": "categoria",
    "stamp": "timestamp",
}


def _build_decode_ctes(cte_name: str, source: str) -> str:
    """Build CTEs that parse the JSON objects in `source`, which has the columns `seq` and `doc`.

    `<cte_name>_entries` has one row per top-level key. `<cte_name>` adds the JSON type and text
    value of each known field, plus the derived columns `number`, `lenient` and `sold_at`.
    """
    pivot_exprs = ", ".join(
        f"max(kind) FILTER (name = '{field}') AS {column}_kind, "
        f"max(text) FILTER (name = '{field}') AS {column}"
        for column, field in _FIELDS.items()
    )
    return rf"""
{cte_name}_entries AS (
    SELECT s.seq, e.key AS name,
        CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS kind,
        e.value ->> '$' AS text
    FROM {source} s, json_each(s.doc) e
    QUALIFY row_number() OVER (PARTITION BY s.seq, e.key ORDER BY e.id DESC) = 1),
{cte_name} AS (
    SELECT *,
        IF(amount_kind = 'number', amount, NULL)::DECIMAL(38,18) AS number,
        IF(regexp_full_match(amount, '{NUMERIC_PATTERN}'), amount, NULL) AS lenient,
        IF(amount_kind = 'number', amount, NULL)::DOUBLE AS number_double,
        coalesce(lenient::DOUBLE > 500, false) AS is_high,
        IF(regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
            try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC', NULL) AS sold_at
    FROM {source}
    LEFT JOIN (SELECT seq, {pivot_exprs} FROM {cte_name}_entries GROUP BY seq) USING (seq))"""


def build_merge_query(source: str) -> str:
    """Build a query that merges decoded rows into one row per `id`, in `seq` order."""
    column_to_field = {
        "customer": "customer",
        "number": "amount",
        "number_double": "amount",
        "lenient": "amount",
        "is_high": "amount",
        "category": "category",
        "stamp": "stamp",
        "sold_at": "stamp",
    }
    latest_value_exprs = ", ".join(
        f"arg_max_null({column}, seq) FILTER ({field}_kind IS NOT NULL) AS {column}"
        for column, field in column_to_field.items()
    )
    return f"SELECT id, {latest_value_exprs} FROM {source} GROUP BY id"


def build_revenue_query(source: str) -> str:
    """Build a query for revenue and transaction count by category over merged documents."""
    return f"""
    SELECT coalesce(category, 'Desconhecida') AS categoria,
        round(coalesce(sum(number), 0), 2)::DECIMAL(18,2) AS total_faturado,
        count(*) AS qtd_transacoes
    FROM {source} GROUP BY 1"""


def label(field: str, default: str = "") -> str:
    """Build a SQL expression that formats `field` for alerts, using `default` if it is absent."""
    return f"IF({field}_kind IS NULL, '{default}', coalesce({field}, 'None'))"


# `messages` holds all messages, numbered by `seq`; `accepted` holds the parseable ones, decoded.
# DuckDB accepts NaN, infinities and trailing commas, so a regex rejects them outside JSON strings.
MESSAGES_CTE = rf"""
messages AS (
    SELECT *,
        row_number() OVER (ORDER BY arrived_at, msg_partition, msg_offset) AS seq,
        try(decode(msg_value)) AS doc,
        CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN doc IS NULL THEN 'invalid_utf8'
            WHEN NOT json_valid(doc) OR regexp_matches(
                regexp_replace(doc, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                THEN 'invalid_json'
            WHEN NOT regexp_matches(doc, '^\s*\{{') THEN 'not_object' END AS reason
    FROM vendas_raw),
objects AS MATERIALIZED (SELECT * FROM messages WHERE reason IS NULL),
{_build_decode_ctes("accepted", "objects")}"""

HISTORY_CTE = f"{MESSAGES_CTE}, history AS ({build_merge_query('accepted')})"

# One row per accepted message, with the document state after applying that message.
STATES_CTE = f"""{MESSAGES_CTE},
states AS (
    SELECT id, seq, arrived_at,
        arg_max_null(number, seq) FILTER (amount_kind IS NOT NULL) OVER so_far AS exact,
        arg_max_null(number_double, seq) FILTER (amount_kind IS NOT NULL) OVER so_far
            AS valor_total,
        arg_max_null(category, seq) FILTER (category_kind IS NOT NULL) OVER so_far AS categoria,
        arg_max_null(sold_at, seq) FILTER (stamp_kind IS NOT NULL) OVER so_far AS dated,
        lead(arrived_at) OVER so_far AS replaced_at
    FROM accepted WINDOW so_far AS (PARTITION BY id ORDER BY seq))"""

ALERTING_CTE = f"""{MESSAGES_CTE},
alerting AS (SELECT *, 'fraude:' || {label("id", "desconhecido")} AS chave
    FROM accepted WHERE is_high)"""

# `stored` holds the decoded history dump. Its `seq` is negative, so it sorts before all messages.
STORED_CTE = f"""
dump AS (SELECT -row_number() OVER (ORDER BY doc_no DESC) AS seq, * FROM transacoes),
{_build_decode_ctes("dumped", "dump")},
stored AS (SELECT * REPLACE (id_transacao AS id) FROM dumped)"""

POSITIONS_CTE = """
positions AS (
    SELECT msg_partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
    FROM offset_commits WHERE reader_group = 'historico' GROUP BY 1)"""

SALES_CTE = """
sales AS (
    SELECT DISTINCT *, coalesce(categoria, 'Desconhecida') AS filed,
        coalesce(valor_total, 0)::DECIMAL(18,2) AS cents, epoch_us(vendido_em) AS micros
    FROM compras)"""

VERDICTS_CTE = """
verdicts AS (
    SELECT id_transacao, arg_max(fraude, (revisado_em, id_revisao)) AS fraude
    FROM revisoes WHERE fraude IS NOT NULL GROUP BY 1)"""
