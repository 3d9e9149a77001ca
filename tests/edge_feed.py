"""A small synthetic feed with one message per edge-case input rule.
The last two messages are intentionally malformed."""

from decimal import Decimal

from tests.support import feed, make_sale


def _complete_sale(transaction_id, customer_id, amount, category, timestamp):
    return make_sale(
        transaction_id,
        id_cliente=customer_id,
        valor_total=amount,
        categoria=category,
        timestamp=timestamp,
    )


EDGE_CASE_MESSAGES = feed(
    [
        _complete_sale("t1", 1, 120.25, "Livros", "2024-01-01T00:00:01Z"),
        _complete_sale("t2", 2, 500.0, "Moda", "2024-01-01T00:00:02Z"),
        _complete_sale("t3", 3, 500.01, "Moda", "2024-01-01T00:00:03Z"),
        _complete_sale("t4", 4, 8000.0, "Eletrônicos", "2019-01-01T00:00:00Z"),
        _complete_sale("t4", 4, 8000.0, "Eletrônicos", "2019-01-01T00:00:00Z"),
        make_sale("t3", valor_total=40.0, cupom="X"),
        make_sale("t5", valor_total="750.5", categoria="Beleza"),
        make_sale("t6", valor_total=None, categoria="Livros"),
        make_sale("t7", categoria="Livros"),
        make_sale("t8", valor_total=600, categoria=None),
        make_sale("t9", valor_total=10.5),
        {"valor_total": 900.0, "categoria": "Esportes"},
        make_sale(None, valor_total=700.0),
        make_sale("t10", valor_total="nan", categoria="Beleza"),
        make_sale("t11", valor_total=True, categoria="Beleza"),
        make_sale("t1", categoria=None),
        '{"id_transacao":',
        '{"id_transacao":"t12","valor_total":999.0} x',
    ]
)

EXPECTED_EDGE_ALERTS = [
    ("fraude:t3", "t3", "3", "500.01", "Moda", "2024-01-01T00:00:03Z"),
    ("fraude:t4", "t4", "4", "8000.0", "Eletrônicos", "2019-01-01T00:00:00Z"),
    ("fraude:t5", "t5", "", "750.5", "Beleza", ""),
    ("fraude:t8", "t8", "", "600", "None", ""),
    ("fraude:desconhecido", "desconhecido", "", "900.0", "Esportes", ""),
    ("fraude:None", "None", "", "700.0", "", ""),
]

EXPECTED_EDGE_REPORT = [
    ("Eletrônicos", Decimal("8000.00"), 1),
    ("Desconhecida", Decimal("730.75"), 3),
    ("Esportes", Decimal("700.00"), 1),
    ("Moda", Decimal("540.00"), 2),
    ("Beleza", Decimal("0.00"), 3),
    ("Livros", Decimal("0.00"), 2),
]

# Accepted, rejected, documents, feed lines, alert keys, report rows, reported transactions.
EXPECTED_EDGE_COUNTS = (16, 2, 12, 7, 6, 6, 12)
