"""Generate a small dataset made up mostly of edge cases. All data is synthetic,
including the intentionally corrupted messages.

Keys are skewed: a third of the messages share one id and a third of the sales share one customer.
Timestamps often tie or fall exactly on a boundary. Each table is split into files without regard
to arrival order.
"""

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support import timestamp_at, append_table_file, make_message, make_sale

SECONDS_PER_DAY = 86_400
FILES_PER_TABLE = 3

# Raw JSON literals, as they appear in a message payload.
IDS = [f'"t{n}"' for n in range(60)] + [
    '"T1"',
    '""',
    "17",
    '"17"',
    "null",
    '"None"',
    "true",
]
IDS += ['"0f8fad5b-d9cb-469f-a165-70867728950e"', '{"loja": 2.0, "caixa": [1]}', "17.0"]
CUSTOMERS = [str(n) for n in range(1, 40)] + [
    '"7"',
    '"visitante"',
    "null",
    "0",
    "-3",
    "7.0",
]
AMOUNTS = [
    *(
        "12.5",
        "12.50",
        "1.25e1",
        "499.99",
        "500",
        "500.0",
        "500.001",
        "500.01",
        "600",
        "600.0",
    ),
    *(
        "6e2",
        "750.5",
        "2.675",
        "-2.675",
        "0",
        "-40.1",
        "12345678.9",
        "1.5e7",
        "null",
        "true",
    ),
    *(
        "false",
        '"750.5"',
        '" 800 "',
        '"+6.1e2"',
        '"20"',
        '"-900"',
        '".5"',
        '"nan"',
        '"600d"',
    ),
    *('"7,5"', '""', '"Infinity"', '"0x400"', "[700]", '{"valor":700}'),
]
CATEGORIES = [
    *(
        '"Livros"',
        '"livros"',
        '" Livros\\t"',
        '"Moda"',
        '"Áudio"',
        '"A\\u0301udio"',
        '"audio"',
    ),
    *(
        '"Casa\\u00a0 Nova"',
        '"casa nova"',
        '"Desconhecida"',
        '""',
        "null",
        "17",
        '"17"',
    ),
    *('"Festas 🎈"', '"Festas ～"', '"Telas 27\\" \\\\"', json.dumps("é" * 100)),
]
TIMESTAMPS = [
    *(
        f'"2025-03-{day:02d}T{hour:02d}:00:00Z"'
        for day in range(2, 9)
        for hour in (0, 23)
    ),
    *(
        '"2019-01-01T00:00:00Z"',
        '"2025-02-30T00:00:00Z"',
        '"2025-03-04T24:00:00Z"',
        "null",
    ),
    *(
        '"2025-03-04 05:06:07"',
        '"2025-03-04T05:06:07Z\\n"',
        '"2025-03-04T05:06:07.5Z"',
        "1741",
    ),
]
EXTRA_FIELDS = {
    "cupom": ['"X"', "null", "3"],
    "Categoria": ['"Avulsos"'],
    "entrega.prazo": ["3"],
    "entrega": ['{"prazo":3,"zona":"Z"}', '{"zona":"Y"}', "[]"],
    "": ["false"],
}
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{",
        b'{"valor_total":900',
        b'{"valor_total":900}]',
        b"{} {}",
        b"{},{}",
    ),
    *(
        b'{"valor_total":NaN}',
        b"{'valor_total':900}",
        b'{"valor_total":900,}',
        b"[{}]",
        b"null",
    ),
    *(
        b"731",
        b'"{}"',
        b'{"valor_total":900,"categoria":"\xe3"}',
        b'{"valor_total":0900}',
    ),
]


def write_dirty_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    purchases = _generate_purchases(rng)
    tables = {
        "vendas_raw": messages,
        "compras": purchases,
        "transacoes": _generate_documents(rng),
        "alertas": _generate_alerts(rng),
        "faturamento_por_categoria": _generate_report(),
        "offset_commits": _generate_commits(rng, messages),
        "revisoes": _generate_reviews(rng, purchases),
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            append_table_file(folder, table_name, rows[file_index::FILES_PER_TABLE])
    return str(folder)


def _random_time_offset(rng: random.Random, days: list[int]) -> float:
    seconds_of_day = [
        0,
        0,
        60,
        120,
        600,
        660,
        1_200,
        1_800,
        3_000,
        3_600,
        SECONDS_PER_DAY - 1,
    ]
    return (
        rng.choice(days) * SECONDS_PER_DAY
        + rng.choice(seconds_of_day)
        + rng.choice([0, 0, 0, 1e-6, 0.5])
    )


def _generate_payload(rng: random.Random, id_json: str | None) -> str:
    pools = {"id_cliente": CUSTOMERS, "valor_total": AMOUNTS, "categoria": CATEGORIES}
    fields = [] if id_json is None else [("id_transacao", id_json)]
    for name, pool in (pools | {"timestamp": TIMESTAMPS}).items():
        fields += [
            (name, rng.choice(pool)) for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2]))
        ]
    fields += [
        (name, rng.choice(pool))
        for name, pool in EXTRA_FIELDS.items()
        if rng.random() < 0.1
    ]
    rng.shuffle(fields)
    whitespace = rng.choice(["", " ", "\n"])
    return (
        whitespace
        + "{"
        + f",{whitespace}".join(f'"{name}":{whitespace}{v}' for name, v in fields)
        + "}"
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = [
        _generate_payload(rng, rng.choice([*IDS, None, None])) for _ in range(260)
    ]
    payloads += [_generate_payload(rng, '"hot"') for _ in range(150)]
    payloads += (
        rng.choices(payloads, k=40)
        + [payloads[0]] * 20
        + ["{}", "{}"]
        + MALFORMED_PAYLOADS
    )
    # A chain of accounts, each linked to the next by a shared transaction.
    payloads += [
        make_sale(f"c{n // 2}", id_cliente=900 + (n + 1) // 2) for n in range(16)
    ]
    offsets = dict.fromkeys(range(4), 65_000)
    rows = []
    for payload in rng.sample(payloads, len(payloads)):
        partition = rng.choice([0, 0, 1, 2, 3])
        offsets[partition] += rng.choice([1, 1, 1, 2, 9, 5_000])
        key = rng.choice([None, "7", "7", "17", "visitante"]) if partition < 3 else None
        rows.append(
            make_message(
                offsets[partition],
                payload,
                _random_time_offset(rng, [0, 1, 2, 5]),
                partition,
                key,
            )
        )
    return [*rows, make_message(1, b"{", 9 * SECONDS_PER_DAY + 1, partition=4)]


def _generate_purchases(rng: random.Random) -> list[tuple]:
    amounts = [
        None,
        0.0,
        -30.1,
        10.1,
        10.1,
        11.3,
        12.7,
        13.9,
        260.0,
        260.0,
        500.0,
        500.01,
        900.0,
    ]
    categories = [
        None,
        "Desconhecida",
        "",
        "Livros",
        "Livros",
        "Livros",
        "livros",
        "🎈" * 101,
    ]
    rows = [
        (
            f"t{i}",
            7 if i % 3 == 0 else rng.choice([None, *range(1, 40)]),
            rng.choice(amounts) if i % 45 else 9_000.0 * (i + 1),
            rng.choice(categories),
            (
                None
                if i % 50 == 1
                else timestamp_at(
                    _random_time_offset(rng, [0, 0, 0, 1, 7, 8, 29, -2_000])
                )
            ),
        )
        for i in range(600)
    ]
    rows += [
        (f"twin{n}", 7, 10.1, "Livros", timestamp_at(20 * (n // 2))) for n in range(30)
    ]
    rows += [
        (f"ring{n}", 100 + (n + 1) // 2, 777.0, "Moda", timestamp_at(60 * (n // 2)))
        for n in range(8)
    ]
    return rows + rng.choices(rows, k=60)


def _generate_documents(rng: random.Random) -> list[tuple]:
    transaction_ids = [f"t{n}" for n in range(30, 150)] + [
        "hot",
        "17",
        "",
        None,
        None,
        "t149",
    ]
    return [
        (i, key, _generate_payload(rng, json.dumps(key)))
        for i, key in enumerate(transaction_ids)
    ]


def _generate_alerts(rng: random.Random) -> list[tuple]:
    amounts = ["600", "600.0", " 750.5 ", "6e2", "nan", "", "None"]
    expiries = [
        None,
        timestamp_at(-1),
        timestamp_at(0),
        timestamp_at(1e-6),
        timestamp_at(SECONDS_PER_DAY - 0.5),
        timestamp_at(35 * SECONDS_PER_DAY),
        timestamp_at(90 * SECONDS_PER_DAY),
    ]
    return [
        (
            f"fraude:{key}",
            key,
            "None",
            rng.choice(amounts),
            "",
            "",
            timestamp_at(60 * SECONDS_PER_DAY),
            expiry,
        )
        for key in [f"t{n}" for n in range(0, 170, 2)] + ["None", "desconhecido", ""]
        for expiry in [rng.choice(expiries)]
    ]


def _generate_report() -> list[tuple]:
    categories = ["Livros", "Extinta", "Extinta 🎈", "Extinta ～", ""]
    return [
        (category, Decimal("10.00"), 1, datetime(2025, 3, 1)) for category in categories
    ]


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    consumer_groups = ["historico", "alertas"]
    rows = [
        (
            rng.choice(consumer_groups),
            partition,
            offset + rng.choice([0, 1]),
            timestamp_at(rng.randrange(9)),
        )
        for offset, partition, *_ in rng.sample(messages, 120)
        if partition != 2
    ]
    return rows + rows[:10] + [("arquivo", 99, 5, timestamp_at(0))]


def _generate_reviews(rng: random.Random, purchases: list[tuple]) -> list[tuple]:
    transaction_ids = (
        [row[0] for row in purchases[:90]]
        + ["hot"] * 40
        + ["17", "", "None", "unknown"]
    )
    verdicts = [True, False, False, False, False, None]
    rows = [
        (
            review_id,
            rng.choice(transaction_ids),
            rng.choice(verdicts),
            timestamp_at(_random_time_offset(rng, [0, 1, 2, 3, 5, 6])),
        )
        for review_id in range(250)
    ]
    return rows + rows[:30] + [(999, "ring0", True, timestamp_at(0))]
