"""Test rows on both sides of each rule's boundary against hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_table_file,
    feed,
    make_message,
    make_sale,
)
from tillstream import catalog

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        for table_name, rows in tables.items():
            append_table_file(tmp_path, table_name, rows)
        return catalog.discover_jobs()[job_name](spark, str(tmp_path))

    return run_job


def make_purchase(transaction_id, seconds, amount, customer=1, category="Moda"):
    return (
        transaction_id,
        customer,
        amount,
        category,
        None if seconds is None else timestamp_at(seconds),
    )


def iso_timestamp_at(seconds):
    return timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_velocity_window_bounds_are_inclusive(run):
    sales = [make_purchase("a", 0, 500.0)] * 2 + [
        make_purchase("b", 600, 500.01),
        make_purchase("c", 600, -0.01),
    ]
    sales += [
        make_purchase("d", 600.000001, None),
        make_purchase("e", SECONDS_PER_DAY, 1.0),
        make_purchase("f", SECONDS_PER_DAY + 601, None),
    ]
    sales += [make_purchase("g", 0, 9.0, customer=None), make_purchase("h", None, 9.0)]
    assert_same_rows(
        run("purchase_velocity", compras=sales),
        [
            ("a", 1, 1, Decimal("500.00"), 1, 0),
            ("b", 1, 3, Decimal("1000.00"), 3, 1),
            ("c", 1, 3, Decimal("1000.00"), 3, 1),
            ("d", 1, 3, Decimal("500.00"), 4, 1),
            ("e", 1, 1, Decimal("1.00"), 5, 1),
            ("f", 1, 1, Decimal("0.00"), 2, 0),
        ],
    )


def test_split_purchase_must_exceed_threshold_within_one_session(run):
    sales = [
        make_purchase("a", 0, 500.0),
        make_purchase("b", 600, 0.01),
        make_purchase("c", 1200.001, 300.0),
    ]
    sales += [make_purchase("d", 1300, 200.0)] * 2 + [
        make_purchase("e", 1800, 500.01),
        make_purchase("f", 2000, 1.0),
    ]
    sales += [
        make_purchase("g", 0, 300.0, 2, None),
        make_purchase("h", 0, 300.0, 2, "Desconhecida"),
    ]
    assert_same_rows(
        run("split_purchases", compras=sales),
        [
            (1, "Moda", timestamp_at(0), timestamp_at(600), 2, Decimal("500.01")),
            (2, "Desconhecida", timestamp_at(0), timestamp_at(0), 2, Decimal("600.00")),
        ],
    )


def test_double_charge_requires_matching_purchase_within_one_minute(run):
    sales = [
        make_purchase("b", 0, 9.9),
        make_purchase("a", 0, 9.9),
        *[make_purchase("c", 60, 9.9)] * 2,
    ]
    sales += [make_purchase("d", 120.001, 9.9), make_purchase("e", 120.0029, 9.9)]
    sales += [
        make_purchase("f", 0, 9.9, 1, None),
        make_purchase("g", 1, 9.9, 1, "Desconhecida"),
    ]
    sales += [make_purchase("h", 0, 0.0), make_purchase("i", 0, 0.0)]
    assert_same_rows(
        run("double_charges", compras=sales),
        [("b", 1, 9.9, "a", 0), ("c", 1, 9.9, "b", 60_000), ("e", 1, 9.9, "d", 1)],
    )


def test_resent_message_requires_byte_identical_payload(run):
    original = '{"id_transacao":"a"}'
    reformatted = '{"id_transacao": "a"}'
    messages = [
        make_message(1, original, 0),
        make_message(1, original, 1.9, partition=1),
    ]
    messages += [
        make_message(3, reformatted),
        make_message(4, original),
        make_message(5, "["),
        make_message(6, "["),
    ]
    assert_same_rows(
        run("resent_messages", vendas_raw=messages),
        [(1, 1, "a", 2, 1, False), (0, 4, "a", 3, 4, True)],
    )


def test_creates_version_only_on_state_change(run):
    changes = [{"valor_total": 5}, {"valor_total": 5.0, "categoria": None}, {"x": 1}]
    changes += [{"valor_total": "5"}, {"valor_total": None}, {"valor_total": 5}]
    assert_same_rows(
        run(
            "history_versions",
            vendas_raw=feed(make_sale("a", **change) for change in changes),
        ),
        [
            ("a", 1, 5.0, None, timestamp_at(1), timestamp_at(4)),
            ("a", 2, None, None, timestamp_at(4), timestamp_at(6)),
            ("a", 3, 5.0, None, timestamp_at(6), None),
        ],
    )


def test_category_change_subtracts_old_amount_and_adds_new_amount(run):
    original = make_sale("a", valor_total=1.005, categoria=None)
    recategorized = make_sale("a", categoria="Moda")
    payloads = [
        original,
        make_sale("a", categoria="Desconhecida"),
        recategorized | {"valor_total": 7},
    ]
    assert_same_rows(
        run(
            "category_moves",
            vendas_raw=feed([*payloads, original, recategorized, recategorized]),
        ),
        [
            ("Desconhecida", "Moda", 2, 1, Decimal("2.01"), Decimal("8.01")),
            ("Moda", "Desconhecida", 1, 1, Decimal("7.00"), Decimal("1.01")),
        ],
    )


def test_revenue_restatement_uses_midnight_cutoff(run):
    messages = [
        make_message(
            1,
            make_sale("a", valor_total=10, timestamp=iso_timestamp_at(0)),
            SECONDS_PER_DAY - 0.001,
        ),
        make_message(
            2,
            make_sale(
                "late",
                valor_total=1e25,
                timestamp=iso_timestamp_at(SECONDS_PER_DAY - 1),
            ),
            SECONDS_PER_DAY,
        ),
        make_message(
            3,
            make_sale("a", timestamp=iso_timestamp_at(SECONDS_PER_DAY)),
            2 * SECONDS_PER_DAY,
        ),
        make_message(4, make_sale("late", valor_total=3), 2 * SECONDS_PER_DAY),
    ]
    assert_same_rows(
        run("revenue_restatement", vendas_raw=messages),
        [
            (date(2025, 3, 3), 1, Decimal("10.00"), 1, Decimal("3.00")),
            (date(2025, 3, 4), 0, Decimal("0.00"), 1, Decimal("10.00")),
        ],
    )


def test_conflicts_compare_only_latest_value_per_partition(run):
    messages = [
        make_message(1, make_sale("a", valor_total=9, categoria="Moda"), 0),
        make_message(2, make_sale("a", valor_total=5), 1),
        make_message(
            1, make_sale("a", valor_total=5.0, categoria=None), 0, partition=1
        ),
        make_message(3, make_sale("b", valor_total="5"), 2),
        make_message(2, make_sale("b", valor_total=None), 3, partition=1),
    ]
    conflicts_df = run("cross_partition_conflicts", vendas_raw=messages)
    assert_same_rows(conflicts_df, [("a", "categoria", 2, 2, 1)])


def test_consumer_lag_counts_messages_since_latest_commit_not_offset_delta(run):
    messages = [make_message(offset, None) for offset in (5, 10, 70_000)] + [
        make_message(1, None, 7, 1)
    ]
    commits = [
        ("g", 0, 99_000, timestamp_at(0)),
        *[("g", 0, 10, timestamp_at(1))] * 2,
        ("g", 9, 1, timestamp_at(0)),
    ]
    assert_same_rows(
        run("reader_lag", vendas_raw=messages, offset_commits=commits),
        [("g", 0, 10, 2, timestamp_at(10), 1), ("g", 1, None, 1, timestamp_at(7), 0)],
    )


def test_arrival_latency_percentiles_use_floored_seconds(run):
    timings = [
        (0.5, 1),
        (120.9, 0),
        (121, 0),
        (0, -SECONDS_PER_DAY),
        (1, -SECONDS_PER_DAY),
    ]
    messages = [
        make_message(n, {"timestamp": iso_timestamp_at(event_time)}, arrival_time)
        for n, (arrival_time, event_time) in enumerate(timings)
    ]
    messages += [
        make_message(7, {"timestamp": "2025-03-04"}, SECONDS_PER_DAY),
        make_message(8, "[", 2 * SECONDS_PER_DAY),
    ]
    assert_same_rows(
        run("arrival_lateness", vendas_raw=messages),
        [
            (
                date(2025, 3, 3),
                5,
                0,
                1,
                3,
                1,
                121,
                SECONDS_PER_DAY + 1,
                SECONDS_PER_DAY + 1,
            ),
            (date(2025, 3, 4), 0, 1, 0, 0, 0, None, None, None),
        ],
    )


def test_alert_is_outdated_by_first_correction_after_last_high_value_message(run):
    amounts = [
        ("a", 900),
        ("a", 1),
        ("a", "600"),
        ("a", None),
        ("a", 500),
        ("b", 600),
        ("b", 1),
    ]
    amounts += [("b", 500.01), (None, 900), (None, 1), ("c", 501), ("c", True)]
    messages = feed(
        make_sale(transaction_id, valor_total=amount)
        for transaction_id, amount in amounts
    )
    assert_same_rows(
        run("outdated_alerts", vendas_raw=messages),
        [
            ("a", 600.0, timestamp_at(3), timestamp_at(4), 500.0),
            ("c", 501.0, timestamp_at(11), timestamp_at(12), None),
        ],
    )
