import json
from datetime import datetime
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.edge_feed import EDGE_CASE_MESSAGES, EXPECTED_EDGE_REPORT
from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_table_file,
    feed,
    make_input_df,
    make_message,
    run_sql,
    make_sale,
    collect_tuples,
)
from tillstream.operators import decoding, report
from tillstream.plans import report as jobs
from tillstream.plans.report_sql import SCHEDULED_REPORT_STREAM
from tillstream.plans.sales import stream_customer_totals
from tillstream.sources import store
from tillstream.sources.report_tables import JdbcReport, ParquetReport
from tillstream.sources.topic import sales_topic
from tillstream.streaming.report import ScheduledReport, refresh_report
from tillstream.streaming.runner import await_all_termination
from tillstream.workspace import Workspace


def make_priced_sale(key, amount, category):
    return make_sale(key, valor_total=amount, categoria=category)


def make_history_df(spark, *documents):
    return decoding.get_accepted_messages(
        make_input_df(spark, "vendas_raw", feed(documents)), "amount", "category"
    )


def timestamp_at_minute(minute):
    return timestamp_at(60 * minute).replace(tzinfo=None)


@pytest.fixture(params=["parquet", "jdbc"])
def target(request, spark, out, tmp_path):
    if request.param == "parquet":
        return ParquetReport(spark, out)
    # Derby ships with Spark. In-memory mode runs inside this JVM and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcReport(spark, f"jdbc:derby:memory:shop{uuid4().hex};create=true")


def test_edge_case_report_matches_expected_ranking(spark, tmp_path):
    ranked_df = jobs.topic_to_revenue_report(
        spark, append_table_file(tmp_path, "vendas_raw", EDGE_CASE_MESSAGES)
    )
    assert collect_tuples(ranked_df) == [
        (*row, rank) for rank, row in enumerate(EXPECTED_EDGE_REPORT, 1)
    ]


def test_refresh_upserts_rows_and_updates_timestamps_without_deleting(spark, target):
    def refresh_and_collect(day, *documents):
        refresh_report(
            make_history_df(spark, *documents), target, datetime(2025, 3, day)
        )
        rows = report.sort_by_revenue(target.read()).collect()
        return [
            (category, str(total), count, updated_at.day)
            for category, total, count, updated_at in rows
        ]

    assert refresh_and_collect(1) == []
    assert not target.exists()
    initial_sales = [
        make_priced_sale("a", 10, "Livros"),
        make_priced_sale("b", 20, "Moda"),
    ]
    assert refresh_and_collect(2, *initial_sales) == [
        ("Moda", "20.00", 1, 2),
        ("Livros", "10.00", 1, 2),
    ]
    assert refresh_and_collect(3, *initial_sales) == [
        ("Moda", "20.00", 1, 3),
        ("Livros", "10.00", 1, 3),
    ]
    recategorized_sales = [
        make_priced_sale("a", 10, "Moda"),
        make_priced_sale("b", 20, "Moda"),
    ]
    assert refresh_and_collect(4, *recategorized_sales) == [
        ("Moda", "30.00", 2, 4),
        ("Livros", "10.00", 1, 3),
    ]
    assert (
        target.read().dtypes
        == make_input_df(spark, "faturamento_por_categoria", []).dtypes
    )


@pytest.mark.parametrize(
    ("document", "problem"),
    [
        (make_priced_sale("x", 1, "é" * 101), "category_too_long"),
        (make_priced_sale("x", 999_999_999_999.995, "Moda"), "revenue_overflow"),
        (make_priced_sale("x", -(10**12), "Moda"), "revenue_overflow"),
    ],
)
def test_row_exceeding_column_limits_fails_entire_refresh(
    spark, target, document, problem
):
    refresh_report(
        make_history_df(spark, make_priced_sale("a", 10, "é" * 100)),
        target,
        timestamp_at(0),
    )
    rows_before = collect_tuples(target.read())
    with pytest.raises(report.ReportLimitError, match=problem):
        refresh_report(
            make_history_df(spark, make_priced_sale("a", 11, "é" * 100), document),
            target,
            timestamp_at(1),
        )
    assert collect_tuples(target.read()) == rows_before


def test_revenue_is_summed_exactly_and_then_rounded_half_up(spark):
    documents = [
        make_priced_sale("a", 2.675, "up"),
        make_priced_sale("b", -2.675, "down"),
    ]
    documents += [make_priced_sale(f"c{n}", 0.004, "summed") for n in range(2)]
    documents += [
        make_priced_sale("d", 1, None),
        make_priced_sale("e", 2, "Desconhecida"),
    ]
    totals = report.aggregate_revenue_by_category(
        make_history_df(spark, *documents)
    ).collect()
    expected = {"up": "2.68", "down": "-2.68", "summed": "0.01", "Desconhecida": "3.00"}
    assert {row.categoria: str(row.total_faturado) for row in totals} == expected


def test_refresh_is_idempotent(spark, messy_shop, out):
    first_result = collect_tuples(jobs.revenue_report_refresh(spark, messy_shop, out))
    assert (
        collect_tuples(jobs.revenue_report_refresh(spark, messy_shop, out))
        == first_result
    )


def test_refresh_is_noop_when_history_is_missing(spark, tmp_path, out):
    assert jobs.revenue_report_refresh(spark, str(tmp_path), out).collect() == []
    assert not Workspace(spark, out).report.exists()


def test_scheduled_report_refreshes_as_stream_advances(spark, tmp_path, out):
    def append_and_run(*messages):
        return jobs.scheduled_report_stream(
            spark, append_table_file(tmp_path, "vendas_raw", messages), out
        )

    append_and_run(make_message(1, "made-up text that is not JSON", 5))
    assert not Workspace(spark, out).report.exists()
    revenue = Decimal("1.00")
    assert collect_tuples(
        append_and_run(make_message(2, make_priced_sale("a", 1, "old"), 120))
    ) == [("old", revenue, 1, timestamp_at_minute(2))]
    report_df = append_and_run(
        make_message(3, make_sale("a", categoria="fleeting"), 361),
        make_message(4, make_sale("a", categoria="new"), 480),
        make_message(5, None, 481),
    )
    assert_same_rows(
        report_df,
        [
            ("old", revenue, 1, timestamp_at_minute(6)),
            ("new", revenue, 1, timestamp_at_minute(10)),
        ],
    )


def test_overflow_fails_scheduled_refresh_despite_later_correction(spark, tmp_path):
    messages = [
        make_message(1, make_priced_sale("a", 1e13, "x"), 0),
        make_message(2, make_priced_sale("a", 1, "x"), 600),
    ]
    with pytest.raises(report.ReportLimitError, match="revenue_overflow"):
        jobs.scheduled_report_stream(
            spark, append_table_file(tmp_path, "vendas_raw", messages)
        )


@pytest.mark.usefixtures("one_file_per_batch")
@pytest.mark.parametrize("category", ["fleeting", "x" * 101])
def test_category_corrected_within_refresh_period_is_never_reported(
    spark, tmp_path, out, category
):
    scheduled_report = ScheduledReport(Workspace(spark, out))
    topic = sales_topic(
        spark,
        append_table_file(
            tmp_path, "vendas_raw", feed([make_priced_sale("a", 1, category)])
        ),
    )
    await_all_termination(scheduled_report.follow(topic.stream()))
    append_table_file(
        tmp_path, "vendas_raw", [make_message(2, make_sale("a", categoria="Moda"))]
    )
    await_all_termination(scheduled_report.follow(topic.stream()))
    assert not scheduled_report.workspace.report.exists()
    assert collect_tuples(scheduled_report.close()) == [
        ("Moda", Decimal("1.00"), 1, timestamp_at_minute(2))
    ]


@pytest.mark.usefixtures("one_file_per_batch")
def test_compacted_periods_are_updated_by_new_and_late_data(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("tillstream.streaming.report.RECENT_PERIODS", 2)
    batches = [
        [
            make_message(1, make_priced_sale("a", 1, "emptied"), 0),
            make_message(2, make_priced_sale("b", 2, "kept"), 0),
        ],
        [
            make_message(3, make_priced_sale("a", 3, "kept"), 500),
            make_message(4, make_priced_sale("c", 4, "other"), 1_000),
        ],
        [make_message(5, make_priced_sale("c", 5, "kept"), 2_000)],
        [
            make_message(1, make_priced_sale("d", 6, "emptied"), 100, 1),
            make_message(2, make_priced_sale("d", 6, "x"), 700, 1),
        ],
    ]
    for batch_group in (batches[:3], batches[3:]):
        for batch in batch_group:
            data_dir = append_table_file(tmp_path, "vendas_raw", batch)
        result_df = jobs.scheduled_report_stream(spark, data_dir, out)
        assert_same_rows(result_df, run_sql(data_dir, SCHEDULED_REPORT_STREAM))


@pytest.mark.parametrize(
    "job", [jobs.incremental_report_stream, stream_customer_totals]
)
def test_amount_overflow_fails_only_on_read_until_corrected(spark, tmp_path, out, job):
    append_table_file(tmp_path, "transacoes", [])
    data_dir = append_table_file(
        tmp_path,
        "vendas_raw",
        feed([make_priced_sale("a", 1e25, "x"), make_priced_sale("b", 1e300, "x")]),
    )
    totals_df = job(spark, data_dir, out)
    with pytest.raises(Exception, match="overflows its column"):
        totals_df.collect()
    corrections = [
        make_message(3, make_priced_sale("a", 10.5, "x")),
        make_message(4, make_priced_sale("b", -0.5, "x")),
    ]
    [row] = job(
        spark, append_table_file(tmp_path, "vendas_raw", corrections), out
    ).collect()
    assert (row.total_faturado, row.qtd_transacoes) == (Decimal("10.00"), 2)


def test_sale_with_oversized_category_still_alerts_and_is_stored(spark, tmp_path, out):
    sales = [
        ("a", 1, 900.0, "x" * 101, timestamp_at(0)),
        ("b", 1, 1.0, "Moda", timestamp_at(0)),
    ]
    ranked_df = jobs.checkout_to_report(
        spark, append_table_file(tmp_path, "compras", sales), out
    )
    assert collect_tuples(ranked_df) == [("Moda", Decimal("1.00"), 1, 1)]
    workspace = Workspace(spark, out)
    assert workspace.alerts.read().first().chave == "fraude:a"
    assert workspace.history.read().count() == 2
    assert collect_tuples(store.load(spark, f"{out}/held_back_categories")) == [
        ("x" * 101, 900, 1)
    ]


def test_conformance_quarantines_sales_in_nonconforming_categories(
    spark, tmp_path, out
):
    nonconforming_sales = [
        ("a", 1, 1.0, "x" * 101, timestamp_at(0)),
        ("b", 1, 6e11, None, None),
    ]
    nonconforming_sales.append(("c", None, 4e11, "Desconhecida", timestamp_at(0)))
    data_dir = append_table_file(
        tmp_path,
        "compras",
        [
            *nonconforming_sales,
            nonconforming_sales[0],
            ("d", 1, 1.0, "", timestamp_at(0)),
        ],
    )
    problems = [
        row.problem for row in jobs.report_conformance(spark, data_dir, out).collect()
    ]
    assert sorted(problems, key=str) == [None, "category_too_long", "revenue_overflow"]
    assert_same_rows(
        store.load(spark, f"{out}/nonconforming_sales").drop("problem"),
        nonconforming_sales,
    )


def test_normalization_uses_canonical_decomposition_and_strips_only_common_accents(
    spark, tmp_path
):
    expected = {" CAFÉ \te  Chá ": "cafe e cha", "Łódź": "łodz", "ﬁ": "ﬁ", "が": "が"}
    dump_rows = [
        (n, f"t{n}", json.dumps({"categoria": name})) for n, name in enumerate(expected)
    ]
    spellings_df = jobs.category_spellings(
        spark, append_table_file(tmp_path, "transacoes", dump_rows)
    )
    assert dict(collect_tuples(spellings_df.select("categoria", "folded"))) == expected
