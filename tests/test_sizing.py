"""Task count scales with input size, even when few shuffle partitions are configured."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    append_table_file,
    feed,
    make_sale,
    collect_tuples,
)
from tillstream.plans.history import history_load_stream
from tillstream.plans.report import (
    checkout_to_report,
    system_takeover,
    topic_to_revenue_report,
)
from tillstream.session import overridden
from tillstream.sources import sizing
from tillstream.streaming import history as loader
from tillstream.workspace import Workspace


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        sizing.TASK_BYTES_KEY: "16384",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with overridden(spark, settings):
        yield
        assert sizing.get_initial_partitions(spark) == 2


def sales(count: int) -> list[dict]:
    """Generate `count` synthetic sales."""
    return [make_sale(f"t{n}", valor_total=2, categoria="Livros") for n in range(count)]


def max_rows_per_task(commit) -> int:
    return max(
        pq.read_metadata(file).num_rows for file in Path(commit.path).glob("*.parquet")
    )


def test_large_batch_is_merged_into_history_in_parallel(spark, tmp_path, out):
    history_df = history_load_stream(
        spark, append_table_file(tmp_path, "vendas_raw", feed(sales(2000))), out
    )
    actual = sorted(collect_tuples(history_df.select("id_transacao", "valor_total")))
    assert actual == sorted((f"t{n}", 2.0) for n in range(2000))
    (commit,) = Workspace(spark, out).history.commits()
    assert max_rows_per_task(commit) < 400


def test_decoded_message_file_is_split_across_tasks(spark, tmp_path, monkeypatch):
    tasks_per_file = []
    original_store = loader.store
    num_sales = 400 * spark.sparkContext.defaultParallelism

    def spy_on_store(decoded_df, *args):
        num_tasks = decoded_df.select(F.spark_partition_id()).distinct().count()
        tasks_per_file.append(num_tasks / len(decoded_df.inputFiles()))
        original_store(decoded_df, *args)

    monkeypatch.setattr(loader, "store", spy_on_store)
    ranked_df = topic_to_revenue_report(
        spark, append_table_file(tmp_path, "vendas_raw", feed(sales(num_sales)))
    )
    assert collect_tuples(ranked_df) == [("Livros", 2 * num_sales, num_sales, 1)]
    assert min(tasks_per_file) >= 2


def test_takeover_copies_and_reads_large_history_in_parallel(spark, tmp_path, out):
    dump_rows = [
        (n, doc["id_transacao"], json.dumps(doc)) for n, doc in enumerate(sales(2000))
    ]
    append_table_file(tmp_path, "transacoes", dump_rows)
    for table_name in ("alertas", "faturamento_por_categoria", "offset_commits"):
        append_table_file(tmp_path, table_name, [])
    corrections = feed(
        make_sale(f"t{n}", valor_total=3, cupom=n) for n in range(1000, 3000)
    )
    summary_df = system_takeover(
        spark, append_table_file(tmp_path, "vendas_raw", corrections), out
    )
    assert collect_tuples(summary_df) == [(2000, 2000, 3000, 8000, 0)]

    workspace = Workspace(spark, out)
    assert max_rows_per_task(workspace.history.commits()[0]) < 400
    for merged_df in (
        workspace.history.read(),
        workspace.read_history("amount", "category"),
    ):
        partitions = merged_df.rdd.glom().collect()
        assert max(map(len, partitions)) < 400
        rows = [row for partition in partitions for row in partition]
        actual = sorted(
            (row.id_transacao, row.amount.text, bool(row.category)) for row in rows
        )
        assert actual == sorted(
            (f"t{n}", "2" if n < 1000 else "3", n < 2000) for n in range(3000)
        )


def test_checkout_writes_history_and_alerts_in_parallel(spark, tmp_path, out):
    # Synthetic purchases, all above the alert threshold.
    purchases = [(f"t{n}", n, 900.0, "Livros", timestamp_at(n)) for n in range(2000)]
    ranked_df = checkout_to_report(
        spark, append_table_file(tmp_path, "compras", purchases), out
    )
    assert collect_tuples(ranked_df) == [("Livros", 1_800_000, 2000, 1)]
    workspace = Workspace(spark, out)
    assert workspace.alerts.read().count() == workspace.feed.read().count() == 2000
    for store in (workspace.history, workspace.alerts):
        (commit,) = store.commits()
        assert max_rows_per_task(commit) < 600
