import json
import math
import uuid

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    append_table_file,
    make_input_df,
    run_sql,
    collect_tuples,
)
from tillstream.operators import publishing
from tillstream.plans import topic as jobs
from tillstream.sources.tables import stream_table
from tillstream.sources.topic import FolderTopic, KafkaTopic, open_topic
from tillstream.streaming.publisher import publish

EXPECTED_PUBLISHED_SQL = """SELECT id_cliente::VARCHAR, id_transacao, id_cliente, valor_total, categoria,
    strftime(vendido_em, '%Y-%m-%dT%H:%M:%SZ') FROM compras"""


@pytest.mark.parametrize("data", ["shop", "messy_shop"])
def test_topic_round_trip_preserves_all_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    published_df = jobs.publish_transactions(spark, data_dir)
    assert_same_rows(
        published_df.drop("msg_value", "msg_partition"),
        run_sql(data_dir, EXPECTED_PUBLISHED_SQL),
    )

    partition_by_key = {}
    for key, value, partition, *field_values in collect_tuples(published_df):
        field_names = [
            "id_transacao",
            "id_cliente",
            "valor_total",
            "categoria",
            "timestamp",
        ]
        assert list(json.loads(value).items()) == list(
            zip(field_names, field_values, strict=True)
        )
        assert "\\u" not in value
        assert key is None or partition_by_key.setdefault(key, partition) == partition
    assert set(partition_by_key.values()) == {0, 1, 2}


def test_stream_is_published_once_across_restarts_with_increasing_offsets(
    spark, tmp_path
):
    def run_publisher():
        sales_df = publishing.to_transactions(
            stream_table(spark, str(tmp_path), "compras")
        )
        return publish(
            sales_df, FolderTopic(spark, f"{tmp_path}/topic"), f"{tmp_path}/position"
        )

    append_table_file(
        tmp_path,
        "compras",
        [("a", 1, 1.0, "x", timestamp_at(0)), ("b", 1, None, None, None)],
    )
    assert run_publisher() == 2
    append_table_file(tmp_path, "compras", [("c", 1, 3.0, "x", timestamp_at(1))])
    assert [run_publisher(), run_publisher()] == [1, 0]
    ordered_messages = (
        FolderTopic(spark, f"{tmp_path}/topic").read().orderBy("msg_offset").collect()
    )
    assert [json.loads(row.msg_value)["id_transacao"] for row in ordered_messages] == [
        "a",
        "b",
        "c",
    ]


def test_batch_publish_returns_message_count(spark, out):
    sales_df = publishing.to_transactions(
        make_input_df(spark, "compras", [("a", 1, 1.0, "x", timestamp_at(0))] * 3)
    )
    assert publish(sales_df, FolderTopic(spark, out)) == 3


def test_kafka_url_parsing_and_record_conversion(spark):
    # The broker names are placeholders; no connection is made.
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/vendas_raw?maxOffsetsPerTrigger=500"
    )
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "vendas_raw",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:9092")

    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    messages_df = KafkaTopic.to_messages(
        spark.createDataFrame([(b"7", b"{}", 2, 5, timestamp_at(0))], schema)
    )
    expected_df = make_input_df(
        spark, "vendas_raw", [(5, 2, "7", b"{}", timestamp_at(0))]
    )
    assert (messages_df.dtypes, collect_tuples(messages_df)) == (
        expected_df.dtypes,
        collect_tuples(expected_df),
    )


def test_synthetic_transactions_follow_expected_distribution(spark, shop):
    transactions_pdf = (
        jobs.synthetic_transactions(spark, shop).toPandas().sort_values("row_no")
    )
    ((row_count,),) = collect_tuples(run_sql(shop, "SELECT count(*) FROM compras"))

    def assert_uniform(values, low, high):
        assert values.between(low, high).all()
        standard_error = (high - low) / math.sqrt(12 * len(values))
        assert abs(values.mean() - (low + high) / 2) < 4 * standard_error

    def assert_proportion(mask, probability):
        assert abs(mask.mean() - probability) < 4 * math.sqrt(
            probability * (1 - probability) / row_count
        )

    assert list(transactions_pdf.row_no) == list(range(row_count))
    assert transactions_pdf.id_transacao.is_unique
    assert all(
        str(uuid.UUID(txn_id, version=4)) == txn_id
        for txn_id in transactions_pdf.id_transacao
    )
    assert transactions_pdf.timestamp_text.iloc[3_661] == "2025-01-01T01:01:01Z"
    assert (transactions_pdf.valor_total.round(2) == transactions_pdf.valor_total).all()
    is_high_value = transactions_pdf.valor_total > 500
    assert_proportion(is_high_value, 0.15)
    assert_uniform(transactions_pdf.valor_total[is_high_value], 500.01, 8_000)
    assert_uniform(transactions_pdf.valor_total[~is_high_value], 10, 500)
    assert_uniform(transactions_pdf.id_cliente, 1, 9_999)
    for category in publishing.CATEGORIES:
        assert_proportion(transactions_pdf.categoria == category, 1 / 8)
        assert_proportion(
            is_high_value & (transactions_pdf.categoria == category), 0.15 / 8
        )


def test_synthetic_transactions_depend_on_seed_not_partitioning(spark):
    def generate_rows(num_partitions, seed):
        row_numbers_df = spark.range(200, numPartitions=num_partitions).toDF("row_no")
        return sorted(
            collect_tuples(
                publishing.generate_transactions(
                    publishing.add_sale_timestamps(row_numbers_df), seed
                )
            )
        )

    assert (
        generate_rows(1, seed=1) == generate_rows(7, seed=1) != generate_rows(7, seed=2)
    )
