import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, collect_tuples
from tillstream.operators import ordered
from tillstream.operators.ordered import KeyOrder
from tillstream.operators.spans import merge_spans


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None] * 2 + list(map(str, range(6)))
    rows = [
        (rng.choice(keys) if n % 4 else f"cold{n // 9}", n, None) for n in range(600)
    ]
    # Values are sparse, so some slices are all null and must carry forward the preceding state.
    return [
        (key, n, rng.randrange(-50, 50) if n % 70 < 9 else None) for key, n, _ in rows
    ]


def reference_window_rows(rows):
    for index, row in enumerate(rows):
        preceding_values = [value for _, _, value in rows[:index] if value is not None]
        next_n = rows[index + 1][1] if index + 1 < len(rows) else None
        last_value = preceding_values[-1] if preceding_values else None
        yield *row, index, sum(preceding_values), min(
            preceding_values, default=None
        ), last_value, next_n


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(
    ("keys", "max_hot_keys"), [(["key"], 100), (["key"], 1), ([], 1)]
)
def test_running_aggregates_match_per_key_reference(
    spark, events, monkeypatch, keys, max_hot_keys
):
    monkeypatch.setattr(ordered, "MAX_HOT_KEYS", max_hot_keys)
    key_order = KeyOrder(keys, ["n"])
    aggregates = {
        "place": ordered.count_before(),
        "total": ordered.sum_before("value"),
        "least": ordered.min_before("value"),
        "last": ordered.last_before("value"),
        "next": ordered.next_value("n"),
    }
    events_df = spark.createDataFrame(events, "key STRING, n INT, value INT")
    actual_df = key_order.scan(key_order.split(events_df), **aggregates).select(
        *events_df.columns, *aggregates
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    groups = groupby(sorted(events, key=get_group_key), get_group_key)
    assert_same_rows(
        actual_df,
        [
            row
            for _, group_rows in groups
            for row in reference_window_rows(list(group_rows))
        ],
    )


@pytest.mark.usefixtures("split_hot_keys")
def test_hot_key_is_split_even_with_identical_timestamps(spark):
    skewed_df = spark.range(6_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0 AS instant", "id"
    )
    slices_df = (
        KeyOrder(["key"], ["instant", "id"]).split(skewed_df).drop("instant", "id")
    )
    assert (
        slices_df.groupBy(slices_df.columns).count().agg(F.max("count")).first()[0]
        < 2_000 / 4
    )


def test_incremental_span_merge_matches_single_pass(spark):
    seconds = [-31, -30, -20, 0, 10, 10, 20, 30.000001, 35, 70]
    expected = [(-31, -20, 3), (0, 20, 4), (30.000001, 35, 2), (70, 70, 1)]

    def merge(spans_df):
        return merge_spans(spans_df, ["key"], 10_000_000, {"n": F.sum})

    def make_spans_df(event_seconds):
        schema = "key INT, started_at TIMESTAMP, ended_at TIMESTAMP, n BIGINT"
        return spark.createDataFrame(
            [(1, timestamp_at(s), timestamp_at(s), 1) for s in event_seconds], schema
        )

    single_pass_rows = collect_tuples(merge(make_spans_df(seconds)))
    assert_same_rows(
        single_pass_rows,
        [(1, timestamp_at(start), timestamp_at(end), n) for start, end, n in expected],
    )
    assert_same_rows(
        merge(
            merge(make_spans_df(seconds[::2])).union(
                merge(make_spans_df(seconds[1::2]))
            )
        ),
        single_pass_rows,
    )
