import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tillstream.sources import store
from tillstream.sources.store import KeyedStore, Store

COUNTS_SCHEMA = "key STRING, n BIGINT"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def rows(spark):
    def make_counts_df(**counts):
        values = ", ".join(f"('{key}', {n})" for key, n in counts.items())
        return spark.sql(f"VALUES {values} AS t(key, n)")

    return make_counts_df


@pytest.fixture
def counts(spark, out):
    return Store(spark, out, COUNTS_SCHEMA, add_up)


def test_new_store_is_empty(counts):
    assert not counts.exists()
    assert counts.read().dtypes == [("key", "string"), ("n", "bigint")]
    assert counts.read().isEmpty()


def test_retried_write_is_idempotent(counts, rows):
    for label in ("batch-0", "batch-1", "batch-1"):
        counts.upsert(rows(a=1), label)
    counts.compact()
    counts.upsert(rows(a=1), "batch-1")
    assert collect_tuples(counts.read()) == [("a", 2)]


def test_failed_write_leaves_store_unchanged_and_can_be_retried(spark, counts, rows):
    counts.upsert(rows(a=1))
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "IF(id = 7, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        counts.add(failing_df, "batch-1")
    assert collect_tuples(counts.read()) == [("a", 1)]
    counts.add(rows(a=5), "batch-1")
    assert collect_tuples(counts.read()) == [("a", 6)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, counts, rows):
    counts.upsert(rows(a=1))
    (old_commit,), snapshot_df = counts.commits(), counts.read()
    counts.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert (collect_tuples(snapshot_df), collect_tuples(counts.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert store.list_superseded_folders(spark, counts.path) == [old_commit.path]


def test_small_commits_are_compacted_without_rewriting_large_commit(
    spark, counts, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_COMMITS", 4)
    counts.add(spark.range(20_000).selectExpr("string(id) AS key", "1 AS n"))
    (large_commit,) = counts.commits()
    for _ in range(9):
        counts.upsert(rows(a=1))
    assert counts.commits()[0] == large_commit
    assert len(counts.commits()) <= 4
    assert collect_tuples(counts.read().filter("n > 1")) == [("a", 9)]


def test_keyed_store_keeps_latest_write_across_compaction(spark, out, rows):
    keyed_store = KeyedStore(spark, out, COUNTS_SCHEMA, ["key"])
    keyed_store.upsert(rows(a=9, b=9))
    keyed_store.upsert(rows(a=1))
    keyed_store.compact()
    keyed_store.upsert(rows(b=2, c=3))
    assert dict(collect_tuples(keyed_store.read())) == {"a": 1, "b": 2, "c": 3}


def test_save_overwrites_existing_table(spark, out, rows):
    store.save(rows(a=1, b=2), out, ["key"])
    assert collect_tuples(store.save(rows(b=3), out, ["key"])) == [("b", 3)]
    assert collect_tuples(store.load(spark, out).select("key", "n")) == [("b", 3)]


def test_concurrent_write_conflict_raises_on_read(spark, counts, rows):
    counts.upsert(rows(a=1), "first")
    stale_writer = Store(spark, counts.path, COUNTS_SCHEMA, add_up)
    stale_writer.commits = list
    stale_writer.upsert(rows(a=2), "second")
    with pytest.raises(RuntimeError, match="Two writers"):
        counts.read()
