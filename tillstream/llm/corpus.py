"""Helpers for keying documents and joining operator results back to the input rows.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Both may contain duplicates
or nulls. Operators identify a document by `DOC_KEY_COLUMNS`: its id (nulls sort last) and a hash of
its text. Rows with the same id but different texts are distinct, while duplicate rows share a key.

Input columns are nested in the `row` struct to avoid name collisions with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join

DOC_KEY_COLUMNS = ["id", "tag"]
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def squeeze(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def bind_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once however often array functions reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY_COLUMNS`, `text` and a `row` struct of all input columns."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("tag"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY_COLUMNS` and `text` for every document."""
    return select_keyed_rows(docs).drop("row")


def measure_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and total bytes of text, which operators use to size their groups."""
    row_count, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return row_count, total_bytes or 0


def join_by_key(rows: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
    """Join on the document key. `lookup_df` grows with the corpus, so it is never broadcast."""
    return lookup_join(rows, lookup_df.hint("merge"), DOC_KEY_COLUMNS, how)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each document's `row` struct to `results` on the document key."""
    return join_by_key(select_keyed_rows(docs).drop("text"), results)


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the input columns from `row` and add `results`, replacing columns of the same name."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")
