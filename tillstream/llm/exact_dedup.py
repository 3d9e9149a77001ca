"""Exact deduplication in pure Spark SQL, using a 128-bit hash verified by bytewise comparison.

Only documents whose hash occurs more than once are compared. Grouping by both hash and content
resolves hash collisions and lets map-side aggregation reduce a large duplicate group to one row
per task before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_by_key,
    select_keyed_rows,
    restore_columns,
    squeeze,
    text_or_empty,
)
from tillstream.llm.runtime import keep, staging
from tillstream.operators.joins import lookup_join

Transform = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_duplicates(
    docs: DataFrame, normalise: Transform = squeeze, digest: Transform = md5_bytes
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row. Each group has exactly one kept row.

    Rows are grouped by their full text after `normalise`, and the row with the lowest id is kept.
    Null text is treated as empty, and null ids sort last. Tied rows, including identical ones, all
    count towards `group_size`, and a row hash breaks the tie. Other columns pass through, unless
    an output column of the same name replaces them. Empty input gives empty output.
    """
    marked = _assign_duplicate_groups(docs, normalise, digest)
    return restore_columns(
        marked, **{name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Transform = squeeze, digest: Transform = md5_bytes
) -> DataFrame:
    """Return the rows that `mark_duplicates` marks as kept, with their input columns unchanged."""
    return restore_columns(
        _assign_duplicate_groups(docs, normalise, digest).filter("kept")
    )


def _assign_duplicate_groups(
    docs: DataFrame, normalise: Transform, digest: Transform
) -> DataFrame:
    rows = select_keyed_rows(docs).drop("text")
    content = normalise(text_or_empty("row.text")).cast("binary")
    with staging(docs.sparkSession) as stage:
        hashes = stage(rows.select(*DOC_KEY_COLUMNS, digest(content).alias("hash")))
        duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
        candidate_keys = keep(
            lookup_join(
                hashes, duplicate_hashes.hint("merge"), ["hash"], "left_semi"
            ).distinct()
        )

    # Materialise the generated row ids before using them, so a task retry cannot change them.
    with_row_ids = join_by_key(rows, candidate_keys, "inner").withColumn(
        "n", F.monotonically_increasing_id()
    )
    candidates = keep(with_row_ids).withColumn("content", content)
    sort_key = F.struct(
        "id", F.xxhash64(F.col("row").cast("string")), "n", "row.doc_id"
    )
    groups = candidates.groupBy("hash", "content").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    marked_candidates = lookup_join(candidates, groups, ["hash", "content"]).selectExpr(
        "row", "first.doc_id AS keep_id", "group_size", "n = first.n AS kept"
    )
    unique_rows = join_by_key(rows, candidate_keys, "left_anti").selectExpr(
        "row", "row.doc_id", "1L", "true"
    )
    return marked_candidates.union(unique_rows)
