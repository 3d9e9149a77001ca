"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written to Parquet and read back
as the next stage's `docs`, so losing an executor only recomputes part of one stage. All stages
except the last preserve their input columns. See each stage's underlying operator for how it
handles null, empty and duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import jobs
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.jaccard import drop_near_duplicates
from tillstream.llm.packing import pack_documents
from tillstream.llm.quality import drop_low_quality
from tillstream.llm.runtime import write_table
from tillstream.llm.substring_dedup import drop_repeated_words
from tillstream.session import build_session
from tillstream.sources import store
from tillstream.sources.scratch import make_rolling_stage, tidy

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
PASSAGE_WORDS = 50
SEQUENCE_TOKENS = 2048


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. With too few positive labels, keep all."""
    return drop_low_quality(docs, jobs.load_trusted_ids(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully identical rows. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, SIMILARITY_PERCENT)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and recompute `n_chars`.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    deduped_df = drop_repeated_words(docs, PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its token IDs.

    Null text produces only the end-of-document token.
    """
    return pack_documents(
        docs, jobs.load_vocabulary(spark), jobs.END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    materialize = make_rolling_stage(spark, write_table)
    for _, stage_fn in STAGES:
        with tidy(spark):
            docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage to `out_dir` and return the outputs by stage name.

    Stages with committed output are skipped, so a failed run resumes where it stopped. Use a new
    output directory when the input documents or settings change.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    tables = {}
    for name, stage_fn in STAGES:
        path = f"{out_dir}/{name}"
        if not store.list_current_commits(spark, path):
            with tidy(spark):
                store.save(stage_fn(spark, docs, sf_dir), path)
        docs = tables[name] = store.load(spark, path)
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the stages; reuse it to resume"
    )
    args = parser.parse_args(argv)
    for name, table in run_with_checkpoints(
        build_session(), args.data, args.out
    ).items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
