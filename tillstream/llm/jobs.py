"""Job entry points that take `(spark, data_dir)` and run a corpus operator over a full table.

The data folder contains `documents` (doc_id, text), `labels` (doc_id, quality) and `pages` (page_id,
url, html). Jobs that rewrite text return sizes and digests; the underlying operators return the text.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, quality, search, warc
from tillstream.llm.corpus import bind_once, squeeze, text_or_empty
from tillstream.llm.exact_dedup import mark_duplicates
from tillstream.llm.jaccard import cluster_near_duplicates
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.packing import pack_documents
from tillstream.llm.substring_dedup import annotate_repeated_words
from tillstream.llm.suffix_dedup import annotate_repeated_bytes
from tillstream.session import configure
from tillstream.sources import files
from tillstream.sources.scratch import resolve_output_folder, scratch_folder
from tillstream.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_WORTH_SHARING_BYTES = range(4 * 2**20, 128 * 2**20)


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicates by word-shingle Jaccard similarity and count links per document."""
    clustered = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), words, percent
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back the record metadata."""
    folder = resolve_output_folder(spark, out_dir)
    warc.write_pages(
        read_corpus_table(spark, data_dir, "pages"), folder, datetime.now(UTC)
    )
    return warc.resolve_records(warc.read_chunks(spark, folder)).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        F.col("original_headers")["page-id"].cast("long").alias("refers_to"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, *, length: int = 100
) -> DataFrame:
    """Remove previously seen byte substrings and return removal statistics per document."""
    deduplicated = annotate_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 2048,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack tokenised documents into training sequences and return the position of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, load_vocabulary(spark, tokenizer), END_OF_DOCUMENT, capacity
    )
    return chunks.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy of its text, after normalising whitespace."""
    marked = mark_duplicates(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2(squeeze(text_or_empty()), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def similar_documents(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_step: int = 20
) -> DataFrame:
    """Run a top-k corpus search for each document whose id is a multiple of `query_step`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with scratch_folder(spark) as folder:
        index = search.store_index(
            search.build_index(search.partition_documents(docs)), folder
        )
        return search.search(index, docs.filter(F.col("doc_id") % query_step == 0), k)


def repeated_passages(
    spark: SparkSession, data_dir: str, *, words: int = 13
) -> DataFrame:
    """Remove word n-grams seen in an earlier document and return removal statistics per document."""
    deduplicated = annotate_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), words
    )

    def compute_text_stats(text):
        n_spaces = F.octet_length(text) - F.octet_length(
            F.replace(text, F.lit(" "), F.lit(""))
        )
        n_words = F.when(text == "", 0).otherwise(n_spaces + 1)
        return F.array(
            F.struct(n_words.alias("n_kept"), F.sha2(text, 256).alias("kept_sha256"))
        )

    text_stats = F.inline_outer(
        bind_once(F.trim(squeeze(F.col("kept_text"))), compute_text_stats)
    )
    return deduplicated.select("doc_id", "n_removed", text_stats).selectExpr(
        "doc_id", "n_kept + n_removed AS n_words", "n_removed", "kept_sha256"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and text."""
    vocabulary = load_vocabulary(spark, tokenizer)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocabulary).drop("text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the ids of the recognised sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    array_columns = ("licenses", "license_sentences", "unmatched_sentences")
    return scanned.select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        *(F.array_join(name, " ").alias(name) for name in array_columns),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Score each document's quality, training only on positive labels outside the 20% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs, load_trusted_ids(spark, data_dir)).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file that would run as one task."""
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = configure(spark).read.parquet(path)
    if files.is_file(spark, path) and files.size(spark, path) in _WORTH_SHARING_BYTES:
        return df.repartition(parallelism)
    return df


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids with a positive quality label, excluding the evaluation holdout."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~quality.held_out(F.col("doc_id")))


def load_vocabulary(spark: SparkSession, path: str | None = None) -> bpe.Vocabulary:
    """Load the tokenizer vocabulary from `path`, defaulting to `TOKENIZER_FILE` in $TOKENIZER_DIR."""
    return bpe.read_vocabulary(
        spark, path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
