from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstream.llm import arrays
from tillstream.llm.__main__ import main
from tillstream.llm.runtime import ensure_deterministic_order, keep, staging


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text("ab é\0\t\n\x0b\x0c\r\x1c\x85", max_size=40)))
def test_word_slices_and_hashes_match_builtin_split(texts):
    data, offsets = arrays.to_byte_buffers(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    words = arrays.split_words(data, offsets)
    expected = [(t or "").encode().split() for t in texts]
    actual_words = arrays.copy_slices(data, words.starts, words.ends).to_pylist()
    assert (actual_words, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    hashes = arrays.hash_slices(data, words.starts, words.ends).tolist()
    assert (
        len(set(zip(actual_words, hashes)))
        == len(set(actual_words))
        == len(set(hashes))
    )


def test_deletes_staged_tables_on_failure_and_retains_persisted_tables(spark):
    with pytest.raises(RuntimeError), staging(spark) as stage:
        staged_df = stage(spark.range(5))
        persisted_df = keep(staged_df)
        raise RuntimeError("made-up failure")
    assert not any(Path.from_uri(file).exists() for file in staged_df.inputFiles())
    assert persisted_df.count() == 5


def test_stages_only_inputs_without_deterministic_order(spark):
    scan_df = keep(spark.range(9)).filter("id > 0")
    assert ensure_deterministic_order(scan_df, keep) is scan_df
    for df in (scan_df.repartition(2), scan_df.distinct(), spark.range(1, 9)):
        staged_df = ensure_deterministic_order(df, keep)
        assert staged_df.inputFiles() and set(staged_df.inputFiles()).isdisjoint(
            scan_df.inputFiles()
        )
        assert sorted(row.id for row in staged_df.collect()) == list(range(1, 9))


def test_cli_runs_job(spark, small_corpus, out):
    main(["exact_duplicates", "--data", small_corpus, "--out", out])
    docs = spark.read.parquet(f"{small_corpus}/documents.parquet")
    assert spark.read.parquet(out).count() == docs.count()
