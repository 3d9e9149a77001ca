from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect,
    make_documents_df,
    reference_token_ids,
    mutate,
    edge_case_rows,
    generate_text,
)
from tillstream.llm.runtime import keep
from tillstream.sources.scratch import new_scratch_path, tidy

RESULT_COLUMNS = ("score", "kept", "component_id", "kept_text", "ids", "sequence_id")

PASSAGE = generate_text(999, 60, 10**6)
CLEAN_DOCS = [(100 + n, generate_text(1000 + n, 150 + n)) for n in range(200)]
INJECTED_DOCS = [
    (500, CLEAN_DOCS[0][1].replace(" ", "\n", 1)),
    (501, mutate(CLEAN_DOCS[1][1], 1, 1)),
    (502, f"{generate_text(502, 200)} first {PASSAGE}"),
    (503, f"{generate_text(503, 200)} second {PASSAGE}"),
    *((600 + n, generate_text(n, 100).replace(" ", " ### ")) for n in range(40)),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = spark.createDataFrame(
        [(n, 1) for n, _ in CLEAN_DOCS], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_drops_low_quality_and_duplicates_and_packs_clean_docs_intact(spark, folder):
    make_documents_df(spark, CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{folder}/documents.parquet"
    )
    with tidy(spark):
        pieces = corpus_pipeline.run(spark, folder)
        packed = {row.doc_id: row.ids for row in pieces.collect()}
        scratch_files = Path(
            new_scratch_path(spark).removeprefix("file:")
        ).parent.rglob("*.parquet")
        assert set(scratch_files) == set(map(Path.from_uri, pieces.inputFiles()))
    ids, texts = zip(
        *CLEAN_DOCS, INJECTED_DOCS[2], (503, f"{generate_text(503, 200)} second")
    )
    expected_bytes = (
        np.array([*tokens, 1], "<u4").tobytes() for tokens in reference_token_ids(texts)
    )
    assert packed == dict(zip(ids, expected_bytes))


@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_stages_handle_edge_case_or_empty_input_and_preserve_schema(
    spark, folder, rows
):
    docs = make_documents_df(
        spark, rows, CONFLICTING_COLUMNS + RESULT_COLUMNS
    ).selectExpr("*", "-1L AS n_chars")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_df, docs = docs, keep(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    remaining_rows = collect(docs, "doc_id", "text", "n_chars", *RESULT_COLUMNS)
    expected_ids = Counter([-(2**63), 1, 3, 4, 6, 8, 9, 10, 12, 13, 14] if rows else [])
    assert Counter(row[0] for row in remaining_rows.elements()) == expected_ids
    for _, text, n_chars, *extra_values in remaining_rows:
        assert (
            n_chars == (-1 if text is None else len(text))
            and tuple(extra_values) == RESULT_COLUMNS
        )
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == set(
        expected_ids
    )


def test_resumes_from_failed_stage_after_write_failure(
    spark, folder, out, monkeypatch, capsys
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return corpus_pipeline.remove_copies(spark, docs, sf_dir)

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        is_retry = calls.count("second") > 1
        return docs.filter(
            f"doc_id > 1 AND assert_true({is_retry}, 'made-up crash') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    make_documents_df(spark, [(1, "a"), (2, "a"), (3, None)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.run_with_checkpoints(spark, folder, out)
    tables = corpus_pipeline.run_with_checkpoints(spark, folder, out)
    assert collect(tables["second"], "doc_id", "text") == Counter([(3, None)])

    corpus_pipeline.main(["--data", folder, "--out", out])
    assert capsys.readouterr().out.endswith("first: 2 rows\nsecond: 1 rows\n")
    assert calls == ["first", "second", "second"]
