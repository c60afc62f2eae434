"""Test that each stage's filtering propagates to the packed sequences, including with edge-case rows."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from wardlens.sources.scratch import materialize

VOCABULARY = generate_text("vocabulary", 300).split()
FOOTER = " ".join(VOCABULARY[:9])


def _generate_document_text(seed: int, num_words: int = 150) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


# Clean texts; deliberately corrupted texts; texts with a footer; an exact and a near duplicate; a leaked benchmark item.
ROWS = [
    *[(n, _generate_document_text(n)) for n in range(60)],
    *[
        (n, _generate_document_text(n).upper().replace(" ", "!! "))
        for n in range(100, 120)
    ],
    (200, FOOTER),
    *[(n, f"{_generate_document_text(n)}\n{FOOTER}") for n in range(201, 207)],
    (300, _generate_document_text(1)),
    (301, f"{_generate_document_text(2)} {VOCABULARY[0]}"),
    (400, f"{_generate_document_text(400)} {_generate_document_text(-1_000, 30)}"),
    (500, _generate_document_text(500, 40_000)),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": pd.DataFrame(ROWS, columns=["doc_id", "text"]).assign(
            lang="aa", source="test", n_chars=0
        ),
        "labels": pd.DataFrame(
            [(n, int(n < 100)) for n, _ in ROWS[:80]], columns=["doc_id", "quality"]
        ),
        "benchmark": pd.DataFrame(
            {"item_id": [1], "text": [_generate_document_text(-1_000, 30)]}
        ),
    }
    for name, table in tables.items():
        table.to_parquet(corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    null_text_row, empty_text_row, *_ = make_edge_case_rows(1000)
    docs_df = create_documents_df(
        spark,
        [
            *ROWS,
            ROWS[5],
            (6, ""),
            (None, _generate_document_text(999)),
            null_text_row,
            empty_text_row,
        ],
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in ROWS} | {1000, 1001}
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == expected_dtypes and docs_df.count() == len(rows)
        dropped_ids.append(sorted(remaining_ids - set(rows)))
        remaining_ids = set(rows)
    assert dropped_ids == [list(range(100, 120)), [200], [300, 301], [400]]
    assert (rows[201].text, rows[201].n_chars) == (
        _generate_document_text(201),
        len(_generate_document_text(201)),
    ) and rows[206].text.endswith(FOOTER)
    assert rows[1000].text is None and all(
        row[name] == "other" for row in rows.values() for name in CONFLICTING_COLUMNS
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    } == remaining_ids


def test_interrupted_run_resumes_and_packs_remaining_documents(
    spark, data_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(corpus_pipeline, "benchmark_leaks", raise_interrupt)
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    packed_ids_df = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).select("doc_id").distinct()
    )
    attempts = [
        len(list((tmp_path / name).glob("release-*/result")))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert attempts == [1] * 5
    assert sorted(doc_id for (doc_id,) in packed_ids_df.collect()) == [
        *range(60),
        *range(201, 207),
        500,
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, create_documents_df(spark, []), data_dir).collect() == []
