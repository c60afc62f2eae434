"""Test that the compression classifier separates unseen texts by quality and handles sparse or invalid labels."""

import math
import random
from itertools import batched

import pytest
import zstandard
from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from wardlens.llm.quality import QualityModel, fit_quality_model
from wardlens.sources.small import create_local_df

VOCABULARY = generate_text("vocabulary", 300).split()
LABELS_SCHEMA = "doc_id long, quality int"


def _generate_document_text(doc_id: int, num_words: int = 120) -> str:
    """Generate synthetic text, deliberately corrupting every fourth document."""
    words = random.Random(doc_id).choices(VOCABULARY, k=num_words)
    return " ".join(words) if doc_id % 4 else "!! ".join(words).upper()


def _collect_scores(docs_df, model) -> list:
    return docs_df.select(
        "doc_id", "text", model.score(col("text")).alias("chance")
    ).collect()


def _compressed_size(data: bytes, dictionary: bytes) -> int:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        3, zstd_dict, write_content_size=False, write_dict_id=False
    )
    return sum(len(compressor.compress(bytes(block))) for block in batched(data, 1024))


def test_scores_match_compressed_size_formula(spark):
    model = QualityModel(
        _generate_document_text(1, 2000).encode(),
        _generate_document_text(4, 2000).encode(),
        typical_margin=0.1,
        slope=4,
        intercept=-0.5,
    )
    rows = [
        (doc_id, _generate_document_text(doc_id, 40 * doc_id))
        for doc_id in range(2, 14)
    ]
    for row in _collect_scores(
        create_documents_df(spark, [*rows, *make_edge_case_rows(1000)]), model
    ):
        data = (row.text or "").encode()
        margin = (
            _compressed_size(data, model.bad) - _compressed_size(data, model.good) + 6.4
        ) / (len(data) + 64)
        assert row.chance == pytest.approx(
            1 / (1 + math.exp(0.5 - 4 * margin)), rel=1e-12
        )


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    partly_corrupted_text = (
        f"{_generate_document_text(1, 300)} {_generate_document_text(4, 20_000)}"
    )
    rows = [(doc_id, _generate_document_text(doc_id)) for doc_id in range(300)] + [
        (500, partly_corrupted_text),
        *make_edge_case_rows(1000),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    docs_df = create_documents_df(spark, rows)
    model = fit_quality_model(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))
    scores = _collect_scores(docs_df, model)
    score_by_doc = {row.doc_id: row.chance for row in scores}
    assert len(scores) == len(rows) and all(0 <= row.chance <= 1 for row in scores)
    assert all(
        abs(score_by_doc[doc_id] - (doc_id % 4 > 0)) < 0.2 for doc_id in range(200, 300)
    )
    assert score_by_doc[500] < 0.5 < score_by_doc[1000] == score_by_doc[1001]

    dirty_labels = [
        *labels,
        labels[0],
        (None, 1),
        (201, None),
        (202, 7),
        (203, 0),
        (203, 1),
        (9999, 0),
    ]
    assert (
        fit_quality_model(
            create_documents_df(spark, rows[::-1]),
            create_local_df(spark, dirty_labels, LABELS_SCHEMA),
        )
        == model
    )


def test_fits_on_small_sample_of_short_texts(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, _generate_document_text(doc_id, 30)) for doc_id in range(40)]
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "int(id % 4 > 0) AS quality")
    scores = _collect_scores(
        docs_df, fit_quality_model(docs_df, labels_df, sample_documents=16)
    )
    bad_scores, good_scores = (
        [row.chance for row in scores if (row.doc_id % 4 > 0) == label]
        for label in (False, True)
    )
    assert max(bad_scores) < min(good_scores)


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = create_documents_df(spark, [(1, "one"), (2, None)])
    model = fit_quality_model(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))
    assert [row.chance for row in _collect_scores(docs_df, model)] == pytest.approx(
        [share, share]
    )


def test_empty_input_returns_no_scores(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        _collect_scores(
            docs_df,
            fit_quality_model(docs_df, create_local_df(spark, [(1, 1)], LABELS_SCHEMA)),
        )
        == []
    )
