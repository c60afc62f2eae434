"""Test the corpus jobs on the sample tables against SQL, brute-force references or held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.llm.corpora import words_of
from tests.llm.test_suffix_dedup import reference_dedup
from tests.support import assert_matches_sql, assert_rows, read_pandas_table
from wardlens.llm.decontamination import benchmark_contamination
from wardlens.llm.fingerprints import document_fingerprints
from wardlens.llm.jaccard_join import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from wardlens.llm.language_id import document_languages
from wardlens.llm.language_model import language_model_scores
from wardlens.llm.line_dedup import REPEATED_LINES_SQL, repeated_lines
from wardlens.llm.packing import packed_conversations, packed_documents
from wardlens.llm.quality import quality_scores
from wardlens.llm.sharding import balanced_shards
from wardlens.llm.suffix_dedup import repeated_passages


@pytest.fixture(scope="module")
def documents(small_dir) -> pd.DataFrame:
    return read_pandas_table(small_dir, "documents").set_index("doc_id")


def _is_held_out(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_near_duplicate_classes_match_sql(spark, learning_dir, tmp_path):
    classes_df = near_duplicate_classes(spark, learning_dir, str(tmp_path))
    assert_matches_sql(classes_df, learning_dir, NEAR_DUPLICATE_CLASSES_SQL)
    class_by_doc = (
        pd.read_parquet(tmp_path / "classes.parquet").set_index("doc_id").component_id
    )
    links = pd.read_parquet(tmp_path / "links.parquet")
    assert links.similarity.min() >= 0.8 and list(class_by_doc[links.doc_a]) == list(
        class_by_doc[links.doc_b]
    )


def test_repeated_lines_match_sql(spark, learning_dir, tmp_path):
    assert_matches_sql(
        repeated_lines(spark, learning_dir, str(tmp_path)),
        learning_dir,
        REPEATED_LINES_SQL,
    )
    assert len(pd.read_parquet(tmp_path / "documents.parquet").text) == 1000


def test_fingerprints_are_unique_per_text_and_never_overwritten(
    spark, small_dir, documents, tmp_path
):
    roots = dict(
        document_fingerprints(spark, small_dir, str(tmp_path))
        .select("doc_id", "tree.root")
        .collect()
    )
    pairs = {(roots[doc_id], text) for doc_id, text in documents.text.items()}
    assert len(pairs) == len(set(roots.values())) == documents.text.nunique()
    with pytest.raises(AnalysisException, match="already exists"):
        document_fingerprints(spark, small_dir, str(tmp_path))


def test_duplicate_texts_share_one_of_24_balanced_shards(spark, learning_dir, tmp_path):
    assigned = (
        balanced_shards(spark, learning_dir, str(tmp_path))
        .toPandas()
        .merge(read_pandas_table(learning_dir, "documents"))
    )
    encoded = assigned.text.str.encode("utf-8")
    assert (assigned["size"] == encoded.map(len) + 8).all() and (
        assigned.text_crc32 == encoded.map(zlib.crc32)
    ).all()
    assert assigned.shard.nunique() == 24 and set(assigned.shard.value_counts()) == {
        41,
        42,
    }
    assert (assigned.groupby("text").shard.nunique() == 1).all()
    written_df = spark.read.parquet(f"{tmp_path}/shards.parquet").select(
        "shard", "slot", "text"
    )
    assert sorted(map(tuple, written_df.collect())) == sorted(
        zip(assigned.shard, assigned.slot, assigned.text, strict=True)
    )


def test_quality_is_predicted_for_held_out_documents(spark, learning_dir, tmp_path):
    scored = (
        quality_scores(spark, learning_dir, str(tmp_path))
        .toPandas()
        .merge(read_pandas_table(learning_dir, "labels"))
    )
    assert list(scored.held_out) == [
        _is_held_out(doc_id, 1, 3) for doc_id in scored.doc_id
    ]
    recall = (
        (scored.predicted == scored.quality)[scored.held_out]
        .groupby(scored.quality)
        .mean()
    )
    assert recall[0] > 0.8 and recall[1] > 0.97


def test_repeated_passages_match_brute_force(spark, small_dir, documents, tmp_path):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_dedup(
            documents.text.to_dict(), 200
        )
    ]
    assert_rows(repeated_passages(spark, small_dir, str(tmp_path)), expected)


def test_language_model_counts_only_training_documents(
    spark, small_dir, documents, tmp_path
):
    tokens_by_doc = {
        doc_id: [*words_of(text), None] for doc_id, text in documents.text.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not _is_held_out(doc_id, 2, 7)
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            _is_held_out(doc_id, 2, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    scored_df = language_model_scores(spark, small_dir, str(tmp_path)).where(
        col("score") < 0
    )
    assert_rows(scored_df.drop("score", "perplexity"), expected)


def test_languages_are_predicted_for_held_out_documents(spark, learning_dir, tmp_path):
    predictions_df = document_languages(spark, learning_dir, str(tmp_path))
    results = predictions_df.toPandas().merge(
        read_pandas_table(learning_dir, "documents")
    )
    assert list(results.held_out) == [
        _is_held_out(doc_id, 0, 5) for doc_id in results.doc_id
    ]
    assert (results.lang_pred == results.lang)[results.held_out].mean() > 0.97


def test_documents_and_conversations_fill_sequences_within_limits(spark, learning_dir):
    token_counts = (
        packed_documents(spark, learning_dir)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert token_counts.max() <= 2048 and token_counts.mean() > 0.99 * 2048
    for _, ids, mask, lengths in packed_conversations(spark, learning_dir).collect():
        assert (
            len(ids) == len(mask) == 2048 and sum(mask) <= 1536 and len(lengths) <= 16
        )


def test_written_sequences_contain_each_chunk_at_reported_offset(
    spark, small_dir, tmp_path
):
    chunks = packed_documents(spark, small_dir, str(tmp_path)).collect()
    sequences = (
        pd.read_parquet(tmp_path / "sequences.parquet").set_index("sequence_id").ids
    )
    assert {chunk.sequence_id for chunk in chunks} == set(sequences.index) and chunks
    for chunk in chunks:
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        assert zlib.crc32(ids.astype("<u4")) == chunk.ids_crc32


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, learning_dir, tmp_path
):
    report_df = benchmark_contamination(spark, learning_dir, str(tmp_path))
    results = report_df.toPandas().merge(read_pandas_table(learning_dir, "documents"))
    items = read_pandas_table(learning_dir, "benchmark").text.str.upper()
    contains_item = [
        any(item in text for item in items) for text in results.text.str.upper()
    ]
    assert (
        list(results.contaminated) == contains_item
        and any(contains_item)
        and len(results) == 1000
    )
