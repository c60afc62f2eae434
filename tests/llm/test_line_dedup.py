"""Test that line deduplication is exact regardless of Bloom filter false positives."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, floor, lit, when, xxhash64

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    ascii_lower,
    get_text_by_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, physical_plan
from wardlens.llm import line_dedup
from wardlens.llm.line_dedup import (
    drop_repeated_lines,
    may_contain,
    build_duplicate_bloom_filter,
    build_sparse_filters,
)
from wardlens.sources.scratch import materialize

FOOTER = "All rights reserved by a made-up publisher"
RARE = "This line is in no more than four documents"


def _rows() -> list[tuple]:
    shared_lines = [FOOTER, "é" * 40, "ü" * 39, ""]
    texts = [
        "\n".join(
            [generate_text(n, 12), *shared_lines[n % 2 :], generate_text(-n - 1, 12)]
        )
        for n in range(12)
    ]
    texts += [
        f" \t{FOOTER.upper()}\r\n{FOOTER}",
        "É" * 40,
        f" {FOOTER}",
        *4 * [f"{RARE}\n{RARE}\n"],
    ]
    texts += [
        "\n".join(
            FOOTER if n % 2 else generate_text(f"line {n}", 9) for n in range(6000)
        ),
        f"{FOOTER}\n{FOOTER}",
    ]
    return [*enumerate(texts), *make_edge_case_rows(1000)]


def _reference_dedup(texts: dict[int, str], select_canonical) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: select_canonical(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def _select_result_columns(df):
    return df.select("doc_id", coalesce("text", lit("")), "n_lines", "n_dropped")


def test_keeps_duplicate_lines_only_in_first_document(spark):
    deduped_df = drop_repeated_lines(create_documents_df(spark, _rows()))
    assert_rows(
        _select_result_columns(deduped_df),
        _reference_dedup(get_text_by_id(_rows()), min),
    )
    null_text_row = deduped_df.filter("doc_id = 1000").first()
    assert null_text_row.text is None and {
        null_text_row[name] for name in CONFLICTING_COLUMNS
    } == {"other", 1}


def test_dedup_is_exact_with_saturated_filter_and_shuffle_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_FILTER_BYTES", 8)
    monkeypatch.setattr(line_dedup, "SEGMENT_BYTES", 4)
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)
    deduped_df = drop_repeated_lines(create_documents_df(spark, _rows()), keep="last")
    assert_rows(
        _select_result_columns(deduped_df),
        _reference_dedup(get_text_by_id(_rows()), max),
    )


@pytest.mark.parametrize(
    "segments", [1, line_dedup.MAX_FILTER_BYTES // line_dedup.SEGMENT_BYTES]
)
def test_task_emits_at_most_two_bytes_per_probe_regardless_of_filter_size(segments):
    hashes = np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    sparse_filters = build_sparse_filters(hashes, segments).to_pydict()
    assert (
        0
        < sum(map(len, sparse_filters["once"] + sparse_filters["twice"]))
        <= 2 * line_dedup.PROBES * len(hashes)
    )


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "HASHES_AT_ONCE", 15_000)
    id_col = when(col("id") % 50 == 0, floor(col("id") / 50)).otherwise(col("id"))
    ids_df = spark.range(100_000, numPartitions=3).select(id_col.alias("id"))
    hashed_df = ids_df.select(xxhash64("id").alias("hash"))
    bloom_filter = build_duplicate_bloom_filter(
        hashed_df,
        lambda batches: (b["hash"].to_numpy().view(np.uint64) for b in batches),
        100_000,
    )
    hashes, counts = np.unique(
        hashed_df.toArrow()["hash"].to_numpy().view(np.uint64), return_counts=True
    )
    is_candidate = may_contain(bloom_filter, hashes)
    assert (
        (counts > 1).sum() > 1000
        and is_candidate[counts > 1].all()
        and is_candidate[counts == 1].mean() < 0.02
    )


def test_texts_are_not_shuffled_when_few_lines_are_dropped(spark):
    docs_df = materialize(create_documents_df(spark, enumerate(6 * [FOOTER])))
    assert "hashpartitioning" not in physical_plan(drop_repeated_lines(docs_df))


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="at least two documents"):
        drop_repeated_lines(create_documents_df(spark, []), min_documents=1)
