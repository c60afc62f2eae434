"""Test substring deduplication against a brute-force index of every window. All text is synthetic."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    get_text_by_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows
from wardlens.llm import substring_dedup
from wardlens.llm.substring_dedup import (
    difference_cover,
    drop_repeated_substrings,
    repeated_substrings,
)


def _reference_dedup(rows, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(get_text_by_id(rows).items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        spans = [
            list(span)
            for is_removed, span in itertools.groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        ]
        retained_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append(
            (
                doc_id,
                retained_text,
                len(words),
                len(removed),
                [(span[0], len(span)) for span in spans],
            )
        )
    return results


@pytest.mark.parametrize("period", [1, 2, 3, 7, 8, 13, 21])
def test_difference_cover_aligns_any_two_offsets_within_one_period(period):
    cover = difference_cover(period)
    for i, j in itertools.product(range(period), repeat=2):
        assert any(
            (i + shift) % period in cover and (j + shift) % period in cover
            for shift in range(period)
        )
    assert (len(cover) - 2) ** 2 < period + 1


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    rows = []
    for case, (offset_a, offset_b, length) in enumerate(
        itertools.product(range(7), range(7), (12, 13))
    ):
        passage = generate_text(case, length)
        rows.append(
            (
                case,
                f"{generate_text((case, 1), offset_a)} {passage} {generate_text((case, 2), case % 3)}",
            )
        )
        rows.append(
            (
                1000 + case,
                f"{generate_text((case, 3), offset_b)}\n{passage}\t{generate_text((case, 4), case % 5)}",
            )
        )
    expected = _reference_dedup(rows, 13)
    assert sum(row[3] for row in expected) == 49 * 13
    assert_rows(
        drop_repeated_substrings(create_documents_df(spark, rows), keep_layout=False),
        expected,
    )


@pytest.mark.parametrize(("window", "period"), [(13, 7), (5, 3), (1, 1)])
def test_matches_brute_force_on_edge_case_and_repetitive_texts(spark, window, period):
    rng = random.Random(4)
    passage = generate_text("passage", 40)
    small_vocab_rows = [
        (n, " ".join(rng.choices(["a", "A"], k=rng.randint(0, 90))))
        for n in range(100, 160)
    ]
    skewed_rows = [
        (n, f"{generate_text(n, n % 11)} {passage} {generate_text(-n, n % 4)}")
        for n in range(400, 200, -1)
    ]
    self_repeat_rows = [
        (500, f"{generate_text('own', 20)} " * 3),
        (501, "x " * 3000),
        (502, "x " * 14),
        (503, generate_text("long", 900)),
    ]
    rows = [*small_vocab_rows, *skewed_rows, *self_repeat_rows, *make_edge_case_rows(0)]
    assert_rows(
        drop_repeated_substrings(
            create_documents_df(spark, rows), window, period, False
        ),
        _reference_dedup(rows, window),
    )


def test_preserves_layout_of_remaining_text(spark):
    passage = generate_text("layout", 13)
    rows = [
        (1, f"  {passage}\n"),
        (2, f"Title\n\n{passage}\nnext\tline {passage}"),
        (3, None),
        (4, passage),
    ]
    deduped_df = drop_repeated_substrings(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows(deduped_df, [rows[0], (2, "Title\n\nnext\tline"), (3, ""), (4, "")])


def test_common_anchors_are_deduplicated_within_a_batch():
    batch = pa.record_batch(
        {"doc_id": range(500), "text": [generate_text("common", 30)] * 500}
    )
    (anchors,) = substring_dedup._extract_anchors(
        substring_dedup._DifferenceCover(13, 7, difference_cover(7)), [batch]
    )
    assert len(anchors["key"].unique()) == len(anchors) < 500 * 30 * 3 / 7
    assert all(anchors["is_repeat"].to_pylist())


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_substrings(create_documents_df(spark, [])).isEmpty()


def test_job_matches_sql_and_writes_texts(spark, small_dir, tmp_path):
    report_df = repeated_substrings(spark, small_dir, f"{tmp_path}/texts")
    assert_matches_sql(report_df, small_dir, substring_dedup.REPEATED_SUBSTRINGS_SQL)
    written_df = spark.read.parquet(f"{tmp_path}/texts")
    assert (
        written_df.filter("n_removed > 0 AND text != '' AND size(removed) > 0").count()
        > 0
    )
