"""Test suffix sorting and passage deduplication against brute-force references over every window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    get_text_by_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows
from wardlens.llm import suffix_dedup
from wardlens.llm.suffix_dedup import BASE, Suffixes, drop_repeated_passages

TWO_LETTER_BYTES = st.text("ab", min_size=12, max_size=200).map(str.encode)


def reference_dedup(texts: dict[int, str], length: int) -> list[tuple]:
    """Return each document's ID, size, removed spans and retained bytes by counting all windows."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [data[i : i + length] for i in range(len(data) - length + 1)]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    results = []
    for doc_id, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(TWO_LETTER_BYTES, st.integers(1, 12))
def test_hash_based_mergesort_matches_lexicographic_order(data, depth):
    order = np.arange(len(data) - depth + 1)
    Suffixes(np.frombuffer(data, np.uint8), depth).mergesort(
        order, np.array([0]), np.array([len(order)])
    )
    assert list(order) == sorted(
        range(len(order)), key=lambda start: data[start : start + depth]
    )


# With base 1, all permutations of a string have the same hash.
@pytest.mark.parametrize("base", [BASE, 1])
@settings(deadline=None, database=None)
@given(TWO_LETTER_BYTES, st.integers(1, 12))
def test_duplicate_detection_is_exact_despite_hash_collisions(base, data, depth):
    starts = np.arange(len(data) - depth + 1)
    windows = [(start % 2, data[start : start + depth]) for start in starts]
    is_duplicate = Suffixes(np.frombuffer(data, np.uint8), depth, base).repeated(
        starts, starts % 2
    )
    assert list(is_duplicate) == [windows.count(window) > 1 for window in windows]


def test_matches_brute_force_on_duplicates_periodic_text_and_edge_cases(spark):
    passage = generate_text("passage", 100)
    texts = [
        f"{generate_text(1, 80)} {passage} {generate_text(2, 80)}",
        f"{passage[:300]}|{passage[301:]}",
        *[
            f"{delimiter}{generate_text(size, 100)[:size]}{delimiter}"
            for size in (199, 200)
            for delimiter in "<>"
        ],
        f"{generate_text(3, 50)}, and once more: {generate_text(3, 50)}",
        "x" * 200,
        "y" * 201,
        "é字" * 30_000,
        # A passage split across two adjacent documents does not count as a duplicate.
        generate_text(4, 50)[:150],
        generate_text(4, 50)[150:300],
        generate_text(4, 50),
        generate_text("long", 11_000)[65_300:66_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    assert_rows(
        drop_repeated_passages(create_documents_df(spark, rows)),
        reference_dedup(get_text_by_id(rows), 200),
    )


def test_passage_shared_by_all_documents_is_split_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "SORTED_AT_ONCE", 40)
    rng = random.Random(6)
    passage = generate_text("common", 20)
    padding = ["".join(rng.choices("ab", k=40)) for _ in range(400)]
    rows = [
        (n, padding[n] + passage[: rng.choice([22, 29, 90])] + padding[-n])
        for n in range(200)
    ]
    assert_rows(
        drop_repeated_passages(create_documents_df(spark, rows), 36),
        reference_dedup(get_text_by_id(rows), 36),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(create_documents_df(spark, [])).collect() == []
