"""Tests that the prefix-filtered Jaccard join matches brute-force clustering without comparing all pairs."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    get_text_by_id,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows
from wardlens.llm import jaccard_join, parcels
from wardlens.llm.jaccard_join import (
    connected_components,
    near_duplicates,
    shingle_sets,
)
from wardlens.sources.small import create_local_df


def _reference_shingles(text: str | None, n: int) -> frozenset:
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def _reference_clusters(
    texts: dict[int, str], n: int, threshold_pct: int
) -> list[tuple]:
    shingles_by_id = {
        doc_id: _reference_shingles(text, n) for doc_id, text in sorted(texts.items())
    }
    component, representative = {doc_id: doc_id for doc_id in shingles_by_id}, {}
    for (a, left), (b, right) in itertools.combinations(shingles_by_id.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and component[a] != component[b]
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (
            id_,
            len(shingles),
            component[id_],
            representative.setdefault(shingles or id_, id_),
        )
        for id_, shingles in shingles_by_id.items()
    ]


def _apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["new"], [words[index], str(rng.random())]]
        )
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAb É\n\x0b", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_overlap(texts, n):
    hashes, bounds = shingle_sets(pa.array(texts, pa.string()), n)
    hashed = [set(part) for part in np.split(hashes, bounds[1:-1])]
    expected = [_reference_shingles(text, n) for text in texts]
    assert list(np.diff(bounds)) == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_matches_reference_for_clusters_chains_threshold_ties_and_edge_cases(spark):
    rng = random.Random(1)
    chain_words = generate_text("chain", 200).split()
    tie_words = generate_text("tie", 14).split()
    texts = [
        _apply_random_edits(generate_text(cluster, 90), rng.randint(0, 4), rng)
        for cluster in range(6)
        for _ in range(20)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    # Sharing 8 of 10 shingles exactly meets the 80% threshold; 6 of 8 falls below it.
    texts += [" ".join(tie_words[:size]) for size in (14, 12, 10)] + [
        "Two Words",
        "two\twords ",
        "words two",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    result = near_duplicates(create_documents_df(spark, rows))
    assert_rows(result.classes, _reference_clusters(get_text_by_id(rows), 5, 80))
    for a, b, similarity in result.links.collect():
        left = _reference_shingles(texts[a], 5)
        right = _reference_shingles(texts[b], 5)
        assert similarity == len(left & right) / len(left | right) >= 0.8


def test_small_vocabulary_matches_reference_on_large_table_code_paths(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    monkeypatch.setattr(jaccard_join, "TILE_PARTS", 7)
    monkeypatch.setattr(jaccard_join, "SIGNATURE_WORDS", 1)
    monkeypatch.setattr(parcels, "CELL_TEXT_BYTES", 1500)
    rng = random.Random(2)
    vocabulary = generate_text("few", 26).split()
    rows = [
        (doc_id, " ".join(rng.sample(vocabulary, rng.randint(3, 9))))
        for doc_id in range(300)
    ]
    expected = _reference_clusters(get_text_by_id(rows), 1, 55)
    assert 50 < len({component for _, _, component, _ in expected}) < 280
    assert_rows(
        near_duplicates(create_documents_df(spark, rows), 1, 55).classes, expected
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs that reach exact verification in each step of the join."""
    counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


def test_templated_texts_rarely_reach_exact_verification(spark, compared, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_PARTS", 50)
    rng = random.Random(5)
    slot_values = [rng.choices("wxyz", k=15) for _ in range(500)]
    slot_values += [[rng.choice("wxyz"), *values[1:]] for values in slot_values[:20]]
    texts = [
        " ".join(
            f"{generate_text(slot, 7)} {value}" for slot, value in enumerate(values)
        )
        for values in slot_values
    ]
    rows = list(enumerate(texts))
    assert_rows(
        near_duplicates(create_documents_df(spark, rows)).classes,
        _reference_clusters(get_text_by_id(rows), 5, 80),
    )
    assert 0 < sum(compared) < len(rows)


def test_large_cluster_needs_few_comparisons_per_document(spark, compared):
    rng = random.Random(3)
    rows = [
        (doc_id, _apply_random_edits(generate_text("family", 150), 1, rng))
        for doc_id in range(1000)
    ]
    assert_rows(
        near_duplicates(create_documents_df(spark, rows))
        .classes.groupBy("component_id")
        .count(),
        [(0, 1000)],
    )
    assert sum(compared) < 20 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(create_documents_df(spark, [])).classes.collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="from 1 to 100"):
        near_duplicates(create_documents_df(spark, []), percent=0)


def test_connected_components_span_partitions(spark, as_if_large):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *[(199, leaf) for leaf in range(100, 199)],
        (300, 300),
    ]
    roots = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(3)
    )
    assert_rows(
        roots,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in range(101, 200)],
    )
