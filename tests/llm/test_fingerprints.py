"""Tests that root hashes distinguish texts and that edits can be located from the Merkle trees alone."""

from collections import Counter
from hashlib import sha256
from itertools import pairwise, product

from pyspark.sql.functions import col

from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text
from wardlens.llm.fingerprints import compare_versions, fingerprint
from wardlens.sources.scratch import materialize
from wardlens.sources.small import create_local_df

PARAGRAPHS = [f"😀 {generate_text(seed, 8)}" for seed in range(400)]


def _compare_pairs(spark, pairs) -> list:
    """Compare each pair of texts, asserting that their materialized Merkle trees give the same result."""
    texts = create_local_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, old string, new string",
    )
    trees = materialize(
        texts.withColumns({name: fingerprint(col(name)) for name in ("old", "new")})
    )
    from_texts, from_trees = (
        sorted(df.select("id", compare_versions(col("old"), col("new"))).collect())
        for df in (texts, trees)
    )
    assert from_texts == from_trees
    return [comparison for _, comparison in from_texts]


def _reference_root_hash(text: str) -> str:
    paragraphs = text.split("\n")
    leaves = [sha256(f"p{paragraph}".encode()).digest() for paragraph in paragraphs]
    section_ends = [
        i + 1
        for i, leaf in enumerate(leaves[:-1])
        if leaf[0] % 8 == 0 or not paragraphs[i].strip()
    ]
    sections = [
        sha256(b"".join([b"s", *leaves[a:b]])).digest()
        for a, b in pairwise([0, *section_ends, len(leaves)])
    ]
    return sha256(b"".join([b"r", *sections])).hexdigest()


def _reference_similarity(old: str, new: str) -> float:
    common = Counter(old.split("\n")) & Counter(new.split("\n"))
    return (
        1.0
        if old == new
        else 2
        * sum(map(len, common.elements()))
        / max(len((old + new).replace("\n", "")), 1)
    )


def test_root_hashes_and_similarity_match_reference(spark):
    versions = [
        PARAGRAPHS[:60],
        PARAGRAPHS[30:90],
        PARAGRAPHS[59::-1],
        3 * [*PARAGRAPHS[:20], " "],
        [""],
        ["", ""],
    ]
    pairs = list(product(map("\n".join, versions), repeat=2))
    expected = [
        (
            _reference_root_hash(old),
            _reference_root_hash(new),
            _reference_similarity(old, new),
        )
        for old, new in pairs
    ]
    assert [
        tuple(comparison[:3]) for comparison in _compare_pairs(spark, pairs)
    ] == expected


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    rows = [
        *enumerate(["a\nb", "b\na", "a\nb\n", "a\n\nb", "ab", "A\nb", "\n", "a\nb"]),
        *make_edge_case_rows(100),
    ]
    actual = (
        create_documents_df(spark, rows)
        .select("text", fingerprint(col("text")).root)
        .collect()
    )
    pairs = {(text or "", root) for text, root in actual}
    assert len(actual) == len(rows) and len(pairs) == len(dict(pairs)) == len(
        {root for _, root in pairs}
    )


def test_locates_edits_at_paragraph_level(spark):
    old = "\n".join(PARAGRAPHS)
    new = "\n".join(["in front", *PARAGRAPHS[:100], "changed", *PARAGRAPHS[102:]])
    (result,) = _compare_pairs(spark, [(old, new)])
    assert [old[start:end] for start, end in result.removed] == [
        "\n".join(PARAGRAPHS[100:102])
    ]
    assert [new[start:end] for start, end in result.added] == ["in front", "changed"]
    n_common_chars = sum(map(len, PARAGRAPHS[:100] + PARAGRAPHS[102:]))
    assert result.likeness == 2 * n_common_chars / len((old + new).replace("\n", ""))


def test_insertion_preserves_other_section_hashes(spark):
    docs = create_documents_df(
        spark, enumerate(["\n".join(PARAGRAPHS), "\n".join(["in front", *PARAGRAPHS])])
    )
    left, right = (
        set(digests)
        for (digests,) in docs.select(
            fingerprint(col("text")).sections.digest
        ).collect()
    )
    assert len(left) > 20 and len(left ^ right) <= 3


def test_similarity_of_empty_reordered_and_duplicate_paragraphs(spark):
    pairs = [
        (None, ""),
        ("", "\n"),
        ("a", None),
        ("a", "b"),
        ("a\nb", "b\na"),
        ("a\na\na", "a"),
    ]
    results = _compare_pairs(spark, pairs)
    assert [result.likeness for result in results] == [1, 0, 0, 0, 1, 0.5]
    assert [result.old_root == result.new_root for result in results] == [True] + 5 * [
        False
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        create_documents_df(spark, []).select(fingerprint(col("text"))).collect() == []
    )
