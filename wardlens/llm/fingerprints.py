"""Merkle fingerprints of documents: equal roots mean equal texts, and differing branches locate the edits.

The leaves are a text's newline-separated paragraphs. Sections use content-defined chunking: a section ends after
a blank paragraph, or after one whose digest meets the boundary condition. Because boundaries do not depend on
position, an insertion leaves all other sections unchanged.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.corpus import get_document_texts
from wardlens.sources.tables import repartition_if_needed

PARAGRAPHS_PER_SECTION = 8

_SECTION = pa.struct(
    {
        "digest": pa.binary(),
        "start": pa.int64(),
        "paragraphs": pa.list_(pa.binary()),
        "lengths": pa.list_(pa.int64()),
    }
)
_TREE = pa.struct({"root": pa.string(), "sections": pa.list_(_SECTION)})
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON = pa.struct(
    {
        "old_root": pa.string(),
        "new_root": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS,
        "added": _SPANS,
    }
)


def fingerprint(text: Column) -> Column:
    """Compute the Merkle tree of the full text, treating null as an empty string.

    The tree has a hex SHA-256 ``root`` and ``sections``. Each section has its ``digest``, its ``start`` offset in code
    points, and the digests and ``lengths`` of its ``paragraphs``.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(_iter_merkle_trees(texts), _TREE)

    return arrow_udf(build_trees, from_arrow_type(_TREE))(text)


def compare_versions(old: Column, new: Column) -> Column:
    """Compare two versions, each given as text or as a stored :func:`fingerprint`. Null is treated as empty text.

    The result has ``old_root`` and ``new_root``, the code-point spans of the paragraphs ``removed`` from the old
    version and ``added`` in the new one, and a similarity score, ``likeness``: the fraction of both versions' code
    points that are in shared paragraphs. Moving a paragraph does not count as an edit. For duplicate paragraphs,
    the earliest occurrences are matched first.
    """

    def compare_batch(old_versions: pa.Array, new_versions: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _compare_trees,
                _iter_merkle_trees(old_versions),
                _iter_merkle_trees(new_versions),
            ),
            _COMPARISON,
        )

    return arrow_udf(compare_batch, from_arrow_type(_COMPARISON))(old, new)


def _iter_merkle_trees(versions: pa.Array) -> Iterator[dict]:
    for value in versions:
        version = value.as_py()
        yield (
            version if isinstance(version, dict) else _build_merkle_tree(version or "")
        )


def _digest(level: bytes, content: bytes) -> bytes:
    """Hash the content, prefixed with its tree level for domain separation between paragraphs and sections."""
    return hashlib.sha256(level + content).digest()


def _build_merkle_tree(text: str) -> dict:
    sections, digests, lengths, start = [], [], [], 0
    paragraphs = text.split("\n")
    for number, paragraph in enumerate(paragraphs, 1):
        digests.append(_digest(b"p", paragraph.encode()))
        lengths.append(len(paragraph))
        if (
            number == len(paragraphs)
            or not paragraph.strip()
            or digests[-1][0] % PARAGRAPHS_PER_SECTION == 0
        ):
            digest = _digest(b"s", b"".join(digests))
            sections.append(
                {
                    "digest": digest,
                    "start": start,
                    "paragraphs": digests,
                    "lengths": lengths,
                }
            )
            digests, lengths, start = [], [], start + sum(lengths) + len(lengths)
    return {
        "root": _digest(
            b"r", b"".join(section["digest"] for section in sections)
        ).hex(),
        "sections": sections,
    }


def _find_unmatched_nodes(nodes: list[tuple], other_nodes: list[tuple]) -> list[tuple]:
    """Return the multiset difference ``nodes - other_nodes``, comparing by digest (the first field)."""
    remaining_counts = Counter(other[0] for other in other_nodes)
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _get_changed_section_leaves(
    tree: dict, other_tree: dict
) -> list[tuple[bytes, int, int]]:
    """Return (digest, start, length) for each paragraph in the sections missing from ``other_tree``."""
    sections, other_sections = (
        [(section["digest"], section) for section in side["sections"]]
        for side in (tree, other_tree)
    )
    leaves = []
    for _, section in _find_unmatched_nodes(sections, other_sections):
        starts = accumulate(
            (length + 1 for length in section["lengths"]), initial=section["start"]
        )
        leaves.extend(
            zip(section["paragraphs"], starts, section["lengths"], strict=False)
        )
    return leaves


def _leaves_to_spans(leaves: list[tuple[bytes, int, int]]) -> list[dict]:
    spans = []
    for _, start, length in leaves:
        if spans and spans[-1]["end"] + 1 == start:
            spans[-1]["end"] = start + length
        else:
            spans.append({"start": start, "end": start + length})
    return spans


def _compare_trees(old: dict, new: dict) -> dict:
    roots = {"old_root": old["root"], "new_root": new["root"]}
    if old["root"] == new["root"]:
        return {**roots, "likeness": 1.0, "removed": [], "added": []}
    old_leaves = _get_changed_section_leaves(old, new)
    new_leaves = _get_changed_section_leaves(new, old)
    removed = _find_unmatched_nodes(old_leaves, new_leaves)
    added = _find_unmatched_nodes(new_leaves, old_leaves)
    total_length = sum(
        sum(section["lengths"]) for section in old["sections"] + new["sections"]
    )
    common_length = total_length - sum(length for _, _, length in removed + added)
    return {
        **roots,
        "likeness": common_length / max(total_length, 1),
        "removed": _leaves_to_spans(removed),
        "added": _leaves_to_spans(added),
    }


def document_fingerprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each document's Merkle ``tree`` and write the result to ``out_dir``, if given.

    Later versions can be compared with the stored tree, so the old text need not be retained. Documents are
    deduplicated by :func:`~wardlens.llm.corpus.get_document_texts`. Empty input produces empty output.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    trees = get_document_texts(docs).select(
        "doc_id", fingerprint(col("text")).alias("tree")
    )
    if out_dir:
        trees.write.parquet(f"{out_dir}/fingerprints.parquet")
        trees = spark.read.parquet(f"{out_dir}/fingerprints.parquet")
    return trees
