"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Two Bloom filters find candidate lines that may occur more than once. Only candidates are shuffled and counted exactly
by their text, so a false positive costs time but never removes a line.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
)

from wardlens.llm.corpus import (
    hash_strings,
    split_batches,
    deduplicate_by_id,
    run_starts,
    text_or_empty,
)
from wardlens.operators.joins import HotKeys
from wardlens.sources.scratch import drop_materialized, materialize
from wardlens.sources.tables import repartition_if_needed

# If at most this many lines are dropped, broadcast their line numbers to avoid shuffling the texts.
BROADCAST_LINES = 500_000

PROBES = 4
BITS_PER_HASH = 10
# Cap the filter size because it is broadcast. An overfull filter has more false positives, but no false negatives.
MAX_FILTER_BYTES = 64 << 20
# Sized so that any bit offset within a segment fits in a uint16.
SEGMENT_BYTES = 8 << 10
# A task emits its partial filters whenever it has buffered this many hashes.
HASHES_AT_ONCE = 1 << 17


class _Lines(NamedTuple):
    """Lines that meet the minimum length: their normalized keys, source row indices and line numbers."""

    keys: pa.Array
    rows: np.ndarray
    numbers: np.ndarray


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Remove lines repeated across documents from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace and with A-Z lower-cased.
    If a key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, its lines are
    removed everywhere except in the document with the lowest id (``keep="first"``) or the highest (``keep="last"``).

    A null or empty text counts as one empty line and is left unchanged. Texts are never truncated. Other columns
    are preserved, unless they share a name with an added column. Input rows are deduplicated with
    :func:`~wardlens.llm.corpus.deduplicate_by_id`; empty input gives an empty result.
    """
    if min_documents < 2 or min_length < 1:
        raise ValueError(
            "A repeated line is in at least two documents, and is not empty"
        )
    retained_id = {"first": F.min, "last": F.max}[keep]("doc_id").alias("keeper")
    docs = deduplicate_by_id(docs).drop("n_lines", "n_dropped")
    candidates = _find_candidate_lines(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        min_length,
    )
    # The candidates are read twice and can be recomputed from lineage, so executor-local disk is enough.
    candidates.persist(StorageLevel.DISK_ONLY)
    doc_counts = (
        candidates.where(col("is_first_in_document"))
        .groupBy("key")
        .agg(count("*").alias("n"), retained_id)
    )
    repeated_keys = materialize(doc_counts.where(col("n") >= min_documents))
    duplicate_lines = HotKeys(repeated_keys, "key").join(
        candidates, repeated_keys.hint("merge"), "doc_id"
    )
    lines_to_drop = duplicate_lines.where(col("doc_id") != col("keeper"))
    drops_by_doc = materialize(
        lines_to_drop.groupBy("doc_id").agg(collect_list("number").alias("dropped"))
    )
    candidates.unpersist()
    drop_materialized(repeated_keys)
    should_broadcast = (
        drops_by_doc.agg(F.sum(size("dropped"))).first()[0] or 0
    ) <= BROADCAST_LINES
    return _remove_lines(
        docs, broadcast(drops_by_doc) if should_broadcast else drops_by_doc
    )


def _extract_long_lines(texts: pa.Array, min_length: int) -> _Lines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    selected = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    rows = pc.list_parent_indices(lines).to_numpy()[selected]
    return _Lines(keys.take(selected), rows, selected - lines.offsets.to_numpy()[rows])


def _find_candidate_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the lines whose key may occur more than once in the corpus."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            hash_strings(_extract_long_lines(batch["text"], min_length).keys)
            for batch in split_batches(batches)
        )

    max_lines = least(
        size(split("text", "\n")), floor(octet_length("text") / min_length)
    )
    expected = texts.agg(F.sum(max_lines)).first()[0] or 0
    bloom = texts.sparkSession.sparkContext.broadcast(
        build_duplicate_bloom_filter(texts.select("text"), hash_lines, expected)
    )

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = _extract_long_lines(batch["text"], min_length)
            selected = np.flatnonzero(
                may_contain(bloom.value, hash_strings(lines.keys))
            )
            keys = lines.keys.take(selected)
            rows = lines.rows[selected]
            is_first = ~pd.Index(
                rows * len(keys) + keys.dictionary_encode().indices.to_numpy()
            ).duplicated()
            yield pa.record_batch(
                [
                    batch["doc_id"].take(rows),
                    lines.numbers[selected].astype(np.int32),
                    keys,
                    is_first,
                ],
                ["doc_id", "number", "key", "is_first_in_document"],
            )

    return texts.mapInArrow(
        select_candidates,
        "doc_id long, number int, key string, is_first_in_document boolean",
    )


def _remove_lines(docs: DataFrame, drops_by_doc: DataFrame) -> DataFrame:
    # Nest the document's columns in a struct to avoid name collisions with the intermediate columns.
    joined = docs.select("doc_id", struct("*").alias("doc")).join(
        drops_by_doc, "doc_id", "left"
    )
    with_lines = joined.withColumn("lines", split(text_or_empty("doc.text"), "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return with_lines.select(
        col("doc").withField("text", coalesce(cleaned_text, "doc.text")).alias("doc"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    ).select("doc.*", "n_lines", "n_dropped")


def _bits(hashes: np.ndarray, filter_bytes: int) -> np.ndarray:
    """Compute ``PROBES`` bit positions for each hash using double hashing."""
    steps = (hashes >> np.uint64(32)) | np.uint64(1)
    probes = hashes[:, None] + steps[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (probes % np.uint64(8 * filter_bytes)).astype(np.int64)


def _bit_masks(bits: np.ndarray) -> np.ndarray:
    return (1 << (bits & 7)).astype(np.uint8)


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return, for each hash, whether all of its bits are set in the Bloom filter."""
    bits = _bits(hashes, len(bloom))
    return (bloom[bits >> 3] & _bit_masks(bits)).all(axis=1)


def _batch_hashes(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch the hashes into arrays of at least ``HASHES_AT_ONCE``; the last may be smaller."""
    buffer = np.empty(0, np.uint64)
    for hashes in arrays:
        buffer = np.concatenate([buffer, hashes])
        if len(buffer) >= HASHES_AT_ONCE:
            yield buffer
            buffer = buffer[:0]
    if len(buffer):
        yield buffer


def build_sparse_filters(hashes: np.ndarray, segments: int) -> pa.RecordBatch:
    """Build both filters in sparse form: per non-empty segment, the bit offsets set at least ``once`` and ``twice``."""
    bits, counts = np.unique(
        _bits(hashes, segments * SEGMENT_BYTES), return_counts=True
    )
    segment_ids = bits // (8 * SEGMENT_BYTES)
    offsets = (bits % (8 * SEGMENT_BYTES)).astype(np.uint16)
    starts = run_starts(segment_ids)
    spans = [slice(start, end) for start, end in pairwise([*starts, len(bits)])]
    return pa.record_batch(
        {
            "segment": segment_ids[starts],
            "once": [offsets[span].tobytes() for span in spans],
            "twice": [offsets[span][counts[span] > 1].tobytes() for span in spans],
        }
    )


def _merge(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial filters for one segment. A bit set in two partial filters counts as seen twice."""
    seen_once, seen_twice = np.zeros((2, 8 * SEGMENT_BYTES), bool)
    for batch in batches:
        for partials in zip(batch["once"], batch["twice"], strict=True):
            task_once, task_twice = (
                np.frombuffer(partial.as_py(), np.uint16) for partial in partials
            )
            seen_twice[task_twice] = True
            seen_twice[task_once] |= seen_once[task_once]
            seen_once[task_once] = True
    yield pa.record_batch(
        {
            "segment": [key[0].as_py()],
            "twice": [np.packbits(seen_twice, bitorder="little").tobytes()],
        }
    )


def build_duplicate_bloom_filter(
    df: DataFrame,
    hash_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
    expected: int,
) -> np.ndarray:
    """Build a Bloom filter containing every hash that ``hash_fn`` yields more than once across the DataFrame.

    The seen-once and seen-twice filters are sized for about ``expected`` hashes, and built segment by segment on
    the executors. Each task emits only the offsets of the bits it sets, so neither its memory use nor its shuffle
    output grows with the filter size.
    """
    segments = (
        min(expected * BITS_PER_HASH // 8, MAX_FILTER_BYTES - 1) // SEGMENT_BYTES + 1
    )

    def build_partial_filters(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_sparse_filters(hashes, segments)
            for hashes in _batch_hashes(hash_fn(batches))
        )

    partial_filters = df.mapInArrow(
        build_partial_filters, "segment long, once binary, twice binary"
    )
    bloom = np.zeros((segments, SEGMENT_BYTES), np.uint8)
    for segment, bits in (
        partial_filters.groupBy("segment")
        .applyInArrow(_merge, "segment long, twice binary")
        .collect()
    ):
        bloom[segment] = np.frombuffer(bits, np.uint8)
    return bloom.reshape(-1)


def repeated_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate long lines found in at least five documents, keeping them only in the one with the highest id.

    Returns each document's line counts and cleaned-text digest. The texts are written to ``out_dir`` if it is given.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text"), min_length=40, min_documents=5, keep="last"
    )
    if out_dir:
        cleaned.write.parquet(f"{out_dir}/documents.parquet")
        cleaned = spark.read.parquet(f"{out_dir}/documents.parquet")
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


# DuckDB SQL equivalent of ``repeated_lines``.
REPEATED_LINES_SQL = r"""
WITH
split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
