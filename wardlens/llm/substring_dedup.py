"""Cross-document substring deduplication using difference-cover sampling.

A *difference cover* is a set of residues whose pairwise differences yield every residue modulo its period (Burkhardt
and Karkkainen, 2003). For any two equal windows, there is therefore an offset smaller than the period at which both
positions are in the cover. The n-gram at that offset is an *anchor*. Only anchors are hashed across the whole corpus
(three of every seven positions). Duplicate anchors are expanded to all full windows that contain them, and those
windows determine which words are removed.

Occurrences are grouped by key rather than compared pairwise. Each batch resolves its own duplicates and sends one
representative to the group, so even a passage shared by a third of the corpus does not cause skew. Windows are
compared by 128-bit hashes.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sha2

from wardlens.llm.corpus import (
    as_bytes,
    lengths_to_offsets,
    split_batches,
    ranges,
    run_starts,
    split_words,
    count_text_bytes,
    get_document_texts,
)
from wardlens.session import compute_task_count
from wardlens.sources.scratch import drop_materialized, materialize
from wardlens.sources.tables import repartition_if_needed

WINDOW = 13
PERIOD = 7
# Minimum and maximum bytes of text per task when sorting anchors or windows.
TASK_TEXT_BYTES = (1 << 20, 16 << 20)

# Hash multiplier, odd and with well-distributed bits: 2**64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_SPANS = pa.struct({"start": pa.int64(), "words": pa.int64()})


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every residue modulo ``period``."""
    for size in range(period):
        for residues in itertools.combinations(range(1, period), size):
            if (
                len(
                    {
                        (a - b) % period
                        for a, b in itertools.product((0, *residues), repeat=2)
                    }
                )
                == period
            ):
                return (0, *residues)
    raise ValueError("The period must be positive")


class _DifferenceCover(NamedTuple):
    """Anchor sampling parameters for windows of ``window`` words."""

    window: int
    period: int
    remainders: tuple[int, ...]

    @property
    def anchor_words(self) -> int:
        """Maximum anchor length, in words, that fits in the window at every offset."""
        return self.window - self.period + 1


class _HashedBatch:
    """The flattened words of a batch of documents, each represented by two 64-bit hashes."""

    def __init__(self, batch: pa.RecordBatch):
        words = split_words(batch["text"])
        digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(words.distinct)))
        self.halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        self.codes = words.codes
        self.bounds = words.bounds
        self.lengths = np.diff(words.bounds)
        self.doc_ids = np.repeat(batch["doc_id"].to_numpy(), self.lengths)
        self.positions = ranges(np.zeros_like(self.lengths), self.lengths)
        self.words_left = np.repeat(self.lengths, self.lengths) - self.positions

    def hashes(self, starts: np.ndarray, words: int, half: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each start; ``half`` selects one of two independent hashes."""
        word_hashes = self.halves[half][self.codes]
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(words):
            ngram_hashes = (ngram_hashes + word_hashes[starts + offset]) * _MIXER
            ngram_hashes ^= ngram_hashes >> 32
        return ngram_hashes

    def salted(
        self, keys: np.ndarray, starts: np.ndarray, is_redundant: np.ndarray
    ) -> np.ndarray:
        """Return the keys as longs, salting each redundant occurrence to avoid skew."""
        salts = (
            self.doc_ids[starts].view(np.uint64) * _MIXER
            + self.positions[starts].view(np.uint64)
        ) * _MIXER
        return (keys + is_redundant * (salts | 1)).view(np.int64)


def drop_repeated_substrings(
    docs_df: DataFrame,
    window: int = WINDOW,
    period: int = PERIOD,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, and the ``removed`` spans, each with a
    zero-based word index ``start`` and a length in ``words``. Words are split on ASCII whitespace and compared without
    normalization. Matches are evaluated against the original input, and repeats within a single document are kept.
    With ``keep_layout``, remaining words keep their trailing whitespace and texts with no removals are unchanged;
    otherwise words are joined by single spaces.

    Null, empty and blank texts have no words, texts are never truncated, and empty input yields empty output. Rows
    with a null id are dropped, duplicate ids resolve to the maximum text, and other columns are ignored.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window")
    texts_df = get_document_texts(docs_df)
    cover = _DifferenceCover(window, period, difference_cover(period))
    num_partitions = compute_task_count(
        docs_df.sparkSession, count_text_bytes(texts_df), *TASK_TEXT_BYTES
    )

    def collect_duplicate_positions(occurrences_df: DataFrame) -> DataFrame:
        positions_df = (
            occurrences_df.filter("is_repeat")
            .select("doc_id", "position")
            .repartition(num_partitions, "doc_id")
        )
        return materialize(
            positions_df.groupBy("doc_id").agg(
                collect_list("position").alias("positions")
            )
        )

    occurrence_schema = "doc_id long, position long, is_repeat boolean"
    anchors_df = texts_df.mapInArrow(
        partial(_extract_anchors, cover), f"key long, {occurrence_schema}"
    ).repartition(num_partitions, "key")
    is_duplicate_key = count("*").over(Window.partitionBy("key")) > 1
    duplicate_anchors_df = collect_duplicate_positions(
        anchors_df.withColumn("is_repeat", col("is_repeat") | is_duplicate_key)
    )

    windows_df = texts_df.join(duplicate_anchors_df, "doc_id").mapInArrow(
        partial(_extract_windows, cover), f"key long, check long, {occurrence_schema}"
    )
    is_later_doc = col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("key", "check")
    )
    duplicate_windows_df = collect_duplicate_positions(
        windows_df.repartition(num_partitions, "key").withColumn(
            "is_repeat", col("is_repeat") | is_later_doc
        )
    )
    drop_materialized(duplicate_anchors_df)

    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, words: long>>"
    return texts_df.join(duplicate_windows_df, "doc_id", "left").mapInArrow(
        partial(_remove_windows, window, keep_layout), schema
    )


def _extract_anchors(
    cover: _DifferenceCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all anchors, flagging in-batch duplicates as ``is_repeat`` and salting the ``key`` of all but the first."""
    is_covered = np.isin(np.arange(cover.period), cover.remainders)
    for hashed in map(_HashedBatch, split_batches(batches)):
        in_bounds = (hashed.words_left >= cover.anchor_words) & (
            hashed.positions + hashed.words_left >= cover.window
        )
        starts = np.flatnonzero(in_bounds & is_covered[hashed.positions % cover.period])
        keys = hashed.hashes(starts, cover.anchor_words)
        _, first_indices, groups, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        columns = {
            "key": hashed.salted(
                keys, starts, first_indices[groups] != np.arange(len(keys))
            ),
            "doc_id": hashed.doc_ids[starts],
            "position": hashed.positions[starts],
            "is_repeat": counts[groups] > 1,
        }
        yield pa.record_batch(columns)


def _extract_windows(
    cover: _DifferenceCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all windows that contain an anchor listed in ``positions``.

    ``is_repeat`` is set if the window also occurs in a document with a smaller id in the same batch.
    """
    for batch in split_batches(batches):
        hashed = _HashedBatch(batch)
        anchors = _to_global_positions(batch["positions"], hashed.bounds)
        lookback = np.minimum(hashed.positions[anchors], cover.period - 1)
        is_start = _coverage_mask(
            anchors - lookback, anchors + 1, len(hashed.codes)
        ) & (hashed.words_left >= cover.window)
        starts = np.flatnonzero(is_start)
        keys, checksums = (
            hashed.hashes(starts, cover.window, half) for half in range(2)
        )
        order = np.lexsort((hashed.doc_ids[starts], keys))
        starts, keys, checksums = starts[order], keys[order], checksums[order]
        group_starts = run_starts(keys)
        first_indices = np.repeat(group_starts, np.diff(group_starts, append=len(keys)))
        doc_ids = hashed.doc_ids[starts]
        is_repeat = (doc_ids > doc_ids[first_indices]) & (
            checksums == checksums[first_indices]
        )
        columns = {
            "key": hashed.salted(keys, starts, is_repeat),
            "check": checksums.view(np.int64) * ~is_repeat,
            "doc_id": doc_ids,
            "position": hashed.positions[starts],
            "is_repeat": is_repeat,
        }
        yield pa.record_batch(columns)


def _remove_windows(
    window: int, keep_layout: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove the windows that start at ``positions`` from each document."""
    for batch in split_batches(batches):
        texts = as_bytes(batch["text"])
        # Append a space to each text so that words do not merge across document boundaries.
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        duplicate_starts = _to_global_positions(batch["positions"], bounds)
        is_removed = _coverage_mask(
            duplicate_starts, duplicate_starts + window, len(starts)
        )
        n_removed = np.diff(lengths_to_offsets(is_removed)[bounds])

        sizes = (
            np.diff(starts, append=len(data)) if keep_layout else ends + 1 - starts
        ) * ~is_removed
        retained_bytes = (data if keep_layout else np.where(is_space, 0x20, data))[
            ranges(starts, sizes)
        ]
        offsets = pa.py_buffer(lengths_to_offsets(sizes)[bounds].astype(np.int32))
        text = pc.ascii_rtrim_whitespace(
            pa.StringArray.from_buffers(
                len(batch), offsets, pa.py_buffer(retained_bytes)
            )
        )
        columns = {
            "doc_id": batch["doc_id"],
            "text": (
                pc.if_else(n_removed > 0, text, batch["text"].cast(pa.string()))
                if keep_layout
                else text
            ),
            "n_words": np.diff(bounds),
            "n_removed": n_removed,
            "removed": _get_removed_spans(is_removed, bounds),
        }
        yield pa.record_batch(columns)


def _to_global_positions(positions: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Convert per-document word positions to indices into the batch's flattened words."""
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    return np.repeat(bounds[:-1], counts) + positions.flatten().to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices in any ``[start, end)`` interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _get_removed_spans(is_removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the contiguous spans of removed words for each document."""
    removed_indices = np.flatnonzero(is_removed)
    doc_indices = np.searchsorted(bounds, removed_indices, "right") - 1
    span_starts = run_starts(
        removed_indices - np.arange(len(removed_indices)) + doc_indices
    )
    fields = [
        removed_indices[span_starts] - bounds[doc_indices[span_starts]],
        np.diff(span_starts, append=len(removed_indices)),
    ]
    offsets = np.searchsorted(doc_indices[span_starts], np.arange(len(bounds)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, fields=list(_SPANS))
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep each 13-word sequence only in the first document that contains it, to reduce model memorization.

    Returns one row per document with its word count, the number of words removed, and the SHA-256 of the remaining
    words joined by single spaces. Edge cases are handled as in :func:`drop_repeated_substrings`. The deduplicated
    texts and removed spans are written to ``out_dir`` if provided.
    """
    docs_df = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    deduped_df = drop_repeated_substrings(docs_df, keep_layout=False)
    if out_dir:
        deduped_df.write.parquet(out_dir)
        deduped_df = spark.read.parquet(out_dir)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


# DuckDB SQL equivalent of repeated_substrings that compares every window of every document.
REPEATED_SUBSTRINGS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(max(text), ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, place + {WINDOW - 1} <= n AS is_whole, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW - 1} FOLLOWING
    ) AS run FROM words
), judged AS (
    SELECT doc_id, place, word, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_copied FROM windows
), covered AS (
    SELECT *, bool_or(is_copied) OVER (PARTITION BY doc_id ORDER BY place ROWS {WINDOW - 1} PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
