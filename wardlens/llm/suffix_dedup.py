"""Exact deduplication of long passages using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *key* is its minimizer, the minimum hash over its shorter
substrings. Equal windows have equal keys, so the suffixes of each key can be sorted independently. Adjacent windows
usually share a key and are shuffled together as one *chunk* of text.

Each stage marks more windows as unique (*cleared*); those that remain are duplicates:

1. Mark the windows of keys that occur once in the corpus as unique, without shuffling any text.
2. Deduplicate chunks, and use longer minimizers to split keys that still have too many windows for one task.
3. Sort the suffixes of each key and mark those with no equal neighbour as unique.

A unique window belongs to exactly one document, so results never fan out to the documents that share a passage.

Polynomial prefix hashes give a constant-time substring equality test. A binary search over that test finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. Each step is vectorized over
arrays of suffixes. The final order is verified against the raw bytes, so hash collisions cannot change the result.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    flatten,
    octet_length,
    sha2,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardlens.llm.corpus import (
    as_bytes,
    lengths_to_offsets,
    split_batches,
    ranges,
    run_starts,
    get_document_texts,
)
from wardlens.sources.scratch import drop_materialized, materialize
from wardlens.sources.tables import repartition_if_needed

BASE = 0xD1342543DE82EF95
# Number of leading bytes used to bucket suffixes before the mergesort.
RADIX_BYTES = 5
VERIFIED_BYTES_AT_ONCE = 1 << 20

# Maximum number of suffixes per key, and the approximate size of a sort batch.
SORTED_AT_ONCE = 1 << 17
HASHED_AT_ONCE = 1 << 16
# Each split of a skewed key divides the number of minimizer candidates per window by this factor.
SPLIT_FACTOR = 12

_PIECES = "key long, data binary, doc_id long, first long, copies long"
_RUNS = "doc_id long, first long, end long"


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def compute_prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix of ``data``, starting with the empty prefix."""
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_hashes[1:])
    return prefix_hashes


class Suffixes:
    """The suffixes of a byte array, identified by start offset and compared on their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int, base: int = BASE):
        self.data, self.depth = data, depth
        self.powers = compute_powers(base, len(data))
        self.sums = compute_prefix_hashes(data, self.powers)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the hash-based longest common prefix length of each suffix pair, capped at ``depth``."""
        # Scale each side by the other's power to make the hashes independent of the start offsets.
        scale_a, scale_b = self.powers[b], self.powers[a]
        baseline = self.sums[a] * scale_a - self.sums[b] * scale_b
        lcp = np.full(len(a), self.depth)
        mismatches = np.flatnonzero(
            self.sums[a + self.depth] * scale_a - self.sums[b + self.depth] * scale_b
            != baseline
        )
        a, b, scale_a, scale_b, baseline = (
            values[mismatches] for values in (a, b, scale_a, scale_b, baseline)
        )
        match_length = np.zeros(len(mismatches), np.int64)
        for bit in reversed(
            range((self.depth - 1).bit_length() if len(mismatches) else 0)
        ):
            probe = np.minimum(match_length + (1 << bit), self.depth - 1)
            match_length = np.where(
                self.sums[a + probe] * scale_a - self.sums[b + probe] * scale_b
                == baseline,
                probe,
                match_length,
            )
        lcp[mismatches] = match_length
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``a`` sorts strictly before its counterpart in ``b``."""
        mismatch_offset = np.minimum(self.common_extension(a, b), self.depth - 1)
        return self.data[a + mismatch_offset] < self.data[b + mismatch_offset]

    def mergesort(
        self, order: np.ndarray, bucket_starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Sort each bucket ``order[start:start + size]`` in place with a bottom-up mergesort."""
        width = 1
        while (needs_merge := sizes > width).any():
            bucket_starts = bucket_starts[needs_merge]
            sizes = sizes[needs_merge]
            merge_counts = (sizes + width - 1) // (2 * width)
            midpoints = ranges(bucket_starts + width, merge_counts, 2 * width)
            ends = np.minimum(
                midpoints + width, np.repeat(bucket_starts + sizes, merge_counts)
            )
            overlap = self.precedes(order[midpoints], order[midpoints - 1])
            if overlap.any():
                self._merge(order, midpoints[overlap], ends[overlap], width)
            width *= 2

    def _merge(
        self, order: np.ndarray, midpoints: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Merge adjacent sorted runs, binary searching the left run for each right suffix's insertion point."""
        right_indices = ranges(midpoints, ends - midpoints)
        right_starts = np.repeat(midpoints, ends - midpoints)
        right_suffixes = order[right_indices]
        low = right_starts - width
        high = right_starts.copy()
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            is_before = self.precedes(right_suffixes[active], order[probe])
            high[active[is_before]] = probe[is_before]
            low[active[~is_before]] = probe[~is_before] + 1
        target_indices = low + right_indices - right_starts
        left_suffixes = order[ranges(midpoints - width, np.full(len(midpoints), width))]
        merged_indices = ranges(midpoints - width, ends - midpoints + width)
        order[
            np.delete(merged_indices, np.searchsorted(merged_indices, target_indices))
        ] = left_suffixes
        order[target_indices] = right_suffixes

    def compare_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare each suffix pair on its raw bytes, returning -1, 0 or 1."""
        windows = sliding_window_view(self.data, self.depth)
        signs = np.zeros(len(a), np.int16)
        step = max(1, VERIFIED_BYTES_AT_ONCE // self.depth)
        for start in range(0, len(a), step):
            left = a[start : start + step]
            right = b[start : start + step]
            mismatch_offset = (windows[left] != windows[right]).argmax(axis=1)
            signs[start : start + step] = (
                self.data[left + mismatch_offset].astype(np.int16)
                - self.data[right + mismatch_offset]
            )
        return np.sign(signs)

    def repeated(self, starts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return whether each suffix shares its first ``depth`` bytes with another suffix in its group.

        Group ids must be less than 2**24.
        """
        radix = group_ids.astype(np.uint64)
        for shift in range(min(RADIX_BYTES, self.depth)):
            radix = (radix << np.uint64(8)) | self.data[shift:][starts]
        radix_order = np.argsort(radix)
        order = starts[radix_order]
        radix = radix[radix_order]
        bucket_starts = run_starts(radix)
        sizes = np.diff(bucket_starts, append=len(order))
        self.mergesort(order, bucket_starts, sizes)

        pairs = np.flatnonzero(radix[1:] == radix[:-1])
        signs = self.compare_bytes(order[pairs], order[pairs + 1])
        if (signs > 0).any():
            # A hash collision left some buckets out of order; re-sort them by their raw bytes.
            for bucket in np.unique(
                np.searchsorted(bucket_starts, pairs[signs > 0], "right") - 1
            ):
                bucket_suffixes = order[
                    bucket_starts[bucket] : bucket_starts[bucket] + sizes[bucket]
                ]
                bucket_suffixes[:] = sorted(
                    bucket_suffixes,
                    key=lambda start: self.data[start : start + self.depth].tobytes(),
                )
            signs = self.compare_bytes(order[pairs], order[pairs + 1])
        is_repeated = np.zeros(len(self.data), bool)
        duplicate_pairs = pairs[signs == 0]
        is_repeated[order[duplicate_pairs]] = is_repeated[
            order[duplicate_pairs + 1]
        ] = True
        return is_repeated[starts]


class _TextChunker:
    """Splits text into chunks of windows that share a minimizer, chosen from ``choices`` substrings per window."""

    def __init__(self, length: int, choices: int):
        self.length, self.choices = length, choices
        self.powers = compute_powers(BASE, HASHED_AT_ONCE + length)
        self.falling_powers = self.powers[::-1].copy()
        self.places = np.arange(len(self.powers), dtype=np.uint64)
        self.place_mask = np.uint64((1 << len(self.powers).bit_length()) - 1)

    def cut(self, text: bytes) -> np.ndarray:
        """Return a ``(4, n_chunks)`` array of key, first window, end window (exclusive) and key occurrence count."""
        data = np.frombuffer(text, np.uint8)
        segment_size = HASHED_AT_ONCE + self.length - 1
        offsets = range(0, len(data) - self.length + 1, HASHED_AT_ONCE)
        segment_chunks = [
            self._cut_stretch(data[offset : offset + segment_size], offset)
            for offset in offsets
        ]
        return (
            np.concatenate(segment_chunks, axis=1)
            if segment_chunks
            else np.empty((4, 0), np.int64)
        )

    def _cut_stretch(self, data: np.ndarray, offset: int) -> np.ndarray:
        prefix_hashes = compute_prefix_hashes(data, self.powers)
        key_length = self.length - self.choices + 1
        hashes = prefix_hashes[key_length:] - prefix_hashes[:-key_length]
        hashes *= self.falling_powers[: len(hashes)]
        minimizers = (hashes & ~self.place_mask) | self.places[: len(hashes)]
        width = 1
        while width < self.choices:
            shift = min(width, self.choices - width)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            width = width + shift
        starts = run_starts(minimizers)
        keys = hashes[minimizers[starts] & self.place_mask].view(np.int64)
        # In periodic text the same key recurs every few bytes; merge those chunks, up to the normal chunk size.
        split_indices = np.flatnonzero(
            np.concatenate([[1], np.diff(keys) | np.diff(starts // self.choices)])
        )
        bounds = np.append(starts[split_indices], len(minimizers)) + offset
        return np.array(
            [
                keys[split_indices],
                bounds[:-1],
                bounds[1:],
                np.append(split_indices[1:], len(keys)) - split_indices,
            ]
        )

    def pieces(self, segments: Iterable[tuple[bytes, int, int, int]]) -> pa.RecordBatch:
        """Split ``(text, doc_id, offset, copies)`` segments into a record batch of chunks."""
        rows = [
            (key, text[start : end + self.length - 1], doc_id, offset + start, copies)
            for text, doc_id, offset, copies in segments
            for key, start, end, _ in self.cut(text).T.tolist()
        ]
        long_type = pa.int64()
        fields = pa.struct(
            {
                "key": long_type,
                "data": pa.binary(),
                "doc_id": long_type,
                "first": long_type,
                "copies": long_type,
            }
        )
        return pa.RecordBatch.from_struct_array(pa.array(rows, fields))


def drop_repeated_passages(docs_df: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and matches never cross document boundaries.
    Returns each ``doc_id`` with its UTF-8 size ``n_bytes``, the maximal removed ``spans`` (``start`` and ``end`` byte
    offsets), and the ``kept`` bytes, which may contain a partial character if a span splits one.

    Null texts are treated as empty, and texts are never truncated. Input rows are handled as in
    :func:`~wardlens.llm.corpus.get_document_texts`; empty input yields empty output.
    """
    if length < 1:
        raise ValueError("A passage has at least one byte")
    texts_df = get_document_texts(docs_df)
    choices = length - length // 3
    unique_by_key_df = materialize(
        _collect_runs_by_document(
            _find_unique_key_windows(texts_df, length, choices), "cleared"
        )
    )
    candidates_df = _build_candidate_chunks(
        texts_df.join(unique_by_key_df, "doc_id", "left"), length, choices
    )
    chunks_df, materialized_dfs = _split_skewed_keys(candidates_df, length, choices)
    unique_by_sort_df = materialize(
        _collect_runs_by_document(
            _find_unique_windows(chunks_df, length), "also_cleared"
        )
    )
    drop_materialized(*materialized_dfs)
    joined_df = texts_df.join(unique_by_key_df, "doc_id", "left").join(
        unique_by_sort_df, "doc_id", "left"
    )
    unique_runs = flatten(array_compact(array("cleared", "also_cleared")))
    return _remove_repeated_windows(
        joined_df.select("doc_id", "text", unique_runs.alias("cleared")), length
    )


def _collect_runs_by_document(runs_df: DataFrame, output_col: str) -> DataFrame:
    return (
        runs_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("first", "end")).alias(output_col))
    )


def _iter_candidate_runs(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[int, bytes, list[tuple[int, int]]]]:
    """Yield each document's id, its bytes, and the runs of windows not covered by ``cleared``."""
    starts, ends = (
        field.to_numpy().tolist() for field in batch["cleared"].flatten().flatten()
    )
    bounds = pairwise(
        lengths_to_offsets(
            pc.list_value_length(batch["cleared"]).fill_null(0).to_numpy()
        ).tolist()
    )
    for doc_id, text, (a, b) in zip(
        batch["doc_id"].to_pylist(), as_bytes(batch["text"]), bounds, strict=True
    ):
        gaps = zip(
            [0, *sorted(ends[a:b])],
            [*sorted(starts[a:b]), len(text) - length + 1],
            strict=True,
        )
        yield doc_id, text, [(start, end) for start, end in gaps if start < end]


def _find_unique_key_windows(
    texts_df: DataFrame, length: int, choices: int
) -> DataFrame:
    """Return the runs of windows whose key occurs exactly once in the corpus."""

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = _TextChunker(length, choices)
        for batch in split_batches(batches):
            doc_chunks = [chunker.cut(text) for text in as_bytes(batch["text"])]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [chunks.shape[1] for chunks in doc_chunks]
            )
            yield pa.record_batch(
                [doc_ids, *np.concatenate(doc_chunks, axis=1)],
                ["doc_id", "key", "first", "end", "n"],
            )

    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "first", "end")]
    keys_df = texts_df.mapInArrow(
        extract_keys, "doc_id long, key long, first long, end long, n long"
    )
    return (
        keys_df.groupBy("key")
        .agg(F.sum("n").alias("n"), *location_aggs)
        .where(col("n") == 1)
        .drop("key", "n")
    )


def _build_candidate_chunks(
    texts_df: DataFrame, length: int, choices: int
) -> DataFrame:
    """Build chunks from the windows not covered by ``cleared``."""

    def extract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = _TextChunker(length, choices)
        for batch in split_batches(batches):
            yield chunker.pieces(
                (text[start : end + length - 1], doc_id, start, 1)
                for doc_id, text, runs in _iter_candidate_runs(batch, length)
                for start, end in runs
            )

    return texts_df.mapInArrow(extract_chunks, _PIECES)


def _split_skewed_keys(
    chunks_df: DataFrame, length: int, choices: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Deduplicate chunks and split skewed keys, returning the chunks and the materialized intermediate tables.

    Equal windows are rechunked in the same pass, so they still share a key. Once ``choices`` reaches 1, the key
    hashes the whole window and can no longer be skewed.
    """
    unskewed_dfs, materialized_dfs = [], []
    while True:
        location_aggs = [F.min(name).alias(name) for name in ("doc_id", "first")]
        deduped_df = chunks_df.groupBy("key", "data").agg(
            *location_aggs, F.sum("copies").alias("copies")
        )
        deduped_df = materialize(
            deduped_df.withColumn("windows", octet_length("data") - length + 1)
        )
        skewed_keys_df = materialize(
            deduped_df.groupBy("key")
            .agg(F.sum("windows").alias("n"))
            .where(col("n") > SORTED_AT_ONCE)
        )
        materialized_dfs += [deduped_df, skewed_keys_df]
        if choices == 1 or skewed_keys_df.isEmpty():
            return (
                reduce(DataFrame.unionByName, unskewed_dfs, deduped_df),
                materialized_dfs,
            )
        unskewed_dfs.append(deduped_df.join(skewed_keys_df, "key", "anti"))
        choices = max(1, choices // SPLIT_FACTOR)
        chunks_df = _rechunk(
            deduped_df.join(skewed_keys_df, "key", "semi"), length, choices
        )


def _rechunk(chunks_df: DataFrame, length: int, choices: int) -> DataFrame:
    def split_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = _TextChunker(length, choices)
        for batch in batches:
            yield chunker.pieces(
                zip(*[column.to_pylist() for column in batch.columns], strict=True)
            )

    return chunks_df.select("data", "doc_id", "first", "copies").mapInArrow(
        split_chunks, _PIECES
    )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted chunks into batches of about ``SORTED_AT_ONCE`` windows, keeping each key in one batch."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        key_starts = run_starts(chunks["key"].to_numpy())
        split_indices = key_starts[
            run_starts(
                lengths_to_offsets(chunks["windows"].to_numpy())[key_starts]
                // SORTED_AT_ONCE
            )
        ]
        yield from (
            chunks.slice(start, end - start) for start, end in pairwise(split_indices)
        )
        pending = [chunks.slice(start) for start in split_indices[-1:]]
    yield from pending


def _find_unique_windows(chunks_df: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each key and return the runs of windows that occur exactly once."""

    def find_unique_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches):
            # Skip keys whose chunks are all duplicates, since they cannot contain a unique window.
            batch = batch.filter(
                pc.is_in(
                    batch["key"], batch["key"].filter(pc.equal(batch["copies"], 1))
                )
            )
            if not batch.num_rows:
                continue
            window_counts = batch["windows"].to_numpy()
            offsets = lengths_to_offsets(window_counts + length - 1)[:-1]
            starts = ranges(offsets, window_counts)
            group_ids = np.repeat(
                batch["key"].dictionary_encode().indices.to_numpy(), window_counts
            )
            suffixes = Suffixes(
                np.frombuffer(b"".join(as_bytes(batch["data"])), np.uint8), length
            )
            is_unique = ~suffixes.repeated(starts, group_ids) & np.repeat(
                batch["copies"].to_numpy() == 1, window_counts
            )
            unique_starts = starts[is_unique]
            chunk_indices = np.repeat(np.arange(batch.num_rows), window_counts)[
                is_unique
            ]
            run_indices = run_starts(
                unique_starts + chunk_indices - np.arange(len(unique_starts))
            )
            chunk_indices = chunk_indices[run_indices]
            start_positions = (
                batch["first"].to_numpy()[chunk_indices]
                + unique_starts[run_indices]
                - offsets[chunk_indices]
            )
            end_positions = start_positions + np.diff(
                run_indices, append=len(unique_starts)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(chunk_indices),
                    "first": start_positions,
                    "end": end_positions,
                }
            )

    return (
        chunks_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_unique_runs, _RUNS)
    )


def _remove_repeated_windows(texts_df: DataFrame, length: int) -> DataFrame:
    """Remove the bytes covered by any window that was not marked unique."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = pa.struct(
        {
            "doc_id": pa.int64(),
            "n_bytes": pa.int64(),
            "spans": pa.list_(span_type),
            "kept": pa.binary(),
        }
    )

    def remove_spans(doc_id: int, text: bytes, runs: list[tuple[int, int]]) -> tuple:
        spans = []
        for run_start, run_end in runs:
            span_start = (
                spans.pop()[0] if spans and spans[-1][1] >= run_start else run_start
            )
            spans.append((span_start, run_end + length - 1))
        retained_bytes = b"".join(
            text[prev_span[1] : next_span[0]]
            for prev_span, next_span in pairwise([(0, 0), *spans, (len(text), 0)])
        )
        return doc_id, len(text), spans, retained_bytes

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    [remove_spans(*doc) for doc in _iter_candidate_runs(batch, length)],
                    fields,
                )
            )

    return texts_df.mapInArrow(deduplicate_batches, from_arrow_type(fields))


def repeated_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus and summarize the removals.

    Returns counts and a digest per document. The retained bytes and removed spans are written to ``out_dir`` if
    provided.
    """
    docs_df = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    deduped_df = drop_repeated_passages(docs_df, length=200)
    if out_dir:
        deduped_df.write.parquet(f"{out_dir}/kept_passages.parquet")
        deduped_df = spark.read.parquet(f"{out_dir}/kept_passages.parquet")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
