"""Shared operator utilities: null and duplicate handling, and array helpers for batches of text."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
)

# Kernels need tens of bytes of working memory per byte of text in a batch.
BATCH_BYTES = 1 << 20
# Word counts are pre-aggregated per batch before the shuffle, which is more effective with larger batches.
COUNTING_BATCH_BYTES = 4 << 20


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept.
    Uniqueness is checked first to avoid shuffling a table that has no duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.agg(count("doc_id") == count_distinct("doc_id")).first()[0]:
        return docs
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        desc("row.text"), to_json("row")
    )
    rows = docs.select(struct("*").alias("row"))
    return (
        rows.withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings, and apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, or an empty string if it is null."""
    return coalesce(text, lit(""))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned by the CRC-32 of its id string modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``batch_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
                // batch_bytes
            )
            for start, end in pairwise([*run_starts(slice_ids), batch.num_rows]):
                yield batch.slice(start, end - start)
    release_unused_memory()


def release_unused_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers across tasks, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a ``bytes`` object, treating null as empty."""
    return strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given ``starts``, ``lengths`` and ``step`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )
