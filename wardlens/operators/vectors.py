"""Numeric vectors stored as ``array<double>`` columns, which tasks can view as NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array

from wardlens.functions.columns import exclude_from_codegen


def pack(columns: Iterable[Column]) -> Column:
    """Combine any number of numeric expressions into one array of doubles."""
    return array(
        *exclude_from_codegen(column.cast("double") for column in columns)
    ).cast("array<double>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def group_indices_by_key(keys: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Return each distinct integer key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    distinct, offsets = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, offsets)[1:], strict=True)


def group_rows_by_key(
    rows: pa.Table | pa.RecordBatch, key: str
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """Yield each distinct value of an integer key column with its matching rows."""
    for value, indices in group_indices_by_key(rows[key].to_numpy()):
        yield value, rows if len(indices) == len(rows) else rows.take(indices)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
