"""Shuffle one small record per word of the corpus without the overhead of one Spark row per word.

Each record belongs to a *bucket* (the ``cell`` column), a subset of the keys small enough to fit in a task's
memory. A task serializes its records for a bucket into a single row, a *block*, with one compressed column per
field. ``groupBy("cell")`` then co-locates each bucket's blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wardlens.llm.corpus import run_starts, count_text_bytes
from wardlens.session import get_shuffle_partitions

# Target input text size per bucket, which yields about 600,000 records.
CELL_TEXT_BYTES = 4 << 20
# Maximum buckets a task writes to. Beyond this, blocks are too small for batching to pay off.
FAN_OUT = 1024
RELAY_BYTES = 4 << 20

Records = dict[str, np.ndarray]


class RecordSchema:
    """Field names and NumPy dtypes of a record type."""

    def __init__(self, **types: type):
        self.types = types
        self.schema = ", ".join(["cell long", *[f"{name} binary" for name in types]])

    def pack(self, bucketed_records: Iterable[tuple[int, Records]]) -> pa.RecordBatch:
        """Serialize each ``(bucket_id, records)`` pair into one compressed block."""
        compress = zstandard.ZstdCompressor(level=1).compress
        bucket_ids = []
        columns = {name: [] for name in self.types}
        for bucket_id, records in bucketed_records:
            bucket_ids.append(bucket_id)
            for name, dtype in self.types.items():
                columns[name].append(
                    compress(records[name].astype(dtype, copy=False).tobytes())
                )
        packed = {
            name: pa.array(values, pa.binary()) for name, values in columns.items()
        }
        return pa.record_batch({"cell": pa.array(bucket_ids, pa.int64()), **packed})

    def deal(self, records: Records, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Partition records by bucket id and return one block per non-empty bucket."""
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))),
            kind="stable",
        )
        bucket_ids, sorted_records = bucket_ids[order], {
            name: records[name][order] for name in self.types
        }
        return self.pack(
            (
                int(bucket_ids[start]),
                {name: values[start:end] for name, values in sorted_records.items()},
            )
            for start, end in pairwise([*run_starts(bucket_ids), len(bucket_ids)])
        )

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> Records:
        """Deserialize and concatenate all blocks, skipping rows of other schemas (whose fields are null)."""
        decompress = zstandard.ZstdDecompressor().decompress
        return {
            name: np.frombuffer(
                b"".join(map(decompress, blocks[name].drop_null().to_pylist())), dtype
            )
            for name, dtype in self.types.items()
        }


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate the number of buckets needed to hold one record per word of the documents."""
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(count_text_bytes(docs) / CELL_TEXT_BYTES),
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records of one schema to one of ``cells`` buckets.

    ``combine`` pre-aggregates records with the same key at every stage, which limits skew from hot keys.
    With more than ``FAN_OUT`` buckets, records are routed to successively narrower bucket ranges, one shuffle each.
    """

    layout: RecordSchema
    cell_of: Callable[[Records], np.ndarray]
    cells: int
    combine: Callable[[Records], Records] = dict

    def send(
        self,
        df: DataFrame,
        map_func: Callable[[Iterable[pa.RecordBatch]], Iterator[Records]],
    ) -> DataFrame:
        """Apply ``map_func`` to the batches of ``df`` and return the resulting records as blocks keyed by bucket."""
        return self.relayed(
            df.mapInArrow(
                lambda batches: map(self.dispatch, map_func(batches)),
                self.layout.schema,
            )
        )

    def dispatch(self, records: Records) -> pa.RecordBatch:
        """Build first-stage blocks inside a task. The resulting DataFrame must be passed to :meth:`relayed`."""
        return self._deal(records, self._strides()[0])

    def relayed(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and repack the output of :meth:`dispatch` until each block belongs to a single bucket."""
        for stride in self._strides()[1:]:
            rebalanced = blocks.hint("rebalance", "cell").sortWithinPartitions("cell")
            blocks = rebalanced.mapInArrow(
                partial(self._repack, stride), self.layout.schema
            )
        return blocks

    def _strides(self) -> list[int]:
        """Return the number of buckets that share a shuffle key at each stage."""
        strides = [1]
        while strides[0] * FAN_OUT < self.cells:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def _deal(self, records: Records, stride: int) -> pa.RecordBatch:
        combined = self.combine(records)
        return self.layout.deal(combined, self.cell_of(combined) // stride)

    def _repack(
        self, stride: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * RELAY_BYTES // max(batch.nbytes, 1)
            )
            for start in range(0, batch.num_rows, rows_per_slice):
                yield self._deal(
                    self.layout.unpack(batch.slice(start, rows_per_slice)), stride
                )


def make_hash_partitioner(
    field: str, n_buckets: int
) -> Callable[[Records], np.ndarray]:
    """Return a partitioner that hashes an integer field, so even patterned values spread evenly across buckets."""
    return lambda records: (
        pd.util.hash_array(records[field]) % np.uint64(n_buckets)
    ).astype(np.int64)
