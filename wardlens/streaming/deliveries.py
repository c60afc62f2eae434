"""Deduplication of redelivered records in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch, with no shuffle and no state."""

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), bool)
        mask[np.unique(keys.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    # Only the key is sent to Python. The result depends on the batch, so the optimizer must not move the filter.
    return df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null numeric key, regardless of how late duplicates arrive.

    Unlike a batch query, a streaming query shuffles all rows before dropping duplicates. Deduplicating
    locally first keeps a hot key from overloading the single task that holds its state.
    """
    return deduplicate_locally(stream, key).dropDuplicates([key])
