"""Size-checked collect and broadcast helpers for fitted state, settings and lookup tables."""

import pickle
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 100_000


class TooManyRowsError(ValueError):
    """Raised when a table that must be small exceeds its row limit."""


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python task to evaluate."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising if there are more than ``limit`` rather than truncating or exhausting driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {description}")
    return rows


def localize_if_small(df: DataFrame) -> DataFrame | None:
    """Return a narrow table as a local relation that is safe to broadcast, or ``None`` if it has too many rows."""
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= BROADCAST_ROWS
        else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow table for a broadcast join if it is small; otherwise return it unchanged for a shuffle join."""
    local_df = localize_if_small(df)
    return df if local_df is None else broadcast(local_df)


class PortableBroadcast:
    """A broadcast of this package's objects that executors can deserialize without the package installed.

    A plain broadcast pickles classes by reference, so the value is serialized with cloudpickle and broadcast as bytes.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def open(self):
        """Deserialize and return the value. Call once per task."""
        return pickle.loads(self._pickled.value)
