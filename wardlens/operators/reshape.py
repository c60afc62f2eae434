"""Reshape DataFrames from wide to long format."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from wardlens.functions.columns import quote

# Maximum columns aggregated per scan. Wider scans lose vectorised reads and whole-stage codegen,
# and scanning a columnar source in column batches does not read any data twice.
COLUMNS_PER_SCAN = 24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _unpivot_cells(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str], as_type: str
) -> DataFrame:
    values = array(*[col(quote(name)).cast(as_type) for name in columns]).cast(
        f"array<{as_type}>"
    )
    exploded = df.select(*map(quote, ids), posexplode(values).alias("_at", "value"))
    return exploded.filter(col("value").isNotNull())


def _column_name(columns: Sequence[str]) -> Column:
    return lit(list(columns)).cast("array<string>")[col("_at")]


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into one row of ``ids``, ``measure`` and ``value`` per non-null value."""
    return _unpivot_cells(df, columns, ids, "double").select(
        *ids, _column_name(columns).alias("measure"), "value"
    )


def aggregate_cells(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
    by: Sequence[str] = (),
    as_type: str = "string",
) -> DataFrame:
    """Aggregate each column's non-null values, which the aggregates reference as ``value``.

    Returns ``by``, ``column_name`` and the aggregates. ``by`` may include ``value`` itself.
    """
    ids = [name for name in by if name != "value"]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return union_all(
        _unpivot_cells(df, column_batch, ids, as_type)
        .groupBy("_at", *by)
        .agg(*agg_exprs)
        .select(*by, _column_name(column_batch).alias("column_name"), *aggregates)
        for column_batch in list(itertools.batched(columns, COLUMNS_PER_SCAN)) or [()]
    )


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str = "string",
) -> DataFrame:
    """Return each column's non-null value counts as ``by``, ``column_name``, ``value`` and ``n``."""
    counts = aggregate_cells(df, columns, {"n": count("*")}, [*by, "value"], as_type)
    return counts.select(*by, "column_name", "value", "n")


def stack_rows(
    df: DataFrame, rows: Iterable[Mapping[str, object]], ids: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per mapping of column names to expressions or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return df.select(*ids, inline(array(*structs)))


def paired_timepoints(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    timepoints: tuple[str, str],
    ids: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each pair into two rows of ``measure``, ``timepoint`` and ``value`` if both readings are non-null."""
    rows = [
        {
            "measure": measure,
            "timepoint": timepoint,
            "value": when(col(paired_column).isNotNull(), col(column)),
        }
        for measure, columns in pairs.items()
        for timepoint, column, paired_column in zip(
            timepoints, columns, reversed(columns), strict=True
        )
    ]
    return stack_rows(df, rows, ids).filter(col("value").isNotNull())
