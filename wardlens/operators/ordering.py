"""Running totals and row numbers over groups of any size.

A window function sorts a whole group in one task. To avoid that, rows are range-partitioned into
*slices* small enough for one task. The window runs within each slice, and adding the totals of the
group's preceding slices gives the exact result, even if a single group contains every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from wardlens.session import get_shuffle_partitions
from wardlens.sources.scratch import checkpoint, materialize_with_size

SLICE = "_slice"
# Tables whose materialized size is at most this many bytes use a single slice.
SLICE_BYTES = 2 << 20
# Slices are hash-partitioned across tasks, so an even distribution needs several slices per task.
SLICES_PER_TASK = 4

_SINGLE_SLICE = {"slices": 1}

type Order = Sequence[Column | str]


def slice_count(df: DataFrame) -> int:
    """Return the number of slices to use for a large table."""
    return SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def mark_single_slice(df: DataFrame) -> DataFrame:
    """Mark the table as a single slice. Use when every group is known to fit in one task."""
    return df.select("*", lit(0).alias(SLICE, metadata=_SINGLE_SLICE))


def assign_range_slices(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Materialize the table and add a slice id that is non-decreasing in each group's sort order."""
    materialized_df, size_bytes = materialize_with_size(df)
    if size_bytes <= SLICE_BYTES:
        return mark_single_slice(materialized_df)
    # Range boundaries are sampled, so checkpoint to ensure every consumer sees the same ones.
    return checkpoint(
        materialized_df.repartitionByRange(slice_count(df), *by, *order_by).withColumn(
            SLICE, spark_partition_id()
        )
    )


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<m>`` and the group total ``total_<m>`` for each measure.

    ``order_by`` must uniquely order the rows within a group. A table that already has the ``SLICE``
    column is not sliced again.
    """
    sliced_df = df if SLICE in df.columns else assign_range_slices(df, by, order_by)
    group_window = Window.partitionBy(*by)

    def sum_over(prefix: str, window: WindowSpec) -> list[Column]:
        return [F.sum(name).over(window).alias(f"{prefix}_{name}") for name in measures]

    def make_cumulative(window: WindowSpec) -> WindowSpec:
        return window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    if sliced_df.schema[SLICE].metadata == _SINGLE_SLICE:
        return sliced_df.drop(SLICE).select(
            "*",
            *sum_over("running", make_cumulative(group_window)),
            *sum_over("total", group_window),
        )

    partition_key = struct(*by, SLICE).alias("_part")
    preceding_slices = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*by, SLICE)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            partition_key,
            *sum_over("_before", preceding_slices),
            *sum_over("total", group_window),
        )
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + coalesce(f"_before_{name}", lit(0))
        for name in measures
    }
    return (
        sliced_df.select("*", partition_key)
        .select("*", *sum_over("running", make_cumulative(Window.partitionBy("_part"))))
        .join(offsets_df, "_part")
        .withColumns(running_cols)
        .drop("_part", SLICE, *[f"_before_{name}" for name in measures])
    )


def row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Order, measures: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ``position`` and the ``group_size``, plus running totals for any ``measures``."""
    totals_df = running_totals(
        df.withColumn("_row", lit(1)), by, order_by, ["_row", *measures]
    )
    return totals_df.withColumnsRenamed(
        {"running__row": "position", "total__row": "group_size"}
    ).drop("_row")


def top_rows(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits every group to ``k`` rows per task before the shuffle, so skewed groups stay small.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return top_rows(df, key, [desc(name) for name in order_by], 1, "_age").drop("_age")


def with_lagged_columns(
    df: DataFrame, by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the previous row's ``columns`` as ``previous_<name>``, dropping the first row of each group."""
    numbered_df = row_numbers(df, by, order_by).drop("group_size")
    lagged_df = numbered_df.select(
        *by,
        (col("position") + 1).alias("position"),
        *[col(name).alias(f"previous_{name}") for name in columns],
    )
    return numbered_df.join(lagged_df, [*by, "position"]).drop("position")
