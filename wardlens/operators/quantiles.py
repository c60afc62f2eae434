"""Order statistics: medians, quartiles and box plot summaries.

Spark's exact ``percentile`` collects all of a group's distinct values in one task. The exact
operators here use value counts instead, and compute each quantile from distributed running totals.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    first,
    floor,
    inline_outer,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlens.functions.columns import quote
from wardlens.functions.numbers import is_outside
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import running_totals, assign_range_slices
from wardlens.operators.reshape import count_values

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# Floating-point tolerance, so that a value exactly on an IQR fence is not flagged as an outlier.
FENCE_SLACK = 1e-9
# A KLL sketch of this size has a normalized rank error below 1/2,500, with 99% confidence.
SKETCH_SIZE = 8192
# Number of intermediate merge groups, so that no single task has to merge every partition's sketch.
SKETCH_MERGERS = 256


def _quantile(probability: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile of value counts with running totals."""
    position = probability * (col("total_n") - 1)
    lower = F.min(when(col("running_n") > floor(position), col("value")))
    upper = F.min(when(col("running_n") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def describe_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics from each ``value`` and its count ``n``.

    Returns ``n``, ``zeros``, ``mean``, sample ``std``, min, max and quartiles per group.
    """
    value, n = col("value"), col("n")
    cumulative = running_totals(
        counts.withColumn("mass", value * n), by, ["value"], ["n", "mass"]
    )
    deviation = value - col("total_mass") / col("total_n")
    sum_of_squares = when(count("*") == 1, 0.0).otherwise(F.sum(n * deviation**2))
    return cumulative.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum(when(value == 0, n).otherwise(0)).alias("zeros"),
        (F.sum("mass") / F.sum(n)).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
        F.min("value").alias("min_value"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("value").alias("max_value"),
    )


def measure_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`describe_counts` statistics for each column (``measure``) with non-null values."""
    counts = count_values(df, columns, by, "double").withColumnRenamed(
        "column_name", "measure"
    )
    return describe_counts(counts, [*by, "measure"])


def with_fences(
    quartiles: DataFrame, multiplier: float = IQR_MULTIPLIER, slack: float = 0.0
) -> DataFrame:
    """Add ``low_fence`` and ``high_fence`` at ``multiplier * IQR + slack`` below ``q1`` and above ``q3``."""
    margin = multiplier * (col("q3") - col("q1")) + slack
    return quartiles.withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``n``, ``mean``, ``std``, quartiles, whiskers and outlier count.

    The whiskers end at the furthest values within 1.5 interquartile ranges of the box. Rows with
    a null value or key are dropped; ``by`` must not be empty.
    """
    values = df.select(*by, col(column).cast("double").alias("value")).dropna()
    counts = assign_range_slices(
        values.groupBy(*by, "value").agg(count("*").alias("n")), by, ["value"]
    )
    group_stats = with_fences(describe_counts(counts, by), slack=FENCE_SLACK)
    group_stats = group_stats.withColumn(
        "box", struct("n", "mean", "std", *QUARTILES, "low_fence", "high_fence")
    )
    value = col("value")
    is_outlier = is_outside(value, col("low_fence"), col("high_fence"))
    return (
        lookup_join(counts.withColumnRenamed("n", "copies"), group_stats, by, "box")
        .select(*by, "value", "copies", "box.*")
        .groupBy(*by)
        .agg(
            *[first(name).alias(name) for name in ("n", "mean", "std", *QUARTILES)],
            F.min(when(~is_outlier, value)).alias("whisker_low"),
            F.max(when(~is_outlier, value)).alias("whisker_high"),
            F.sum(when(is_outlier, col("copies")).otherwise(0)).alias("outliers"),
        )
    )


def box_outliers(
    df: DataFrame, by: Sequence[str], group_stats: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``value`` is outside their group's :func:`box_stats` whiskers, with their ``side``.

    Pass each group's precomputed ``n``, ``q1`` and ``q3`` as ``group_stats`` to avoid an extra scan.
    """
    non_null_df = df.dropna(subset=[*by, "value"])
    value = col("value")
    if group_stats is None:
        group_stats = describe_counts(
            non_null_df.groupBy(*by, "value").agg(count("*").alias("n")), by
        )
    fences = with_fences(group_stats, slack=FENCE_SLACK).withColumn(
        "box", struct("low_fence", "high_fence")
    )
    side = when(value < col("box.low_fence"), "low").when(
        value > col("box.high_fence"), "high"
    )
    return (
        lookup_join(non_null_df, fences, by, "box")
        .select(*df.columns, side.alias("side"))
        .filter(col("side").isNotNull())
    )


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``_merger``, the intermediate sketch merge group derived from the row's partition ID."""
    return df.withColumn("_merger", spark_partition_id() % SKETCH_MERGERS)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Iterable[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate ``quantiles`` and exact ``n``, min and max for each non-empty ``measure`` in one pass."""
    numeric_columns = {name: col(quote(name)).cast("double") for name in columns}
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(column).alias("n"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            kll_sketch_agg_double(column, SKETCH_SIZE).alias("sketch"),
        )
        for name, column in numeric_columns.items()
    ]
    grouped = with_merge_group(df.select(*by, *map(quote, columns))).groupBy(
        *by, "_merger"
    )
    merged = (
        grouped.agg(array(*summaries).alias("summaries"))
        .select(*by, inline_outer("summaries"))
        .filter(col("n") > 0)
        .groupBy(*by, "measure")
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(list(probabilities)))
    return merged.withColumn("quantiles", quantiles).drop("sketch")


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` as separate columns using :func:`approx_quantiles`."""
    quartiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    quantiles_df = approx_quantiles(df, columns, QUARTILES.values(), by)
    return quantiles_df.select(
        *by, "measure", "n", "min_value", *quartiles, "max_value"
    )
