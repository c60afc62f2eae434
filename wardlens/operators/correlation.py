"""Pearson correlations over pairwise-complete observations, and statistics derived from them.

In this module, a correlation *matrix* is a long-format table of ``var_a``, ``var_b``, ``n`` and ``r`` with one row
per pair. ``r`` is null if either variable is constant, which includes pairs with fewer than two observations.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from wardlens.functions.columns import quote
from wardlens.functions.numbers import clamp, round_significant, snap_to_zero
from wardlens.operators.ordering import top_rows
from wardlens.operators.reshape import aggregate_cells, count_values, stack_rows
from wardlens.operators.vectors import as_matrix, pack
from wardlens.sources.small import create_local_df

STRONG_R = 0.5
REDUNDANT_R = 0.95
HEATMAP_VARIABLES = 30


class _Moments(NamedTuple):
    """Pairwise moments as square arrays. Entry ``[a, b]`` describes ``a`` over the rows with both ``a`` and ``b``."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Self:
        """Compute the moments of a 2D array, treating NaN as missing."""
        present = ~np.isnan(rows)
        # Variables with no missing values all select the same rows, so they share the first mask.
        has_missing = ~present.all(axis=0)
        masks = np.column_stack([np.ones(len(rows), bool), present[:, has_missing]])
        mask_indices = np.cumsum(has_missing) * has_missing

        def sum_per_pair(values: np.ndarray) -> np.ndarray:
            return (values.T @ masks.astype(float))[:, mask_indices]

        minima, maxima = [], []
        for mask in masks.T:
            selected = rows[mask]
            minima.append(np.fmin.reduce(selected, initial=np.inf))
            maxima.append(np.fmax.reduce(selected, initial=-np.inf))

        # Shift by the median to keep sums of squares numerically stable with large offsets and extreme outliers.
        shift = np.array(
            [
                np.median(x[valid]) if valid.any() else 0.0
                for x, valid in zip(rows.T, present.T, strict=True)
            ]
        )
        shifted = np.where(present, rows - shift, 0.0)
        n = sum_per_pair(present.astype(float))
        sums = sum_per_pair(shifted)
        shifted_mean = sums / np.maximum(n, 1)
        return cls(
            n=n,
            mean=shift[:, None] + shifted_mean,
            squares=sum_per_pair(shifted**2) - sums * shifted_mean,
            products=shifted.T @ shifted - sums * shifted_mean.T,
            low=np.column_stack(minima)[:, mask_indices],
            high=np.column_stack(maxima)[:, mask_indices],
        )

    def merge(self, other: Self) -> Self:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        return type(self)(
            n,
            np.where(self.n > 0, self.mean + delta * other_weight, other.mean),
            self.squares + other.squares + delta**2 * self.n * other_weight,
            self.products + other.products + delta * delta.T * self.n * other_weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


_PER_VARIABLE_STATS = ("mean", "squares", "low", "high")
_PARTIAL_MOMENTS_SCHEMA = "a bigint, b bigint, n bigint, products double, " + ", ".join(
    f"{name}_{side} double" for name in _PER_VARIABLE_STATS for side in "ab"
)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the moments of one partition, emitting one row per pair of array indices."""
    batch_moments = (
        _Moments.of(as_matrix(batch[0])) for batch in batches if batch.num_rows
    )
    if first := next(batch_moments, None):
        total = reduce(_Moments.merge, batch_moments, first)
        a, b = np.triu_indices(len(total.n))
        columns = {
            "a": a,
            "b": b,
            "n": total.n[a, b].astype(np.int64),
            "products": total.products[a, b],
        }
        for name in _PER_VARIABLE_STATS:
            columns |= {
                f"{name}_a": getattr(total, name)[a, b],
                f"{name}_b": getattr(total, name)[b, a],
            }
        yield pa.record_batch(columns)


def correlation_from_sums(
    products: Column, squares_a: Column, squares_b: Column
) -> Column:
    """Compute Pearson's r from centered sums of products and squares."""
    return snap_to_zero(
        clamp(try_divide(products, sqrt(squares_a) * sqrt(squares_b)), -1, 1)
    )


def vector_correlations(df: DataFrame, vector_col: Column | str) -> DataFrame:
    """Compute ``n`` and ``r`` for all index pairs ``a <= b`` of an array column in a single pass.

    Each task reduces its rows to one summary per pair with a few matrix products, so the shuffle
    does not grow with the number of rows.
    """
    partials_df = df.select(vector_col).mapInArrow(
        _partial_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    n = col("n")
    pair_window = Window.partitionBy("a", "b")
    offsets = {
        name: mean
        - try_divide(F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window))
        for name, mean in {"offset_a": col("mean_a"), "offset_b": col("mean_b")}.items()
    }
    r = correlation_from_sums(
        F.sum(col("products") + n * col("offset_a") * col("offset_b")),
        F.sum(col("squares_a") + n * col("offset_a") * col("offset_a")),
        F.sum(col("squares_b") + n * col("offset_b") * col("offset_b")),
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    return (
        partials_df.withColumns(offsets)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), when(both_vary, r).alias("r"))
    )


def build_named_matrix(correlations_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a complete correlation matrix from ``n`` and ``r`` per index pair ``a < b``; missing pairs get ``n = 0``."""
    names = lit(list(columns)).cast("array<string>")
    a = col("a").cast("int")
    b = col("b").cast("int")
    return (
        correlations_df.sparkSession.range(len(columns) ** 2, numPartitions=1)
        .select(
            floor(col("id") / len(columns)).alias("a"),
            (col("id") % len(columns)).alias("b"),
        )
        .filter(a < b)
        .join(correlations_df, ["a", "b"], "left")
        .select(
            names[a].alias("var_a"),
            names[b].alias("var_b"),
            coalesce("n", lit(0)).alias("n"),
            "r",
        )
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix for all column pairs. ``var_a`` is the one listed first in ``columns``."""
    return build_named_matrix(
        vector_correlations(df, pack(col(quote(name)) for name in columns)), columns
    )


def pair_regressions(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``r`` and the least-squares ``slope`` and ``intercept`` per group for a few ``(x, y)`` pairs."""
    projections = [
        {"pair": pair_index, "x": col(x).cast("double"), "y": col(y).cast("double")}
        for pair_index, (x, y) in enumerate(pairs)
    ]
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    slope = when(x_varies, try_divide(covar_pop("x", "y"), var_pop("x")))
    r = when(
        x_varies & y_varies,
        correlation_from_sums(covar_pop("x", "y"), var_pop("x"), var_pop("y")),
    )
    regressions_df = (
        stack_rows(df, projections, by)
        .dropna()
        .groupBy(*by, "pair")
        .agg(
            count("*").alias("n"),
            r.alias("r"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(avg("y") - slope * avg("x")).alias("intercept"),
        )
    )
    names = {
        axis: lit([pair[i] for pair in pairs])[col("pair")]
        for i, axis in enumerate("xy")
    }
    return regressions_df.withColumns(names).drop("pair")


def strong_pairs(matrices_df: DataFrame, threshold: float = STRONG_R) -> DataFrame:
    """Return the pairs with ``|r| >= threshold``, adding a ``strength_rank`` within each ``method``.

    ``|r|`` is rounded to nine decimal places so that floating-point noise does not affect filtering or ranking.
    """
    abs_r = F.round(F.abs("r"), 9)
    rank_window = Window.partitionBy("method").orderBy(abs_r.desc(), "var_a", "var_b")
    return matrices_df.filter(abs_r >= threshold).withColumn(
        "strength_rank", row_number().over(rank_window)
    )


def top_variance_columns(
    df: DataFrame, columns: Sequence[str], k: int = HEATMAP_VARIABLES
) -> list[str]:
    """Return the top ``k`` columns by descending sample variance, with ties broken by name and null variances last."""
    variances_df = aggregate_cells(
        df,
        columns,
        {"variance": round_significant(var_samp("value"), 10)},
        as_type="double",
    )
    names_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    top_df = top_rows(
        names_df.join(variances_df, "column_name", "left"),
        [],
        [desc_nulls_last("variance"), "column_name"],
        k,
    )
    return [
        row.column_name for row in sorted(top_df.collect(), key=lambda row: row.rank)
    ]


def matrix_blocks(
    matrix_df: DataFrame, blocks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the correlation submatrix for each named ``block`` of variables.

    ``rank_a`` and ``rank_b`` are the variables' 1-based positions in the block, with ``rank_a < rank_b``.
    """
    pairs = [
        (block, a, b, rank_a, rank_b)
        for block, names in blocks.items()
        for (rank_a, a), (rank_b, b) in itertools.combinations(enumerate(names, 1), 2)
    ]
    pairs_df = create_local_df(
        matrix_df.sparkSession,
        pairs,
        "block string, var_a string, var_b string, rank_a int, rank_b int",
    )
    join_keys = {
        "_first": least("var_a", "var_b"),
        "_second": greatest("var_a", "var_b"),
    }
    correlations_df = matrix_df.withColumns(join_keys).drop("var_a", "var_b")
    return (
        pairs_df.withColumns(join_keys)
        .join(correlations_df, list(join_keys))
        .drop(*join_keys)
    )


def prune_correlated(
    df: DataFrame, columns: Sequence[str], threshold: float = REDUNDANT_R
) -> DataFrame:
    """Return ``distinct_values`` and a ``verdict`` (``constant``, ``correlated`` or ``kept``) for each ``variable``.

    For each pair with ``|r| > threshold``, the variable with fewer distinct values (the earlier one on a tie) is
    marked as correlated, regardless of other pairs. ``max_abs_r`` is the highest ``|r|`` among the pairs that mark it.
    """
    cardinality_df = (
        count_values(df, columns, as_type="double")
        .groupBy(col("column_name").alias("variable"))
        .count()
    )
    distinct_counts = dict.fromkeys(columns, 0) | dict(cardinality_df.collect())
    variables_df = create_local_df(
        df.sparkSession,
        distinct_counts.items(),
        "variable string, distinct_values bigint",
    )
    lower_cardinality_var = when(
        col("distinct_a") <= col("distinct_b"), col("var_a")
    ).otherwise(col("var_b"))
    redundant_df = (
        pearson_matrix(df, columns)
        .filter(F.abs("r") > threshold)
        .join(variables_df.toDF("var_a", "distinct_a"), "var_a")
        .join(variables_df.toDF("var_b", "distinct_b"), "var_b")
        .groupBy(lower_cardinality_var.alias("variable"))
        .agg(F.max(F.abs("r")).alias("max_abs_r"))
    )
    verdict = when(col("distinct_values") <= 1, "constant").when(
        col("max_abs_r").isNull(), "kept"
    )
    return variables_df.join(redundant_df, "variable", "left").select(
        "variable",
        "distinct_values",
        verdict.otherwise("correlated").alias("verdict"),
        "max_abs_r",
    )
