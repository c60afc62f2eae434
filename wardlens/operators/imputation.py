"""Impute missing values with a column's mode, its median or a constant, and log each imputation."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wardlens.functions.columns import quote
from wardlens.functions.flags import is_blank
from wardlens.functions.numbers import parse_decimal
from wardlens.operators.quantiles import measure_stats
from wardlens.operators.reshape import count_values
from wardlens.sources.scratch import materialize
from wardlens.sources.small import create_local_df

# Placeholder level for a missing category.
UNKNOWN = "Unknown"
# The mode is considered reliable only when the column's null fraction is below this threshold.
MODE_MISSING_THRESHOLD = 0.2


class ColumnImputation(NamedTuple):
    """Imputation plan for one column: the method, the number of nulls ``filled`` and the fill value."""

    column_name: str
    method: str
    filled: int
    fill_value: str | None


def mode_by_group(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ``mode`` (smallest on ties) and number of ``levels`` from ``value`` and its count ``n``."""
    mode = F.min(struct(-col("n"), "value"))["value"]
    return counts_df.groupBy(*by).agg(mode.alias("mode"), count("*").alias("levels"))


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the most frequent value of each string column, omitting columns with no values."""
    return dict(
        mode_by_group(count_values(df, columns), ["column_name"])
        .select("column_name", "mode")
        .collect()
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the total row count and each column's null count."""
    row_count, *non_null_counts = df.agg(
        count("*"), *[count(quote(name)) for name in columns]
    ).first()
    return row_count, {
        name: row_count - n for name, n in zip(columns, non_null_counts, strict=True)
    }


def fit_imputations(
    df: DataFrame,
    mode: Sequence[str] = (),
    gated_mode: Sequence[str] = (),
    constant: Sequence[str] = (),
    knn: Sequence[str] = (),
    missing_threshold: float = MODE_MISSING_THRESHOLD,
    constant_value: str = UNKNOWN,
) -> list[ColumnImputation]:
    """Plan the imputation for each listed column that has nulls and can be imputed.

    ``gated_mode`` columns are imputed with their mode only if their null fraction is strictly below
    ``missing_threshold``. ``knn`` columns have no single fill value and are included only for the log.
    """
    row_count, null_counts = count_nulls(df, [*knn, *mode, *gated_mode, *constant])
    modes = compute_modes(df, [*mode, *gated_mode])
    plans = [
        ColumnImputation(name, "knn", null_counts[name], None)
        for name in knn
        if null_counts[name] < row_count
    ]
    plans += [
        ColumnImputation(name, "mode", null_counts[name], modes[name])
        for name in mode
        if name in modes
    ]
    plans += [
        ColumnImputation(name, "gated_mode", null_counts[name], modes[name])
        for name in gated_mode
        if name in modes and null_counts[name] / row_count < missing_threshold
    ]
    plans += [
        ColumnImputation(name, "constant", null_counts[name], constant_value)
        for name in constant
    ]
    return [plan for plan in plans if plan.filled]


def apply_imputations(df: DataFrame, plans: Iterable[ColumnImputation]) -> DataFrame:
    """Replace nulls with each column's fill value, leaving non-null values unchanged."""
    return df.withColumns(
        {
            plan.column_name: coalesce(quote(plan.column_name), lit(plan.fill_value))
            for plan in plans
            if plan.fill_value is not None
        }
    )


def build_imputation_log(
    spark: SparkSession, plans: Iterable[ColumnImputation]
) -> DataFrame:
    """Return the imputation plans as a DataFrame."""
    return create_local_df(
        spark,
        plans,
        "column_name string, method string, filled bigint, fill_value string",
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact interpolated median, or 0 if it has no values."""
    return dict.fromkeys(columns, 0.0) | dict(
        measure_stats(df, columns).select("measure", "median").collect()
    )


def median_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the columns to doubles and fill nulls with the medians from :func:`compute_medians`."""
    return df.withColumns(
        {
            name: coalesce(name, lit(median))
            for name, median in compute_medians(df, columns).items()
        }
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Coerce columns of any type to doubles, imputing the median for values that are not finite decimals.

    If ``count_as`` is set, add a column of that name with the number of imputed values in each row.
    """
    parsed_df = df.withColumns(
        {name: parse_decimal(col(name).cast("string")) for name in columns}
    )
    if count_as:
        parsed_df = parsed_df.withColumn(
            count_as, sum(col(name).isNull().cast("int") for name in columns)
        )
    return median_impute(materialize(parsed_df), columns)


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and missing-value placeholders with null."""
    return df.withColumns({name: when(~is_blank(name), col(name)) for name in columns})
