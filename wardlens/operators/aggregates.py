"""Aggregations for charts: counts, rates, cross-tabulations and histograms."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    floor,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    struct,
    trunc,
    when,
)

from wardlens.functions.dates import year_month
from wardlens.functions.flags import is_yes, yes_indicators, yes_no_label
from wardlens.functions.numbers import percent
from wardlens.operators.encoding import sanitize_column_names
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import row_numbers, top_rows
from wardlens.operators.reshape import count_values, stack_rows
from wardlens.sources.scratch import checkpoint
from wardlens.sources.small import collect_at_most

MAX_PIVOT_COLUMNS = 10_000


def compute_predicate_rates(
    df: DataFrame, predicates: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``matching`` and non-matching (``others``) counts and ``matching_pct`` for each ``condition``."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("_rows"),
        *[count_if(predicate).alias(name) for name, predicate in predicates.items()],
    )
    return counts_df.unpivot(
        [*by, "_rows"], list(predicates), "condition", "matching"
    ).select(
        *by,
        "condition",
        "matching",
        (col("_rows") - col("matching")).alias("others"),
        percent("matching", "_rows").alias("matching_pct"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null value's count ``n``, ``share_pct`` of its column and ``value_rank`` (1 is most frequent)."""
    return rank_value_counts(count_values(df, columns, by), by)


def rank_value_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`value_counts` from pre-aggregated counts ``n`` per ``column_name`` and ``value``."""
    ranked_df = row_numbers(
        counts_df, [*by, "column_name"], [desc("n"), "value"], ["n"]
    )
    return ranked_df.select(
        *by,
        "column_name",
        "value",
        "n",
        percent("n", "total_n").alias("share_pct"),
        col("position").cast("int").alias("value_rank"),
    )


def top_values(df: DataFrame, column: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent values with ``n``, ``rank`` and the number of ``distinct_values``.

    Ties go to the smaller value.
    """
    return top_counts(checkpoint(count_values(df, [column], by)), k, by)


def top_counts(counts_df: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`top_values` from materialized counts ``n`` per ``column_name`` and ``value``."""
    group_keys = [*by, "column_name"]
    cardinality_df = counts_df.groupBy(*group_keys).agg(
        count("*").alias("distinct_values")
    )
    return (
        top_rows(counts_df, group_keys, [desc("n"), "value"], k)
        .join(cardinality_df, group_keys)
        .drop("column_name")
    )


def monthly_counts(df: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each non-empty ``month``, excluding rows where ``time_col`` is null."""
    dated_df = df.filter(col(time_col).isNotNull())
    counts_df = dated_df.groupBy(
        *by, trunc(col(time_col).cast("date"), "month").alias("month")
    ).agg(count("*").alias("n"))
    return counts_df.withColumn("month", year_month("month"))


def flag_prevalence(
    df: DataFrame,
    flags: Sequence[str],
    by: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
    indicators: str | None = None,
) -> DataFrame:
    """Return the group size ``n`` (including unknown answers), ``yes_count`` and ``yes_pct`` for each ``flag``.

    ``extra_aggs`` adds group-level aggregates to each output row. ``indicators`` names a column
    containing precomputed ``yes_indicators`` for the flags.
    """
    extra_aggs = extra_aggs or {}
    yes_counts = array(
        *[coalesce(F.sum(col("_answers")[i]), lit(0)) for i in range(len(flags))]
    )
    aggregates = {
        "n": count("*"),
        "_yes": map_from_arrays(lit(list(flags)), yes_counts),
        **extra_aggs,
    }
    counts_df = (
        df.withColumn(
            "_answers", col(indicators) if indicators else yes_indicators(flags)
        )
        .groupBy(*by)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    long_df = counts_df.select(
        *by, "n", *extra_aggs, explode_outer("_yes").alias("flag", "yes_count")
    )
    return long_df.withColumn("yes_pct", percent("yes_count", "n"))


def rate_by_group(
    df: DataFrame, flags_by_group: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`flag_prevalence` per ``group_column`` and non-null ``group_value`` in a single scan."""
    flags = list(
        dict.fromkeys(
            flag for group_flags in flags_by_group.values() for flag in group_flags
        )
    )
    groupings = [
        {"group_column": name, "group_value": col(name).cast("string")}
        for name in flags_by_group
    ]
    stacked_df = stack_rows(df, groupings, [*by, *flags]).filter(
        col("group_value").isNotNull()
    )
    return flag_prevalence(
        stacked_df, flags, [*by, "group_column", "group_value"]
    ).filter(is_flag_for_group(flags_by_group))


def is_flag_for_group(flags_by_group: Mapping[str, Sequence[str]]) -> Column:
    """Return a predicate that is true when a row's ``flag`` is listed for its ``group_column``."""
    predicate = lit(False)
    for name, group_flags in flags_by_group.items():
        predicate |= (col("group_column") == name) & col("flag").isin(*group_flags)
    return predicate


def treatment_by_condition(
    df: DataFrame, condition_col: str, treatment_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``treated`` and ``untreated`` counts for both values of ``has_condition``.

    Rows with an unknown condition are excluded. An unknown treatment counts as untreated.
    """
    condition_label = yes_no_label(condition_col)
    is_treated = is_yes(treatment_col)
    count_structs = [
        struct(
            lit(bool(label)).alias("has_condition"),
            count_if((condition_label == label) & is_treated).alias("treated"),
            count_if((condition_label == label) & ~is_treated).alias("untreated"),
        )
        for label in (1, 0)
    ]
    return (
        df.groupBy(*by)
        .agg(array(*count_structs).alias("rows"))
        .select(*by, inline_outer("rows"))
    )


def crosstab_long(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` per ``row_value`` and ``col_value`` for each column pair, including zero counts.

    Each pair uses only the rows where both of its columns are non-null.
    """
    projections = [
        {
            "row_field": row_field,
            "col_field": col_field,
            "row_value": col(row_field).cast("string"),
            "col_value": col(col_field).cast("string"),
        }
        for row_field, col_field in pairs
    ]
    stacked_df = stack_rows(df, projections, by).dropna()
    return fill_empty_cells(
        checkpoint(stacked_df.groupBy(stacked_df.columns).agg(count("*").alias("n"))),
        by,
    )


def fill_empty_cells(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`crosstab_long` from materialized non-zero counts by filling the missing cells with zero."""
    table_keys = [*by, "row_field", "col_field"]
    cell_keys = [*table_keys, "row_value", "col_value"]
    grid_df = (
        counts_df.select(*table_keys, "row_value")
        .distinct()
        .join(counts_df.select(*table_keys, "col_value").distinct(), table_keys)
    )
    return grid_df.join(counts_df, cell_keys, "left").fillna({"n": 0})


def crosstab(df: DataFrame, row_field: str, col_field: str) -> DataFrame:
    """Return zero-filled counts with one row per ``row_field`` value and one column per ``col_field`` value."""
    counts_df = _pair_counts(df, row_field, col_field)
    distinct_rows = collect_at_most(
        counts_df.select("col").distinct(),
        MAX_PIVOT_COLUMNS,
        f"values of {col_field} to pivot on",
    )
    return _pivot_counts(
        counts_df, row_field, sorted(value for (value,) in distinct_rows)
    )


def crosstab_blocks(
    df: DataFrame, row_field: str, col_field: str
) -> Iterator[DataFrame]:
    """Yield a :func:`crosstab` of any width in blocks with the same rows and up to ``MAX_PIVOT_COLUMNS`` values."""
    counts_df = remaining_df = checkpoint(_pair_counts(df, row_field, col_field))
    while True:
        pivot_values = [
            value
            for (value,) in remaining_df.select("col")
            .distinct()
            .orderBy("col")
            .take(MAX_PIVOT_COLUMNS + 1)
        ]
        yield _pivot_counts(counts_df, row_field, pivot_values[:MAX_PIVOT_COLUMNS])
        if len(pivot_values) <= MAX_PIVOT_COLUMNS:
            return
        remaining_df = counts_df.filter(col("col") >= pivot_values[-1])


def _pair_counts(df: DataFrame, row_field: str, col_field: str) -> DataFrame:
    return (
        df.dropna(subset=[row_field, col_field])
        .groupBy(row_field, col_field)
        .count()
        .toDF("row", "col", "n")
    )


def _pivot_counts(
    counts_df: DataFrame, row_field: str, pivot_values: list
) -> DataFrame:
    indexed_df = counts_df.withColumn(
        "place", array_position(lit(pivot_values), col("col"))
    )
    wide_df = (
        indexed_df.groupBy("row")
        .pivot("place", list(range(1, len(pivot_values) + 1)))
        .sum("n")
        .fillna(0)
    )
    return wide_df.toDF(*sanitize_column_names([row_field, *map(str, pivot_values)]))


def histogram(
    df: DataFrame,
    value_col: str,
    bins: Column | int,
    by: Sequence[str],
    series: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n``, ``low_edge`` and ``high_edge`` of each non-empty, equal-width ``bin``.

    ``by`` must not be empty. Each group gets its own histogram, with bins that span the group's value range
    and are shared across its ``series``. Rows with a null value or series are excluded.
    """
    values_df = df.select(
        *by, *series, col(value_col).cast("double").alias("value")
    ).dropna()
    range_aggs = F.min("value").alias("low"), (F.max("value") - F.min("value")).alias(
        "span"
    )
    axes_df = values_df.groupBy(*by).agg(count("*").alias("n"), *range_aggs)
    axes_df = axes_df.withColumn("axis", struct("low", "span", lit(bins).alias("bins")))
    low = col("low")
    span = col("span")
    num_bins = col("bins")
    # The epsilon stops floating-point error from putting a value on a bin edge into the lower bin.
    bin_index = when(span == 0, 0).otherwise(
        least(floor(num_bins * (col("value") - low) / span + 1e-9), num_bins - 1)
    )
    return (
        lookup_join(values_df, axes_df, by, "axis")
        .select("*", "axis.*")
        .groupBy(
            *by, *series, "low", "span", "bins", bin_index.cast("int").alias("bin")
        )
        .agg(count("*").alias("n"))
        .select(
            *by,
            *series,
            "bin",
            (low + span * col("bin") / num_bins).alias("low_edge"),
            (low + span * (col("bin") + 1) / num_bins).alias("high_edge"),
            "n",
        )
    )
