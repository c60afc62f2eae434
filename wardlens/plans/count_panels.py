"""Count-based dashboard panels, computed for all saved cohorts in a single scan of the cases.

Each returns the same table as the same-named function in :mod:`wardlens.plans.panels`, which runs its own scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from wardlens.functions.clinical import add_derived_columns
from wardlens.functions.dates import year_month
from wardlens.functions.flags import is_yes, yes_no_label
from wardlens.functions.numbers import percent
from wardlens.operators import aggregates
from wardlens.operators.count_cube import CountCube
from wardlens.operators.reshape import stack_rows
from wardlens.plans import panels
from wardlens.plans.cohorts import BY_COHORT
from wardlens.registry import FOLLOW_UP_FLAGS

_TOTAL = [()]
_MONTHS = [("admission_month",)]
_SURGERIES = [("surgery",)]
_DIABETES = [("has_diabetes",)]
_CATEGORIES = list(zip(panels.CATEGORY_COLUMNS))
_RATE_GROUPS = list(zip(panels.RATES_BY_GROUP))
_RATE_FLAGS = list(
    dict.fromkeys(flag for flags in panels.RATES_BY_GROUP.values() for flag in flags)
)


def count_cases(cohort_cases: DataFrame) -> CountCube:
    """Build the count cube for all ``COUNT_PANELS`` from prepared cases with a ``cohort_ids`` column."""
    group_keys = {
        "admission_month": year_month("admission_date"),
        "has_diabetes": yes_no_label("diabetes"),
    }
    conditions = {
        **{flag: is_yes(flag) for flag in (*_RATE_FLAGS, *FOLLOW_UP_FLAGS)},
        **{
            flag: col(panels.FAMILY_INDICATORS)[index]
            for index, flag in enumerate(panels.FAMILY_OF)
        },
        **panels.headline_outcomes(),
        "followed_up": col("follow_up_available") == 1,
    }
    grouping_sets = [
        *_TOTAL,
        *_MONTHS,
        *_SURGERIES,
        *_DIABETES,
        *_CATEGORIES,
        *_RATE_GROUPS,
        *panels.CROSSTAB_PAIRS,
    ]
    cases = add_derived_columns(cohort_cases, *panels.RATES_BY_GROUP).withColumns(
        group_keys
    )
    return CountCube(cases, "cohort_ids", *BY_COHORT, grouping_sets, conditions)


def _flatten_breakdown(counts: DataFrame) -> DataFrame:
    flat_columns = {"column_name": col("columns")[0], "value": col("values")[0]}
    return counts.withColumns(flat_columns).drop("columns", "values")


def _to_flag_rates(rates: DataFrame) -> DataFrame:
    flag_counts = rates.withColumnsRenamed(
        {"condition": "flag", "matching": "yes_count", "n": "patients"}
    )
    return flag_counts.withColumn("yes_pct", percent("yes_count", "patients"))


def outcome_summary(cube: CountCube) -> DataFrame:
    """Count the cases with and without each headline outcome."""
    return cube.rates(_TOTAL, list(panels.headline_outcomes())).select(
        *BY_COHORT,
        col("condition").alias("outcome"),
        col("matching").alias("patients"),
        (col("n") - col("matching")).alias("other_patients"),
        percent("matching", "n").alias("patients_pct"),
    )


def monthly_admissions(cube: CountCube) -> DataFrame:
    """Count admissions per month, omitting months with none."""
    monthly_counts = _flatten_breakdown(cube.counts(_MONTHS)).select(
        *BY_COHORT, "value", "n"
    )
    return monthly_counts.toDF(*BY_COHORT, "admission_month", "admissions")


def category_shares(cube: CountCube) -> DataFrame:
    """Return the count, share and rank of each value in the categorical columns."""
    return aggregates.rank_value_counts(
        _flatten_breakdown(cube.counts(_CATEGORIES)), BY_COHORT
    ).withColumnRenamed("n", "patients")


def top_surgeries(cube: CountCube) -> DataFrame:
    """Return the most frequent surgeries and the number of distinct surgeries."""
    top_counts = aggregates.top_counts(
        _flatten_breakdown(cube.counts(_SURGERIES)), panels.TOP_SURGERIES, BY_COHORT
    )
    return panels.as_surgery_ranking(top_counts, BY_COHORT)


def flag_prevalence(cube: CountCube) -> DataFrame:
    """Compute the prevalence of each condition, medication and complication."""
    return panels.format_flag_prevalence(
        _to_flag_rates(cube.rates(_TOTAL, list(panels.FAMILY_OF))), BY_COHORT
    )


def followup_outcomes(cube: CountCube) -> DataFrame:
    """Compute the rate of each post-discharge outcome among cases with follow-up."""
    rates = _to_flag_rates(cube.rates(_TOTAL, FOLLOW_UP_FLAGS, also=["followed_up"]))
    return panels.format_followup_outcomes(rates, BY_COHORT)


def crosstabs(cube: CountCube) -> DataFrame:
    """Build the five crosstabs, filling empty cells with zero."""
    fields, values = col("columns"), col("values")
    cell_counts = cube.counts(panels.CROSSTAB_PAIRS).select(
        *BY_COHORT, fields[0], fields[1], values[0], values[1], "n"
    )
    renamed = cell_counts.toDF(
        *BY_COHORT, "row_field", "col_field", "row_value", "col_value", "n"
    )
    return aggregates.fill_empty_cells(renamed, BY_COHORT).withColumnRenamed(
        "n", "patients"
    )


def rates_by_group(cube: CountCube) -> DataFrame:
    """Compute condition, complication and mortality rates by age group, gender and comorbidity count."""
    rates = _flatten_breakdown(_to_flag_rates(cube.rates(_RATE_GROUPS, _RATE_FLAGS)))
    group_rates = rates.withColumnsRenamed(
        {"column_name": "group_column", "value": "group_value"}
    )
    selected_rates = group_rates.filter(
        aggregates.is_flag_for_group(panels.RATES_BY_GROUP)
    )
    return selected_rates.select(
        *BY_COHORT,
        "group_column",
        "group_value",
        "flag",
        "patients",
        "yes_count",
        "yes_pct",
    )


def diabetes_treatment(cube: CountCube) -> DataFrame:
    """Count cases with and without antidiabetic treatment by diabetes status, excluding unknown status."""
    # Include the totals so that a cohort still appears when diabetes status is unknown for all its cases.
    counts = cube.counts([*_TOTAL, *_DIABETES], ["antidiabetic"])
    treated = col("antidiabetic")
    rows = []
    for label in (1, 0):
        indicator = get("values", 0).eqNullSafe(str(label)).cast("long")
        rows.append(
            {
                "has_diabetes": bool(label),
                "treated": indicator * treated,
                "n": indicator * col("n"),
            }
        )
    agg_exprs = F.sum("treated").alias("treated"), F.sum(
        col("n") - col("treated")
    ).alias("untreated")
    return (
        stack_rows(counts, rows, BY_COHORT)
        .groupBy(*BY_COHORT, "has_diabetes")
        .agg(*agg_exprs)
    )


COUNT_PANELS = (
    outcome_summary,
    monthly_admissions,
    category_shares,
    top_surgeries,
    flag_prevalence,
    followup_outcomes,
    crosstabs,
    rates_by_group,
    diabetes_treatment,
)
