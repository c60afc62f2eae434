"""Registry-wide dashboard tables, and the refresh job that writes them for every cohort."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
)

from wardlens import registry
from wardlens.functions.clinical import derived_measure_expr, add_derived_columns
from wardlens.functions.flags import is_yes
from wardlens.functions.numbers import percent
from wardlens.operators.aggregates import crosstab, crosstab_blocks
from wardlens.operators.cohorts import Cohort, cohort_filter
from wardlens.operators.imputation import mode_by_group
from wardlens.operators.quantiles import measure_stats
from wardlens.operators.reshape import aggregate_cells, count_values, union_all
from wardlens.plans import count_panels, panels
from wardlens.plans.cleaning import cleaned_cases
from wardlens.plans.cohorts import BY_COHORT, RANGE_FILTERS, SavedCohorts
from wardlens.registry import TARGET
from wardlens.session import run_concurrently
from wardlens.sources.releases import Release, publish
from wardlens.sources.scratch import releasing_scratch
from wardlens.sources.small import create_local_df
from wardlens.sources.tables import COHORT_FILTERS, SURGICAL_CASES, read_cases

ADULT_EMERGENCIES = Cohort({"emergency_status": ["emergency"]}, {"age": (18, 100)})

# Panels that cannot be computed from counts alone, so they read the cohort cases directly.
MEASURE_PANELS = (
    panels.measure_stats,
    panels.age_by_gender,
    panels.histograms,
    panels.lab_box_stats,
    panels.duration_box_stats,
    panels.paired_lab_box_stats,
    panels.box_outlier_points,
    panels.trend_lines,
    panels.trend_points,
    panels.transfusion_points,
)


def adult_emergency_complications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emergency surgery complication rates by age group for patients aged 18 to 100.

    Returns one row per age group. Cases with an unknown outcome count as having no complication.
    """
    # The range filter already excludes NaN, and reading the raw table allows predicate pushdown for both filters.
    adults = cohort_filter(SURGICAL_CASES.read(spark, data_dir), ADULT_EMERGENCIES)
    counts = adults.groupBy(derived_measure_expr("age_group").alias("age_group")).agg(
        count("*").alias("patients"), count_if(is_yes(TARGET)).alias("complications")
    )
    return counts.withColumn("rate_pct", percent("complications", "patients"))


def _build_filter_domains(cases: DataFrame) -> DataFrame:
    range_columns = list(RANGE_FILTERS.values())
    choices = count_values(cases, registry.NOMINAL_COLUMNS).groupBy("column_name")
    choices = choices.agg(sort_array(collect_list("value")).alias("choices"))
    min_max_exprs = {
        "low": F.min("value").try_cast("bigint"),
        "high": F.max("value").try_cast("bigint"),
    }
    ranges = aggregate_cells(
        add_derived_columns(cases, *range_columns),
        range_columns,
        min_max_exprs,
        as_type="double",
    )
    defaults = [
        (name, None if name in range_columns else [])
        for name in (*registry.NOMINAL_COLUMNS, *range_columns)
    ]
    return (
        create_local_df(
            cases.sparkSession, defaults, "column_name string, no_choices array<string>"
        )
        .join(
            choices.unionByName(ranges, allowMissingColumns=True), "column_name", "left"
        )
        .select(
            col("column_name").alias("field"),
            coalesce("choices", "no_choices").alias("choices"),
            "low",
            "high",
        )
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the front end's filter options, limited to values present in the registry.

    The result has one row per field: sorted ``choices`` for each nominal column, and ``low`` and ``high``
    for age and comorbidity count.
    """
    return _build_filter_domains(read_cases(spark, data_dir))


def surgeon_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate caseload and outcomes into one row per surgeon.

    Includes the case count, complication and in-hospital mortality rates, exact median surgery duration
    and length of stay, number of distinct surgeries and most frequent surgery. The rates are not
    risk-adjusted.
    """
    cases = read_cases(spark, data_dir).filter(col("surgeon_code").isNotNull())
    group_keys = ["surgeon_code"]
    rates = cases.groupBy(*group_keys).agg(
        count("*").alias("patients"),
        percent(count_if(is_yes(TARGET)), count("*")).alias("complication_pct"),
        percent(count_if(is_yes("death_in_hospital")), count("*")).alias(
            "hospital_mortality_pct"
        ),
    )
    durations = ["surgery_duration", "stay_duration"]
    medians = (
        measure_stats(cases, durations, group_keys)
        .groupBy(*group_keys)
        .pivot("measure", durations)
        .max("median")
    )
    surgeries = mode_by_group(count_values(cases, ["surgery"], group_keys), group_keys)
    return (
        rates.join(
            medians.toDF(*group_keys, "median_duration", "median_stay"),
            group_keys,
            "left",
        )
        .join(
            surgeries.select(*group_keys, "levels", "mode").toDF(
                *group_keys, "distinct_surgeries", "top_surgery"
            ),
            group_keys,
            "left",
        )
        .fillna({"distinct_surgeries": 0})
    )


def age_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age statistics by gender.

    Returns one row per recorded gender value, with the mean, standard deviation, exact quartiles,
    whiskers and outlier count.
    """
    return panels.age_by_gender(read_cases(spark, data_dir))


def crosstabs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate five pairs of categorical columns for the stacked charts.

    Missing combinations are zero-filled so that every series is complete. Writes ``crosstabs`` (also
    returned) in long format and ``insurance_by_governorate`` in wide format. Beyond 10,000 columns, the
    wide table is split across ``insurance_by_governorate_2`` and further numbered tables.
    """
    with publish(spark, out_dir) as release:
        for block_number, block in enumerate(
            crosstab_blocks(read_cases(spark, data_dir), "governorate", "insurance"), 1
        ):
            release.write(
                "insurance_by_governorate"
                + (f"_{block_number}" if block_number > 1 else ""),
                block,
            )
        return release.write("crosstabs", panels.crosstabs(read_cases(spark, data_dir)))


def insurance_by_governorate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled crosstab of governorate by insurance in wide format."""
    return crosstab(read_cases(spark, data_dir), "governorate", "insurance")


def rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute condition and outcome rates by age group, gender and comorbidity count.

    Returns one row per group and flag listed in ``panels.RATES_BY_GROUP``. Unknown values are included
    in the denominator.
    """
    return panels.rates_by_group(read_cases(spark, data_dir))


def diabetes_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count treated and untreated cases by diabetes status to find mismatches between diagnosis and treatment.

    Always returns two rows, with and without diabetes. Cases with unknown diabetes status are excluded.
    """
    return panels.diabetes_treatment(read_cases(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms for twelve measures so that charts do not need row-level data.

    Returns one row per measure, group and non-empty bin. Equal-width bins span the measure's minimum
    to maximum and are shared by all its groups so that the histograms can be overlaid.
    """
    return panels.histograms(read_cases(spark, data_dir))


def lab_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for lab values by gender and age group, and for their day-1 changes.

    Returns one row per measure and group, with exact quartiles, whiskers and the outlier count.
    """
    return panels.lab_box_stats(read_cases(spark, data_dir))


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for surgery duration and length of stay by group.

    Returns one row per measure and group in ``panels.DURATION_BOXES``, with exact quartiles, whiskers
    and the outlier count.
    """
    return panels.duration_box_stats(read_cases(spark, data_dir))


def paired_lab_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for paired pre-operative and day-1 haemoglobin and creatinine readings."""
    return panels.paired_lab_box_stats(read_cases(spark, data_dir))


def box_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outlier cases of every box plot so that each outlier can be traced to its source record.

    Returns one row per box and case more than 1.5 * IQR outside the quartiles, labelled ``low`` or ``high``.
    """
    return panels.box_outlier_points(read_cases(spark, data_dir))


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weight on height, BMI on age, and medication count on comorbidity count.

    Returns one least-squares fit per pair and gender, with its ``r_squared``. Results are null where a
    measure is constant.
    """
    return panels.trend_lines(read_cases(spark, data_dir))


def trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct scatter plot points for each trend line, with a count per point."""
    return panels.trend_points(read_cases(spark, data_dir))


def labs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the lab results to long format for charting and statistics tools.

    Covers the pre-operative labs and three day-1 changes, each with the case's gender and age group.
    """
    return panels.labs_long(read_cases(spark, data_dir))


def paired_lab_timepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List paired pre-operative and day-1 haemoglobin and creatinine readings.

    Returns two rows per case and lab. Cases with only one reading are excluded because they would bias
    the comparison.
    """
    return panels.paired_lab_timepoints(read_cases(spark, data_dir))


def transfusion_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scatter plot points of blood units transfused against surgery duration.

    Returns one row per case that has both values, as recorded.
    """
    return panels.transfusion_points(read_cases(spark, data_dir))


def _write_count_panels(saved: SavedCohorts, release: Release) -> dict[str, DataFrame]:
    cube = count_panels.count_cases(saved.listed)
    builders = {
        panel.__name__: partial(panel, cube) for panel in count_panels.COUNT_PANELS
    }
    builders["followup_outcomes"] = lambda: saved.with_every_outcome(
        count_panels.followup_outcomes(cube)
    )
    return release.build_all(builders)


def _write_box_panels(saved: SavedCohorts, release: Release) -> dict[str, DataFrame]:
    """Write the box plot statistics, then the outlier points derived from them."""
    tables = release.build_all(
        {
            panel.__name__: partial(panel, saved.members, BY_COHORT)
            for panel in panels.BOX_PANELS
        }
    )
    outliers = panels.box_outlier_points(
        saved.members, BY_COHORT, panels.union_box_stats(tables, BY_COHORT)
    )
    return tables | release.write_all({panels.box_outlier_points.__name__: outliers})


@releasing_scratch
def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Clean the registry and write all dashboard tables for every saved cohort, atomically replacing the previous set.

    Pass ``source`` to use an already cleaned table instead. Returns the ``manifest``, which holds the
    row count per ``table_name`` and cohort.
    """
    with publish(spark, out_dir) as release:
        cleaned = cleaned_cases(release, data_dir, source)
        saved_cohorts = SavedCohorts(
            COHORT_FILTERS.read(spark, data_dir), cleaned, store=True
        )
        non_box_panels = [
            panel
            for panel in MEASURE_PANELS
            if panel not in (*panels.BOX_PANELS, panels.box_outlier_points)
        ]
        measure_builders = {
            **{
                panel.__name__: partial(panel, saved_cohorts.members, BY_COHORT)
                for panel in non_box_panels
            },
            **{
                panel.__name__: panel
                for panel in (saved_cohorts.overview, saved_cohorts.lab_correlations)
            },
        }
        writers = [
            partial(_write_count_panels, saved_cohorts, release),
            partial(_write_box_panels, saved_cohorts, release),
            partial(release.build_all, measure_builders),
        ]
        *write_results, _ = run_concurrently(
            spark,
            [
                *writers,
                lambda: release.write("filter_domains", _build_filter_domains(cleaned)),
            ],
        )
        cohort_tables = [table for tables in write_results for table in tables.items()]
        rows = union_all(
            table.select(lit(name).alias("table_name"), *BY_COHORT)
            for name, table in cohort_tables
        )
        return release.write(
            "manifest", rows.groupBy(rows.columns).agg(count("*").alias("row_count"))
        )
