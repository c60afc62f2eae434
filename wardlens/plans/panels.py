"""Aggregations for the dashboard panels.

Each panel function takes raw or cleaned cases and the grouping columns ``by``. Leave ``by`` empty to
aggregate the whole table, or group by ``cohort_id`` to compute the panel for all saved cohorts in one pass.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from wardlens import registry
from wardlens.functions.clinical import add_derived_columns
from wardlens.functions.flags import is_yes, yes_indicators
from wardlens.functions.numbers import percent, snap_to_zero
from wardlens.operators import aggregates, quantiles
from wardlens.operators.correlation import pair_regressions
from wardlens.operators.encoding import map_encode
from wardlens.operators.reshape import (
    paired_timepoints,
    stack_rows,
    union_all,
    unpivot_measures,
)
from wardlens.operators.selection import complete_cases
from wardlens.registry import CASE_ID, LAB_DELTAS, PRE_OP_LABS, TARGET

type By = Sequence[str]

# Placeholder group column and group value for ungrouped measures.
ALL = "all"

# Panel configuration.
CATEGORY_COLUMNS = (
    *registry.NOMINAL_COLUMNS,
    "er_admission",
    "radiology",
    "transfusion_during_surgery",
    "complication_during_surgery",
    "unplanned_icu",
    "death_in_hospital",
)
TOP_SURGERIES = 20
FLAG_FAMILIES = {
    "history": registry.HISTORY_FLAGS,
    "medication": tuple(
        name
        for name in registry.MEDICATION_FLAGS
        if name not in ("current_medication", "other_medication")
    ),
    "complication": registry.COMPLICATION_FLAGS,
}
SUMMARY_MEASURES = (
    *PRE_OP_LABS,
    "surgery_duration",
    "stay_duration",
    "wait_days",
    "comorbidity_count",
    "complication_count",
)
LAB_PAIRS = tuple(itertools.combinations(sorted(PRE_OP_LABS), 2))
CROSSTAB_PAIRS = (
    ("governorate", "insurance"),
    ("bmi_category", "gender"),
    ("smoking_status", "gender"),
    ("complication_during_surgery", "emergency_status"),
    (TARGET, "emergency_status"),
)
RATES_BY_GROUP = {
    "age_group": (
        "hypertension",
        "diabetes",
        "dyslipidemia",
        "cad_history",
        "ckd",
        TARGET,
    ),
    "gender": ("hypertension", "diabetes", "dyslipidemia", "cad_history"),
    "comorbidity_count": (TARGET, "death_in_hospital"),
}
HISTOGRAM_BINS = {
    **dict.fromkeys(
        ("age", "bmi", "pre_creatinine", "pre_hb", "surgery_duration", "stay_duration"),
        30,
    ),
    "wait_days": 20,
    **dict.fromkeys(
        ("icu_duration", "comorbidity_count", "medication_count", "complication_count"),
        15,
    ),
    "units_during_surgery": 10,
}
HISTOGRAM_GROUPS = {"age": "gender", "bmi": "gender", "pre_creatinine": "ckd_group"}
LAB_BOXES = {
    **dict.fromkeys(PRE_OP_LABS, (ALL, "gender", "age_group")),
    **dict.fromkeys(LAB_DELTAS, (ALL,)),
}
DURATION_BOXES = {
    "surgery_duration": ("emergency_status", "anesthesia_type"),
    "stay_duration": (ALL, TARGET, "age_group", "comorbidity_count"),
}
BOX = ("measure", "group_column", "group_value")
TRENDS = (
    ("height", "weight"),
    ("age", "bmi"),
    ("comorbidity_count", "medication_count"),
)
PAIRED_LABS = {
    "hb": LAB_DELTAS["hb_delta_d1"],
    "creatinine": LAB_DELTAS["creatinine_delta_d1"],
}

FAMILY_OF = {
    flag: index for index, flags in enumerate(FLAG_FAMILIES.values()) for flag in flags
}
FAMILY_INDICATORS = "family_indicators"
# Columns of the :func:`prepare_cases` output that panels read directly or use to derive other columns.
SHOWN = {
    CASE_ID,
    "admission_date",
    "surgery",
    "antidiabetic",
    "follow_up_available",
    FAMILY_INDICATORS,
    *CATEGORY_COLUMNS,
    *SUMMARY_MEASURES,
    *HISTOGRAM_BINS,
    *LAB_BOXES,
    *RATES_BY_GROUP,
    *registry.FOLLOW_UP_FLAGS,
    *itertools.chain(
        *CROSSTAB_PAIRS, *TRENDS, *RATES_BY_GROUP.values(), *LAB_DELTAS.values()
    ),
}


def prepare_cases(cases: DataFrame) -> DataFrame:
    """Precompute expensive derived columns to avoid recomputing them for each cohort."""
    if FAMILY_INDICATORS in cases.columns:
        return cases
    derived = add_derived_columns(cases, *registry.FLAG_COUNT_COLUMNS, "wait_days")
    return derived.withColumn(FAMILY_INDICATORS, yes_indicators(list(FAMILY_OF)))


def select_panel_columns(cases: DataFrame) -> DataFrame:
    """Apply :func:`prepare_cases` and keep only the columns that panels read, to reduce storage."""
    cases = add_derived_columns(prepare_cases(cases), "follow_up_available")
    return cases.select([name for name in cases.columns if name in SHOWN])


def _yes_count(flag: str) -> Column:
    return count_if(is_yes(flag))


def _grouped_measures(
    cases: DataFrame, groupings: Mapping[str, Sequence[str]], by: By
) -> DataFrame:
    """Unpivot to one ``value`` row per case, measure and ``group_column`` configured for that measure."""
    columns = [
        *groupings,
        *[group for groups in groupings.values() for group in groups if group != ALL],
    ]
    rows = [
        {
            "measure": measure,
            "group_column": group,
            "group_value": ALL if group == ALL else col(group).cast("string"),
            "value": col(measure).cast("double"),
        }
        for measure, groups in groupings.items()
        for group in groups
    ]
    return stack_rows(add_derived_columns(cases, *columns), rows, by)


def key_figures(cases: DataFrame, by: By = ()) -> DataFrame:
    """Aggregate patient count, mean age and stay, complications, readmissions and deaths. Supports streaming.

    ``deaths`` sums in-hospital and post-discharge deaths, so a case with both flags is counted twice.
    """
    totals = cases.groupBy(*by).agg(
        count("*").alias("patients"),
        avg("age").alias("mean_age"),
        avg("stay_duration").alias("mean_stay"),
        _yes_count(TARGET).alias("complications"),
        _yes_count("readmission").alias("readmissions"),
        _yes_count("death_in_hospital").alias("hospital_deaths"),
        (_yes_count("death_in_hospital") + _yes_count("death_post_discharge")).alias(
            "deaths"
        ),
    )
    return totals.withColumns(
        {
            "complication_pct": percent("complications", "patients"),
            "mortality_pct": percent("deaths", "patients"),
        }
    )


def headline_outcomes() -> dict[str, Column]:
    """Return a predicate for each headline outcome. Evaluating them requires ``complication_count``."""
    return {
        "complication": is_yes(TARGET),
        "no_complication_recorded": col("complication_count") == 0,
        "readmission": is_yes("readmission"),
        "death_in_hospital": is_yes("death_in_hospital"),
        "death": is_yes("death_in_hospital") | is_yes("death_post_discharge"),
    }


def outcome_summary(cases: DataFrame, by: By = ()) -> DataFrame:
    """Count the cases with and without each headline outcome."""
    rates = aggregates.compute_predicate_rates(
        add_derived_columns(cases, "complication_count"), headline_outcomes(), by
    )
    return rates.toDF(*by, "outcome", "patients", "other_patients", "patients_pct")


def monthly_admissions(cases: DataFrame, by: By = ()) -> DataFrame:
    """Count admissions per month, omitting months with none."""
    return aggregates.monthly_counts(cases, "admission_date", by).toDF(
        *by, "admission_month", "admissions"
    )


def category_shares(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute the count, share and rank of each categorical value, without normalising the values."""
    return aggregates.value_counts(cases, CATEGORY_COLUMNS, by).withColumnRenamed(
        "n", "patients"
    )


def top_surgeries(cases: DataFrame, by: By = ()) -> DataFrame:
    """Return the most frequent surgeries and the number of distinct surgeries."""
    return as_surgery_ranking(
        aggregates.top_values(cases, "surgery", TOP_SURGERIES, by), by
    )


def as_surgery_ranking(top: DataFrame, by: By) -> DataFrame:
    """Convert ranked value counts to the :func:`top_surgeries` output schema."""
    return top.select(
        *by,
        col("rank").alias("surgery_rank"),
        col("value").alias("surgery"),
        col("n").alias("patients"),
        col("distinct_values").alias("distinct_surgeries"),
    )


def flag_prevalence(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute the prevalence of each condition, medication and complication, omitting zero-count complications."""
    rates = aggregates.flag_prevalence(
        prepare_cases(cases), list(FAMILY_OF), by, indicators=FAMILY_INDICATORS
    )
    return format_flag_prevalence(rates, by)


def format_flag_prevalence(rates: DataFrame, by: By) -> DataFrame:
    """Build the :func:`flag_prevalence` output from ``yes_count`` and ``yes_pct`` per ``flag``."""
    family = lit(list(FLAG_FAMILIES))[map_encode("flag", FAMILY_OF)].alias("family")
    is_shown = (col("family") != "complication") | (col("yes_count") > 0)
    return rates.select(*by, "flag", family, "yes_count", "yes_pct").filter(is_shown)


def followup_outcomes(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute each post-discharge outcome as a percentage of the cases with follow-up."""
    followup_aggs = {"followed_up": count_if(col("follow_up_available") == 1)}
    cases = add_derived_columns(cases, "follow_up_available")
    rates = aggregates.flag_prevalence(
        cases, registry.FOLLOW_UP_FLAGS, by, followup_aggs
    )
    return format_followup_outcomes(rates.withColumnRenamed("n", "patients"), by)


def format_followup_outcomes(rates: DataFrame, by: By) -> DataFrame:
    """Build the :func:`followup_outcomes` output from the counts per ``flag``."""
    return rates.select(
        *by,
        col("flag").alias("outcome"),
        "patients",
        "followed_up",
        "yes_count",
        coalesce(percent("yes_count", "followed_up"), lit(0.0)).alias("yes_pct"),
    )


def measure_stats(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute summary statistics for labs, durations, waiting time and condition counts."""
    stats = quantiles.measure_stats(
        add_derived_columns(cases, *SUMMARY_MEASURES), SUMMARY_MEASURES, by
    )
    return stats.select(
        *by, "measure", "n", "zeros", "mean", "median", "std", "min_value", "max_value"
    )


def lab_correlations(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute Pearson's r for each pair of pre-operative labs with at least one complete observation."""
    regressions = pair_regressions(cases, LAB_PAIRS, by)
    return regressions.select(
        *by, col("x").alias("lab_a"), col("y").alias("lab_b"), "n", "r"
    )


def age_by_gender(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute the mean, standard deviation and box plot statistics of age by gender."""
    return quantiles.box_stats(cases, "age", [*by, "gender"]).withColumnsRenamed(
        {"mean": "mean_age", "std": "std_age"}
    )


def crosstabs(cases: DataFrame, by: By = ()) -> DataFrame:
    """Cross-tabulate each pair in ``CROSSTAB_PAIRS``, including zero-count cells."""
    return aggregates.crosstab_long(cases, CROSSTAB_PAIRS, by).withColumnRenamed(
        "n", "patients"
    )


def rates_by_group(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute condition, complication and mortality rates by age group, gender and comorbidity count."""
    rates = aggregates.rate_by_group(
        add_derived_columns(cases, *RATES_BY_GROUP), RATES_BY_GROUP, by
    )
    patients = col("n").alias("patients")
    return rates.select(
        *by, "group_column", "group_value", "flag", patients, "yes_count", "yes_pct"
    )


def diabetes_treatment(cases: DataFrame, by: By = ()) -> DataFrame:
    """Summarise antidiabetic use by diabetes status, excluding cases with unknown status."""
    summary = aggregates.treatment_by_condition(cases, "diabetes", "antidiabetic", by)
    return summary.withColumnRenamed("has_condition", "has_diabetes")


def histograms(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute a histogram for each measure, with bin edges shared across its groups."""
    cases = cases.withColumn(
        "ckd_group", when(is_yes("ckd"), "ckd").otherwise("no_ckd")
    )
    points = _grouped_measures(
        cases, {name: [HISTOGRAM_GROUPS.get(name, ALL)] for name in HISTOGRAM_BINS}, by
    )
    num_bins = map_encode("measure", HISTOGRAM_BINS)
    binned = aggregates.histogram(
        points, "value", num_bins, [*by, "measure"], ["group_value"]
    )
    return binned.withColumnRenamed("n", "patients")


def _grouped_box_stats(
    cases: DataFrame, groupings: Mapping[str, Sequence[str]], by: By
) -> DataFrame:
    points = _grouped_measures(cases, groupings, by)
    return quantiles.box_stats(points, "value", [*by, *BOX]).drop("mean", "std")


def lab_box_stats(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute box plot statistics for pre-operative labs (overall, by gender, by age group) and day-1 deltas."""
    return _grouped_box_stats(cases, LAB_BOXES, by)


def duration_box_stats(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute box plot statistics for surgery duration and length of stay by their configured groupings."""
    return _grouped_box_stats(cases, DURATION_BOXES, by)


def trend_lines(cases: DataFrame, by: By = ()) -> DataFrame:
    """Fit a least-squares line per gender for each pair in ``TRENDS``."""
    regressions = pair_regressions(
        add_derived_columns(cases, *itertools.chain(*TRENDS)), TRENDS, [*by, "gender"]
    )
    renamed = regressions.withColumnsRenamed({"x": "x_measure", "y": "y_measure"})
    r_squared = snap_to_zero(col("r") * col("r")).alias("r_squared")
    return renamed.select(
        *by, "y_measure", "x_measure", "gender", "n", "slope", "intercept", r_squared
    )


def trend_points(cases: DataFrame, by: By = ()) -> DataFrame:
    """Return the distinct scatter plot points for each trend line, with a ``patients`` count per point."""
    rows = [
        {
            "y_measure": y,
            "x_measure": x,
            "x": col(x).cast("double"),
            "y": col(y).cast("double"),
        }
        for x, y in TRENDS
    ]
    points = stack_rows(
        add_derived_columns(cases, *itertools.chain(*TRENDS)), rows, [*by, "gender"]
    ).dropna()
    return points.groupBy(*by, "y_measure", "x_measure", "gender", "x", "y").agg(
        count("*").alias("patients")
    )


def labs_long(cases: DataFrame, by: By = ()) -> DataFrame:
    """Unpivot pre-operative labs and day-1 deltas to one row per case and non-null measure."""
    cases = add_derived_columns(cases, "age_group", *LAB_DELTAS)
    unpivoted = unpivot_measures(
        cases, [*PRE_OP_LABS, *LAB_DELTAS], [*by, CASE_ID, "gender", "age_group"]
    )
    return unpivoted.select(*by, CASE_ID, "measure", "gender", "age_group", "value")


def paired_lab_timepoints(cases: DataFrame, by: By = ()) -> DataFrame:
    """Return pre-operative and day-1 haemoglobin and creatinine for cases with readings at both timepoints."""
    paired = paired_timepoints(cases, PAIRED_LABS, ("pre_op", "day_1"), [*by, CASE_ID])
    return paired.withColumnRenamed("measure", "lab")


def paired_lab_box_stats(cases: DataFrame, by: By = ()) -> DataFrame:
    """Compute box plot statistics for the paired lab readings at each timepoint."""
    return quantiles.box_stats(
        paired_lab_timepoints(cases, by), "value", [*by, "lab", "timepoint"]
    ).drop("mean", "std")


BOX_PANELS = (age_by_gender, lab_box_stats, duration_box_stats, paired_lab_box_stats)


def _by_timepoint(paired: DataFrame) -> DataFrame:
    renamed = paired.withColumnsRenamed({"lab": "measure", "timepoint": "group_value"})
    return renamed.withColumn("group_column", lit("timepoint"))


def union_box_stats(tables: Mapping[str, DataFrame], by: By = ()) -> DataFrame:
    """Union the counts and quartiles of all ``BOX_PANELS``. ``tables`` maps each panel name to its output."""
    ages, labs, durations, paired = (tables[panel.__name__] for panel in BOX_PANELS)
    ages = ages.withColumns(
        {
            "measure": lit("age"),
            "group_column": lit("gender"),
            "group_value": col("gender"),
        }
    )
    aligned_tables = labs, durations, ages, _by_timepoint(paired)
    return union_all(
        boxes.select(*by, *BOX, "n", "q1", "q3") for boxes in aligned_tables
    )


def box_outlier_points(
    cases: DataFrame, by: By = (), boxes: DataFrame | None = None
) -> DataFrame:
    """Return the outliers beyond the whiskers of each box plot, with their ``value`` and ``side``.

    To avoid recomputing the quartiles, pass the :func:`union_box_stats` output for the same cases as ``boxes``.
    """
    points = _grouped_measures(
        cases, {**LAB_BOXES, **DURATION_BOXES, "age": ("gender",)}, [*by, CASE_ID]
    )
    points = points.unionByName(_by_timepoint(paired_lab_timepoints(cases, by)))
    return quantiles.box_outliers(
        points.select(*by, *BOX, CASE_ID, "value"), [*by, *BOX], boxes
    )


def transfusion_points(cases: DataFrame, by: By = ()) -> DataFrame:
    """Return the scatter plot points for transfused units against surgery duration."""
    axes = ("surgery_duration", "units_during_surgery")
    points = complete_cases(cases, axes, [*by, CASE_ID, "transfusion_during_surgery"])
    return points.select(*by, CASE_ID, *axes, "transfusion_during_surgery")
