"""Jobs that compute metrics for all saved cohorts at once.

A cohort is a row of ``cohort_filters``: the cases whose gender, governorate, BMI category and
emergency status are in its lists, and whose age and number of comorbidities are in its ranges.
Cohorts may overlap. These jobs read the raw registry; ``refresh_dashboard`` cleans it first.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, struct

from wardlens import registry
from wardlens.functions.numbers import percent
from wardlens.operators.cohorts import Cohort, assign_cohorts, with_cohort_ids
from wardlens.operators.joins import salted_lookup_join
from wardlens.plans import panels
from wardlens.sources.releases import publish
from wardlens.sources.scratch import materialize
from wardlens.sources.small import collect_at_most, create_local_df
from wardlens.sources.tables import COHORT_FILTERS, read_cases

BY_COHORT = ("cohort_id",)
MAX_COHORTS = 10_000

# The registry column that each saved filter applies to.
LIST_FILTERS = {
    "genders": "gender",
    "governorates": "governorate",
    "bmi_categories": "bmi_category",
    "emergency_statuses": "emergency_status",
}
RANGE_FILTERS = {"age_range": "age", "comorbidity_range": "comorbidity_count"}


class SavedCohorts:
    """The dashboard's saved filters applied to a table of cases.

    ``members`` has one row per case and matching cohort. Panels that must include empty cohorts are
    methods of this class. With ``store``, membership is materialized once in ``listed``, as
    ``cohort_ids`` alongside the panel columns, which avoids recomputation when building many panels.
    """

    def __init__(self, filters: DataFrame, cases: DataFrame, store: bool = False):
        self.cohorts = {
            row.cohort_id: Cohort(
                {column: row[name] for name, column in LIST_FILTERS.items()},
                {
                    column: (row[name].low, row[name].high)
                    for name, column in RANGE_FILTERS.items()
                    if row[name]
                },
            )
            for row in collect_at_most(filters, MAX_COHORTS, "saved cohorts")
        }
        self.cases = panels.prepare_cases(cases)
        if store:
            self.listed = materialize(
                with_cohort_ids(panels.select_panel_columns(cases), self.cohorts)
            )
            self.members = self.listed.withColumn(
                "cohort_id", explode("cohort_ids")
            ).drop("cohort_ids")
        else:
            self.members = assign_cohorts(self.cases, self.cohorts)

    def assign(self, records: DataFrame) -> DataFrame:
        """Join records to their cases and return one row per record and matching cohort.

        Rows are exploded after the join to avoid shuffling duplicates. The join is salted because
        records may be heavily skewed towards one case. Records with no matching case are dropped.
        """
        filter_struct = struct(*LIST_FILTERS.values(), *RANGE_FILTERS.values()).alias(
            "_case"
        )
        counts = records.groupBy(registry.CASE_ID).agg(count("*").alias("n"))
        lookup = materialize(
            self.cases.select(registry.CASE_ID, filter_struct).join(
                counts, registry.CASE_ID
            )
        )
        matched = salted_lookup_join(
            records, lookup, [registry.CASE_ID], "_case"
        ).filter(col("_case").isNotNull())
        return assign_cohorts(matched.select(*records.columns, "_case.*"), self.cohorts)

    def _for_every_cohort(
        self, panel: DataFrame, keys: tuple[str, ...] = (), values: tuple = ((),)
    ) -> DataFrame:
        rows = [
            (cohort_id, *value)
            for cohort_id, value in itertools.product(self.cohorts, values)
        ]
        schema = ", ".join(["cohort_id bigint", *[f"{key} string" for key in keys]])
        return create_local_df(panel.sparkSession, rows, schema).join(
            panel, [*BY_COHORT, *keys], "left"
        )

    def overview(self) -> DataFrame:
        """Return each cohort's key metrics and its percentage of all cases."""
        count_columns = [
            "patients",
            "complications",
            "readmissions",
            "hospital_deaths",
            "deaths",
        ]
        metrics = self._for_every_cohort(
            panels.key_figures(self.members, BY_COHORT)
        ).fillna(0, count_columns)
        share_pct = percent("patients", lit(self.cases.count())).alias("share_pct")
        return metrics.select(
            "cohort_id",
            "patients",
            share_pct,
            *metrics.drop("cohort_id", "patients").columns,
        )

    def followup_outcomes(self) -> DataFrame:
        """Return all seven post-discharge outcomes for every cohort."""
        return self.with_every_outcome(
            panels.followup_outcomes(self.members, BY_COHORT)
        )

    def with_every_outcome(self, outcomes: DataFrame) -> DataFrame:
        """Add zero-filled post-discharge outcome rows for empty cohorts."""
        return self._for_every_cohort(
            outcomes, ("outcome",), tuple(zip(registry.FOLLOW_UP_FLAGS))
        ).fillna(0)

    def lab_correlations(self) -> DataFrame:
        """Return the correlations of all ten pre-operative lab pairs for every cohort."""
        correlations = panels.lab_correlations(self.members, BY_COHORT)
        return self._for_every_cohort(
            correlations, ("lab_a", "lab_b"), panels.LAB_PAIRS
        ).fillna({"n": 0})


def read_cohorts(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> SavedCohorts:
    """Read the saved cohort filters and apply them to the raw registry."""
    return SavedCohorts(
        COHORT_FILTERS.read(spark, data_dir), read_cases(spark, data_dir, spread)
    )


def cohort_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the saved filters into lists of cases for patient-level analysis.

    One row per cohort and case. Writes ``cohort_members`` partitioned by cohort, so that each can
    be read independently.
    """
    members = read_cohorts(spark, data_dir).members.select(
        "cohort_id", registry.CASE_ID
    )
    with publish(spark, out_dir) as release:
        return release.write("cohort_members", members, partition_by=BY_COHORT)


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per cohort for comparing cohorts.

    Includes the size and share of all cases, mean age and length of stay, and the counts and rates of
    complications, readmissions and deaths. An empty cohort has zero counts and null means and rates.
    """
    return read_cohorts(spark, data_dir).overview()


def cohort_monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's admissions by month.

    One row per cohort and calendar month with admissions; undated cases are excluded.
    """
    return panels.monthly_admissions(read_cohorts(spark, data_dir).members, BY_COHORT)


def cohort_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's category distributions for the pie and bar charts.

    One row per cohort, charted column and raw value, with its count, its share of the column's
    non-null values, and its rank.
    """
    return panels.category_shares(
        read_cohorts(spark, data_dir, spread=True).members, BY_COHORT
    )


def cohort_top_surgeries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent surgeries in each cohort.

    Up to 20 rows per cohort, ranked by descending count with ties broken by name. Each row includes
    the cohort's number of distinct surgeries.
    """
    return panels.top_surgeries(read_cohorts(spark, data_dir).members, BY_COHORT)


def cohort_flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of conditions, medications and complications in each cohort.

    One row per cohort and flag. The denominator is all the cohort's cases, so an unknown value counts
    as no. Complications that never occur are excluded.
    """
    return panels.flag_prevalence(
        read_cohorts(spark, data_dir, spread=True).members, BY_COHORT
    )


def cohort_followup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-discharge outcome rates for each cohort.

    Seven rows per cohort, including empty cohorts. The denominator is the cases with any follow-up
    data, so patients lost to follow-up are not counted as event-free.
    """
    return read_cohorts(spark, data_dir).followup_outcomes()


def cohort_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients with and without each key outcome in every saved cohort."""
    return panels.outcome_summary(read_cohorts(spark, data_dir).members, BY_COHORT)


def cohort_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each cohort's labs, durations, waiting time and condition counts.

    One row per cohort and measure with non-null values, including the exact median and the sample
    standard deviation.
    """
    return panels.measure_stats(
        read_cohorts(spark, data_dir, spread=True).members, BY_COHORT
    )


def cohort_lab_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between pre-operative labs in each cohort.

    Ten rows per cohort, one for each pair, with Pearson's r over pairwise-complete cases; null where
    it is undefined.
    """
    return read_cohorts(spark, data_dir, spread=True).lab_correlations()
