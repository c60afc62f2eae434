"""Build the dashboard from the cleaned registry for a cohort filter supplied at call time."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.functions.numbers import percent, snap_to_zero
from wardlens.operators.cohorts import Cohort, cohort_filter
from wardlens.operators.reshape import stack_rows, union_all
from wardlens.plans import panels
from wardlens.plans.cleaning import cleaned_cases
from wardlens.registry import CASE_ID
from wardlens.sources.releases import publish
from wardlens.sources.scratch import materialize, releasing_scratch
from wardlens.sources.small import create_local_df

ADULTS_WITH_CONDITIONS = Cohort(
    allowed={
        "gender": ("male", "female"),
        "governorate": ("Orvane", "Mount Kesvir", "Béqurel"),
        "bmi_category": ("normal", "overweight", "obese"),
        "emergency_status": ("elective", "emergency", "urgent"),
    },
    ranges={"age": (18, 100), "comorbidity_count": (1, 16)},
)

# Key columns that uniquely identify a row in each panel.
PANEL_KEYS = {
    "cohort_overview": (),
    "cohort_monthly_admissions": ("admission_month",),
    "cohort_category_shares": ("column_name", "value"),
    "cohort_top_surgeries": ("surgery_rank",),
    "cohort_flag_prevalence": ("flag",),
    "cohort_followup_outcomes": ("outcome",),
    "cohort_measure_stats": ("measure",),
    "cohort_lab_correlations": ("lab_a", "lab_b"),
    "age_by_gender": ("gender",),
    "crosstabs": ("row_field", "col_field", "row_value", "col_value"),
    "rates_by_group": ("group_column", "group_value", "flag"),
    "diabetes_treatment": ("has_diabetes",),
    "histograms": ("measure", "group_value", "bin"),
    "lab_box_stats": panels.BOX,
    "duration_box_stats": panels.BOX,
    "trend_lines": ("y_measure", "gender"),
    "transfusion_points": (CASE_ID,),
    "box_outlier_points": (*panels.BOX, CASE_ID),
}

_KEY_COLUMNS = ("key_1", "key_2", "key_3", "key_4")


def _overview(members: DataFrame, everyone: DataFrame) -> DataFrame:
    metrics = panels.key_figures(members)
    share = percent("patients", lit(everyone.count())).alias("share_pct")
    return metrics.select("patients", share, *metrics.drop("patients").columns)


def _flag_prevalence(members: DataFrame) -> DataFrame:
    """Compute flag prevalence, grouping by a constant so that an empty cohort returns no rows."""
    return panels.flag_prevalence(
        members.withColumn("cohort", lit(0)), ["cohort"]
    ).drop("cohort")


def _lab_correlations(members: DataFrame) -> DataFrame:
    pairs = create_local_df(
        members.sparkSession, panels.LAB_PAIRS, "lab_a string, lab_b string"
    )
    return pairs.join(panels.lab_correlations(members), pairs.columns, "left").fillna(
        {"n": 0}
    )


def _get_panel_builder(
    name: str, everyone: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    if name not in PANEL_KEYS:
        raise ValueError(f"Unknown panel {name!r}; choose from {', '.join(PANEL_KEYS)}")
    overrides = {
        "cohort_overview": partial(_overview, everyone=everyone),
        "cohort_flag_prevalence": _flag_prevalence,
        "cohort_lab_correlations": _lab_correlations,
    }
    return overrides.get(name) or getattr(panels, name.removeprefix("cohort_"))


def _unpivot_panel(name: str, panel_df: DataFrame) -> DataFrame:
    """Unpivot a panel to long format, with one row per key and non-key column."""
    keys = [col(key).cast("string") for key in PANEL_KEYS[name]]
    padded_keys = dict(
        zip(_KEY_COLUMNS, keys + [lit("")] * len(_KEY_COLUMNS), strict=False)
    )
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    metric_rows = [
        {
            "panel": name,
            **padded_keys,
            "metric": metric,
            "value": (
                null_double
                if dtype == "string"
                else snap_to_zero(col(metric).cast("double"))
            ),
            "label": col(metric) if dtype == "string" else null_string,
        }
        for metric, dtype in panel_df.drop(*PANEL_KEYS[name]).dtypes
    ]
    return stack_rows(panel_df, metric_rows)


@releasing_scratch
def filtered_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    cohort: Cohort = ADULTS_WITH_CONDITIONS,
    panel: str | None = None,
) -> DataFrame:
    """Compute the dashboard panels for any cohort filter, saved or ad hoc.

    ``source`` is an existing cleaned table; if omitted, the registry is cleaned first. If ``panel`` is given, returns
    only that panel with its own schema. Otherwise writes all 18 panels and returns them in long format: one row per
    panel, key and ``metric``, with numeric values in ``value`` and strings in ``label``.
    """
    with publish(spark, out_dir) as release:
        cleaned = cleaned_cases(release, data_dir, source)
        members = panels.select_panel_columns(
            cohort_filter(panels.prepare_cases(cleaned), cohort)
        )
        if panel:
            return release.write(panel, _get_panel_builder(panel, cleaned)(members))
        members = materialize(members)
        written = release.build_all(
            {
                name: partial(_get_panel_builder(name, cleaned), members)
                for name in PANEL_KEYS
            }
        )
    return union_all(
        _unpivot_panel(name, panel_df) for name, panel_df in written.items()
    )
