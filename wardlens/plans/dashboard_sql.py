"""DuckDB reference queries for the registry-wide dashboard jobs."""

from collections.abc import Sequence

from wardlens import registry
from wardlens.plans.common_sql import (
    CASES,
    cells,
    correlation,
    snap_to_zero,
    union,
    yes,
    yes_count,
)
from wardlens.registry import LAB_DELTAS, PRE_OP_LABS, TARGET


def _box_stats_sql(source_sql: str, keys: str, extra_aggs: str = "") -> str:
    """Build a query for box plot statistics of the ``value`` column of ``source_sql``, grouped by ``keys``."""
    return f"""
    WITH {CASES},
    points AS (SELECT {keys}, value FROM ({source_sql}) WHERE COLUMNS(*) IS NOT NULL),
    boxes AS (
        SELECT {keys}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
            quantile_cont(value, 0.75) AS q3
        FROM points GROUP BY ALL),
    judged AS (
        SELECT *, greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
        FROM points JOIN boxes USING ({keys}))
    SELECT {keys}, count(*) AS n, {extra_aggs} q1, median, q3, min(value) FILTER (NOT is_outlier) AS whisker_low,
        max(value) FILTER (NOT is_outlier) AS whisker_high, count(*) FILTER (is_outlier) AS outliers
    FROM judged GROUP BY ALL"""


def _grouped_measures_sql(measures: Sequence[str], groups: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{measure}' AS measure, '{group}' AS group_column,"
        f" {repr(group) if group == 'all' else group}::VARCHAR AS group_value, {measure} AS value, case_id FROM cases"
        for measure in measures
        for group in groups
    )


ADULT_EMERGENCY_COMPLICATIONS = f"""
WITH {CASES}
SELECT age_group, count(*) AS patients, {yes_count(TARGET)} AS complications, 100 * complications / patients AS rate_pct
FROM cases WHERE emergency_status = 'emergency' AND age BETWEEN 18 AND 100 GROUP BY age_group"""

_CHOICES = (
    "SELECT '{0}' AS field, coalesce(list(DISTINCT {0} ORDER BY {0}) FILTER ({0} IS NOT NULL), []) AS choices,"
    " NULL::BIGINT AS low, NULL::BIGINT AS high FROM cases"
)
_EXTREMES = (
    "SELECT '{0}', NULL, trunc(min({0}))::BIGINT, trunc(max({0}))::BIGINT FROM cases"
)

FILTER_DOMAINS = f"""
WITH {CASES} {union(_CHOICES, registry.NOMINAL_COLUMNS)} UNION ALL {union(_EXTREMES, ("age", "comorbidity_count"))}"""

SURGEON_OUTCOMES = f"""
WITH {CASES},
counted AS (SELECT *, count(surgery) OVER (PARTITION BY surgeon_code, surgery) AS times FROM cases)
SELECT surgeon_code, count(*) AS patients, 100 * {yes_count(TARGET)} / patients AS complication_pct,
    100 * {yes_count("death_in_hospital")} / patients AS hospital_mortality_pct,
    quantile_cont(surgery_duration, 0.5) AS median_duration, quantile_cont(stay_duration, 0.5) AS median_stay,
    count(DISTINCT surgery) AS distinct_surgeries, first(surgery ORDER BY times DESC, surgery) AS top_surgery
FROM counted WHERE surgeon_code IS NOT NULL GROUP BY surgeon_code"""

AGE_BY_GENDER = _box_stats_sql(
    "SELECT gender, age AS value FROM cases",
    "gender",
    "avg(value) AS mean_age, stddev_samp(value) AS std_age,",
)

_CROSSTAB_PAIRS = " UNION ALL ".join(
    f"SELECT '{row}' AS row_field, '{col}' AS col_field, {row} AS row_value, {col} AS col_value FROM surgical_cases"
    for row, col in (
        ("governorate", "insurance"),
        ("bmi_category", "gender"),
        ("smoking_status", "gender"),
        ("complication_during_surgery", "emergency_status"),
        (TARGET, "emergency_status"),
    )
)

CROSSTABS = f"""
WITH counted AS (SELECT *, count(*) AS n FROM ({_CROSSTAB_PAIRS}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT row_field, col_field, row_value, col_value, coalesce(n, 0) AS patients
FROM (SELECT DISTINCT row_field, col_field, row_value FROM counted)
JOIN (SELECT DISTINCT row_field, col_field, col_value FROM counted) USING (row_field, col_field)
LEFT JOIN counted USING (row_field, col_field, row_value, col_value)"""

RATES_BY_GROUP = f"""
WITH {CASES}
SELECT group_column, group_value, measure AS flag, count(*) AS patients, {yes_count("value")} AS yes_count,
    100 * yes_count / patients AS yes_pct
FROM ({_grouped_measures_sql(("hypertension", "diabetes", "dyslipidemia", "cad_history"), ("age_group", "gender"))}
      UNION ALL {_grouped_measures_sql(("ckd", TARGET), ("age_group",))}
      UNION ALL {_grouped_measures_sql((TARGET, "death_in_hospital"), ("comorbidity_count",))})
WHERE group_value IS NOT NULL GROUP BY group_column, group_value, measure"""

DIABETES_TREATMENT = f"""
SELECT true AS has_diabetes, {yes_count("antidiabetic")} AS treated, count(*) - treated AS untreated
FROM surgical_cases WHERE {yes("diabetes")}
UNION ALL SELECT false, {yes_count("antidiabetic")} AS treated, count(*) - treated
FROM surgical_cases WHERE lower(diabetes) IN ('no', 'false', '0')"""

_BINNED = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, {group} AS group_value, {bins} AS bins, {measure}::DOUBLE AS value FROM cases"
    for bins, group, measures in (
        (30, "gender", ("age", "bmi")),
        (30, f"if({yes('ckd')}, 'ckd', 'no_ckd')", ("pre_creatinine",)),
        (30, "'all'", ("pre_hb", "surgery_duration", "stay_duration")),
        (20, "'all'", ("wait_days",)),
        (
            15,
            "'all'",
            (
                "icu_duration",
                "comorbidity_count",
                "medication_count",
                "complication_count",
            ),
        ),
        (10, "'all'", ("units_during_surgery",)),
    )
    for measure in measures
)

HISTOGRAMS = f"""
WITH {CASES},
points AS (
    SELECT *, min(value) OVER (PARTITION BY measure) AS low, max(value) OVER (PARTITION BY measure) AS high
    FROM ({_BINNED}) WHERE value IS NOT NULL AND group_value IS NOT NULL),
binned AS (
    SELECT *, if(low = high, 0, least(floor(bins * (value - low) / (high - low) + 1e-9), bins - 1))::INTEGER AS bin
    FROM points)
SELECT measure, group_value, bin, low + bin * (high - low) / bins AS low_edge,
    low + (bin + 1) * (high - low) / bins AS high_edge, count(*) AS patients
FROM binned GROUP BY ALL"""

_BOX = "measure, group_column, group_value"
_LAB_POINTS = f"{_grouped_measures_sql(PRE_OP_LABS, ('all', 'gender', 'age_group'))} UNION ALL {_grouped_measures_sql([*LAB_DELTAS], ['all'])}"
_DURATION_POINTS = (
    f"{_grouped_measures_sql(('surgery_duration',), ('emergency_status', 'anesthesia_type'))}"
    f" UNION ALL {_grouped_measures_sql(('stay_duration',), ('all', TARGET, 'age_group', 'comorbidity_count'))}"
)

LAB_BOX_STATS = _box_stats_sql(_LAB_POINTS, _BOX)

DURATION_BOX_STATS = _box_stats_sql(_DURATION_POINTS, _BOX)

_SCATTER = " UNION ALL ".join(
    f"SELECT '{y}' AS y_measure, '{x}' AS x_measure, gender, {x}::DOUBLE AS x, {y}::DOUBLE AS y FROM cases"
    for y, x in (
        ("weight", "height"),
        ("bmi", "age"),
        ("medication_count", "comorbidity_count"),
    )
)

TREND_LINES = f"""
WITH {CASES}
SELECT y_measure, x_measure, gender, count(*) AS n,
    CASE WHEN min(x) < max(x) THEN {snap_to_zero("regr_slope(y, x)")} END AS slope,
    CASE WHEN min(x) < max(x) THEN {snap_to_zero("regr_intercept(y, x)")} END AS intercept,
    {snap_to_zero(f"pow({correlation('x', 'y')}, 2)")} AS r_squared
FROM ({_SCATTER}) WHERE COLUMNS(*) IS NOT NULL GROUP BY y_measure, x_measure, gender"""

TREND_POINTS = f"""
WITH {CASES}
SELECT *, count(*) AS patients FROM ({_SCATTER}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

LABS_LONG = f"""
WITH {CASES}
SELECT case_id, name AS measure, gender, age_group, value
FROM ({cells("cases", (*PRE_OP_LABS, *LAB_DELTAS), "DOUBLE", "case_id, gender, age_group")}) WHERE value IS NOT NULL"""

_PAIRED = union(
    "SELECT case_id, '{0}' AS lab, unnest(['pre_op', 'day_1']) AS timepoint, unnest([pre_{0}, {0}_d1]) AS value"
    " FROM cases WHERE pre_{0} IS NOT NULL AND {0}_d1 IS NOT NULL",
    ("hb", "creatinine"),
)

PAIRED_LAB_TIMEPOINTS = f"WITH {CASES} {_PAIRED}"

PAIRED_LAB_BOX_STATS = _box_stats_sql(_PAIRED, "lab, timepoint")

BOX_OUTLIER_POINTS = f"""
WITH {CASES},
points AS (
    FROM ({_LAB_POINTS} UNION ALL {_DURATION_POINTS} UNION ALL {_grouped_measures_sql(("age",), ("gender",))}
          UNION ALL SELECT lab, 'timepoint', timepoint, value, case_id FROM ({_PAIRED}))
    WHERE COLUMNS(*) IS NOT NULL),
boxes AS (SELECT {_BOX}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM points GROUP BY ALL)
SELECT {_BOX}, case_id, value, if(value < q1, 'low', 'high') AS side
FROM points JOIN boxes USING ({_BOX}) WHERE greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9"""

TRANSFUSION_POINTS = """
SELECT case_id, surgery_duration, units_during_surgery, transfusion_during_surgery
FROM surgical_cases WHERE isfinite(surgery_duration) AND isfinite(units_during_surgery)"""
