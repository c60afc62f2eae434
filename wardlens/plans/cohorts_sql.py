"""DuckDB SQL reference queries for the saved-cohort jobs."""

from wardlens import registry
from wardlens.plans.common_sql import (
    CASES,
    FOLLOWED_UP,
    cells,
    correlation,
    yes,
    yes_count,
)

MEMBERS = f"""{CASES},
members AS (
    SELECT cohort_id, cases.* FROM cohort_filters, cases
    WHERE (coalesce(len(genders), 0) = 0 OR list_contains(genders, gender))
      AND (coalesce(len(governorates), 0) = 0 OR list_contains(governorates, governorate))
      AND (coalesce(len(bmi_categories), 0) = 0 OR list_contains(bmi_categories, bmi_category))
      AND (coalesce(len(emergency_statuses), 0) = 0 OR list_contains(emergency_statuses, emergency_status))
      AND (age_range.low IS NULL OR age >= age_range.low) AND (age_range.high IS NULL OR age <= age_range.high)
      AND (comorbidity_range.low IS NULL OR comorbidity_count >= comorbidity_range.low)
      AND (comorbidity_range.high IS NULL OR comorbidity_count <= comorbidity_range.high))"""

COHORT_MEMBERS = f"WITH {MEMBERS} SELECT cohort_id, case_id FROM members"

COHORT_OVERVIEW = f"""
WITH {MEMBERS}
SELECT cohort_id, count(case_id) AS patients,
    100 * patients / (SELECT nullif(count(*), 0) FROM surgical_cases) AS share_pct,
    avg(age) AS mean_age, avg(stay_duration) AS mean_stay, {yes_count(registry.TARGET)} AS complications,
    {yes_count("readmission")} AS readmissions, {yes_count("death_in_hospital")} AS hospital_deaths,
    hospital_deaths + {yes_count("death_post_discharge")} AS deaths,
    100 * complications / nullif(patients, 0) AS complication_pct, 100 * deaths / nullif(patients, 0) AS mortality_pct
FROM cohort_filters LEFT JOIN members USING (cohort_id) GROUP BY cohort_id"""

COHORT_MONTHLY_ADMISSIONS = f"""
WITH {MEMBERS}
SELECT cohort_id, strftime(admission_date, '%Y-%m') AS admission_month, count(*) AS admissions
FROM members WHERE admission_date IS NOT NULL GROUP BY ALL"""

_CATEGORIES = (
    *registry.NOMINAL_COLUMNS,
    "er_admission",
    "radiology",
    "transfusion_during_surgery",
    "complication_during_surgery",
    "unplanned_icu",
    "death_in_hospital",
)

COHORT_CATEGORY_SHARES = f"""
WITH {MEMBERS}
SELECT cohort_id, name AS column_name, value, count(*) AS patients,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY cohort_id, name) AS share_pct,
    (row_number() OVER (PARTITION BY cohort_id, name ORDER BY count(*) DESC, value))::INTEGER AS value_rank
FROM ({cells("members", _CATEGORIES, "VARCHAR", "cohort_id")})
WHERE value IS NOT NULL GROUP BY cohort_id, name, value"""

COHORT_TOP_SURGERIES = f"""
WITH {MEMBERS}
SELECT cohort_id, (row_number() OVER (PARTITION BY cohort_id ORDER BY count(*) DESC, surgery))::INTEGER AS surgery_rank,
    surgery, count(*) AS patients, count(*) OVER (PARTITION BY cohort_id) AS distinct_surgeries
FROM members WHERE surgery IS NOT NULL GROUP BY cohort_id, surgery QUALIFY surgery_rank <= 20"""

_PREVALENCE_FLAGS = (
    *registry.HISTORY_FLAGS,
    *registry.MEDICATION_FLAGS,
    *registry.COMPLICATION_FLAGS,
)

COHORT_FLAG_PREVALENCE = f"""
WITH {MEMBERS}
SELECT cohort_id, name AS flag,
    CASE WHEN name IN {registry.HISTORY_FLAGS} THEN 'history'
         WHEN name IN {registry.MEDICATION_FLAGS} THEN 'medication' ELSE 'complication' END AS family,
    {yes_count("value")} AS yes_count, 100 * yes_count / count(*) AS yes_pct
FROM ({cells("members", _PREVALENCE_FLAGS, "VARCHAR", "cohort_id")})
WHERE name NOT IN ('current_medication', 'other_medication')
GROUP BY cohort_id, name HAVING family != 'complication' OR yes_count > 0"""

COHORT_FOLLOWUP_OUTCOMES = f"""
WITH {MEMBERS},
everyone AS (SELECT *, {FOLLOWED_UP} AS is_followed FROM cohort_filters LEFT JOIN members USING (cohort_id))
SELECT cohort_id, name AS outcome, count(case_id) AS patients, count(*) FILTER (is_followed) AS followed_up,
    {yes_count("value")} AS yes_count, coalesce(100 * yes_count / nullif(followed_up, 0), 0) AS yes_pct
FROM ({cells("everyone", registry.FOLLOW_UP_FLAGS, "VARCHAR", "cohort_id, case_id, is_followed")})
GROUP BY cohort_id, name"""

_OUTCOMES = (
    "complication",
    "no_complication_recorded",
    "readmission",
    "death_in_hospital",
    "death",
)

COHORT_OUTCOME_SUMMARY = f"""
WITH {MEMBERS},
outcomes AS (
    SELECT cohort_id, {yes(registry.TARGET)} AS complication, complication_count = 0 AS no_complication_recorded,
        {yes("readmission")} AS readmission, {yes("death_in_hospital")} AS death_in_hospital,
        {yes("members.death_in_hospital")} OR {yes("death_post_discharge")} AS death
    FROM members)
SELECT cohort_id, name AS outcome, count(*) FILTER (value) AS patients, count(*) - patients AS other_patients,
    100 * patients / count(*) AS patients_pct
FROM ({cells("outcomes", _OUTCOMES, "BOOLEAN", "cohort_id")}) GROUP BY cohort_id, name"""

_MEASURES = (
    *registry.PRE_OP_LABS,
    "surgery_duration",
    "stay_duration",
    "wait_days",
    "comorbidity_count",
    "complication_count",
)

COHORT_MEASURE_STATS = f"""
WITH {MEMBERS}
SELECT cohort_id, name AS measure, count(*) AS n, count(*) FILTER (value = 0) AS zeros, avg(value) AS mean,
    quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM ({cells("members", _MEASURES, "DOUBLE", "cohort_id")}) WHERE value IS NOT NULL GROUP BY cohort_id, name"""

COHORT_LAB_CORRELATIONS = f"""
WITH {MEMBERS},
labs AS (FROM ({cells("members", registry.PRE_OP_LABS, "DOUBLE", "cohort_id, case_id")}) WHERE value IS NOT NULL),
found AS (
    SELECT cohort_id, a.name AS lab_a, b.name AS lab_b, count(*) AS n, {correlation("a.value", "b.value")} AS r
    FROM labs a JOIN labs b USING (cohort_id, case_id) GROUP BY cohort_id, a.name, b.name),
wanted AS (
    SELECT cohort_id, lab_a, lab_b
    FROM cohort_filters, unnest({list(registry.PRE_OP_LABS)}) a(lab_a), unnest({list(registry.PRE_OP_LABS)}) b(lab_b)
    WHERE lab_a < lab_b)
SELECT cohort_id, lab_a, lab_b, coalesce(n, 0) AS n, r FROM wanted LEFT JOIN found USING (cohort_id, lab_a, lab_b)"""
