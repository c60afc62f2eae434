"""DuckDB reference queries for the cleaning jobs. KNN imputation uses brute-force neighbour search."""

from wardlens import registry
from wardlens.plans.common_sql import (
    BMI,
    CASES,
    DERIVED_MEASURES,
    FOLLOWED_UP,
    RECORDED,
    TEXT_COLUMNS,
    bmi_band,
    cells,
    format_each,
)

_MODE_FILL_COLUMNS = ("governorate", "marital_status", *registry.HISTORY_FLAGS)
_CONDITIONAL_MODE_FILL_COLUMNS = (
    "emergency_status",
    "anesthesia_type",
    "anesthesia_way",
)
_CONSTANT_FILL_COLUMNS = ("extubation", "icd10")
_EXCLUDED_COLUMNS = (*registry.IDENTITY_COLUMNS, *registry.SPARSE_COLUMNS)

_FILLS = f"""
fillable AS ({cells("recorded", (*registry.BODY_MEASURES, *_MODE_FILL_COLUMNS, *_CONDITIONAL_MODE_FILL_COLUMNS, *_CONSTANT_FILL_COLUMNS), "VARCHAR")}),
modes AS (
    SELECT name, value AS commonest FROM fillable WHERE value IS NOT NULL GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1),
fills AS (
    SELECT name AS column_name,
        CASE WHEN name IN {_MODE_FILL_COLUMNS} THEN 'mode' WHEN name IN {_CONDITIONAL_MODE_FILL_COLUMNS} THEN 'gated_mode'
             WHEN name IN {_CONSTANT_FILL_COLUMNS} THEN 'constant' ELSE 'knn' END AS method,
        gaps AS filled, CASE method WHEN 'constant' THEN 'Unknown' WHEN 'knn' THEN NULL ELSE commonest END AS fill_value
    FROM (SELECT name, count(*) - count(value) AS gaps, count(*) AS total FROM fillable GROUP BY name)
    LEFT JOIN modes USING (name)
    WHERE gaps > 0 AND (gaps < total OR method = 'constant') AND (method != 'gated_mode' OR gaps * 5 < total))"""


def _knn_mean(target: str) -> str:
    a, b = (name for name in registry.BODY_MEASURES if name != target)
    sq_diff_a, sq_diff_b = (f"pow(r.{name} - d.{name}, 2)" for name in (a, b))
    return f"""
    SELECT r.case_id, list_avg(min_by(
        d.{target}, (round(coalesce(({sq_diff_a} + {sq_diff_b}) / 2, {sq_diff_a}, {sq_diff_b}), 6), d.case_id), 5)) AS near_{target}
    FROM body r, body d
    WHERE r.{target} IS NULL AND d.{target} IS NOT NULL AND coalesce({sq_diff_a}, {sq_diff_b}) IS NOT NULL
    GROUP BY r.case_id"""


_IMPUTED = f"""
body AS (SELECT case_id, weight, height, bmi FROM recorded),
imputed AS (
    SELECT case_id, {format_each("coalesce({0}, near_{0}, avg({0}) OVER ()) AS new_{0}", registry.BODY_MEASURES)}
    FROM body {" ".join(f"LEFT JOIN ({_knn_mean(name)}) USING (case_id)" for name in registry.BODY_MEASURES)})"""

_RECODES = """
    CASE blood_group WHEN 'yes' THEN 'Unknown' WHEN 'nan' THEN NULL ELSE blood_group END AS blood_group,
    if(insurance = 'ensurance', 'insurance', insurance) AS insurance,
    if(marital_status = '2', (SELECT commonest FROM modes WHERE name = 'marital_status'), marital_status)
        AS marital_status"""
_YES_NO_COLUMNS = f"""
recoded_cells AS ({cells("recoded", TEXT_COLUMNS, "VARCHAR")}),
yes_no AS (
    SELECT coalesce(list(name), []) AS detected FROM (
        SELECT name FROM recoded_cells GROUP BY name
        HAVING count(DISTINCT value) <= 3 AND bool_or(lower(value) IN ('yes', 'no', 'true', 'false', '1', '0'))))"""
_NORMALIZED = (
    "CASE WHEN lower({0}) IN ('true', '1') THEN 'yes' WHEN lower({0}) IN ('false', '0') THEN 'no'"
    " ELSE nullif(lower({0}), 'nan') END"
)

_QUARTILES = format_each(
    "quantile_cont({0}, 0.25) AS {0}_q1, quantile_cont({0}, 0.75) AS {0}_q3",
    registry.OUTLIER_MEASURES,
)
_OUTLIER_FLAGS = format_each(
    "coalesce(greatest({0}_q1 - {0}, {0} - {0}_q3) > 1.5 * ({0}_q3 - {0}_q1) + 1e-9, false)::INTEGER AS {0}_outlier",
    registry.OUTLIER_MEASURES,
)
_CLAMPED = ", ".join(
    f"CASE WHEN {name} < {low} THEN {low} WHEN {name} > {high} THEN {high} ELSE {name} END AS {name}"
    for name, low, high in (("weight", 20, 300), ("height", 100, 250), ("bmi", 10, 60))
)

IMPUTATION_LOG = f"WITH {RECORDED}, {_FILLS} SELECT * FROM fills"

KNN_IMPUTE_BODY = f"""
WITH {RECORDED}, {_IMPUTED}
SELECT case_id, {format_each("new_{0} AS {0}", registry.BODY_MEASURES)},
    {format_each("(body.{0} IS NULL AND new_{0} IS NOT NULL)::INTEGER", registry.BODY_MEASURES, " + ")} AS filled
FROM body JOIN imputed USING (case_id)"""

NORMALIZE_SPELLINGS = f"""
WITH {RECORDED}, {_FILLS}, recoded AS (SELECT * REPLACE ({_RECODES}) FROM recorded), {_YES_NO_COLUMNS}
SELECT case_id, name AS column_name, raw.value AS old_value,
    if(list_contains(detected, name), {_NORMALIZED.format("r.value")}, r.value) AS new_value
FROM ({cells("recorded", TEXT_COLUMNS, "VARCHAR")}) raw JOIN recoded_cells r USING (case_id, name), yes_no
WHERE old_value IS DISTINCT FROM new_value"""

FLAG_AND_CAP_OUTLIERS = f"""
WITH {RECORDED}
SELECT case_id, {_CLAMPED}, stay_duration, {_OUTLIER_FLAGS} FROM recorded, (SELECT {_QUARTILES} FROM recorded)"""

DERIVE_CASE_FEATURES = f"""
WITH {CASES}
SELECT case_id, {BMI} AS bmi, {bmi_band(BMI)} AS bmi_category, age_group, comorbidity_count, medication_count,
    complication_count, creatinine_delta_d1, na_delta_d1, hb_delta_d1, wait_days
FROM cases"""

_OTHER_TEXT = [
    name
    for name in TEXT_COLUMNS
    if name not in (*registry.FLAGS, *_EXCLUDED_COLUMNS, "bmi_category")
]
_PANEL_FLAGS = ", ".join(
    f"({' + '.join(labs)} IS NOT NULL)::INTEGER AS {name}"
    for name, labs in registry.LAB_PANELS.items()
)

CLEAN_REGISTRY = f"""
WITH {RECORDED}, {_FILLS}, {_IMPUTED},
filled AS (
    SELECT recorded.* REPLACE (
        new_weight AS weight, new_height AS height,
        {format_each("coalesce({0}, chosen['{0}']) AS {0}", (*_MODE_FILL_COLUMNS, *_CONDITIONAL_MODE_FILL_COLUMNS, *_CONSTANT_FILL_COLUMNS))})
    FROM recorded JOIN imputed USING (case_id), (SELECT map(list(column_name), list(fill_value)) AS chosen FROM fills)),
recoded AS (
    SELECT * REPLACE ({BMI} AS bmi, {_RECODES}), {_PANEL_FLAGS}, {FOLLOWED_UP}::INTEGER AS follow_up_available
    FROM filled),
{_YES_NO_COLUMNS},
capped AS (
    SELECT recoded.* REPLACE ({_CLAMPED}), {_OUTLIER_FLAGS} FROM recoded, (SELECT {_QUARTILES} FROM recoded)),
normalized AS (
    SELECT capped.* EXCLUDE ({", ".join(_EXCLUDED_COLUMNS)}) REPLACE (
        {bmi_band("bmi")} AS bmi_category, {format_each(_NORMALIZED + " AS {0}", registry.FLAGS)},
        {format_each("if(list_contains(detected, '{0}'), " + _NORMALIZED + ", {0}) AS {0}", _OTHER_TEXT)})
    FROM capped, yes_no)
SELECT *, {DERIVED_MEASURES} FROM normalized"""
