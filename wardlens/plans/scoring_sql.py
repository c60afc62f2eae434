"""DuckDB SQL reference queries for the scoring jobs. Requests are scored by joining them to the model's terms."""

from wardlens import registry
from wardlens.plans.common_sql import (
    BMI,
    LABELLED,
    WAIT_DAYS,
    bmi_band,
    cells,
    format_each,
    finite,
    flag_count,
    risk_percentage,
    risk_tier,
    yes,
)

_NUMBERS = (*registry.REQUEST_NUMBERS, *registry.DERIVED_PREDICTORS)
_TEXT = (*registry.NOMINAL_COLUMNS, *registry.PREDICTOR_FLAGS)
_NULL_TOKENS = "('', 'nan', 'none', 'unknown')"

_REQUESTS = f"""
delivered AS (SELECT DISTINCT * FROM risk_requests),
requests AS (
    SELECT * REPLACE (
        coalesce(bmi, {BMI}) AS bmi, coalesce(wait_days, {WAIT_DAYS}) AS wait_days,
        coalesce(comorbidity_count, {flag_count(registry.HISTORY_FLAGS)}) AS comorbidity_count,
        coalesce(medication_count, {flag_count(registry.COUNTED_MEDICATIONS)}) AS medication_count)
    FROM (SELECT * REPLACE ({format_each(finite("{0}") + " AS {0}", registry.REQUEST_NUMBERS)}) FROM delivered))"""

_FEATURES = f"""{_REQUESTS},
terms AS (
    SELECT r.request_id, m.*, n.value AS number, t.value AS typed,
        coalesce(r.bmi, (SELECT fill_value FROM deployed_model WHERE feature = 'bmi')) AS final_bmi
    FROM requests r JOIN deployed_model m ON kind != 'intercept'
    LEFT JOIN ({cells("requests", _NUMBERS, "DOUBLE", "request_id")}) n
        ON n.request_id = r.request_id AND n.name = feature
    LEFT JOIN ({cells("requests", _TEXT, "VARCHAR", "request_id")}) t
        ON t.request_id = r.request_id AND t.name = feature),
features AS (
    SELECT request_id, feature, slot, coefficient,
        CASE WHEN list_contains(levels, typed) OR lower(typed) NOT IN {_NULL_TOKENS} THEN typed
             WHEN feature = 'bmi_category' THEN if(final_bmi = 0, 'normal', {bmi_band("final_bmi")}) END AS level,
        CASE WHEN kind = 'number' THEN coalesce(number, fill_value) WHEN level IS NULL THEN fill_value
             ELSE coalesce(list_position(levels, level) - 1, 0) END AS encoded,
        (encoded - center) / scale AS scaled
    FROM terms)"""

SCORES = f"""{_FEATURES},
log_odds AS (
    SELECT request_id,
        sum(coefficient * scaled) + (SELECT coefficient FROM deployed_model WHERE kind = 'intercept') AS z
    FROM features GROUP BY request_id),
scores AS (
    SELECT request_id, 1 / (1 + exp(-z)) AS probability, (probability > 0.5)::INTEGER AS prediction,
        {risk_percentage("probability")} AS risk_pct, {risk_tier("risk_pct")} AS tier
    FROM log_odds),
latest_scores AS (
    SELECT case_id, request_id, submitted_at, probability, risk_pct, tier FROM scores JOIN requests USING (request_id)
    WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY submitted_at DESC, request_id DESC) = 1)"""

SCORE_REQUESTS = f"WITH {SCORES} FROM scores"

PREPARE_REQUEST_FEATURES = f"""
WITH {_FEATURES}
SELECT request_id, list(encoded ORDER BY slot) AS encoded, list(scaled ORDER BY slot) AS scaled
FROM features GROUP BY request_id"""

REQUEST_RISK_FACTORS = f"""
WITH {_REQUESTS}
SELECT request_id,
    list_filter([
        CASE WHEN age >= 65 THEN 'advanced_age' END, CASE WHEN bmi >= 30 THEN 'obesity' END,
        CASE WHEN comorbidity_count >= 3 THEN 'multiple_comorbidities' END,
        CASE WHEN {yes("ckd")} OR {yes("dialysis")} THEN 'renal_disease' END,
        CASE WHEN emergency_status ILIKE '%emergency%' THEN 'emergency_surgery' END,
        CASE WHEN pre_creatinine > 1.2 THEN 'elevated_creatinine' END,
        CASE WHEN pre_hb < 12 THEN 'low_hemoglobin' END], lambda factor: factor IS NOT NULL) AS factors,
    len(factors)::INTEGER AS factor_count
FROM requests"""

REQUEST_FEATURE_DIFF = f"""
WITH {_FEATURES},
pairs AS (
    SELECT request_id, case_id,
        lag(request_id) OVER (PARTITION BY case_id ORDER BY submitted_at, request_id) AS previous_id
    FROM requests WHERE case_id IS NOT NULL)
SELECT p.request_id, n.feature, case_id, previous_id, o.scaled AS old_value, n.scaled AS new_value,
    (row_number() OVER (PARTITION BY p.request_id ORDER BY round(abs(n.scaled - o.scaled), 9) DESC, n.slot))::INTEGER
        AS change_rank
FROM pairs p JOIN features n ON n.request_id = p.request_id
JOIN features o ON o.request_id = previous_id AND o.slot = n.slot
WHERE abs(n.scaled - o.scaled) > 0.001 QUALIFY change_rank <= 20"""

INPUT_PRESERVATION = f"""
WITH {_REQUESTS},
fates AS (
    SELECT name, value, feature IS NOT NULL AS used,
        CASE WHEN value IS NULL OR feature IS NULL THEN NULL
             WHEN kind = 'number' THEN if(isfinite(value::DOUBLE), 'preserved', 'blanked')
             WHEN list_contains(levels, value) THEN 'preserved'
             WHEN lower(value) IN {_NULL_TOKENS} THEN 'blanked' ELSE 'unseen' END AS fate
    FROM ({cells("delivered", registry.REQUEST_FIELDS, "VARCHAR", "request_id")})
    LEFT JOIN deployed_model ON name = feature)
SELECT name AS field, used, count(value) AS supplied,
    {format_each("count(*) FILTER (fate = '{0}') AS {0}", ("preserved", "blanked", "unseen"))}
FROM fates GROUP BY name, used"""

DEPLOYED_MODEL_BACKTEST = f"""
WITH {LABELLED}, {SCORES}
SELECT tier, count(*) AS patients, sum(label)::BIGINT AS complications, 100 * avg(label) AS complication_pct,
    avg(probability) AS mean_probability
FROM latest_scores JOIN labelled USING (case_id) GROUP BY tier"""
