"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from wardlens import registry
from wardlens.plans.common_sql import RECORDED, yes_count
from wardlens.plans.scoring_sql import SCORES

SCORE_REQUEST_STREAM = f"WITH {SCORES} FROM scores"

LATEST_CASE_RISK_STREAM = f"WITH {SCORES} FROM latest_scores"

_BOUNDS_VIOLATIONS = ", ".join(
    f"CASE WHEN NOT isnan({name}) AND {name} NOT BETWEEN {low} AND {high} THEN '{name}' END"
    for name, (low, high) in registry.REQUEST_BOUNDS.items()
)

VALIDATE_REQUEST_STREAM = f"""
SELECT request_id, len(broken) = 0 AS is_valid, broken
FROM (
    SELECT DISTINCT request_id, list_filter([{_BOUNDS_VIOLATIONS}], lambda name: name IS NOT NULL) AS broken FROM risk_requests)"""

FOLLOWUP_STATE_STREAM = f"""
SELECT case_id, call_id, called_at, received_at, answered_call, {", ".join(registry.FOLLOW_UP_FLAGS)}
FROM followup_calls WHERE case_id IS NOT NULL AND called_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY called_at DESC, call_id DESC, received_at DESC) = 1"""

MONTHLY_OVERVIEW_STREAM = f"""
WITH {RECORDED}
SELECT strftime(admission_date, '%Y-%m') AS admission_month, count(*) AS patients,
    {yes_count(registry.TARGET)} AS complications,
    {yes_count("death_in_hospital")} + {yes_count("death_post_discharge")} AS deaths,
    avg(age) AS mean_age, avg(stay_duration) AS mean_stay, 100 * complications / patients AS complication_pct
FROM recorded WHERE admission_date IS NOT NULL GROUP BY 1"""
