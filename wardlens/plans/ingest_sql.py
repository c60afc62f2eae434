"""DuckDB reference queries for the ingest jobs."""

from wardlens import registry
from wardlens.plans.common_sql import FOLLOWED_UP, RECORDED, format_each, yes
from wardlens.sources.ward_exports import EXPORT_FIELDS


def _cast_field_sql(name: str) -> str:
    field = f"fields[{EXPORT_FIELDS.index(name) + 1}]"
    if name in registry.MEASURES:
        return rf"CASE WHEN regexp_full_match({field}, ' *[+-]?\d+(\.\d+)? *') THEN {field}::DOUBLE END AS {name}"
    if name in registry.DATE_COLUMNS:
        return f"CASE WHEN length({field}) = 19 THEN try_strptime({field}, '%Y-%m-%d %H:%M:%S') END AS {name}"
    return f"nullif({field}, '') AS {name}"


def _merge_column_sql(name: str) -> str:
    stored = (
        f"if(isnan(c.{name}), NULL, c.{name})"
        if name in registry.MEASURES
        else f"c.{name}"
    )
    return f"CASE WHEN line_id IS NULL THEN {stored} ELSE w.{name} END AS {name}"


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_VALIDATED_LINES = rf"""
split AS (
    SELECT line_id, regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)*') AS is_well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS found
    FROM export_lines WHERE line_text != '' AND NOT starts_with(line_text, 'Case,')),
judged AS (
    SELECT line_id, is_well_quoted AND len(found) = 16 AND regexp_full_match(found[1], '\d{{1,18}}') AS accepted,
        CASE WHEN accepted THEN found END AS fields
    FROM split)"""

LOAD_REGISTRY_EXPORT = f"""
WITH {_VALIDATED_LINES}
SELECT line_id, accepted, fields[1]::BIGINT AS case_id, {", ".join(map(_cast_field_sql, EXPORT_FIELDS[1:]))} FROM judged"""

_NUMBERS = [name for name in EXPORT_FIELDS if name in registry.MEASURES]
_NUMBER_TEXTS = ", ".join(
    f"trim(fields[{EXPORT_FIELDS.index(name) + 1}], ' ') AS {name}" for name in _NUMBERS
)
_PARSE_NUMBER = (
    r"CASE WHEN regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast({0} AS DOUBLE))"
    " THEN try_cast({0} AS DOUBLE) END AS {0}"
)

COERCE_EXPORT_NUMBERS = f"""
WITH {_VALIDATED_LINES},
texts AS (SELECT line_id, fields[1]::BIGINT AS case_id, {_NUMBER_TEXTS} FROM judged WHERE accepted),
numbers AS (SELECT line_id, case_id, {format_each(_PARSE_NUMBER, _NUMBERS)} FROM texts)
SELECT line_id, case_id, {format_each("coalesce({0}, quantile_cont({0}, 0.5) OVER (), 0) AS {0}", _NUMBERS)},
    {format_each("(numbers.{0} IS NULL)::INTEGER", _NUMBERS, " + ")} AS filled
FROM numbers"""

UPSERT_REGISTRY_EXPORT = f"""
WITH winners AS (
    SELECT parsed.* FROM ({LOAD_REGISTRY_EXPORT}) parsed JOIN export_lines USING (line_id) WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT coalesce(c.case_id, w.case_id) AS case_id,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN c.case_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
    line_id, {", ".join(map(_merge_column_sql, EXPORT_FIELDS[1:]))}
FROM surgical_cases c FULL JOIN winners w ON c.case_id = w.case_id"""

_LATEST_ANSWER = (
    "first({0} ORDER BY called_at DESC, call_id DESC) FILTER ({0} IS NOT NULL) AS {0}"
)

MERGE_FOLLOWUP_CALLS = f"""
WITH calls AS (
    SELECT * FROM followup_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at DESC) = 1),
answers AS (
    SELECT case_id, count(*) AS used, {format_each(_LATEST_ANSWER, registry.FOLLOW_UP_FLAGS)}
    FROM calls WHERE {yes("answered_call")} AND called_at IS NOT NULL GROUP BY case_id),
merged AS (
    SELECT c.case_id, coalesce(used, 0) AS calls_used, post_discharge_complication_type,
        {format_each("coalesce(a.{0}, c.{0}) AS {0}", registry.FOLLOW_UP_FLAGS)}
    FROM surgical_cases c LEFT JOIN answers a ON c.case_id = a.case_id)
SELECT * EXCLUDE (post_discharge_complication_type), {FOLLOWED_UP}::INTEGER AS follow_up_available FROM merged"""

EXPORT_ANALYSIS_SUBSETS = f"""
WITH {RECORDED}
SELECT 'pre_labs' AS subset, case_id FROM recorded WHERE {" + ".join(registry.PRE_OP_LABS)} IS NOT NULL
UNION ALL SELECT 'post_labs', case_id FROM recorded WHERE {" + ".join(registry.DAY_1_LABS)} IS NOT NULL
UNION ALL SELECT 'discharge_labs', case_id FROM recorded WHERE {" + ".join(registry.DISCHARGE_LABS)} IS NOT NULL
UNION ALL SELECT 'followup', case_id FROM recorded WHERE {FOLLOWED_UP}"""

SNAPSHOT_REGISTRY = "SELECT * FROM surgical_cases"
