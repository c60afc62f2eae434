"""DuckDB SQL reference queries for the data quality jobs."""

from wardlens import registry
from wardlens.plans.common_sql import (
    RECORDED,
    TEXT_COLUMNS,
    bmi_band,
    cells,
    format_each,
)

_NON_KEY_COLUMNS = ", ".join(registry.CASE_COLUMNS[1:])
_SUMMARY = "name, count(*) AS total, count(*) - count(value) AS missing, count(DISTINCT value) AS levels"
_PROFILE = f"""{RECORDED},
texts AS ({cells("recorded", TEXT_COLUMNS, "VARCHAR")}),
numbers AS ({cells("recorded", registry.MEASURES, "DOUBLE")}),
times AS ({cells("recorded", registry.DATE_COLUMNS, "TIMESTAMP")}),
profile AS (
    SELECT 'text' AS kind, {_SUMMARY},
        coalesce(bool_or(lower(value) IN ('yes', 'no', 'true', 'false', '1', '0')), false) AS has_answer
    FROM texts GROUP BY name
    UNION ALL SELECT 'number', {_SUMMARY}, false FROM numbers GROUP BY name
    UNION ALL SELECT 'time', {_SUMMARY}, false FROM times GROUP BY name)"""

QUALITY_REPORT = f"""
WITH {_PROFILE}
SELECT 'table' AS subject,
    unnest(['rows', 'columns', 'number_columns', 'text_columns', 'time_columns', 'columns_with_missing',
            'missing_cells', 'missing_pct', 'duplicate_rows']) AS metric,
    unnest([max(total), count(*), count_if(kind = 'number'), count_if(kind = 'text'), count_if(kind = 'time'),
            count_if(missing > 0), sum(missing), 100 * sum(missing) / sum(total),
            max(total) - (SELECT count(*) FROM (SELECT DISTINCT {_NON_KEY_COLUMNS} FROM recorded))]::DOUBLE[]) AS value
FROM profile
UNION ALL SELECT name, 'missing', missing FROM profile
UNION ALL SELECT name, 'missing_pct', 100 * missing / total FROM profile
UNION ALL (SELECT name, 'missing_rank', row_number() OVER (ORDER BY missing DESC, name) AS place
           FROM profile WHERE missing > 0 QUALIFY place <= 25)
UNION ALL SELECT name, 'distinct', levels FROM profile WHERE kind = 'text'
UNION ALL (SELECT name, 'top:' || value, count(*) FROM texts JOIN profile USING (name)
           WHERE levels <= 10 AND value IS NOT NULL GROUP BY name, value
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) <= 5)
UNION ALL SELECT name, unnest(['mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
    unnest([avg(value), stddev_samp(value), min(value), quantile_cont(value, 0.25), quantile_cont(value, 0.5),
            quantile_cont(value, 0.75), max(value)])
FROM numbers GROUP BY name"""

SCREEN_COLUMNS = f"""
WITH {_PROFILE}
SELECT name AS column_name, 100 * missing / total AS missing_pct, levels AS distinct_values,
    missing * 5 > total * 4 AS is_sparse, levels <= 1 AS is_constant,
    kind = 'text' AND levels > 10 AND name NOT IN ('descriptions', 'pathology_description') AS is_high_cardinality,
    levels <= 3 AND has_answer AS is_yes_no
FROM profile"""

DUPLICATE_CASES = f"""
WITH {RECORDED},
copied AS (SELECT list(case_id) AS ids FROM recorded GROUP BY {_NON_KEY_COLUMNS} HAVING count(*) > 1)
SELECT unnest(list_sort(ids)[2:]) AS case_id, list_min(ids) AS first_case_id, len(ids) AS copies FROM copied"""

VALIDATION_ISSUES = f"""
WITH {RECORDED}
SELECT case_id, 'bmi_category' AS rule, bmi AS observed, {bmi_band("bmi")} AS repaired
FROM recorded WHERE bmi_category != {bmi_band("bmi")}
UNION ALL SELECT case_id, 'age_range', age, NULL FROM recorded WHERE age NOT BETWEEN 0 AND 120
UNION ALL SELECT case_id, 'weight_range', weight, NULL FROM recorded WHERE weight NOT BETWEEN 20 AND 300
UNION ALL SELECT case_id, 'height_range', height, NULL FROM recorded WHERE height NOT BETWEEN 100 AND 250
UNION ALL SELECT case_id, 'date_order', (epoch_us(surgery_date) - epoch_us(admission_date)) / 3600e6, NULL
FROM recorded WHERE surgery_date < admission_date"""

REPAIRED_CASES = f"""
WITH {RECORDED}
SELECT * REPLACE (if(bmi_category != {bmi_band("bmi")}, {bmi_band("bmi")}, bmi_category) AS bmi_category)
FROM recorded"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_set, {len(columns)} AS size, {format_each('({0} IS NULL)::INTEGER', columns, ' + ')} AS gaps"
    " FROM recorded"
    for name, columns in (
        ("body", ("weight", "height", "bmi")),
        ("pre_labs", registry.PRE_OP_LABS),
        ("post_labs", registry.DAY_1_LABS),
        ("discharge_labs", registry.DISCHARGE_LABS),
        ("followup", registry.FOLLOW_UP_COLUMNS),
    )
)

MISSING_BY_COLUMN_SET = f"""
WITH {RECORDED}
SELECT column_set, count(*) AS patients, count(*) FILTER (gaps > 0) AS missing_any,
    count(*) FILTER (gaps = size) AS missing_all, count(*) FILTER (gaps = 0) AS complete
FROM ({_NULL_COUNTS}) GROUP BY column_set"""
