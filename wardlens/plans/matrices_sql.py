"""DuckDB reference queries for the encoding jobs."""

from collections.abc import Sequence

from wardlens import registry
from wardlens.plans.common_sql import (
    LABELLED,
    RECORDED,
    cells,
    format_each,
    finite,
    yes,
)


def _vocabulary_ctes(table: str) -> str:
    """Build the CTEs for the string predictors' ``vocabulary`` and each case's label-encoded ``codes``."""
    return f"""
    texts AS ({cells(table, registry.PREDICTOR_TEXT, "VARCHAR")}),
    counted AS (
        SELECT name, value, count(*) AS patients FROM texts WHERE value IS NOT NULL GROUP BY name, value
        UNION ALL SELECT name, 'Unknown', 0 FROM texts GROUP BY name HAVING count(value) = 0),
    vocabulary AS (
        SELECT *, (row_number() OVER (PARTITION BY name ORDER BY value) - 1)::INTEGER AS code,
            row_number() OVER (PARTITION BY name ORDER BY patients DESC, value) = 1 AS is_fill,
            count(*) OVER (PARTITION BY name) AS levels
        FROM counted),
    codes AS (
        SELECT case_id, place, code, levels FROM texts JOIN vocabulary USING (name, value)
        UNION ALL SELECT case_id, place, code, levels FROM texts JOIN vocabulary USING (name)
        WHERE texts.value IS NULL AND is_fill)"""


def _numbers_and_flags(table: str, numeric_cols: Sequence[str]) -> str:
    """Build a query for the numeric (part 0) and flag (part 2) features, which precede and follow the string ones."""
    return f"""
    SELECT case_id, 0 AS part, place, 0 AS level,
        coalesce(value, quantile_cont(value, 0.5) OVER (PARTITION BY place), 0) AS entry
    FROM ({cells(table, numeric_cols, "DOUBLE")})
    UNION ALL SELECT case_id, 2, place, 0, {yes("value")}::DOUBLE
    FROM ({cells(table, registry.PREDICTOR_FLAGS, "VARCHAR")})"""


ONE_HOT_NOMINALS = f"""
WITH nominals AS ({cells("surgical_cases", registry.NOMINAL_COLUMNS, "VARCHAR")}),
levels AS (
    SELECT place, value AS level FROM nominals WHERE value IS NOT NULL GROUP BY place, value
    QUALIFY count(*) OVER (PARTITION BY place) BETWEEN 2 AND 10)
SELECT case_id, list((value IS NOT DISTINCT FROM level)::INTEGER ORDER BY place, level) AS indicators,
    coalesce(list(name || '_' || level ORDER BY place) FILTER (value = level), []) AS active
FROM nominals JOIN levels USING (place) GROUP BY case_id"""

LABEL_VOCABULARY = f"""
WITH {_vocabulary_ctes("surgical_cases")} SELECT name AS column_name, value, code, patients, is_fill FROM vocabulary"""

_DAYS = "floor((epoch_us({0}) - epoch_us(min({0}) OVER ())) / 86400e6) AS {0}"

TRAINING_MATRIX = f"""
WITH {LABELLED}, {_vocabulary_ctes("labelled")},
dated AS (SELECT * REPLACE ({format_each(_DAYS, registry.DATE_COLUMNS)}) FROM labelled),
entries AS (
    {_numbers_and_flags("dated", (*registry.DATE_COLUMNS, *registry.PREDICTOR_NUMBERS))}
    UNION ALL SELECT case_id, 1, place, 0, code FROM codes),
varied AS (SELECT part, place FROM entries GROUP BY part, place HAVING min(entry) < max(entry))
SELECT case_id, label, list(entry ORDER BY part, place) AS features
FROM entries JOIN varied USING (part, place) JOIN labelled USING (case_id) GROUP BY case_id, label"""

DESIGN_MATRIX = f"""
WITH {RECORDED}, {_vocabulary_ctes("recorded")},
entries AS (
    {_numbers_and_flags("recorded", registry.PREDICTOR_NUMBERS)}
    UNION ALL SELECT case_id, 1, place, 0, code FROM codes WHERE levels > 10
    UNION ALL SELECT case_id, 1, place, level, (code = level)::DOUBLE
    FROM (SELECT *, unnest(range(1, levels)) AS level FROM codes WHERE levels <= 10))
SELECT case_id, list(entry ORDER BY part, place, level) AS features FROM entries GROUP BY case_id"""

_MEDIAN_FILLED = "coalesce({0}, {0}_median)"
_MOMENTS = (
    "any_value({0}_median) AS {0}_median, avg({0}) AS {0}_mean,"
    " if(min({0}) < max({0}), stddev_pop({0}), 1) AS {0}_deviation"
)
_STANDARDIZED = (
    f"(coalesce({finite('{0}')}, {{0}}_median) - {{0}}_mean) / {{0}}_deviation AS {{0}}"
)

STANDARDIZE_REQUESTS = f"""
WITH {RECORDED},
medians AS (
    SELECT {format_each("coalesce(quantile_cont({0}, 0.5), 0) AS {0}_median", registry.REQUEST_NUMBERS)} FROM recorded),
filled AS (SELECT * REPLACE ({format_each(_MEDIAN_FILLED + " AS {0}", registry.REQUEST_NUMBERS)}) FROM recorded, medians)
SELECT DISTINCT request_id, {format_each(_STANDARDIZED, registry.REQUEST_NUMBERS)}
FROM risk_requests, (SELECT {format_each(_MOMENTS, registry.REQUEST_NUMBERS)} FROM filled)"""
