"""DuckDB SQL reference queries for the correlation jobs. Each pair is ranked and correlated independently."""

from collections.abc import Sequence

from wardlens import registry
from wardlens.plans.common_sql import (
    CASES,
    cells,
    correlation,
    format_each,
    snap_to_zero,
    yes,
)

_VARIABLES = tuple(
    name
    for name in registry.CASE_COLUMNS
    if name in (*registry.MEASURES, *registry.FLAGS)
)
_ENCODED = f"{CASES}, encoded AS (SELECT * REPLACE ({format_each(yes('{0}') + ' AS {0}', registry.FLAGS)}) FROM cases)"


def matrices(columns: Sequence[str]) -> str:
    """Build CTEs over ``encoded``, including ``variables`` and the pairwise-complete ``pearson`` and ``spearman``."""
    centred_rank = "(sum(copies) OVER (PARTITION BY a, b ORDER BY {0}) - sum(copies) OVER (PARTITION BY a, b ORDER BY -{0})) / 2"
    rank_correlation = "sum(copies * x * y) / nullif(sqrt(sum(copies * x * x) * sum(copies * y * y)), 0)"
    return f"""
    long AS ({cells("encoded", columns, "DOUBLE")}),
    variables AS (
        SELECT place, name, count(DISTINCT value) AS levels, var_samp(value) AS variance FROM long GROUP BY ALL),
    pairs AS (
        SELECT a.place AS a, b.place AS b, a.name AS var_a, b.name AS var_b FROM variables a, variables b
        WHERE a.name < b.name),
    points AS NOT MATERIALIZED (
        SELECT a.place AS a, b.place AS b, a.value AS x, b.value AS y FROM long a JOIN long b USING (case_id)
        WHERE a.name < b.name AND a.value IS NOT NULL AND b.value IS NOT NULL),
    tallies AS (SELECT a, b, x, y, count(*) AS copies FROM points GROUP BY ALL),
    ranks AS (SELECT a, b, copies, {centred_rank.format("x")} AS x, {centred_rank.format("y")} AS y FROM tallies),
    pearson AS (
        SELECT var_a, var_b, coalesce(n, 0) AS n, r FROM pairs LEFT JOIN (
            SELECT a, b, count(*) AS n, {correlation("x", "y")} AS r FROM points GROUP BY a, b) USING (a, b)),
    spearman AS (
        SELECT var_a, var_b, coalesce(n, 0) AS n, r FROM pairs LEFT JOIN (
            SELECT a, b, sum(copies)::BIGINT AS n, {snap_to_zero(rank_correlation)} AS r
            FROM ranks GROUP BY a, b) USING (a, b)),
    strong AS (
        FROM (SELECT 'pearson' AS method, * FROM pearson UNION ALL SELECT 'spearman', * FROM spearman)
        WHERE round(abs(r), 9) >= 0.5),
    condemned AS (
        SELECT if((a.levels, a.place) < (b.levels, b.place), var_a, var_b) AS name, max(abs(r)) AS max_abs_r
        FROM pearson JOIN variables a ON var_a = a.name JOIN variables b ON var_b = b.name
        WHERE abs(r) > 0.95 GROUP BY 1)"""


_MATRICES = f"WITH {_ENCODED}, {matrices(_VARIABLES)}"

PEARSON_MATRIX = f"{_MATRICES} FROM pearson"

SPEARMAN_MATRIX = f"{_MATRICES} FROM spearman"

TOP_VARIANCE_BLOCK = f"""{_MATRICES},
top AS (
    SELECT name, (row_number() OVER (ORDER BY printf('%.9e', variance)::DOUBLE DESC NULLS LAST, name))::INTEGER AS nth
    FROM variables QUALIFY nth <= 30)
SELECT a.name AS var_a, b.name AS var_b, a.nth AS rank_a, b.nth AS rank_b, p.r AS pearson, s.r AS spearman
FROM top a JOIN top b ON a.nth < b.nth
JOIN pearson p ON p.var_a = least(a.name, b.name) AND p.var_b = greatest(a.name, b.name)
JOIN spearman s ON s.var_a = p.var_a AND s.var_b = p.var_b"""

THEMED_BLOCKS = f"""
WITH {_ENCODED}, {matrices((*_VARIABLES, "comorbidity_count", "complication_count"))},
themed AS (
    SELECT theme, place, name FROM variables JOIN (VALUES
        ('demographic', '^(age|weight|height|bmi)$'),
        ('history', 'hypertension|diabetes|cad|copd|ckd|comorbidity'),
        ('outcome', 'complication|death|readmission|duration')) themes(theme, pattern) ON regexp_matches(name, pattern)
    QUALIFY row_number() OVER (PARTITION BY theme ORDER BY place) <= 10)
SELECT a.theme, a.name AS var_a, b.name AS var_b, n, r
FROM themed a JOIN themed b ON a.theme = b.theme AND a.place < b.place
JOIN pearson p ON p.var_a = least(a.name, b.name) AND p.var_b = greatest(a.name, b.name)"""

ENCODE_FOR_CORRELATION = f"""{_MATRICES}
SELECT name AS variable, levels AS distinct_values,
    CASE WHEN levels <= 1 THEN 'constant' WHEN max_abs_r IS NULL THEN 'kept' ELSE 'correlated' END AS verdict, max_abs_r
FROM variables LEFT JOIN condemned USING (name)"""

CORRELATION_REPORT = f"""{_MATRICES}
SELECT *, (row_number() OVER (PARTITION BY method ORDER BY round(abs(r), 9) DESC, var_a, var_b))::INTEGER
    AS strength_rank
FROM strong"""
