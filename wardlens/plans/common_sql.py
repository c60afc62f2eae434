"""DuckDB SQL fragments shared by the jobs' reference queries."""

from collections.abc import Iterable

from wardlens import registry


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """Format a query template for each name and combine the queries with UNION ALL."""
    return format_each(template, names, " UNION ALL ")


def yes(column: str) -> str:
    """Return a predicate that tests a flag for a yes value, treating null as false."""
    return f"coalesce(lower({column}) IN ('yes', 'true', '1'), false)"


def yes_count(column: str) -> str:
    """Return an aggregate that counts the rows where a flag is yes."""
    return f"count(*) FILTER ({yes(column)})"


def flag_count(columns: Iterable[str]) -> str:
    """Return an expression that counts the flags set to yes in each row."""
    return f"({format_each(yes('{0}') + '::INTEGER', columns, ' + ')})"


def finite(column: str) -> str:
    """Return an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def bmi_band(bmi: str) -> str:
    """Return an expression that maps a BMI value to its category."""
    return (
        f"CASE WHEN {bmi} < 18.5 THEN 'underweight' WHEN {bmi} < 25 THEN 'normal'"
        f" WHEN {bmi} < 30 THEN 'overweight' WHEN {bmi} >= 30 THEN 'obese' END"
    )


def risk_percentage(probability: str) -> str:
    """Return an expression that converts a probability to a percentage, using decimal half-up rounding."""
    return f"round((100 * {probability})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def risk_tier(percentage: str) -> str:
    """Return an expression that maps a risk percentage to its tier."""
    return (
        f"CASE WHEN {percentage} < 30 THEN 'low' WHEN {percentage} < 60 THEN 'moderate'"
        f" WHEN {percentage} >= 60 THEN 'high' END"
    )


def snap_to_zero(value: str) -> str:
    """Return an expression that replaces near-zero floating-point noise with 0."""
    return f"CASE WHEN abs({value}) < 1e-10 THEN 0 ELSE {value} END"


def correlation(x: str, y: str) -> str:
    """Return an aggregate for Pearson's r over complete rows, which is null if either variable is constant."""
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {snap_to_zero(f'corr({x}, {y})')} END"


def cells(
    table: str, columns: Iterable[str], as_type: str, id_columns: str = "case_id"
) -> str:
    """Return a query that unpivots to ``id_columns``, ``place`` (index), ``name`` and ``value``, keeping nulls."""
    columns = list(columns)
    return (
        f"SELECT {id_columns}, unnest(range({len(columns)})) AS place, unnest({columns}) AS name,"
        f" unnest([{format_each('{0}::' + as_type, columns)}]) AS value FROM {table}"
    )


TEXT_COLUMNS = tuple(
    name
    for name in registry.CASE_COLUMNS[1:]
    if name not in (*registry.MEASURES, *registry.DATE_COLUMNS)
)
BMI = "CASE WHEN height > 0 THEN weight / ((height / 100) * (height / 100)) END"
WAIT_DAYS = (
    "floor((epoch_us(surgery_date) - epoch_us(admission_date)) / 86400e6)::BIGINT"
)
FOLLOWED_UP = f"({format_each('{0} IS NOT NULL', registry.FOLLOW_UP_COLUMNS, ' OR ')})"
DERIVED_MEASURES = ", ".join(
    [
        *[
            f"{flag_count(flags)} AS {name}"
            for name, flags in registry.FLAG_COUNT_COLUMNS.items()
        ],
        *[
            f"{after} - {before} AS {name}"
            for name, (before, after) in registry.LAB_DELTAS.items()
        ],
        f"{WAIT_DAYS} AS wait_days",
    ]
)

# The ``recorded`` CTE replaces the registry's non-finite values with null; ``cases`` adds the derived measures.
RECORDED = f"recorded AS (SELECT * REPLACE ({format_each(finite('{0}') + ' AS {0}', registry.MEASURES)}) FROM surgical_cases)"
CASES = f"""{RECORDED},
cases AS (
    SELECT *, {DERIVED_MEASURES},
        CASE WHEN age <= 0 THEN NULL WHEN age <= 30 THEN '<30' WHEN age <= 50 THEN '30-50'
             WHEN age <= 70 THEN '50-70' WHEN age <= 100 THEN '70+' END AS age_group
    FROM recorded)"""
LABELLED = f"""{RECORDED},
labelled AS (
    SELECT *, {yes(registry.TARGET)}::INTEGER AS label FROM recorded
    WHERE lower({registry.TARGET}) IN ('yes', 'true', '1', 'no', 'false', '0'))"""
