"""DuckDB reference query for the correlation pipeline."""

from wardlens import registry
from wardlens.plans.cleaning_sql import CLEAN_REGISTRY
from wardlens.plans.common_sql import format_each
from wardlens.plans.correlations_sql import matrices

_CLEANED_VARIABLES = (
    *[
        name
        for name in registry.CASE_COLUMNS
        if name in (*registry.MEASURES, *registry.FLAGS)
        and name not in registry.SPARSE_COLUMNS
    ],
    *registry.SUBSET_FLAGS.values(),
    *[f"{name}_outlier" for name in registry.OUTLIER_MEASURES],
    *registry.FLAG_COUNT_COLUMNS,
    *registry.LAB_DELTAS,
    "wait_days",
)

RAW_TO_CORRELATIONS = f"""
WITH encoded AS (
    SELECT * REPLACE ({format_each("{0} IS NOT DISTINCT FROM 'yes' AS {0}", registry.FLAGS)}) FROM ({CLEAN_REGISTRY})),
{matrices(_CLEANED_VARIABLES)}
FROM strong WHERE var_a NOT IN (SELECT name FROM condemned) AND var_b NOT IN (SELECT name FROM condemned)"""
