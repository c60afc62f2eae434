"""DuckDB SQL reference query for the class weight job."""

from wardlens.plans.common_sql import LABELLED

CLASS_WEIGHTS = f"""
WITH {LABELLED}
SELECT case_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
    if(label = 0, 1, sum(1 - label) OVER () / sum(label) OVER ()) AS positive_weight
FROM labelled"""
