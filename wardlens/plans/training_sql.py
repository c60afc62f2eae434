"""DuckDB SQL query for traversing the exported trees."""

from wardlens.plans.matrices_sql import TRAINING_MATRIX

# One row per node on each labelled case's decision paths, computed from the export_tree_model output tables.
CASE_PATHS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT case_id, label, unnest(features) AS value, generate_subscripts(features, 1) - 1 AS position
    FROM ({TRAINING_MATRIX})
), splits AS MATERIALIZED (
    SELECT tree, node, threshold, position FROM tree_nodes JOIN feature_layout ON feature = source
), visits AS (
    SELECT case_id, label, tree, node FROM cells, tree_nodes WHERE position = 0 AND node = 1
    UNION ALL
    SELECT case_id, visits.label, tree, 2 * node + (value > threshold)::INT
    FROM visits JOIN splits USING (tree, node) JOIN cells USING (case_id, position)
)
SELECT case_id, label, tree, node, leaf_value FROM visits JOIN tree_nodes USING (tree, node)
"""
