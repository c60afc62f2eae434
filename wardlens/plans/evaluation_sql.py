"""DuckDB reference queries for the evaluation jobs. ROC-AUC is computed with the rank-sum formula."""

from wardlens.plans.cohorts_sql import MEMBERS
from wardlens.plans.common_sql import risk_percentage, risk_tier

_LABELLED_PREDICTIONS = """
predictions AS (SELECT DISTINCT * FROM past_predictions),
judged AS (
    SELECT *, (score > 0.5)::INTEGER AS predicted FROM predictions WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"""

_CLASS_METRICS = """
classes AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (predicted = class) AS called, count(*) FILTER (label = class AND predicted = class) AS hits,
        coalesce(hits / nullif(called, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(called + support, 0), 0) AS f1, avg((label = predicted)::INTEGER) AS accuracy
    FROM judged, (VALUES (0), (1)) labels(class) GROUP BY model_name, class)"""

_CURVE_POINTS = """
steps AS (
    SELECT model_name, row_number() OVER falling AS point, score AS threshold, sum(label) AS gained,
        (sum(sum(label)) OVER falling)::BIGINT AS tp, (sum(sum(1 - label)) OVER falling)::BIGINT AS fp
    FROM judged GROUP BY model_name, score WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0, 0 FROM judged),
points AS (
    SELECT *, nullif(max(tp) OVER model, 0) AS positives, nullif(max(fp) OVER model, 0) AS negatives
    FROM steps WINDOW model AS (PARTITION BY model_name))"""


def _roc_auc(table: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS n, sum(label)::BIGINT AS positives,
        (sum(label * place) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS roc_auc
    FROM (SELECT {keys}, label, rank() OVER (PARTITION BY {keys} ORDER BY score)
                 + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS place FROM {table})
    GROUP BY {keys}"""


COMPARE_MODELS = f"""
WITH {_LABELLED_PREDICTIONS}, {_CLASS_METRICS}, {_CURVE_POINTS}
SELECT model_name, n, accuracy, precision, recall, f1, roc_auc, average_precision,
    (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name))::INTEGER AS model_rank
FROM classes JOIN ({_roc_auc("judged", "model_name")}) USING (model_name)
JOIN (SELECT model_name, sum(gained / positives * tp / (tp + fp)) AS average_precision
      FROM points WHERE point > 0 GROUP BY model_name) USING (model_name)
WHERE class = 1"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT model_name, cell.label, cell.predicted,
    count(*) FILTER (judged.label = cell.label AND judged.predicted = cell.predicted) AS n
FROM judged, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(label, predicted) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_PREDICTIONS}, {_CLASS_METRICS}
SELECT model_name, class::VARCHAR AS entry, precision, recall, f1, support, accuracy FROM classes
UNION ALL SELECT model_name, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""

ROC_CURVE = f"""
WITH {_LABELLED_PREDICTIONS}, {_CURVE_POINTS}
SELECT model_name, point, threshold, tp AS true_positives, fp AS false_positives, tp / positives AS tpr,
    fp / negatives AS fpr
FROM points"""

PRECISION_RECALL_CURVE = f"""
WITH {_LABELLED_PREDICTIONS}, {_CURVE_POINTS}
SELECT model_name, point, threshold, if(point = 0, 1, tp / (tp + fp)) AS precision,
    if(point = 0, 0, tp / positives) AS recall
FROM points"""

CALIBRATION_CURVE = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT model_name, len(list_filter(range(1, 10), lambda tenths: tenths / 10 < score))::INTEGER AS bin, count(*) AS n,
    avg(score) AS mean_score, avg(label) AS positive_share
FROM judged GROUP BY 1, 2"""

RISK_TIER_OUTCOMES = f"""
WITH {_LABELLED_PREDICTIONS},
scored AS (
    SELECT *, CASE WHEN NOT isnan(score) THEN {risk_percentage("least(greatest(score, 0), 1)")} END AS risk_pct
    FROM predictions)
SELECT model_name, coalesce({risk_tier("risk_pct")}, 'unscored') AS tier, count(*) AS n,
    count(*) FILTER (label IN (0, 1)) AS labelled, count(*) FILTER (label = 1) AS complications,
    100 * complications / nullif(labelled, 0) AS complication_pct
FROM scored GROUP BY 1, 2"""

PREDICTION_SPREAD = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT model_name, count(value) AS scored, count(*) - scored AS unscored, count(DISTINCT value) AS distinct_scores,
    min(value) AS min_score, max(value) AS max_score, scored >= 2 AND min_score = max_score AS is_constant
FROM (SELECT model_name, CASE WHEN isfinite(score) THEN score END AS value FROM predictions) GROUP BY model_name"""

COHORT_MODEL_METRICS = f"""
WITH {MEMBERS}, {_LABELLED_PREDICTIONS} {_roc_auc("judged JOIN members USING (case_id)", "cohort_id, model_name")}"""
