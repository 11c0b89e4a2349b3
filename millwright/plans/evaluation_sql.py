"""DuckDB SQL equivalents of the queries in ``millwright.plans.evaluation``."""

from millwright.plans.plant_sql import (
    FINITE_SENSORS,
    FLEET_MODELS,
    GRADE_CODE,
    PREDICTIONS_WITH_ACTUALS,
    LABELLED,
    SCORES,
)

_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (outcome = '{name}') AS {name}"
    for name in ("tp", "fp", "fn", "tn")
)
_RECALL = "if(tp = 0, 0, tp / (tp + fn))"
_F1 = "if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))"
_CLASS_COUNTS = "count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives"


def _midrank(group_column: str, score_expr: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {group_column}, {score_expr})"
    return f"rank() OVER (PARTITION BY {group_column} ORDER BY {score_expr}) + ({tie_count} - 1) / 2"


def _auc(midrank: str) -> str:
    """Build a SQL expression for ROC AUC using the Mann-Whitney U statistic."""
    return f"(sum({midrank}) FILTER (actual = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)"


BATCH_INFERENCE = f"""
WITH RECURSIVE {FLEET_MODELS},
models AS (SELECT * FROM fleet_models WHERE stage = 'Production'),
inputs AS (
    SELECT DISTINCT *, udi AS id, coalesce({GRADE_CODE}, 0) AS type_encoded
    FROM sensor_readings WHERE {FINITE_SENSORS}),
{SCORES}
SELECT udi, machine_id, recorded_at AS event_ts, version_no, (p > 0.5)::INT AS prediction, round(p, 4) AS probability,
    if(p > 0.5, 'Danger', 'Normal') AS status
FROM inputs JOIN scores USING (id) JOIN models USING (artifact_path)"""

EVALUATE_STORED_MODELS = f"""
WITH RECURSIVE {LABELLED},
models AS (SELECT * FROM model_artifacts),
inputs AS (SELECT *, udi AS id, machine_failure AS actual FROM labelled),
{SCORES},
ranked AS (
    SELECT artifact_path, p, actual, {_midrank("artifact_path", "round(p, 9)")} AS place,
        if(p > 0.5, if(actual = 1, 'tp', 'fp'), if(actual = 1, 'fn', 'tn')) AS outcome
    FROM inputs JOIN scores USING (id)),
measured AS (
    SELECT artifact_path, {_OUTCOME_COUNTS}, {_CLASS_COUNTS}, avg(p) AS mean_probability, {_auc("place")} AS roc_auc
    FROM ranked GROUP BY artifact_path)
SELECT artifact_path, family, tp, fp, fn, tn, {_RECALL} AS recall, {_F1} AS f1, mean_probability, roc_auc
FROM measured JOIN models USING (artifact_path)"""

COMPARE_PRODUCTION_STAGING = f"""
WITH RECURSIVE {LABELLED}, {FLEET_MODELS},
models AS (SELECT * FROM fleet_models WHERE stage IN ('Production', 'Staging')),
inputs AS (SELECT *, udi AS id FROM labelled),
{SCORES},
pairs AS (
    SELECT id, machine_failure, max((p > 0.5)::INT) FILTER (stage = 'Production') AS production_prediction,
        max((p > 0.5)::INT) FILTER (stage = 'Staging') AS staging_prediction
    FROM inputs JOIN scores USING (id) JOIN models USING (artifact_path) GROUP BY ALL)
SELECT production_prediction, staging_prediction,
    (SELECT version_no FROM models WHERE stage = 'Production') AS production_version,
    (SELECT version_no FROM models WHERE stage = 'Staging') AS staging_version,
    count(id) AS reading_count, count(*) FILTER (machine_failure = 1) AS failure_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) grid(production_prediction, staging_prediction)
LEFT JOIN pairs USING (production_prediction, staging_prediction) GROUP BY 1, 2"""

EXACT_DAILY_AUC = f"""
WITH RECURSIVE {LABELLED}, {FLEET_MODELS},
models AS (SELECT * FROM fleet_models WHERE stage = 'Production'),
inputs AS (SELECT *, udi AS id, machine_failure AS actual, recorded_at::DATE AS reading_date FROM labelled),
{SCORES}
SELECT reading_date, {_CLASS_COUNTS}, {_auc("place")} AS auc_estimate
FROM (SELECT *, {_midrank("reading_date", "p")} AS place FROM inputs JOIN scores USING (id))
WHERE reading_date IS NOT NULL GROUP BY reading_date"""

UPSERT_ACTUALS = f"""
WITH {PREDICTIONS_WITH_ACTUALS}
SELECT * FROM actuals JOIN (
    SELECT input_id, count(*) AS report_count, count(DISTINCT actual) = 2 AS corrected FROM verdicts GROUP BY ALL
) USING (input_id)"""

JOIN_PREDICTIONS_ACTUALS = f"""
WITH {PREDICTIONS_WITH_ACTUALS}
SELECT prediction_id, input_id, model_name, scored_at, prediction, actual, report_id, outcome FROM judged"""

PERFORMANCE_DECAY = f"""
WITH {PREDICTIONS_WITH_ACTUALS},
days AS (
    SELECT model_version, scored_at::DATE AS scored_date, count(*) AS prediction_count, count(actual) AS judged_count,
        {_OUTCOME_COUNTS}
    FROM judged GROUP BY ALL)
SELECT model_version, scored_date, prediction_count, judged_count,
    if(judged_count > 0, {_RECALL}, NULL) AS recall, if(judged_count > 0, {_F1}, NULL) AS f1,
    (tp + tn) / nullif(judged_count, 0) AS accuracy,
    sum(tp) OVER w / nullif(sum(tp + fn) OVER w, 0) AS earlier_recall,
    coalesce(tp + fn > 0 AND recall < earlier_recall, false) AS decayed
FROM days
WINDOW w AS (PARTITION BY model_version ORDER BY scored_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

CLASSIFICATION_METRICS = f"""
WITH {PREDICTIONS_WITH_ACTUALS}
SELECT model_name, model_version, count(*) AS judged_count, {_OUTCOME_COUNTS},
    {_RECALL} AS recall, {_F1} AS f1, (tp + tn) / judged_count AS accuracy
FROM judged WHERE actual IS NOT NULL GROUP BY model_name, model_version"""

CONFUSION_MATRIX = f"""
WITH {PREDICTIONS_WITH_ACTUALS}
SELECT model_name, actual_class, predicted_class, count(*) FILTER (outcome = cell) AS cell_count
FROM judged, (VALUES ('Fail', 'Fail', 'tp'), ('Normal', 'Fail', 'fp'), ('Fail', 'Normal', 'fn'),
                     ('Normal', 'Normal', 'tn')) cells(actual_class, predicted_class, cell)
GROUP BY ALL"""

ROC_CURVE_POINTS = f"""
WITH {PREDICTIONS_WITH_ACTUALS},
points AS (
    SELECT DISTINCT model_version, dense_rank() OVER w AS point_no, probability AS threshold,
        count(*) FILTER (actual = 1) OVER w AS tp, count(*) FILTER (actual = 0) OVER w AS fp
    FROM judged WHERE actual IS NOT NULL AND isfinite(probability)
    WINDOW w AS (PARTITION BY model_version ORDER BY probability DESC))
SELECT *, tp / nullif(max(tp) OVER curve, 0) AS tpr, fp / nullif(max(fp) OVER curve, 0) AS fpr
FROM (SELECT * FROM points UNION SELECT model_version, 0, NULL, 0, 0 FROM points)
WINDOW curve AS (PARTITION BY model_version)"""

ROC_AUC = f"""
WITH {PREDICTIONS_WITH_ACTUALS},
ranked AS (
    SELECT *, {_midrank("model_name", "probability")} AS soft, {_midrank("model_name", "prediction = 1")} AS hard
    FROM judged WHERE actual IS NOT NULL AND isfinite(probability))
SELECT model_name, {_CLASS_COUNTS}, {_auc("soft")} AS auc, {_auc("hard")} AS hard_label_auc
FROM ranked GROUP BY model_name"""
