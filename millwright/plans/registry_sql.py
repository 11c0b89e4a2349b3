"""DuckDB SQL equivalents of the queries in ``millwright.plans.registry``."""

from millwright.plans.plant_sql import PREDICTIONS_WITH_ACTUALS, VERSIONS

_RUNS = """
logged AS (
    SELECT *, [m.value FOR m IN metrics IF m.name = 'test_recall'][-1] AS last_recall,
        [m.value FOR m IN metrics IF m.name = 'test_roc_auc'][-1] AS roc_auc
    FROM training_runs),
runs AS (SELECT *, if(isfinite(last_recall), last_recall, NULL) AS known_recall, coalesce(known_recall, 0) AS recall
         FROM logged),
candidates AS (
    SELECT *, list_position(['boosted', 'forest', 'logistic'], family) AS family_rank FROM runs
    WHERE flow_id IS NOT NULL AND run_kind = 'final' AND status = 'FINISHED' AND lifecycle_stage = 'active'
        AND family_rank > 0)"""

_LINEAGE = """
predictions AS (SELECT DISTINCT * FROM prediction_records),
stages_then AS (
    SELECT prediction_id, model_version, stage, version_no, run_id
    FROM predictions p JOIN stage_events e ON p.model_name = e.model_name AND e.event_ts <= scored_at
    QUALIFY row_number() OVER (PARTITION BY prediction_id, version_no ORDER BY e.event_ts DESC, event_id DESC) = 1),
traced AS (
    SELECT prediction_id, version_no, run_id FROM stages_then WHERE stage = model_version
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY version_no DESC) = 1)"""

_ROLLBACKS = f"""{VERSIONS},
served AS (
    SELECT model_name, max(version_no) AS from_version, count(*) AS served_count FROM versions
    WHERE stage = 'Production' GROUP BY ALL),
rollbacks AS (
    SELECT served.*, version_no AS to_version, run_id AS to_run_id
    FROM served LEFT JOIN stage_events e
        ON e.model_name = served.model_name AND stage = 'Production' AND version_no < from_version
    QUALIFY row_number() OVER (PARTITION BY served.model_name ORDER BY event_ts DESC, event_id DESC) = 1)"""

SELECT_CHAMPIONS = f"""
WITH {_RUNS}
SELECT flow_id, count(*) OVER (PARTITION BY flow_id) AS candidate_count, run_id, experiment_id, family, recall,
    count(*) OVER (PARTITION BY flow_id, recall) > 1 AS tied
FROM candidates QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY recall DESC, family_rank, run_id) = 1"""

BEST_TRIALS = f"""
WITH {_RUNS}
SELECT flow_id, family, count(*) OVER (PARTITION BY flow_id, family) AS trial_count, run_id, roc_auc,
    coalesce(array_to_string(
        [p.name || '=' || p.value FOR p IN list_sort(params) IF p.name || p.value IS NOT NULL], ';'), '') AS params_text
FROM runs
WHERE flow_id IS NOT NULL AND family IS NOT NULL AND run_kind = 'trial' AND status = 'FINISHED'
    AND lifecycle_stage = 'active' AND isfinite(roc_auc)
QUALIFY row_number() OVER (PARTITION BY flow_id, family ORDER BY roc_auc DESC, started_at, run_id) = 1"""

TOP_RUNS_BY_RECALL = f"""
WITH {_RUNS}
SELECT experiment_id,
    (row_number() OVER (PARTITION BY experiment_id ORDER BY known_recall DESC NULLS LAST, started_at DESC, run_id))::INT
        AS run_rank,
    experiment_name, run_id, family, known_recall AS recall
FROM runs JOIN experiments USING (experiment_id, lifecycle_stage) WHERE lifecycle_stage = 'active'
QUALIFY run_rank <= 5"""

LATEST_VERSIONS_BY_STAGE = f"""
WITH {VERSIONS}
SELECT model_name, stage, count(*) OVER (PARTITION BY model_name, stage) AS version_count, version_no, run_id,
    source_path, event_ts AS staged_at, version_no = max(version_no) OVER (PARTITION BY model_name) AS is_newest
FROM versions QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name, stage)"""

STAGE_AUDIT_TRAIL = f"""
WITH {_RUNS}
SELECT event_id, model_name, version_no, stage, lag(stage) OVER w AS previous_stage, event_ts AS valid_from,
    lead(event_ts) OVER w AS valid_until,
    stage = 'Production' AND previous_stage IS DISTINCT FROM 'Production'
        AND count(*) FILTER (stage = 'Production') OVER w > 1 AS restored,
    coalesce(runs.recall, 0) AS recall
FROM stage_events LEFT JOIN runs USING (run_id)
WINDOW w AS (PARTITION BY model_name, version_no ORDER BY event_ts, event_id)"""

PREDICTION_LINEAGE = f"""
WITH {_LINEAGE}
SELECT prediction_id, model_name, model_version, scored_at, version_no, run_id, family
FROM predictions LEFT JOIN traced USING (prediction_id) LEFT JOIN training_runs USING (run_id)"""

PROMOTION_REGRESSIONS = f"""
WITH {_LINEAGE}, {PREDICTIONS_WITH_ACTUALS}, {VERSIONS},
replacements AS (
    SELECT s.model_name, s.version_no AS from_version, e.version_no AS to_version
    FROM (FROM versions WHERE stage = 'Production'
          QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)) s
    JOIN stage_events e ON e.model_name = s.model_name AND e.stage = 'Production' AND e.version_no <> s.version_no
        AND (e.event_ts, e.event_id) < (s.event_ts, s.event_id)
    QUALIFY row_number() OVER (PARTITION BY s.model_name ORDER BY e.event_ts DESC, e.event_id DESC) = 1),
live AS (
    SELECT model_name, version_no, count(*) AS failures, count(*) FILTER (outcome = 'tp') AS found
    FROM judged JOIN traced USING (prediction_id) WHERE actual = 1 GROUP BY ALL)
SELECT r.model_name,
    from_version AS served_version, coalesce(s.failures, 0) AS served_failures, s.found / s.failures AS served_recall,
    to_version AS earlier_version, coalesce(e.failures, 0) AS earlier_failures, e.found / e.failures AS earlier_recall,
    coalesce(earlier_recall - served_recall > 1.959963984540054 * sqrt(
        (s.found + e.found) * (s.failures + e.failures - s.found - e.found)
        / ((s.failures + e.failures) * s.failures * e.failures)), false) AS worse
FROM replacements r
LEFT JOIN live s ON s.model_name = r.model_name AND s.version_no = from_version
LEFT JOIN live e ON e.model_name = r.model_name AND e.version_no = to_version"""

PROMOTE_CHAMPIONS = f"""
WITH {_RUNS}, {VERSIONS},
winners AS (
    SELECT experiment_name AS model_name, run_id, recall AS winner_recall
    FROM candidates JOIN experiments USING (experiment_id, lifecycle_stage)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY flow_id DESC, recall DESC, family_rank, run_id) = 1),
incumbents AS (
    SELECT model_name, version_no, recall, count(*) OVER (PARTITION BY model_name) AS served_count
    FROM versions LEFT JOIN runs USING (run_id) WHERE stage = 'Production'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name))
SELECT model_name, run_id, winner_recall,
    (SELECT coalesce(max(version_no), 0) + 1 FROM versions v WHERE v.model_name = winners.model_name) AS new_version,
    version_no AS incumbent_version, coalesce(recall, 0) AS incumbent_recall,
    if(winner_recall > incumbent_recall, 'Production', 'Archived') AS new_stage,
    if(new_stage = 'Production', coalesce(served_count, 0), 0) AS archived_count
FROM winners LEFT JOIN incumbents USING (model_name)"""

STAGE_NEWEST_VERSION = f"""
WITH {VERSIONS}
SELECT model_name, version_no, stage AS stage_before,
    if(version_no = max(version_no) OVER (PARTITION BY model_name) AND stage <> 'Production', 'Staging', stage)
        AS stage_after,
    events + (stage_after <> stage_before)::INT AS event_count
FROM versions
JOIN (SELECT model_name, version_no, count(*) AS events FROM stage_events GROUP BY ALL)
    USING (model_name, version_no)"""

ROLLBACK_PRODUCTION = f"""
WITH {_ROLLBACKS}
SELECT model_name, from_version, to_version, to_run_id, to_version IS NOT NULL AS rolled_back,
    if(rolled_back, 1, served_count) AS production_count
FROM rollbacks"""

EXPERIMENT_LISTING = """
SELECT coalesce(e.experiment_name, model_name) AS experiment_name, experiment_id IS NULL AS created,
    experiment_id AS previous_id, coalesce(e.lifecycle_stage, 'active') AS lifecycle_stage,
    count(DISTINCT version_no) AS version_count
FROM experiments e FULL JOIN stage_events ON e.experiment_name = model_name GROUP BY ALL"""

RETRAIN_TRIGGER = f"""
WITH {PREDICTIONS_WITH_ACTUALS},
drift AS (
    SELECT model_name, max(metric_value) AS drift_score FROM metric_points
    WHERE metric_namespace = 'Plant' AND metric_name = 'DriftScore' AND point_ts::DATE = '2025-01-14'
        AND isfinite(metric_value)
    GROUP BY ALL),
recalls AS (
    SELECT model_name, avg((prediction = 1)::INT) FILTER (scored_at < '2025-01-08') AS earlier_recall,
        avg((prediction = 1)::INT) FILTER (scored_at >= '2025-01-08') AS recent_recall
    FROM judged WHERE model_version = 'Production' AND actual = 1 GROUP BY ALL),
trained AS (
    SELECT experiment_name AS model_name, max(started_at) AS last_trained_at
    FROM training_runs JOIN experiments USING (experiment_id) WHERE status = 'FINISHED' AND run_kind = 'final'
    GROUP BY ALL)
SELECT model_name, drift_score, coalesce(drift_score > 0.3, false) AS drift_due, earlier_recall, recent_recall,
    coalesce(recent_recall < earlier_recall, false) AS performance_due, last_trained_at,
    coalesce(last_trained_at <= '2025-01-08', true) AS cadence_due,
    drift_due OR performance_due OR cadence_due AS retrain
FROM (SELECT DISTINCT model_name FROM stage_events)
LEFT JOIN drift USING (model_name) LEFT JOIN recalls USING (model_name) LEFT JOIN trained USING (model_name)"""
