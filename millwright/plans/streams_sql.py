"""DuckDB SQL queries that reproduce the final results of ``millwright.plans.streams``."""

from millwright.plans.dashboard_sql import IS_ERROR, RISK_BAND
from millwright.plans.drift_sql import DAILY_DISTANCES
from millwright.plans.plant_sql import (
    FLEET_MODELS,
    PREDICTION_LINES,
    SCORES,
    json_number,
)
from millwright.plans.readings_sql import TIMELINE
from millwright.schemas import FEATURE_KEYS

_FEATURES = ", ".join(FEATURE_KEYS)
_DECODED = f"""
payloads AS (SELECT *, try_cast(try(decode(from_base64(payload))) AS JSON) AS doc FROM stream_records),
decoded AS (
    SELECT seq_no, arrived_at, coalesce(doc ->> 'UDI', 'Unknown') AS input_id,
        {", ".join(f"if(json_exists(doc, '{key}'), {json_number(key)}, 0) AS {n}" for n, key in FEATURE_KEYS.items())},
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'undecodable' WHEN len(json_keys(doc)) = 0 THEN 'empty'
             WHEN list_count([{_FEATURES}]) < 6 THEN 'bad_feature' END AS reject_reason
    FROM payloads),
inputs AS (SELECT *, seq_no AS id FROM decoded WHERE reject_reason IS NULL)"""

STREAM_SCORE_RECORDS = f"""
WITH RECURSIVE {_DECODED}, {FLEET_MODELS},
models AS (SELECT * FROM fleet_models WHERE stage = 'Production'),
{SCORES}
SELECT seq_no, input_id, (p > 0.5)::INT AS prediction, round(p, 4) AS probability,
    if(p > 0.5, 'Danger', 'Normal') AS status, 'Production' AS model_version
FROM inputs JOIN scores USING (id)"""

STREAM_SCORE_AND_ARCHIVE = f"""
WITH RECURSIVE {_DECODED}, {FLEET_MODELS},
models AS (SELECT * FROM fleet_models WHERE stage = 'Production'),
{SCORES}
SELECT seq_no AS prediction_id, strftime(arrived_at, 'year=%Y/month=%m/day=%d') AS folder, arrived_at AS scored_at,
    'failure-risk' AS model_name, version_no, input_id, stage AS model_version, (p > 0.5)::INT AS prediction,
    round(p, 4) AS probability, if(p > 0.5, 'Danger', 'Normal') AS status, air_temperature_k, torque_nm
FROM inputs JOIN scores USING (id) JOIN models USING (artifact_path)"""

STREAM_RESTART_AFTER_PROMOTION = f"""
WITH RECURSIVE {_DECODED}, {FLEET_MODELS},
models AS (SELECT * FROM fleet_models WHERE stage IN ('Production', 'Staging')),
{SCORES}
SELECT seq_no, version_no, round(p, 4) AS probability, (p > 0.5)::INT AS prediction
FROM inputs JOIN scores USING (id) JOIN models USING (artifact_path)
WHERE stage = if(arrived_at < '2025-01-14', 'Production', 'Staging')"""

STREAM_DECODE_RECORDS = f"""
WITH {_DECODED}
SELECT seq_no, reject_reason, input_id, {_FEATURES} FROM inputs
UNION ALL BY NAME
SELECT seq_no, reject_reason FROM decoded WHERE reject_reason IS NOT NULL"""

STREAM_PROCESSED_COUNTS = f"""
WITH {_DECODED}
SELECT date_trunc('minute', arrived_at) AS bin_start, count(*) AS received_count,
    count(*) FILTER (reject_reason IS NULL) AS processed_count,
    count(*) FILTER (reject_reason IN ('undecodable', 'empty')) AS skipped_count,
    count(*) FILTER (reject_reason = 'bad_feature') AS failed_count
FROM decoded GROUP BY ALL"""

STREAM_DROP_REDELIVERIES = """
SELECT first(seq_no ORDER BY arrived_at, seq_no) AS seq_no, min(arrived_at) AS arrived_at, record_key,
    count(*) AS delivery_count, count(DISTINCT seq_no) AS send_count
FROM stream_records GROUP BY record_key, payload"""

STREAM_ARCHIVE_PREDICTIONS = """
SELECT strftime(scored_at, 'year=%Y/month=%m/day=%d') AS folder, count(*) AS record_count,
    count(DISTINCT prediction_id) AS distinct_predictions, count(*) FILTER (prediction = 1) AS danger_count,
    min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM prediction_records GROUP BY ALL"""

STREAM_MACHINE_STATUS = f"""
SELECT machine_id, prediction_id, scored_at, status, if(isfinite(probability), probability, NULL) AS probability,
    {RISK_BAND} AS risk_band, max(scored_at) FILTER (prediction = 1) OVER (PARTITION BY machine_id) AS last_danger_at
FROM prediction_records WHERE machine_id IS NOT NULL AND model_version = 'Production'
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY scored_at DESC, prediction_id DESC) = 1"""

STREAM_LIVE_DASHBOARD = f"""
WITH {PREDICTION_LINES}
SELECT time_bucket(INTERVAL 5 MINUTE, log_ts) AS bin_start,
    count(*) FILTER (contains(message, 'PREDICTION:')) AS throughput, count(*) FILTER (prediction = 1) AS danger_count,
    avg(probability) AS mean_probability, count(*) FILTER ({IS_ERROR}) AS error_count
FROM scorer_logs LEFT JOIN prediction_lines USING (log_id, log_ts) GROUP BY ALL"""

STREAM_MACHINE_FEATURES = f"""
WITH {TIMELINE},
recent AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY recorded_at DESC, udi DESC) AS age
    FROM timeline QUALIFY age <= 10)
SELECT machine_id, (count(*) OVER w)::INT AS recent_count, udi AS last_udi, recorded_at AS last_recorded_at,
    torque AS torque_lag, air AS air_lag, wear AS wear_lag,
    avg(torque) OVER w AS torque_mean, avg(air) OVER w AS air_mean, stddev_samp(torque) OVER w AS torque_std
FROM recent WINDOW w AS (PARTITION BY machine_id) QUALIFY age = 1"""

STREAM_CATEGORY_DRIFT = f"""
WITH {DAILY_DISTANCES}
SELECT part AS reading_date, column_name, current_count, jensen_shannon AS score,
    coalesce(score >= 0.1, false) AS drifted
FROM distances WHERE column_name IN ('product_type', 'machine_failure') AND current_count > 0"""

STREAM_JOIN_ACTUALS = """
SELECT DISTINCT prediction_id, report_id, input_id, model_name, scored_at, reported_at, prediction,
    machine_failure AS actual, prediction = machine_failure AS correct
FROM prediction_records JOIN failure_reports USING (input_id)
WHERE input_id <> 'Unknown' AND machine_failure IN (0, 1)
    AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 48 HOUR"""
