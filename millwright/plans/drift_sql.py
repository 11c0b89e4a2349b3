"""DuckDB SQL equivalents of the queries in ``millwright.plans.drift``."""

from millwright.plans.plant_sql import (
    DISTANCES,
    FLAGS,
    GRADE_CODE,
    READING_VALUES,
    SENSORS,
)

_SENSOR_NAMES = SENSORS.split(", ")
_FLAG_NAMES = FLAGS.split(", ")
_MONITORED_COLUMNS = [*_SENSOR_NAMES, "product_type", *_FLAG_NAMES]
_TEST_RESULT_COLUMNS = "if(tail < 1e-6, 0, tail) AS p_value, tail < 0.05 AS drifted"

_PER_MACHINE = f"""{READING_VALUES},
machine_values AS (
    SELECT *, machine_id AS part, recorded_at >= '2025-01-08' AS is_current FROM reading_values
    WHERE machine_id IS NOT NULL AND (recorded_at < '2025-01-06' OR recorded_at >= '2025-01-08')),
sides AS (SELECT * FROM machine_values WHERE column_name IN {_MONITORED_COLUMNS}),
{DISTANCES},
compared AS (SELECT part AS machine_id, * FROM distances WHERE reference_count > 0 AND current_count > 0)"""

DAILY_DISTANCES = f"""{READING_VALUES},
days AS (SELECT DISTINCT recorded_at::DATE AS part FROM sensor_readings WHERE recorded_at >= '2025-01-06'),
sides AS (
    SELECT *, recorded_at >= '2025-01-06' AS is_current FROM reading_values, days
    WHERE column_name IN {_MONITORED_COLUMNS} AND (recorded_at < '2025-01-06' OR recorded_at::DATE = part)),
{DISTANCES}"""


def _chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    x = f"({statistic}) / 2"
    a = f"({degrees_of_freedom}) / 2"
    cdf = f"list_sum([exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1)) FOR k IN range(1000)])"
    return f"CASE WHEN {x} = 0 THEN 1 WHEN {x} > 500 THEN 0 ELSE 1 - {cdf} END"


MONITOR_DRIFT = f"""
WITH {READING_VALUES},
sides AS (
    SELECT *, 0 AS part, recorded_at >= '2025-01-06' AS is_current FROM reading_values
    WHERE recorded_at < '2025-01-06' OR recorded_at::DATE = '2025-01-14'),
{DISTANCES},
report AS (
    SELECT column_name, if(is_number AND distinct_count > 5, 'wasserstein', 'jensen_shannon') AS test_name,
        if(test_name = 'wasserstein', wasserstein, jensen_shannon) AS score, coalesce(score >= 0.1, false) AS drifted
    FROM unnest({["udi", "product_id", *_MONITORED_COLUMNS]}) compared(column_name) LEFT JOIN distances USING (column_name))
SELECT *, avg(drifted::INT) OVER () AS drift_share, drift_share >= 0.5 AS dataset_drift, drift_share > 0.3 AS alarm
FROM report"""

DRIFT_DAILY_BACKFILL = f"""
WITH {DAILY_DISTANCES},
report AS (
    SELECT part AS reading_date, column_name, coalesce(current_count, 0) AS current_count,
        if(column_name IN {_SENSOR_NAMES}, wasserstein, jensen_shannon) AS score,
        coalesce(score >= 0.1, false) AS drifted
    FROM (SELECT part, unnest({_MONITORED_COLUMNS}) AS column_name FROM days) LEFT JOIN distances USING (part, column_name))
SELECT *, avg(drifted::INT) OVER (PARTITION BY reading_date) AS drift_share, drift_share > 0.3 AS alarm FROM report"""

DRIFT_INJECTION_CHECK = f"""
WITH {READING_VALUES},
sides AS (
    SELECT part, column_name, text, recorded_at >= '2025-01-06' AS is_current,
        v.number * if(part = 'scaled' AND is_current AND column_name = 'air_temperature_k', 1.5, 1) AS number
    FROM reading_values v, unnest(['unchanged', 'scaled']) scenarios(part)
    WHERE column_name IN {_SENSOR_NAMES} AND recorded_at IS NOT NULL),
{DISTANCES}
SELECT part AS scenario, column_name, current_mean, wasserstein AS score, coalesce(score >= 0.1, false) AS drifted
FROM distances"""

EXACT_SENSOR_DISTANCES = f"""
WITH {READING_VALUES},
sides AS (
    SELECT *, 0 AS part, recorded_at >= '2025-01-08' AS is_current FROM reading_values
    WHERE column_name IN {_SENSOR_NAMES} AND (recorded_at < '2025-01-06' OR recorded_at >= '2025-01-08')),
{DISTANCES}
SELECT column_name, reference_count, current_count, wasserstein AS wasserstein_estimate, ks AS ks_estimate
FROM distances"""

DRIFT_TEST_CHOICE = f"""
WITH {_PER_MACHINE}
SELECT machine_id, column_name, reference_count, current_count, distinct_count,
    CASE WHEN is_number AND distinct_count > 5 THEN 'numeric' WHEN distinct_count > 2 THEN 'categorical'
         ELSE 'binary' END AS column_kind,
    CASE WHEN reference_count > 1000 THEN if(column_kind = 'numeric', 'wasserstein', 'jensen_shannon')
         WHEN column_kind = 'numeric' THEN 'ks' WHEN column_kind = 'categorical' THEN 'chi_square'
         ELSE 'z' END AS test_name
FROM compared"""

DRIFT_KS_PER_MACHINE = f"""
WITH {_PER_MACHINE},
tested AS (
    SELECT *, ks * ks * reference_count * current_count / (reference_count + current_count) AS square,
        if(square < 0.001, 1, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * square) FOR k IN range(1, 200)])) AS tail
    FROM compared WHERE column_name IN {_SENSOR_NAMES})
SELECT machine_id, column_name, reference_count, current_count, ks AS statistic, {_TEST_RESULT_COLUMNS} FROM tested"""

DRIFT_CHI_SQUARE_PER_MACHINE = f"""
WITH {_PER_MACHINE},
tested AS (
    SELECT *, coalesce({_chi_square_tail("chi_square", "distinct_count - 1")}, 0) AS tail
    FROM compared WHERE column_name = 'product_type')
SELECT machine_id, reference_count, current_count, distinct_count::INT AS category_count, chi_square AS statistic,
    {_TEST_RESULT_COLUMNS}
FROM tested"""

DRIFT_PROPORTION_PER_MACHINE = f"""
WITH {_PER_MACHINE},
rates AS (
    SELECT machine_id, column_name,
        count(*) FILTER (NOT is_current) AS reference_count, count(*) FILTER (is_current) AS current_count,
        avg(number) FILTER (NOT is_current) AS reference_rate, avg(number) FILTER (is_current) AS current_rate,
        if(avg(number) IN (0, 1), 0, (reference_rate - current_rate)
           / sqrt(avg(number) * (1 - avg(number)) * (1 / reference_count + 1 / current_count))) AS z_score
    FROM machine_values WHERE column_name IN {_FLAG_NAMES} AND number IN (0, 1)
    GROUP BY machine_id, column_name HAVING reference_count > 0 AND current_count > 0)
SELECT * EXCLUDE (tail), {_TEST_RESULT_COLUMNS} FROM (SELECT *, {_chi_square_tail("z_score * z_score", "1")} AS tail FROM rates)"""

PREDICTION_DRIFT = f"""
WITH sides AS (
    SELECT model_name AS part, unnest(['probability', 'prediction']) AS column_name,
        unnest([probability, prediction]) AS number, '' AS text, scored_at >= '2025-01-08' AS is_current
    FROM (SELECT DISTINCT * FROM prediction_records)
    WHERE model_version = 'Production' AND isfinite(probability)
        AND (scored_at < '2025-01-06' OR scored_at >= '2025-01-08')),
{DISTANCES}
SELECT part AS model_name, soft.reference_count, soft.current_count, soft.reference_mean, soft.current_mean,
    soft.wasserstein AS probability_score, hard.jensen_shannon AS prediction_score,
    probability_score >= 0.1 AS probability_drifted, prediction_score >= 0.1 AS prediction_drifted
FROM distances soft JOIN distances hard USING (part)
WHERE soft.column_name = 'probability' AND hard.column_name = 'prediction'
    AND soft.reference_count > 0 AND soft.current_count > 0"""

_FEATURE_NAMES = [*_SENSOR_NAMES, "type_encoded"]

SERVING_SKEW = f"""
WITH pairs AS (
    SELECT model_name, unnest({_FEATURE_NAMES}) AS feature_name,
        unnest([{", ".join(f"p.{name}" for name in _FEATURE_NAMES)}]) AS served,
        unnest([{", ".join(f"r.{name}" for name in _FEATURE_NAMES)}]) AS trained
    FROM (SELECT DISTINCT * FROM prediction_records) p
    LEFT JOIN (SELECT DISTINCT *, {GRADE_CODE} AS type_encoded FROM sensor_readings) r ON input_id = udi::VARCHAR)
SELECT model_name, feature_name, count(*) FILTER (usable) AS compared_count,
    count(*) FILTER (usable AND served <> trained) AS mismatch_count,
    count(*) FILTER (usable AND served <> trained AND served = 0) AS zeroed_count,
    mismatch_count / nullif(compared_count, 0) AS mismatch_share
FROM (SELECT *, isfinite(served) AND isfinite(trained) AS usable FROM pairs) GROUP BY model_name, feature_name"""

EVALUATE_ALARM_RULES = """
WITH periods AS (
    SELECT alarm_name, coalesce(model_name, '(none)') AS series_name, period_s, evaluation_periods, threshold,
        floor(epoch_us(point_ts) / (1e6 * period_s))::BIGINT AS period_no, count(*) AS point_count,
        if(statistic = 'Maximum', max(metric_value), avg(metric_value)) AS statistic_value
    FROM alarm_rules JOIN metric_points USING (metric_namespace, metric_name)
    WHERE isfinite(metric_value) AND period_s >= 1 AND evaluation_periods >= 1 AND isfinite(threshold)
        AND statistic IN ('Maximum', 'Average')
    GROUP BY 1, 2, 3, 4, 5, 6, statistic),
states AS (
    SELECT *, evaluation_periods = count(*) FILTER (statistic_value > threshold) OVER (
        PARTITION BY alarm_name, series_name ORDER BY period_no RANGE evaluation_periods - 1 PRECEDING) AS sounding
    FROM periods)
SELECT alarm_name, series_name, make_timestamp(period_no * period_s * 1000000) AS period_start, point_count,
    statistic_value, if(sounding, 'ALARM', 'OK') AS alarm_state,
    sounding AND NOT lag(sounding, 1, false) OVER (PARTITION BY alarm_name, series_name ORDER BY period_no) AS notify
FROM states"""
