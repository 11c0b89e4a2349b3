"""DuckDB SQL equivalents of the queries in ``millwright.plans.readings``."""

from millwright.plans.plant_sql import FLAGS, GRADE_CODE, READING_VALUES, SENSORS
from millwright.schemas import READING_TYPES

TIMELINE = """
timeline AS (
    SELECT DISTINCT udi, machine_id, recorded_at, tool_wear_min AS wear,
        if(isfinite(torque_nm), torque_nm, NULL) AS torque,
        if(isfinite(air_temperature_k), air_temperature_k, NULL) AS air
    FROM sensor_readings WHERE machine_id IS NOT NULL AND recorded_at IS NOT NULL)"""

PREVIEW_READINGS = """
SELECT (row_number() OVER (ORDER BY udi))::INT AS row_no, * EXCLUDE (ingested_at)
FROM (SELECT DISTINCT * FROM sensor_readings) ORDER BY udi LIMIT 5"""

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER ({f"isnan({name})" if dtype == "double" else "false"}) AS nan_count,
        null_count + nan_count AS missing_count
    FROM sensor_readings"""
    for position, (name, dtype) in enumerate(READING_TYPES.items(), 1)
)

VALUE_COUNTS = f"""
WITH {READING_VALUES}
SELECT column_name, text AS value_text, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text))::INT AS value_rank
FROM reading_values WHERE column_name IN {("product_type", *FLAGS.split(", "))} GROUP BY column_name, text"""

VALIDATE_READINGS = f"""
WITH listed AS (SELECT *, [{SENSORS}]::DOUBLE[] AS sensors, [{FLAGS}] AS flags FROM sensor_readings),
checked AS (
    SELECT udi, machine_id IS NULL OR recorded_at IS NULL AS missing_origin,
        list_count(sensors) < 5 AS missing_sensor,
        len([s FOR s IN sensors IF NOT isfinite(s)]) > 0 AS not_finite,
        len([s FOR s IN sensors IF isfinite(s) AND s < 0]) > 0 AS negative_sensor,
        {GRADE_CODE} IS NULL AS unknown_type,
        len([f FOR f IN flags IF f NOT IN (0, 1)]) > 0 AS not_binary,
        count(*) OVER (PARTITION BY udi) > 1 AS repeated_id
    FROM listed)
SELECT rule_name, count(*) AS checked_rows, count(*) FILTER (broken) AS violating_rows,
    min(udi) FILTER (broken) AS first_udi, violating_rows = 0 AS passed
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (udi)) INTO NAME rule_name VALUE broken) GROUP BY rule_name"""

DATA_FRESHNESS = """
SELECT machine_id, count(*) AS reading_count, max(recorded_at) AS last_recorded_at,
    floor((epoch_us(TIMESTAMP '2025-01-15') - epoch_us(last_recorded_at)) / 1e6)::BIGINT AS age_seconds,
    floor(max(epoch_us(ingested_at) - epoch_us(recorded_at)) / 1e6)::BIGINT AS max_delay_seconds,
    last_recorded_at < TIMESTAMP '2025-01-14' AS stale
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE machine_id IS NOT NULL AND recorded_at IS NOT NULL AND ingested_at <= '2025-01-15' GROUP BY machine_id"""

LOAD_BY_SUFFIX = f"""
SELECT unnest(['csv', 'parquet']) AS source_format, udi, recorded_at, nullif(product_type, '') AS product_type,
    {SENSORS}, machine_failure
FROM sensor_readings"""

PREPARE_TRAINING_FEATURES = f"""
SELECT {SENSORS}, {GRADE_CODE} AS type_encoded, machine_failure FROM sensor_readings WHERE type_encoded IS NOT NULL"""


def _code(column: str) -> str:
    return f"if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INT"


ENCODE_CATEGORIES = f"""
SELECT DISTINCT udi, product_type, {_code("product_type")} AS type_code, {_code("machine_failure")} AS failure_code,
    {", ".join(f"{_code(cause)} AS {cause}_code" for cause in FLAGS.split(", ")[1:])}
FROM sensor_readings"""

CLASS_WEIGHTS = """
SELECT udi, machine_failure,
    count(*) OVER () / (count(DISTINCT machine_failure) OVER () * count(*) OVER (PARTITION BY machine_failure))
        AS balanced_weight,
    if(machine_failure = 1, 27.5, 1)::DOUBLE AS boosting_weight
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE machine_failure IN (0, 1)"""

LAG_ROLLING_FEATURES = f"""
WITH {TIMELINE}
SELECT udi, machine_id, recorded_at,
    lag(torque) OVER w AS torque_lag, lag(air) OVER w AS air_lag, lag(wear) OVER w AS wear_lag,
    avg(torque) OVER w AS torque_mean, avg(air) OVER w AS air_mean, stddev_samp(torque) OVER w AS torque_std
FROM timeline
WINDOW w AS (PARTITION BY machine_id ORDER BY recorded_at, udi ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

ROLLING_DAY_FEATURES = f"""
WITH {TIMELINE}
SELECT udi, machine_id, recorded_at,
    count(*) OVER w AS history_count, avg(torque) OVER w AS torque_mean, max(wear) OVER w AS wear_max
FROM timeline
WINDOW w AS (PARTITION BY machine_id ORDER BY epoch_us(recorded_at)
             RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)"""
