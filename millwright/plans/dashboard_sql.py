"""DuckDB SQL equivalents of the queries in ``millwright.plans.dashboard``."""

from millwright.plans.plant_sql import PREDICTION_LINES

RISK_BAND = """CASE WHEN NOT isfinite(probability) THEN NULL WHEN probability >= 0.75 THEN 'red'
                    WHEN probability >= 0.5 THEN 'yellow' WHEN probability < 0.5 THEN 'green' END"""
IS_ERROR = "regexp_matches(message, 'ERROR|Exception|Task timed out')"

PARSE_PREDICTION_LOGS = f"WITH {PREDICTION_LINES} SELECT * FROM prediction_lines"

LATEST_STATUS = f"""
WITH {PREDICTION_LINES}
SELECT log_id, log_ts, status, CASE status WHEN 'Normal' THEN 'green' WHEN 'Danger' THEN 'red' END AS status_colour,
    probability, {RISK_BAND} AS risk_band
FROM prediction_lines ORDER BY log_ts DESC, log_id DESC LIMIT 1"""

RECENT_ALERTS = f"""
WITH {PREDICTION_LINES}
SELECT log_id, log_ts, input_id, probability AS risk_score,
    row_number() OVER (ORDER BY log_ts DESC, log_id DESC) AS row_no
FROM prediction_lines WHERE prediction = 1 AND log_ts > '2025-01-14' AND log_ts <= '2025-01-15'"""

RISK_TREND = f"""
WITH {PREDICTION_LINES}
SELECT bin_minutes, time_bucket(to_minutes(bin_minutes), log_ts) AS bin_start, count(*) AS line_count,
    avg(probability) AS mean_probability
FROM prediction_lines, unnest([1, 5]) lengths(bin_minutes) WHERE probability IS NOT NULL GROUP BY ALL"""

DANGER_PER_HOUR = f"""
WITH {PREDICTION_LINES}
SELECT date_trunc('hour', log_ts) AS bin_start, count(*) AS danger_count
FROM prediction_lines WHERE prediction = 1 GROUP BY ALL"""

TELEMETRY_PER_MINUTE = f"""
WITH {PREDICTION_LINES}
SELECT date_trunc('minute', log_ts) AS bin_start, count(*) AS line_count, avg(torque) AS mean_torque,
    avg(temperature) AS mean_temperature
FROM prediction_lines GROUP BY ALL"""

THROUGHPUT_PER_MINUTE = """
SELECT date_trunc('minute', log_ts) AS bin_start, count(*) AS prediction_count
FROM scorer_logs WHERE contains(message, 'PREDICTION:') GROUP BY ALL"""

ERRORS_PER_FIVE_MINUTES = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, log_ts) AS bin_start, count(*) AS error_count
FROM scorer_logs WHERE {IS_ERROR} GROUP BY ALL"""

SCORING_LAG = """
SELECT date_trunc('minute', scored_at) AS bin_start, count(*) AS prediction_count, max(lag_ms) AS max_lag_ms,
    count(*) FILTER (lag_ms > 10000) AS slow_count, max_lag_ms > 10000 AS alert
FROM (SELECT DISTINCT *, floor((epoch_us(scored_at) - epoch_us(event_ts)) / 1000)::BIGINT AS lag_ms
      FROM prediction_records WHERE event_ts IS NOT NULL)
GROUP BY 1"""

RISK_CREEP_PER_MACHINE = """
WITH bins AS (
    SELECT machine_id, time_bucket(INTERVAL 5 MINUTE, scored_at) AS bin, avg(probability) AS risk
    FROM (SELECT DISTINCT * FROM prediction_records) WHERE machine_id IS NOT NULL AND isfinite(probability)
    GROUP BY ALL)
SELECT machine_id, count(*) AS bin_count, min(bin) AS first_bin, max(bin) AS last_bin, avg(risk) AS mean_risk,
    if(bin_count >= 3, regr_slope(risk, epoch(bin - TIMESTAMP '2025-01-01') / 86400), NULL) AS slope_per_day
FROM bins GROUP BY machine_id"""

SEARCH_ARCHIVE = f"""
SELECT DISTINCT prediction_id, machine_id, scored_at, input_id, probability, status, {RISK_BAND} AS risk_band
FROM prediction_records
WHERE risk_band IN ('yellow', 'red') AND scored_at >= '2024-12-24 12:00:00' AND scored_at < '2025-01-13 06:00:00'
    AND machine_id = (SELECT machine_id FROM prediction_records WHERE machine_id IS NOT NULL
                      GROUP BY machine_id ORDER BY count(DISTINCT prediction_id) DESC, machine_id LIMIT 1)"""
