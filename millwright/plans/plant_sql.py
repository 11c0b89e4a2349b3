"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""

SENSORS = "air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min"
FLAGS = "machine_failure, twf, hdf, pwf, osf, rnf"
GRADE_CODE = "CASE product_type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END"
FINITE_SENSORS = " AND ".join(
    f"isfinite({name}::DOUBLE)" for name in SENSORS.split(", ")
)

LABELLED = f"""
labelled AS (
    SELECT DISTINCT *, {GRADE_CODE} AS type_encoded FROM sensor_readings
    WHERE product_type IN ('L', 'M', 'H') AND {FINITE_SENSORS} AND machine_failure IN (0, 1))"""

PREDICTIONS_WITH_ACTUALS = """
verdicts AS (
    SELECT input_id, machine_failure AS actual, report_id, reported_at FROM failure_reports
    WHERE input_id <> 'Unknown' AND machine_failure IN (0, 1)),
actuals AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY input_id ORDER BY reported_at DESC, report_id DESC) = 1),
judged AS (
    SELECT *, CASE WHEN actual IS NULL THEN 'pending' WHEN prediction = 1 THEN if(actual = 1, 'tp', 'fp')
                   ELSE if(actual = 1, 'fn', 'tn') END AS outcome
    FROM (SELECT DISTINCT * FROM prediction_records) LEFT JOIN actuals USING (input_id))"""

VERSIONS = """
versions AS (
    SELECT * FROM stage_events
    QUALIFY row_number() OVER (PARTITION BY model_name, version_no ORDER BY event_ts DESC, event_id DESC) = 1)"""

FLEET_MODELS = f"""{VERSIONS},
fleet_models AS (
    SELECT stage, version_no, a.*
    FROM (SELECT * FROM versions WHERE model_name = 'failure-risk'
          QUALIFY version_no = max(version_no) OVER (PARTITION BY stage))
    JOIN model_artifacts a ON source_path IN (artifact_path, artifact_path || '/model')
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY length(artifact_path) DESC) = 1)"""

# Score ``inputs(id, <six features>)`` with ``models``. Tree traversal requires WITH RECURSIVE.
SCORES = f"""
vectors AS (SELECT DISTINCT id, [{SENSORS}, type_encoded]::DOUBLE[] AS x FROM inputs),
tree_nodes AS (SELECT artifact_path, unnest(nodes, recursive := true) FROM models),
walk AS (
    SELECT id, x, artifact_path, tree_no, node_no FROM vectors, tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT id, x, artifact_path, tree_no, if(x[feature_no + 1] <= threshold, left_no, right_no)
    FROM walk JOIN tree_nodes USING (artifact_path, tree_no, node_no) WHERE feature_no IS NOT NULL),
leaves AS (
    SELECT id, artifact_path, sum(leaf_value) AS total, avg(leaf_value) AS mean
    FROM walk JOIN tree_nodes USING (artifact_path, tree_no, node_no) WHERE feature_no IS NULL GROUP BY ALL),
scores AS (
    SELECT id, artifact_path, 1 / (1 + exp(-(intercept + list_sum([weights[i] * x[i] FOR i IN range(1, 7)])))) AS p
    FROM vectors, models WHERE family = 'logistic'
    UNION ALL
    SELECT id, artifact_path, if(family = 'forest', mean, 1 / (1 + exp(-(intercept + total))))
    FROM leaves JOIN models USING (artifact_path))"""


def json_number(key: str) -> str:
    """Build SQL that extracts ``key`` from the JSON column ``doc``, or NULL unless it is a finite, unquoted number."""
    value = f"try_cast(doc ->> '{key}' AS DOUBLE)"
    is_number = f"json_type(doc, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


PREDICTION_LINES = f"""
documents_logged AS (
    SELECT log_id, log_ts, try_cast(substr(message, strpos(message, 'PREDICTION: ') + 12) AS JSON) AS doc
    FROM scorer_logs WHERE contains(message, 'PREDICTION: ')),
prediction_lines AS (
    SELECT log_id, log_ts,
        CASE WHEN json_type(doc, 'input_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
             THEN doc ->> 'input_id' END AS input_id,
        CASE WHEN json_type(doc, 'prediction') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(doc ->> 'prediction' AS INT) END AS prediction,
        {json_number("probability")} AS probability,
        CASE WHEN json_type(doc, 'status') = 'VARCHAR' THEN doc ->> 'status' END AS status,
        CASE WHEN json_type(doc, 'model_version') = 'VARCHAR' THEN doc ->> 'model_version' END AS model_version,
        {json_number("Torque")} AS torque,
        {json_number("Temp")} AS temperature
    FROM documents_logged WHERE json_type(doc) = 'OBJECT')"""

# Unpivot readings, dropping nulls and non-finite values. ``text`` is always set; ``number`` only for numeric columns.
READING_VALUES = f"""
reading_values AS (
    SELECT machine_id, recorded_at, column_name, text,
        if(column_name IN ('product_id', 'product_type'), NULL, try_cast(text AS DOUBLE)) AS number
    FROM (SELECT machine_id, recorded_at, COLUMNS(* EXCLUDE (machine_id, recorded_at))::VARCHAR FROM sensor_readings)
    UNPIVOT (text FOR column_name IN (udi, product_id, product_type, {SENSORS}, {FLAGS}))
    WHERE number IS NULL OR isfinite(number))"""

# Compare reference and current data in ``sides(part, column_name, number, text, is_current)`` by ``part`` and column.
DISTANCES = """
tallies AS (
    SELECT part, column_name, number, if(number IS NULL, text, NULL) AS word,
        count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM sides GROUP BY ALL),
shares AS (
    SELECT *, nullif(sum(r) OVER whole, 0) AS n, nullif(sum(c) OVER whole, 0) AS m, r / n AS p, c / m AS q,
        abs(sum(r) OVER upward / n - sum(c) OVER upward / m) AS gap, lead(number) OVER upward - number AS width
    FROM tallies
    WINDOW whole AS (PARTITION BY part, column_name), upward AS (PARTITION BY part, column_name ORDER BY number, word)),
moments AS (
    SELECT part, column_name, count(number) > 0 AS is_number,
        count(*) FILTER (NOT is_current) AS reference_count, count(*) FILTER (is_current) AS current_count,
        avg(number) FILTER (NOT is_current) AS reference_mean, avg(number) FILTER (is_current) AS current_mean,
        greatest(stddev_pop(number - lowest) FILTER (NOT is_current), 0.001) AS spread
    FROM (SELECT *, min(number) OVER (PARTITION BY column_name) AS lowest FROM sides) GROUP BY ALL),
distances AS (
    SELECT moments.*, count(*) AS distinct_count, sum(gap * coalesce(width, 0) / spread) AS wasserstein, max(gap) AS ks,
        sqrt(abs(sum(if(p = 0, 0 * q, p * ln(2 * p / (p + q))) + if(q = 0, 0 * p, q * ln(2 * q / (p + q)))) / 2))
            AS jensen_shannon,
        CASE WHEN min(r) > 0 THEN sum(pow(c - r * m / n, 2) / (r * m / n)) END AS chi_square
    FROM shares JOIN moments USING (part, column_name) GROUP BY ALL)"""
