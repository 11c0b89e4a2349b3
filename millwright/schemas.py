"""Schemas and constants shared by all jobs. All timestamps are UTC, stored without a time zone."""

SENSORS = (
    "air_temperature_k",
    "process_temperature_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
)
FEATURES = (*SENSORS, "type_encoded")
LABEL = "machine_failure"
# Tool wear, heat, power, strain and random failures. Never used as features because they leak the label.
FAILURE_CAUSES = ("twf", "hdf", "pwf", "osf", "rnf")
FLAGS = (LABEL, *FAILURE_CAUSES)

# Ordinal encoding of product grades for model input.
GRADE_CODES = {"L": 0, "M": 1, "H": 2}

# Model families, in tie-break order for champion selection.
FAMILIES = ("boosted", "forest", "logistic")
FLEET_MODEL = "failure-risk"
UNKNOWN_ID = "Unknown"
ACTIVE = "active"

# The metric used to publish the fraction of drifted columns.
DRIFT_NAMESPACE = "Plant"
DRIFT_METRIC = "DriftScore"

# Model version stages. Newly registered versions start in the "None" stage.
REGISTERED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

# Timestamp format for text files. Spark's default format would drop the microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

READING_TYPES = {
    "udi": "bigint",
    "machine_id": "bigint",
    "recorded_at": "timestamp_ntz",
    "ingested_at": "timestamp_ntz",
    "product_id": "string",
    "product_type": "string",
    "air_temperature_k": "double",
    "process_temperature_k": "double",
    "rotational_speed_rpm": "int",
    "torque_nm": "double",
    "tool_wear_min": "int",
    **dict.fromkeys(FLAGS, "int"),
}

# Maps column names to the standard headers of incoming CSV files.
CSV_NAMES = {
    "udi": "UDI",
    "product_id": "Product ID",
    "product_type": "Type",
    "air_temperature_k": "Air temperature [K]",
    "process_temperature_k": "Process temperature [K]",
    "rotational_speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "machine_failure": "Machine failure",
    "twf": "TWF",
    "hdf": "HDF",
    "pwf": "PWF",
    "osf": "OSF",
    "rnf": "RNF",
}

# Maps feature columns to their keys in a stream record's JSON payload.
FEATURE_KEYS = {
    "air_temperature_k": "Air_temperature_K",
    "process_temperature_k": "Process_temperature_K",
    "rotational_speed_rpm": "Rotational_speed_rpm",
    "torque_nm": "Torque_Nm",
    "tool_wear_min": "Tool_wear_min",
    "type_encoded": "Type_encoded",
}

TABLE_SCHEMAS = {
    "sensor_readings": ", ".join(
        f"{name} {dtype}" for name, dtype in READING_TYPES.items()
    ),
    "csv_lines": "file_id bigint, line_no bigint, file_name string, delivered_at timestamp_ntz, line_text string",
    "stream_records": "seq_no bigint, record_key string, arrived_at timestamp_ntz, payload string",
    "scorer_logs": "log_id bigint, log_ts timestamp_ntz, log_stream string, message string",
    "prediction_records": """
        prediction_id bigint, input_id string, machine_id bigint, model_name string, model_version string,
        event_ts timestamp_ntz, scored_at timestamp_ntz, prediction int, probability double, status string,
        air_temperature_k double, process_temperature_k double, rotational_speed_rpm int, torque_nm double,
        tool_wear_min int, type_encoded int""",
    "failure_reports": """
        report_id bigint, input_id string, reported_at timestamp_ntz, machine_failure int, remark string""",
    "experiments": """
        experiment_id bigint, experiment_name string, artifact_location string, lifecycle_stage string,
        created_at timestamp_ntz""",
    "training_runs": """
        run_id string, experiment_id bigint, flow_id bigint, family string, run_kind string, status string,
        lifecycle_stage string, started_at timestamp_ntz, params array<struct<name: string, value: string>>,
        metrics array<struct<name: string, value: double>>""",
    "stage_events": """
        event_id bigint, model_name string, version_no int, run_id string, source_path string, stage string,
        event_ts timestamp_ntz""",
    "model_artifacts": """
        artifact_path string, family string, intercept double, weights array<double>,
        nodes array<struct<tree_no: int, node_no: int, feature_no: int, threshold: double, left_no: int,
                           right_no: int, leaf_value: double>>""",
    "metric_points": """
        point_id bigint, point_ts timestamp_ntz, metric_namespace string, metric_name string, model_name string,
        metric_value double, unit string""",
    "machine_lines": "machine_id bigint, model_name string",
    "alarm_rules": """
        alarm_name string, metric_namespace string, metric_name string, statistic string, period_s int,
        evaluation_periods int, threshold double""",
}
