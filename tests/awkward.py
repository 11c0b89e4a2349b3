"""Inject every edge case that the sample tables' constraints allow, at much higher rates than in real data."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.schemas import TABLE_SCHEMAS
from millwright.sources.tables import table_path
from tests.helpers import CSV_HEADER, make_csv_file_rows, csv_line

NULLABLE_COLUMNS = {
    "sensor_readings": """machine_id recorded_at product_id product_type air_temperature_k process_temperature_k
                          rotational_speed_rpm torque_nm tool_wear_min machine_failure twf hdf pwf osf rnf""",
    "prediction_records": "input_id machine_id event_ts probability torque_nm type_encoded",
    "failure_reports": "input_id machine_failure",
    "training_runs": "flow_id family run_kind params metrics",
    "stage_events": "run_id",
    "metric_points": "model_name",
}
# Columns to skew by assigning one hot value to about a third of the rows.
SKEWED_COLUMNS = {
    "sensor_readings": "machine_id recorded_at",
    "prediction_records": "input_id machine_id model_name scored_at",
    "failure_reports": "input_id",
    "scorer_logs": "log_ts",
    "stream_records": "record_key payload",
    "training_runs": "flow_id experiment_id",
    "metric_points": "model_name",
}
TABLES_WITH_DUPLICATES = ("sensor_readings", "stream_records", "prediction_records")
EDGE_CASE_NUMBERS = (math.nan, math.inf, -math.inf, 0.0, -3.5, 0.5, 0.75, 0.3)
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 1, day) + timedelta(microseconds=offset)
    for day in (6, 8, 14, 15)
    for offset in (-1, 0, 1)
]


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(7)
    for table_name in TABLE_SCHEMAS:
        source_table = pq.read_table(table_path(source_dir, table_name))
        rows = source_table.to_pylist()
        if table_name in TABLES_WITH_DUPLICATES:
            rows = list(
                {row[source_table.column_names[0]]: row for row in rows}.values()
            )
        if table_name not in ("model_artifacts", "alarm_rules", "csv_lines"):
            _inject_edge_cases(table_name, rows, rng)
        rows += _make_extra_rows(table_name, rows, rng)
        if table_name in TABLES_WITH_DUPLICATES:
            rows += [rows[0]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_path(target_dir, table_name),
            row_group_size=200,
        )


def _inject_edge_cases(table_name, rows, rng):
    hot_values = {
        column: rows[len(rows) // 2][column]
        for column in SKEWED_COLUMNS.get(table_name, "").split()
    }
    if "input_id" in hot_values:
        hot_values["input_id"] = "77"
    for row in rows:
        for column, value in row.items():
            if column in hot_values and rng.random() < 1 / 3:
                row[column] = hot_values[column]
            elif (
                column in NULLABLE_COLUMNS.get(table_name, "").split()
                and rng.random() < 0.04
            ):
                row[column] = None
            elif isinstance(value, float) and rng.random() < 0.04:
                row[column] = rng.choice(EDGE_CASE_NUMBERS)
            elif (
                isinstance(value, datetime)
                and table_name != "stage_events"
                and rng.random() < 0.1
            ):
                row[column] = rng.choice(BOUNDARY_TIMESTAMPS)
            elif (
                column in ("prediction", "machine_failure", "twf")
                and rng.random() < 0.03
            ):
                row[column] = rng.choice([-1, 2, 10])


def _make_extra_rows(table_name, rows, rng):
    if table_name == "csv_lines":
        return [
            *make_csv_file_rows(901, csv_line(1), csv_line(2), first_line_no=2),
            *make_csv_file_rows(902, "UDI", "", "1", "1,2"),
            *make_csv_file_rows(
                903,
                f'{CSV_HEADER},UDI,"a,""b"',
                csv_line(3) + ',x,"y,z"',
                csv_line(4, speed="-0.9") + ",,",
            ),
            *make_csv_file_rows(
                904,
                CSV_HEADER,
                csv_line(5, speed="2147483648"),
                csv_line(6, torque="9" * 400),
                csv_line(7, '"M"'),
            ),
        ]
    if table_name == "stage_events":
        template_events = [row for row in rows if row["model_name"] != "failure-risk"]
        return [
            {
                **rng.choice(template_events),
                "event_id": event_id,
                "version_no": rng.randint(1, 12),
                "stage": rng.choice(
                    [
                        "Production",
                        "Production",
                        "Staging",
                        "Archived",
                        "None",
                        "production",
                    ]
                ),
                "event_ts": rng.choice(
                    [
                        datetime(2024, 12, 10) + timedelta(days=rng.randrange(35)),
                        *BOUNDARY_TIMESTAMPS[:1],
                    ]
                ),
            }
            for event_id in range(150)
        ]
    return []
