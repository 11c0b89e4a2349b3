"""DuckDB SQL equivalents of the queries in ``millwright.plans.deliveries``."""

from millwright.plans.plant_sql import GRADE_CODE, SENSORS
from millwright.schemas import CSV_NAMES, READING_TYPES

_STANDARD_COLUMNS = list(CSV_NAMES.values())
_REQUIRED_COLUMNS = [
    CSV_NAMES[name] for name in ("udi", "product_type", *SENSORS.split(", "))
]


def _field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{CSV_NAMES[name]}')], '')"


def _typed_field(name: str) -> str:
    field, dtype = _field(name), READING_TYPES[name]
    if dtype == "string":
        return field
    value = (
        f"try_cast({field} AS DOUBLE)"
        if dtype == "double"
        else f"try_cast(split_part({field}, '.', 1) AS {dtype})"
    )
    is_decimal = rf"regexp_full_match({field}, '-?[0-9]+(\.[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}::DOUBLE) THEN {value} END"


def _published_field(name: str) -> str:
    value = f"coalesce({name}, 'NaN')" if READING_TYPES[name] == "double" else name
    return f"if(list_contains(names, '{CSV_NAMES[name]}'), {value}, 0) AS {name}"


_LINES = """
split_lines AS (
    SELECT *, [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines),
headers AS (SELECT file_id, line_text AS header_text, fields AS names FROM split_lines WHERE line_no = 1),
header_fields AS (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS name FROM headers),
data_lines AS (SELECT * FROM split_lines LEFT JOIN headers USING (file_id) WHERE line_no > 1)"""

_PARSED = f"""{_LINES},
parsed AS (
    SELECT file_id, line_no, delivered_at, names,
        CASE WHEN names IS NULL OR len(fields) <> len(names) THEN 'field_count'
             WHEN {" OR ".join(f"({_field(name)} IS NOT NULL AND {_typed_field(name)} IS NULL)" for name in CSV_NAMES)}
             THEN 'bad_number' END AS reject_reason,
        {", ".join(f"if(reject_reason IS NULL, {_typed_field(name)}, NULL) AS {name}" for name in CSV_NAMES)}
    FROM data_lines)"""

READ_SENSOR_CSV = f"WITH {_PARSED} SELECT * EXCLUDE (delivered_at, names) FROM parsed"

VALIDATE_CSV_FILES = f"""
WITH {_PARSED},
files AS (
    SELECT file_id, coalesce(names, []) AS found
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN headers USING (file_id))
SELECT file_id,
    coalesce(array_to_string([n FOR n IN {_REQUIRED_COLUMNS} IF NOT list_contains(found, n)], ';'), '') AS missing_columns,
    len([n FOR n IN found IF NOT list_contains({_STANDARD_COLUMNS}, n)])::INT AS extra_columns,
    list_contains(found, 'Machine failure') AS has_label,
    (SELECT count(*) FROM parsed WHERE parsed.file_id = files.file_id) AS data_lines,
    (SELECT count(reject_reason) FROM parsed WHERE parsed.file_id = files.file_id) AS malformed_lines,
    list_has_all(found, {_REQUIRED_COLUMNS})
        AND file_id NOT IN (SELECT file_id FROM parsed WHERE reject_reason IS NOT NULL) AS passed
FROM files"""

NORMALIZE_COLUMN_NAMES = rf"""
WITH {_LINES},
cleaned AS (SELECT *, replace(regexp_replace(name, '[\[\]<]', '', 'g'), ' ', '_') AS clean_name FROM header_fields)
SELECT file_id, column_no, name AS raw_name, clean_name,
    CASE WHEN name = 'Type' THEN 'encoded'
         WHEN name IN ('UDI', 'Product ID', 'TWF', 'HDF', 'PWF', 'OSF', 'RNF') THEN 'dropped'
         WHEN clean_name = 'Machine_failure' THEN if(column_no = min(column_no) OVER same, 'label', 'dropped')
         ELSE 'feature' END AS column_role,
    count(*) OVER same > 1 AS collides
FROM cleaned WINDOW same AS (PARTITION BY file_id, clean_name)"""

INFER_CSV_SCHEMA = rf"""
WITH {_LINES},
cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell FROM data_lines
    WHERE len(fields) = len(names) AND line_text <> header_text)
SELECT file_id, column_no, name AS column_name,
    count(*) FILTER (cell <> '') AS value_count, count(*) FILTER (cell = '') AS empty_count,
    CASE WHEN value_count = 0 THEN NULL
         WHEN bool_and(regexp_full_match(cell, '(-?[0-9]{{1,18}})?')) THEN 'bigint'
         WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?')) THEN 'double'
         ELSE 'string' END AS inferred_type
FROM header_fields LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, column_no, name"""

FILE_DIGESTS = """
SELECT file_id, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    md5(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS file_md5,
    count(*) OVER () AS file_count, (sum(size_bytes) OVER ())::BIGINT AS total_bytes
FROM csv_lines GROUP BY file_id"""

WELL_FORMED_LINES = f"WITH {_PARSED} SELECT file_id, line_no, udi, torque_nm FROM parsed WHERE reject_reason IS NULL"

INGEST_LAYERS = f"""
WITH {_PARSED}
SELECT udi, file_id, line_no, {SENSORS}, {GRADE_CODE} AS type_encoded, machine_failure FROM parsed
WHERE list_count([udi, {SENSORS}]) = 6 AND product_type IN ('L', 'M', 'H')
QUALIFY row_number() OVER (PARTITION BY udi ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1"""

# Only valid for files with a UDI column; the fallback IDs used when it is missing are unspecified.
PUBLISH_STREAM_RECORDS = f"""
WITH {_PARSED},
sent AS (
    SELECT file_id, line_no, udi::VARCHAR AS record_key, {", ".join(map(_published_field, SENSORS.split(", ")))},
        coalesce({GRADE_CODE}, 0) AS type_encoded
    FROM parsed WHERE reject_reason IS NULL)
SELECT * FROM sent WHERE record_key IS NOT NULL AND rotational_speed_rpm IS NOT NULL AND tool_wear_min IS NOT NULL"""
