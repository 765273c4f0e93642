"""DuckDB reference queries for the daily CSV ingestion jobs."""

from fleetprint.plans.shared_sql import (
    FEATURES,
    MOTION,
    cleaning_ctes,
    parse_time_sql,
    segmentation_ctes,
    self_scaled,
    build_query,
)

_INTEGER_PATTERN = r"' *[+-]?[0-9]+ *'"
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _parse_field_sql(name: str, pattern: str, sql_type: str) -> str:
    field_expr = f"fields[list_position(header, '{name}')]"
    return f"if(regexp_full_match({field_expr}, {pattern}), try_cast({field_expr} AS {sql_type}), NULL) AS {name}"


FILE_ROWS = rf"""
files AS (
    SELECT file_name, [string_split(line, ',') FOR line IN string_split_regex(
        regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n|\r$') IF line <> ''] AS lines
    FROM day_files WHERE file_name NOT LIKE '%/%' AND file_name LIKE '%.csv'
), data_lines AS (
    SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS fields FROM files
), records AS (
    SELECT file_name, {_parse_field_sql("plate", _INTEGER_PATTERN, "BIGINT")},
           {_parse_field_sql("longitude", _NUMBER_PATTERN, "DOUBLE")}, {_parse_field_sql("latitude", _NUMBER_PATTERN, "DOUBLE")},
           {parse_time_sql("fields[list_position(header, 'time')]")} AS fix_time,
           {_parse_field_sql("status", _NUMBER_PATTERN, "DOUBLE")}
    FROM data_lines
), complete AS (FROM records WHERE COLUMNS(*) IS NOT NULL
), loaded AS (FROM complete WHERE latitude <> 0)"""

LOAD_DAILY_FILES = build_query(FILE_ROWS, "SELECT * FROM loaded")

FILE_TRAJECTORIES = f"""{FILE_ROWS}, ranked AS (
    SELECT *, row_number() OVER (ORDER BY status, longitude, latitude) AS point_id FROM loaded
), {cleaning_ctes("ranked")}, {segmentation_ctes("plate, fix_date")}"""

PREPROCESS_DAILY_FILES = build_query(
    FILE_TRAJECTORIES,
    MOTION,
    self_scaled(),
    f"SELECT trajectory_id, step, plate, {FEATURES} FROM scaled",
)

INGEST_COUNTS = build_query(
    FILE_ROWS,
    """SELECT file_name,
           (SELECT count(*) FROM records r WHERE r.file_name = f.file_name) AS rows_read,
           (SELECT count(*) FROM complete r WHERE r.file_name = f.file_name) AS rows_complete,
           (SELECT count(*) FROM loaded r WHERE r.file_name = f.file_name) AS rows_kept
    FROM files f""",
)

COERCE_NUMERIC = build_query(
    FILE_ROWS,
    f"""headings AS (
        SELECT file_name, (generate_subscripts(lines[1], 1) - 1)::INT AS column_index,
               unnest(lines[1]) AS column_name
        FROM files
    ), cells AS (
        SELECT headings.*, if(fields IS NULL, NULL, coalesce(fields[column_index + 1], '')) AS cell
        FROM headings LEFT JOIN data_lines USING (file_name)
    ), kinds AS (
        SELECT file_name, column_index, column_name, count(cell) AS n_rows,
               count(*) FILTER (cell IN ('', 'NaN')) AS n_missing,
               count(*) FILTER (regexp_full_match(cell, {_NUMBER_PATTERN})) AS n_numeric,
               count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, {_INTEGER_PATTERN}))
                   AS n_integer
        FROM cells GROUP BY ALL
    )""",
    """SELECT file_name, column_index, column_name, n_missing, n_numeric,
           n_rows - n_missing - n_numeric AS n_other,
           CASE WHEN n_other > 0 OR n_rows = 0 THEN 'string'
                WHEN n_integer = n_rows THEN 'bigint' ELSE 'double' END AS column_type
    FROM kinds""",
)
