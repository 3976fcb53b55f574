"""Shared DuckDB fragments for the reference SQL that defines each query's expected output."""

from gridlume.schema import HEADERS, REQUIRED_COLUMNS

_CARBON_COLUMN = "carbon_intensity_gco_eq_kwh__direct_"
_CFE_COLUMN = "carbon_free_energy_percentage__cfe__"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_time_sql(expr: str) -> str:
    """Build SQL that parses a string as a timestamp, returning null if it is malformed."""
    trimmed = f"trim({expr}, ' ')"
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?"
    return f"""(CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN try_strptime(replace(rtrim({trimmed}, 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"""


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string as a float, returning null if it is malformed or non-finite."""
    trimmed = f"trim({expr}, ' ')"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"(CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({trimmed} AS FLOAT)')} END)"


def rank_months_sql(monthly_table: str, within: str = "", keep: str = "true") -> str:
    """Build SQL for the four rankings of monthly means. The ``keep`` predicate may reference the ranked ``mean``."""
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY {within} ranking
        ORDER BY CASE WHEN ranking LIKE '%a' THEN mean END ASC NULLS FIRST,
                 CASE WHEN ranking LIKE '%d' THEN mean END DESC NULLS LAST,
                 year NULLS FIRST, month NULLS FIRST)::INT AS position
    FROM (SELECT *, CASE WHEN ranking LIKE 'cfe%' THEN avg_cfe ELSE avg_carbon_intensity END AS mean
          FROM (SELECT *, unnest(['ca', 'cd', 'cfea', 'cfed']) AS ranking FROM {monthly_table}))
    WHERE {keep}"""


def top_months_sql(monthly_table: str, within: str = "", keep: str = "true") -> str:
    """Build SQL that selects the top five months of each ranking from ``rank_months_sql``."""
    return f"SELECT * EXCLUDE (mean) FROM ({rank_months_sql(monthly_table, within, keep)}) WHERE position <= 5"


PLAUSIBLE = "(carbon BETWEEN 0 AND 1500 AND cfe BETWEEN 0 AND 100)"
CARBON = finite_or_null("carbon")
CFE = finite_or_null("cfe")
MEANS = f"avg({CARBON}) AS avg_carbon_intensity, avg({CFE}) AS avg_cfe"
EXTREMES_AND_MEANS = f"""
    min({CARBON}) AS min_carbon_intensity, max({CARBON}) AS max_carbon_intensity,
    avg({CARBON}) AS avg_carbon_intensity, min({CFE}) AS min_cfe, max({CFE}) AS max_cfe, avg({CFE}) AS avg_cfe"""

_CALENDAR = "year(ts)::INT AS year, month(ts)::INT AS month, ts::DATE AS day, date_trunc('hour', ts) AS hour"

READINGS = f"""(SELECT *, {_CALENDAR} FROM (
    SELECT * RENAME (datetime__utc_ AS ts, {_CARBON_COLUMN} AS carbon, {_CFE_COLUMN} AS cfe) FROM readings))"""

READINGS_WITH_COUNTRY_AND_TIME = (
    f"(SELECT * FROM {READINGS} WHERE country IS NOT NULL AND ts IS NOT NULL)"
)

CURRENT_READINGS = f"""(SELECT * FROM {READINGS} WHERE zone_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, hour ORDER BY record_id DESC) = 1)"""

PARSED_LINES = f"""(SELECT *, {_CALENDAR} FROM (
    SELECT line_id, dataset, zone_id, data_estimated, datetime__utc_ AS ts_cell, {parse_time_sql("datetime__utc_")} AS ts,
           nullif(country, '') AS country, {parse_number_sql(_CARBON_COLUMN)} AS carbon, {parse_number_sql(_CFE_COLUMN)} AS cfe
    FROM raw_readings))"""

MESSAGES = f"(SELECT DISTINCT ON (message_id) *, {_CALENDAR} FROM reading_feed)"


def latest_messages_sql(condition: str = "true") -> str:
    """Build SQL that selects the latest message per zone-hour among those matching ``condition``."""
    return f"""(SELECT * FROM {MESSAGES} WHERE zone_id IS NOT NULL AND ts IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY zone_id, hour ORDER BY message_id DESC) = 1)"""


LATEST_MESSAGES = latest_messages_sql()


def download_lines_sql(files_table: str) -> str:
    """Build SQL that parses non-empty CSV lines into ``line_no`` (1-based), ``fields``, ``header`` and ``broken``."""
    return f"""(
    SELECT *, len(fields) <> len(header) OR len(regexp_extract_all(line, '"')) % 2 = 1 AS broken FROM (
        SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header FROM (
            SELECT *, list_transform(
                regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
                lambda f: CASE WHEN f LIKE '"%"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
            ) AS fields
            FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM (
                SELECT file_id, list_filter(
                    regexp_split_to_array(regexp_replace(body, '^' || chr(65279), ''), '\\r?\\n'), lambda l: l <> ''
                ) AS lines FROM {files_table})))))"""


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{HEADERS[name].lower()}')]"


# CTEs for a WITH clause: the downloads selected for ingestion, those that pass validation, and their parsed lines.
INGESTED_LINES = f"""
taken AS (
    SELECT * FROM source_files WHERE body IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY dataset, file_name)),
lines AS (SELECT *, list_transform(header, lambda h: lower(h)) AS names FROM {download_lines_sql("taken")}),
accepted AS (
    SELECT file_id FROM taken JOIN lines USING (file_id) WHERE line_no = 1 AND suffix(file_name, '.csv')
    AND list_transform({[HEADERS[name].lower() for name in REQUIRED_COLUMNS]},
                       lambda wanted: len(list_filter(names, lambda h: h = wanted))) = [1, 1, 1, 1]),
data_lines AS (
    SELECT file_id, broken, {_field_sql("zone_id")} AS zone_id, {parse_time_sql(_field_sql("ts"))} AS ts,
           nullif({_field_sql("country")}, '') AS country,
           {parse_number_sql(_field_sql("carbon"))} AS carbon, {parse_number_sql(_field_sql("cfe"))} AS cfe
    FROM lines SEMI JOIN accepted USING (file_id) WHERE line_no > 1)"""


def published_statistics_sql(lines_table: str) -> str:
    """Build SQL that unions the yearly statistics of parsed lines with the focus dataset's monthly means."""
    return f"""
    SELECT output, country, year, month, * EXCLUDE (output, country, year, month) FROM (
        SELECT 'query_1' AS output, country, year, {EXTREMES_AND_MEANS} FROM {lines_table} GROUP BY country, year
        UNION ALL BY NAME
        SELECT 'query_2' AS output, year, month, {MEANS} FROM {lines_table} WHERE dataset = 'italy' GROUP BY year, month)"""
