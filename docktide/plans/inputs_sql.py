"""Common table expressions shared by the plans' reference SQL queries.

The queries run on DuckDB against views named after the extracts. They favor clarity over
scalability, using range joins and windows over each key's full history.
"""

NOW = 1_746_050_400
NOW_TIME = "TIMESTAMP '2025-04-30 22:00:00'"
LAST_WEEK = "date >= DATE '2025-04-23'"
LAST_MONTH = "date >= DATE '2025-03-31'"

READINGS = """
readings AS (
    SELECT *, num_bikes_available AS bikes, num_docks_available AS docks,
           make_timestamp(last_reported * 1000000) AS measurement_time,
           measurement_time::DATE AS date,
           date_trunc('hour', measurement_time) AS hour_timestamp,
           (year(measurement_time) * 100 + month(measurement_time))::INT AS month,
           hour(measurement_time)::INT AS hour,
           isodow(measurement_time)::INT AS day_of_week,
           (day_of_week >= 6)::INT AS is_weekend,
           CASE WHEN bikes + docks > 0 THEN bikes / (bikes + docks) ELSE 0 END AS occupancy,
           CASE WHEN bikes + docks > 0 THEN docks / (bikes + docks) ELSE 0 END AS availability,
           is_renting = 1 AND is_returning = 1 AS operational,
           bikes + docks > 0 AND availability < 0.2 AS critical
    FROM raw_station_status
)"""

TYPED_READINGS = f"""{READINGS},
type_items AS (
    SELECT text, unnest(CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]')
                             ELSE [parsed] END) AS item
    FROM (SELECT DISTINCT num_bikes_available_types AS text, try_cast(text AS JSON) AS parsed
          FROM raw_station_status)
),
type_counts AS (
    SELECT text,
           sum(try_cast(item ->> 'mechanical' AS INT))
               FILTER (json_type(item, '$.mechanical') LIKE '%BIGINT') AS mechanical,
           sum(try_cast(item ->> 'ebike' AS INT))
               FILTER (json_type(item, '$.ebike') LIKE '%BIGINT') AS electric
    FROM type_items GROUP BY text
),
typed_readings AS (
    SELECT readings.*, coalesce(mechanical, 0)::INT AS mechanical,
           coalesce(electric, 0)::INT AS electric
    FROM readings LEFT JOIN type_counts ON text = num_bikes_available_types
)"""

CHANGES = f"""{READINGS},
changes AS (
    SELECT *, coalesce(bikes - lag(bikes) OVER (
        PARTITION BY station_id, date
        ORDER BY last_reported, ingestion_timestamp, bikes), 0) AS change
    FROM readings
)"""

INFO = """
info AS (
    SELECT *, coalesce(list_contains(
        json_extract_string(try_cast(rental_methods AS JSON), '$[*]'), 'CREDITCARD'), false
    )::INT AS has_creditcard
    FROM raw_station_info
)"""

_TIEBREAK_ORDER = "name DESC, lat DESC, lon DESC, capacity DESC, station_code DESC, has_creditcard DESC"

STATIONS = f"""{INFO},
stations AS (
    SELECT station_id, station_code, name, lat, lon, capacity, has_creditcard,
           ingestion_timestamp AS listed_at
    FROM info
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY ingestion_timestamp DESC, {_TIEBREAK_ORDER}) = 1
)"""

# POLLS and HISTORY require the enclosing query to define an `info` CTE first.
POLLS = f"""
polls AS (
    SELECT * FROM info
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ingestion_timestamp ORDER BY {_TIEBREAK_ORDER}) = 1
)"""

HISTORY = f"""{POLLS},
first_polls AS (
    SELECT *, (name, lat, lon, capacity, station_code, has_creditcard) AS state FROM polls
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY station_id ORDER BY ingestion_timestamp)
),
history AS (
    SELECT station_id, station_code, name, lat, lon, capacity, has_creditcard,
           make_timestamp(ingestion_timestamp * 1000000) AS valid_from,
           coalesce(lead(valid_from) OVER in_time, TIMESTAMP '2099-12-31') AS valid_to,
           (lead(valid_from) OVER in_time IS NULL)::INT AS is_current
    FROM first_polls WINDOW in_time AS (PARTITION BY station_id ORDER BY ingestion_timestamp)
)"""

IN_ZONE = "min_lat <= lat AND lat < max_lat AND min_lon <= lon AND lon < max_lon"

DOCUMENTS = """
logged AS (
    SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS doc,
           topic IN ('station-status', 'station-info') AS is_ours,
           is_ours AND coalesce(json_type(doc) = 'OBJECT', false) AS is_readable
    FROM topic_messages
),
documents AS (SELECT * FROM logged WHERE is_readable)"""


def json_integer(key: str, default: object = 0, sql_type: str = "INT") -> str:
    """Return SQL that extracts an integer field from the JSON column `doc`."""
    return _json_typed_value(key, "'BIGINT', 'UBIGINT'", sql_type, default)


def json_epoch(key: str, default: object = 0) -> str:
    """Return SQL that extracts an epoch timestamp field from `doc`."""
    return json_integer(key, default, "BIGINT")


def json_flag(key: str) -> str:
    """Return SQL that extracts an integer or boolean field from `doc` as an integer."""
    return json_integer(
        key,
        default=f"""{_json_typed_value(key, "'BOOLEAN'", "BOOLEAN", "false")}::INT""",
    )


def json_number(key: str) -> str:
    """Return SQL that extracts a numeric field from `doc` as a double."""
    return _json_typed_value(key, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE", 0)


def json_text(key: str) -> str:
    """Return SQL that extracts a string or integer field from `doc` as a string."""
    return _json_typed_value(key, "'BIGINT', 'UBIGINT', 'VARCHAR'", "VARCHAR", "''")


def json_list(key: str, json_types: str = "'ARRAY'") -> str:
    """Return SQL that extracts an array field from `doc` as a JSON string."""
    return _json_typed_value(key, json_types, "VARCHAR", "'[]'")


def _json_typed_value(key: str, json_types: str, sql_type: str, default: object) -> str:
    cast_expr = f"try_cast(doc ->> '$.{key}' AS {sql_type})"
    type_check = f"json_type(doc, '$.{key}') IN ({json_types})"
    return f"coalesce(CASE WHEN {type_check} THEN {cast_expr} END, {default})"
