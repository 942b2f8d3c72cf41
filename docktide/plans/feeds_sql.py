"""Reference SQL implementations of the plans in `docktide.plans.feeds`."""

from docktide.plans.inputs_sql import (
    DOCUMENTS,
    NOW,
    json_epoch,
    json_flag,
    json_integer,
    json_list,
    json_number,
    json_text,
)
from docktide.plans.layers_sql import AVAILABILITY_FACT_BUILD

CALLS = """
calls AS (
    SELECT *, try_cast(body AS JSON) AS doc,
           CASE WHEN contains(url, 'status') THEN 'station-status' ELSE 'station-info' END AS topic,
           CASE WHEN contains(url, 'status') THEN 'station_status'
                ELSE 'station_information' END AS endpoint,
           CASE WHEN json_type(doc, '$.data.stations') = 'ARRAY'
                THEN json_array_length(doc, '$.data.stations')::INT END AS listed,
           CASE WHEN fetch_error = 'timeout' THEN 'timeout'
                WHEN fetch_error IS NOT NULL THEN 'network_error'
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
                WHEN listed IS NULL THEN 'no_stations'
                ELSE 'ok' END AS outcome
    FROM feed_fetches
)"""

_SENT_MESSAGES = f"""{CALLS},
entries AS (
    SELECT run_id, url, topic, fetched_at AS ingestion_timestamp,
           {json_epoch("last_updated", "fetched_at")} AS api_last_updated,
           unnest(json_extract(calls.doc, '$.data.stations[*]')) AS doc
    FROM calls WHERE outcome = 'ok'
),
sent AS (
    SELECT *, {json_text("station_id")} AS station_id,
           {json_epoch("last_reported", "api_last_updated")} AS last_reported
    FROM entries WHERE station_id <> ''
)"""

FETCH_VALIDATION = f"""
WITH {CALLS}
SELECT fetch_id, endpoint, outcome, CASE WHEN outcome = 'ok' THEN listed END AS station_count
FROM calls
"""

FEED_HEALTH = f"""
WITH {CALLS},
probes AS (
    SELECT *, coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false) AS healthy,
           CASE WHEN healthy THEN coalesce(listed, 0) END AS stations
    FROM calls
)
SELECT url, count(*) AS fetches, count(stations) AS healthy_fetches, min(stations) AS min_stations,
       max(stations) AS max_stations, avg(stations) AS avg_stations,
       last(healthy ORDER BY fetched_at, fetch_id) AS healthy_now
FROM probes GROUP BY url
"""

PRODUCER_RUN = f"""
WITH {_SENT_MESSAGES},
runs AS (
    SELECT run_id, count(*) AS fetches, count(*) FILTER (outcome <> 'ok') AS rejected_fetches,
           coalesce(sum(listed) FILTER (outcome = 'ok'), 0)::BIGINT AS entries
    FROM calls GROUP BY run_id
)
SELECT run_id, fetches, rejected_fetches,
       count(*) FILTER (topic = 'station-status') AS status_messages,
       count(*) FILTER (topic = 'station-info') AS info_messages,
       entries - status_messages - info_messages AS skipped_entries,
       status_messages > 0 AND info_messages > 0 AS passed
FROM runs LEFT JOIN sent USING (run_id) GROUP BY run_id, fetches, rejected_fetches, entries
"""

PUBLISH_STATUS_MESSAGES = f"""
WITH {_SENT_MESSAGES}
SELECT topic, station_id AS msg_key, station_id,
       {json_integer("num_bikes_available")} AS num_bikes_available,
       {json_list("num_bikes_available_types")} AS num_bikes_available_types,
       {json_integer("num_docks_available")} AS num_docks_available,
       {json_flag("is_installed")} AS is_installed,
       {json_flag("is_returning")} AS is_returning,
       {json_flag("is_renting")} AS is_renting,
       last_reported, ingestion_timestamp, api_last_updated
FROM sent WHERE topic = 'station-status'
"""

FEED_CALLS_TO_FACT = f"""
WITH raw_station_status AS ({PUBLISH_STATUS_MESSAGES}) SELECT * FROM ({AVAILABILITY_FACT_BUILD})
"""

PUBLISH_INFO_MESSAGES = f"""
WITH {_SENT_MESSAGES}
SELECT topic, station_id AS msg_key, station_id,
       {json_text("name")} AS name,
       {json_number("lat")} AS lat,
       {json_number("lon")} AS lon,
       {json_integer("capacity")} AS capacity,
       {json_text("stationCode")} AS station_code,
       {json_list("rental_methods")} AS rental_methods,
       ingestion_timestamp, api_last_updated
FROM sent WHERE topic = 'station-info'
"""

FEED_ARCHIVE_STREAM = f"""
WITH {_SENT_MESSAGES}
SELECT url, topic, count(*) AS fetches, count(*) FILTER (outcome <> 'ok') AS rejected_fetches,
       (SELECT count(*) FROM sent WHERE sent.url = calls.url) AS messages,
       (SELECT count(DISTINCT station_id) FROM sent WHERE sent.url = calls.url) AS stations,
       max(fetched_at) FILTER (outcome = 'ok') AS last_valid_at
FROM calls GROUP BY url, topic
"""

SCHEDULED_RUN = f"""
WITH {_SENT_MESSAGES}
SELECT count(*) AS raw_status_rows,
       (SELECT count(*) FROM sent WHERE topic = 'station-info') AS raw_info_rows,
       count(*) AS fact_rows,
       count(DISTINCT (station_id, floor(last_reported / 3600))) AS hourly_rows,
       count(DISTINCT station_id) AS stations,
       count(*) FILTER (ingestion_timestamp > {NOW} - 3600) AS last_hour_rows,
       count(DISTINCT station_id) FILTER (ingestion_timestamp > {NOW} - 3600) AS last_hour_stations,
       stations >= 1000 AND max(ingestion_timestamp) > {NOW} - 600
           AND EXISTS (FROM sent WHERE topic = 'station-info') AS gate_passed,
       CASE WHEN stations >= 1000 AND max(ingestion_timestamp) > {NOW} - 600
                 AND EXISTS (FROM sent WHERE topic = 'station-info')
            THEN count(DISTINCT station_id) FILTER (last_reported >= epoch(DATE '2025-03-31'))
            ELSE 0 END AS summary_rows
FROM sent WHERE topic = 'station-status'
"""

_INGESTION_COLUMNS = f"""
       {json_epoch("ingestion_timestamp", NOW)} AS ingestion_timestamp,
       {json_epoch("api_last_updated")} AS api_last_updated,
       DATE '2025-04-30' AS ingestion_date, '' AS raw_message"""

LOAD_RAW_STATUS = f"""
WITH {DOCUMENTS}
SELECT partition_id, msg_offset,
       {json_text("station_id")} AS station_id,
       {json_integer("num_bikes_available")} AS num_bikes_available,
       {json_list("num_bikes_available_types", "'ARRAY', 'VARCHAR'")} AS num_bikes_available_types,
       {json_integer("num_docks_available")} AS num_docks_available,
       {json_flag("is_installed")} AS is_installed,
       {json_flag("is_returning")} AS is_returning,
       {json_flag("is_renting")} AS is_renting,
       {json_epoch("last_reported")} AS last_reported, {_INGESTION_COLUMNS}
FROM documents WHERE topic = 'station-status'
"""

LOAD_RAW_INFO = f"""
WITH {DOCUMENTS}
SELECT partition_id, msg_offset,
       {json_text("station_id")} AS station_id,
       {json_text("stationCode")} AS station_code,
       {json_text("name")} AS name,
       {json_number("lat")} AS lat,
       {json_number("lon")} AS lon,
       {json_integer("capacity")} AS capacity,
       {json_list("rental_methods", "'ARRAY', 'VARCHAR'")} AS rental_methods, {_INGESTION_COLUMNS}
FROM documents WHERE topic = 'station-info'
"""

CONSUMER_DRAIN_RESTART = f"""
WITH {DOCUMENTS}
SELECT topic, partition_id, count(*) AS consumed, count(*) FILTER (is_readable) AS inserted,
       count(*) FILTER (is_ours AND NOT is_readable) AS rejected,
       count(*) FILTER (NOT is_ours) AS ignored, max(msg_offset) AS last_offset
FROM logged GROUP BY topic, partition_id
"""

MESSAGE_FIELD_AUDIT = f"""
WITH {DOCUMENTS},
fields AS (SELECT topic, item.key AS field, item.type FROM documents, json_each(doc) AS item)
SELECT topic, field,
       (SELECT count(*) FROM documents WHERE topic = fields.topic) - count(*) AS absent_count,
       count(*) FILTER (type = 'NULL') AS null_count,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
       count(*) FILTER (type = 'VARCHAR') AS string_count,
       count(*) FILTER (type = 'BOOLEAN') AS boolean_count,
       count(*) FILTER (type = 'ARRAY') AS array_count,
       count(*) FILTER (type = 'OBJECT') AS object_count
FROM fields GROUP BY topic, field
"""
