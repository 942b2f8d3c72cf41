"""SQL equivalents of the final output of each stream in `docktide.plans.streams`."""

from docktide.plans.feeds_sql import LOAD_RAW_INFO, LOAD_RAW_STATUS
from docktide.plans.inputs_sql import HISTORY, INFO, READINGS, STATIONS
from docktide.plans.layers_sql import AVAILABILITY_FACT_BUILD, HOURLY_STATS_BUILD
from docktide.plans.monitoring_sql import ALERT_INCIDENTS, LAST_WATCHED_SAMPLES

AVAILABILITY_FACT_STREAM = AVAILABILITY_FACT_BUILD

HOURLY_UPSERT_STREAM = HOURLY_STATS_BUILD

HOURLY_CLOSED_WINDOWS_STREAM = f"""
WITH {READINGS},
timely AS (SELECT * FROM readings WHERE ingestion_timestamp - last_reported BETWEEN 0 AND 7200)
SELECT station_id, hour_timestamp, count(*) AS nb_measurements, avg(bikes) AS avg_bikes_available,
       min(bikes) AS min_bikes_available, max(bikes) AS max_bikes_available,
       avg(occupancy) AS avg_occupancy_rate, count(*) FILTER (bikes = 0) AS minutes_empty,
       count(*) FILTER (docks = 0) AS minutes_full
FROM timely WHERE hour_timestamp + INTERVAL 3 HOUR <= (SELECT max(measurement_time) FROM timely)
GROUP BY station_id, hour_timestamp
"""

# Which duplicate is kept depends on arrival order, so only the report keys are deterministic.
DISTINCT_REPORTS = "SELECT DISTINCT station_id, last_reported FROM raw_station_status"

LIVE_STATION_STATE_STREAM = f"""
WITH {READINGS}
SELECT station_id, ingestion_timestamp, last_reported, num_bikes_available, num_docks_available,
       occupancy AS occupancy_rate, operational::INT AS is_operational,
       count(*) OVER (PARTITION BY station_id) AS readings_seen
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY (ingestion_timestamp, last_reported, bikes, docks, is_renting, is_returning) DESC) = 1
"""

STATION_STATE_CHANGES_STREAM = f"""
WITH {READINGS}, {STATIONS},
kept AS (
    SELECT *, CASE WHEN bikes = 0 THEN 'empty' WHEN docks = 0 THEN 'full' ELSE 'normal' END AS state
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ingestion_timestamp
        ORDER BY (last_reported, bikes, docks) DESC) = 1
)
SELECT station_id, make_timestamp(ingestion_timestamp * 1000000) AS changed_at,
       coalesce(name, '') AS station_name,
       lag(state, 1, 'normal') OVER (PARTITION BY station_id ORDER BY ingestion_timestamp)
           AS old_state,
       state AS new_state
FROM kept LEFT JOIN stations USING (station_id) QUALIFY old_state <> new_state
"""

MESSAGES_TO_HOURLY_STREAM = f"""
WITH raw_station_status AS ({LOAD_RAW_STATUS})
SELECT station_id, hour_timestamp, nb_measurements, avg_bikes_available, min_bikes_available,
       max_bikes_available, median_bikes_available, avg_occupancy_rate, minutes_empty, minutes_full
FROM ({HOURLY_STATS_BUILD})
"""

MESSAGES_TO_DIMENSION_STREAM = f"""
WITH raw_station_info AS ({LOAD_RAW_INFO}), {INFO}, {HISTORY} SELECT * FROM history
"""

ALERT_STATE_STREAM = f"""
SELECT alert, series, active_since, fired_at
FROM ({ALERT_INCIDENTS}) JOIN ({LAST_WATCHED_SAMPLES}) USING (alert, series)
WHERE fired_at < last_sampled_at
"""
