"""SQL equivalents of the plans in `docktide.plans.layers`."""

from docktide.plans.inputs_sql import (
    CHANGES,
    DOCUMENTS,
    HISTORY,
    IN_ZONE,
    INFO,
    LAST_MONTH,
    LAST_WEEK,
    NOW,
    NOW_TIME,
    READINGS,
    STATIONS,
    TYPED_READINGS,
    json_epoch,
)
from docktide.plans.reports_sql import BEST_HOURS, STATION_SCORES

AVAILABILITY_FACT_BUILD = f"""
WITH {TYPED_READINGS}
SELECT station_id, measurement_time, date AS measurement_date, hour, day_of_week, is_weekend,
       num_bikes_available, mechanical AS num_bikes_mechanical, electric AS num_bikes_electric,
       num_docks_available, bikes + docks AS num_docks_total, occupancy AS occupancy_rate,
       availability AS availability_rate, is_installed, is_renting, is_returning,
       operational::INT AS is_operational, (bikes = 0)::INT AS is_empty,
       (docks = 0)::INT AS is_full, critical::INT AS is_critical, last_reported, ingestion_timestamp
FROM typed_readings
"""

FACT_SCAN_SINCE = f"""
WITH {READINGS}
SELECT station_id, measurement_time, date AS measurement_date, num_bikes_available,
       num_docks_available, occupancy AS occupancy_rate
FROM readings WHERE {LAST_WEEK}
"""

HOURLY_STATS_BUILD = f"""
WITH {TYPED_READINGS}
SELECT station_id, hour_timestamp, date, hour, day_of_week, is_weekend,
       avg(bikes) AS avg_bikes_available, min(bikes) AS min_bikes_available,
       max(bikes) AS max_bikes_available, median(bikes) AS median_bikes_available,
       avg(mechanical) AS avg_bikes_mechanical, avg(electric) AS avg_bikes_electric,
       avg(docks) AS avg_docks_available, min(docks) AS min_docks_available,
       max(docks) AS max_docks_available, avg(occupancy) AS avg_occupancy_rate,
       avg(availability) AS avg_availability_rate, count(*) FILTER (bikes = 0) AS minutes_empty,
       count(*) FILTER (docks = 0) AS minutes_full, count(*) FILTER (critical) AS minutes_critical,
       count(*) FILTER (operational) AS minutes_operational, count(*) AS nb_measurements,
       min(measurement_time) AS first_measurement, max(measurement_time) AS last_measurement,
       {NOW_TIME} AS computed_at
FROM typed_readings GROUP BY station_id, hour_timestamp, date, hour, day_of_week, is_weekend
"""

HOURLY_PARTIALS_MERGE = f"""
WITH {READINGS}
SELECT station_id, hour_timestamp, count(DISTINCT ingestion_date) AS partial_rows,
       count(*) AS nb_measurements, avg(bikes) AS avg_bikes_available,
       min(bikes) AS min_bikes_available, max(bikes) AS max_bikes_available,
       avg(occupancy) AS avg_occupancy_rate, count(*) FILTER (bikes = 0) AS minutes_empty,
       count(*) FILTER (docks = 0) AS minutes_full, min(measurement_time) AS first_measurement,
       max(measurement_time) AS last_measurement
FROM readings GROUP BY station_id, hour_timestamp
"""

_ORDER_BY_FULLEST = "ORDER BY occupancy DESC, last_reported, bikes DESC"

DAILY_STATS_BUILD = f"""
WITH {TYPED_READINGS},
changes AS (
    SELECT *, coalesce(bikes - lag(bikes) OVER (
        PARTITION BY station_id, date
        ORDER BY last_reported, ingestion_timestamp, bikes), 0) AS change
    FROM typed_readings
)
SELECT station_id, date, day_of_week, is_weekend, avg(bikes) AS avg_bikes_available,
       min(bikes) AS min_bikes_available, max(bikes) AS max_bikes_available,
       avg(mechanical) AS avg_bikes_mechanical, avg(electric) AS avg_bikes_electric,
       avg(docks) AS avg_docks_available, avg(occupancy) AS avg_occupancy_rate,
       avg(availability) AS avg_availability_rate,
       first(hour {_ORDER_BY_FULLEST}) FILTER (hour BETWEEN 6 AND 11) AS peak_hour_morning,
       first(bikes {_ORDER_BY_FULLEST}) FILTER (hour BETWEEN 6 AND 11) AS peak_bikes_morning,
       first(hour {_ORDER_BY_FULLEST}) FILTER (hour BETWEEN 16 AND 21) AS peak_hour_evening,
       first(bikes {_ORDER_BY_FULLEST}) FILTER (hour BETWEEN 16 AND 21) AS peak_bikes_evening,
       count(*) FILTER (bikes = 0) / 60 AS hours_empty,
       count(*) FILTER (docks = 0) / 60 AS hours_full,
       count(*) FILTER (critical) / 60 AS hours_critical,
       count(*) FILTER (operational) / 60 AS hours_operational,
       sum(abs(change))::BIGINT AS estimated_rotations, count(*) AS nb_measurements,
       count(*) / 1440 AS completeness_rate, {NOW_TIME} AS computed_at
FROM changes GROUP BY station_id, date, day_of_week, is_weekend
"""

DAILY_STATS_UPSERT = f"""
WITH {CHANGES}
SELECT station_id, date, count(*) AS nb_measurements, avg(bikes) AS avg_bikes_available,
       min(bikes) AS min_bikes_available, max(bikes) AS max_bikes_available,
       avg(occupancy) AS avg_occupancy_rate, count(*) FILTER (bikes = 0) / 60 AS hours_empty,
       count(*) FILTER (docks = 0) / 60 AS hours_full,
       sum(abs(change))::BIGINT AS estimated_rotations,
       CASE WHEN max(ingestion_date) >= DATE '2025-04-30' THEN {NOW_TIME}
            ELSE TIMESTAMP '2025-04-30' END AS computed_at
FROM changes GROUP BY station_id, date
"""

# This query omits the surrogate key, which is a Spark-specific hash.
STATION_DIMENSION_WITHOUT_KEY = f"""
WITH {INFO}, {HISTORY}
SELECT station_id, station_code, name, lat, lon, capacity, has_creditcard, arrondissement, quartier,
       valid_from, valid_to, is_current, valid_from AS created_at,
       CASE WHEN is_current = 1 THEN valid_from ELSE valid_to END AS updated_at
FROM history LEFT JOIN city_zones ON {IN_ZONE}
QUALIFY row_number() OVER (PARTITION BY station_id, valid_from ORDER BY zone_id) = 1
"""

STATION_DIMENSION_MERGE = f"WITH {INFO}, {HISTORY} SELECT * FROM history"

RAW_INFO_COMPACTION = """
SELECT * FROM raw_station_info
QUALIFY row_number() OVER (
    PARTITION BY station_id, ingestion_timestamp
    ORDER BY (name, lat, lon, capacity, station_code, rental_methods, api_last_updated,
              ingestion_date, raw_message) DESC) = 1
"""

STATION_SUMMARY_REFRESH = f"""
WITH {READINGS}, {STATIONS}
SELECT station_id, coalesce(name, '') AS station_name, avg(bikes) AS avg_bikes_available_alltime,
       avg(occupancy) AS avg_occupancy_rate_alltime,
       avg(bikes) FILTER (is_weekend = 0) AS avg_bikes_weekday,
       avg(bikes) FILTER (is_weekend = 1) AS avg_bikes_weekend,
       100 * avg(occupancy) AS popularity_score,
       (round(avg(occupancy), 9) > 0.7)::INT AS is_hotspot,
       count(*) FILTER (bikes = 0) AS days_empty_last_month,
       count(*) FILTER (docks = 0) AS days_full_last_month,
       avg(operational::INT) AS avg_operational_rate,
       0 AS best_hour_to_take_bike, 0 AS best_hour_to_return_bike,
       100::DOUBLE AS reliability_score, 100::DOUBLE AS data_quality_score,
       min(date) AS first_seen, max(date) AS last_seen, count(DISTINCT date) AS nb_days_active,
       {NOW_TIME} AS updated_at
FROM readings LEFT JOIN stations USING (station_id) WHERE {LAST_MONTH} GROUP BY station_id, name
"""

SCORED_STATION_SUMMARY = f"""
SELECT station_id, station_name, popularity_score, is_hotspot, hours.best_hour_to_take_bike,
       hours.best_hour_to_return_bike, scores.reliability_score, scores.data_quality_score,
       first_seen, last_seen, nb_days_active
FROM ({STATION_SUMMARY_REFRESH}) JOIN ({BEST_HOURS}) AS hours USING (station_id)
JOIN ({STATION_SCORES}) AS scores USING (station_id)
"""

WAREHOUSE_REBUILD = f"""
WITH {READINGS}, {INFO}, {HISTORY}
SELECT unnest(['raw_station_status', 'fact_station_availability']) AS table_name,
       count(*) AS row_count, count(DISTINCT station_id) AS stations, NULL::BIGINT AS readings
FROM readings
UNION ALL SELECT 'raw_station_info', count(*), count(DISTINCT station_id), NULL FROM info
UNION ALL SELECT 'dim_stations', count(*), count(DISTINCT station_id), NULL FROM history
UNION ALL SELECT 'agg_hourly_stats', count(DISTINCT (station_id, hour_timestamp)),
                 count(DISTINCT station_id), count(*) FROM readings
UNION ALL SELECT 'agg_daily_stats', count(DISTINCT (station_id, date)),
                 count(DISTINCT station_id), count(*) FROM readings
UNION ALL SELECT 'agg_station_summary', count(DISTINCT station_id), count(DISTINCT station_id), NULL
          FROM readings WHERE {LAST_MONTH}
"""

RETENTION_PURGE = f"""
WITH {READINGS},
dated AS (
    SELECT 'raw_station_status' AS table_name, ingestion_date AS day FROM raw_station_status
    UNION ALL SELECT 'raw_station_info', ingestion_date FROM raw_station_info
    UNION ALL SELECT 'fact_station_availability', date FROM readings
),
stored AS (
    SELECT DATE '2025-04-30' AS as_of, * FROM dated
    UNION ALL SELECT DATE '2025-05-15', * FROM dated
              WHERE day + INTERVAL 6 MONTH > DATE '2025-04-30'
)
SELECT as_of, table_name, (year(day) * 100 + month(day))::INT AS month, count(*) AS rows_before,
       count(*) FILTER (day + INTERVAL 6 MONTH > as_of) AS rows_kept,
       rows_before - rows_kept AS rows_dropped
FROM stored GROUP BY 1, 2, 3
"""

QUALITY_GATE = f"""
WITH {DOCUMENTS},
recent AS (
    SELECT * FROM documents
    WHERE topic = 'station-status' AND {json_epoch("ingestion_timestamp", NOW)} > {NOW} - 3600
),
checks AS (
    SELECT 'freshness' AS check_name, count(*) AS observed, 1::BIGINT AS threshold,
           'error' AS severity
    FROM raw_station_status WHERE ingestion_timestamp > {NOW} - 600
    UNION ALL SELECT 'coverage', count(DISTINCT station_id), 1000, 'error' FROM raw_station_status
    UNION ALL SELECT 'fact_populated', count(*), 1, 'error' FROM raw_station_status
    UNION ALL SELECT 'null_bikes', count(*), 100, 'warning' FROM recent
              WHERE {json_epoch("num_bikes_available", "NULL")} IS NULL
    UNION ALL SELECT 'null_docks', count(*), 100, 'warning' FROM recent
              WHERE {json_epoch("num_docks_available", "NULL")} IS NULL
)
SELECT *, CASE severity WHEN 'error' THEN observed >= threshold
                        ELSE observed <= threshold END AS passed
FROM checks
"""

LAYER_STATISTICS = f"""
WITH {READINGS}
SELECT count(*) AS raw_status_rows, (SELECT count(*) FROM raw_station_info) AS raw_info_rows,
       count(*) AS fact_rows, count(DISTINCT (station_id, hour_timestamp)) AS hourly_rows,
       count(DISTINCT station_id) FILTER ({LAST_MONTH}) AS summary_rows,
       count(*) FILTER (ingestion_timestamp > {NOW} - 3600) AS nb_mesures,
       count(DISTINCT station_id) FILTER (ingestion_timestamp > {NOW} - 3600) AS nb_stations
FROM readings
"""
