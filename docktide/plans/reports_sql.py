"""SQL equivalents of the plans in `docktide.plans.reports`."""

from docktide.plans.inputs_sql import (
    IN_ZONE,
    INFO,
    LAST_MONTH,
    LAST_WEEK,
    NOW,
    POLLS,
    READINGS,
    STATIONS,
)

RAW_COUNTS_BY_DAY = """
SELECT make_timestamp(ingestion_timestamp * 1000000)::DATE AS date, count(*) AS nb_lignes,
       count(DISTINCT station_id) AS nb_stations_distinctes
FROM raw_station_status GROUP BY 1 ORDER BY 1 DESC
"""

STATION_LAST_UPDATE = """
SELECT station_id, max(ingestion_timestamp) AS derniere_mise_a_jour,
       make_timestamp(derniere_mise_a_jour * 1000000) AS derniere_mise_a_jour_readable
FROM raw_station_status GROUP BY station_id
"""

LATEST_READINGS = """
SELECT * FROM raw_station_status ORDER BY ingestion_timestamp DESC, raw_station_status LIMIT 10
"""

READINGS_PER_HOUR = f"""
WITH {READINGS} SELECT hour_timestamp, count(*) AS readings FROM readings GROUP BY hour_timestamp
"""

BIKES_PER_HOUR = f"""
WITH {READINGS} SELECT hour_timestamp, avg(bikes) AS avg_bikes FROM readings GROUP BY hour_timestamp
"""

OCCUPANCY_BY_HOUR = f"""
WITH {READINGS}
SELECT hour,
       round_even((100 * avg(occupancy))::DECIMAL(18, 9), 1)::DOUBLE AS taux_occupation_moyen_pct,
       count(*) AS nb_mesures
FROM readings WHERE {LAST_WEEK} GROUP BY hour ORDER BY hour
"""

USAGE_PATTERN_BY_HOUR = f"""
WITH {READINGS},
hours AS (
    SELECT hour, avg(bikes) AS bikes, avg(occupancy) AS occupancy
    FROM readings WHERE {LAST_WEEK} GROUP BY station_id, hour_timestamp, hour
)
SELECT hour, avg(bikes) AS avg_bikes, 100 * avg(occupancy) AS taux_occupation_pct
FROM hours GROUP BY hour ORDER BY hour
"""

CURRENT_AVAILABILITY = f"""
WITH {READINGS}, {STATIONS}
SELECT station_id, name, measurement_time, num_bikes_available, num_docks_available,
       round_even((100 * occupancy)::DECIMAL(18, 9), 1)::DOUBLE AS taux_occupation_pct
FROM readings JOIN stations USING (station_id) WHERE last_reported > {NOW} - 300
ORDER BY last_reported DESC, station_id, bikes, docks LIMIT 20
"""

EMPTY_STATIONS_NOW = f"""
WITH {READINGS}, {STATIONS}
SELECT station_id, name, measurement_time, num_bikes_available, num_docks_available
FROM readings JOIN stations USING (station_id) WHERE bikes = 0 AND last_reported > {NOW} - 600
"""

MOST_SATURATED_STATIONS = f"""
WITH {READINGS}
SELECT station_id, avg(occupancy) AS avg_occupancy_rate,
       count(*) FILTER (docks = 0) / 60 AS hours_full,
       count(*) FILTER (critical) / 60 AS hours_critical
FROM readings WHERE date = DATE '2025-04-30' GROUP BY station_id
ORDER BY hours_full DESC, station_id LIMIT 10
"""

MOST_POPULAR_STATIONS = f"""
WITH {READINGS}, {STATIONS}
SELECT station_id, coalesce(name, '') AS station_name, 100 * avg(occupancy) AS popularity_score,
       avg(bikes) FILTER (is_weekend = 0) AS avg_bikes_weekday,
       avg(bikes) FILTER (is_weekend = 1) AS avg_bikes_weekend
FROM readings LEFT JOIN stations USING (station_id) WHERE {LAST_MONTH} GROUP BY station_id, name
HAVING round(avg(occupancy), 9) > 0.7 ORDER BY round(avg(occupancy), 9) DESC, station_id LIMIT 10
"""

RELIABILITY_SCORE_EXPR = (
    "100 * count(*) FILTER (operational AND bikes <> 0 AND docks <> 0) / count(*)"
)

LEAST_RELIABLE_STATIONS = f"""
WITH {READINGS}, {STATIONS}
SELECT station_id, coalesce(name, '') AS station_name,
       count(*) FILTER (bikes = 0) AS days_empty_last_month,
       count(*) FILTER (docks = 0) AS days_full_last_month,
       100 * avg(operational::INT) AS taux_operational_pct, {RELIABILITY_SCORE_EXPR} AS reliability_score
FROM readings LEFT JOIN stations USING (station_id) WHERE {LAST_MONTH} GROUP BY station_id, name
HAVING reliability_score < 70 ORDER BY reliability_score, station_id LIMIT 10
"""

STATION_SCORES = f"""
WITH {READINGS}
SELECT station_id, {RELIABILITY_SCORE_EXPR} AS reliability_score,
       100 * least(1, count(DISTINCT last_reported) / (1440 * (max(date) - min(date) + 1)))
           AS data_quality_score,
       count(DISTINCT date) FILTER (bikes = 0) AS distinct_days_empty,
       count(DISTINCT date) FILTER (docks = 0) AS distinct_days_full
FROM readings WHERE {LAST_MONTH} GROUP BY station_id
"""

BEST_HOURS = f"""
WITH {READINGS},
hours AS (
    SELECT station_id, hour, sum(bikes) / count(*) AS bikes, sum(docks) / count(*) AS docks
    FROM readings WHERE {LAST_MONTH} GROUP BY station_id, hour
)
SELECT station_id, first(hour ORDER BY bikes DESC, hour) AS best_hour_to_take_bike,
       max(bikes) AS avg_bikes_then,
       first(hour ORDER BY docks DESC, hour) AS best_hour_to_return_bike,
       max(docks) AS avg_docks_then
FROM hours GROUP BY station_id
"""

LATEST_STATION_INFO = f"""
WITH {STATIONS} SELECT * RENAME (listed_at AS ingestion_timestamp) FROM stations
"""

STATION_ZONES = f"""
WITH {STATIONS}
SELECT station_id, lat, lon, count(zone_id) OVER (PARTITION BY station_id) AS matching_zones,
       zone_id, arrondissement, quartier
FROM stations LEFT JOIN city_zones ON {IN_ZONE}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY zone_id) = 1
"""

READINGS_WITH_STATION_VERSION = f"""
WITH {READINGS}, {INFO}, {POLLS}
SELECT readings.station_id, measurement_time, readings.ingestion_timestamp, num_bikes_available,
       num_docks_available, name, lat, lon, capacity
FROM readings ASOF LEFT JOIN polls
ON readings.station_id = polls.station_id AND last_reported >= polls.ingestion_timestamp
"""

CAPACITY_RATES = f"""
WITH {READINGS}, {STATIONS}
SELECT station_id, measurement_time, ingestion_timestamp, num_bikes_available, num_docks_available,
       capacity, bikes / nullif(capacity, 0) AS capacity_occupancy_rate,
       docks / nullif(capacity, 0) AS capacity_availability_rate
FROM readings LEFT JOIN stations USING (station_id)
"""
