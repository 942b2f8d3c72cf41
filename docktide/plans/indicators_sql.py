"""Reference SQL implementations of the plans in `docktide.plans.indicators`."""

from docktide.plans.inputs_sql import (
    CHANGES,
    IN_ZONE,
    INFO,
    NOW,
    POLLS,
    READINGS,
    STATIONS,
    TYPED_READINGS,
)
from docktide.plans.reports_sql import STATION_ZONES

_MOVEMENTS = """sum(greatest(-change, 0))::BIGINT AS departures,
       sum(greatest(change, 0))::BIGINT AS arrivals"""
_ORDER_BY_LATEST = "ORDER BY (last_reported, ingestion_timestamp, bikes, docks) DESC"

WEEKDAY_WEEKEND_PROFILE = f"""
WITH {READINGS}
SELECT is_weekend, hour, count(*) AS readings, avg(bikes) AS avg_bikes,
       avg(occupancy) AS avg_occupancy_rate
FROM readings GROUP BY is_weekend, hour
"""

SEASONAL_PROFILE = f"""
WITH {READINGS}
SELECT month, count(*) AS readings, count(DISTINCT station_id) AS stations, avg(bikes) AS avg_bikes,
       avg(occupancy) AS avg_occupancy_rate
FROM readings GROUP BY month
"""

NETWORK_AVAILABILITY = f"""
WITH {READINGS},
kept AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, measurement_time) AS bucket_start FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id, bucket_start {_ORDER_BY_LATEST}) = 1
)
SELECT bucket_start, count(*) AS stations, 100 * avg((bikes = 0)::INT) AS pct_empty,
       100 * avg((docks = 0)::INT) AS pct_full
FROM kept GROUP BY bucket_start
"""

SHORTAGE_EPISODES = f"""
WITH {READINGS},
kept AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id, last_reported {_ORDER_BY_LATEST}) = 1
),
flagged AS (
    SELECT station_id, last_reported, measurement_time, unnest(['empty', 'full']) AS kind,
           unnest([bikes = 0, docks = 0]) AS holds
    FROM kept
),
marked AS (
    SELECT *, coalesce(lag(holds) OVER in_time
                       AND last_reported - lag(last_reported) OVER in_time <= 600, false) AS goes_on
    FROM flagged WINDOW in_time AS (PARTITION BY station_id, kind ORDER BY last_reported)
),
numbered AS (
    SELECT *, sum((NOT goes_on)::INT) OVER (
        PARTITION BY station_id, kind ORDER BY last_reported) AS episode
    FROM marked WHERE holds
)
SELECT station_id, kind, min(measurement_time) AS started_at, max(measurement_time) AS ended_at,
       max(last_reported) - min(last_reported) AS duration_seconds, count(*) AS readings
FROM numbered GROUP BY station_id, kind, episode
"""

ZONE_HOURLY_AVAILABILITY = f"""
WITH {READINGS}, {INFO}, {POLLS},
kept AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id, hour_timestamp {_ORDER_BY_LATEST}) = 1
),
zoned AS (SELECT *, (SELECT min(zone_id) FROM city_zones WHERE {IN_ZONE}) AS zone_id FROM polls)
SELECT zone_id, hour_timestamp, count(*) AS stations, sum(bikes)::BIGINT AS bikes,
       sum(docks)::BIGINT AS docks, count(*) FILTER (bikes = 0) AS empty_stations,
       count(*) FILTER (docks = 0) AS full_stations
FROM kept ASOF JOIN zoned
ON kept.station_id = zoned.station_id AND last_reported >= zoned.ingestion_timestamp
GROUP BY zone_id, hour_timestamp HAVING count(zone_id) > 0
"""

STATION_FLOWS = f"""
WITH {CHANGES}
SELECT station_id, hour, {_MOVEMENTS}, arrivals - departures AS net_flow
FROM changes GROUP BY station_id, hour
"""

SOURCES_AND_SINKS = f"""
WITH {CHANGES}, {STATIONS}
SELECT station_id, CASE WHEN hour <= 11 THEN 'morning' ELSE 'evening' END AS period,
       coalesce(name, '') AS station_name, count(DISTINCT date) AS days,
       sum(change)::BIGINT AS net_flow, net_flow / days AS net_flow_per_day,
       CASE sign(net_flow) WHEN -1 THEN 'source' WHEN 1 THEN 'sink' ELSE 'balanced' END AS flow_role
FROM changes LEFT JOIN stations USING (station_id)
WHERE is_weekend = 0 AND (hour BETWEEN 6 AND 11 OR hour BETWEEN 16 AND 21) GROUP BY 1, 2, 3
"""

LOCAL_RUSH_HOURS = f"""
WITH changes AS (
    SELECT timezone('Europe/Paris', to_timestamp(last_reported)) AS local_time,
           coalesce(num_bikes_available - lag(num_bikes_available) OVER (
               PARTITION BY station_id, local_time::DATE
               ORDER BY last_reported, ingestion_timestamp, num_bikes_available), 0) AS change
    FROM raw_station_status
),
hours AS (
    SELECT isodow(local_time)::INT AS day_of_week, hour(local_time)::INT AS hour,
           count(*) AS readings, {_MOVEMENTS}
    FROM changes GROUP BY 1, 2
)
SELECT *, row_number() OVER (
    PARTITION BY day_of_week ORDER BY departures + arrivals DESC, hour)::INT AS rush_rank
FROM hours
"""

ZONE_DEMAND = f"""
WITH {CHANGES},
demand AS (
    SELECT zone_id, arrondissement, quartier, count(DISTINCT station_id) AS stations, {_MOVEMENTS}
    FROM changes JOIN ({STATION_ZONES}) USING (station_id)
    WHERE zone_id IS NOT NULL GROUP BY zone_id, arrondissement, quartier
)
SELECT *, rank() OVER (ORDER BY departures DESC) AS demand_rank FROM demand
"""

FLEET_MIX = f"""
WITH {TYPED_READINGS},
counts AS (
    SELECT *, unnest(['mechanical', 'electric']) AS bike_type,
           unnest([mechanical, electric]) AS held
    FROM typed_readings
),
falls AS (
    SELECT *, greatest(0, lag(held) OVER (
        PARTITION BY station_id, date, bike_type
        ORDER BY last_reported, ingestion_timestamp, bikes, mechanical, electric) - held) AS fall
    FROM counts
),
station_days AS (
    SELECT date, bike_type, avg(held) AS stock, sum(fall) AS departures
    FROM falls GROUP BY station_id, date, bike_type
),
days AS (
    SELECT date, bike_type, sum(stock) AS stock, sum(departures)::BIGINT AS departures
    FROM station_days GROUP BY date, bike_type
)
SELECT *, stock / nullif(sum(stock) OVER (PARTITION BY date), 0) AS stock_share,
       departures / nullif(sum(departures) OVER (PARTITION BY date), 0) AS departure_share,
       departures / nullif(stock, 0) AS turnover
FROM days
"""

INGESTION_LAG_BY_DAY = """
WITH lags AS (
    SELECT make_timestamp(ingestion_timestamp * 1000000)::DATE AS date, ingestion_date,
           ingestion_timestamp - nullif(last_reported, 0) AS lag
    FROM raw_station_status
)
SELECT date, count(*) AS readings, count(*) - count(lag) AS undated,
       count(*) FILTER (lag < 0) AS ahead, count(*) FILTER (lag > 600) AS stale,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag, count(*) FILTER (ingestion_date > date) AS loaded_late
FROM lags GROUP BY date
"""

COLLECTION_GAPS = f"""
WITH polls AS (
    SELECT station_id, ingestion_timestamp AS polled,
           lead(polled) OVER (PARTITION BY station_id ORDER BY polled) AS next_poll
    FROM (SELECT DISTINCT station_id, ingestion_timestamp FROM raw_station_status)
)
SELECT station_id, make_timestamp(polled * 1000000) AS gap_start,
       make_timestamp(coalesce(next_poll, {NOW}) * 1000000) AS gap_end,
       coalesce(next_poll, {NOW}) - polled AS gap_seconds, next_poll IS NULL AS is_open
FROM polls WHERE gap_seconds > 600
"""

STATION_FEED_AUDIT = f"""
WITH {TYPED_READINGS}, {STATIONS},
listed AS (
    SELECT station_id, stations.capacity, count(*) AS info_rows
    FROM info JOIN stations USING (station_id) GROUP BY 1, 2
)
SELECT station_id,
       CASE WHEN info_rows IS NULL THEN 'status_only'
            WHEN count(bikes) = 0 THEN 'info_only' ELSE 'both' END AS presence,
       count(bikes) AS status_rows, coalesce(info_rows, 0) AS info_rows,
       count(*) FILTER (bikes < 0 OR docks < 0) AS negative_rows,
       count(*) FILTER (is_installed NOT IN (0, 1) OR is_renting NOT IN (0, 1)
                        OR is_returning NOT IN (0, 1)) AS bad_flag_rows,
       count(*) FILTER (mechanical + electric <> bikes) AS type_mismatch_rows,
       count(*) FILTER (capacity > 0 AND bikes + docks > capacity) AS over_capacity_rows
FROM typed_readings FULL JOIN listed USING (station_id) GROUP BY station_id, listed.info_rows
"""
