"""SQL equivalent of the only plan in `docktide.plans.models` that plain SQL can express."""

from docktide.plans.inputs_sql import LAST_MONTH, READINGS, STATIONS
from docktide.plans.reports_sql import RELIABILITY_SCORE_EXPR

PROBLEM_STATION_AREAS = f"""
WITH RECURSIVE {READINGS}, {STATIONS},
problems AS (
    SELECT station_id, radians(lat) AS lat, radians(lon) AS lon
    FROM readings JOIN stations USING (station_id)
    WHERE {LAST_MONTH} AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY 1, 2, 3 HAVING {RELIABILITY_SCORE_EXPR} < 70
),
links AS (
    SELECT one.station_id AS one, other.station_id AS other
    FROM problems AS one JOIN problems AS other
    ON 2 * 6371000 * asin(least(1, sqrt(
        sin((one.lat - other.lat) / 2) ** 2
        + cos(one.lat) * cos(other.lat) * sin((one.lon - other.lon) / 2) ** 2))) <= 500
),
reachable AS (
    SELECT one, other FROM links
    UNION SELECT reachable.one, links.other FROM reachable JOIN links ON reachable.other = links.one
)
SELECT one AS station_id, min(other) AS area_id, count(*) AS area_size FROM reachable GROUP BY one
"""
