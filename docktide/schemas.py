"""Explicit schemas for the inputs and warehouse tables. Schema inference is never used."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


FEED_FETCHES: Schema = {
    "fetch_id": "bigint",
    "run_id": "bigint",
    "url": "string",
    "fetched_at": "bigint",
    "http_status": "int",
    "fetch_error": "string",
    "elapsed_seconds": "double",
    "body": "string",
}

LOG_POSITION: Schema = {"partition_id": "bigint", "msg_offset": "bigint"}

TOPIC_MESSAGES: Schema = {
    "topic": "string",
    **LOG_POSITION,
    "appended_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

CITY_ZONES: Schema = {
    "zone_id": "bigint",
    "arrondissement": "string",
    "quartier": "string",
    "min_lat": "double",
    "max_lat": "double",
    "min_lon": "double",
    "max_lon": "double",
}

COLLECTOR_EVENTS: Schema = {
    "event_id": "bigint",
    "run_id": "bigint",
    "ts": "timestamp",
    "metric": "string",
    "labels": "map<string,string>",
    "amount": "double",
}

METRIC_SAMPLES: Schema = {
    "metric": "string",
    "labels": "map<string,string>",
    "ts": "timestamp",
    "sample_value": "double",
}

_INGESTION_FIELDS: Schema = {
    "ingestion_timestamp": "bigint",
    "api_last_updated": "bigint",
    "ingestion_date": "date",
    "raw_message": "string",
}

RAW_STATUS: Schema = {
    "station_id": "string",
    "num_bikes_available": "int",
    "num_bikes_available_types": "string",
    "num_docks_available": "int",
    "is_installed": "int",
    "is_returning": "int",
    "is_renting": "int",
    "last_reported": "bigint",
    **_INGESTION_FIELDS,
}

_STATION_FIELDS: Schema = {
    "station_id": "string",
    "station_code": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "capacity": "int",
}

RAW_INFO: Schema = {**_STATION_FIELDS, "rental_methods": "string", **_INGESTION_FIELDS}

STATION_HISTORY: Schema = {
    **_STATION_FIELDS,
    "has_creditcard": "int",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "int",
}

DIMENSION: Schema = {
    "station_key": "bigint",
    **_STATION_FIELDS,
    "has_creditcard": "int",
    "arrondissement": "string",
    "quartier": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "int",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

FACT: Schema = {
    "station_id": "string",
    "measurement_time": "timestamp",
    "measurement_date": "date",
    "hour": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "num_bikes_available": "int",
    "num_bikes_mechanical": "int",
    "num_bikes_electric": "int",
    "num_docks_available": "int",
    "num_docks_total": "int",
    "occupancy_rate": "double",
    "availability_rate": "double",
    "is_installed": "int",
    "is_renting": "int",
    "is_returning": "int",
    "is_operational": "int",
    "is_empty": "int",
    "is_full": "int",
    "is_critical": "int",
    "last_reported": "bigint",
    "ingestion_timestamp": "bigint",
}

HOURLY: Schema = {
    "station_id": "string",
    "hour_timestamp": "timestamp",
    "date": "date",
    "hour": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "avg_bikes_available": "double",
    "min_bikes_available": "int",
    "max_bikes_available": "int",
    "median_bikes_available": "double",
    "avg_bikes_mechanical": "double",
    "avg_bikes_electric": "double",
    "avg_docks_available": "double",
    "min_docks_available": "int",
    "max_docks_available": "int",
    "avg_occupancy_rate": "double",
    "avg_availability_rate": "double",
    "minutes_empty": "bigint",
    "minutes_full": "bigint",
    "minutes_critical": "bigint",
    "minutes_operational": "bigint",
    "nb_measurements": "bigint",
    "first_measurement": "timestamp",
    "last_measurement": "timestamp",
    "computed_at": "timestamp",
}

DAILY: Schema = {
    "station_id": "string",
    "date": "date",
    "day_of_week": "int",
    "is_weekend": "int",
    "avg_bikes_available": "double",
    "min_bikes_available": "int",
    "max_bikes_available": "int",
    "avg_bikes_mechanical": "double",
    "avg_bikes_electric": "double",
    "avg_docks_available": "double",
    "avg_occupancy_rate": "double",
    "avg_availability_rate": "double",
    "peak_hour_morning": "int",
    "peak_bikes_morning": "int",
    "peak_hour_evening": "int",
    "peak_bikes_evening": "int",
    "hours_empty": "double",
    "hours_full": "double",
    "hours_critical": "double",
    "hours_operational": "double",
    "estimated_rotations": "bigint",
    "nb_measurements": "bigint",
    "completeness_rate": "double",
    "computed_at": "timestamp",
}

SUMMARY: Schema = {
    "station_id": "string",
    "station_name": "string",
    "avg_bikes_available_alltime": "double",
    "avg_occupancy_rate_alltime": "double",
    "avg_bikes_weekday": "double",
    "avg_bikes_weekend": "double",
    "popularity_score": "double",
    "is_hotspot": "int",
    "days_empty_last_month": "bigint",
    "days_full_last_month": "bigint",
    "avg_operational_rate": "double",
    "best_hour_to_take_bike": "int",
    "best_hour_to_return_bike": "int",
    "reliability_score": "double",
    "data_quality_score": "double",
    "first_seen": "date",
    "last_seen": "date",
    "nb_days_active": "bigint",
    "updated_at": "timestamp",
}
