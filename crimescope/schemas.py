"""Declared schemas of the raw inputs and of the five warehouse tables.

Raw files are always read with these schemas, never inferred, so a malformed export fails
loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

CONDITION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("icon", T.StringType()),
])

INCIDENT_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("date_reported", T.StringType()),
    T.StructField("date_occurred", T.StringType()),
    T.StructField("time_occurred", T.IntegerType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("reporting_district", T.IntegerType()),
    T.StructField("crime_code", T.IntegerType()),
    T.StructField("crime_code_description", T.StringType()),
    T.StructField("mo_codes", T.StringType()),
    T.StructField("victim_age", T.IntegerType()),
    T.StructField("victim_sex", T.StringType()),
    T.StructField("premise_code", T.IntegerType()),
    T.StructField("premise_description", T.StringType()),
    T.StructField("weapon_used_code", T.IntegerType()),
    T.StructField("weapon_description", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("status_description", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("cross_street", T.StringType()),
    T.StructField("location", T.StringType()),
])

WEATHER_OBSERVATIONS = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("dt_iso", T.StringType()),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("clouds_all", T.IntegerType()),
    T.StructField("weather", T.ArrayType(CONDITION)),
])

OFFENSE_CODES = T.StructType([
    T.StructField("crime_code", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

WEAPON_CODES = T.StructType([
    T.StructField("weapon_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

LOCATION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("weather_payload", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("weather", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("time_interval", T.StringType()),
])

RAW_TABLES = {
    "incident_reports": INCIDENT_REPORTS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "offense_codes": OFFENSE_CODES,
    "weapon_codes": WEAPON_CODES,
    "location_requests": LOCATION_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}

# The five warehouse tables, columns in stored order.
INCIDENTS = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("occurred_on", T.DateType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("offense_id", T.IntegerType()),
    T.StructField("weapon_id", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("time_bucket", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

AREAS = T.StructType([
    T.StructField("area_id", T.IntegerType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
])

OFFENSES = T.StructType([
    T.StructField("offense_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

WEAPONS = T.StructType([
    T.StructField("weapon_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

DAILY_WEATHER = T.StructType([
    T.StructField("weather_date", T.DateType()),
    T.StructField("weather", T.StringType()),
])

WAREHOUSE_TABLES = {
    "incidents": INCIDENTS,
    "areas": AREAS,
    "offenses": OFFENSES,
    "weapons": WEAPONS,
    "daily_weather": DAILY_WEATHER,
}

# Primary keys, and the columns allowed to be NULL, of the warehouse tables.
PRIMARY_KEYS = {
    "incidents": "incident_id",
    "areas": "area_id",
    "offenses": "offense_id",
    "weapons": "weapon_id",
    "daily_weather": "weather_date",
}
NULLABLE = {
    "incidents": {"address", "time_bucket"},
    "offenses": {"description"},
}
FOREIGN_KEYS = {
    "incidents": [("area_id", "areas"), ("offense_id", "offenses"), ("weapon_id", "weapons")],
}
MAX_TEXT_LENGTH = 255
