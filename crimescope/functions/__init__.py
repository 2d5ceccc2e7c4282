"""Column functions: built-in Spark expressions, applied to whole tables."""

from crimescope.functions.buckets import BUCKETS, clock_bucket, time_bucket
from crimescope.functions.dates import date_and_hhmm, format_date, hhmm_text, parse_date, parse_us_date, to_local_time
from crimescope.functions.points import extract_numbers, parse_decimal, parse_point, round_coordinate
from crimescope.functions.weather import (
    celsius_text,
    is_json_object,
    parse_weather_payload,
    primary_condition,
    weather_category,
    weather_icon,
)

__all__ = [
    "BUCKETS", "celsius_text", "clock_bucket", "date_and_hhmm", "extract_numbers", "format_date", "hhmm_text",
    "is_json_object", "parse_date", "parse_decimal", "parse_point", "parse_us_date",
    "parse_weather_payload", "primary_condition", "round_coordinate", "time_bucket",
    "to_local_time", "weather_category", "weather_icon",
]
