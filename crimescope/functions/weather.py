"""Weather codes, labels, icons and reply payloads as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crimescope.schemas import CONDITION

# Reply of the weather service: conditions, and the temperature in Kelvin.
PAYLOAD = T.StructType([
    T.StructField("weather", T.ArrayType(CONDITION)),
    T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())])),
])

# Shown when the weather call failed: label, Celsius text and icon id.
FALLBACK_LABEL, FALLBACK_CELSIUS, FALLBACK_ICON = "Sunny", "19", "01d"


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def weather_category(code: Column | str) -> Column:
    """Condition code -> Rain, Mist, Clear or Clouds; a missing code means Clear, other codes NULL."""
    c = _c(code)
    return (
        F.when(c.isNull(), F.lit("Clear"))
        .when(c.between(200, 399) | c.between(500, 699), F.lit("Rain"))
        .when(c.between(700, 799), F.lit("Mist"))
        .when(c == 800, F.lit("Clear"))
        .when(c > 800, F.lit("Clouds"))
    )


def weather_icon(code: Column | str) -> Column:
    """Condition code -> icon id; unhandled or missing codes give NULL."""
    c = _c(code)
    return (
        F.when(c.between(200, 299), F.lit("11d"))
        .when(c.between(300, 699), F.lit("10d"))
        .when(c.between(700, 799), F.lit("50d"))
        .when(c == 800, F.lit("01d"))
        .when(c > 800, F.lit("02d"))
    )


def celsius_text(kelvin: Column | str) -> Column:
    """Kelvin -> Celsius text with one decimal, half to even, no digit grouping."""
    return F.call_function("format_number", _c(kelvin) - F.lit(273.15), F.lit("0.0"))


def primary_condition(conditions: Column | str) -> Column:
    """``main`` of the first condition; NULL for an empty or missing array."""
    return F.get(_c(conditions), 0).getField("main")


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    return F.call_function("json_object_keys", _c(text)).isNotNull()


def parse_weather_payload(text: Column | str) -> Column:
    """Reply text -> struct(weather array, main.temp); NULL unless the text is a JSON object."""
    t = _c(text)
    return F.when(is_json_object(t), F.from_json(t, PAYLOAD))
