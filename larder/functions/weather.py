"""Map weather codes to descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

# Descriptions of the WMO weather interpretation codes used in the date dimension.
WEATHER_CODES = {
    0: "clear sky",
    1: "mainly clear",
    2: "partly cloudy",
    3: "overcast",
    45: "fog",
    48: "depositing rime fog",
    51: "light drizzle",
    53: "moderate drizzle",
    55: "dense drizzle",
    61: "slight rain",
    63: "moderate rain",
    65: "heavy rain",
    71: "slight snow",
    73: "moderate snow",
    75: "heavy snow",
    80: "slight rain showers",
    81: "moderate rain showers",
    82: "violent rain showers",
    95: "thunderstorm",
    96: "thunderstorm with slight hail",
    99: "thunderstorm with heavy hail",
}


def describe_weather(code: Column | str) -> Column:
    """Return the description of a weather code, or ``unknown`` for null and unmapped codes."""
    descriptions = create_map(
        *(lit(item) for pair in WEATHER_CODES.items() for item in pair)
    )
    return coalesce(try_element_at(descriptions, code), lit("unknown"))
