"""Native column expressions: field slicing, dates, distances, quantiles."""

from stationkit.functions.columns import (
    CORE_ELEMENTS,
    EARTH_RADIUS_KM,
    blank_to_null,
    country_of,
    fixed_slice,
    haversine_km,
    interpolated_quantile,
    parse_day,
    unit_vector,
)

__all__ = [
    "CORE_ELEMENTS",
    "EARTH_RADIUS_KM",
    "blank_to_null",
    "country_of",
    "fixed_slice",
    "haversine_km",
    "interpolated_quantile",
    "parse_day",
    "unit_vector",
]
