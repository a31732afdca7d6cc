"""Column expressions shared by the readers and the analyses.

Everything here builds a native Spark ``Column``: no Python runs per row,
so each expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five core elements of the archive, with their raw units:
# PRCP precipitation (tenths of mm), SNOW snowfall (mm), SNWD snow depth (mm),
# TMAX maximum and TMIN minimum temperature (tenths of degrees C).
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# Mean radius of the Earth used for every great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces and turn an empty result into NULL."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def fixed_slice(line: str | Column, start: int, length: int) -> Column:
    """The 1-based ``(start, length)`` field of a text line, trimmed, blank as NULL.

    A slice that starts past the end of a shorter line is empty, so it is NULL.
    """
    return blank_to_null(F.substring(col_of(line), start, length))


def country_of(station_id: str | Column) -> Column:
    """A station's country code: the first two characters of its id."""
    return F.substring(col_of(station_id), 1, 2)


def parse_day(text: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; an impossible or malformed day is NULL."""
    c = col_of(text)
    # A cast takes less time than a date pattern, most of all for impossible days,
    # but is lenient with blanks and signs, so only eight digits get that far.
    parts = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when((F.length(c) == 8) & c.rlike("^[0-9]{8}$") & ~c.startswith("0000"), parts.try_cast("date"))


def haversine_km(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Uses the haversine form, which is well conditioned for nearby points,
    and caps the haversine term at 1 so rounding can never take ``asin``
    out of its domain. Any NULL coordinate gives a NULL distance.
    """
    phi1 = F.radians(col_of(lat1))
    phi2 = F.radians(col_of(lat2))
    dphi = phi2 - phi1
    dlam = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    h = (F.sin(dphi / 2) * F.sin(dphi / 2)
         + F.cos(phi1) * F.cos(phi2) * F.sin(dlam / 2) * F.sin(dlam / 2))
    # least() would turn a NULL term into 1, so cap with an explicit test.
    capped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(capped))


def unit_vector(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """The point on the unit sphere for a latitude and longitude in degrees."""
    phi = F.radians(col_of(lat))
    lam = F.radians(col_of(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def interpolated_quantile(values: str | Column, p: float) -> Column:
    """Exact quantile by linear interpolation at position ``1 + p (n - 1)``.

    This is Spark's ``percentile`` aggregate: the default quartiles of R and
    numpy (Hyndman and Fan type 7). It keeps the group's values in memory,
    so use it on aggregated tables, not on raw readings.
    """
    return F.percentile(col_of(values), F.lit(p))
