"""Fixed-width metadata files: layouts and parsers.

The archive ships its station, inventory, country and state lists as
fixed-width text. Each parser takes a DataFrame with one string column of
lines (as ``spark.read.text`` gives, or a table that stores the lines) and
returns the typed table in a single projection: slice, trim, blank to NULL,
then ``try_cast`` so a malformed number is NULL instead of an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.functions.columns import fixed_slice


@dataclass(frozen=True)
class Field:
    name: str
    start: int  # 1-based first character
    length: int
    dtype: str = "string"


# Field layouts of the four metadata files, as (name, start, length, type).
# Elevation and name are 6 and 30 characters wide, so every gap between
# fields is one blank.
COUNTRY_LAYOUT = (
    Field("country_code", 1, 2),
    Field("country_name", 4, 50),
)
STATE_LAYOUT = (
    Field("state_code", 1, 2),
    Field("state_name", 4, 47),
)
STATION_LAYOUT = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 8, "double"),
    Field("longitude", 22, 9, "double"),
    Field("elevation", 32, 6, "double"),
    Field("state_code", 39, 2),
    Field("name", 42, 30),
    Field("gsn_flag", 73, 3),
    Field("hcn_crn_flag", 77, 3),
    Field("wmo_id", 81, 5),
)
INVENTORY_LAYOUT = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 8, "double"),
    Field("longitude", 22, 9, "double"),
    Field("element", 32, 4),
    Field("first_year", 37, 4, "int"),
    Field("last_year", 42, 4, "int"),
)

LAYOUTS = {
    "countries": COUNTRY_LAYOUT,
    "states": STATE_LAYOUT,
    "stations": STATION_LAYOUT,
    "inventory": INVENTORY_LAYOUT,
}


def _validate(layout: tuple[Field, ...]) -> None:
    if not layout:
        raise ValueError("a layout needs at least one field")
    names = [f.name for f in layout]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate field names in layout: {names}")
    for f in layout:
        if f.start < 1 or f.length < 1:
            raise ValueError(f"field {f.name}: start and length must be positive")
        if f.dtype not in ("string", "double", "int"):
            raise ValueError(f"field {f.name}: unsupported type {f.dtype}")


def parse_fixed_width(lines: DataFrame, layout: tuple[Field, ...],
                      line_col: str | None = None) -> DataFrame:
    """Slice every line of ``lines`` into the typed fields of ``layout``.

    ``line_col`` defaults to the only column of ``lines``. One output row per
    input line, repeated lines included; nothing is dropped.
    """
    _validate(layout)
    if line_col is None:
        if len(lines.columns) != 1:
            raise ValueError("pass line_col when the input has several columns")
        line_col = lines.columns[0]
    cols = []
    for f in layout:
        text = fixed_slice(line_col, f.start, f.length)
        # try_cast also takes forms such as 1.5D, NaN and 0x1p3, which no file means as numbers.
        number = F.when(text.rlike(NUMBER), text.try_cast(f.dtype))
        cols.append((text if f.dtype == "string" else number).alias(f.name))
    return lines.select(*cols)


#: A decimal number, with an exponent if need be.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_fixed_width(spark: SparkSession, path: str, layout: tuple[Field, ...]) -> DataFrame:
    """Scan a fixed-width text file (or folder of them) and parse it."""
    return parse_fixed_width(spark.read.text(path), layout, "value")


def parse_countries(lines: DataFrame) -> DataFrame:
    """``country_code, country_name`` from the country list."""
    return parse_fixed_width(lines, COUNTRY_LAYOUT)


def parse_states(lines: DataFrame) -> DataFrame:
    """``state_code, state_name`` from the state list."""
    return parse_fixed_width(lines, STATE_LAYOUT)


def parse_stations(lines: DataFrame) -> DataFrame:
    """The nine station fields from the station list."""
    return parse_fixed_width(lines, STATION_LAYOUT)


def parse_inventory(lines: DataFrame) -> DataFrame:
    """One row per station and element year range from the inventory list."""
    return parse_fixed_width(lines, INVENTORY_LAYOUT)


def render_fixed_width(df: DataFrame, layout: tuple[Field, ...]) -> DataFrame:
    """The inverse of :func:`parse_fixed_width`: one padded ``value`` line per row.

    Numbers are written in their shortest text form, right-aligned in the
    field; text is left-aligned. Useful to publish a corrected metadata file
    in the archive's own format.
    """
    _validate(layout)
    width = max(f.start + f.length - 1 for f in layout)
    line = F.lit(" " * width)
    for f in layout:
        c = F.col(f.name).cast("string")
        if f.dtype == "string":
            text = F.rpad(F.coalesce(c, F.lit("")), f.length, " ")
        else:
            text = F.lpad(F.coalesce(c, F.lit("")), f.length, " ")
        line = F.overlay(line, text, F.lit(f.start), F.lit(f.length))
    return df.select(F.rtrim(line).alias("value"))
