"""The archive as a set of tables.

An archive folder comes in one of two layouts. The stored layout holds one
Parquet table per source file: the four metadata files as one text line per
row (``country_lines``, ``state_lines``, ``station_lines``,
``inventory_lines``), the readings as ``daily`` (the CSV columns plus
``file_name``), and ``map_regions`` with the attributes of map regions.
The raw layout is the archive as published: fixed-width text files
``countries.txt``, ``states.txt``, ``stations.txt`` and ``inventory.txt``,
a ``daily`` folder of ``<year>.csv.gz`` files, and optionally
``map_regions.parquet``. :class:`Archive` reads either lazily and exposes
the parsed tables the analyses take.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.sources.daily import DAILY_COLUMNS, read_daily_csv, select_file_years, to_readings
from stationkit.sources.fixed_width import (
    parse_countries,
    parse_inventory,
    parse_states,
    parse_stations,
)

LINE_TABLES = ("country_lines", "state_lines", "station_lines", "inventory_lines")
LAYOUTS = ("tables", "raw")
# The text file of each metadata table in the raw layout.
RAW_FILES = {
    "country_lines": "countries.txt",
    "state_lines": "states.txt",
    "station_lines": "stations.txt",
    "inventory_lines": "inventory.txt",
}


class Archive:
    """Lazy access to the tables of one archive folder.

    Nothing is read until a table is used, and every table is a plain
    DataFrame, so filters and column choices reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, layout: str = "tables"):
        if layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}")
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.layout = layout

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base_dir}/{name}.parquet")

    def lines(self, name: str) -> DataFrame:
        if name not in LINE_TABLES:
            raise ValueError(f"unknown line table {name!r}; expected one of {LINE_TABLES}")
        if self.layout == "raw":
            return self.spark.read.text(f"{self.base_dir}/{RAW_FILES[name]}").select(
                F.col("value").alias("line"))
        return self.table(name).select("line")

    @cached_property
    def countries(self) -> DataFrame:
        return parse_countries(self.lines("country_lines"))

    @cached_property
    def states(self) -> DataFrame:
        return parse_states(self.lines("state_lines"))

    @cached_property
    def stations(self) -> DataFrame:
        return parse_stations(self.lines("station_lines"))

    @cached_property
    def inventory(self) -> DataFrame:
        return parse_inventory(self.lines("inventory_lines"))

    @cached_property
    def daily(self) -> DataFrame:
        if self.layout == "raw":
            return read_daily_csv(self.spark, f"{self.base_dir}/daily").select(*DAILY_COLUMNS)
        return self.table("daily").select(*DAILY_COLUMNS)

    def daily_files(self, years=None, first: int | None = None, last: int | None = None) -> DataFrame:
        """Readings of the named year files only.

        In the raw layout only those files are listed and opened; in the
        stored layout the file filter reaches the Parquet scan.
        """
        if years is None:
            if first is None or last is None:
                raise ValueError("give years, or both first and last")
            years = range(first, last + 1)
        if self.layout == "raw":
            return read_daily_csv(self.spark, f"{self.base_dir}/daily", years).select(*DAILY_COLUMNS)
        return select_file_years(self.daily, years=years)

    @cached_property
    def readings(self) -> DataFrame:
        return to_readings(self.daily)

    @cached_property
    def map_regions(self) -> DataFrame:
        return self.table("map_regions")

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched station table, materialized once in the shared folder.

        It is the dimension every reading job joins to; storing it once means
        its size check and the join read the same small copy instead of
        parsing and aggregating the metadata twice.
        """
        from stationkit.operators.enrich import enrich_stations
        from stationkit.sources.export import shared_dir

        shared_dir(self.spark)
        built = enrich_stations(self.stations, self.countries, self.states, self.inventory)
        return built.checkpoint(eager=True)
