"""Station census: activity by year, networks, countries, states, hemispheres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE_MODES = ("boundary", "span")


def active_stations(enriched: DataFrame, year: int = 2017, mode: str = "boundary") -> DataFrame:
    """Stations active in ``year``.

    ``boundary`` keeps stations whose record starts or ends in the year;
    ``span`` keeps those whose first-to-last span contains it. NULL years
    never match.
    """
    if mode not in ACTIVE_MODES:
        raise ValueError(f"mode must be one of {ACTIVE_MODES}")
    fy, ly = F.col("first_year"), F.col("last_year")
    cond = (fy == year) | (ly == year) if mode == "boundary" else (fy <= year) & (ly >= year)
    return enriched.where(F.coalesce(cond, F.lit(False)))


def network_station_counts(stations: DataFrame) -> DataFrame:
    """Distinct stations per value of each network flag, no flag included."""
    long = (stations.select("station_id", "gsn_flag", "hcn_crn_flag")
            .unpivot(["station_id"], ["gsn_flag", "hcn_crn_flag"], "flag_column", "flag"))
    # Distinct (flag, station) first, then a plain count: no Expand.
    return (long.distinct()
            .groupBy("flag_column", "flag")
            .agg(F.count("station_id").alias("n_stations")))


def multi_network_stations(enriched: DataFrame) -> DataFrame:
    """Stations in GSN and also in HCN or CRN."""
    return enriched.where((F.col("gsn_flag") == "GSN") & F.col("hcn_crn_flag").isin("HCN", "CRN"))


def stations_per_country(enriched: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct stations of each listed country, 0 where none."""
    counts = (enriched.where(F.col("country_code").isNotNull())
              .groupBy("country_code")
              .agg(F.count_distinct("station_id").alias("num_stations")))
    return (countries.select("country_code", "country_name")
            .join(counts, "country_code", "left")
            .select("country_code", "country_name",
                    F.coalesce("num_stations", F.lit(0)).cast("bigint").alias("num_stations")))


def stations_per_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct stations of each listed state, in any country, 0 where none."""
    counts = (stations.where(F.col("state_code").isNotNull())
              .groupBy("state_code")
              .agg(F.count_distinct("station_id").alias("num_stations")))
    return (states.select("state_code", "state_name")
            .join(counts, "state_code", "left")
            .select("state_code", "state_name",
                    F.coalesce("num_stations", F.lit(0)).cast("bigint").alias("num_stations")))


def southern_station_count(stations: DataFrame) -> DataFrame:
    """One row: stations strictly south of the equator."""
    return stations.agg(F.count(F.when(F.col("latitude") < 0, F.lit(1))).alias("n_stations"))


def territory_stations(enriched: DataFrame, name: str = "United States",
                       code: str = "US") -> DataFrame:
    """Stations whose country name contains ``name`` but whose code is not ``code``."""
    cond = F.col("country_name").contains(name) & (F.col("country_code") != code)
    return enriched.where(F.coalesce(cond, F.lit(False)))
