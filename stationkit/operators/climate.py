"""Temperature and precipitation summaries over the readings.

Readings are the fact table. Every job here filters them to the elements
it needs first (the filter reaches the Parquet scan), attaches station
attributes by broadcasting the small station table when its size is
proven, and aggregates with partial (map-side) aggregation, so the only
shuffle carries one row per group and task, not the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.functions.columns import country_of
from stationkit.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def country_temperatures(readings: DataFrame, enriched: DataFrame, country: str = "NZ",
                         elements: tuple[str, ...] = TEMPERATURE_ELEMENTS,
                         max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One country's temperature readings with the station's code and name.

    Readings of unknown stations drop out. The country is the id prefix, so
    the prefix filter is applied to the readings scan as well as to the
    stations before the broadcast join.
    """
    if len(country) != 2:
        raise ValueError("country must be a two-character code")
    sites = (enriched.where(F.col("country_code") == country)
             .select("station_id", "country_code", "name"))
    temps = readings.where(F.col("element").isin(list(elements))
                           & F.col("station_id").startswith(country))
    return temps.join(bounded_broadcast(sites, max_broadcast_rows), "station_id", "inner").select(
        *readings.columns, "country_code", "name")


def yearly_mean_temperature(temps: DataFrame, by_element: bool = False) -> DataFrame:
    """Mean value per year, TMIN and TMAX pooled unless ``by_element``."""
    keys = ["year", "element"] if by_element else ["year"]
    return temps.groupBy(*keys).agg(F.avg("element_value").alias("avg_value"))


def station_temperature_series(temps: DataFrame) -> DataFrame:
    """The dated series per station and element, ordered for charting."""
    return (temps.select("station_id", "name", "element", "date", "element_value")
            .orderBy(F.asc_nulls_first("station_id"), F.asc_nulls_first("element"),
                     F.asc_nulls_first("date")))


def daily_mean_temperature(temps: DataFrame) -> DataFrame:
    """Mean value across stations per day and element."""
    return temps.groupBy("date", "element").agg(F.avg("element_value").alias("avg_value"))


def country_yearly_temperature(readings: DataFrame,
                               elements: tuple[str, ...] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Readings and mean value per country (id prefix), year and element."""
    return (readings.where(F.col("element").isin(list(elements)))
            .groupBy(country_of("station_id").alias("country_code"), "year", "element")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.avg("element_value").alias("avg_value")))


def _country_sums(readings: DataFrame, enriched: DataFrame, element: str,
                  by_year: bool, max_broadcast_rows: int) -> DataFrame:
    """Sum and count of non-NULL values per (year,) country name and code.

    Readings are first reduced to one row per station (and year) with partial
    aggregation, so only that reduced table meets the station table. A
    station on several lines with the same country counts once.
    """
    sites = (enriched.where(F.col("station_id").isNotNull())
             .select("station_id", "country_name", "country_code").distinct())
    keys = (["year"] if by_year else []) + ["country_name", "country_code"]
    per_station = (readings.where(F.col("element") == element)
                   .groupBy("station_id", *(["year"] if by_year else []))
                   .agg(F.sum("element_value").alias("_sum"),
                        F.count("element_value").alias("_n")))
    return (per_station.join(bounded_broadcast(sites, max_broadcast_rows), "station_id", "left")
            .groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))


def precipitation_by_country_year(readings: DataFrame, enriched: DataFrame,
                                  element: str = "PRCP",
                                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mean precipitation per reading for each country and year, wettest first.

    Unknown stations form the group whose country name and code are NULL.
    """
    sums = _country_sums(readings, enriched, element, True, max_broadcast_rows)
    return (sums.select("year", "country_name", "country_code",
                        (F.col("_sum") / F.when(F.col("_n") > 0, F.col("_n"))).alias("avg_prcp"))
            .orderBy(F.desc_nulls_last("avg_prcp"), F.asc_nulls_first("year"),
                     F.asc_nulls_first("country_code"), F.asc_nulls_first("country_name")))


def total_precipitation_by_country(readings: DataFrame, enriched: DataFrame,
                                   element: str = "PRCP",
                                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Total precipitation per country over all years; NULL when no value."""
    sums = _country_sums(readings, enriched, element, False, max_broadcast_rows)
    return sums.select("country_name", "country_code",
                       F.when(F.col("_n") > 0, F.col("_sum")).alias("cumu_rain"))


def wettest_country_year(by_country_year: DataFrame) -> DataFrame:
    """Rows whose mean equals the greatest mean; all of them when tied."""
    top = by_country_year.select(F.max("avg_prcp")).scalar()
    return by_country_year.where(F.col("avg_prcp") == top)


def approx_precipitation_quartiles(readings: DataFrame, element: str = "PRCP",
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of raw values per country (id prefix).

    Uses Spark's mergeable quantile sketch: each value is within rank
    ``n / accuracy`` of the exact quantile, and memory per country is fixed
    however many readings it has.
    """
    if accuracy < 100:
        raise ValueError("accuracy below 100 gives a rank error above 1%")
    q = F.percentile_approx("element_value", [0.25, 0.5, 0.75], accuracy)
    return (readings.where((F.col("element") == element) & F.col("element_value").isNotNull())
            .groupBy(country_of("station_id").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_q"))
            .select("country_code", "n_obs",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
