"""Climate normals of each station and what departs from them.

All functions take the monthly table of
:func:`stationkit.operators.station_days.monthly_station_climate` or the
normals made from it. Both hold a few hundred rows per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.functions.columns import country_of


def station_normals(monthly: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Means over the years of each station's calendar months, every year weighing the same.

    Precipitation is the amount per reported day. Years without a value are
    skipped, and ``n_..._years`` says how many counted.
    """
    if first_year > last_year:
        raise ValueError("first_year must not exceed last_year")
    per_day = F.when(F.col("n_prcp_days") > 0, F.col("prcp_total") / F.col("n_prcp_days"))
    return (monthly.where(F.col("year").between(first_year, last_year))
            .groupBy("station_id", "month")
            .agg(F.avg("tmax_mean").alias("tmax_normal"), F.count("tmax_mean").alias("n_tmax_years"),
                 F.avg("tmin_mean").alias("tmin_normal"), F.count("tmin_mean").alias("n_tmin_years"),
                 F.avg(per_day).alias("prcp_normal"), F.count(per_day).alias("n_prcp_years")))


def temperature_anomalies(monthly: DataFrame, normals: DataFrame) -> DataFrame:
    """``station_id, year, month, anomaly``: each month's mean temperature less the station's normal."""
    normal = normals.select("station_id", "month", ((F.col("tmax_normal") + F.col("tmin_normal")) / 2).alias("_normal"))
    mean = (F.col("tmax_mean") + F.col("tmin_mean")) / 2
    return (monthly.where(mean.isNotNull()).join(normal.where(F.col("_normal").isNotNull()), ["station_id", "month"])
            .select("station_id", "year", "month", (mean - F.col("_normal")).alias("anomaly")))


def country_temperature_anomalies(anomalies: DataFrame) -> DataFrame:
    """Mean anomaly per country and year, with the country's straight trend line.

    Every station-month weighs the same in a year and every year the same in
    the trend. Station-months are summed per station first, so that stations
    are counted without a distinct aggregate.
    """
    per_station = (anomalies.groupBy(country_of("station_id").alias("country_code"), "year", "station_id")
                   .agg(F.sum("anomaly").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    yearly = (per_station.groupBy("country_code", "year")
              .agg((F.sum("_sum") / F.sum("_n")).alias("anomaly"), F.count(F.lit(1)).alias("n_stations")))
    country = Window.partitionBy("country_code")
    year = F.col("year").cast("double")
    slope = F.coalesce(F.regr_slope("anomaly", year).over(country), F.lit(0.0))  # a single year has no slope
    trend = F.avg("anomaly").over(country) + slope * (year - F.avg(year).over(country))
    return yearly.select("country_code", "year", "anomaly", "n_stations", trend.alias("trend"))


def anomaly_grid(anomalies: DataFrame, stations: DataFrame, degrees: int = 5) -> DataFrame:
    """Mean anomaly per month and cell of ``degrees`` by ``degrees``: ``cell_lat`` and ``cell_lon`` are its south-west corner.

    Northern and eastern edges belong to the next cell, but the pole to the
    northernmost one, and longitude 180 is -180. Stations without valid
    coordinates are left out; one on several lines counts once in each of its cells.
    """
    if degrees < 1 or 180 % degrees:
        raise ValueError("degrees must divide 180")
    lat, lon = F.col("latitude"), F.col("longitude")
    south = F.least(F.floor((lat + 90) / degrees), F.lit(180 // degrees - 1)) * degrees - 90
    west = F.floor((F.when(lon == 180, -180.0).otherwise(lon) + 180) / degrees) * degrees - 180
    cells = (stations.where(F.col("station_id").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))
             .select("station_id", south.cast("int").alias("cell_lat"), west.cast("int").alias("cell_lon")).distinct())
    return (anomalies.join(cells, "station_id")
            .groupBy("year", "month", "cell_lat", "cell_lon")
            .agg(F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("n_stations")))


def global_temperature_anomalies(grid: DataFrame, degrees: int = 5) -> DataFrame:
    """Mean anomaly per month of the Earth and each hemisphere, cells weighted by their area."""
    centre = F.col("cell_lat") + degrees / 2
    weight = F.cos(F.radians(centre))

    def mean(part):
        return F.sum(F.when(part, F.col("anomaly") * weight)) / F.sum(F.when(part, weight))

    return (grid.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_cells"), mean(F.lit(True)).alias("anomaly_global"),
                 mean(centre > 0).alias("anomaly_north"), mean(centre < 0).alias("anomaly_south")))


# Days of each month, February with 28.
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def climate_zones(normals: DataFrame) -> DataFrame:
    """Köppen's main climate group of each station whose twelve months all have normals.

    A tropical, B dry, C temperate, D continental, E polar. Temperatures are
    in degrees C, precipitation in mm a year.
    """
    month = F.col("month")
    temperature = (F.col("tmax_normal") + F.col("tmin_normal")) / 20
    rain = F.col("prcp_normal") / 10 * F.element_at(F.array(*[F.lit(n) for n in MONTH_DAYS]), month)
    northern_summer = month.between(4, 9)
    parts = (normals.where(temperature.isNotNull() & rain.isNotNull())
             .groupBy("station_id")
             .agg(F.count(F.lit(1)).alias("_months"), F.avg(temperature).alias("mean_temperature"),
                  F.sum(rain).alias("yearly_prcp"), F.min(temperature).alias("_coldest"), F.max(temperature).alias("_warmest"),
                  F.avg(F.when(northern_summer, temperature)).alias("_mid"), F.avg(F.when(~northern_summer, temperature)).alias("_ends"),
                  F.sum(F.when(northern_summer, rain)).alias("_mid_rain"), F.sum(F.when(~northern_summer, rain)).alias("_ends_rain"))
             .where("_months = 12"))
    mid_is_summer = F.col("_mid") >= F.col("_ends")
    summer_rain = F.when(mid_is_summer, F.col("_mid_rain")).otherwise(F.col("_ends_rain"))
    winter_rain = F.when(mid_is_summer, F.col("_ends_rain")).otherwise(F.col("_mid_rain"))
    extra = (F.when(summer_rain > 0.7 * F.col("yearly_prcp"), 280).when(winter_rain > 0.7 * F.col("yearly_prcp"), 0)
             .otherwise(140))
    group = (F.when(F.col("yearly_prcp") < 20 * F.col("mean_temperature") + extra, "B")
             .when(F.col("_coldest") >= 18, "A").when(F.col("_warmest") <= 10, "E")
             .when(F.col("_coldest") > 0, "C").otherwise("D"))
    return parts.select("station_id", group.alias("climate_group"), "mean_temperature", "yearly_prcp")
