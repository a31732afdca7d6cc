"""Data-quality checks and profiles of the metadata and the readings.

Each check is a distributed aggregate or join: nothing collects station ids
to the driver, and checks over the readings run over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.functions.columns import CORE_ELEMENTS, parse_day
from stationkit.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast
from stationkit.sources.daily import file_year_of, select_file_years, year_file_name


def table_shapes(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows and columns of each named table: ``table_name, n_rows, n_cols``.

    Each count is its own small aggregate; the results are unioned, so the
    tables are scanned in parallel and never brought to the driver.
    """
    if not tables:
        raise ValueError("give at least one (name, table) pair")
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"))
          .select(F.lit(name).alias("table_name"), "n_rows",
                  F.lit(len(df.columns)).cast("int").alias("n_cols"))
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wmo_id_counts(stations: DataFrame) -> DataFrame:
    """Stations per WMO id, most frequent first; a missing id is one NULL group."""
    return (stations.groupBy("wmo_id")
            .agg(F.count(F.lit(1)).alias("n_stations"))
            .orderBy(F.desc("n_stations"), F.asc_nulls_first("wmo_id")))


def stations_missing_wmo(stations: DataFrame) -> DataFrame:
    """Stations with no WMO id (blank or cut off)."""
    return stations.where(F.col("wmo_id").isNull())


def _known_ids(stations: DataFrame) -> DataFrame:
    return stations.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def orphan_observations(daily: DataFrame, stations: DataFrame,
                        max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Readings whose station id matches no station line exactly."""
    known = bounded_broadcast(_known_ids(stations), max_broadcast_rows)
    return daily.join(known, "station_id", "left_anti")


def station_coverage_check(daily: DataFrame, stations: DataFrame,
                           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row: how many distinct reading station ids are unknown, and whether none is."""
    known = bounded_broadcast(_known_ids(stations), max_broadcast_rows)
    unknown = daily.select("station_id").distinct().join(known, "station_id", "left_anti")
    return unknown.agg(F.count(F.lit(1)).alias("n_unknown")).select(
        "n_unknown", (F.col("n_unknown") == 0).alias("is_subset"))


def flag_readings(daily: DataFrame, stations: DataFrame,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Daily rows with one boolean per problem and the list of ``reasons``.

    The problems are an unknown station, an impossible date and a missing
    value. Flags and the -9999 marker are not problems.
    """
    known = _known_ids(stations).withColumn("_known", F.lit(True))
    joined = daily.join(bounded_broadcast(known, max_broadcast_rows), "station_id", "left")
    unknown = F.col("_known").isNull()
    bad_date = parse_day("date").isNull()
    null_value = F.col("element_value").isNull()
    reasons = F.filter(
        F.array(F.when(unknown, F.lit("unknown_station")),
                F.when(bad_date, F.lit("bad_date")),
                F.when(null_value, F.lit("null_value"))),
        lambda r: r.isNotNull())
    return joined.select(
        *daily.columns,
        unknown.alias("unknown_station"),
        bad_date.alias("bad_date"),
        null_value.alias("null_value"),
        reasons.alias("reasons"),
    )


def validation_counts(flagged: DataFrame) -> DataFrame:
    """Per file: all rows, rows with each problem, and rows with none."""
    def n_if(c):
        return F.count(F.when(c, F.lit(1)))

    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_if(F.col("unknown_station")).alias("n_unknown_station"),
        n_if(F.col("bad_date")).alias("n_bad_date"),
        n_if(F.col("null_value")).alias("n_null_value"),
        n_if(F.size("reasons") == 0).alias("n_valid"),
    )


def reason_counts(checked: DataFrame) -> DataFrame:
    """Per file, from rows that carry only ``file_name`` and their ``reasons``."""
    def n_with(reason):
        return F.count(F.when(F.array_contains("reasons", reason), F.lit(1)))

    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_with("unknown_station").alias("n_unknown_station"),
        n_with("bad_date").alias("n_bad_date"),
        n_with("null_value").alias("n_null_value"),
        F.count(F.when(F.size("reasons") == 0, F.lit(1))).alias("n_valid"),
    )


def daily_validation(daily: DataFrame, stations: DataFrame,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Problem counts per yearly file over every reading."""
    return validation_counts(flag_readings(daily, stations, max_broadcast_rows))


def observation_count(daily: DataFrame) -> DataFrame:
    """One row: the number of readings, repeats and NULL values included."""
    return daily.agg(F.count(F.lit(1)).alias("n_obs"))


def observation_count_by_file_year(daily: DataFrame, years: Iterable[int]) -> DataFrame:
    """Readings per named year file; a year with no file counts 0.

    Only rows of the named files are counted (pass readings already limited
    to those files to avoid reading others), and the counts are joined to
    the requested years so missing files show 0.
    """
    wanted = sorted({int(y) for y in years})
    counts = (select_file_years(daily, years=wanted)
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_obs")))
    asked = daily.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(y).cast("int").alias("year"), F.lit(year_file_name(y)).alias("file_name"))
        for y in wanted])).alias("_y")).select("_y.year", "_y.file_name")
    return (asked.join(counts, "file_name", "left")
            .select("year", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs")))


def observation_count_file_range(daily: DataFrame, first: int, last: int) -> DataFrame:
    """One row: readings in the year files ``first`` to ``last`` read together."""
    return observation_count(select_file_years(daily, first=first, last=last))


def core_observation_counts(daily: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Readings per core element, fewest first."""
    return (daily.where(F.col("element").isin(list(core)))
            .groupBy("element").agg(F.count(F.lit(1)).alias("n_obs"))
            .orderBy("n_obs", "element"))


def unpaired_observations(daily: DataFrame, present: str = "TMIN",
                          absent: str = "TMAX") -> DataFrame:
    """Station-days with a ``present`` row and no ``absent`` row.

    Two boolean aggregates per station-day; partial aggregation collapses a
    busy station's many rows per day before the shuffle.
    """
    if present == absent:
        raise ValueError("present and absent must differ")
    return (daily.where(F.col("element").isin(present, absent))
            .groupBy("station_id", "date")
            .agg(F.bool_or(F.col("element") == present).alias("_has"),
                 F.bool_or(F.col("element") == absent).alias("_lacks"))
            .where(F.col("_has") & ~F.col("_lacks"))
            .select("station_id", "date"))


def network_stations(stations: DataFrame) -> DataFrame:
    """Stations in GSN, HCN or CRN, with both flags."""
    return (stations.where((F.col("gsn_flag") == "GSN") | F.col("hcn_crn_flag").isin("HCN", "CRN"))
            .select("station_id", "gsn_flag", "hcn_crn_flag"))


def unpaired_network_stations(unpaired: DataFrame, stations: DataFrame) -> DataFrame:
    """Network stations with unpaired days: first such day and how many."""
    per_station = (unpaired.groupBy("station_id")
                   .agg(F.min("date").alias("first_date"),
                        F.count(F.lit(1)).alias("n_days")))
    return (network_stations(stations)
            .join(per_station, "station_id", "inner")
            .select("station_id", "gsn_flag", "hcn_crn_flag", "first_date", "n_days"))


def unpaired_counts_by_network(network: DataFrame) -> DataFrame:
    """Stations and unpaired days per value of each network flag."""
    long = network.unpivot(["station_id", "n_days"], ["gsn_flag", "hcn_crn_flag"],
                           "flag_column", "flag")
    return (long.groupBy("flag_column", "flag")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 F.sum("n_days").cast("bigint").alias("n_days")))


def daily_sample(daily: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` readings in key order, repeatably.

    Planned as a top-k: every task keeps its own first ``n`` rows and only
    those are merged.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    key = ["station_id", "date", "element", "file_name", "element_value"]
    rest = [c for c in daily.columns if c not in key]
    order = [F.col(c).asc_nulls_first() for c in key + rest]
    return daily.orderBy(*order).limit(n)


def inventory_from_daily(readings: DataFrame) -> DataFrame:
    """The inventory as the readings show it: years and count per station and element."""
    return (readings.groupBy("station_id", "element")
            .agg(F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("n_obs")))


def station_year_coverage(readings: DataFrame) -> DataFrame:
    """Days reported, distinct elements and readings per station and year.

    The days of a year are gathered as bits of six numbers, so that readings
    needn't be copied for a second distinct count.
    """
    day = F.dayofyear("date") - 1
    bits = [F.bit_or(F.when(F.floor(day / 64) == k, F.call_function("shiftleft", F.lit(1).cast("bigint"), day % 64))
                     .otherwise(F.lit(0).cast("bigint"))) for k in range(6)]
    days = sum((F.bit_count(F.col(f"_days{k}")) for k in range(6)), F.lit(0)).cast("bigint")
    return (readings.where(F.col("year").isNotNull())
            .groupBy("station_id", "year")
            .agg(F.count_distinct("element").alias("n_elements"),
                 F.count(F.lit(1)).alias("n_obs"), *[b.alias(f"_days{k}") for k, b in enumerate(bits)])
            .select("station_id", "year", days.alias("n_days"), "n_elements", "n_obs"))


def inventory_mismatch(inventory: DataFrame, readings: DataFrame) -> DataFrame:
    """Station-element pairs that the inventory and the readings disagree on.

    ``source`` is ``inventory_only`` for a listed pair with no reading and
    ``readings_only`` for readings of a pair the inventory does not list;
    ``n_obs`` counts the pair's readings. Readings are reduced per pair with
    partial aggregation before the join, so only one row per pair moves.
    """
    listed = (inventory.where(F.col("station_id").isNotNull() & F.col("element").isNotNull())
              .select("station_id", "element").distinct()
              .withColumn("_listed", F.lit(True)))
    seen = (readings.groupBy("station_id", "element")
            .agg(F.count(F.lit(1)).alias("n_obs")))
    both = listed.join(seen, ["station_id", "element"], "full_outer")
    source = F.when(F.col("n_obs").isNull(), F.lit("inventory_only")).otherwise(F.lit("readings_only"))
    return (both.where(F.col("_listed").isNull() | F.col("n_obs").isNull())
            .select("station_id", "element", source.alias("source"),
                    F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs")))


def duplicate_station_ids(stations: DataFrame) -> DataFrame:
    """Station ids on more than one station line, with how many lines and places."""
    place = F.struct("latitude", "longitude")
    return (stations.where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(place).alias("n_locations"))
            .where(F.col("n_lines") > 1))


#: Plausible raw values of each element, ends included.
VALUE_RANGES = {"PRCP": (0, 20000), "SNOW": (0, 3000), "SNWD": (0, 12000), "TMAX": (-900, 600), "TMIN": (-900, 600)}


def element_value_ranges(daily: DataFrame, ranges: dict[str, tuple[float, float]] = VALUE_RANGES) -> DataFrame:
    """Values below and above their element's plausible range, per station and year file.

    Elements without a range aren't checked. NULL and NaN count as neither.
    """
    low = F.create_map(*[F.lit(x) for e, (a, _) in ranges.items() for x in (e, float(a))])
    high = F.create_map(*[F.lit(x) for e, (_, b) in ranges.items() for x in (e, float(b))])
    value = F.col("element_value")
    below, above = value < low[F.col("element")], (value > high[F.col("element")]) & ~F.isnan(value)
    return (daily.where(F.col("element").isin(list(ranges)) & (below | above))
            .groupBy("station_id", "file_name", "element")
            .agg(F.count_if(below).alias("n_below"), F.count_if(above).alias("n_above")))


def station_elevation_check(stations: DataFrame, unknown: float = -999.9) -> DataFrame:
    """Stations of unknown or blank elevation per country, with the country's stations.

    ``stations`` carries ``country_code`` and ``country_name``. A station on
    several lines counts once in each number that any of its lines fits.
    """
    each = (stations.where(F.col("station_id").isNotNull())
            .groupBy("country_code", "country_name", "station_id")
            .agg(F.coalesce(F.bool_or(F.col("elevation") == unknown), F.lit(False)).alias("_unknown"),
                 F.bool_or(F.col("elevation").isNull()).alias("_blank")))
    return (each.groupBy("country_code", "country_name")
            .agg(F.count(F.lit(1)).alias("n_stations"), F.count_if("_unknown").alias("n_unknown"),
                 F.count_if("_blank").alias("n_blank"))
            .where("n_unknown > 0 or n_blank > 0"))


def station_gap_years(readings: DataFrame) -> DataFrame:
    """Years with no reading between a station's first and last year of readings.

    Readings are reduced to one row per station and year first (partial
    aggregation), and each station's span is expanded into at most one row
    per calendar year, so the work is bounded by stations times years.
    """
    years = readings.where(F.col("year").isNotNull()).select("station_id", "year").distinct()
    spans = years.groupBy("station_id").agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    every = spans.select("station_id", F.explode(F.sequence("_first", "_last")).alias("year"))
    return (every.join(years, ["station_id", "year"], "left_anti")
            .select("station_id", F.col("year").cast("int").alias("gap_year")))


def late_reading_share(readings: DataFrame) -> DataFrame:
    """Per year file: readings, readings dated in an earlier year, and their share."""
    late = F.count(F.when(F.col("year") < file_year_of("file_name"), F.lit(1)))
    return (readings.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_obs"), late.alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_obs")))


def flagged_reading_share(daily: DataFrame) -> DataFrame:
    """Per year file and element: readings, readings with a quality flag, and their share."""
    flagged = F.count(F.when(F.col("quality_flag").isNotNull(), F.lit(1)))
    return (daily.groupBy("file_name", "element")
            .agg(F.count(F.lit(1)).alias("n_obs"), flagged.alias("n_flagged"))
            .withColumn("flagged_share", F.col("n_flagged") / F.col("n_obs")))


def approx_reporting_stations(readings: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Approximate distinct stations reporting per year (HyperLogLog++ sketch).

    The sketch has a fixed size per year, so this stays cheap however many
    stations and readings a year holds. The default relative standard
    deviation keeps a 5% error bound at more than four standard errors.
    """
    if not 0 < rsd < 1:
        raise ValueError("rsd must lie between 0 and 1")
    return (readings.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.approx_count_distinct("station_id", rsd).alias("n_stations")))


__all__ = [
    "approx_reporting_stations",
    "core_observation_counts",
    "daily_sample",
    "daily_validation",
    "duplicate_station_ids",
    "element_value_ranges",
    "station_elevation_check",
    "flag_readings",
    "flagged_reading_share",
    "inventory_mismatch",
    "late_reading_share",
    "inventory_from_daily",
    "network_stations",
    "observation_count",
    "observation_count_by_file_year",
    "observation_count_file_range",
    "orphan_observations",
    "reason_counts",
    "station_coverage_check",
    "station_gap_years",
    "station_year_coverage",
    "stations_missing_wmo",
    "table_shapes",
    "unpaired_counts_by_network",
    "unpaired_network_stations",
    "unpaired_observations",
    "validation_counts",
    "wmo_id_counts",
]
