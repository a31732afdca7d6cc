"""Named end-to-end jobs over an archive folder.

Each job takes a ``SparkSession`` and the archive folder, reads the tables
it needs, and returns the result as a lazy DataFrame. Jobs whose purpose
includes storing or exporting a table write it below the folder that the
session setting ``stationkit.output.dir`` names, or without it to a fresh
folder below the shared folder (``spark.checkpoint.dir``). Small results they
reuse are checkpointed in the shared folder, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.functions.columns import parse_day
from stationkit.operators import census, climate, enrich, geo, quality, revisions, stats
from stationkit.operators.joins import bounded_broadcast
from stationkit.sources.daily import (
    DAILY_COLUMNS,
    file_year_of,
    many_open_folders,
    read_readings,
    to_readings,
    write_readings,
)
from stationkit.sources.export import (
    OUTPUT_DIR_CONF,
    Export,
    export_and_count,
    export_results,
    new_output_dir,
    read_export,
    result_dir,
    shared_dir,
    write_csv,
)
from stationkit.sources.tables import Archive

ACTIVE_YEAR = 2017
FOCUS_COUNTRY = "NZ"
FENCE_K = 1.0
FIXED_UPPER = 77.0
COUNTRY_YEAR_SCHEMA = "year int, country_name string, country_code string, avg_prcp double"
# Session setting naming the layout of the archive folder jobs read:
# "tables" (stored Parquet tables, the default) or "raw" (published files).
ARCHIVE_LAYOUT_CONF = "stationkit.archive.layout"


def _archive(spark: SparkSession, data_dir: str) -> Archive:
    shared_dir(spark)  # checkpoints and stored tables go to the shared folder
    return Archive(spark, data_dir, spark.conf.get(ARCHIVE_LAYOUT_CONF, "tables"))


# --- parsing -------------------------------------------------------------------------------

def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to its result folder and read it back."""
    path = result_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def parsed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed country table, stored as Parquet."""
    return _store(spark, _archive(spark, data_dir).countries, "countries")


def parsed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed state table, stored as Parquet."""
    return _store(spark, _archive(spark, data_dir).states, "states")


def parsed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station table, stored as Parquet."""
    return _store(spark, _archive(spark, data_dir).stations, "stations")


def parsed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inventory table, stored as Parquet."""
    return _store(spark, _archive(spark, data_dir).inventory, "inventory")


def loaded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with parsed dates, stored partitioned by file year."""
    path = result_dir(spark, "readings")
    write_readings(_archive(spark, data_dir).readings, path)
    return read_readings(spark, path)


def metadata_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the four parsed metadata tables."""
    a = _archive(spark, data_dir)
    return quality.table_shapes([("countries", a.countries), ("states", a.states),
                                 ("stations", a.stations), ("inventory", a.inventory)])


# --- enrichment ----------------------------------------------------------------------------

def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with its country code, country name and state name."""
    a = _archive(spark, data_dir)
    return enrich.with_geography(a.stations, a.countries, a.states)


def us_stations_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """United States stations with their state names."""
    a = _archive(spark, data_dir)
    return enrich.with_country_states(a.stations, a.states, "US")


def activity_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last inventory year per station."""
    return enrich.station_activity(_archive(spark, data_dir).inventory)


def element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct core, other and all elements per station."""
    return enrich.station_element_counts(_archive(spark, data_dir).inventory)


def core_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows per core element."""
    return enrich.core_element_coverage(_archive(spark, data_dir).inventory)


def all_core_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose inventory lists all five core elements."""
    return enrich.stations_with_all_core(_archive(spark, data_dir).inventory)


def stored_enriched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched stations, store them as Parquet, export one headerless CSV."""
    a = _archive(spark, data_dir)
    built = enrich.enrich_stations(a.stations, a.countries, a.states, a.inventory)
    enriched = _store(spark, built, "enriched_stations")
    write_csv(enriched, result_dir(spark, "enriched_stations_csv"), single_file=True,
              order_by=["station_id"])
    return enriched


def readings_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with all enriched station attributes."""
    a = _archive(spark, data_dir)
    return enrich.enrich_daily(a.readings, a.enriched)


def precipitation_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that record precipitation and nothing else."""
    a = _archive(spark, data_dir)
    return enrich.single_element_stations(a.enriched, a.inventory, "PRCP")


# --- quality -------------------------------------------------------------------------------

def wmo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per WMO id, most frequent first."""
    return quality.wmo_id_counts(_archive(spark, data_dir).stations)


def missing_wmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations without a WMO id."""
    return quality.stations_missing_wmo(_archive(spark, data_dir).stations)


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose station is not in the station list."""
    a = _archive(spark, data_dir)
    return quality.orphan_observations(a.daily, a.stations)


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: unknown reading stations and whether there are none."""
    a = _archive(spark, data_dir)
    return quality.station_coverage_check(a.daily, a.stations)


def validated_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every reading, store accepted and quarantined rows, count per file.

    One pass: the checked readings are written once, partitioned by status
    and file year, so ``status=accepted`` is the readings table (read it
    with :func:`read_readings`) and ``status=rejected`` the quarantine, each
    row with its reasons and its date text. The counts then read back only
    the file name and the reasons.
    """
    a = _archive(spark, data_dir)
    path = result_dir(spark, "validated_readings")
    flagged = quality.flag_readings(a.daily, a.stations)
    status = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    day = parse_day("date")
    rows = flagged.select(
        "station_id", day.alias("date"), F.year(day).alias("year"), "element", "element_value",
        "measurement_flag", "quality_flag", "source_flag", "observation_time", "file_name",
        F.col("date").alias("date_text"), "reasons", status.alias("status"),
        file_year_of("file_name").alias("file_year"))
    with many_open_folders(spark):
        rows.write.partitionBy("status", "file_year").parquet(path)
    return quality.reason_counts(spark.read.parquet(path).select("file_name", "reasons"))


def counts_2010_2017(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in the 2010 and 2017 files, reading only those files."""
    years = [2010, 2017]
    picked = _archive(spark, data_dir).daily_files(years)
    return quality.observation_count_by_file_year(picked, years)


def count_2010_to_2015(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in the 2010 to 2015 files read together, reading only those files."""
    picked = _archive(spark, data_dir).daily_files(first=2010, last=2015)
    return quality.observation_count_file_range(picked, 2010, 2015)


def count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of readings in the archive."""
    return quality.observation_count(_archive(spark, data_dir).daily)


def core_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per core element, fewest first."""
    return quality.core_observation_counts(_archive(spark, data_dir).daily)


def unpaired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with a minimum but no maximum temperature reading."""
    return quality.unpaired_observations(_archive(spark, data_dir).daily)


def unpaired_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network stations with unpaired temperature days."""
    a = _archive(spark, data_dir)
    members = bounded_broadcast(quality.network_stations(a.stations).select("station_id").distinct())
    daily = a.daily.join(members, "station_id", "left_semi")
    return quality.unpaired_network_stations(quality.unpaired_observations(daily), a.stations)


def unpaired_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaired-day stations and days per network flag value."""
    return quality.unpaired_counts_by_network(unpaired_network(spark, data_dir))


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 readings in key order."""
    return quality.daily_sample(_archive(spark, data_dir).daily, 500)


def inventory_rebuilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years and reading counts per station and element, from the readings."""
    return quality.inventory_from_daily(_archive(spark, data_dir).readings)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, elements and readings per station and year."""
    return quality.station_year_coverage(_archive(spark, data_dir).readings)


def inventory_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-element pairs the inventory and the readings disagree on."""
    a = _archive(spark, data_dir)
    return quality.inventory_mismatch(a.inventory, a.readings)


def quality_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-flagged readings per year file and element."""
    return quality.flagged_reading_share(_archive(spark, data_dir).daily)


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside their element's plausible range, per station and year file."""
    return quality.element_value_ranges(_archive(spark, data_dir).daily)


def unknown_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of unknown or blank elevation per country."""
    return quality.station_elevation_check(geography(spark, data_dir))


def repeated_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids found on more than one station line."""
    return quality.duplicate_station_ids(_archive(spark, data_dir).stations)


def record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years without readings inside each station's record."""
    return quality.station_gap_years(_archive(spark, data_dir).readings)


def late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per year file that are dated in an earlier year."""
    return quality.late_reading_share(_archive(spark, data_dir).readings)


def reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per year."""
    return quality.approx_reporting_stations(_archive(spark, data_dir).readings)


# --- census --------------------------------------------------------------------------------

def active_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose record starts or ends in 2017."""
    return census.active_stations(_archive(spark, data_dir).enriched, ACTIVE_YEAR, "boundary")


def active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose record spans 2017."""
    return census.active_stations(_archive(spark, data_dir).enriched, ACTIVE_YEAR, "span")


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations per value of each network flag."""
    return census.network_station_counts(_archive(spark, data_dir).stations)


def multi_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations in GSN and also in HCN or CRN."""
    return census.multi_network_stations(_archive(spark, data_dir).enriched)


def per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per listed country, zero where none."""
    a = _archive(spark, data_dir)
    return census.stations_per_country(a.enriched, a.countries)


def per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per listed state, zero where none."""
    a = _archive(spark, data_dir)
    return census.stations_per_state(a.stations, a.states)


def southern_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: stations south of the equator."""
    return census.southern_station_count(_archive(spark, data_dir).stations)


def territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of territories named after the United States."""
    return census.territory_stations(_archive(spark, data_dir).enriched)


# --- distances -----------------------------------------------------------------------------

def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.station_pair_distances(_archive(spark, data_dir).stations, FOCUS_COUNTRY, 1.0)


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise distances of the focus country's stations, exported as one CSV file."""
    pairs, path = _pairs(spark, data_dir), result_dir(spark, "station_pairs")
    write_csv(pairs, path, single_file=True, order_by=["station_id1", "station_id2"])
    return read_export(spark, path, pairs.schema)


def ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """New Zealand station pairs ranked nearest first."""
    return geo.closest_station_pairs(_pairs(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's nearest other station in its country."""
    return geo.nearest_station(_archive(spark, data_dir).stations)


# --- temperature ---------------------------------------------------------------------------

def _temps(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _archive(spark, data_dir)
    return climate.country_temperatures(a.readings, a.enriched, FOCUS_COUNTRY)


def exported_country_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focus country's TMIN/TMAX readings, exported as headerless CSV."""
    temps, path = _temps(spark, data_dir), result_dir(spark, "country_temperatures")
    write_csv(temps, path)
    return read_export(spark, path, temps.schema)


def yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """New Zealand yearly mean temperature, minimum and maximum pooled."""
    return climate.yearly_mean_temperature(_temps(spark, data_dir))


def yearly_temperature_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """New Zealand yearly mean of minimum and of maximum temperature."""
    return climate.yearly_mean_temperature(_temps(spark, data_dir), by_element=True)


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """New Zealand temperature series per station, ordered for charting."""
    return climate.station_temperature_series(_temps(spark, data_dir))


def daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """New Zealand daily mean temperature per element."""
    return climate.daily_mean_temperature(_temps(spark, data_dir))


def all_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean temperature per country, year and element."""
    return climate.country_yearly_temperature(_archive(spark, data_dir).readings)


# --- precipitation -------------------------------------------------------------------------

def _country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _archive(spark, data_dir)
    return climate.precipitation_by_country_year(a.readings, a.enriched)


def country_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year precipitation means, checkpointed for reuse.

    The table has one row per country and year, so later statistics read
    this small copy instead of the readings again.
    """
    return _country_year(spark, data_dir).checkpoint(eager=True)


def exported_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year means, exported wettest first as one headerless CSV file."""
    pcy = country_year_means(spark, data_dir)
    write_csv(pcy, result_dir(spark, "country_year_precipitation"), single_file=True,
              order_by=[F.desc_nulls_last("avg_prcp"), F.asc_nulls_first("year"),
                        F.asc_nulls_first("country_code"), F.asc_nulls_first("country_name")])
    return pcy


def reloaded_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the country-year means and read them back by position with types."""
    path = result_dir(spark, "country_year_reload")
    write_csv(country_year_means(spark, data_dir), path, single_file=True)
    return read_export(spark, path, COUNTRY_YEAR_SCHEMA)


def wettest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wettest country-year, from the raw tables in one job."""
    return climate.wettest_country_year(_country_year(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation per country, exported as one headerless CSV file."""
    a = _archive(spark, data_dir)
    totals = climate.total_precipitation_by_country(a.readings, a.enriched).checkpoint(eager=True)
    write_csv(totals, result_dir(spark, "country_totals"), single_file=True,
              order_by=[F.desc_nulls_last("cumu_rain"), F.asc_nulls_first("country_code")])
    return totals


def describe_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of country-year means."""
    return stats.describe_column(country_year_means(spark, data_dir), "avg_prcp")


def country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summary of the country-year precipitation means."""
    return stats.distribution_summary(country_year_means(spark, data_dir), "avg_prcp")


def country_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-bin histogram of the country-year precipitation means."""
    return stats.histogram(country_year_means(spark, data_dir), "avg_prcp", 15)


def country_year_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper outlier fence of the country-year precipitation means."""
    return stats.outlier_fence(country_year_means(spark, data_dir), "avg_prcp", FENCE_K)


def _trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.trim_outliers(country_year_means(spark, data_dir), "avg_prcp", 0.0, None, FENCE_K)


def trimmed_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year means between zero and the outlier fence."""
    return _trimmed(spark, data_dir)


def trimmed_at_fixed_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-year means between zero and 77 tenths of mm."""
    return stats.trim_outliers(country_year_means(spark, data_dir), "avg_prcp", 0.0, FIXED_UPPER)


def trimmed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-number summary of the trimmed means."""
    return stats.distribution_summary(_trimmed(spark, data_dir), "avg_prcp")


def trimmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histogram of the trimmed means."""
    return stats.histogram(_trimmed(spark, data_dir), "avg_prcp", 20)


def _trimmed_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.group_mean(_trimmed(spark, data_dir), ["country_code", "country_name"],
                            "avg_prcp", "avg_prcp")


def trimmed_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country mean of trimmed yearly means, exported as CSV with a header."""
    out = _trimmed_country(spark, data_dir).checkpoint(eager=True)
    write_csv(out, result_dir(spark, "trimmed_country_precipitation"), header=True,
              single_file=True, order_by=[F.desc_nulls_last("avg_prcp"),
                                          F.asc_nulls_first("country_code")])
    return out


def trimmed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed per-country means matched to map regions."""
    a = _archive(spark, data_dir)
    return stats.map_values(_trimmed_country(spark, data_dir), a.map_regions, "avg_prcp")


def totals_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country precipitation totals matched to map regions."""
    a = _archive(spark, data_dir)
    totals = climate.total_precipitation_by_country(a.readings, a.enriched)
    return stats.map_values(totals, a.map_regions, "cumu_rain")


def wettest_on_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten wettest countries on the map."""
    return stats.top_rows(trimmed_map(spark, data_dir), 10)


def raw_precipitation_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of raw precipitation per country."""
    return climate.approx_precipitation_quartiles(_archive(spark, data_dir).readings)


# --- exports -------------------------------------------------------------------------------

def exported_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result files of the analysis and the rejected readings below the user's folder.

    Small tables go to one sorted file each. Rejected readings carry their
    reasons, joined by semicolons. The folder is that of
    ``stationkit.output.dir``, or a fresh one below the shared folder.
    """
    a = _archive(spark, data_dir)
    enriched = a.enriched
    by_year = climate.precipitation_by_country_year(a.readings, enriched).checkpoint(eager=True)
    trimmed = stats.trim_outliers(by_year, "avg_prcp", 0.0, None, FENCE_K)
    rejected = (quality.flag_readings(a.daily, a.stations).where(F.size("reasons") > 0)
                .select(*DAILY_COLUMNS, F.array_join("reasons", ";").alias("reasons")))
    results = {
        "enrich_stations": Export(enriched, ["station_id"]),
        "stations_per_country": Export(census.stations_per_country(enriched, a.countries), ["country_code"]),
        "stations_per_state": Export(census.stations_per_state(a.stations, a.states), ["state_code"]),
        "station_pair_distances": Export(geo.station_pair_distances(a.stations, FOCUS_COUNTRY, 1.0),
                                         ["station_id1", "station_id2"]),
        "country_temperatures": Export(climate.country_temperatures(a.readings, enriched, FOCUS_COUNTRY)),
        "precipitation_by_country_year": Export(by_year, [F.desc_nulls_last("avg_prcp"), "year", "country_code"]),
        "total_precipitation_by_country": Export(climate.total_precipitation_by_country(a.readings, enriched),
                                                 [F.desc_nulls_last("cumu_rain"), "country_code"]),
        "trimmed_country_precipitation": Export(
            stats.group_mean(trimmed, ["country_code", "country_name"], "avg_prcp", "avg_prcp"),
            [F.desc_nulls_last("avg_prcp"), "country_code"], header=True),
        "rejected_readings": Export(rejected),
    }
    folder = spark.conf.get(OUTPUT_DIR_CONF, None) or new_output_dir(spark, "results")
    return export_results(spark, results, folder)


def export_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the focus country's temperatures and count the lines of each file written."""
    return export_and_count(spark, _temps(spark, data_dir), result_dir(spark, "counted_temperatures"))


# --- revisions -----------------------------------------------------------------------------

def upserted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all year files into a stored table and return its current readings.

    The merge takes files in any number and order, so all go in one pass.
    """
    a = _archive(spark, data_dir)
    table = result_dir(spark, "current_readings")
    revisions.merge_into_table(spark, table, a.daily)
    return to_readings(revisions.read_current(spark, table))
