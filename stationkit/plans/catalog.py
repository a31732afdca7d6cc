"""The named batch jobs, by the name users run them under."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationkit.plans import climate_jobs, jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "parse_countries": jobs.parsed_countries,
    "parse_states": jobs.parsed_states,
    "parse_stations": jobs.parsed_stations,
    "parse_inventory": jobs.parsed_inventory,
    "load_daily": jobs.loaded_readings,
    "upsert_daily_revisions": jobs.upserted_readings,
    "table_shapes": jobs.metadata_shapes,
    "with_geography": jobs.geography,
    "with_country_states": jobs.us_stations_with_states,
    "station_activity": jobs.activity_years,
    "station_element_counts": jobs.element_counts,
    "core_element_coverage": jobs.core_coverage,
    "stations_with_all_core": jobs.all_core_stations,
    "enrich_stations": jobs.stored_enriched_stations,
    "enrich_daily": jobs.readings_with_stations,
    "single_element_stations": jobs.precipitation_only_stations,
    "wmo_id_counts": jobs.wmo_counts,
    "stations_missing_wmo": jobs.missing_wmo,
    "orphan_observations": jobs.orphans,
    "station_coverage_check": jobs.coverage_check,
    "daily_validation": jobs.validated_daily,
    "observation_count_year": jobs.counts_2010_2017,
    "observation_count_years": jobs.count_2010_to_2015,
    "observation_count_all": jobs.count_all,
    "core_observation_counts": jobs.core_counts,
    "unpaired_observations": jobs.unpaired_days,
    "unpaired_network_stations": jobs.unpaired_network,
    "unpaired_counts_by_network": jobs.unpaired_by_network,
    "daily_sample": jobs.first_readings,
    "inventory_from_daily": jobs.inventory_rebuilt,
    "station_year_coverage": jobs.year_coverage,
    "approx_reporting_stations": jobs.reporting_stations,
    "inventory_mismatch": jobs.inventory_disagreements,
    "flagged_reading_share": jobs.quality_flag_share,
    "duplicate_station_ids": jobs.repeated_station_ids,
    "element_value_ranges": jobs.implausible_values,
    "station_elevation_check": jobs.unknown_elevations,
    "station_gap_years": jobs.record_gaps,
    "late_reading_share": jobs.late_share,
    "active_stations_boundary": jobs.active_boundary,
    "active_stations_span": jobs.active_span,
    "network_station_counts": jobs.network_counts,
    "multi_network_stations": jobs.multi_network,
    "stations_per_country": jobs.per_country,
    "stations_per_state": jobs.per_state,
    "southern_station_count": jobs.southern_count,
    "territory_stations": jobs.territories,
    "station_pair_distances": jobs.pair_distances,
    "closest_station_pairs": jobs.ranked_pairs,
    "nearest_station": jobs.nearest_neighbours,
    "country_temperatures": jobs.exported_country_temperatures,
    "yearly_mean_temperature": jobs.yearly_temperature,
    "yearly_mean_temperature_by_element": jobs.yearly_temperature_by_element,
    "station_temperature_series": jobs.temperature_series,
    "daily_mean_temperature": jobs.daily_temperature,
    "country_yearly_temperature": jobs.all_country_temperature,
    "precipitation_by_country_year": jobs.exported_country_year,
    "wettest_country_year": jobs.wettest,
    "total_precipitation_by_country": jobs.country_totals,
    "describe_country_year_precipitation": jobs.describe_country_year,
    "precipitation_distribution_summary": jobs.country_year_summary,
    "precipitation_histogram": jobs.country_year_histogram,
    "precipitation_outlier_fence": jobs.country_year_fence,
    "trim_precipitation_outliers": jobs.trimmed_country_year,
    "trim_precipitation_fixed_upper": jobs.trimmed_at_fixed_upper,
    "trimmed_distribution_summary": jobs.trimmed_summary,
    "trimmed_precipitation_histogram": jobs.trimmed_histogram,
    "trimmed_country_precipitation": jobs.trimmed_country_means,
    "country_map_values": jobs.trimmed_map,
    "total_precipitation_map_values": jobs.totals_map,
    "top_countries": jobs.wettest_on_map,
    "approx_raw_precipitation_quartiles": jobs.raw_precipitation_quartiles,
    "export_row_counts": jobs.export_line_counts,
    "reload_export": jobs.reloaded_country_year,
    "station_days": climate_jobs.stored_station_days,
    "monthly_station_climate": climate_jobs.monthly_climate,
    "station_normals": climate_jobs.climate_normals,
    "country_temperature_anomalies": climate_jobs.country_anomalies,
    "global_temperature_anomalies": climate_jobs.world_anomalies,
    "climate_zones": climate_jobs.koeppen_groups,
    "precipitation_grid": climate_jobs.gridded_precipitation,
    "station_records": climate_jobs.records,
    "longest_dry_spells": climate_jobs.dry_spells,
    "heat_waves": climate_jobs.warm_spells,
    "climate_extremes": climate_jobs.yearly_extremes,
    "rainfall_return_levels": climate_jobs.return_levels,
    "neighbour_temperature_bias": climate_jobs.neighbour_bias,
    "station_breaks": climate_jobs.temperature_breaks,
    "estimate_missing_maxima": climate_jobs.estimated_maxima,
    "export_results": jobs.exported_results,
}
