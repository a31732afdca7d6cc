"""Readers and writers: fixed-width metadata, daily readings, CSV exports."""

from stationkit.sources.daily import (
    DAILY_COLUMNS,
    DAILY_CSV_SCHEMA,
    READING_COLUMNS,
    file_year_of,
    read_daily_csv,
    read_readings,
    select_file_years,
    to_readings,
    write_readings,
    year_file_name,
)
from stationkit.sources.export import (
    export_and_count,
    new_output_dir,
    read_export,
    rows_per_file,
    shared_dir,
    write_csv,
)
from stationkit.sources.fixed_width import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    LAYOUTS,
    STATE_LAYOUT,
    STATION_LAYOUT,
    Field,
    parse_countries,
    parse_fixed_width,
    parse_inventory,
    parse_states,
    parse_stations,
    read_fixed_width,
    render_fixed_width,
)
from stationkit.sources.tables import Archive

__all__ = [
    "Archive",
    "COUNTRY_LAYOUT",
    "DAILY_COLUMNS",
    "DAILY_CSV_SCHEMA",
    "Field",
    "INVENTORY_LAYOUT",
    "LAYOUTS",
    "READING_COLUMNS",
    "STATE_LAYOUT",
    "STATION_LAYOUT",
    "export_and_count",
    "file_year_of",
    "new_output_dir",
    "parse_countries",
    "parse_fixed_width",
    "parse_inventory",
    "parse_states",
    "parse_stations",
    "read_daily_csv",
    "read_export",
    "read_fixed_width",
    "read_readings",
    "render_fixed_width",
    "rows_per_file",
    "select_file_years",
    "shared_dir",
    "to_readings",
    "write_csv",
    "write_readings",
    "year_file_name",
]
