"""Structured Streaming jobs over a folder of arriving year files."""

from stationkit.streaming.jobs import (
    batch_rows,
    country_year_precipitation,
    element_counts,
    ingest_daily_files,
    run_country_year_precipitation,
    run_element_counts,
    run_unpaired_days,
    unpaired_days,
)

__all__ = [
    "batch_rows",
    "country_year_precipitation",
    "element_counts",
    "ingest_daily_files",
    "run_country_year_precipitation",
    "run_element_counts",
    "run_unpaired_days",
    "unpaired_days",
]
