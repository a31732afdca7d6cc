"""Analyses over the archive tables: each is a function from DataFrames to a DataFrame."""

from stationkit.operators import (
    census, climate, enrich, geo, joins, missing_maxima, normals, quality, stats)

__all__ = ["census", "climate", "enrich", "geo", "joins", "missing_maxima", "normals", "quality",
           "stats"]
