"""Station days and what is derived from them, on small made-up tables with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationkit.operators import normals
from stationkit.sources.daily import DAILY_SCHEMA

A, B = "AAZ00000001", "BBZ00000002"


def day(text):
    return dt.date.fromisoformat(text)


def readings(spark, rows):
    """Readings from (station, date text, element, value, quality flag, file year)."""
    full = [(s, d, e, v, None, q, "S", None, f"{y}.csv.gz") for s, d, e, v, q, y in rows]
    return spark.createDataFrame(full, DAILY_SCHEMA)


REVISED = [
    (A, "20100101", "TMAX", 100.0, None, 2010), (A, "20100101", "TMAX", 140.0, "X", 2011),  # the revision is flagged
    (A, "20100101", "PRCP", 5.0, None, 2010), (A, "20100101", "PRCP", 7.0, None, 2012),  # the revision replaces
    (A, "20100102", "TMIN", 10.0, None, 2010), (A, "20100102", "TMIN", 10.0, None, 2010),  # an exact repeat counts once
    (A, "20100102", "TMIN", 40.0, " ", 2010), (A, "20100102", "TMIN", -9999.0, None, 2010),  # two usable values
    (A, "20100103", "TMAX", float("nan"), None, 2010), (A, "20100230", "TMAX", 10.0, None, 2010), (A, "20100104", "TAVG", 10.0, None, 2010),
    (B, "20100101", "SNOW", 0.0, None, 2010), (B, "20100101", "SNWD", None, None, 2010),
]


def test_country_trend_is_a_straight_line(spark):
    rows = [(f"AAZ0000000{n}", y, 1, a) for n in (1, 2) for y, a in ((2000, 1.0), (2001, 3.0), (2003, 4.0))] + [(B, 2005, 2, 6.5)]
    anomalies = spark.createDataFrame(rows, "station_id string, year int, month int, anomaly double")
    got = {(r.country_code, r.year): r for r in normals.country_temperature_anomalies(anomalies).collect()}
    # Slope over (2000, 1), (2001, 3), (2003, 4): 13 / 14.
    slope = 13 / 14
    mid = (2000 + 2001 + 2003) / 3
    for year, anomaly in ((2000, 1.0), (2001, 3.0), (2003, 4.0)):
        assert got["AA", year].anomaly == anomaly and got["AA", year].n_stations == 2
        assert math.isclose(got["AA", year].trend, 8 / 3 + slope * (year - mid), abs_tol=1e-9)
    assert got["BB", 2005].trend == got["BB", 2005].anomaly == 6.5


PLACES = [("P1", 0.0, 179.9), ("P2", 0.0, -179.9), ("P3", 89.9, 0.0), ("P4", 89.9, 180.0), ("P5", 0.0, 178.0), ("P6", 10.0, 10.0),
          ("P6", 0.3, 179.9), ("P7", None, 1.0), ("P8", 10.0, 10.0), (None, 0.0, 179.9)]
SCHEMA = "station_id string, latitude double, longitude double"


def kilometres(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def plain_neighbours(places, radius):
    known = [p for p in places if None not in p]
    return {(a[0], b[0]) for a in known for b in known if a[0] != b[0] and kilometres(a, b) <= radius}


def test_world_mean_weighs_cells_by_area(spark):
    stations = spark.createDataFrame([(A, 2.0, 180.0), (A, 1.0, -180.0), (B, 90.0, 0.0), ("C", 91.0, 0.0)], SCHEMA)
    anomalies = spark.createDataFrame([(A, 2000, 1, 2.0), (B, 2000, 1, 8.0), ("C", 2000, 1, 99.0)], "station_id string, year int, month int, anomaly double")
    grid = normals.anomaly_grid(anomalies, stations)
    assert {(r.cell_lat, r.cell_lon) for r in grid.collect()} == {(0, -180), (85, 0)}
    low, high = math.cos(math.radians(2.5)), math.cos(math.radians(87.5))
    row = normals.global_temperature_anomalies(grid).first()
    assert row.n_cells == 2 and row.anomaly_south is None
    assert math.isclose(row.anomaly_global, (2 * low + 8 * high) / (low + high)) and math.isclose(row.anomaly_north, row.anomaly_global)
