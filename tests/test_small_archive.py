"""Jobs over a small archive written by hand, with the expected rows and stored files."""

import datetime as dt

import pytest

from stationkit.plans.catalog import JOBS
from stationkit.sources.daily import DAILY_SCHEMA
from stationkit.sources.export import OUTPUT_DIR_CONF

NZ, US, LOST = "NZ000000001", "US000000001", "XX000000009"
STATIONS = [f"{NZ} {-40.0:8.4f} {170.0:9.4f} {10.0:6.1f}    {'NORTH':<30} GSN     93000",
            f"{US} {40.0:8.4f} {-100.0:9.4f} {5.0:6.1f} AB {'PLAIN':<30} GSN HCN      "]
INVENTORY = [(NZ, "TMAX", 2010, 2012), (NZ, "PRCP", 2009, 2011),
             *[(US, e, 2010, 2010) for e in ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")]]
DAILY = [(NZ, "20100101", "TMAX", 200.0, 2010), (NZ, "20100101", "TMIN", 100.0, 2010), (NZ, "20100101", "PRCP", 5.0, 2010),
         (US, "20100101", "PRCP", 30.0, 2010), (US, "20100102", "PRCP", 50.0, 2010), (NZ, "20110101", "TMAX", 220.0, 2011),
         (NZ, "20101231", "TMIN", 90.0, 2011), (US, "20110101", "PRCP", None, 2011), (LOST, "20111301", "PRCP", 7.0, 2011),
         (US, "20160101", "PRCP", 1.0, 2016)]
NEW_YEAR, NEXT_YEAR, LAST_DAY = dt.date(2010, 1, 1), dt.date(2011, 1, 1), dt.date(2010, 12, 31)

EXPECTED = {
    "table_shapes": [("countries", 2, 2), ("states", 1, 2), ("stations", 2, 9), ("inventory", 7, 6)],
    "station_activity": [(NZ, 2009, 2012), (US, 2010, 2010)],
    "core_element_coverage": [("PRCP", 2), ("SNOW", 1), ("SNWD", 1), ("TMAX", 2), ("TMIN", 1)],
    "inventory_from_daily": [(NZ, "TMAX", 2010, 2011, 2), (NZ, "TMIN", 2010, 2010, 2), (NZ, "PRCP", 2010, 2010, 1),
                             (US, "PRCP", 2010, 2016, 4), (LOST, "PRCP", None, None, 1)],
    "country_yearly_temperature": [("NZ", 2010, "TMAX", 1, 200.0), ("NZ", 2010, "TMIN", 2, 95.0), ("NZ", 2011, "TMAX", 1, 220.0)],
    "daily_mean_temperature": [(NEW_YEAR, "TMAX", 200.0), (NEW_YEAR, "TMIN", 100.0), (NEXT_YEAR, "TMAX", 220.0),
                               (LAST_DAY, "TMIN", 90.0)],
    "station_temperature_series": [(NZ, "NORTH", "TMAX", NEW_YEAR, 200.0), (NZ, "NORTH", "TMAX", NEXT_YEAR, 220.0),
                                   (NZ, "NORTH", "TMIN", NEW_YEAR, 100.0), (NZ, "NORTH", "TMIN", LAST_DAY, 90.0)],
    "wettest_country_year": [(2010, "United States", "US", 40.0)],
    "core_observation_counts": [("TMAX", 2), ("TMIN", 2), ("PRCP", 6)],
    "observation_count_all": [(10,)],
    "observation_count_years": [(9,)],
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("archive"))
    lines = {"country_lines": ["NZ New Zealand", "US United States"], "state_lines": ["AB Alpha"], "station_lines": STATIONS,
             "inventory_lines": [f"{i} {0.0:8.4f} {0.0:9.4f} {e} {a} {b}" for i, e, a, b in INVENTORY]}
    for table, rows in lines.items():
        spark.createDataFrame([(r,) for r in rows], "line string").write.parquet(f"{out}/{table}.parquet")
    daily = [(i, d, e, v, None, None, "S", None, f"{y}.csv.gz") for i, d, e, v, y in DAILY]
    spark.createDataFrame(daily, DAILY_SCHEMA).write.parquet(f"{out}/daily.parquet")
    return out


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, archive, name):
    assert sorted(map(tuple, JOBS[name](spark, archive).collect()), key=str) == sorted(EXPECTED[name], key=str)


@pytest.mark.parametrize(("name", "station"), [("stations_missing_wmo", US), ("stations_with_all_core", US),
                                               ("multi_network_stations", US)])
def test_stations_found(spark, archive, name, station):
    assert [r.station_id for r in JOBS[name](spark, archive).collect()] == [station]


def test_results_are_stored_where_the_user_says(spark, archive, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, f"{scratch}/results")
    try:
        for name in ("enrich_stations", "daily_validation", "precipitation_by_country_year"):
            JOBS[name](spark, archive)
        with pytest.raises(Exception, match="(?i)exists"):
            JOBS["precipitation_by_country_year"](spark, archive)
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)

    def lines(name):
        return [r[0] for r in spark.read.text(f"{scratch}/results/{name}").collect()]

    assert [line[:11] for line in lines("enriched_stations_csv")] == [NZ, US]
    assert lines("country_year_precipitation") == ["2010,United States,US,40.0", ",,,7.0", "2010,New Zealand,NZ,5.0",
                                                   "2016,United States,US,1.0", "2011,United States,US,"]
    checked = spark.read.parquet(f"{scratch}/results/validated_readings")
    rejected = checked.where("status = 'rejected'").select("station_id", "date_text", "reasons").collect()
    assert sorted(map(tuple, rejected)) == [(US, "20110101", ["null_value"]), (LOST, "20111301", ["unknown_station", "bad_date"])]
    assert checked.where("status = 'accepted'").count() == 8
