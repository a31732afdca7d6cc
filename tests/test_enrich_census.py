"""Enrichment and census on hand-made station tables."""

from stationkit.operators import census, enrich

STATION_SCHEMA = ("station_id string, latitude double, longitude double, elevation double, "
                  "state_code string, name string, gsn_flag string, hcn_crn_flag string, wmo_id string")


def stations(spark, rows):
    full = [(sid, lat, 0.0, 1.0, st, f"site {sid}", gsn, hcn, None) for sid, lat, st, gsn, hcn in rows]
    return spark.createDataFrame(full, STATION_SCHEMA)


def fixtures(spark):
    st = stations(spark, [
        ("USZ00000001", 40.0, "AB", "GSN", "HCN"),
        ("CAZ00000002", 50.0, "AB", None, None),   # a listed state outside the US
        ("XXZ00000003", -10.0, None, "GSN", None),  # a prefix with no country row
        ("NZZ00000004", 0.0, None, None, "CRN"),
    ])
    countries = spark.createDataFrame([("US", "United States"), ("CA", "Canada"),
                                       ("NZ", "New Zealand"), ("ZZ", "Empty Land")],
                                      "country_code string, country_name string")
    states = spark.createDataFrame([("AB", "Alpha"), ("CD", "Empty State")],
                                   "state_code string, state_name string")
    inventory = spark.createDataFrame([
        ("USZ00000001", None, None, "PRCP", 1990, 2017),
        ("USZ00000001", None, None, "PRCP", 1980, 2000),   # repeated element
        ("USZ00000001", None, None, "TMAX", 1995, 2010),
        ("USZ00000001", None, None, "WT01", 2001, 2002),
        ("USZ00000001", None, None, None, 1900, 2030),     # blank element counts nowhere
        ("CAZ00000002", None, None, "PRCP", 2000, 2017),
        ("NZZ00000004", None, None, None, 1950, 1960),
    ], "station_id string, latitude double, longitude double, element string, "
       "first_year int, last_year int")
    return st, countries, states, inventory


def test_enriched_keeps_every_station_with_zero_counts(spark):
    st, countries, states, inv = fixtures(spark)
    rows = {r.station_id: r for r in enrich.enrich_stations(st, countries, states, inv).collect()}
    assert len(rows) == 4
    us = rows["USZ00000001"]
    assert (us.core_elem_count, us.other_elem_count, us.all_elem_count) == (2, 1, 3)
    assert (us.first_year, us.last_year) == (1980, 2017)
    xx = rows["XXZ00000003"]
    assert (xx.core_elem_count, xx.all_elem_count, xx.first_year, xx.country_name) == (0, 0, None, None)
    nz = rows["NZZ00000004"]
    assert (nz.all_elem_count, nz.first_year) == (0, None)
    assert rows["CAZ00000002"].state_name == "Alpha"  # states match in any country


def test_country_states_keeps_only_that_country(spark):
    st, _, states, _ = fixtures(spark)
    out = enrich.with_country_states(st, states, "US").collect()
    assert [(r.station_id, r.country_code, r.state_name) for r in out] == [("USZ00000001", "US", "Alpha")]


def test_station_element_counts_with_only_null_elements(spark):
    _, _, _, inv = fixtures(spark)
    rows = {r.station_id: r for r in enrich.station_element_counts(inv).collect()}
    assert tuple(rows["NZZ00000004"])[1:] == (0, 0, 0)


def test_single_element_stations(spark):
    st, countries, states, inv = fixtures(spark)
    e = enrich.enrich_stations(st, countries, states, inv)
    out = enrich.single_element_stations(e, inv, "PRCP").collect()
    assert [(r.station_id, r.element) for r in out] == [("CAZ00000002", "PRCP")]


def test_active_modes_differ_for_a_middle_year(spark):
    st, countries, states, inv = fixtures(spark)
    e = enrich.enrich_stations(st, countries, states, inv)
    boundary = {r.station_id for r in census.active_stations(e, 2000, "boundary").collect()}
    span = {r.station_id for r in census.active_stations(e, 2000, "span").collect()}
    assert boundary == {"CAZ00000002"}
    assert span == {"USZ00000001", "CAZ00000002"}


def test_counts_per_country_and_state_show_zero(spark):
    st, countries, states, inv = fixtures(spark)
    e = enrich.enrich_stations(st, countries, states, inv)
    per_country = {r.country_code: r.num_stations for r in census.stations_per_country(e, countries).collect()}
    assert per_country == {"US": 1, "CA": 1, "NZ": 1, "ZZ": 0}
    per_state = {r.state_code: r.num_stations for r in census.stations_per_state(st, states).collect()}
    assert per_state == {"AB": 2, "CD": 0}


def test_network_counts_include_no_flag(spark):
    st, *_ = fixtures(spark)
    got = {(r.flag_column, r.flag): r.n_stations for r in census.network_station_counts(st).collect()}
    assert got == {("gsn_flag", "GSN"): 2, ("gsn_flag", None): 2,
                   ("hcn_crn_flag", "HCN"): 1, ("hcn_crn_flag", "CRN"): 1, ("hcn_crn_flag", None): 2}


def test_southern_count_is_strict(spark):
    st, *_ = fixtures(spark)
    assert census.southern_station_count(st).first().n_stations == 1


def test_territories_by_name(spark):
    st, _, states, inv = fixtures(spark)
    countries = spark.createDataFrame([("US", "United States"), ("CA", "Isles [United States]")],
                                      "country_code string, country_name string")
    e = enrich.enrich_stations(st, countries, states, inv)
    assert [r.station_id for r in census.territory_stations(e).collect()] == ["CAZ00000002"]


def test_country_states_can_keep_other_countries(spark):
    st, _, states, _ = fixtures(spark)
    out = {r.station_id: r.state_name
           for r in enrich.with_country_states(st, states, "US", keep_others=True).collect()}
    assert out == {"USZ00000001": "Alpha", "CAZ00000002": None, "XXZ00000003": None,
                   "NZZ00000004": None}
