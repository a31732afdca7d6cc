"""Properties that must hold on any archive, checked on the small and odd ones."""

import pytest
from pyspark.sql import functions as F

from stationkit.functions.columns import haversine_km
from stationkit.operators import enrich, geo, quality, stats
from stationkit.plans import jobs
from stationkit.sources.tables import Archive

ARCHIVES = ["sf0.001", "odd"]


@pytest.mark.parametrize("archive", ARCHIVES)
def test_enriched_has_one_row_per_station_line(spark, data_root, archive):
    a = Archive(spark, f"{data_root}/{archive}")
    assert a.enriched.count() == a.stations.count()


@pytest.mark.parametrize("archive", ARCHIVES)
def test_core_plus_other_is_all(spark, data_root, archive):
    counts = enrich.station_element_counts(Archive(spark, f"{data_root}/{archive}").inventory)
    bad = counts.where(F.col("core_elem_count") + F.col("other_elem_count") != F.col("all_elem_count"))
    assert bad.count() == 0


@pytest.mark.parametrize("archive", ARCHIVES)
def test_orphans_empty_exactly_when_covered(spark, data_root, archive):
    a = Archive(spark, f"{data_root}/{archive}")
    orphans = quality.orphan_observations(a.daily, a.stations).count()
    check = quality.station_coverage_check(a.daily, a.stations).first()
    assert (orphans == 0) == check.is_subset


@pytest.mark.parametrize("archive", ARCHIVES)
def test_histogram_counts_every_value(spark, data_root, archive):
    pcy = jobs.country_year_means(spark, f"{data_root}/{archive}")
    n = pcy.where(F.col("avg_prcp").isNotNull()).count()
    for bins in (1, 15, 20):
        assert stats.histogram(pcy, "avg_prcp", bins).agg(F.sum("n")).first()[0] == n


def test_distance_is_symmetric(spark, data_root):
    # Each pair measured the other way round, from the second station to the first.
    st = Archive(spark, f"{data_root}/sf0.01").stations
    flipped = st.select("station_id", "latitude", "longitude", "name")
    pairs = geo.station_pair_distances(st, "NZ", 0.0).collect()
    back = {(r.a, r.b): r.d for r in flipped.alias("x").join(flipped.alias("y"), F.col("x.station_id") > F.col("y.station_id"))
            .where(F.col("x.station_id").startswith("NZ") & F.col("y.station_id").startswith("NZ"))
            .select(F.col("y.station_id").alias("a"), F.col("x.station_id").alias("b"),
                    haversine_km("x.latitude", "x.longitude", "y.latitude", "y.longitude").alias("d"))
            .collect()}
    for r in pairs:
        assert back[(r.station_id1, r.station_id2)] == pytest.approx(r.distance, abs=1e-9)
