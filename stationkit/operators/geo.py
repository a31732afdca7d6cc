"""Distances between stations.

Two jobs: every pair of one country's stations (the output is all pairs,
so the work is spread over blocks of the pair space), and each station's
nearest neighbour in its country, found with a multi-resolution grid on
the unit sphere so no country is ever paired with itself in full.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.functions.columns import country_of, haversine_km, unit_vector
from stationkit.operators.ranking import global_row_number

PAIR_COLUMNS = ["station_id1", "lat1", "lon1", "name1",
                "station_id2", "lat2", "lon2", "name2", "distance"]


#: Tasks that build station pairs, at most; a task may hold several blocks.
MAX_PAIR_TASKS = 2000


def station_pair_distances(stations: DataFrame, country: str = "NZ", min_km: float = 1.0,
                           block_rows: int = 2048) -> DataFrame:
    """Each unordered pair of one country's stations farther apart than ``min_km``.

    Pairs have ``station_id1 < station_id2``, so each appears once and
    equally distant pairs are all kept. Stations are hashed into blocks of
    about ``block_rows`` and every block pair is its own join key, so pair
    generation spreads over many tasks instead of one.
    """
    if len(country) != 2:
        raise ValueError("country must be a two-character code")
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    pts = (stations.where(F.col("station_id").startswith(country))
           .select("station_id", "latitude", "longitude", "name"))
    n = pts.count()
    blocks = max(1, math.ceil(n / block_rows))
    block = F.pmod(F.xxhash64("station_id"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # A left row of block b meets a right row of block c under key (b, c) only.
    left = pts.select(F.col("station_id").alias("station_id1"), F.col("latitude").alias("lat1"),
                      F.col("longitude").alias("lon1"), F.col("name").alias("name1"),
                      block.alias("_bl"), every.alias("_br"))
    right = pts.select(F.col("station_id").alias("station_id2"), F.col("latitude").alias("lat2"),
                       F.col("longitude").alias("lon2"), F.col("name").alias("name2"),
                       every.alias("_bl"), block.alias("_br"))
    # Spark may broadcast the right side, so the left one is dealt out by block pair.
    left = left.repartition(min(blocks * blocks, MAX_PAIR_TASKS), "_bl", "_br")
    pairs = (left.join(right, ["_bl", "_br"])
             .where(F.col("station_id1") < F.col("station_id2"))
             .withColumn("distance", haversine_km("lat1", "lon1", "lat2", "lon2")))
    return pairs.where(F.col("distance") > F.lit(float(min_km))).select(*PAIR_COLUMNS)


def closest_station_pairs(pairs: DataFrame, k: int | None = None) -> DataFrame:
    """Pairs ranked nearest first (then by the two ids), with a 1-based ``rank``.

    With ``k`` only the ``k`` nearest pairs are kept, as a top-k.
    """
    order = [F.asc_nulls_last("distance"), F.asc("station_id1"), F.asc("station_id2")]
    if k is not None:
        if k < 0:
            raise ValueError("k must not be negative")
        top = pairs.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return global_row_number(pairs, order, "rank").select(*PAIR_COLUMNS, "rank")


def _cell_sizes(base_cell: float, growth: int) -> list[float]:
    sizes = [base_cell]
    while sizes[-1] < 2.0:
        sizes.append(min(sizes[-1] * growth, 2.0))
    return sizes


def nearest_station(stations: DataFrame, base_cell: float = 2.0 ** -13,
                    growth: int = 8) -> DataFrame:
    """For every station, the nearest other station of its country.

    Exact, without comparing every pair of a country. Points go on the unit
    sphere and into cubic grid cells of several sizes, from ``base_cell``
    (about 800 m) growing by ``growth`` up to the width of the sphere. A
    location compared with the locations of its own and the 26 surrounding
    cells finds every location within one cell width (as a chord), so a best
    candidate within one cell width is final.

    One counting pass gives each location the finest cell size whose
    neighbourhood holds another location. Each round then probes every
    unresolved location at its own size in one join. A location whose best
    candidate lies farther than a cell width moves straight to the first
    size that covers that distance, where it is sure to resolve; one with no
    candidate moves up one size. At the largest size every location of a
    country is a neighbour, so the rounds end.

    Identical coordinates are merged into one location that remembers its
    two smallest station ids, so stacked stations never multiply the work.
    Ties are broken by the smaller id; a station with several locations
    takes the least distance over them.
    """
    if not 0 < base_cell <= 2 or growth < 2:
        raise ValueError("need 0 < base_cell <= 2 and growth >= 2")
    sizes = _cell_sizes(base_cell, growth)
    top = len(sizes) - 1
    size_of = F.array(*[F.lit(float(v)) for v in sizes])

    def cell(c, level):
        return F.floor(F.col(c) / F.element_at(size_of, level + 1)).cast("long")

    pts = (stations.where(F.col("station_id").isNotNull() & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull())
           .select("station_id", country_of("station_id").alias("country"),
                   F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
           .distinct())
    where = ["country", "lat", "lon"]
    first = pts.groupBy(*where).agg(F.min("station_id").alias("id_a"))
    second = (pts.join(first, where).where(F.col("station_id") != F.col("id_a"))
              .groupBy(*where).agg(F.min("station_id").alias("id_b")))
    x, y, z = unit_vector("lat", "lon")
    locs = (first.join(second, where, "left")
            .select(*where, "id_a", "id_b", x.alias("x"), y.alias("y"), z.alias("z"))
            .checkpoint(eager=True))
    every_level = F.explode(F.sequence(F.lit(0), F.lit(top)))
    offsets = F.sequence(F.lit(-1), F.lit(1))

    def neighbourhood(df):
        # Each row once per surrounding cell at its own level.
        return (df.withColumn("cx", F.explode(F.transform(offsets, lambda d: cell("x", F.col("level")) + d)))
                .withColumn("cy", F.explode(F.transform(offsets, lambda d: cell("y", F.col("level")) + d)))
                .withColumn("cz", F.explode(F.transform(offsets, lambda d: cell("z", F.col("level")) + d))))

    # Locations per cell at every size, and per location the finest size whose
    # neighbourhood holds a second location (or its own place holds a second id).
    cell_counts = (locs.select("country", every_level.alias("level"), "x", "y", "z")
                   .select("country", "level", cell("x", F.col("level")).alias("cx"),
                           cell("y", F.col("level")).alias("cy"), cell("z", F.col("level")).alias("cz"))
                   .groupBy("country", "level", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n")))
    near = (neighbourhood(locs.select(*where, "x", "y", "z", every_level.alias("level")))
            .join(cell_counts, ["country", "level", "cx", "cy", "cz"])
            .groupBy(*where, "level").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= 2)
            .groupBy(*where).agg(F.min("level").alias("start")))
    stacked = F.col("id_b").isNotNull()
    start = F.when(stacked, F.lit(0)).otherwise(F.coalesce(F.col("start"), F.lit(top)))
    location = ["station_id", *where, "x", "y", "z"]
    pending = (pts.join(locs, where).join(near, where, "left")
               .select(*location, start.alias("level"))
               .checkpoint(eager=True))

    cand = locs.select("country", every_level.alias("level"), F.col("lat").alias("c_lat"),
                       F.col("lon").alias("c_lon"), "id_a", "id_b", F.col("x").alias("c_x"),
                       F.col("y").alias("c_y"), F.col("z").alias("c_z"))
    cand = cand.select("*", cell("c_x", F.col("level")).alias("cx"),
                       cell("c_y", F.col("level")).alias("cy"), cell("c_z", F.col("level")).alias("cz"))
    other = F.when(F.col("id_a") != F.col("station_id"), F.col("id_a")).otherwise(F.col("id_b"))
    chord = F.sqrt((F.col("x") - F.col("c_x")) * (F.col("x") - F.col("c_x"))
                   + (F.col("y") - F.col("c_y")) * (F.col("y") - F.col("c_y"))
                   + (F.col("z") - F.col("c_z")) * (F.col("z") - F.col("c_z")))
    found = []
    while True:
        best = (neighbourhood(pending)
                .join(cand, ["country", "level", "cx", "cy", "cz"])
                .select("station_id", "lat", "lon", other.alias("nearest_id"),
                        haversine_km("lat", "lon", "c_lat", "c_lon").alias("distance"),
                        chord.alias("chord"))
                .where(F.col("nearest_id").isNotNull())
                .groupBy("station_id", "lat", "lon")
                .agg(F.min(F.struct("distance", "nearest_id")).alias("best"),
                     F.min("chord").alias("chord")))
        rnd = pending.join(best, ["station_id", "lat", "lon"], "left").checkpoint(eager=True)
        width = F.element_at(size_of, F.col("level") + 1)
        resolved = F.coalesce(F.col("best").isNotNull()
                              & ((F.col("level") == top) | (F.col("chord") <= width)), F.lit(False))
        found.append(rnd.where(resolved).select(
            "station_id", F.col("best.distance").alias("distance"),
            F.col("best.nearest_id").alias("nearest_id")))
        # The first size at least as wide as the best chord so far; one up if none.
        covering = F.aggregate(size_of, F.lit(0),
                               lambda acc, v: acc + F.when(v < F.col("chord"), 1).otherwise(0))
        nxt = F.when(F.col("best").isNull(), F.col("level") + 1).otherwise(
            F.greatest(F.col("level") + 1, covering))
        pending = (rnd.where(~resolved & (F.col("level") < top))
                   .select(*location, F.least(nxt, F.lit(top)).alias("level")))
        if pending.isEmpty():
            break

    allfound = found[0]
    for f in found[1:]:
        allfound = allfound.unionByName(f)
    return (allfound.groupBy("station_id")
            .agg(F.min(F.struct("distance", "nearest_id")).alias("best"))
            .select("station_id", F.col("best.nearest_id").alias("nearest_id"),
                    F.col("best.distance").alias("distance")))
