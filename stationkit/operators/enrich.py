"""Station enrichment: geography, element counts and year spans.

The enriched station table is the dimension most analyses join to: one row
per station line with its country and state names, how many distinct core
and other elements it records, and the years its inventory spans. It is
built from the metadata tables only and stays small, so it can be stored
once and broadcast into jobs over the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.functions.columns import CORE_ELEMENTS, country_of
from stationkit.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast

STATION_COLUMNS = [
    "station_id", "latitude", "longitude", "elevation", "state_code", "name",
    "gsn_flag", "hcn_crn_flag", "wmo_id",
]
GEOGRAPHY_COLUMNS = STATION_COLUMNS + ["country_code", "country_name", "state_name"]
COUNT_COLUMNS = ["core_elem_count", "other_elem_count", "all_elem_count"]
ENRICHED_COLUMNS = GEOGRAPHY_COLUMNS + COUNT_COLUMNS + ["first_year", "last_year"]


def _core_list(core: Sequence[str]) -> list[str]:
    out = list(dict.fromkeys(core))
    if not out:
        raise ValueError("core must name at least one element")
    return out


def with_geography(stations: DataFrame, countries: DataFrame, states: DataFrame) -> DataFrame:
    """Every station with ``country_code``, ``country_name`` and ``state_name``.

    The country code is the id's first two characters. State names are
    matched for stations of any country. Missing matches give NULL names;
    no station is dropped.
    """
    geo = stations.select(*STATION_COLUMNS).withColumn("country_code", country_of("station_id"))
    names = countries.select("country_code", "country_name").where(F.col("country_code").isNotNull())
    st = states.select("state_code", "state_name").where(F.col("state_code").isNotNull())
    return (geo.join(names, "country_code", "left")
               .join(st, "state_code", "left")
               .select(*GEOGRAPHY_COLUMNS))


def with_country_states(stations: DataFrame, states: DataFrame, country: str = "US",
                        keep_others: bool = False) -> DataFrame:
    """One country's stations with their state names.

    Stations are picked by the id prefix, so the filter reaches the scan.
    With ``keep_others`` every station is kept and only the country's
    stations are given a state name; the others get NULL.
    """
    if len(country) != 2:
        raise ValueError("country must be a two-character code")
    in_country = F.col("station_id").startswith(country)
    st = states.select("state_code", "state_name").where(F.col("state_code").isNotNull())
    if not keep_others:
        picked = (stations.select(*STATION_COLUMNS).where(in_country)
                  .withColumn("country_code", F.lit(country)))
        return picked.join(st, "state_code", "left").select(*STATION_COLUMNS, "country_code", "state_name")
    allst = stations.select(*STATION_COLUMNS).withColumn("country_code", country_of("station_id"))
    cond = (allst["state_code"] == st["state_code"]) & allst["station_id"].startswith(country)
    return (allst.join(st, cond, "left")
            .select(*[allst[c] for c in STATION_COLUMNS], allst["country_code"], st["state_name"]))


def _station_element_pairs(inventory: DataFrame) -> DataFrame:
    # One row per distinct (station, element), NULL element included, with the
    # year span of those rows. Grouping on the pair first turns the several
    # distinct counts that follow into plain counts, with no Expand.
    return (inventory.groupBy("station_id", "element")
            .agg(F.min("first_year").alias("first_year"),
                 F.max("last_year").alias("last_year")))


def _element_counts(pairs: DataFrame, core: Sequence[str]) -> list:
    is_core = F.col("element").isin(_core_list(core))
    return [
        F.count(F.when(is_core, F.lit(1))).alias("core_elem_count"),
        F.count(F.when(F.col("element").isNotNull() & ~is_core, F.lit(1))).alias("other_elem_count"),
        F.count("element").alias("all_elem_count"),
    ]


def station_element_counts(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Distinct core, other and all elements per station.

    NULL elements count nowhere, so core plus other equals all; a station
    whose rows all lack an element has three zeros.
    """
    pairs = _station_element_pairs(inventory)
    return pairs.groupBy("station_id").agg(*_element_counts(pairs, core))


def station_activity(inventory: DataFrame) -> DataFrame:
    """First and last year per station over rows that name an element."""
    return (inventory.where(F.col("element").isNotNull())
            .groupBy("station_id")
            .agg(F.min("first_year").alias("first_year"),
                 F.max("last_year").alias("last_year")))


def core_element_coverage(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Inventory rows per core element; absent elements do not appear."""
    return (inventory.where(F.col("element").isin(_core_list(core)))
            .groupBy("element")
            .agg(F.count(F.lit(1)).alias("n_stations")))


def stations_with_all_core(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Stations whose inventory lists every core element."""
    wanted = _core_list(core)
    return (station_element_counts(inventory, wanted)
            .where(F.col("core_elem_count") == len(wanted))
            .select("station_id", "core_elem_count"))


def station_summary(inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Element counts and year span per station in one pass over the inventory."""
    pairs = _station_element_pairs(inventory)
    named = F.col("element").isNotNull()
    return pairs.groupBy("station_id").agg(
        *_element_counts(pairs, core),
        F.min(F.when(named, F.col("first_year"))).alias("first_year"),
        F.max(F.when(named, F.col("last_year"))).alias("last_year"),
    )


def enrich_stations(stations: DataFrame, countries: DataFrame, states: DataFrame,
                    inventory: DataFrame, core: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """The enriched station table: one row per station line, 17 columns.

    Counts are 0 for a station with no inventory; its years stay NULL.
    """
    geo = with_geography(stations, countries, states)
    summary = station_summary(inventory, core).where(F.col("station_id").isNotNull())
    joined = geo.join(summary, "station_id", "left")
    return joined.select(
        *GEOGRAPHY_COLUMNS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        "first_year", "last_year",
    )


def enrich_daily(readings: DataFrame, enriched: DataFrame,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every reading with all enriched station attributes.

    A reading of an unknown station is kept once with NULL attributes. The
    station table is broadcast when its size is proven small, so the
    readings are joined where they are read, without a shuffle.
    """
    dim = enriched.where(F.col("station_id").isNotNull())
    attrs = [c for c in enriched.columns if c != "station_id"]
    return (readings.join(bounded_broadcast(dim, max_broadcast_rows), "station_id", "left")
            .select(*readings.columns, *attrs))


def single_element_stations(enriched: DataFrame, inventory: DataFrame,
                            element: str = "PRCP") -> DataFrame:
    """Stations that record exactly one element, and that element is ``element``."""
    listed = inventory.where(F.col("element") == element).select("station_id")
    return (enriched.where(F.col("all_elem_count") == 1)
            .join(listed, "station_id", "left_semi")
            .withColumn("element", F.lit(element)))
