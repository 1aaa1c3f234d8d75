"""Venue search addresses and coordinate lookup against a gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.fold import ascii_fold
from pitchside.operators.fixtures import current_fixtures
from pitchside.sources.tables import read_table

VENUE_KEYS = ["fixture_venue_id", "fixture_venue_name", "fixture_venue_city", "league_country"]


def venue_addresses(current: DataFrame) -> DataFrame:
    """Distinct named venues with folded 'name, city' and 'city, country' addresses."""
    venues = current.where(F.col("fixture_venue_id").isNotNull()
                           & F.col("fixture_venue_name").isNotNull()
                           & F.col("fixture_venue_city").isNotNull()).select(*VENUE_KEYS).distinct()
    return venues.select(
        *VENUE_KEYS,
        ascii_fold(F.concat_ws(", ", "fixture_venue_name", "fixture_venue_city")).alias("addr_name_city"),
        ascii_fold(F.concat(F.col("fixture_venue_city"), F.lit(", "), F.col("league_country")))
        .alias("addr_city_country"))


def venue_addresses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct named venues with ASCII-folded addresses for coordinate lookup."""
    return venue_addresses(current_fixtures(read_table(spark, base_dir, "fixtures")))


def pending_venues(current: DataFrame, coordinates: DataFrame | None = None) -> DataFrame:
    """Distinct named venues of the current fixture rows with no stored coordinates.

    Stored coordinates are matched on the venue id alone, so a venue with a
    null id never matches and stays pending.
    """
    venues = current.where(F.col("fixture_venue_name").isNotNull()).select(*VENUE_KEYS).distinct()
    if coordinates is None:
        return venues
    return venues.join(coordinates.select("fixture_venue_id").distinct(), "fixture_venue_id",
                       "left_anti")


def resolve_coordinates(venues: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates for each venue: try 'name, city', then the name alone, then
    'city, country'; the first hit wins and ``matched_on`` says which.

    ``gazetteer`` has ``addr, latitude, longitude`` with one row per address
    (duplicates are dropped). Each attempt is an equi-join on the folded text,
    whatever its case.
    """
    gz = gazetteer.withColumn("addr", F.lower("addr")).dropDuplicates(["addr"]).select(
        "addr", F.struct("latitude", "longitude").alias("coord"))
    with_name = venues.withColumn("addr_name", ascii_fold(F.col("fixture_venue_name")))
    out = with_name
    for key, tag in (("addr_name_city", "name_city"), ("addr_name", "name"),
                     ("addr_city_country", "city_country")):
        look = gz.select(F.col("addr").alias(f"_a_{tag}"), F.col("coord").alias(f"_c_{tag}"))
        out = out.join(look, F.lower(key) == F.col(f"_a_{tag}"), "left")
    coord = F.coalesce(F.col("_c_name_city"), F.col("_c_name"), F.col("_c_city_country"))
    matched = (F.when(F.col("_c_name_city").isNotNull(), "name_city")
               .when(F.col("_c_name").isNotNull(), "name")
               .when(F.col("_c_city_country").isNotNull(), "city_country"))
    return out.select(*VENUE_KEYS, "addr_name_city", "addr_city_country",
                      coord["latitude"].alias("latitude"), coord["longitude"].alias("longitude"),
                      matched.alias("matched_on"))


def gazetteer(places: DataFrame) -> DataFrame:
    """One row for each folded address of ``places`` (place_id, address, latitude, longitude) with known coordinates.

    Of places that share an address the one with the smallest id counts.
    """
    known = places.where(F.col("address").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return known.groupBy(F.lower(ascii_fold(F.col("address"))).alias("addr")).agg(
        F.min_by(F.struct("latitude", "longitude"), "place_id").alias("at")).select("addr", "at.*")


def venue_coordinates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venues with their coordinates from the stored gazetteer."""
    venues = venue_addresses(current_fixtures(read_table(spark, base_dir, "fixtures")))
    return resolve_coordinates(venues, gazetteer(read_table(spark, base_dir, "place_coordinates")))
