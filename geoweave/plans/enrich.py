"""The hotel enrichment plan: locate, repair, tag, and join to daily cell weather.

::

    hotels ─┬─ located ─────────────────────────────── cell ─┐
            └─ repairable ─ key ─ lookup ─ apply ───── cell ─┴─ union ─┐
                                                                       join by cell ─ drop cell
    weather ─ cell ─ daily average per cell ───────────────────────────┘
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash
from geoweave.operators.cells import daily_cell_average, join_by_cell, join_by_cell_and_day
from geoweave.operators.geocode import (
    Resolver,
    lookup_coordinates,
    lookup_key,
    resolve_queries,
    with_country_name,
    with_lookup_key,
)
from geoweave.operators.hotels import apply_coordinates, located, repairable, with_cell
from geoweave.schema import HOTEL_COLUMNS


def hotels_located(hotels: DataFrame, precision: int = 4) -> DataFrame:
    """Rows that already have both coordinates, tagged with their cell."""
    return with_cell(located(hotels.select(*HOTEL_COLUMNS)), precision=precision)


def repair_lookups(
    hotels: DataFrame,
    gazetteer: DataFrame,
    countries: DataFrame,
    **join_options,
) -> DataFrame:
    """Repairable rows with their lookup key and first candidate (``query, lat, lng``)."""
    keyed = with_lookup_key(repairable(hotels.select(*HOTEL_COLUMNS)), countries)
    return lookup_coordinates(keyed, gazetteer, **join_options)


def resolved_gazetteer(
    hotels: DataFrame,
    countries: DataFrame,
    resolver_factory: Callable[[], Resolver],
    parallelism: int = 8,
    timeout: float = 5.0,
) -> DataFrame:
    """Resolve the repairable rows' keys through an external geocoder, as a gazetteer.

    Each distinct key is resolved once and the answers are stored before
    use; keys without an answer are left out, so they miss in the lookup.
    ``parallelism`` caps the calls at once and ``timeout`` the seconds of each.
    """
    keys = with_lookup_key(repairable(hotels.select(*HOTEL_COLUMNS)), countries)
    answers = resolve_queries(keys, resolver_factory, parallelism=parallelism, timeout=timeout)
    return answers.selectExpr("query", "1 AS result_rank", "lat", "lng").where(
        "lat IS NOT NULL AND lng IS NOT NULL"
    )


def hotels_repaired(
    hotels: DataFrame,
    gazetteer: DataFrame | None,
    countries: DataFrame,
    resolver_factory: Callable[[], Resolver] | None = None,
    precision: int = 4,
    parallelism: int = 8,
    timeout: float = 5.0,
    **join_options,
) -> DataFrame:
    """Repairable rows geocoded from their key and tagged with the new cell.

    Coordinates come from ``gazetteer`` or, with ``resolver_factory``, from
    an external geocoder whose answers become the gazetteer. A failed lookup
    keeps the row with null coordinates and a null cell.
    """
    if resolver_factory is not None:
        gazetteer = resolved_gazetteer(hotels, countries, resolver_factory, parallelism, timeout)
    if gazetteer is None:
        raise ValueError("give a gazetteer or a resolver factory")
    found = repair_lookups(hotels, gazetteer, countries, **join_options)
    fixed = apply_coordinates(found.drop("query"))
    return with_cell(fixed, precision=precision)


def hotels_union(
    hotels: DataFrame,
    gazetteer: DataFrame | None,
    countries: DataFrame,
    resolver_factory: Callable[[], Resolver] | None = None,
    precision: int = 4,
    parallelism: int = 8,
    timeout: float = 5.0,
    **join_options,
) -> DataFrame:
    """Located rows and repaired rows as one bag; duplicates stay.

    One pass over the hotels: only repairable rows get a lookup key, the
    lookup leaves the others untouched (a null key never matches), and each
    row then keeps or replaces its coordinates. Rows with no id and a
    missing coordinate are dropped.
    """
    if resolver_factory is not None:
        gazetteer = resolved_gazetteer(hotels, countries, resolver_factory, parallelism, timeout)
    if gazetteer is None:
        raise ValueError("give a gazetteer or a resolver factory")
    lat, lng = F.col("latitude"), F.col("longitude")
    has_both = lat.isNotNull() & lng.isNotNull()
    fixable = F.col("id").isNotNull() & ~has_both
    named = with_country_name(
        hotels.select(*HOTEL_COLUMNS).where(has_both | fixable), countries, out="_country_name"
    )
    keyed = named.withColumn(
        "query", F.when(~has_both, lookup_key("_country_name", "city", "address"))
    ).withColumn("_fix", ~has_both).drop("_country_name")
    found = lookup_coordinates(keyed, gazetteer, **join_options)
    types = dict(hotels.dtypes)
    placed = found.select(
        "id", "name", "country", "city", "address",
        F.when(F.col("_fix"), F.col("lat").cast(types["latitude"])).otherwise(lat).alias("latitude"),
        F.when(F.col("_fix"), F.col("lng").cast(types["longitude"])).otherwise(lng).alias("longitude"),
    )
    return placed.withColumn("geohash", geohash("latitude", "longitude", precision))


def hotel_weather(
    hotels: DataFrame,
    weather: DataFrame,
    gazetteer: DataFrame | None,
    countries: DataFrame,
    keep_cell: bool = False,
    resolver_factory: Callable[[], Resolver] | None = None,
    parallelism: int = 8,
    timeout: float = 5.0,
    by_day: bool = False,
    **join_options,
) -> DataFrame:
    """Hotel rows left-joined to the daily averages of their cell.

    Each hotel row yields one row per day with readings in its cell, or one
    row with null date and temperatures. With ``by_day`` they are dealt out by day, to
    be written to a table that is partitioned by day; the cell is dropped then.
    """
    union = hotels_union(
        hotels, gazetteer, countries, resolver_factory, parallelism=parallelism, timeout=timeout, **join_options
    )
    if by_day:
        return join_by_cell_and_day(union, daily_cell_average(weather), **join_options)
    return join_by_cell(union, daily_cell_average(weather), keep_cell=keep_cell, **join_options)
