"""Splitting the hotel feed into located, repairable and dropped rows.

The two filters are disjoint but not exhaustive: a row with no id and a
missing coordinate is neither located nor repairable, and the job drops it
(``unrepairable`` keeps those rows for review). NaN is not null, so a row
holding NaN counts as located.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash


def located(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Rows with both coordinates present, whatever their id."""
    return df.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())


def repairable(
    df: DataFrame, id_col: str = "id", lat: str = "latitude", lng: str = "longitude"
) -> DataFrame:
    """Rows with an id and at least one missing coordinate."""
    return df.where(F.col(id_col).isNotNull() & (F.col(lat).isNull() | F.col(lng).isNull()))


def unrepairable(
    df: DataFrame, id_col: str = "id", lat: str = "latitude", lng: str = "longitude"
) -> DataFrame:
    """Rows the job drops: no id and at least one missing coordinate."""
    return df.where(F.col(id_col).isNull() & (F.col(lat).isNull() | F.col(lng).isNull()))


def with_cell(
    df: DataFrame,
    lat: str = "latitude",
    lng: str = "longitude",
    precision: int = 4,
    out: str = "geohash",
) -> DataFrame:
    """Adds the geohash cell of each row's point; null in, null out."""
    return df.withColumn(out, geohash(lat, lng, precision))


def apply_coordinates(
    df: DataFrame,
    found_lat: str = "lat",
    found_lng: str = "lng",
    lat: str = "latitude",
    lng: str = "longitude",
) -> DataFrame:
    """Overwrites both coordinates with the looked-up ones and drops those columns.

    Both are replaced even when only one was missing, so a failed lookup
    erases a coordinate that was present. Values are cast to the input
    columns' types, so a later union keeps float coordinates.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {
            lat: F.col(found_lat).cast(types[lat]),
            lng: F.col(found_lng).cast(types[lng]),
        }
    ).drop(found_lat, found_lng)
