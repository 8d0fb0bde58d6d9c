"""Compare weather stations with their neighbours, to tell their errors from real weather.

A station is a (lat, lng) pair with a cell. Its value for a day is the mean of its
valid °C readings, so one that delivers many readings a day weighs no more than others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash
from geoweave.schema import DATE_COLUMNS
from geoweave.storage import store

STATION = ["lat", "lng", "geohash"]


def station_days(weather: DataFrame) -> DataFrame:
    """(lat, lng, year, month, day, value, geohash): each station's value for each day it reports.

    The value is null if no reading of the day has a valid temperature.
    """
    valid = F.when(~F.isnan("avg_tmpr_c"), F.col("avg_tmpr_c"))
    return (
        weather.groupBy("lat", "lng", *DATE_COLUMNS).agg(F.avg(valid).alias("value"))
        .withColumn("geohash", geohash("lat", "lng", 4))
        .where(F.col("geohash").isNotNull())
    )


def with_difference(values: DataFrame) -> DataFrame:
    """``station_days`` with ``difference``: the value minus the mean of the other stations' in the cell that day.

    It is null where the station or all others have no value.
    """
    cell_day = Window.partitionBy("geohash", *DATE_COLUMNS)
    others = F.count("value").over(cell_day) - 1
    rest = F.sum("value").over(cell_day) - F.col("value")
    return values.withColumn("difference", F.when(others > 0, F.col("value") - F.try_divide(rest, others)))


def station_shifts(weather: DataFrame, least_days: int = 20, least_part: int = 5) -> DataFrame:
    """The day on which each station's differences from its neighbours changed most, as after a move.

    Every cut of a station's differences into an earlier and a later part of at least
    ``least_part`` days is considered. The best one takes most off the squared deviations
    from the mean, if each part has a mean of its own; of equally good ones the first.
    Stations with fewer than ``least_days`` differences are left out.

    ``days`` counts the differences, ``shift_day`` begins the later part, and
    ``before_c`` and ``after_c`` are the parts' means.
    """
    found = with_difference(station_days(weather)).where(F.col("difference").isNotNull())
    found = found.select(*STATION, F.make_date(*DATE_COLUMNS).alias("shift_day"), "difference")
    station = Window.partitionBy(*STATION)
    # Differences less the station's first, so that sums stay exact for a station that is far off.
    level = F.first("difference").over(station.orderBy("shift_day"))
    earlier = station.orderBy("shift_day").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        found.withColumn("_level", level)
        .withColumn("_over", F.col("difference") - F.col("_level"))
        .select(
            *STATION, "shift_day", "_level",
            F.count("_over").over(earlier).alias("_n"),
            F.sum("_over").over(earlier).alias("_sum"),
            F.count("_over").over(station).alias("days"),
            F.sum("_over").over(station).alias("_total"),
        )
        .where((F.col("days") >= least_days) & (F.col("_n") >= least_part) & (F.col("days") - F.col("_n") >= least_part))
    )
    before, left = F.col("_sum") / F.col("_n"), F.col("days") - F.col("_n")
    after = (F.col("_total") - F.col("_sum")) / left
    gain = F.col("_n") * left / F.col("days") * (after - before) * (after - before)
    best = (
        cuts.withColumn("before_c", before + F.col("_level"))
        .withColumn("after_c", after + F.col("_level"))
        .withColumn("_gain", gain)
        .withColumn("_best", F.max("_gain").over(station))
        .where(F.col("_gain") >= F.col("_best") - 1e-9)
    )
    first = F.min(F.struct("shift_day", "before_c", "after_c")).alias("_cut")
    return best.groupBy(*STATION, "days").agg(first).select(*STATION, "days", "_cut.*")


def fit_errors(station: np.ndarray, day: np.ndarray, value: np.ndarray, tolerance: float = 1e-11) -> np.ndarray:
    """The error of each station, if a value is the day's temperature plus the station's error.

    Numbers in ``station`` and ``day`` count from 0. Errors and temperatures have the least
    sum of squared deviations. Errors of stations that are linked by common days sum to 0.

    The days' temperatures are eliminated, and conjugate gradients find the errors. As these
    start from 0, they never leave the sums at 0.
    """
    days = np.bincount(day)

    def deviations(values: np.ndarray) -> np.ndarray:
        return np.bincount(station, values - (np.bincount(day, values) / days)[day])

    errors = np.zeros(station.max() + 1)
    left = deviations(value - value.mean())
    step, size = left, left @ left
    enough = tolerance**2 * max(1.0, size)
    for _ in range(20 * len(errors) + 20):
        if size <= enough:
            break
        seen = deviations(step[station])
        along = size / (step @ seen)
        errors, left = errors + along * step, left - along * seen
        size, before = left @ left, size
        step = left + size / before * step
    return errors


def station_errors(values: DataFrame) -> DataFrame:
    """(lat, lng, error_c): how much each station of ``station_days`` reads above the true temperature.

    A task takes all values of a cell: one for each day and station, however many
    readings there are. A cell is some 20 by 40 km, which bounds its stations.
    """

    def fit(cell: pd.DataFrame) -> pd.DataFrame:
        station, places = pd.factorize(pd.MultiIndex.from_frame(cell[["lat", "lng"]]))
        day, _ = pd.factorize(pd.MultiIndex.from_frame(cell[DATE_COLUMNS]))
        found = pd.DataFrame(list(places), columns=["lat", "lng"])
        return found.assign(error_c=fit_errors(station, day, cell["value"].to_numpy()))

    known = values.where(F.col("value").isNotNull())
    return known.groupBy("geohash").applyInPandas(fit, "lat double, lng double, error_c double")


def adjusted_daily_average(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each cell's daily temperature without its stations' errors, and the stored table of these errors.

    So a cell's temperature doesn't depend on which of its stations reported.
    ``stations`` counts those with a value that day.
    """
    values = store(station_days(weather), "station-days")
    errors = store(station_errors(values), "station-errors")
    adjusted = F.avg(F.col("value") - F.col("error_c")).alias("adjusted_c")
    days = values.where(F.col("value").isNotNull()).join(errors, ["lat", "lng"])
    return days.groupBy(*DATE_COLUMNS, "geohash").agg(F.count(F.lit(1)).alias("stations"), adjusted), errors
