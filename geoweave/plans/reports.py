"""Reports over the hotels, the lookups and the enriched output.

Tables keyed by a precision-4 cell have at most 32**4 + 1 rows (every
possible cell and null), so they are broadcast without a size check.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.geohash import (
    geohash,
    geohash_bounds,
    geohash_code,
    geohash_from_code,
    geohash_neighbours,
)
from geoweave.operators.cells import daily_cell_average, join_by_cell_and_day
from geoweave.operators.geocode import lookup_coordinates, lookup_key, with_country_name, with_lookup_key
from geoweave.operators.hotels import located, repairable
from geoweave.operators.joins import left_join_by_key
from geoweave.operators.nearest import day_bits, distance_km, has_day, nearest_by_days, numbered_days
from geoweave.operators.stations import STATION, station_days, with_difference
from geoweave.schema import DATE_COLUMNS, HOTEL_COLUMNS
from geoweave.sources.parquet import date_condition
from geoweave.storage import materialise

MEASURES = ["avgTempF", "avgTempC"]


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def repair_keys(hotels: DataFrame, countries: DataFrame) -> DataFrame:
    """Repairable rows with their lookup key."""
    return with_lookup_key(repairable(hotels.select(*HOTEL_COLUMNS)), countries)


def distinct_lookup_keys(hotels: DataFrame, countries: DataFrame) -> DataFrame:
    """Each key the repair step must resolve, with the rows and distinct ids needing it."""
    return repair_keys(hotels, countries).groupBy("query").agg(
        F.count(F.lit(1)).alias("hotel_rows"), F.count_distinct("id").alias("distinct_ids")
    )


def lookup_misses(hotels: DataFrame, gazetteer: DataFrame, countries: DataFrame) -> DataFrame:
    """Keys with no candidate at all in the gazetteer (the null key included)."""
    needed = repair_keys(hotels, countries).groupBy("query").agg(
        F.count(F.lit(1)).alias("hotel_rows")
    )
    known = gazetteer.select("query").distinct()
    return needed.join(known, "query", "left_anti")


def reading_cells(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Distinct non-null cells holding at least one reading (at most 32**precision rows)."""
    codes = (
        weather.select(geohash_code("lat", "lng", precision).alias("_code"))
        .where(F.col("_code").isNotNull())
        .distinct()
    )
    return codes.select(geohash_from_code("_code", precision).alias("geohash"))


def hotels_without_weather(union: DataFrame, weather: DataFrame) -> DataFrame:
    """Hotel rows whose cell is null or has no reading on any day."""
    return union.join(F.broadcast(reading_cells(weather)), "geohash", "left_anti").select(
        *union.columns
    )


def cell_counts(union: DataFrame, daily: DataFrame) -> DataFrame:
    """Per hotel cell: rows, distinct ids and days with readings (0 if none)."""
    hotels = union.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("hotel_rows"), F.count_distinct("id").alias("distinct_ids")
    )
    days = (
        daily.where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("weather_days"))
    )
    return hotels.join(F.broadcast(days), "geohash", "left").select(
        "geohash",
        "hotel_rows",
        "distinct_ids",
        F.coalesce(F.col("weather_days"), F.lit(0)).cast("long").alias("weather_days"),
    )


def skew_report(counts: DataFrame, top: int = 20) -> DataFrame:
    """Cells ranked by the joined rows they produce, with their share of all joined rows.

    The joined row count follows from the cell counts (each hotel row gives
    max(1, days) rows), so the join itself is not run.
    """
    total = counts.agg(
        F.sum(F.col("hotel_rows") * F.greatest(F.col("weather_days"), F.lit(1))).alias("_total")
    )
    ranked = (
        counts.where(F.col("geohash").isNotNull() & (F.col("weather_days") > 0))
        .select("geohash", (F.col("hotel_rows") * F.col("weather_days")).alias("output_rows"))
        .orderBy(F.col("output_rows").desc(), F.col("geohash").asc())
        .limit(top)
    )
    window = Window.orderBy(F.col("output_rows").desc(), F.col("geohash").asc())
    return ranked.select(
        F.row_number().over(window).cast("int").alias("rank"),
        "geohash",
        F.col("output_rows").cast("long").alias("output_rows"),
        (F.col("output_rows") / total.scalar()).alias("share"),
    )


def id_conflicts(hotels: DataFrame) -> DataFrame:
    """Ids delivered more than once, with the number of distinct versions.

    Versions compare all seven columns, null equal to null and NaN to NaN.
    """
    row = F.struct(*HOTEL_COLUMNS)
    return (
        hotels.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("versions"))
        .where(F.col("rows") > 1)
    )


def hottest_days(union: DataFrame, daily: DataFrame, top: int = 3) -> DataFrame:
    """Per hotel id, its ``top`` hottest days by average °F, ties by earlier date.

    Computed without fanning hotels out to days: every hotel in a cell sees
    the same days, so the best ``top`` days of each cell are ranked first
    (a cell has at most one row per day), and an id only competes the best
    days of its cells. Any of an id's overall top days is among the top
    days of a cell holding it, so the result equals ranking all its joined
    rows.
    """
    by_cell = Window.partitionBy("geohash").orderBy(
        F.col("avgTempF").desc(), F.col("year"), F.col("month"), F.col("day")
    )
    best_per_cell = (
        daily.where(F.col("geohash").isNotNull() & _valid("avgTempF"))
        .withColumn("_r", F.row_number().over(by_cell))
        .where(F.col("_r") <= top)
        .select("geohash", *DATE_COLUMNS, "avgTempF")
    )
    id_cells = (
        union.where(F.col("id").isNotNull() & F.col("geohash").isNotNull())
        .select("id", "geohash")
        .distinct()
    )
    candidates = (
        left_join_by_key(id_cells, best_per_cell, "geohash")
        .where(F.col("year").isNotNull())
        .select("id", *DATE_COLUMNS, "avgTempF")
        .distinct()
    )
    by_id = Window.partitionBy("id").orderBy(
        F.col("avgTempF").desc(), F.col("year"), F.col("month"), F.col("day")
    )
    return (
        candidates.withColumn("rank", F.row_number().over(by_id).cast("int"))
        .where(F.col("rank") <= top)
        .select("id", "rank", *DATE_COLUMNS, "avgTempF")
    )


def country_daily_temperature(union: DataFrame, daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean °C per country name and day over dated hotel rows, each row weighing once.

    Hotel rows are first counted per (country name, cell); those counts
    weight the cell's daily means, which equals averaging the joined hotel
    rows without producing them.
    """
    per_country_value = union.where(F.col("geohash").isNotNull()).groupBy("country", "geohash").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_name = (
        with_country_name(per_country_value, countries)
        .groupBy("country_name", "geohash")
        .agg(F.sum("_n").alias("_n"))
    )
    right = daily.where(F.col("geohash").isNotNull()).select("geohash", *DATE_COLUMNS, "avgTempC")
    dated = left_join_by_key(per_name, right, "geohash").where(F.col("year").isNotNull())
    has_c = F.col("avgTempC").isNotNull()
    weight = F.sum(F.when(has_c, F.col("_n")))
    return dated.groupBy("country_name", *DATE_COLUMNS).agg(
        F.sum("_n").alias("hotel_rows"),
        (F.sum(F.when(has_c, F.col("_n") * F.col("avgTempC"))) / weight).alias("avgTempC"),
    )


def period_temperature(union: DataFrame, daily: DataFrame) -> DataFrame:
    """Per hotel id: output rows, days with weather, mean °C and hottest °F.

    Uses per-cell summaries (days, °C sum and count, hottest °F, the set of
    days) weighted by the id's hotel rows in each cell, so hotels are never
    fanned out to days. A cell's day set is bounded by the calendar.
    """
    day_key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    cells = (
        daily.where(F.col("geohash").isNotNull())
        .groupBy("geohash")
        .agg(
            F.count(F.lit(1)).alias("_days"),
            F.sum("avgTempC").alias("_sum_c"),
            F.count("avgTempC").alias("_cnt_c"),
            F.max(F.when(_valid("avgTempF"), F.col("avgTempF"))).alias("_max_f"),
            F.collect_set(day_key).alias("_dates"),
        )
    )
    id_cells = (
        union.where(F.col("id").isNotNull())
        .groupBy("id", "geohash")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = left_join_by_key(id_cells, cells, "geohash")
    n = F.col("_n")
    den = F.sum(n * F.coalesce(F.col("_cnt_c"), F.lit(0)))
    return joined.groupBy("id").agg(
        F.sum(n * F.greatest(F.coalesce(F.col("_days"), F.lit(0)), F.lit(1))).alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_dates")))).cast("long").alias("weather_days"),
        F.when(den > 0, F.sum(F.when(F.col("_cnt_c") > 0, n * F.col("_sum_c"))) / den).alias("mean_tmpr_c"),
        F.max("_max_f").alias("max_tmpr_f"),
    )


def repair_summary(hotels: DataFrame, gazetteer: DataFrame, countries: DataFrame) -> DataFrame:
    """One row: input, located, repaired, unresolved, dropped and null-cell rows.

    One pass over the hotels: each row is classified, only repairable rows
    get a lookup key, and all counts come from a single aggregation.
    """
    lat, lng = F.col("latitude"), F.col("longitude")
    has_both = lat.isNotNull() & lng.isNotNull()
    fixable = F.col("id").isNotNull() & ~has_both
    named = with_country_name(hotels.select(*HOTEL_COLUMNS), countries, out="_country_name")
    keyed = named.select(
        "latitude",
        "longitude",
        has_both.alias("_located"),
        fixable.alias("_fixable"),
        F.when(fixable, lookup_key("_country_name", "city", "address")).alias("query"),
    )
    found = lookup_coordinates(keyed, gazetteer)
    new_lat = F.col("lat").cast("float")
    new_lng = F.col("lng").cast("float")
    cell = F.when(F.col("_located"), geohash("latitude", "longitude")).when(
        F.col("_fixable"), geohash(new_lat, new_lng)
    )

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    located, repaired = F.col("_located"), F.col("_fixable")
    return found.agg(
        F.count(F.lit(1)).alias("input_rows"),
        count_if(located).alias("located_rows"),
        count_if(repaired).alias("repaired_rows"),
        count_if(repaired & (new_lat.isNull() | new_lng.isNull())).alias("unresolved_rows"),
        count_if(~located & ~repaired).alias("dropped_rows"),
        count_if((located | repaired) & cell.isNull()).alias("null_cell_rows"),
    )


def averages_for_hotel_cells(daily: DataFrame, union: DataFrame) -> DataFrame:
    """Daily cell averages restricted to cells holding at least one hotel row."""
    cells = union.select("geohash").where(F.col("geohash").isNotNull()).distinct()
    return daily.join(F.broadcast(cells), "geohash", "left_semi").select(*daily.columns)


def missing_weather_estimate(union: DataFrame, weather: DataFrame, nearby_days: int = 3) -> DataFrame:
    """Estimated daily temperatures for hotel rows whose own cell has no readings.

    For each such hotel row (with a cell), each day with readings anywhere, and
    °F and °C each on its own, the first of these that has a value:

    * source 4: the mean of that day's averages in the neighbouring precision-4
      cells, each weighted by the inverse squared distance from the hotel to the
      cell's centre;
    * 3: the mean of that day's readings in the enclosing precision-3 cell;
    * 2: the same in the enclosing precision-2 cell;
    * 0: the estimate of the nearest day, at most ``nearby_days`` away, the
      earlier one of two; their values are not mixed.

    ``source_precision_f`` and ``source_precision_c`` name the sources, and
    ``source_precision`` the finer of the two. ``cells_used`` is the number of
    neighbour cells with readings. Null and NaN readings are skipped. Days
    without any estimate give no row; a hotel row without an estimate on any day
    keeps one row with nulls.
    """
    measures = {"f": "avg_tmpr_f", "c": "avg_tmpr_c"}
    sums = []
    for m, column in measures.items():
        valid = F.when(~F.isnan(column), F.col(column))
        sums += [F.sum(valid).alias(f"sum_{m}"), F.count(valid).alias(f"n_{m}")]
    cells = materialise(
        weather.select(*DATE_COLUMNS, *measures.values(), geohash("lat", "lng", 4).alias("_cell"))
        .where(F.col("_cell").isNotNull())
        .groupBy("_cell", *DATE_COLUMNS)
        .agg(*sums)
    )
    # Daily averages of all three cell sizes, from one pass over the readings. The length of a
    # cell's name tells its size.
    sizes = F.explode(F.array(*[F.substring("_cell", 1, p) for p in (4, 3, 2)]))
    averages = (
        cells.select(sizes.alias("_cell"), *DATE_COLUMNS, *[f"{s}_{m}" for m in measures for s in ("sum", "n")])
        .groupBy("_cell", *DATE_COLUMNS)
        .agg(*[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(m) for m in measures])
    )
    missing = materialise(
        hotels_without_weather(union, weather)
        .where(F.col("geohash").isNotNull())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    around = F.concat(
        geohash_neighbours("geohash", 4), F.array(F.substring("geohash", 1, 3), F.substring("geohash", 1, 2))
    )
    sought = missing.select("_row", "latitude", "longitude", F.explode(around).alias("_cell"))
    box = geohash_bounds("_cell", 4)
    d_lat = box["centre_lat"] - F.col("latitude")
    # The shorter way around the globe.
    d_lng = F.pmod(box["centre_lng"] - F.col("longitude") + 180, F.lit(360.0)) - 180
    d_lng = d_lng * F.cos(F.radians(F.col("latitude")))
    size = F.length("_cell")
    weight = F.when(size == 4, 1.0 / F.greatest(d_lat * d_lat + d_lng * d_lng, F.lit(1e-12))).otherwise(1.0)
    found = left_join_by_key(sought, averages, "_cell").where(F.col("year").isNotNull()).withColumn("_w", weight)

    def mean(m: str, precision: int) -> F.Column:
        used = F.when((size == precision) & F.col(m).isNotNull(), F.col("_w"))
        return F.try_divide(F.sum(used * F.col(m)), F.sum(used)).alias(f"{m}{precision}")

    day = F.make_date(*DATE_COLUMNS)
    direct = found.groupBy("_row", *DATE_COLUMNS).agg(
        *[mean(m, p) for m in measures for p in (4, 3, 2)],
        F.count(F.when(size == 4, 1)).alias("cells_used"),
    )
    # Every day that is near one with an estimate; the days of a calendar are few.
    calendar = cells.select(*DATE_COLUMNS).distinct().select(day.alias("_day"))
    near = direct.select("_row", F.explode(F.sequence(F.date_sub(day, nearby_days), F.date_add(day, nearby_days))).alias("_day"))
    days = near.distinct().join(F.broadcast(calendar), "_day", "left_semi")
    own = direct.withColumn("_day", day).drop(*DATE_COLUMNS)
    number = F.datediff("_day", F.lit("1970-01-01"))
    earlier = Window.partitionBy("_row").orderBy(number).rangeBetween(-nearby_days, -1)
    later = Window.partitionBy("_row").orderBy(number).rangeBetween(1, nearby_days)
    estimated = days.join(own, ["_row", "_day"], "left")
    for m in measures:
        value = F.coalesce(*[F.col(f"{m}{p}") for p in (4, 3, 2)])
        known = F.when(value.isNotNull(), F.struct(number.alias("at"), value.alias("value")))
        before, after = F.last(known, ignorenulls=True).over(earlier), F.first(known, ignorenulls=True).over(later)
        estimated = estimated.withColumns({f"_before_{m}": before, f"_after_{m}": after, f"_own_{m}": value})
    picked = estimated.select("_row", "_day", F.coalesce("cells_used", F.lit(0)).alias("cells_used"), *[
        column
        for m in measures
        for before, after in [(F.col(f"_before_{m}"), F.col(f"_after_{m}"))]
        for nearest in [F.when(before.isNull() | (after.at - number < number - before.at), after).otherwise(before)]
        for column in (
            F.coalesce(f"_own_{m}", nearest.value).alias(f"est_{m}"),
            F.coalesce(
                *[F.when(F.col(f"{m}{p}").isNotNull(), p) for p in (4, 3, 2)], F.when(nearest.isNotNull(), 0)
            ).alias(f"source_precision_{m}"),
        )
    ]).where(F.col("est_f").isNotNull() | F.col("est_c").isNotNull())
    return missing.join(picked, "_row", "left").select(
        *union.columns,
        *[part("_day").alias(c) for part, c in zip((F.year, F.month, F.day), DATE_COLUMNS, strict=True)],
        F.col("est_f").alias("est_avgTempF"),
        F.col("est_c").alias("est_avgTempC"),
        F.greatest("source_precision_f", "source_precision_c").alias("source_precision"),
        "cells_used",
        "source_precision_f",
        "source_precision_c",
    )


def enriched_for_dates(
    union: DataFrame, weather: DataFrame, dates, **join_options
) -> DataFrame:
    """Enriched hotel-day rows of the given days only.

    The readings are filtered to those days before averaging, so only their
    data is read and aggregated.
    """
    daily = daily_cell_average(weather.where(date_condition(dates=dates)))
    joined = join_by_cell_and_day(union, daily.where(F.col("geohash").isNotNull()), **join_options)
    return joined.where(F.col("year").isNotNull())


def _grouped_runs(runs: DataFrame) -> DataFrame:
    """Rows and lowest temperatures of both runs, per hotel row and day."""
    sides = ("before", "after")
    counts = [F.count(F.when(F.col("_run") == s, 1)).alias(f"rows_{s}") for s in sides]
    values = [F.min(F.when(F.col("_run") == s, F.col(m))).alias(f"{m}_{s}") for m in MEASURES for s in sides]
    return runs.groupBy(*HOTEL_COLUMNS, *DATE_COLUMNS).agg(*counts, *values)


def _cell_days(runs: DataFrame) -> DataFrame:
    """What each run has on each day in each cell.

    ``_first`` marks the cell's first day in the run. ``_plain`` tells that the day has the
    same hotel rows as that one, and one pair of temperatures for all of them. Hotel
    rows are compared by their number and the sums of both halves of their hashes.
    """
    # Hashing skips nulls, so their places are hashed too.
    code = F.xxhash64(*[F.isnull(c) for c in HOTEL_COLUMNS], *HOTEL_COLUMNS)
    found = runs.withColumn("_hash", code).groupBy("_run", "_cell", *DATE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.shiftright("_hash", 32)).alias("_high"),
        F.sum(F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("_low"),
        *[f(m).alias(f"_{name}_{m}") for m in MEASURES for name, f in (("min", F.min), ("max", F.max), ("n", F.count))],
    )
    in_turn = Window.partitionBy("_run", "_cell").orderBy(*DATE_COLUMNS)
    hotels = F.struct("_n", "_high", "_low")
    plain = hotels == F.first(hotels).over(in_turn)
    for m in MEASURES:
        plain = plain & F.col(f"_min_{m}").eqNullSafe(F.col(f"_max_{m}")) & F.col(f"_n_{m}").isin(F.lit(0), F.col("_n"))
    return found.select(
        "_run", "_cell", *DATE_COLUMNS, *[F.col(f"_min_{m}").alias(m) for m in MEASURES],
        (F.row_number().over(in_turn) == 1).alias("_first"), plain.alias("_plain"),
    )


def _of_days(runs: DataFrame, days: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``runs`` whose ``keys`` are in ``days``; null equals null."""
    days = days.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return runs.join(days, reduce(and_, same), "left_semi")


def output_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two outputs of the enrichment job.

    One row per hotel row and day (the seven hotel columns with year, month and
    day; null equals null and NaN equals NaN) whose number of rows or temperatures
    differ. ``change`` is ``added``, ``removed`` or ``changed``. Temperatures at most
    1e-9 apart are equal.

    The hotels of a cell share its days and temperatures. So each hotel row is compared
    once, each cell's days are compared once, and only then do hotels get a row a day.
    Days on which an output has other hotels than on the cell's first day, or several
    temperatures in a cell, are compared row by row.
    """
    keys = [*HOTEL_COLUMNS, *DATE_COLUMNS]
    sides = ("before", "after")
    # Rows outside any cell count as one more cell.
    cell = F.coalesce(geohash_code("latitude", "longitude", 4), F.lit(-1)).alias("_cell")
    runs = before.select(*keys, *MEASURES, cell, F.lit("before").alias("_run")).unionByName(
        after.select(*keys, *MEASURES, cell, F.lit("after").alias("_run"))
    )
    found = materialise(_cell_days(runs))
    # A day for each cell and run, so always small enough to broadcast.
    first = F.broadcast(found.where("_first"))
    hotels = _of_days(runs, first, ["_run", "_cell", *DATE_COLUMNS]).groupBy("_cell", *HOTEL_COLUMNS).agg(
        *[F.count(F.when(F.col("_run") == s, 1)).alias(f"_hotels_{s}") for s in sides]
    )
    days = found.groupBy("_cell", *DATE_COLUMNS).agg(
        F.bool_and("_plain").alias("_plain"),
        *[F.bool_or(F.col("_run") == s).alias(f"_in_{s}") for s in sides],
        *[F.min(F.when(F.col("_run") == s, F.col(m))).alias(f"_{m}_{s}") for m in MEASURES for s in sides],
    )
    dated = left_join_by_key(hotels, days.where("_plain").drop("_plain"), "_cell")
    rows = {s: F.when(F.col(f"_in_{s}"), F.col(f"_hotels_{s}")).otherwise(0) for s in sides}
    both = dated.select(
        *keys,
        *[rows[s].alias(f"rows_{s}") for s in sides],
        *[F.when(rows[s] > 0, F.col(f"_{m}_{s}")).alias(f"{m}_{s}") for m in MEASURES for s in sides],
    ).where("rows_before + rows_after > 0")
    uneven = days.where(~F.col("_plain"))
    if not uneven.isEmpty():
        both = both.unionByName(_grouped_runs(_of_days(runs, uneven, ["_cell", *DATE_COLUMNS])))

    same = F.col("rows_before") == F.col("rows_after")
    for m in MEASURES:
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        close = (a.isNull() & b.isNull()) | (F.isnan(a) & F.isnan(b)) | (F.abs(a - b) <= 1e-9)
        same = same & F.coalesce(close, F.lit(False))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return both.where(~same).select(
        *keys, change.alias("change"), "rows_before", "rows_after", *[f"{m}_{s}" for m in MEASURES for s in sides]
    )


def station_bias(weather: DataFrame) -> DataFrame:
    """How far each weather station reads from the others in its cell.

    ``days`` counts the differences of ``with_difference``; ``mean_diff_c`` and
    ``max_abs_diff_c`` are null without any.
    """
    return (
        with_difference(station_days(weather))
        .groupBy(*STATION)
        .agg(
            F.count("difference").alias("days"),
            F.avg("difference").alias("mean_diff_c"),
            F.max(F.abs("difference")).alias("max_abs_diff_c"),
        )
    )


def position_conflicts(hotels: DataFrame, gazetteer: DataFrame, countries: DataFrame, far_km: float = 50.0) -> DataFrame:
    """Located hotel rows whose position is unusable or far from their address.

    ``reason`` is 'unusable' for a coordinate that is NaN or out of range, and 'far' if
    the position of the address, its lookup key's first candidate, is more than ``far_km``
    away. ``distance_km`` is null if either position is missing or unusable.
    """
    keyed = with_lookup_key(located(hotels.select(*HOTEL_COLUMNS)), countries)
    found = lookup_coordinates(keyed, gazetteer).withColumnsRenamed({"lat": "address_lat", "lng": "address_lng"})
    # NaN is greater than any number, so it lies outside.
    usable = lambda lat, lng: F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)
    apart = distance_km("latitude", "longitude", "address_lat", "address_lng")
    apart = F.when(usable("latitude", "longitude") & usable("address_lat", "address_lng"), apart)
    reason = F.when(~usable("latitude", "longitude"), "unusable").when(F.col("distance_km") > far_km, "far")
    rows = found.withColumn("distance_km", apart).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return rows.select(*HOTEL_COLUMNS, "reason", "address_lat", "address_lng", "distance_km")


def nearest_station_weather(union: DataFrame, weather: DataFrame) -> DataFrame:
    """Each hotel's temperature on each day, at the nearest station that has one.

    Hotels are the distinct ids and positions with a cell. A reading counts if it has a
    cell and both temperatures are valid, and a day if any reading of it counts.
    Cells are no borders here, and the nearest station is taken however far it is.
    """
    usable = weather.where(_valid("avg_tmpr_f") & _valid("avg_tmpr_c") & geohash_code("lat", "lng", 4).isNotNull())
    values = materialise(
        usable.groupBy("lat", "lng", F.make_date(*DATE_COLUMNS).alias("day")).agg(
            F.avg("avg_tmpr_f").alias("avgTempF"), F.avg("avg_tmpr_c").alias("avgTempC")
        )
    )
    days = numbered_days(values)
    # A row per station: its days are bounded by the calendar.
    stations = materialise(
        values.join(F.broadcast(days), "day").groupBy("lat", "lng").agg(
            F.collect_list(F.struct("number", "day", "avgTempF", "avgTempC")).alias("_values"),
            *day_bits("number", days.count()),
        )
    )
    hotels = materialise(
        union.where(F.col("geohash").isNotNull()).select("id", "latitude", "longitude").distinct()
    )
    nearest = nearest_by_days(hotels.select("latitude", "longitude").distinct(), stations.drop("_values"))
    chosen = [c for c in nearest.columns if c.startswith("days_")]
    return (
        hotels.join(nearest, ["latitude", "longitude"])
        .join(stations.select("lat", "lng", "_values"), ["lat", "lng"])
        .select("id", "latitude", "longitude", "lat", "lng", "distance_km", *chosen, F.inline("_values"))
        .where(has_day(chosen, "number"))
        .select(
            "id",
            "latitude",
            "longitude",
            *[part("day").alias(c) for part, c in zip((F.year, F.month, F.day), DATE_COLUMNS, strict=True)],
            F.col("lat").alias("station_lat"),
            F.col("lng").alias("station_lng"),
            "distance_km",
            "avgTempF",
            "avgTempC",
        )
    )
