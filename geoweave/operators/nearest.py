"""The nearest weather station of every point on every day.

Stations hardly change from day to day, so each point's closest few are found once,
whatever the number of days. The days of a station are bits of a few numbers, so finding
the nearest one of each day takes no row per day. Only for days on which none of the
closest stations has a reading is the nearest one searched among those of the day.

Stations are dealt to nested cubes around the unit sphere, where neither the poles nor
the 180 degree line are borders. Most points find their stations in the cube that just
holds a few of them and in the cubes next to it. Where these hold too many, and for single
days, each point is followed from the whole sphere down to cubes of about 200 metres, and
keeps only the cubes that may hold one of its stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.storage import materialise

EARTH_KM = 6371.0
#: Stations this much farther away than the nearest one count as equally near.
TIE_KM = 0.001
#: Where stations of a tie may begin, as a part of the radius, with room for rounding.
SLACK = 1.1 * TIE_KM / EARTH_KM
#: Halvings of the cube around the sphere, step by step.
LEVELS = (2, 4, 6, 8, 10, 12, 14, 16)
#: Up to here, cubes that meet the sphere are few enough to broadcast.
BROADCAST_LEVEL = 4
#: Stations looked up around each point before single days are considered.
NEIGHBOURS = 8
#: Halvings after which a point may look only into its own cube and those next to it.
BLOCK_LEVELS = range(4, 17)
#: Most stations in such a block, for each that the cube in its middle must hold.
BLOCK_LIMIT = 64
_AXES = ("x", "y", "z")
_CUBE = ["level", "cx", "cy", "cz"]


def on_sphere(lat: str, lng: str) -> dict[str, Column]:
    """The place of a position on the unit sphere."""
    a, b = F.radians(F.col(lat).cast("double")), F.radians(F.col(lng).cast("double"))
    return {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance between two positions in degrees."""
    a, b, c, d = (F.radians(F.col(v).cast("double")) for v in (lat1, lng1, lat2, lng2))
    h = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(level: int) -> dict[str, Column]:
    """The cube of a level that holds (x, y, z), by its number along each axis."""
    count = 1 << level
    return {f"c{v}": F.least(F.floor((F.col(v) + 1) * (count / 2)), F.lit(count - 1)) for v in _AXES}


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _chord_km(chord: Column) -> Column:
    """The distance on the globe between places whose straight distance in the unit sphere is ``chord``."""
    return 2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def _words(table: DataFrame) -> list[str]:
    """The columns whose bits are the days."""
    return [c for c in table.columns if c.startswith("days_")]


def has_day(words: list[str], number: Column | str) -> Column:
    """Whether the day with this number is among those of the columns ``words``."""
    number = F.col(number) if isinstance(number, str) else number
    return F.getbit(F.get(F.array(*words), F.shiftright(number, 6)), number.bitwiseAND(63)) == 1


def day_bits(number: str, count: int) -> list[Column]:
    """Columns that hold the days of all rows of a group, of ``count`` days in all."""
    bit = F.expr(f"shiftleft(1L, {number} & 63)")
    return [
        F.coalesce(F.bit_or(F.when(F.shiftright(number, 6) == i, bit)), F.lit(0).cast("bigint")).alias(f"days_{i}")
        for i in range(max(count - 1, 0) // 64 + 1)
    ]


def _around(points: DataFrame, stations: DataFrame, wanted: int) -> DataFrame:
    """Each point's stations up to a distance that holds at least ``wanted`` of them.

    If ``points`` has a column ``number``, only stations with a reading on that day count,
    and ``wanted`` must be 1. Added to both sides' columns are ``distance_km`` and
    ``complete_km``: no station up to there is missing. It is null where all are given.
    """
    words = _words(stations)
    single = "number" in points.columns
    here = ["latitude", "longitude", *(["number"] if single else [])]
    reports = has_day(words, "number") if single else F.lit(True)
    placed = stations.withColumns(on_sphere("lat", "lng"))
    found = points.select(
        *here,
        *[c.alias(f"p{v}") for v, c in on_sphere("latitude", "longitude").items()],
        *[F.lit(0).cast("bigint").alias(f"c{v}") for v in _AXES],
    )
    above = 0
    for level in LEVELS:
        width = 2.0 / (1 << level)
        cubes = placed.withColumns(_cube(level)).groupBy(*[F.col(f"c{v}").alias(f"n{v}") for v in _AXES])
        cubes = cubes.agg(F.count("*").alias("_held"), *[F.bit_or(w).alias(w) for w in words])
        cubes = cubes.withColumns({f"c{v}": F.shiftright(f"n{v}", level - above) for v in _AXES})
        if level <= BROADCAST_LEVEL:
            cubes = F.broadcast(cubes)
        start = {v: F.col(f"n{v}") * width - 1 - F.col(f"p{v}") for v in _AXES}
        begin = _length([F.greatest(low, -low - width, F.lit(0.0)) for low in start.values()])
        end = _length([F.greatest(-low, low + width) for low in start.values()])
        nearer = Window.partitionBy(*here).orderBy("_end")
        enough = F.when(F.col("_nearer") >= wanted, F.col("_end"))
        found = (
            found.join(cubes, [f"c{v}" for v in _AXES])
            .where(reports)
            .withColumns({"_begin": begin, "_end": end})
            .withColumn("_nearer", F.sum("_held").over(nearer))
            .withColumn("_reach", F.min(enough).over(Window.partitionBy(*here)))
            .where(F.col("_reach").isNull() | (F.col("_begin") <= F.col("_reach") + SLACK))
            .select(*here, "_reach", *[f"p{v}" for v in _AXES], *[F.col(f"n{v}").alias(f"c{v}") for v in _AXES])
        )
        above = level
    last = placed.withColumns(_cube(above)).drop(*_AXES)
    return (
        found.join(last, [f"c{v}" for v in _AXES])
        .where(reports)
        .withColumn("distance_km", distance_km("latitude", "longitude", "lat", "lng"))
        .withColumn("complete_km", _chord_km(F.col("_reach")))
        .select(*here, *stations.columns, "distance_km", "complete_km")
    )


def _in_cubes(table: DataFrame, lat: str, lng: str) -> DataFrame:
    """A row for the cube of each of BLOCK_LEVELS that holds a position."""
    cubes = [F.struct(F.lit(n).alias("level"), *[c.alias(k) for k, c in _cube(n).items()]) for n in BLOCK_LEVELS]
    return table.withColumns(on_sphere(lat, lng)).select(*table.columns, F.inline(F.array(*cubes)))


def _next_door(points: DataFrame, stations: DataFrame, wanted: int) -> DataFrame:
    """The stations around each point that has a cube with ``wanted`` of them, in the form of ``_around``.

    The smallest such cube counts, with those next to it. Left out are points whose block
    of cubes holds more than BLOCK_LIMIT times as many.
    """
    dealt = _in_cubes(stations, "lat", "lng")
    held = dealt.groupBy(*_CUBE).agg(F.count("*").alias("_held"))
    own = _in_cubes(points, "latitude", "longitude").join(held.where(F.col("_held") >= wanted), _CUBE)
    homes = materialise(
        own.groupBy("latitude", "longitude").agg(F.max(F.struct(*_CUBE)).alias("_home")).select("latitude", "longitude", "_home.*")
    )
    block = homes.select(*_CUBE).distinct().withColumn("_home", F.struct(*_CUBE))
    for axis in _CUBE[1:]:
        block = block.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    block = materialise(block.join(held, _CUBE))
    small = block.groupBy("_home").agg(F.sum("_held").alias("_all")).where(F.col("_all") <= BLOCK_LIMIT * wanted)
    around = block.join(small, "_home").join(dealt, _CUBE).select("_home.*", *stations.columns)
    # Whatever the point's place in its cube, the cubes next to it reach at least their own width.
    complete = _chord_km(F.pow(F.lit(2.0), 1 - F.col("level")))
    return (
        homes.join(around, _CUBE)
        .withColumn("distance_km", distance_km("latitude", "longitude", "lat", "lng"))
        .withColumn("complete_km", complete)
        .where(F.col("distance_km") <= F.col("complete_km"))
        .select("latitude", "longitude", *stations.columns, "distance_km", "complete_km")
    )


def _nearest(near: DataFrame, here: list[str]) -> DataFrame:
    """The stations in ``near`` with the days on which each is the nearest, where no nearer one can be missing."""
    words = _words(near)
    point = ", ".join(here)
    # Days without a reading at any station more than TIE_KM nearer; the first position among equally near stations.
    nearer = f"PARTITION BY {point} ORDER BY distance_km RANGE BETWEEN UNBOUNDED PRECEDING AND {TIE_KM}D PRECEDING"
    before = f"PARTITION BY {point} ORDER BY lat, lng ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    for window in (nearer, before):
        near = near.withColumns({w: F.expr(f"{w} & ~coalesce(bit_or({w}) OVER ({window}), 0L)") for w in words})
    sure = F.col("complete_km").isNull() | (F.col("distance_km") <= F.col("complete_km") - TIE_KM)
    some = F.greatest(*[F.col(w) != 0 for w in words], F.lit(False))
    return near.where(sure & some).select(*here, "lat", "lng", "distance_km", *words)


def nearest_by_days(points: DataFrame, stations: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(latitude, longitude, lat, lng, distance_km, days_0, ...): the days on which a station is a point's nearest.

    ``points`` has distinct positions ``latitude`` and ``longitude``; ``stations`` has a
    stored row per ``lat`` and ``lng`` with the days of its readings, as ``day_bits`` makes
    them. Of stations at most a metre farther away than the nearest, the one with the
    smallest ``lat``, then ``lng``, is taken. ``neighbours``, the stations first looked up
    around a point, changes the work but not the result.
    """
    words, here = _words(stations), ["latitude", "longitude"]
    points = materialise(points)
    near = materialise(_nearest(_next_door(points, stations, max(neighbours // 2, 1)), here))
    others = materialise(points.join(near.select(*here).distinct(), here, "left_anti"))
    known = near.unionByName(materialise(_nearest(_around(others, stations, neighbours), here)))

    every = stations.agg(*[F.bit_or(w).alias(w) for w in words]).first()
    answered = known.groupBy(*here).agg(*[F.bit_or(w).alias(w) for w in words])
    left = {w: F.lit(every[w] or 0).bitwiseAND(F.bitwise_not(F.coalesce(w, F.lit(0)))) for w in words}
    numbers = F.sequence(F.lit(0), F.lit(64 * len(words) - 1))
    rest = points.join(answered, here, "left").withColumns(left).where(F.greatest(*[F.col(w) != 0 for w in words], F.lit(False)))
    rest = rest.select(*here, *words, F.explode(numbers).alias("number")).where(has_day(words, "number"))
    single = _around(materialise(rest.select(*here, "number")), stations, 1)
    distance = F.min("distance_km").over(Window.partitionBy(*here, "number"))
    single = single.withColumn("_nearest", distance).where(F.col("distance_km") <= F.col("_nearest") + TIE_KM)
    single = single.groupBy(*here, "number").agg(F.min(F.struct("lat", "lng", "distance_km")).alias("_station"))
    single = single.select(*here, "_station.*", "number").groupBy(*here, "lat", "lng", "distance_km")
    return known.unionByName(single.agg(*day_bits("number", 64 * len(words))))


def numbered_days(stations: DataFrame) -> DataFrame:
    """(day, number): the days of ``stations`` counted from 0. They are bounded by the calendar."""
    days = sorted(r.day for r in stations.select("day").where(F.col("day").isNotNull()).distinct().collect())
    return stations.sparkSession.createDataFrame(list(zip(days, range(len(days)))), "day date, number int")


def nearest_stations(points: DataFrame, stations: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(latitude, longitude, day, lat, lng, distance_km): each point's station on each day.

    As ``nearest_by_days``, but ``stations`` has a stored row per ``day``, ``lat`` and ``lng``.
    """
    days = numbered_days(stations)
    reporting = stations.join(F.broadcast(days), "day").groupBy("lat", "lng").agg(*day_bits("number", days.count()))
    found = nearest_by_days(points, materialise(reporting), neighbours)
    return found.join(F.broadcast(days), has_day(_words(found), "number")).select(
        "latitude", "longitude", "day", "lat", "lng", "distance_km"
    )
