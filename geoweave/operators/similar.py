"""Find texts that are nearly the same, without comparing all with all.

Texts are cut into pieces so that two similar ones must share some. Only texts that
share a piece are compared. Pieces that very many texts have, such as a country's
name at the end of an address, would bring most texts together. Each text has more
pieces than it needs for this and leaves out its most frequent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.operators.components import connected_components
from geoweave.operators.nearest import EARTH_KM, distance_km, on_sphere

#: A piece is frequent if it makes up at least this fraction of all pieces. There can be no more of them.
FREQUENT = 200_000
#: Pieces of a key beyond those that edits could spoil.
SPARE_PIECES = 2
#: Characters of the pieces by which names are compared.
GRAM = 3


def comparable(text: Column | str) -> Column:
    """A text in lower case, with one space for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _rarest(pieces: DataFrame, owner: str, piece: list[str], keep: Column) -> DataFrame:
    """The ``keep`` least frequent pieces of each owner, whose order is the same for all."""
    size = pieces.count()
    frequent = pieces.groupBy(*piece).agg(F.count(F.lit(1)).alias("_times")).where(F.col("_times") * FREQUENT >= size)
    order = Window.partitionBy(owner).orderBy(F.coalesce("_times", F.lit(0)), *piece)
    ranked = pieces.join(F.broadcast(frequent), piece, "left").withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= keep).select(*pieces.columns)


def _piece(text: str, length: Column, number: int, count: int, shift: Column | None = None) -> Column:
    """(length, part, piece): one of ``count`` equal pieces of a text of ``length``, looked for ``shift`` characters on."""
    edges = [F.floor(length * i / count).cast("int") for i in (number, number + 1)]
    start = edges[0] + (shift if shift is not None else 0)
    # Beyond the text's ends there is no piece.
    inside = (start >= 0) & (start + edges[1] - edges[0] <= F.char_length(text))
    found = F.when(inside, F.substring(F.col(text), start + 1, edges[1] - edges[0]))
    return F.struct(length.alias("length"), F.lit(number).alias("part"), found.alias("piece"))


def closest_known(keys: DataFrame, known: DataFrame, key: str = "query", most_edits: int = 2) -> DataFrame:
    """(key, known_<key>, edits): the known text closest to each distinct key.

    ``edits`` counts the single characters to insert, delete or replace, with both
    texts made ``comparable``. Of equally close texts the first by code point is
    taken. Without a known text within ``most_edits``, both columns are null. Null
    keys are left out.

    A text is cut into ``most_edits`` + 1 + SPARE_PIECES pieces. Each edit spoils one
    of them at most, and the SPARE_PIECES most frequent are left out, so any text
    close enough still has one of the others, moved by no more than the edits.
    """
    count = most_edits + 1 + SPARE_PIECES
    keys = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_text", comparable(key))
    named = f"known_{key}"
    texts = known.where(F.col(key).isNotNull()).groupBy(comparable(key).alias("_known")).agg(F.min(key).alias(named))

    pieces = F.inline(F.array(*[_piece("_known", F.char_length("_known"), i, count) for i in range(count)]))
    index = _rarest(texts.select("_known", named, pieces), "_known", ["length", "part", "piece"], F.lit(most_edits + 1))

    reach = range(-most_edits, most_edits + 1)
    moves = [(longer, shift) for longer in reach for shift in reach if abs(shift) + abs(longer + shift) <= most_edits]
    moved = F.inline(F.array(*[F.struct(F.lit(a).alias("_longer"), F.lit(b).alias("_shift")) for a, b in moves]))
    length = F.char_length("_text") + F.col("_longer")
    sought = keys.select("_text").distinct().select("_text", moved).where(length >= 0)
    sought = sought.select("_text", F.inline(F.array(*[_piece("_text", length, i, count, F.col("_shift")) for i in range(count)])))

    edits = F.levenshtein("_text", "_known", most_edits)
    near = sought.join(index, ["length", "part", "piece"]).withColumn("edits", edits).where(F.col("edits") >= 0)
    best = near.groupBy("_text").agg(F.min(F.struct("edits", named)).alias("_best"))
    return keys.join(best, "_text", "left").select(key, f"_best.{named}", "_best.edits")


def _grams(name: str) -> Column:
    """The different pieces of GRAM characters in a name; a shorter name is its own only piece."""
    starts = F.sequence(F.lit(1), F.char_length(name) - GRAM + 1)
    long = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(name), i, F.lit(GRAM))))
    return F.when(F.char_length(name) >= GRAM, long).otherwise(F.array(F.col(name)))


def _cubes(metres: float) -> tuple[dict[str, Column], dict[str, Column]]:
    """Along each axis, the cube around the globe that holds a place, and those within ``metres`` of it.

    Cubes are twice as wide, so these are at most two along an axis, eight in all.
    """
    # A little more than the distance, so that rounding parts no neighbours.
    reach = metres / 1000 / EARTH_KM * (1 + 1e-6)
    side = 2 * reach * (1 + 1e-6)
    places = {f"c{axis}": c for axis, c in on_sphere("latitude", "longitude").items()}
    own = {axis: F.floor(c / side) for axis, c in places.items()}
    near = {axis: F.array_distinct(F.array(*[F.floor((c + r) / side) for r in (-reach, reach)])) for axis, c in places.items()}
    return own, near


def same_places(places: DataFrame, metres: float = 200.0, alike_percent: int = 70) -> DataFrame:
    """(id, group_id, group_size): groups of places that are the same under several ids.

    ``places`` has one row per ``id``, with ``name``, ``latitude`` and ``longitude``. Two
    match if they lie at most ``metres`` apart and their names are alike: equal once
    ``comparable``, or with at least ``alike_percent`` of the three-letter pieces of
    either in both. What a chain of matches joins is a group, named by its smallest id.
    A place without a name or a valid position is a group of its own.

    Only places in neighbouring cubes of about that size around the globe are compared, and
    only if they share one of the rarest pieces of their names. Places with the same
    name and position count as one meanwhile.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    named = places.select("id", comparable("name").alias("_name"), "latitude", "longitude").where(valid & (F.col("_name") != ""))
    one = named.groupBy("_name", "latitude", "longitude").agg(F.min("id").alias("node"))
    same = named.join(one, ["_name", "latitude", "longitude"]).where(F.col("id") != F.col("node")).select("id", "node")

    own, around_it = _cubes(metres)
    grams = one.select("node", "_name", "latitude", "longitude", _grams("_name").alias("_grams"))
    pieces = grams.select(*grams.columns[:-1], F.size("_grams").alias("_size"), F.explode("_grams").alias("piece"))
    # Names that are alike share a piece even among all but the last of those that one may lack.
    enough = F.col("_size") - F.ceil(F.col("_size") * alike_percent / 100) + 1
    index = _rarest(pieces, "node", ["piece"], enough).drop("_size")

    other = index.select("piece", *[c.alias(axis) for axis, c in own.items()], *[F.col(c).alias(f"_{c}2") for c in ("node", "_name", "latitude", "longitude")])
    around = index
    for axis, cubes in around_it.items():
        around = around.withColumn(axis, F.explode(cubes))
    pairs = around.join(other, ["piece", *own]).where(F.col("node") < F.col("_node2"))
    near = distance_km("latitude", "longitude", "_latitude2", "_longitude2") <= metres / 1000
    shared = F.size(F.array_intersect(_grams("_name"), _grams("__name2")))
    either = F.size(F.array_union(_grams("_name"), _grams("__name2")))
    matches = pairs.where(near & (shared * 100 >= either * alike_percent)).select("node", F.col("_node2").alias("id"))

    roots = connected_components(matches.unionByName(same), "id", "node")
    grouped = places.select("id").join(roots.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.select("id", F.coalesce("root", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")
