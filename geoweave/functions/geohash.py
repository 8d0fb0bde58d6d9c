"""Geohash cells as native Spark column expressions.

Everything here builds Catalyst expressions (floor, shifts, bit masks,
substring, concat), so encoding stays inside whole-stage codegen and never
crosses into Python.

A geohash of precision ``p`` has ``5p`` bits. Longitude gets
``ceil(5p/2)`` of them and latitude ``floor(5p/2)``; the bits interleave
from the top, longitude first, and every 5 bits pick one character of the
base-32 alphabet. A point on a cell edge belongs to the north or east cell,
and latitude 90 / longitude 180 fall into the last cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet: digits and lower-case letters
# without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MIN_PRECISION = 1
MAX_PRECISION = 12


def _interleave(lng_bits: int, lat_bits: int, lng_chunk: int, lat_chunk: int) -> int:
    """5-bit value of one character from its longitude and latitude chunks."""
    value = 0
    lng_first = lng_bits == 3
    for pos in range(5):
        if (pos % 2 == 0) == lng_first:
            lng_bits -= 1
            bit = (lng_chunk >> lng_bits) & 1
        else:
            lat_bits -= 1
            bit = (lat_chunk >> lat_bits) & 1
        value = (value << 1) | bit
    return value


def _char_table(lng_bits: int, lat_bits: int) -> str:
    """Characters indexed by ``lng_chunk * 2**lat_bits + lat_chunk``.

    A character at an even position holds 3 longitude and 2 latitude bits;
    one at an odd position holds 2 longitude and 3 latitude bits. Looking a
    character up by its two chunks avoids interleaving bits per row.
    """
    return "".join(
        GEOHASH_ALPHABET[_interleave(lng_bits, lat_bits, a, b)]
        for a in range(1 << lng_bits)
        for b in range(1 << lat_bits)
    )


_EVEN_TABLE = _char_table(3, 2)
_ODD_TABLE = _char_table(2, 3)


def check_precision(precision: int) -> int:
    if not isinstance(precision, int) or not MIN_PRECISION <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be an int in 1..12, got {precision!r}")
    return precision


def axis_bits(precision: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a geohash of this precision."""
    check_precision(precision)
    return (5 * precision + 1) // 2, (5 * precision) // 2


def cell_size(precision: int) -> tuple[float, float]:
    """(latitude height, longitude width) of a cell, in degrees; both exact."""
    nx, ny = axis_bits(precision)
    return 180.0 / (1 << ny), 360.0 / (1 << nx)


def _slice_index(value: Column, span: float, bits: int) -> Column:
    """Index of the ``2**bits`` equal slices of ``[-span/2, span/2]`` holding ``value``.

    ``value / width`` is correctly rounded, so for a value just below a slice
    edge it can round up onto the next integer; one exact multiplication
    detects that and steps back. The result matches bisection for every
    double. The top edge is clamped into the last slice.
    """
    width = span / (1 << bits)
    raw = F.floor(value / F.lit(width))
    exact = raw - F.when(raw * F.lit(width) > value, F.lit(1)).otherwise(F.lit(0))
    return F.least(exact + F.lit(1 << (bits - 1)), F.lit((1 << bits) - 1))


def _in_range(lat: Column, lng: Column) -> Column:
    # NaN compares above every number in Spark, so it fails the upper bound.
    return lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _encode_index(x: Column, y: Column, precision: int) -> Column:
    """Geohash string of the cell with longitude slice ``x`` and latitude slice ``y``."""
    nx, ny = axis_bits(precision)
    chars = []
    for j in range(precision):
        lng_used, lat_used = (5 * j + 1) // 2, (5 * j) // 2
        lng_take, lat_take = (3, 2) if j % 2 == 0 else (2, 3)
        table = _EVEN_TABLE if j % 2 == 0 else _ODD_TABLE
        a = F.shiftright(x, nx - lng_used - lng_take).bitwiseAND(F.lit((1 << lng_take) - 1))
        b = F.shiftright(y, ny - lat_used - lat_take).bitwiseAND(F.lit((1 << lat_take) - 1))
        index = (a * F.lit(1 << lat_take) + b + F.lit(1)).cast("int")
        # A constant array returns its stored string without copying, which
        # is about twice as fast as cutting a substring out of a literal.
        chars.append(F.element_at(F.array(*[F.lit(ch) for ch in table]), index))
    return F.concat(*chars)


def geohash(lat, lng, precision: int = 4, on_invalid: str = "null") -> Column:
    """Geohash of a point, as a string column.

    ``lat`` and ``lng`` may be float or double; floats are widened exactly
    to double first. Null, NaN and out-of-range coordinates give null, or an
    error when ``on_invalid="error"``.
    """
    nx, ny = axis_bits(precision)
    lat_d = _as_col(lat).cast("double")
    lng_d = _as_col(lng).cast("double")
    cell = _encode_index(_slice_index(lng_d, 360.0, nx), _slice_index(lat_d, 180.0, ny), precision)
    if on_invalid == "null":
        return F.when(_in_range(lat_d, lng_d), cell)
    if on_invalid == "error":
        return (
            F.when(_in_range(lat_d, lng_d), cell)
            .when(lat_d.isNull() | lng_d.isNull(), F.lit(None).cast("string"))
            .otherwise(F.raise_error(F.lit("coordinates out of range for geohash")).cast("string"))
        )
    raise ValueError("on_invalid must be 'null' or 'error'")


def _decode_axes(cell: Column, precision: int) -> tuple[Column, Column, Column]:
    """(x, y) slice indexes of a geohash string, and whether every character is valid."""
    nx, ny = axis_bits(precision)
    x = F.lit(0).cast("long")
    y = F.lit(0).cast("long")
    valid = F.lit(True)
    for j in range(precision):
        lng_used, lat_used = (5 * j + 1) // 2, (5 * j) // 2
        lng_take, lat_take = (3, 2) if j % 2 == 0 else (2, 3)
        table = _EVEN_TABLE if j % 2 == 0 else _ODD_TABLE
        pos = F.instr(F.lit(table), F.substring(cell, j + 1, 1)) - F.lit(1)
        valid = valid & (pos >= 0)
        a = F.floor(pos / F.lit(1 << lat_take))
        b = F.pmod(pos, F.lit(1 << lat_take))
        x = x.bitwiseOR(F.shiftleft(a, nx - lng_used - lng_take))
        y = y.bitwiseOR(F.shiftleft(b.cast("long"), ny - lat_used - lat_take))
    return x, y, valid


def geohash_bounds(cell, precision: int = 4) -> Column:
    """Bounding box and centre of a geohash cell of the given precision.

    Returns a struct ``lat_min, lat_max, lng_min, lng_max, centre_lat,
    centre_lng``; null for a null cell, a cell of another length or one with
    characters outside the alphabet. All values are exact binary fractions.
    """
    c = _as_col(cell)
    height, width = cell_size(precision)
    x, y, valid = _decode_axes(c, precision)
    lat_min = y.cast("double") * F.lit(height) - F.lit(90.0)
    lng_min = x.cast("double") * F.lit(width) - F.lit(180.0)
    box = F.struct(
        lat_min.alias("lat_min"),
        (lat_min + F.lit(height)).alias("lat_max"),
        lng_min.alias("lng_min"),
        (lng_min + F.lit(width)).alias("lng_max"),
        (lat_min + F.lit(height / 2)).alias("centre_lat"),
        (lng_min + F.lit(width / 2)).alias("centre_lng"),
    )
    return F.when((F.length(c) == F.lit(precision)) & valid, box)


def geohash_neighbours(cell, precision: int = 4) -> Column:
    """The cells around a geohash cell, as an array of strings.

    Eight neighbours in general. Longitude wraps around the antimeridian;
    at the poles there is no cell further north or south, so those
    neighbours are left out. Null for a null or malformed cell.
    """
    c = _as_col(cell)
    nx, ny = axis_bits(precision)
    x, y, valid = _decode_axes(c, precision)
    around = []
    for dy in (1, 0, -1):
        for dx in (-1, 0, 1):
            if dx == 0 and dy == 0:
                continue
            ny_idx = y + F.lit(dy)
            nx_idx = F.pmod(x + F.lit(dx), F.lit(1 << nx))
            around.append(
                F.when((ny_idx >= 0) & (ny_idx < F.lit(1 << ny)), _encode_index(nx_idx, ny_idx, precision))
            )
    cells = F.filter(F.array(*around), lambda v: v.isNotNull())
    return F.when((F.length(c) == F.lit(precision)) & valid, cells)


def geohash_code(lat, lng, precision: int = 4) -> Column:
    """A cell as one long, ``lng_slice * 2**lat_bits + lat_slice``; null when invalid.

    Cheaper than the string to group, count or join on; turn it back into
    the geohash with ``geohash_from_code`` after aggregating, so only one
    string is built per group instead of per row.
    """
    nx, ny = axis_bits(precision)
    lat_d = _as_col(lat).cast("double")
    lng_d = _as_col(lng).cast("double")
    x = _slice_index(lng_d, 360.0, nx)
    y = _slice_index(lat_d, 180.0, ny)
    return F.when(_in_range(lat_d, lng_d), x * F.lit(1 << ny) + y)


def geohash_from_code(code, precision: int = 4) -> Column:
    """The geohash string of a code from ``geohash_code``; null stays null."""
    c = _as_col(code)
    nx, ny = axis_bits(precision)
    x = F.shiftright(c, ny)
    y = c.bitwiseAND(F.lit((1 << ny) - 1))
    return F.when(c.isNotNull(), _encode_index(x, y, precision))
