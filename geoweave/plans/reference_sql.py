"""Reference SQL (DuckDB dialect) for the table jobs, used to test them.

Each constant states, over the landed tables registered as views under
their own names, what one job returns. The geohash is written differently
from the Spark expression: bit by bit, interleaving one bit per position,
so the two implementations check each other.
"""

from __future__ import annotations

from geoweave.functions.geohash import GEOHASH_ALPHABET, axis_bits


def geohash_sql(lat: str, lng: str, precision: int = 4) -> str:
    """DuckDB expression of the geohash of (lat, lng); null when invalid."""
    nx, ny = axis_bits(precision)
    w, h = 360.0 / (1 << nx), 180.0 / (1 << ny)
    la, lo = f"CAST({lat} AS DOUBLE)", f"CAST({lng} AS DOUBLE)"

    def index(v: str, width: float, bits: int) -> str:
        raw = f"CAST(floor({v} / CAST('{width!r}' AS DOUBLE)) AS BIGINT)"
        fixed = f"({raw} - CASE WHEN {raw} * CAST('{width!r}' AS DOUBLE) > {v} THEN 1 ELSE 0 END)"
        return f"least({fixed} + {1 << (bits - 1)}, {(1 << bits) - 1})"

    x, y = index(lo, w, nx), index(la, h, ny)
    n = 5 * precision
    bit = (
        f"CASE WHEN t % 2 = 0 THEN (({x} >> ({nx - 1} - t // 2)) & 1) "
        f"ELSE (({y} >> ({ny - 1} - t // 2)) & 1) END << ({n - 1} - t)"
    )
    code = f"CAST(list_sum(list_transform(range({n}), lambda t: {bit})) AS BIGINT)"
    chars = (
        f"array_to_string(list_transform(range({precision}), lambda j: "
        f"substr('{GEOHASH_ALPHABET}', CAST((({code} >> ({n - 5} - 5 * j)) & 31) + 1 AS INTEGER), 1)), '')"
    )
    valid = (
        f"{la} BETWEEN -90 AND 90 AND {lo} BETWEEN -180 AND 180 "
        f"AND NOT isnan({la}) AND NOT isnan({lo})"
    )
    return f"(CASE WHEN {valid} THEN {chars} END)"


_HOTEL_COLS = "id, name, country, city, address, latitude, longitude"
_RESULT_COLS = _HOTEL_COLS + ", year, month, day, avgTempF, avgTempC"

# Building blocks, each a list of CTEs.
_NAMES_CTE = f"""
names AS (SELECT code, min(name) AS cname FROM country_codes GROUP BY code),
keyed AS (
  SELECT {_HOTEL_COLS},
    CASE WHEN city IS NULL THEN NULL
         WHEN address IS NOT NULL AND contains(address, city) AND (contains(address, ',') OR city = '')
           THEN address
         WHEN address IS NOT NULL AND contains(address, city)
           THEN replace(address, city, ', ' || city || ',')
         WHEN country IS NULL THEN NULL
         ELSE city || ', ' || coalesce(n.cname, upper(country)) END AS query
  FROM hotels h LEFT JOIN names n ON upper(h.country) = n.code
)"""

_LOOKUP_CTE = (
    _NAMES_CTE
    + f""",
ranked AS (
  SELECT query, lat, lng,
         row_number() OVER (PARTITION BY query ORDER BY result_rank, lat, lng) AS rn
  FROM geocode_results
),
firsts AS (SELECT query, lat, lng FROM ranked WHERE rn = 1),
lookup AS (
  SELECT k.id, k.name, k.country, k.city, k.address, k.latitude, k.longitude, k.query,
         f.lat, f.lng
  FROM keyed k LEFT JOIN firsts f ON k.query = f.query
  WHERE k.id IS NOT NULL AND (k.latitude IS NULL OR k.longitude IS NULL)
)"""
)

_UNION_CTE = (
    _LOOKUP_CTE
    + f""",
located AS (
  SELECT {_HOTEL_COLS}, {geohash_sql('latitude', 'longitude')} AS geohash
  FROM hotels WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
repaired AS (
  SELECT id, name, country, city, address,
         CAST(lat AS FLOAT) AS latitude, CAST(lng AS FLOAT) AS longitude,
         {geohash_sql('lat', 'lng')} AS geohash
  FROM lookup
),
hunion AS (SELECT * FROM located UNION ALL SELECT * FROM repaired)"""
)

_DAILY_CTE = f"""
daily AS (
  SELECT year, month, day, {geohash_sql('lat', 'lng')} AS geohash,
         avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
  FROM weather_readings GROUP BY ALL
)"""

_JOIN_CTE = (
    _UNION_CTE
    + ","
    + _DAILY_CTE
    + f""",
joined AS (
  SELECT u.id, u.name, u.country, u.city, u.address, u.latitude, u.longitude, u.geohash,
         d.year, d.month, d.day, d.avgTempF, d.avgTempC
  FROM hunion u LEFT JOIN daily d ON u.geohash = d.geohash
)"""
)

DAILY_CELL_AVERAGE_SQL = f"WITH {_DAILY_CTE} SELECT * FROM daily"

GEOHASH_TAG_WEATHER_SQL = f"""
SELECT lat, lng, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, ingested_at,
       {geohash_sql('lat', 'lng')} AS geohash
FROM weather_readings"""

GEOHASH_TAG_HOTELS_SQL = f"SELECT {_HOTEL_COLS}, {geohash_sql('latitude', 'longitude')} AS geohash FROM hotels"

COARSE_CELL_DAILY_AVERAGE_SQL = f"""
SELECT year, month, day, {geohash_sql('lat', 'lng', 3)} AS geohash3,
       avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
FROM weather_readings GROUP BY ALL"""

FILTER_LOCATED_SQL = f"SELECT {_HOTEL_COLS} FROM hotels WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

FILTER_REPAIRABLE_SQL = (
    f"SELECT {_HOTEL_COLS} FROM hotels "
    "WHERE id IS NOT NULL AND (latitude IS NULL OR longitude IS NULL)"
)

HOTELS_QUARANTINE_SQL = (
    f"SELECT {_HOTEL_COLS} FROM hotels WHERE id IS NULL AND (latitude IS NULL OR longitude IS NULL)"
)

COUNTRY_NAMES_SQL = """
WITH names AS (SELECT code, min(name) AS cname FROM country_codes GROUP BY code)
SELECT country, coalesce(n.cname, upper(country)) AS country_name
FROM (SELECT DISTINCT country FROM hotels) h LEFT JOIN names n ON upper(h.country) = n.code"""

GEOCODE_QUERIES_SQL = f"WITH {_NAMES_CTE} SELECT * FROM keyed"

GEOCODE_LOOKUP_SQL = f"WITH {_LOOKUP_CTE} SELECT * FROM lookup"

APPLY_COORDINATES_SQL = f"""WITH {_LOOKUP_CTE}
SELECT id, name, country, city, address, CAST(lat AS FLOAT) AS latitude, CAST(lng AS FLOAT) AS longitude
FROM lookup"""

DISTINCT_GEOCODE_QUERIES_SQL = f"""WITH {_LOOKUP_CTE}
SELECT query, count(*) AS hotel_rows, count(DISTINCT id) AS distinct_ids FROM lookup GROUP BY query"""

GEOCODE_MISSES_SQL = f"""WITH {_LOOKUP_CTE}
SELECT query, count(*) AS hotel_rows FROM lookup
WHERE query IS NULL OR query NOT IN (SELECT query FROM geocode_results)
GROUP BY query"""

HOTELS_LOCATED_SQL = f"WITH {_UNION_CTE} SELECT * FROM located"

HOTELS_REPAIRED_SQL = f"WITH {_UNION_CTE} SELECT * FROM repaired"

HOTELS_UNION_SQL = f"WITH {_UNION_CTE} SELECT * FROM hunion"

HOTEL_WEATHER_JOIN_SQL = f"WITH {_JOIN_CTE} SELECT {_RESULT_COLS} FROM joined"

HOTEL_WEATHER_KEEP_CELL_SQL = f"WITH {_JOIN_CTE} SELECT * FROM joined"

CELL_LEFT_JOIN_SQL = f"""WITH {_UNION_CTE}, {_DAILY_CTE}
SELECT l.id, l.name, l.country, l.city, l.address, l.latitude, l.longitude,
       d.year, d.month, d.day, d.avgTempF, d.avgTempC
FROM located l LEFT JOIN daily d ON l.geohash = d.geohash"""

HOTELS_WITHOUT_WEATHER_SQL = f"""WITH {_UNION_CTE}, {_DAILY_CTE}
SELECT * FROM hunion
WHERE geohash IS NULL OR geohash NOT IN (SELECT geohash FROM daily WHERE geohash IS NOT NULL)"""

DAILY_CELL_AVERAGE_FOR_HOTEL_CELLS_SQL = f"""WITH {_UNION_CTE}, {_DAILY_CTE}
SELECT * FROM daily WHERE geohash IN (SELECT geohash FROM hunion WHERE geohash IS NOT NULL)"""

HOTEL_CELL_COUNTS_SQL = f"""WITH {_UNION_CTE}, {_DAILY_CTE},
days AS (SELECT geohash, count(*) AS n FROM daily WHERE geohash IS NOT NULL GROUP BY geohash)
SELECT u.geohash, count(*) AS hotel_rows, count(DISTINCT u.id) AS distinct_ids,
       coalesce(max(days.n), 0) AS weather_days
FROM hunion u LEFT JOIN days ON u.geohash = days.geohash
GROUP BY u.geohash"""

HOTEL_REPAIR_SUMMARY_SQL = f"""WITH {_UNION_CTE}
SELECT (SELECT count(*) FROM hotels) AS input_rows,
       (SELECT count(*) FROM located) AS located_rows,
       (SELECT count(*) FROM repaired) AS repaired_rows,
       (SELECT count(*) FROM repaired WHERE latitude IS NULL OR longitude IS NULL) AS unresolved_rows,
       (SELECT count(*) FROM hotels WHERE id IS NULL AND (latitude IS NULL OR longitude IS NULL))
         AS dropped_rows,
       (SELECT count(*) FROM hunion WHERE geohash IS NULL) AS null_cell_rows"""

HOTEL_ID_CONFLICTS_SQL = f"""
SELECT id, count(*) AS rows, count(DISTINCT ({_HOTEL_COLS})) AS versions
FROM hotels WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

COUNTRY_DAILY_TEMPERATURE_SQL = f"""WITH {_JOIN_CTE}
SELECT coalesce(n.cname, upper(j.country)) AS country_name, year, month, day,
       count(*) AS hotel_rows, avg(avgTempC) AS avgTempC
FROM joined j LEFT JOIN names n ON upper(j.country) = n.code
WHERE year IS NOT NULL GROUP BY ALL"""

HOTEL_PERIOD_TEMPERATURE_SQL = f"""WITH {_JOIN_CTE}
SELECT id, count(*) AS rows,
       count(DISTINCT CASE WHEN year IS NOT NULL THEN (year, month, day) END) AS weather_days,
       avg(CASE WHEN year IS NOT NULL THEN avgTempC END) AS mean_tmpr_c,
       max(CASE WHEN NOT isnan(avgTempF) THEN avgTempF END) AS max_tmpr_f
FROM joined WHERE id IS NOT NULL GROUP BY id"""

HOTEL_HOTTEST_DAYS_SQL = f"""WITH {_JOIN_CTE},
cand AS (
  SELECT DISTINCT id, year, month, day, avgTempF FROM joined
  WHERE id IS NOT NULL AND year IS NOT NULL AND avgTempF IS NOT NULL AND NOT isnan(avgTempF)
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY avgTempF DESC, year, month, day) AS INTEGER)
         AS rank FROM cand
)
SELECT id, rank, year, month, day, avgTempF FROM r WHERE rank <= 3"""

HOT_CELL_SKEW_REPORT_SQL = f"""WITH {_JOIN_CTE},
per_cell AS (SELECT geohash, count(*) AS output_rows FROM joined
             WHERE geohash IS NOT NULL AND year IS NOT NULL GROUP BY geohash),
r AS (SELECT CAST(row_number() OVER (ORDER BY output_rows DESC, geohash) AS INTEGER) AS rank,
             geohash, output_rows,
             output_rows / (SELECT count(*) FROM joined) AS share FROM per_cell)
SELECT * FROM r WHERE rank <= 20"""

DAILY_CELL_STATS_SQL = f"""
SELECT year, month, day, {geohash_sql('lat', 'lng')} AS geohash, count(*) AS readings,
       count(c) AS c_readings, min(c) AS min_c, max(c) AS max_c, avg(c) AS avg_c,
       count(DISTINCT (lat, lng)) AS stations
FROM (SELECT *, CASE WHEN NOT isnan(avg_tmpr_c) THEN avg_tmpr_c END AS c FROM weather_readings)
GROUP BY ALL"""

MONTHLY_CELL_AVERAGE_SQL = f"""
SELECT year, month, {geohash_sql('lat', 'lng')} AS geohash,
       avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC,
       CAST(count(DISTINCT day) AS INTEGER) AS days, count(*) AS readings
FROM weather_readings GROUP BY ALL"""

WEATHER_DEDUP_DAILY_AVERAGE_SQL = f"""
SELECT year, month, day, {geohash_sql('lat', 'lng')} AS geohash,
       avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC
FROM (SELECT DISTINCT lat, lng, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, ingested_at
      FROM weather_readings)
GROUP BY ALL"""

WEATHER_UNIT_MISMATCH_SQL = """
SELECT lat, lng, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, ingested_at,
       avg_tmpr_f - (avg_tmpr_c * 9 / 5 + 32) AS diff_f
FROM weather_readings
WHERE avg_tmpr_f IS NOT NULL AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_f)
  AND NOT isnan(avg_tmpr_c) AND abs(avg_tmpr_f - (avg_tmpr_c * 9 / 5 + 32)) > 0.2"""

WEATHER_READING_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT lat, lng, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, ingested_at,
    CASE WHEN lat IS NULL OR lng IS NULL THEN 'no_coordinates'
         WHEN isnan(lat) OR isnan(lng) OR abs(lat) > 90 OR abs(lng) > 180 THEN 'bad_coordinates'
         WHEN (avg_tmpr_f IS NULL OR isnan(avg_tmpr_f)) AND (avg_tmpr_c IS NULL OR isnan(avg_tmpr_c))
           THEN 'no_temperature' END AS reason
  FROM weather_readings
) WHERE reason IS NOT NULL"""

GEOHASH_TAG_PRECISION_SQL = f"""
SELECT lat, lng, {geohash_sql('lat', 'lng', 1)} AS cell_p1, {geohash_sql('lat', 'lng', 4)} AS cell_p4,
       {geohash_sql('lat', 'lng', 7)} AS cell_p7, {geohash_sql('lat', 'lng', 12)} AS cell_p12
FROM (SELECT DISTINCT lat, lng FROM weather_readings WHERE lat IS NOT NULL AND lng IS NOT NULL)"""

CELL_BOUNDS_SQL = f"""WITH {_DAILY_CTE},
cells AS (SELECT DISTINCT geohash FROM daily WHERE geohash IS NOT NULL),
bits AS (
  SELECT geohash,
         list_sum(list_transform(range(4), lambda j:
           CAST(position(substr(geohash, j + 1, 1) IN '{GEOHASH_ALPHABET}') - 1 AS BIGINT)
             << (15 - 5 * j))) AS code
  FROM cells
),
xy AS (
  SELECT geohash,
    list_sum(list_transform(range(10), lambda k: ((CAST(code AS BIGINT) >> (19 - 2 * k)) & 1) << (9 - k))) AS x,
    list_sum(list_transform(range(10), lambda k: ((CAST(code AS BIGINT) >> (18 - 2 * k)) & 1) << (9 - k))) AS y
  FROM bits
)
SELECT geohash,
       y * h - 90 AS lat_min, (y + 1) * h - 90 AS lat_max,
       x * w - 180 AS lng_min, (x + 1) * w - 180 AS lng_max,
       (y + 0.5) * h - 90 AS centre_lat, (x + 0.5) * w - 180 AS centre_lng
FROM (SELECT geohash, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y,
             CAST('0.17578125' AS DOUBLE) AS h, CAST('0.3515625' AS DOUBLE) AS w FROM xy)"""

STATION_DAILY_READINGS_SQL = f"""
SELECT lat, lng, {geohash_sql('lat', 'lng')} AS geohash, year, month, day, count(*) AS readings,
       count(DISTINCT (lat, lng, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, ingested_at))
         AS distinct_readings,
       avg(avg_tmpr_f) AS avgTempF, avg(avg_tmpr_c) AS avgTempC,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM weather_readings WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY lat, lng, year, month, day"""

GEOCODE_ANSWER_CONFLICTS_SQL = """
WITH best AS (SELECT query, min(result_rank) AS best_rank, count(*) AS candidates
              FROM geocode_results GROUP BY query)
SELECT g.query, b.best_rank, count(DISTINCT (g.lat, g.lng)) AS positions, b.candidates
FROM geocode_results g JOIN best b ON g.query = b.query AND g.result_rank = b.best_rank
GROUP BY g.query, b.best_rank, b.candidates
HAVING count(DISTINCT (g.lat, g.lng)) > 1"""

CELL_WEATHER_COVERAGE_SQL = f"""
SELECT year, month, geohash, days_with_readings, days_in_month,
       days_with_readings / days_in_month AS coverage
FROM (
  SELECT year, month, {geohash_sql('lat', 'lng')} AS geohash,
         CAST(count(DISTINCT day) AS INTEGER) AS days_with_readings,
         CAST(day(last_day(make_date(year, month, 1))) AS INTEGER) AS days_in_month
  FROM weather_readings GROUP BY ALL
) WHERE geohash IS NOT NULL"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "daily_cell_average": DAILY_CELL_AVERAGE_SQL,
    "geohash_tag_weather": GEOHASH_TAG_WEATHER_SQL,
    "geohash_tag": GEOHASH_TAG_HOTELS_SQL,
    "geohash_tag_hotels": GEOHASH_TAG_HOTELS_SQL,
    "geohash_tag_precision": GEOHASH_TAG_PRECISION_SQL,
    "coarse_cell_daily_average": COARSE_CELL_DAILY_AVERAGE_SQL,
    "filter_located": FILTER_LOCATED_SQL,
    "filter_repairable": FILTER_REPAIRABLE_SQL,
    "hotels_quarantine": HOTELS_QUARANTINE_SQL,
    "country_names": COUNTRY_NAMES_SQL,
    "geocode_queries": GEOCODE_QUERIES_SQL,
    "geocode_lookup": GEOCODE_LOOKUP_SQL,
    "apply_coordinates": APPLY_COORDINATES_SQL,
    "distinct_geocode_queries": DISTINCT_GEOCODE_QUERIES_SQL,
    "geocode_misses": GEOCODE_MISSES_SQL,
    "hotels_located": HOTELS_LOCATED_SQL,
    "hotels_repaired": HOTELS_REPAIRED_SQL,
    "hotels_union": HOTELS_UNION_SQL,
    "hotel_weather_join": HOTEL_WEATHER_JOIN_SQL,
    "hotel_weather_keep_cell": HOTEL_WEATHER_KEEP_CELL_SQL,
    "drop_cell_key": HOTEL_WEATHER_JOIN_SQL,
    "cell_left_join": CELL_LEFT_JOIN_SQL,
    "hotels_without_weather": HOTELS_WITHOUT_WEATHER_SQL,
    "daily_cell_average_for_hotel_cells": DAILY_CELL_AVERAGE_FOR_HOTEL_CELLS_SQL,
    "hotel_cell_counts": HOTEL_CELL_COUNTS_SQL,
    "hotel_repair_summary": HOTEL_REPAIR_SUMMARY_SQL,
    "hotel_id_conflicts": HOTEL_ID_CONFLICTS_SQL,
    "country_daily_temperature": COUNTRY_DAILY_TEMPERATURE_SQL,
    "hotel_period_temperature": HOTEL_PERIOD_TEMPERATURE_SQL,
    "hotel_hottest_days": HOTEL_HOTTEST_DAYS_SQL,
    "hot_cell_skew_report": HOT_CELL_SKEW_REPORT_SQL,
    "daily_cell_stats": DAILY_CELL_STATS_SQL,
    "monthly_cell_average": MONTHLY_CELL_AVERAGE_SQL,
    "weather_dedup_daily_average": WEATHER_DEDUP_DAILY_AVERAGE_SQL,
    "weather_unit_mismatch": WEATHER_UNIT_MISMATCH_SQL,
    "weather_reading_quarantine": WEATHER_READING_QUARANTINE_SQL,
    "cell_bounds": CELL_BOUNDS_SQL,
    "station_daily_readings": STATION_DAILY_READINGS_SQL,
    "geocode_answer_conflicts": GEOCODE_ANSWER_CONFLICTS_SQL,
    "cell_weather_coverage": CELL_WEATHER_COVERAGE_SQL,
}
