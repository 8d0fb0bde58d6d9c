"""Jobs over a warehouse folder holding the landed tables.

Each function takes a SparkSession and the folder that holds
``hotels.parquet``, ``hotel_lines.parquet``, ``weather_readings.parquet``,
``geocode_results.parquet`` (the geocoder's answers, used as gazetteer) and
``country_codes.parquet``, and returns a DataFrame. Jobs that must persist
something (quarantine tables, the lookup cache, a written copy) write it
under the shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geohash import geohash
from geoweave.operators import cells as cell_ops
from geoweave.operators import geocode as geo
from geoweave.operators import hotels as hotel_ops
from geoweave.operators import stations as station_ops
from geoweave.operators import summaries
from geoweave.operators import weather as weather_ops
from geoweave.operators.forecast import forecast
from geoweave.operators.joins import left_join_by_key
from geoweave.operators.similar import closest_known, same_places
from geoweave.operators.versions import merge_deliveries
from geoweave.plans import enrich, reports
from geoweave.schema import HOTEL_COLUMNS, WEATHER_COLUMNS
from geoweave.sources.csv import audit_csv_lines, parse_csv_lines
from geoweave.sources.parquet import read_partitioned, write_partitioned
from geoweave.sources.tables import read_table
from geoweave.storage import Successor, materialise, scratch_path


def _hotels(spark, tables):
    return read_table(spark, tables, "hotels").select(*HOTEL_COLUMNS)


def _weather(spark, tables):
    return read_table(spark, tables, "weather_readings")


def _gazetteer(spark, tables):
    return read_table(spark, tables, "geocode_results")


def _countries(spark, tables):
    return read_table(spark, tables, "country_codes")


def _union(spark, tables):
    return enrich.hotels_union(_hotels(spark, tables), _gazetteer(spark, tables), _countries(spark, tables))


def _joined(spark, tables, keep_cell=False):
    return enrich.hotel_weather(
        _hotels(spark, tables),
        _weather(spark, tables),
        _gazetteer(spark, tables),
        _countries(spark, tables),
        keep_cell=keep_cell,
    )


# Hotel feed: scan, split and repair.

def csv_typed_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The raw hotel CSV lines parsed with the fixed seven-column schema."""
    return parse_csv_lines(read_table(spark, tables, "hotel_lines"))


def hotel_csv_line_audit(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Every feed line classified; lines that are not ok also go to the new table ``quarantine``."""
    audit = audit_csv_lines(
        read_table(spark, tables, "hotel_lines"), keep=("line_id", "src_file", "line_no", "line")
    )
    if quarantine:
        audit.where(F.col("status") != "ok").write.parquet(quarantine)
    return audit.drop("line")


def filter_located(spark: SparkSession, tables: str) -> DataFrame:
    """Hotel rows with both coordinates present (NaN counts as present), whatever their id."""
    return hotel_ops.located(_hotels(spark, tables))


def filter_repairable(spark: SparkSession, tables: str) -> DataFrame:
    """Hotel rows with an id and at least one missing coordinate: the rows the job geocodes."""
    return hotel_ops.repairable(_hotels(spark, tables))


def hotels_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the job drops (no id, a missing coordinate), written to a quarantine table."""
    path = scratch_path(spark, "hotel-quarantine")
    hotel_ops.unrepairable(_hotels(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def geohash_tag_hotels(spark: SparkSession, tables: str) -> DataFrame:
    """Every hotel row with the precision-4 cell of its float coordinates; null in, null out."""
    return hotel_ops.with_cell(_hotels(spark, tables))


def geohash_tag_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading with the precision-4 cell of its double coordinates; invalid points get null."""
    return cell_ops.tag_readings(_weather(spark, tables).select(*WEATHER_COLUMNS))


def geohash_tag_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct station position encoded at precisions 1, 4, 7 and 12."""
    stations = (
        _weather(spark, tables)
        .select("lat", "lng")
        .where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .distinct()
    )
    return stations.select(
        "lat", "lng", *[geohash("lat", "lng", p).alias(f"cell_p{p}") for p in (1, 4, 7, 12)]
    )


def country_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct hotel country value with the country name used in lookup keys."""
    values = _hotels(spark, tables).select("country").distinct()
    return geo.with_country_name(values, _countries(spark, tables))


def geocode_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Every hotel row with the lookup key the geocoder would be sent."""
    return geo.with_lookup_key(_hotels(spark, tables), _countries(spark, tables))


def geocode_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Repairable hotel rows with their key and first candidate's position (null on a miss)."""
    return enrich.repair_lookups(_hotels(spark, tables), _gazetteer(spark, tables), _countries(spark, tables))


def apply_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Repairable hotel rows with both coordinates replaced by the looked-up position."""
    found = geocode_lookup(spark, tables)
    return hotel_ops.apply_coordinates(found.drop("query"))


def distinct_geocode_queries(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct keys the repair step resolves, with the rows and ids needing each."""
    return reports.distinct_lookup_keys(_hotels(spark, tables), _countries(spark, tables))


def geocode_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Keys no gazetteer entry answers, with how many repairable rows need them."""
    return reports.lookup_misses(_hotels(spark, tables), _gazetteer(spark, tables), _countries(spark, tables))


def geocode_closest_known_key(spark: SparkSession, tables: str) -> DataFrame:
    """Keys without an answer, with the closest key that has one and its position, so that misspelled addresses get a place."""
    gazetteer = _gazetteer(spark, tables)
    found = closest_known(geocode_misses(spark, tables), gazetteer)
    return geo.lookup_coordinates(found, gazetteer.withColumnRenamed(geo.KEY, "known_query"), "known_query").select(
        "query", "known_query", "edits", "lat", "lng"
    )


def geocode_cache_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """A new lookup cache fed by two batches: the typed hotels, then the CSV feed."""
    countries = _countries(spark, tables)
    candidates = geo.first_candidates(_gazetteer(spark, tables))

    def resolve(keys: DataFrame) -> DataFrame:
        return left_join_by_key(keys, candidates, geo.KEY)

    path = geo.new_cache_path(spark)
    batches = [_hotels(spark, tables), csv_typed_scan(spark, tables)]
    cache = None
    for number, batch in enumerate(batches, start=1):
        keys = geo.with_lookup_key(hotel_ops.repairable(batch), countries)
        cache = geo.upsert_cache(spark, path, keys, number, resolve)
    return cache.select(
        "query", "lat", "lng", F.col("lat").isNotNull().alias("resolved"), "first_batch"
    )


def hotels_located(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that already have both coordinates, tagged with their cell."""
    return enrich.hotels_located(_hotels(spark, tables))


def hotels_repaired(spark: SparkSession, tables: str) -> DataFrame:
    """Repairable rows geocoded from their key and tagged with the new cell."""
    return enrich.hotels_repaired(_hotels(spark, tables), _gazetteer(spark, tables), _countries(spark, tables))


def hotels_union(spark: SparkSession, tables: str) -> DataFrame:
    """All hotel rows ready for the join: located and repaired, duplicates kept."""
    return _union(spark, tables)


def hotel_repair_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row report: input, located, repaired, unresolved, dropped and null-cell rows."""
    return reports.repair_summary(_hotels(spark, tables), _gazetteer(spark, tables), _countries(spark, tables))


def hotel_id_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Ids delivered more than once, with how many distinct versions they have."""
    return reports.id_conflicts(_hotels(spark, tables))


def hotel_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each hotel: the typed table begins the history, and the feed's files are merged into it."""
    columns = HOTEL_COLUMNS[1:]
    first = _hotels(spark, tables).withColumn("src_file", F.lit(None).cast("string"))
    feed = parse_csv_lines(read_table(spark, tables, "hotel_lines"), keep=("src_file", "line_no", "line_id"))
    table = Successor("hotel-versions")
    history = table.store(merge_deliveries(None, first, columns))
    return table.store(merge_deliveries(history, feed, columns, order=("line_no", "line_id")))


def hotel_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Current hotels grouped with those of the same name and place, so that each real hotel counts once."""
    return same_places(hotel_version_history(spark, tables).where(F.col("valid_to").isNull()))


def hotel_position_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Located hotels whose coordinates are unusable or contradict their address, which the repair leaves as they are."""
    return reports.position_conflicts(_hotels(spark, tables), _gazetteer(spark, tables), _countries(spark, tables))


def adaptive_cell_split(spark: SparkSession, tables: str, capacity: int = 200) -> DataFrame:
    """Cells split until each holds at most ``capacity`` located hotels, for skew-aware layout."""
    return cell_ops.adaptive_cells(hotel_ops.located(_hotels(spark, tables)), capacity)


# Weather readings.

def daily_cell_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean °F and °C per day and precision-4 cell over all readings."""
    return cell_ops.daily_cell_average(_weather(spark, tables))


def coarse_cell_daily_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean °F and °C per day and precision-3 cell, from the readings themselves."""
    return cell_ops.cell_averages(_weather(spark, tables), precision=3, cell="geohash3")


def monthly_cell_average(spark: SparkSession, tables: str) -> DataFrame:
    """Mean °F and °C per month and cell, with days and readings counted."""
    return weather_ops.monthly_cell_average(_weather(spark, tables))


def daily_cell_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and cell: readings, valid °C readings, °C spread and stations."""
    return weather_ops.daily_cell_stats(_weather(spark, tables))


def weather_dedup_daily_average(spark: SparkSession, tables: str) -> DataFrame:
    """Daily cell averages after removing exact repeated readings."""
    readings = _weather(spark, tables).select(*WEATHER_COLUMNS).dropDuplicates()
    return cell_ops.daily_cell_average(readings)


def weather_reading_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Readings failing a rule, written to a quarantine table."""
    path = scratch_path(spark, "weather-quarantine")
    weather_ops.failing_readings(_weather(spark, tables).select(*WEATHER_COLUMNS)).write.parquet(path)
    return spark.read.parquet(path)


def weather_unit_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose °F and °C disagree by more than 0.2 °F, such as swapped units."""
    return weather_ops.unit_mismatches(_weather(spark, tables).select(*WEATHER_COLUMNS))


def approx_distinct_cells_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of cells with readings per day (HyperLogLog)."""
    return weather_ops.approx_distinct_cells(_weather(spark, tables))


def approx_cell_temperature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of °C per cell."""
    return weather_ops.approx_cell_quantiles(_weather(spark, tables))


def weather_station_sample(
    spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample of readings (each kept with probability ``fraction``)."""
    return weather_ops.sample_rows(_weather(spark, tables).select(*WEATHER_COLUMNS), fraction, seed)


def cell_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Bounding box and centre of every cell that has daily averages."""
    return cell_ops.cell_bounds(reports.reading_cells(_weather(spark, tables)))


def parquet_partitioned_write(spark: SparkSession, tables: str) -> DataFrame:
    """Readings written partitioned by day to a new folder, and read back."""
    weather = _weather(spark, tables).select(*WEATHER_COLUMNS)
    path = scratch_path(spark, "weather-by-day")
    write_partitioned(weather, path, balance=True)
    return read_partitioned(spark, path, schema=weather.schema)


# Hotels joined to weather.

def cell_left_join(spark: SparkSession, tables: str) -> DataFrame:
    """Located hotels left-joined to the daily averages of their cell, cell dropped."""
    located = enrich.hotels_located(_hotels(spark, tables))
    return cell_ops.join_by_cell(located, cell_ops.daily_cell_average(_weather(spark, tables)))


def hotel_weather_join(spark: SparkSession, tables: str) -> DataFrame:
    """The job's rows on the typed hotel table: hotels joined to daily cell weather, cell dropped."""
    return _joined(spark, tables)


def hotel_weather_keep_cell(spark: SparkSession, tables: str) -> DataFrame:
    """The job's rows with the hotel's cell kept, for further joins by cell."""
    return _joined(spark, tables, keep_cell=True)


def daily_cell_average_for_hotel_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Daily averages of the cells that hold at least one hotel."""
    daily = cell_ops.daily_cell_average(_weather(spark, tables))
    return reports.averages_for_hotel_cells(daily, _union(spark, tables))


def hotels_without_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Hotel rows that get no temperature: null cell, or a cell without readings."""
    return reports.hotels_without_weather(_union(spark, tables), _weather(spark, tables))


def hotel_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per hotel cell: rows, distinct ids and days with readings, to see the join fan-out."""
    daily = cell_ops.daily_cell_average(_weather(spark, tables))
    return reports.cell_counts(_union(spark, tables), daily)


def hot_cell_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 cells producing the most joined rows, with their share of all joined rows."""
    # Stored, as the report reads the counts twice: for the total and for the ranking.
    return reports.skew_report(materialise(hotel_cell_counts(spark, tables)))


def hotel_hottest_days(spark: SparkSession, tables: str) -> DataFrame:
    """Per hotel id, its three hottest days by average °F in its cells."""
    daily = cell_ops.daily_cell_average(_weather(spark, tables))
    return reports.hottest_days(_union(spark, tables), daily)


def country_daily_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Mean °C per country name and day over dated hotel rows."""
    daily = cell_ops.daily_cell_average(_weather(spark, tables))
    return reports.country_daily_temperature(_union(spark, tables), daily, _countries(spark, tables))


def hotel_period_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Per hotel id: joined rows, days with weather, mean °C and hottest °F."""
    daily = cell_ops.daily_cell_average(_weather(spark, tables))
    return reports.period_temperature(_union(spark, tables), daily)


def missing_weather_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated daily temperatures for hotels whose cell has no readings."""
    return reports.missing_weather_estimate(_union(spark, tables), _weather(spark, tables))


def hotel_nearest_station_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Each hotel's daily temperature at its nearest weather station, across cell edges."""
    return reports.nearest_station_weather(_union(spark, tables), _weather(spark, tables))


def geohash_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Hotel rows tagged with their precision-4 cell (the general tagging operator)."""
    return hotel_ops.with_cell(_hotels(spark, tables))


def drop_cell_key(spark: SparkSession, tables: str) -> DataFrame:
    """The joined hotel-day rows with the cell key removed from both sides."""
    return _joined(spark, tables, keep_cell=True).drop("geohash")


def station_daily_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Per station (lat, lng) and day: readings, distinct readings, means and ingestion span.

    Shows stations that deliver many rows a day or re-deliver the same rows,
    which distort unweighted cell means.
    """
    return weather_ops.station_daily_readings(_weather(spark, tables).select(*WEATHER_COLUMNS))


def geocode_answer_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Gazetteer keys whose best-ranked candidates disagree on the position."""
    return geo.answer_conflicts(_gazetteer(spark, tables))


def cell_weather_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and cell: the share of the month's days that have readings."""
    return weather_ops.cell_weather_coverage(_weather(spark, tables))


def weather_station_shift(spark: SparkSession, tables: str) -> DataFrame:
    """The day on which each weather station began to read differently from its neighbours."""
    return station_ops.station_shifts(_weather(spark, tables))


def daily_cell_average_adjusted(spark: SparkSession, tables: str) -> DataFrame:
    """Daily temperature of each cell, whichever of its stations reported; the stations' errors are stored too."""
    return station_ops.adjusted_daily_average(_weather(spark, tables))[0]


def weather_period_summary(
    spark: SparkSession, tables: str, first: dt.date = dt.date(2016, 8, 20), last: dt.date = dt.date(2016, 10, 5)
) -> DataFrame:
    """Temperatures of each region in a period, answered from daily summaries that are stored first."""
    path = scratch_path(spark, "daily-summaries")
    summaries.add_readings(_weather(spark, tables), path, "all")
    return summaries.summarise_period(spark, path, first, last)


def weather_station_bias(spark: SparkSession, tables: str) -> DataFrame:
    """Each weather station compared with the others in its cell, to find faulty ones."""
    return reports.station_bias(_weather(spark, tables))


def hotel_temperature_forecast(spark: SparkSession, tables: str, first: dt.date = dt.date(2016, 10, 18)) -> DataFrame:
    """The temperature of every cell with hotels on each day of the two weeks from ``first`` on."""
    cells = _union(spark, tables).select("geohash").where(F.col("geohash").isNotNull())
    return forecast(_weather(spark, tables), cells, first)
