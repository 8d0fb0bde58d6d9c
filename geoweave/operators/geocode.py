"""Building geocoder lookup keys and resolving them to coordinates.

Keys come from a row's country, city and address. They are resolved
either against a gazetteer table (the geocoder's answers, one row per
candidate) with a join, or through a pluggable external resolver called
once per distinct key. Both give the first candidate: the smallest
``result_rank``, then the smallest ``lat``, then ``lng``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators.calls import CallFailed, NoAnswer, TimedCalls
from geoweave.operators.joins import left_join_by_key
from geoweave.sources.parquet import path_exists
from geoweave.storage import scratch_path, store

log = logging.getLogger("geoweave.geocode")

KEY = "query"


def country_name_table(countries: DataFrame, code: str = "code", name: str = "name") -> DataFrame:
    """One (code, name) row per upper-case code.

    Country codes are two-letter, so this table has at most 676 rows and is
    always safe to broadcast.
    """
    return countries.groupBy(F.col(code).alias("_code")).agg(F.min(name).alias("_name"))


def with_country_name(
    df: DataFrame,
    countries: DataFrame,
    country: str = "country",
    out: str = "country_name",
) -> DataFrame:
    """Adds the English country name of an alpha-2 code.

    The country value is upper-cased (full Unicode) and matched exactly,
    without trimming; with no match the upper-cased value itself is used,
    and null stays null.
    """
    names = F.broadcast(country_name_table(countries))
    upper = F.upper(df[country])
    joined = df.join(names, upper == names["_code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.upper(F.col(country)))).drop(
        "_code", "_name"
    )


def lookup_key(country_name: str, city: str, address: str) -> F.Column:
    """The lookup key sent to the geocoder.

    * null city: null;
    * address holding the city (case-sensitive literal): the address as it
      is when it has a comma or the city is empty, else the address with
      every occurrence of the city replaced by ``", " + city + ","``;
    * otherwise ``city + ", " + country name``, or null without a country.
    """
    city_c, addr_c, name_c = F.col(city), F.col(address), F.col(country_name)
    holds_city = addr_c.isNotNull() & addr_c.contains(city_c)
    return (
        F.when(city_c.isNull(), F.lit(None).cast("string"))
        .when(holds_city & (addr_c.contains(",") | (city_c == F.lit(""))), addr_c)
        .when(holds_city, F.replace(addr_c, city_c, F.concat(F.lit(", "), city_c, F.lit(","))))
        .when(name_c.isNull(), F.lit(None).cast("string"))
        .otherwise(F.concat(city_c, F.lit(", "), name_c))
    )


def with_lookup_key(
    df: DataFrame,
    countries: DataFrame,
    country: str = "country",
    city: str = "city",
    address: str = "address",
    out: str = KEY,
) -> DataFrame:
    """Adds the geocoder lookup key of every row (see ``lookup_key``)."""
    named = with_country_name(df, countries, country=country, out="_country_name")
    return named.withColumn(out, lookup_key("_country_name", city, address)).drop("_country_name")


def first_candidates(gazetteer: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: the first candidate's ``lat`` and ``lng``.

    Keys compare exactly (case, spaces and Unicode significant). Repeated
    candidate rows collapse here, so a later join never multiplies rows.
    """
    best = F.min(F.struct("result_rank", "lat", "lng")).alias("_best")
    return gazetteer.groupBy(key).agg(best).select(
        key, F.col("_best.lat").alias("lat"), F.col("_best.lng").alias("lng")
    )


def lookup_coordinates(df: DataFrame, gazetteer: DataFrame, key: str = KEY, **join_options) -> DataFrame:
    """Adds ``lat`` and ``lng`` of each row's first candidate; null key or miss gives nulls.

    The row count never changes.
    """
    return left_join_by_key(df, first_candidates(gazetteer, key), key, **join_options)


Candidate = tuple[int, float, float]
Resolver = Callable[[str, float], Iterable[Candidate]]

RESOLVED_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lng", T.FloatType()),
    ]
)


def _first(candidates: Iterable[Candidate]) -> tuple[float | None, float | None]:
    best = min(((int(r), float(a), float(b)) for r, a, b in candidates), default=None)
    return (None, None) if best is None else (best[1], best[2])


class _FirstAnswer:
    """A resolver that gives only its first candidate."""

    def __init__(self, resolver: Resolver):
        self.resolver = resolver
        self.close = getattr(resolver, "close", None)

    def __call__(self, query: str, timeout: float) -> tuple[float | None, float | None]:
        return _first(self.resolver(query, timeout))


def _resolve_partitions(
    resolver_factory: Callable[[], Resolver], timeout: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        calls = TimedCalls(lambda: _FirstAnswer(resolver_factory()))
        try:
            for batch in batches:
                lats, lngs = [], []
                for query in batch[KEY]:
                    lat = lng = None
                    try:
                        lat, lng = calls.call(query, timeout, timeout=timeout)
                    except NoAnswer:
                        log.warning("geocoder gave no answer within %.1fs for %r", timeout, query)
                    except CallFailed as exc:
                        log.warning("geocoder failed for %r: %s", query, exc)
                    lats.append(lat)
                    lngs.append(lng)
                yield pd.DataFrame(
                    {
                        KEY: batch[KEY],
                        "lat": pd.array(lats, dtype="Float32"),
                        "lng": pd.array(lngs, dtype="Float32"),
                    }
                )
        finally:
            calls.close()

    return run


def resolve_queries(
    keys: DataFrame,
    resolver_factory: Callable[[], Resolver],
    key: str = KEY,
    parallelism: int = 8,
    timeout: float = 5.0,
) -> DataFrame:
    """Resolve distinct keys through an external geocoder; the result is a gazetteer.

    ``resolver_factory`` runs once per task, and again after a late call. It returns a callable
    ``resolver(query, timeout)`` giving ``(result_rank, lat, lng)``
    candidates. Each distinct non-null key is resolved once; a miss, an
    error or no answer within ``timeout`` seconds is logged and gives null.
    ``parallelism`` is the number of tasks and caps the calls that run at once.
    Calls run in a process beside their task; a late one is ended with its process,
    so a call that never returns costs no more than ``timeout``.
    The answers are written to the shared checkpoint folder before they are
    returned, so later actions never call the geocoder again.
    """
    distinct = (
        keys.select(F.col(key).alias(KEY))
        .where(F.col(KEY).isNotNull())
        .distinct()
        .repartition(parallelism, KEY)
    )
    resolved = distinct.mapInPandas(_resolve_partitions(resolver_factory, timeout), RESOLVED_SCHEMA)
    return store(resolved, "geocoder-answers")


CACHE_SCHEMA = T.StructType(
    list(RESOLVED_SCHEMA.fields) + [T.StructField("first_batch", T.IntegerType())]
)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The lookup cache at ``path``; empty when nothing was stored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def upsert_cache(
    spark: SparkSession,
    path: str,
    keys: DataFrame,
    batch: int,
    resolve: Callable[[DataFrame], DataFrame],
    key: str = KEY,
) -> DataFrame:
    """Merge a batch's keys into the lookup cache at ``path``.

    Only distinct non-null keys missing from the cache are resolved, with
    ``resolve`` (keys -> ``query, lat, lng``), and appended with their batch
    number; keys already present stay unchanged. Running the same batch
    again resolves nothing. Returns the cache after the merge.
    """
    new_keys = (
        keys.select(F.col(key).alias(KEY))
        .where(F.col(KEY).isNotNull())
        .distinct()
        .join(read_cache(spark, path).select(KEY), KEY, "left_anti")
    )
    answers = resolve(new_keys).select(
        KEY,
        F.col("lat").cast("float").alias("lat"),
        F.col("lng").cast("float").alias("lng"),
        F.lit(batch).cast("int").alias("first_batch"),
    )
    # Stage the answers first: the cache is both read (for new keys) and
    # appended to, and the answers must not be recomputed mid-write.
    staged = store(answers, "cache-batch")
    staged.write.mode("append").parquet(path)
    return read_cache(spark, path)


def new_cache_path(spark: SparkSession) -> str:
    return scratch_path(spark, "geocode-cache")


def answer_conflicts(gazetteer: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose candidates at the best (smallest) rank hold more than one position.

    One row per such key: ``best_rank``, ``positions`` (distinct lat/lng
    pairs at that rank) and ``candidates`` (all rows of the key). The lookup
    breaks such ties by the smaller position; these keys deserve a look.
    """
    best = gazetteer.groupBy(key).agg(
        F.min("result_rank").alias("best_rank"), F.count(F.lit(1)).alias("candidates")
    )
    at_best = gazetteer.join(best, key).where(F.col("result_rank") == F.col("best_rank"))
    positions = at_best.groupBy(key, "best_rank", "candidates").agg(
        F.count_distinct(F.struct("lat", "lng")).alias("positions")
    )
    return positions.where(F.col("positions") > 1).select(key, "best_rank", "positions", "candidates")
