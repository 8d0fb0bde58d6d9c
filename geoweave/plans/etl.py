"""The batch job: hotel CSV feed + weather Parquet -> day-partitioned enriched Parquet.

Run it with ``python -m geoweave.plans.etl --hotels DIR --weather PATH
(--gazetteer PATH | --resolver MODULE:FACTORY) --countries PATH [--results PATH] [--overwrite]``. The
target defaults to the ``RESULTS_PATH`` environment variable.

The job refuses to write into an existing target unless overwrite is asked
for. A run that stops part-way leaves no ``_SUCCESS`` marker, and
``read_results`` treats such a folder as holding no committed output; a
rerun with overwrite replaces whatever the stopped run left.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import os
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.geocode import Resolver
from geoweave.plans.enrich import hotel_weather, hotels_union
from geoweave.plans.reports import enriched_for_dates
from geoweave.schema import DATE_COLUMNS, RESULT_COLUMNS, RESULT_SCHEMA
from geoweave.sources.csv import read_hotels_csv
from geoweave.sources.parquet import as_ymd, read_partitioned, replace_partitions, write_partitioned

RESULTS_ENV = "RESULTS_PATH"


def results_target(explicit: str | None = None) -> str:
    """The output folder: ``explicit`` or the ``RESULTS_PATH`` environment variable."""
    target = explicit or os.environ.get(RESULTS_ENV)
    if not target:
        raise ValueError(f"no output location: pass one or set {RESULTS_ENV}")
    return target


def as_result(df: DataFrame) -> DataFrame:
    """The output columns in order, calendar columns as int."""
    return df.select(
        *[F.col(c).cast("int").alias(c) if c in DATE_COLUMNS else F.col(c) for c in RESULT_COLUMNS]
    )


def enrich(
    spark: SparkSession,
    hotels_csv: str,
    weather_path: str,
    gazetteer_path: str | None,
    countries_path: str,
    resolver_factory: Callable[[], Resolver] | None = None,
    header: bool = False,
    parallelism: int = 8,
    timeout: float = 5.0,
) -> DataFrame:
    """The enriched hotel-day rows, not yet written."""
    hotels = read_hotels_csv(spark, hotels_csv, header=header, recursive=True)
    weather = spark.read.parquet(weather_path)
    gazetteer = spark.read.parquet(gazetteer_path) if gazetteer_path else None
    countries = spark.read.parquet(countries_path)
    return as_result(
        hotel_weather(
            hotels, weather, gazetteer, countries,
            resolver_factory=resolver_factory, parallelism=parallelism, timeout=timeout, by_day=True,
        )
    )


def run(
    spark: SparkSession,
    hotels_csv: str,
    weather_path: str,
    gazetteer_path: str | None,
    countries_path: str,
    results: str | None = None,
    overwrite: bool = False,
    resolver_factory: Callable[[], Resolver] | None = None,
    header: bool = False,
    parallelism: int = 8,
    timeout: float = 5.0,
) -> str:
    """Run the whole job and return the folder written."""
    target = results_target(results)
    rows = enrich(
        spark, hotels_csv, weather_path, gazetteer_path, countries_path, resolver_factory, header,
        parallelism, timeout,
    )
    write_partitioned(rows, target, mode="overwrite" if overwrite else "errorifexists")
    return target


def read_results(spark: SparkSession, target: str, committed_only: bool = True) -> DataFrame:
    """The job's output with its fixed schema (null-date rows read back as nulls)."""
    return read_partitioned(spark, target, RESULT_SCHEMA, committed_only=committed_only)


def rerun_days(
    spark: SparkSession,
    hotels: DataFrame,
    weather: DataFrame,
    gazetteer: DataFrame,
    countries: DataFrame,
    target: str,
    days: Iterable[dt.date],
) -> DataFrame:
    """Recompute the given days and replace only their partitions of ``target``.

    A day without rows is left with none. Returns the recomputed rows. Other days and the null-date partition keep
    their files.
    """
    days = [as_ymd(day) for day in days]
    rows = as_result(enriched_for_dates(hotels_union(hotels, gazetteer, countries), weather, days))
    replace_partitions(rows, target, days, balance=False)
    return read_partitioned(spark, target, RESULT_SCHEMA, dates=days)


def load_resolver(name: str, key_variable: str | None = None) -> Callable[[], Resolver]:
    """The resolver factory ``module:factory``; the module must be importable on the executors too.

    With ``key_variable`` the factory is called with the value of that environment
    variable, read here, so the service's access key appears in no command line.
    """
    module, _, attribute = name.partition(":")
    factory = getattr(importlib.import_module(module), attribute)
    if key_variable is None:
        return factory
    if not os.environ.get(key_variable):
        raise ValueError(f"no access key for the geocoder: set {key_variable}")
    return partial(factory, os.environ[key_variable])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--hotels", required=True, help="folder of headerless hotel CSV files")
    parser.add_argument("--weather", required=True, help="weather readings Parquet folder")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--gazetteer", help="geocoder answers Parquet table")
    source.add_argument("--resolver", help="live geocoder, as module:factory")
    parser.add_argument(
        "--geocoder-key-variable", help="environment variable with the access key that the factory takes"
    )
    parser.add_argument("--geocoder-calls", type=int, default=8, help="calls to the live geocoder at once")
    parser.add_argument("--geocoder-timeout", type=float, default=5.0, help="seconds a call may take")
    parser.add_argument("--countries", required=True, help="country code/name Parquet table")
    parser.add_argument("--results", help=f"output folder (default: ${RESULTS_ENV})")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output")
    parser.add_argument(
        "--header", action="store_true", help="skip a header line in each CSV file (default: none)"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("hotel-weather").getOrCreate()
    try:
        run(
            spark, args.hotels, args.weather, args.gazetteer, args.countries, args.results,
            overwrite=args.overwrite, header=args.header,
            resolver_factory=load_resolver(args.resolver, args.geocoder_key_variable) if args.resolver else None,
            parallelism=args.geocoder_calls, timeout=args.geocoder_timeout,
        )
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
