"""geoweave: geospatial enrichment of large tables on Apache Spark.

Hotels are repaired (geocoded), tagged with geohash cells and joined to the
daily weather of their cell; see ``geoweave.plans.etl`` for the batch job,
``geoweave.plans.table_jobs`` for reports and checks, and
``geoweave.streaming`` for the streaming variants.
"""

__version__ = "0.1.0"
