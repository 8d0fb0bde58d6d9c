"""Column expressions: geohash cells (``geoweave.functions.geohash``)."""
