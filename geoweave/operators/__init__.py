"""DataFrame -> DataFrame operators of the hotel and weather enrichment."""
