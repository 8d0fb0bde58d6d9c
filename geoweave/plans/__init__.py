"""Jobs composed from the operators: the enrichment job, its reports and runners."""
