"""Generic DataFrame operators: reshaping, keys, lookups, incremental merges
and ordered sequences.  They take column names and know nothing of weather."""
