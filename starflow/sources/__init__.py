"""Sources and sinks: the poll log, archive documents, stored CSV tables,
geocoder replies, the raw history and published tables."""
