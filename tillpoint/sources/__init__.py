"""Sources and sinks: typed table reads, raw request ingestion and snapshot writes."""
