"""Sources and sinks: Parquet stages, catalog tables, versioned stores, CSV feeds, models."""
