"""Sources and sinks: Parquet tables, CSV cubes, JSON documents, fetched datasets."""
