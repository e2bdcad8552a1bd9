"""Sources and sinks: Parquet tables, CSV landing files, label files and catalog tables."""
