"""Sources and sinks: the stage, Parquet tables and the paginated feed."""
