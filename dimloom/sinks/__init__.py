"""Output sinks: partitioned Parquet, tables that support upserts, the dimension store and the quarantine."""
