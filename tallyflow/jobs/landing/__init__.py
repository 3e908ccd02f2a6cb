"""Raw file ingestion: validation, partitioning by day and missing-value profiling."""
