"""DataFrame-to-DataFrame operators: ingestion, partitions, ordered scans,
windows, watermarks, deduplication and sketches."""
