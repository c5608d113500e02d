"""File readers: JSON trees, JSON lines with rejects, CSV, Parquet, resharding."""
