"""starloom: dimensional modelling and warehouse loading on Spark.

Turns raw activity logs, song catalogs, product records and reviews into star
schemas and query-shaped lookup tables. Every step is a DataFrame transformation
planned by Catalyst; only check reports and scalars reach the driver.

Subpackages:
    functions  column expressions (time, keys, text cleaning)
    sources    file readers (JSON trees, JSON lines with rejects, CSV, Parquet)
    operators  filters, matches, keys, merges, sinks and quality checks
    plans      the music star, lookup tables, the review star and whole jobs
    streaming  incremental loads of arriving log files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
