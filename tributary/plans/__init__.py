"""Named analytics queries.  Each takes ``(spark, base_dir)``, where ``base_dir``
holds the Parquet tables, and returns a DataFrame without running it."""
