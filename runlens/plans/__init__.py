"""Named end-to-end jobs with their default parameters, each a function of (spark, table_root)."""
