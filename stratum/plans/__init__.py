"""Jobs: one function of (spark, data_dir) per query."""
