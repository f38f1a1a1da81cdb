"""Jobs: one function per query, taking (spark, base_dir) and returning a DataFrame."""
