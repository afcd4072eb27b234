"""Jobs over the pipeline's tables: each takes (spark, tables_dir, ...) and returns a DataFrame."""
