"""Jobs that take (spark, data_dir) and return a DataFrame."""
