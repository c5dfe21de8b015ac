"""Named analyses: each takes (spark, data_dir, parameters) and returns a DataFrame."""
