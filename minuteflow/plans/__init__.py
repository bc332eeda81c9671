"""End-to-end jobs over a data set folder: each takes (spark, base_dir) and returns a DataFrame."""
