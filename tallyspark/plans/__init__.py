"""The named jobs: each takes (spark, data_dir) or DataFrames and returns a DataFrame."""
