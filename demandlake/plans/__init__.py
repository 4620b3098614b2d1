"""The named jobs. Each is a function of (spark, data_root, ...) returning a DataFrame."""
