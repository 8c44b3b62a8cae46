"""Domain jobs. Each public job takes (spark, data_dir) and returns a DataFrame; it reads the raw tables
with their declared schemas from ``data_dir``."""
