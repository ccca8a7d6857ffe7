"""End-to-end jobs. Each takes a Spark session and the folder holding the
input tables (``fcst_hourly``, ``obs_hourly``, ``dst_periods``,
``station_ref`` as Parquet) and returns one result DataFrame."""
