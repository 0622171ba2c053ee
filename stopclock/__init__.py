"""Public-transit punctuality on Spark: GTFS-Realtime ingest, timetable loads and reports."""
