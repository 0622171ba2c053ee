"""Ingestion of GTFS-Realtime feed polls into the fact table, poll log and raw archive."""
