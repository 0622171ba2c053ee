"""Parsing, validation, storage, comparison and calendar expansion of static GTFS timetables."""
