"""Built-in queries: functions that take a SparkSession and an input directory and return a DataFrame.

Additional parameters are keyword-only. Date defaults match the sample dataset (autumn 2024).
Queries that write tables use a new scratch warehouse in the session's shared directory; use the
CLI or the job functions to maintain a persistent warehouse.
"""
