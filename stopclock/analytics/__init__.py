"""Reports over the facts, the poll log and the timetable, written as DataFrame transformations.

Percentiles are exact. Spark computes them from per-value counts that are partially aggregated in
each map task. The values here are whole seconds or milliseconds, so the counts stay compact and
the rows of a hot key are never collected in one task.
"""
