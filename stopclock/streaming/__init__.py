"""Structured Streaming jobs.

Late-arriving polls are never dropped, so no job uses a watermark. Results are independent of batch
boundaries, arrival order, redeliveries and restarts.
"""
