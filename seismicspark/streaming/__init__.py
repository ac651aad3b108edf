"""Structured Streaming jobs over feed deliveries.

An event can be revised at any time, so no job uses a watermark or drops late data. Results depend only on the set
of deliveries processed, regardless of micro-batch boundaries, batch order, or a batch being reprocessed after a
restart.
"""
