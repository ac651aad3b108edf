"""Relationships between catalog events: duplicate reports, clusters, aftershocks and triggering.

Inputs are raw event tables in which `id` must be unique.
"""
