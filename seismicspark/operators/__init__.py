"""Distributed operators that keep partitions balanced under key or spatial skew."""
