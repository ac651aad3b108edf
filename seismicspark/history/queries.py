"""Queries over the delivery history in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismicspark.history import reviews, revisions
from seismicspark.sources import datasets
