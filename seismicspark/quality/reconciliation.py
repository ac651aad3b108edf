"""Reconciliation of a replica against its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import concat_matching_names
from seismicspark.functions.times import utc_time
from seismicspark.operators.skew import salted_join


def reconcile(source: DataFrame, replica: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per mismatched `key`, classified as 'missing', 'extra', 'changed' or 'duplicated'.

    `key` must be unique in `source`. The replica may contain duplicate keys, and its rows with a null key are
    ignored. Values are compared directly rather than by hash, so `changed_columns` can list every differing column.
    """
    value_columns = [name for name in source.columns if name != key]
    replica_rows = replica.filter(F.col(key).isNotNull()).select(
        key, F.struct(*value_columns).alias("copy")
    )
    joined = salted_join(
        replica_rows,
        source.select(key, F.struct(*value_columns).alias("source")),
        [key],
        "left",
    )
    diff_exprs = {
        name: f"copy.`{name}` IS DISTINCT FROM source.`{name}`"
        for name in value_columns
    }
    per_key = joined.groupBy(key).agg(
        F.expr("count(*) AS copy_rows"),
        F.expr("every(source IS NULL) AS is_extra"),
        F.expr(f"every({' OR '.join(diff_exprs.values())}) AS is_changed"),
        concat_matching_names(
            {name: f"any({expr})" for name, expr in diff_exprs.items()}
        ).alias("differing"),
    )
    replica_mismatches = per_key.filter(
        "is_extra OR is_changed OR copy_rows > 1"
    ).selectExpr(
        key,
        "CASE WHEN is_extra THEN 'extra' WHEN is_changed THEN 'changed' ELSE 'duplicated' END AS finding",
        "copy_rows",
        "if(is_extra, NULL, differing) AS changed_columns",
    )
    missing = source.join(replica.select(key).distinct(), key, "left_anti")
    return replica_mismatches.union(missing.selectExpr(key, "'missing'", "0", "NULL"))


def lag_by_network(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return row counts, latest update times and replication lag for each network in either table.

    Unlike `reconcile`, this needs no join, so it is cheap enough to run between syncs.
    """
    combined = source.selectExpr("net", "updated", "true AS in_source").union(
        replica.selectExpr("net", "updated", "false")
    )
    source_latest, replica_latest = (
        F.expr(f"max(updated) FILTER (WHERE {condition})")
        for condition in ("in_source", "NOT in_source")
    )
    return combined.groupBy("net").agg(
        F.expr("count_if(in_source) AS source_rows"),
        F.expr("count_if(NOT in_source) AS copy_rows"),
        utc_time(source_latest).alias("source_updated_at"),
        utc_time(replica_latest).alias("copy_updated_at"),
        (source_latest - replica_latest).alias("lag_ms"),
    )
