"""Read-only audits and dry runs of loads into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.columns import concat_matching_names
from seismicspark.functions.coordinates import LOCATION_COLUMNS, with_position
from seismicspark.operators.ordered import build_ordered_groups, previous
from seismicspark.plans.ingest import parse_requested_features
from seismicspark.sources import geojson
from seismicspark.sources.feed import POLL_ORDER, FeedRequest


def audit_loads(
    responses: DataFrame, target: DataFrame, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Count the rows each response would insert and overwrite if all were loaded into `target` in fetch order.

    A row is `stale` if it overwrites one with a later `updated`. Nothing is written: each row is compared with the
    previous load of its id, falling back to the row in `target`.
    """
    parsed = parse_requested_features(responses, request, schemas.MINIMAL_FEATURE)
    features = geojson.unnest_features(parsed, *POLL_ORDER).select(
        *POLL_ORDER, "id", "properties.updated"
    )
    version = F.struct("updated")
    replaced = F.col("replaced")
    features = (
        build_ordered_groups(features, ["id"], POLL_ORDER)
        .scan(replaced=previous(version))
        .rows
    )

    first_loads = features.filter(replaced.isNull()).drop("replaced")
    first_loads = first_loads.join(
        target.select("id", version.alias("replaced")), "id", "left"
    )
    metrics = {
        "extracted": F.count("*"),
        "inserted": F.count_if(replaced.isNull()),
        "overwritten": F.count_if(replaced.isNotNull()),
        "stale": F.count_if(F.col("updated") < replaced["updated"]),
    }
    response_metrics = (
        first_loads.unionByName(features.filter(replaced.isNotNull()))
        .groupBy("response_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    outcomes = parsed.select(
        "response_id", (F.col("verdict") == "ok").alias("accepted")
    )
    return outcomes.join(response_metrics, "response_id", "left").fillna(
        0, list(metrics)
    )


def preview_upsert(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Classify each row of `batch` as an insert, an update or unchanged, and report any data an update would lose.

    An upsert never compares versions, so it can overwrite values with nulls (`erased`) or a newer version with an
    older one (`goes_back`). Coordinates are compared numerically to ignore formatting differences.
    """
    values = F.struct(*schemas.PROPERTY_COLUMNS, *LOCATION_COLUMNS)
    joined = (
        with_position(batch)
        .select("id", values.alias("new"))
        .join(with_position(target).select("id", values.alias("old")), "id", "left")
    )
    diff_conditions = {
        name: f"old.{name} IS DISTINCT FROM new.{name}"
        for name in schemas.PROPERTY_COLUMNS
    }
    diff_conditions["coordinates"] = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in LOCATION_COLUMNS
    )
    erased_flags = [
        f"int(old.{name} IS NOT NULL AND new.{name} IS NULL)"
        for name in schemas.PROPERTY_COLUMNS
    ]
    return joined.withColumn(
        "differing", concat_matching_names(diff_conditions)
    ).selectExpr(
        "id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS change",
        "if(old IS NULL, '', differing) AS changed_columns",
        f"{' + '.join(erased_flags)} AS erased",
        "coalesce(new.updated < old.updated, false) AS goes_back",
    )
