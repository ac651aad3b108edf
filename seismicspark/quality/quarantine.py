"""Split a raw table into deduplicated clean events and quarantined rows with rejection reasons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.columns import case_when, all_not_null
from seismicspark.functions.coordinates import LOCATION_COLUMNS, with_position
from seismicspark.functions.times import epoch_ms
from seismicspark.operators.skew import lookup_join
from seismicspark.quality import rules
from seismicspark.session import materialize, materialize_with_count, run_concurrently
from seismicspark.sources.tables import StoredTable

CLEAN_EVENTS_SCHEMA = f"{schemas.RAW_EVENTS}, copies bigint"
QUARANTINED_EVENTS_SCHEMA = f"{CLEAN_EVENTS_SCHEMA}, verdict string"


def with_verdicts(raw: DataFrame, as_of: date) -> DataFrame:
    """Return each distinct row with its number of `copies` and a `verdict`: 'clean' or the first rule it fails."""
    distinct_rows = materialize(
        raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    )
    multi_version_ids, multi_version_count = materialize_with_count(
        distinct_rows.filter(all_not_null("id"))
        .groupBy("id", "updated")
        .agg(F.count("*").alias("rows"))
        .groupBy("id")
        .agg(
            F.max(F.struct("updated", "rows")).alias("newest"),
            F.sum("rows").alias("versions"),
        )
        .filter(F.col("versions") > 1)
    )
    rejection_rules = {
        "no_id": F.col("id").isNull(),
        "superseded": F.col("newest").isNotNull()
        & ~F.col("updated").eqNullSafe(F.col("newest.updated")),
        "conflict": F.col("newest.rows") > 1,
        "incomplete": ~all_not_null(
            "mag", "sig", "time", "net", "code", *LOCATION_COLUMNS
        ),
        "bad_position": rules.bad_position(),
        "bad_value": rules.bad_magnitude()
        | rules.bad_significance()
        | rules.bad_tsunami_flag(),
        "future": F.col("time") > epoch_ms(as_of),
    }
    enriched = with_position(
        lookup_join(
            distinct_rows, multi_version_ids, multi_version_count, ["id"], "left"
        )
    )
    return enriched.select(
        *distinct_rows.columns,
        case_when(rejection_rules, otherwise="clean").alias("verdict"),
    )


def quarantine_invalid_rows(
    raw: DataFrame, clean_table: StoredTable, quarantine_table: StoredTable, as_of: date
) -> None:
    """Overwrite `clean_table` with the valid rows of `raw` and `quarantine_table` with the rejected rows.

    The tables use `CLEAN_EVENTS_SCHEMA` and `QUARANTINED_EVENTS_SCHEMA` respectively.
    """
    validated = with_verdicts(raw, as_of)
    is_clean = F.col("verdict") == "clean"
    run_concurrently(
        raw.sparkSession,
        lambda: clean_table.overwrite(validated.filter(is_clean)),
        lambda: quarantine_table.overwrite(validated.filter(~is_clean)),
    )
