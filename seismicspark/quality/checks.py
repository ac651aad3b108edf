"""Warehouse data quality checks, their summary report, and queries for the failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismicspark.functions.columns import any_of, all_not_null
from seismicspark.functions.times import utc_literal, utc_now
from seismicspark.operators.skew import salted_join
from seismicspark.quality import rules
from seismicspark.session import materialize

Tables = Mapping[str, DataFrame]

FACT_TABLE = "fact_earthquakes"
DAILY_STATS_TABLE = "fct_earthquake_daily_stats"

PRIMARY_KEYS = {
    "raw_earthquakes": "id",
    "dim_date": "date_day",
    "dim_location": "location_id",
    "dim_source": "source_id",
    FACT_TABLE: "id",
}

# Columns that must be non-null, in addition to the primary keys.
REQUIRED_COLUMNS = {
    FACT_TABLE: [
        "magnitude",
        "significance",
        "risk_index",
        "location_id",
        "source_id",
        "event_time",
    ],
    DAILY_STATS_TABLE: [
        "event_date",
        "latitude",
        "longitude",
        "event_count",
        "avg_magnitude",
        "activity_score",
    ],
}

# Maps each foreign key of the fact table to the dimension it references.
FOREIGN_KEYS = {"location_id": "dim_location", "source_id": "dim_source"}

# The column that identifies a failing row in each table.
_ROW_ID_COLUMNS = {
    **PRIMARY_KEYS,
    "raw_earthquakes": "url",
    DAILY_STATS_TABLE: "event_date",
}


@dataclass(frozen=True)
class ValueCheck:
    name: str
    column: str
    fails: Column


def fact_value_checks(as_of: date | None = None) -> list[ValueCheck]:
    """Return the fact table's four value checks. Events after `as_of` (default: now) count as future events."""
    return [
        ValueCheck("magnitude_range", "magnitude", rules.bad_magnitude("magnitude")),
        ValueCheck(
            "significance_range", "significance", rules.bad_significance("significance")
        ),
        ValueCheck(
            "tsunami_binary", "tsunami_caused", rules.bad_tsunami_flag("tsunami_caused")
        ),
        ValueCheck(
            "no_future_events",
            "event_time",
            F.col("event_time") > utc_literal(as_of or utc_now()),
        ),
    ]


def _required_columns(table: str) -> list[str]:
    key_columns = [PRIMARY_KEYS[table]] if table in PRIMARY_KEYS else []
    return key_columns + REQUIRED_COLUMNS.get(table, [])


def find_failing_rows(
    df: DataFrame, checks: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Return one row per input row and failed check, with the check name in `label_column`."""
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    labelled = df.filter(any_of(checks.values())).withColumn(
        label_column, F.explode(failed_checks)
    )
    return labelled.filter(F.col(label_column).isNotNull())


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.expr("count(*) AS occurrences"))
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their `occurrences`."""
    return _count_occurrences(df, column).filter("occurrences > 1")


def find_orphaned_values(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of `column` missing from `parent_df`, with their `occurrences` in `child_df`."""
    return _count_occurrences(child_df, column).join(parent_df, column, "left_anti")


def _aggregate_check_results(
    df: DataFrame, failure_aggs: Mapping[tuple[str, str, str], Column]
) -> DataFrame:
    """Return one report row per (table, check, column), computed in a single aggregation of `df`."""
    counts = df.agg(
        *[
            count.alias(f"count_{index}")
            for index, count in enumerate(failure_aggs.values())
        ]
    )
    stack_rows = [
        f"'{table}', '{check}', '{column}', coalesce(count_{index}, 0)"
        for index, (table, check, column) in enumerate(failure_aggs)
    ]
    return counts.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (table_name, check_name, column_name, failures)"
    )


def report(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Run all 29 checks and return the failure count of each. A failed check does not abort the run.

    All checks on a table share one scan and one aggregation by primary key. For a referenced dimension, that
    aggregation also includes the fact table's foreign keys.
    """
    range_checks = {
        FACT_TABLE: {check.column: check.fails for check in fact_value_checks(as_of)},
        "dim_location": {"coordinates": rules.bad_position()},
    }
    table_reports = []
    for table in _ROW_ID_COLUMNS:
        row_checks = {
            (table, "not_null", column): F.col(column).isNull()
            for column in _required_columns(table)
        }
        row_checks |= {
            (table, "range", column): condition
            for column, condition in range_checks.get(table, {}).items()
        }
        flags = {
            f"fails_{index}": condition.cast("long")
            for index, condition in enumerate(row_checks.values())
        }
        df = tables[table].withColumns(flags)
        failure_aggs = dict(zip(row_checks, map(F.sum, flags)))
        if key := PRIMARY_KEYS.get(table):
            df = df.selectExpr(key, *flags, "1 AS holders", "0 AS referrers")
            failure_aggs[table, "unique", key] = F.expr(
                f"count_if({key} IS NOT NULL AND holders > 1)"
            )
            if FOREIGN_KEYS.get(key) == table:
                references = (
                    tables[FACT_TABLE]
                    .filter(all_not_null(key))
                    .selectExpr(key, "0 AS holders", "1 AS referrers")
                )
                df = df.unionByName(references, allowMissingColumns=True)
                failure_aggs[FACT_TABLE, "relationships", key] = F.expr(
                    "sum(if(holders = 0, referrers, 0))"
                )
            df = df.groupBy(key).agg(
                *[F.sum(name).alias(name) for name in (*flags, "holders", "referrers")]
            )
        table_reports.append(_aggregate_check_results(df, failure_aggs))
    return reduce(DataFrame.unionByName, table_reports).withColumn(
        "passed", F.col("failures") == 0
    )


def find_missing_values(tables: Tables) -> DataFrame:
    """Return one row for each null value in a required column."""

    def find_nulls(table: str, row_id_column: str) -> DataFrame:
        null_checks = {
            column: F.col(column).isNull() for column in _required_columns(table)
        }
        return find_failing_rows(tables[table], null_checks, "column_name").select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.col(row_id_column).cast("string").alias("row_ref"),
        )

    return reduce(
        DataFrame.unionByName,
        [find_nulls(table, column) for table, column in _ROW_ID_COLUMNS.items()],
    )


def find_invalid_fact_values(facts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per fact row and failed value check."""
    checks = fact_value_checks(as_of)
    failing_rows = find_failing_rows(
        facts, {check.name: check.fails for check in checks}, "check_name"
    )
    return failing_rows.select("check_name", "id", *[check.column for check in checks])


def find_orphaned_facts(
    tables: Tables, output_columns: Sequence[str] = ("id", "event_time")
) -> DataFrame:
    """Return one row per fact row and non-null foreign key that has no match in its dimension."""

    def find_orphans(key: str, dimension: str) -> DataFrame:
        keyed_facts = (
            tables[FACT_TABLE]
            .filter(F.col(key).isNotNull())
            .select(*output_columns, key)
        )
        unmatched = salted_join(
            keyed_facts, tables[dimension].select(key), [key], "left_anti"
        )
        return unmatched.select(*output_columns, F.lit(key).alias("column_name"))

    return reduce(
        DataFrame.unionByName,
        [find_orphans(key, dimension) for key, dimension in FOREIGN_KEYS.items()],
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the duplicate ids in the raw and fact tables. `versions` is 1 for exact duplicates.

    Ids are counted first, so full rows are compared only for the few that are duplicated.
    """
    duplicate_ids = materialize(find_duplicate_values(raw, "id").select("id"))
    duplicate_rows = salted_join(
        raw.filter(F.col("id").isNotNull()), duplicate_ids, ["id"], "left_semi"
    )
    versions = duplicate_rows.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    table_filters = {
        "raw_earthquakes": F.lit(True),
        FACT_TABLE: F.col("mag").isNotNull(),
    }
    return (
        find_failing_rows(versions, table_filters, "table_name")
        .groupBy("table_name", "id")
        .agg(F.sum("copies").alias("occurrences"), F.count("*").alias("versions"))
        .filter("occurrences > 1")
    )
