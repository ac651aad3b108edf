"""Exact column profiling in a single table scan."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)


def _typed_value_sql(index: int, field: StructField) -> str:
    """Build SQL for a struct that stores a value in its BIGINT, DOUBLE or STRING field, whichever is lossless."""
    is_integral = isinstance(field.dataType, IntegralType)
    target_field = (
        "whole"
        if is_integral
        else "real" if isinstance(field.dataType, (FloatType, DoubleType)) else "text"
    )
    cast_exprs = [
        f"CAST({f'`{field.name}`' if name == target_field else 'NULL'} AS {sql_type}) AS {name}"
        for name, sql_type in (
            ("whole", "BIGINT"),
            ("real", "DOUBLE"),
            ("text", "STRING"),
        )
    ]
    return f"struct({index} AS index, {', '.join(cast_exprs)})"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, top value frequency, and value range or maximum length."""
    fields = list(enumerate(df.schema))
    profiles = (
        df.selectExpr(
            f"inline(array({', '.join(_typed_value_sql(*field) for field in fields)}))"
        )
        .groupBy("index", "whole", "real", "text")
        .agg(F.expr("count(*) AS rows"))
        .selectExpr(
            "*",
            "coalesce(real, double(whole)) AS number",
            "number IS NULL AND text IS NULL AS is_null",
        )
        .groupBy("index")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(is_null, rows, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(if(is_null, 0, rows)) AS top_count"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("max(length(text)) AS longest"),
        )
    )
    column_metadata = [
        {
            "index": index,
            "column_name": field.name,
            "is_text": isinstance(field.dataType, StringType),
        }
        for index, field in fields
    ]
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        df.sparkSession.createDataFrame(pa.Table.from_pylist(column_metadata))
        .join(profiles, "index", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "column_name",
            *count_columns,
            "min_value",
            "max_value",
            "if(is_text, longest, NULL) AS max_length",
        )
    )
