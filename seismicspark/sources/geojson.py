"""Read GeoJSON feature collections with an explicit schema and flatten their features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark import schemas
from seismicspark.functions.columns import case_when, evaluate_once, all_not_null
from seismicspark.functions.coordinates import serialize_coordinates
from seismicspark.functions.text import END_SENTINEL, parse_strict_json_sql
from seismicspark.session import materialize, setting

# Maximum total size of the files that a task reads, unless it reads a single larger file.
BYTES_PER_TASK = 32 << 20
# Spark's default file open cost is 4 MB, which packs only a few files into each task no matter how small they are.
_PREFIX_BYTES = 16 << 10

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unexpected",
}


def with_features(
    documents: DataFrame, feature_schema: str = schemas.FEATURE
) -> DataFrame:
    """Replace `body` with its parsed `features` array and a `problem` column, exactly one of which is null.

    `problem` is 'not_json' unless the entire body is a well-formed JSON object, so a truncated document yields
    no features. It is 'no_features' if the object has no `features` array.
    """
    # Wrap the body in an array with a trailing sentinel; otherwise the parser ignores text after the document.
    wrapped = F.expr(
        f"""'{{"documents":[' || body || ',{{"mark":"{END_SENTINEL}"}}]}}'"""
    )
    schema = f"documents array<struct<features array<struct<{feature_schema}>>, mark string>>, unexpected string"
    matches_schema_sql = f"_parsed.unexpected IS NULL AND get(_parsed.documents, 1).mark = '{END_SENTINEL}'"
    features_sql = "get(_parsed.documents, 0).features"

    # Reparse only documents that do not match the schema, to distinguish syntax errors from type mismatches.
    problem_sql = rf"""
        CASE WHEN body IS NULL OR body NOT RLIKE r'\A[ \t\r\n]*+\{{' THEN 'not_json'
             WHEN if({matches_schema_sql}, false, {parse_strict_json_sql("body")} IS NULL) THEN 'not_json'
             WHEN {features_sql} IS NULL THEN 'no_features' END"""
    return (
        documents.withColumn(
            "_parsed", evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        )
        .withColumn("problem", F.expr(problem_sql))
        .selectExpr(
            "* EXCEPT (body, _parsed)",
            f"if(problem IS NULL, {features_sql}, NULL) AS features",
        )
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under `folder`, with its `path` and the columns added by `with_features`.

    Each file is read as a single, possibly multiline, document. Spark skips zero-byte files.
    The files are parsed once, eagerly, during this call.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    documents = with_features(
        files.select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
        )
    )
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", BYTES_PER_TASK),
        setting(spark, "spark.sql.files.openCostInBytes", _PREFIX_BYTES),
    ):
        return materialize(documents)


def unnest_features(
    documents: DataFrame, *keep_cols: Column | str, features: Column | str = "features"
) -> DataFrame:
    """Explode to one row per feature, with `keep_cols`, a zero-based `position`, `id`, `properties` and `geometry`."""
    unnested = documents.select(
        *keep_cols, F.posexplode(features).alias("position", "_feature")
    )
    return unnested.select(*unnested.columns[:-1], "_feature.*")


def property_columns() -> list[Column]:
    """Return a feature's 26 properties as columns, named as in the raw table."""
    return [
        F.expr(f"properties.{name} AS {name.lower()}")
        for name in schemas.FEED_PROPERTIES
    ]


def feature_rejection_reason() -> Column:
    """Return the reason a feature cannot be loaded, or null if it is valid."""
    return case_when(
        {
            "missing_id": F.col("id").isNull(),
            "missing_properties": F.col("properties").isNull(),
        }
    )


def flatten(
    features: DataFrame, *keep_cols: str, fail_on_invalid: bool = False
) -> DataFrame:
    """Flatten each feature that has an id and properties into `keep_cols` and the raw table's 28 loaded columns.

    Invalid features are dropped (see `invalid_features`), or fail the job if `fail_on_invalid` is set.
    """
    is_valid = all_not_null("id", "properties")
    if fail_on_invalid:
        is_valid = F.when(is_valid, True).otherwise(
            F.raise_error(
                F.concat(F.lit("Invalid feature: "), feature_rejection_reason())
            )
        )
    coordinates = serialize_coordinates(F.col("geometry.coordinates")).alias(
        "coordinates"
    )
    return features.filter(is_valid).select(
        *keep_cols, "id", *property_columns(), coordinates
    )


def invalid_features(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols`, `id` and `problem` for the features that `flatten` drops."""
    return features.select(
        *keep_cols, "id", feature_rejection_reason().alias("problem")
    ).filter(F.col("problem").isNotNull())
