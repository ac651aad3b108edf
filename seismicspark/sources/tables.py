"""Versioned Parquet tables with atomic writes.

Plain Parquet cannot be overwritten safely during reads, so every write goes to a new versioned folder and is
committed only once Spark writes its _SUCCESS marker. A folder holds either the full table (a snapshot) or the rows
for the changed keys (a patch), so a daily load writes only its own batch. Concurrent writers to the same table are
not supported.

Reads avoid shuffling the snapshot. While the patches are small, their keys are broadcast. Once they outgrow the
broadcast threshold, the table is rewritten, bucketed by key and partitioned by month if its rows have a date.
The rewrite is deferred during bulk changes, which touch every bucket anyway. In that case a Bloom filter on the
changed keys lets most unchanged rows bypass the shuffle.
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismicspark.operators import skew
from seismicspark.operators.sieve import bloom_filter_rows, bloom_filter_sql
from seismicspark.paths import (
    OwnedFolders,
    absolute_path,
    list_folder,
    path_exists,
    size_in_bytes,
)
from seismicspark.session import core_count

# Maximum total patch size for which the patch keys are broadcast.
BROADCAST_PATCH_BYTES = 16 << 20
# Below this snapshot size, a full scan is faster than listing partitions.
PRUNED_FROM_BYTES = 256 << 20
# A bulk change has at least this many rows and at least this fraction of the snapshot's row count.
BULK_ROWS, BULK_SHARE = 10_000, 0.01
# Above this total patch size, the Bloom filter would let too many rows through.
BLOOM_FILTER_PATCH_BYTES = 2 << 30

# A "rollup" is a compacted patch that replaces all earlier patches. A bucketed snapshot's suffix is its bucket count.
_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-(?:patch|rollup|snapshot(?:-(\d+))?)")

# Compaction rewrites the full table only once the patches reach this fraction of the snapshot size.
_REWRITE_RATIO = 0.2
_BUCKET_BYTES, _MAX_BUCKETS = 2 << 30, 100_000
# Rows with an all-null key can cause skew, so they are salted across this many hash values.
_NULL_HASHES = 4_096
# Lookups of up to this many keys use an IN filter, which enables bucket pruning.
_MAX_IN_LIST_KEYS = 1_000
# Assumed size of a patch row, used to estimate the key count when sizing the Bloom filter.
_PATCH_ROW_BYTES = 32

_owned_folders = OwnedFolders()
_superseded_since: dict[str, float] = {}


@dataclass(frozen=True)
class _TableListing:
    snapshot: str | None
    buckets: int
    """Number of buckets, or 0 if the snapshot is not bucketed."""
    patches: list[str]
    version: int
    next_version: int
    """Higher than any existing version, committed or not, so an interrupted write's folder is never reused."""


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table at `path`. If `name` is set, each write also updates the catalog view of that name."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    """Merge key columns, compared with null-safe equality. If empty, `merge` only appends."""
    name: str | None = None
    adopted: str | None = None
    """An existing Parquet table to use as the initial snapshot. It is neither copied nor modified."""
    dated_by: str | None = None
    """SQL expression for a row's date, which `read_days` filters on."""
    sorted_by: str | None = None
    """Date or numeric column to sort each file by, enabling data skipping for filters on that column."""
    max_patches: int = 24
    """A merge that exceeds this patch count triggers compaction to keep reads cheap."""
    retention: timedelta = timedelta(hours=6)
    """Grace period for readers of a superseded folder before the application that wrote it deletes it."""

    def exists(self) -> bool:
        return self._contents().snapshot is not None

    def version(self) -> int:
        """Return the current version, which increases with every committed write and is 0 before the first."""
        return self._contents().version

    def read(self) -> DataFrame:
        """Read the current version, isolated from later writes. The result is empty if the table does not exist."""
        listing = self._contents()
        return self._patched(listing, self._read_snapshot(listing))

    def read_days(
        self, days: Sequence[int], without: DataFrame | None = None, count: int = 0
    ) -> DataFrame:
        """Read the given epoch days, excluding keys in `without`, a materialized DataFrame of `count` rows.

        For a bucketed table, only the month partitions containing those days are scanned.
        """
        months = (
            np.unique(np.array(days, "datetime64[D]").astype("datetime64[M]"))
            .astype(int)
            .tolist()
        )
        listing = self._contents()
        df = self._patched(
            listing,
            self._read_snapshot(listing, _in_list("_month", months)),
            without,
            count,
        )
        return df.filter(_in_list(f"unix_date({self.dated_by})", days))

    def read_keys(self, lookup_df: DataFrame, count: int) -> DataFrame:
        """Read the rows whose key is in `lookup_df`, without shuffling the full snapshot.

        `lookup_df` must be materialized and have at most `count` rows.
        """
        listing = self._contents()
        key_col = F.struct(*self.keys).alias("_key")
        lookup_df = conform_to_schema(lookup_df.select(*self.keys), self.schema)
        hash_filter = hashes = None
        if listing.buckets:
            hashes = lookup_df.selectExpr(self._all_hashes_sql).distinct()
            if count <= _MAX_IN_LIST_KEYS:
                hash_filter, hashes = (
                    _in_list("_hash", [row[0] for row in hashes.collect()]),
                    None,
                )
        df = self._patched(listing, self._read_snapshot(listing, hash_filter, hashes))
        keys = lookup_df.select(key_col)
        if count > skew.BROADCAST_ROWS and not listing.buckets:
            df = bloom_filter_rows(df, lookup_df, count, self.keys)
            keys = keys.distinct().hint("merge")
        return skew.lookup_join(
            df.select("*", key_col), keys, count, ["_key"], "left_semi"
        ).drop("_key")

    def create_if_absent(self) -> None:
        if not self.exists():
            self.overwrite(self.read())

    def overwrite(self, df: DataFrame) -> int:
        """Replace the whole table and return the number of rows written."""
        rows_written = self._write(
            conform_to_schema(df, self.schema),
            self._contents().next_version,
            "snapshot",
        )
        self._after_writing()
        return rows_written

    def merge(self, df: DataFrame, cleared: DataFrame | None = None) -> int:
        """Upsert `df`, replacing all rows whose key is in `df` or `cleared`, and return the number of rows upserted."""
        listing = self._contents()
        if not listing.snapshot:
            return self.overwrite(df)

        patch = conform_to_schema(df, self.schema).withColumn("_cleared", F.lit(False))
        if cleared is not None:
            tombstones = cleared.selectExpr(*self.keys, "true AS _cleared")
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        patch = conform_to_schema(
            patch.selectExpr("*", f"{listing.next_version}L AS _version"),
            self._patch_schema,
        )
        rows_written = self._write(
            patch, listing.next_version, "patch", "count_if(NOT _cleared)"
        )
        self._fold_patches(rows_written)
        self._after_writing()
        return rows_written

    def organise(self, count: int = 0) -> None:
        """Rewrite a large table as a bucketed snapshot to speed up `read_days` and `read_keys`.

        Does nothing if the table is small or already bucketed, or if the upcoming `count` rows are a bulk change.
        """
        listing = self._contents()
        needs_bucketing = (
            listing.snapshot
            and not listing.buckets
            and self._size(listing.snapshot) >= PRUNED_FROM_BYTES
        )
        if needs_bucketing and not self._is_bulk(listing, count):
            self._write_organised(listing)
            self._after_writing()

    def publish(self) -> None:
        """Create or update the catalog view `name` over the current version, for example in a new session."""
        if not self.name or not (listing := self._contents()).snapshot:
            return
        snapshot = (
            self._registered(listing)
            if listing.buckets
            else f"parquet.`{listing.snapshot}`"
        )
        patch_names = ",".join(patch.rpartition("/")[2] for patch in listing.patches)
        query = self._current_sql(
            listing, snapshot, f"parquet.`{self.path}/{{{patch_names}}}`"
        )
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name} AS {query}")

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers do not need. Those from earlier applications need cleanup by their owner."""
        listing = self._contents()
        older_folders = [
            f"{self.path}/{name}"
            for name in self._folders()
            if _parse_version(name) < listing.version
        ]
        return [
            folder
            for folder in older_folders
            if folder not in (listing.snapshot, *listing.patches)
        ]

    @property
    def _patch_schema(self) -> str:
        return f"{self.schema}, _cleared boolean, _version bigint"

    @property
    def _key_list(self) -> str:
        return ", ".join(f"`{key}`" for key in self.keys)

    @property
    def _is_keyless(self) -> str:
        return " AND ".join(f"`{key}` IS NULL" for key in self.keys)

    @property
    def _is_keyed_by_day(self) -> bool:
        """Whether the date is the only key, which bounds key cardinality to one per calendar day."""
        return list(self.keys) == [self.dated_by]

    @property
    def _all_hashes_sql(self) -> str:
        """SQL that explodes a key into every `_hash` value it can have in a bucketed snapshot."""
        salts = f"sequence(0L, {_NULL_HASHES - 1}L)"
        return f"explode(if({self._is_keyless}, {salts}, array(xxhash64({self._key_list})))) AS _hash"

    def _size(self, *folders: str) -> int:
        return sum(size_in_bytes(self.spark, folder) for folder in folders)

    def _is_bulk(self, listing: _TableListing, count: int) -> bool:
        return (
            count >= BULK_ROWS
            and count >= BULK_SHARE * self._read_snapshot(listing).count()
        )

    def _has_few_changed_keys(self, listing: _TableListing) -> bool:
        return (
            self._is_keyed_by_day
            or self._size(*listing.patches) <= BROADCAST_PATCH_BYTES
        )

    def _read_snapshot(
        self,
        listing: _TableListing,
        predicate: Column | None = None,
        hashes: DataFrame | None = None,
    ) -> DataFrame:
        """Read the snapshot. The `predicate` and `hashes` filters apply only if it is bucketed."""
        if not listing.snapshot:
            return conform_to_schema(self.spark.range(0), self.schema).limit(0)
        if not listing.buckets:
            return self.spark.read.schema(self.schema).parquet(listing.snapshot)
        snapshot = self.spark.table(self._registered(listing))
        snapshot = snapshot if predicate is None else snapshot.filter(predicate)
        return (
            snapshot if hashes is None else snapshot.join(hashes, "_hash", "left_semi")
        )

    def _patched(
        self,
        listing: _TableListing,
        snapshot: DataFrame,
        without: DataFrame | None = None,
        count: int = 0,
    ) -> DataFrame:
        """Apply the patches to `snapshot`, treating the `count` rows in `without` as additional tombstones."""
        if not listing.snapshot or (not listing.patches and without is None):
            return conform_to_schema(snapshot, self.schema)
        patches = self._read_patches(listing)
        if without is not None:
            tombstones = without.selectExpr(
                *self.keys, "true AS _cleared", f"{listing.next_version}L AS _version"
            )
            patches = patches.union(conform_to_schema(tombstones, self._patch_schema))
        query = self._current_sql(listing, "{snapshot}", "{patches}", count)
        return self.spark.sql(query, snapshot=snapshot, patches=patches)

    def _read_patches(self, listing: _TableListing) -> DataFrame:
        if not listing.patches:
            return conform_to_schema(self.spark.range(0), self._patch_schema).limit(0)
        return self.spark.read.schema(self._patch_schema).parquet(*listing.patches)

    def _newest_sql(self, patches: str) -> str:
        return f"SELECT {self._key_list}, max(_version) AS _version FROM {patches} GROUP BY {self._key_list}"

    def _same_key_sql(self, template: str = "t.`{0}` <=> newest.`{0}`") -> str:
        return " AND ".join(map(template.format, self.keys))

    def _changes_sql(self, patches: str) -> str:
        if not self.keys:
            return f"SELECT * FROM {patches}"
        is_latest = f"{self._same_key_sql()} AND t._version = newest._version"
        hint = "/*+ BROADCAST(newest) */" if self._is_keyed_by_day else ""
        return f"SELECT {hint} * FROM {patches} t SEMI JOIN ({self._newest_sql(patches)}) newest ON {is_latest}"

    def _current_sql(
        self,
        listing: _TableListing,
        snapshot: str,
        patches: str,
        extra_key_count: int = 0,
    ) -> str:
        columns = ", ".join(f"`{name}`" for name in column_types(self.schema))
        if not listing.patches and not extra_key_count:
            return f"SELECT {columns} FROM {snapshot}"
        hint = ""
        latest_sql = self._newest_sql(patches)
        join_condition = self._same_key_sql()
        unchanged_sql = ""
        if listing.buckets:
            repartition_hint = f"/*+ REPARTITION({listing.buckets}, _hash) */"
            latest_sql = f"SELECT {repartition_hint} * FROM (SELECT *, {self._all_hashes_sql} FROM ({latest_sql}))"
            # Avoid `<=>`: Spark would treat it as an additional join key and shuffle the snapshot.
            keys_equal = self._same_key_sql(
                "(t.`{0}` = newest.`{0}` OR coalesce(t.`{0}`, newest.`{0}`) IS NULL)"
            )
            join_condition = f"t._hash = newest._hash AND {keys_equal}"
        elif (
            self.keys
            and extra_key_count <= skew.BROADCAST_ROWS
            and self._has_few_changed_keys(listing)
        ):
            hint = "/*+ BROADCAST(newest) */"
        elif self.keys:
            key_count = (
                extra_key_count + self._size(*listing.patches) // _PATCH_ROW_BYTES
            )
            unchanged_sql = f"SELECT {columns} FROM ({bloom_filter_sql(snapshot, patches, key_count, self.keys, 'ANTI')}) UNION ALL"
            hint = "/*+ MERGE(newest) */"
            snapshot = f"({bloom_filter_sql(snapshot, patches, key_count, self.keys)})"
        anti_join_sql = (
            f"ANTI JOIN ({latest_sql}) newest ON {join_condition}" if self.keys else ""
        )
        return f"""
            {unchanged_sql}
            SELECT {hint} {columns} FROM {snapshot} t {anti_join_sql}
            UNION ALL
            SELECT {columns} FROM ({self._changes_sql(patches)}) WHERE NOT _cleared"""

    def _fold_patches(self, rows_written: int) -> None:
        listing = self._contents()
        patch_bytes = self._size(*listing.patches)
        if (
            self.keys
            and not listing.buckets
            and not self._has_few_changed_keys(listing)
        ):
            can_defer = (
                len(listing.patches) <= self.max_patches
                and patch_bytes <= BLOOM_FILTER_PATCH_BYTES
            )
            if not (can_defer and self._is_bulk(listing, rows_written)):
                self._write_organised(listing)
        elif len(listing.patches) <= self.max_patches:
            return
        elif patch_bytes < _REWRITE_RATIO * self._size(listing.snapshot):
            changes = self.spark.sql(
                self._changes_sql("{patches}"), patches=self._read_patches(listing)
            )
            self._write(changes, listing.next_version, "rollup")
        elif listing.buckets:
            self._write_organised(listing)
        else:
            self._write(self.read(), listing.next_version, "snapshot")

    def _writer(self, df: DataFrame, folder: str) -> DataFrameWriter:
        _owned_folders.claim(self.spark, folder)
        # Some clusters disable the _SUCCESS marker, without which the write would never be seen as committed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        return writer.format("parquet").option(
            "path", absolute_path(self.spark, folder)
        )

    def _write(
        self, df: DataFrame, version: int, kind: str, count: str = "count(*)"
    ) -> int:
        observation = Observation()
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        self._writer(
            df.observe(observation, F.expr(f"{count} AS rows")),
            f"{self.path}/{version:010d}-{kind}",
        ).save()
        return observation.get["rows"]

    def _write_organised(self, listing: _TableListing) -> None:
        total_bytes = self._size(listing.snapshot, *listing.patches)
        num_buckets = min(
            max(core_count(self.spark), total_bytes // _BUCKET_BYTES), _MAX_BUCKETS
        )
        folder = f"{self.path}/{listing.next_version:010d}-snapshot-{num_buckets}"
        salt_expr = f"pmod(xxhash64(spark_partition_id(), *), {_NULL_HASHES})"
        hash_expr = (
            f"if({self._is_keyless}, {salt_expr}, xxhash64({self._key_list})) AS _hash"
        )
        month_exprs = (
            [f"(year({day}) - 1970) * 12 + month({day}) - 1 AS _month"]
            if (day := self.dated_by)
            else []
        )
        writer = self._writer(
            self.read()
            .selectExpr("*", hash_expr, *month_exprs)
            .repartition(num_buckets, "_hash"),
            folder,
        )
        writer = writer.partitionBy("_month") if month_exprs else writer
        writer.bucketBy(num_buckets, "_hash").sortBy("_hash").saveAsTable(
            self._catalog_name(folder)
        )

    def _catalog_name(self, folder: str) -> str:
        return f"default.snapshot_{hashlib.md5(absolute_path(self.spark, folder).encode()).hexdigest()}"

    def _registered(self, listing: _TableListing) -> str:
        """Register the bucketed snapshot in the catalog if needed and return its table name.

        Spark reads bucketing metadata only from the catalog.
        """
        name = self._catalog_name(listing.snapshot)
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {name} ({self.schema}, _hash bigint) USING parquet
                {"PARTITIONED BY (_month int)" if self.dated_by else ""}
                CLUSTERED BY (_hash) SORTED BY (_hash) INTO {listing.buckets} BUCKETS
                LOCATION '{absolute_path(self.spark, listing.snapshot)}'""")
        if self.dated_by and self.spark.sql(f"SHOW PARTITIONS {name}").isEmpty():
            self.spark.catalog.recoverPartitions(name)
        return name

    def _after_writing(self) -> None:
        """Publish the view and delete this application's folders that have been superseded for at least `retention`."""
        self.publish()
        now = time.monotonic()
        for folder in filter(_owned_folders.holds, self.superseded_folders()):
            if (
                now - _superseded_since.setdefault(folder, now)
                >= self.retention.total_seconds()
            ):
                if _parse_bucket_count(folder):
                    self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(folder)}")
                _owned_folders.remove(self.spark, folder)
                del _superseded_since[folder]

    def _folders(self) -> list[str]:
        return sorted(
            filter(_FOLDER_NAME_PATTERN.fullmatch, list_folder(self.spark, self.path))
        )

    def _contents(self) -> _TableListing:
        """Build the table listing by scanning from the newest folder back to the latest committed snapshot."""
        folders = self._folders()
        snapshot = self.adopted
        num_buckets = 0
        patches = []
        version = 0
        for name in reversed(folders):
            folder = f"{self.path}/{name}"
            is_snapshot = "snapshot" in name
            is_compacted = (
                not is_snapshot and bool(patches) and patches[-1].endswith("rollup")
            )
            if is_compacted or not path_exists(self.spark, f"{folder}/_SUCCESS"):
                continue
            version = version or _parse_version(name)
            if is_snapshot:
                snapshot = folder
                num_buckets = _parse_bucket_count(folder)
                break
            patches.append(folder)
        if patches and not snapshot:
            raise FileNotFoundError(
                f"The table at {self.path} has patches but no snapshot. Was it adopted?"
            )
        return _TableListing(
            snapshot,
            num_buckets,
            patches,
            version,
            max(map(_parse_version, folders), default=0) + 1,
        )


def _parse_version(folder_name: str) -> int:
    return int(_FOLDER_NAME_PATTERN.fullmatch(folder_name)[1])


def _parse_bucket_count(folder: str) -> int:
    return int(_FOLDER_NAME_PATTERN.fullmatch(folder.rpartition("/")[2])[2] or 0)


def _in_list(number: str, values: Sequence[int]) -> Column:
    return (
        F.expr(f"{number} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


@cache
def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into a mapping of column name to data type."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast and reorder columns to match `schema`, filling missing columns with null and dropping extra ones."""
    target_types = column_types(schema)
    source_columns = df.columns
    if df.dtypes == list(target_types.items()):
        return df
    exprs = {
        name: f"`{name}`" if name in source_columns else "NULL" for name in target_types
    }
    return df.selectExpr(
        *[
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in target_types.items()
        ]
    )
