"""Token id storage in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

    shard-NNNNNN.bin    raw little-endian token ids; file name order matches ascending `doc_id` order
    index-NNNNNN.mph    the perfect hash function for one index partition
    index-NNNNNN.slots  one `SLOT_DTYPE` record per slot: the key's fingerprint and the location of its token ids
    keys/               the keys as Parquet, since a perfect hash cannot enumerate them
    store.json          the token id dtype and number of index partitions; written last as the commit marker

A key is a `doc_id` and a `copy` number, which is 0 unless the id is duplicated. Null is a valid id and sorts last.
Rows with the same id are ordered by a hash of their text. A null or empty text is stored as just the EOS token.

A document never spans shards, regardless of length. Empty input produces an empty store, and extra columns are
ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismicspark.llm.byte_level import ByteLevelEncoder, read_tokenizer_json
from seismicspark.llm.documents import text_or_empty
from seismicspark.llm.files import create_output_dir, open_file, whole_file
from seismicspark.llm.perfect_hash import PerfectHash
from seismicspark.llm.tasks import (
    SLICE_SIZE,
    from_byte_ranges,
    cache_per_worker,
    find_runs,
    iter_slices,
)
from seismicspark.llm.word_cache import WordCache, append_eos_token
from seismicspark.operators.ordered import BLOCK_COLUMN, OrderedGroups, running_sum
from seismicspark.session import materialize_measured

SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)

_LOCATION_FIELDS = SLOT_DTYPE.names[1:]
_LOCATION_SCHEMA = (
    "doc_id long, copy long, shard int, n_tokens int, offset long, start long"
)
# Must match the seed of Spark's `xxhash64`, which assigns keys to index partitions.
_PARTITION_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed store. `get` needs no Spark session, so a training process can call it."""

    path: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, path: str) -> TokenStore:
        with open_file(f"{path}/store.json") as file:
            return cls(path, **json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Takes three reads regardless of store size."""
        key = f"{'' if doc_id is None else doc_id}/{copy}".encode()
        partition = (
            int.from_bytes(xxhash.xxh64_digest(key, _PARTITION_SEED), signed=True)
            % self.parts
        )
        _, slots = self._look_up(partition, [key])
        return (
            self._read(slots["shard"][0], slots["offset"], slots["n_tokens"])
            if len(slots)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` and `copy` of every document."""
        return spark.read.schema("doc_id long, copy long").parquet(f"{self.path}/keys")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return `shard`, `offset`, `n_tokens` and `start` for each distinct key (`doc_id`, `copy`) found in the store.

        `offset` is the document's token offset within its shard, and `start` is its global token offset.
        """

        def look_up_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, stop in find_runs(batch["part"].to_numpy()):
                    partition_keys = batch[start:stop]
                    matches, slots = self._look_up(
                        partition_keys["part"][0].as_py(),
                        partition_keys["key"].to_pylist(),
                    )
                    columns = {
                        name: partition_keys[name].take(matches)
                        for name in ("doc_id", "copy")
                    }
                    yield pa.record_batch(
                        columns | {name: slots[name] for name in _LOCATION_FIELDS}
                    )

        lookup_keys = _with_index_partition(
            keys.selectExpr(
                "bigint(doc_id) AS doc_id", "bigint(copy) AS copy"
            ).distinct(),
            self.parts,
        )
        return (
            lookup_keys.hint("rebalance", "part")
            .sortWithinPartitions("part")
            .mapInArrow(look_up_batches, _LOCATION_SCHEMA)
        )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return the `locate` output plus each document's `ids`: an array, or little-endian int32 bytes if `packed`."""

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, offsets, lengths = [
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                ]
                for start, stop in find_runs(shards + np.cumsum(lengths) // SLICE_SIZE):
                    ids = self._read(
                        shards[start], offsets[start:stop], lengths[start:stop]
                    ).astype("<i4")
                    bounds = np.append(0, np.cumsum(lengths[start:stop]))
                    if packed:
                        column = from_byte_ranges(ids, bounds * ids.itemsize).cast(
                            pa.binary()
                        )
                    else:
                        column = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
                    yield batch[start:stop].append_column("ids", column)

        locations = self.locate(keys).repartition(
            _task_count(keys), "shard", F.expr(f"offset div {SLICE_SIZE}")
        )
        locations = locations.sortWithinPartitions("shard", "offset")
        return locations.mapInArrow(
            read_tokens,
            f"{_LOCATION_SCHEMA}, ids {'binary' if packed else 'array<int>'}",
        )

    def shard_file(self, shard: int) -> str:
        return f"{self.path}/shard-{shard:06d}.bin"

    def index_file(self, partition: int, suffix: str) -> str:
        return f"{self.path}/index-{partition:06d}.{suffix}"

    def _look_up(
        self, partition: int, keys: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slot records of `keys` found in a partition. Fingerprints reject false positives."""
        hashes = _hash_keys(keys)
        with open_file(self.index_file(partition, "mph")) as file:
            slot_ids = PerfectHash.from_bytes(file.read()).slots(hashes)
        candidates = np.flatnonzero(slot_ids >= 0)
        if not len(candidates):
            return candidates, np.zeros(0, SLOT_DTYPE)
        min_slot = slot_ids[candidates].min()
        max_slot = slot_ids[candidates].max()
        with open_file(self.index_file(partition, "slots")) as file:
            span = np.frombuffer(
                file.read_at(
                    (max_slot - min_slot + 1) * SLOT_DTYPE.itemsize,
                    min_slot * SLOT_DTYPE.itemsize,
                ),
                SLOT_DTYPE,
            )
        slots = span[slot_ids[candidates] - min_slot]
        is_match = slots["fingerprint"] == hashes[candidates, 1]
        return candidates[is_match], slots[is_match]

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read and concatenate documents' token ids from one shard, coalescing adjacent ranges into a single read."""
        itemsize = np.dtype(self.id_type).itemsize
        ends = offsets + lengths
        spans = [
            (offsets[start], ends[stop - 1])
            for start, stop in find_runs(ends - np.cumsum(lengths))
        ]
        with open_file(self.shard_file(shard)) as file:
            data = b"".join(
                file.read_at((end - begin) * itemsize, begin * itemsize)
                for begin, end in spans
            )
        if len(data) != lengths.sum() * itemsize:
            raise OSError(f"{self.shard_file(shard)} is shorter than its index says.")
        return np.frombuffer(data, self.id_type)


def write(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    keys_per_part: int = 1 << 15,
) -> TokenStore:
    """Encode each text with a byte-level tokenizer, append `end_id`, and write the ids to the new directory `path`.

    The texts are shuffled once, range-partitioned by `doc_id` into `shards` partitions (chosen by Spark if unset). Each
    task encodes its partition directly to a shard file. The index is then built from the token counts alone, with each
    index partition written by a single task.
    """
    tokenizer_config = read_tokenizer_json(tokenizer_path)
    id_type = (
        "<u2"
        if max(ByteLevelEncoder(tokenizer_config).id_count - 1, end_id) < 1 << 16
        else "<u4"
    )
    path = create_output_dir(docs.sparkSession, path)
    get_encoder = cache_per_worker(
        lambda: WordCache(ByteLevelEncoder(tokenizer_config).encode)
    )

    locations = _write_shards(
        docs,
        TokenStore(path, id_type, parts=0),
        lambda texts: append_eos_token(get_encoder().encode(texts), end_id),
        shards,
    )
    locations, (doc_count, last_shard) = materialize_measured(
        locations, F.expr("(count(*), max(shard))")
    )
    store = TokenStore(path, id_type, parts=doc_count // keys_per_part + 1)
    _write_index(
        _with_start_and_copy_index(locations, (last_shard or 0) + 1), store
    ).write.parquet(f"{path}/keys")
    with whole_file(f"{path}/store.json") as file:
        file.write(json.dumps({"id_type": id_type, "parts": store.parts}).encode())
    return store


def _write_shards(
    docs: DataFrame,
    store: TokenStore,
    encode: Callable[[pa.Array], pa.ListArray],
    shards: int | None,
) -> DataFrame:
    """Return each document's location. Evaluating the result writes the shard files; task retries are idempotent."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with whole_file(store.shard_file(shard)) as file:
            for batch in chain([first_batch], batches):
                lengths = []
                for id_lists in map(encode, iter_slices(batch["text"])):
                    file.write(id_lists.values.to_numpy().astype(store.id_type))
                    lengths.append(id_lists.value_lengths().to_numpy())
                lengths = np.concatenate(lengths)
                ends = tokens_written + np.cumsum(lengths)
                tokens_written = ends[-1]
                columns = [
                    batch["doc_id"],
                    np.full(len(batch), shard, np.int32),
                    ends - lengths,
                    lengths,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Salt with the input partition id so that even heavily duplicated rows can be split across shards.
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    sorted_texts = partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    return sorted_texts.mapInArrow(
        write_shard, "doc_id long, shard int, offset long, n_tokens int"
    )


def _with_start_and_copy_index(locations: DataFrame, num_shards: int) -> DataFrame:
    """Add each document's `start` and `copy`. Shards are already sorted and evenly sized, so they serve as blocks."""
    blocks = locations.withColumn(BLOCK_COLUMN, F.col("shard"))
    running_totals = OrderedGroups(blocks, [], ["offset"], num_shards).scan(
        end=running_sum(F.col("n_tokens"))
    )
    by_id = OrderedGroups(
        running_totals.blocks, ["doc_id"], ["offset"], num_shards, is_laid_out=True
    )
    numbered = by_id.scan(copies=running_sum(F.lit(1))).rows
    return numbered.withColumns(
        {"start": F.col("end") - F.col("n_tokens"), "copy": F.col("copies") - 1}
    )


def _write_index(locations: DataFrame, store: TokenStore) -> DataFrame:
    """Return the document keys. Evaluating the result writes every index partition, including empty ones."""

    def write_partition(
        group_key: tuple[pa.Scalar, ...], rows: pa.Table, _: pa.Table
    ) -> pa.Table:
        hashes = _hash_keys(rows["key"].to_pylist())
        perfect_hash = PerfectHash.build(hashes)
        slots = np.zeros(len(rows), SLOT_DTYPE)
        slots[perfect_hash.slots(hashes)] = np.rec.fromarrays(
            [hashes[:, 1], *rows.select(_LOCATION_FIELDS).columns], SLOT_DTYPE
        )
        for suffix, content in {
            "mph": perfect_hash.to_bytes(),
            "slots": slots.tobytes(),
        }.items():
            with whole_file(store.index_file(group_key[0].as_py(), suffix)) as file:
                file.write(content)
        return rows.select(["doc_id", "copy"])

    all_partitions = (
        locations.sparkSession.range(store.parts).toDF("part").groupBy("part")
    )
    by_partition = _with_index_partition(
        locations.select("doc_id", "copy", *_LOCATION_FIELDS), store.parts
    ).groupBy("part")
    return by_partition.cogroup(all_partitions).applyInArrow(
        write_partition, "doc_id long, copy long"
    )


def _with_index_partition(keys: DataFrame, num_partitions: int) -> DataFrame:
    """Add the serialized `key` and its index partition, `part`."""
    key = F.expr("binary(concat(coalesce(string(doc_id), ''), '/', string(copy)))")
    return keys.filter(key.isNotNull()).withColumns(
        {"key": key, "part": F.pmod(F.xxhash64(key), F.lit(num_partitions))}
    )


def _task_count(df: DataFrame) -> int:
    """Return an explicit partition count, since AQE would size tasks by their small keys, not the tokens they read."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(
        -1, 2
    )
