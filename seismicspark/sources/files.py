"""Read and write individual files on shared storage from within Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from seismicspark.session import core_count, estimated_bytes

_BYTES_PER_TASK, _MAX_TASKS = 16 << 20, 10_000


def _open_file_system(url: str) -> tuple[FileSystem, str]:
    # Arrow supports the s3:// scheme but not Hadoop's s3a://.
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@%"))


def read_file(url: str) -> bytes:
    fs, path = _open_file_system(url)
    with fs.open_input_stream(path, compression="detect") as stream:
        return stream.read()


def write_files(documents: DataFrame, folder: str) -> None:
    """Write each row's `text` to the file `name` in `folder`; Spark's built-in writers cannot set file names.

    Duplicate rows are written once. Each file is written atomically, so task retries are safe.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open_file_system(folder)
        fs.create_dir(path)
        for batch in batches:
            for document in batch.to_pylist():
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(document["text"].encode())
                fs.move(temp_path, f"{path}/{document['name']}")
            yield batch.select(["name"])

    num_partitions = max(
        core_count(documents.sparkSession),
        min(estimated_bytes(documents) // _BYTES_PER_TASK, _MAX_TASKS),
    )
    partitioned_documents = (
        documents.select("name", "text").repartition(num_partitions, "name").distinct()
    )
    partitioned_documents.mapInArrow(write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
