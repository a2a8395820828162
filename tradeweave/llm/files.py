"""Binary files that tasks write to and read from the shared folder.

A task names its file after a fresh random value and reports it in its output
rows. Only rows of tasks that Spark committed are read, so a file left behind by
a lost or repeated task is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeweave.llm.tables import stored
from tradeweave.session import fresh_dir


def open_output(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def open_input(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def write_files(rows: DataFrame, name: str, suffix: str, write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], int]) -> DataFrame:
    """Write each partition to one file of a new shared folder.

    ``write`` gets the open file and the partition's batches and returns a count.
    The result has ``part`` (partition number), ``path`` and ``n``; a partition
    without rows has no file.
    """
    folder = fresh_dir(rows.sparkSession, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}{suffix}"

        def every() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        with open_output(path) as out:
            n = write(out, every())
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([path]), pa.array([n])], names=["part", "path", "n"])

    return stored(rows.mapInArrow(run, "part long, path string, n long"), f"{name}-list")


def read_files(files: DataFrame, read: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows that ``read`` yields for each row of a file list, one task per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from read(file)

    return files.repartitionByRange(max(1, files.count()), F.col("path")).mapInArrow(run, schema)
