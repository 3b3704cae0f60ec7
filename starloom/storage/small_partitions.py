"""Parquet tables with many small partitions, such as one per year and artist.

Per-file overhead dominates the cost of these tables. Spark's writer sets up a Hadoop output for
each file, then commits the task directories sequentially on the driver. Its reader holds the full
file listing in driver memory. Here Spark distributes the rows or paths, and its tasks do the file
I/O through Arrow. Tables use the standard Hive-style partition layout.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.plans.sizes import get_shuffle_partitions
from starloom.sources.listing import arrow_file_system, list_files
from starloom.storage.files import Folder, ManagedFolder
from starloom.storage.lake import (
    repartition_for_write,
    publish_table,
    read_table,
    write_table,
)
from starloom.storage.work import stage_result

logger = logging.getLogger(__name__)

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_RESERVED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}
_HIDDEN = r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_\z"
_ROWS_AT_ONCE = 4096


def write_small_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], key: Sequence[str]
) -> None:
    """Overwrite an entire table like :func:`write_table`, with much less per-file overhead.

    Files are staged in a sibling directory, so the table is unchanged if a task fails permanently.
    """
    if not key:
        raise ValueError("give a key that tells apart the rows of a partition")
    spark = rows.sparkSession
    parent = Folder(spark, f"{path}/..")
    parent.create()
    if not (partition_by and _is_arrow_accessible(parent)):
        write_table(rows, path, partition_by, key)
        return
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    codec = _ARROW_CODECS.get(codec, codec)
    string_casts = {name: col(name).cast("string") for name in partition_by}
    sorted_df = repartition_for_write(rows, partition_by, key).withColumns(string_casts)
    staging_folder = ManagedFolder(spark, parent.uri, "_draft")
    try:
        write_batches = partial(
            _write_files,
            *arrow_file_system(staging_folder.uri),
            list(partition_by),
            codec,
        )
        sorted_df.mapInArrow(write_batches, "nothing int").write.save(
            format="noop", mode="append"
        )
        publish_table(spark, staging_folder, path, rows.schema, partition_by)
    finally:
        staging_folder.remove()


def read_small_partitions(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read an entire table like :func:`read_table`, with much less per-file overhead.

    All files are read eagerly into a staged copy, so that joins are planned with the table's actual
    size. To read only a few partitions, filter :func:`read_table` instead.
    """
    table_folder = Folder(spark, path).require()
    if not _is_arrow_accessible(table_folder):
        return read_table(spark, path, columns)
    schema = StructType.fromDDL(columns)
    read_batches = partial(
        _read_files, *arrow_file_system(table_folder.uri), to_arrow_schema(schema)
    )
    output_columns = [
        coalesce(col("_partition")[field.name].cast(field.dataType), field.name).alias(
            field.name
        )
        for field in schema
    ]

    def scan_table() -> DataFrame:
        data_files = (
            list_files(spark, path)
            .where("bytes > 0")
            .where(~col("file_path").rlike(_HIDDEN))
        )
        paths_df = data_files.select("file_path").repartition(
            get_shuffle_partitions(spark), "file_path"
        )
        return paths_df.mapInArrow(
            read_batches, f"{columns}, _partition map<string, string>"
        ).select(*output_columns)

    return stage_result(scan_table, "small_partitions")


def _is_arrow_accessible(folder: Folder) -> bool:
    try:
        filesystem, root_path = arrow_file_system(folder.uri)
        if filesystem.get_file_info(root_path).type == fs.FileType.Directory:
            return True
        reason = "it sees no such folder"
    except (OSError, pa.ArrowException) as error:
        reason = str(error)
    logger.warning(
        "Arrow cannot reach %s (%s), so small files will be slow", folder.uri, reason
    )
    return False


def _write_files(
    files: fs.FileSystem,
    top: str,
    partition_by: list[str],
    codec: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Retries are idempotent: every attempt writes the same files, renaming each only once complete.
    task = TaskContext.get()
    for file_index, (folder, slices) in enumerate(
        groupby(_split_batches_by_partition(batches, partition_by), itemgetter(0))
    ):
        files.create_dir(f"{top}/{folder}")
        temp_path = f"{top}/{folder}/.attempt-{task.taskAttemptId()}"
        _, first_batch = next(slices)
        with (
            files.open_output_stream(temp_path, None, buffer_size=1 << 16) as file,
            pq.ParquetWriter(
                file, first_batch.schema, compression=codec, store_schema=False
            ) as writer,
        ):
            writer.write_batch(first_batch)
            for _, batch in slices:
                writer.write_batch(batch)
        files.move(
            temp_path,
            f"{top}/{folder}/part-{task.partitionId():05d}-{file_index}.parquet",
        )
    yield from ()


def _split_batches_by_partition(
    batches: Iterator[pa.RecordBatch], partition_by: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(partition directory, contiguous batch slice)`` pairs without partition columns."""
    for batch in batches:
        data_batch = batch.drop_columns(partition_by)
        offset = 0
        for values, group in groupby(
            zip(*[batch[name].to_pylist() for name in partition_by])
        ):
            length = sum(1 for _ in group)
            yield "/".join(
                map(_format_partition_dir, partition_by, values)
            ), data_batch.slice(offset, length)
            offset += length


def _format_partition_dir(column: str, value: str | None) -> str:
    escaped = _RESERVED.sub(lambda match: f"%{ord(match[0]):02X}", value or _NO_VALUE)
    return f"{column}={escaped}"


def _read_files(
    files: fs.FileSystem, top: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables, row_partitions = [], []
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        partition_values = _parse_partition_values(path)
        with (
            files.open_input_file(f"{top}/{path}") as file,
            pq.ParquetFile(file) as reader,
        ):
            for data_batch in reader.iter_batches(
                _ROWS_AT_ONCE, columns=schema.names, use_threads=False
            ):
                tables.append(pa.Table.from_batches([data_batch]))
                row_partitions += [partition_values] * data_batch.num_rows
                if len(row_partitions) >= _ROWS_AT_ONCE:
                    yield _combine_into_batch(tables, row_partitions, schema)
                    tables, row_partitions = [], []
    if row_partitions:
        yield _combine_into_batch(tables, row_partitions, schema)


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = [folder.split("=", 1) for folder in path.split("/")[:-1] if "=" in folder]
    return {
        column: None if value == _NO_VALUE else unquote(value)
        for column, value in pairs
    }


def _combine_into_batch(
    tables: list[pa.Table], row_partitions: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    """Concatenate ``tables`` and add each row's partition values. Missing columns become null."""
    combined = pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="permissive"
    )
    columns = [column.combine_chunks() for column in combined.cast(schema).columns]
    columns.append(pa.array(row_partitions, pa.map_(pa.string(), pa.string())))
    return pa.record_batch(columns, [*schema.names, "_partition"])
