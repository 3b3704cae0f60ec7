"""Distributed file listing for directory trees with millions of files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.plans.sizes import get_shuffle_partitions
from starloom.storage.files import Folder
from starloom.storage.work import stage


def list_files(
    spark: SparkSession, root: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return ``(file_path, bytes)`` for each file under ``root`` matching one of ``prefixes``.

    Includes empty and hidden files, but not Hadoop's checksum files on local file systems. The tree
    is traversed breadth-first, with each level's directories distributed across tasks. Directories
    outside the prefixes are pruned. Fails if ``root`` does not exist.
    """
    filesystem, root_path = arrow_file_system(Folder(spark, root).require().uri)
    path_prefixes = tuple(prefixes)
    has_checksums = isinstance(filesystem, fs.LocalFileSystem)

    def list_entries(folder: str) -> Iterator[tuple[str, int | None]]:
        for entry in filesystem.get_file_info(fs.FileSelector(f"{root_path}/{folder}")):
            path = folder + entry.base_name
            if entry.type == fs.FileType.Directory:
                if any(
                    p.startswith(f"{path}/") or path.startswith(p)
                    for p in path_prefixes
                ):
                    yield f"{path}/", None
            elif entry.is_file and path.startswith(path_prefixes):
                if not (has_checksums and re.fullmatch(r"\..+\.crc", entry.base_name)):
                    yield path, entry.size

    def list_next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_type = pa.struct({"file_path": pa.string(), "bytes": pa.int64()})
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list_entries(folder), entry_type)
                )

    files_by_level = []
    folders = spark.sql("SELECT '' AS file_path")
    while count := folders.count():
        repartitioned = folders.repartition(
            min(count, get_shuffle_partitions(spark)), "file_path"
        )
        entries = stage(
            repartitioned.mapInArrow(list_next_level, "file_path string, bytes bigint"),
            "listing",
        )
        files_by_level.append(entries.filter("bytes IS NOT NULL"))
        folders = entries.filter("bytes IS NULL")
    return union_all(files_by_level)


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path that Python tasks can use."""
    scheme, _, location = uri.rstrip("/").partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
