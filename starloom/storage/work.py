"""Work directories on shared storage, for staged data and results with no explicit output path."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently, is_local
from starloom.storage.files import ManagedFolder

_pending_cleanup: ContextVar[list[ManagedFolder]] = ContextVar("discarded_later")


def new_work_path(spark: SparkSession, label: str) -> str:
    """The path of a new, unique folder below ``spark.checkpoint.dir``."""
    return f"{_get_work_root(spark)}/{label}-{uuid4().hex}"


def stage(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize ``rows`` as Parquet in a work directory and read them back.

    Downstream steps avoid recomputation, benefit from column pruning and accurate size statistics,
    and recover from the files if an executor is lost. The files are retained for results that
    depend on them, unless they are staged within :func:`staging_scope`.
    """
    return _materialize(rows, _allocate_staging_folder(rows.sparkSession, label).uri)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged in a block or function on exit. For jobs that write out all results."""
    staged_folders: list[ManagedFolder] = []
    token = _pending_cleanup.set(staged_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in staged_folders:
            folder.remove()


@contextmanager
def staged(
    *frames: DataFrame, split_by: str | None = None
) -> Iterator[list[DataFrame]]:
    """:func:`stage` several DataFrames concurrently and delete the staged files on exit.

    ``split_by`` names a low-cardinality column, such as a flag, to partition the files by.
    """
    spark = frames[0].sparkSession
    folder = ManagedFolder(spark, _get_work_root(spark), "temporary")
    try:
        paths = (f"{folder.uri}/{index}" for index in range(len(frames)))
        yield run_concurrently(
            spark,
            *[partial(_materialize, *args, split_by) for args in zip(frames, paths)],
        )
    finally:
        folder.remove()


def stage_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """:func:`stage` the result of ``compute`` and delete any intermediate data it staged."""
    return _compute_and_materialize(
        compute, _allocate_staging_folder(SparkSession.active(), label)
    )


class IterationState:
    """The current ``rows`` of an iterative job. Each step's staged result replaces the last."""

    def __init__(self, start: DataFrame, label: str) -> None:
        self.rows, self._label = start, label
        self._folder: ManagedFolder | None = None

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        previous_folder, self._folder = self._folder, _allocate_staging_folder(
            self.rows.sparkSession, self._label
        )
        self.rows = _compute_and_materialize(partial(step, self.rows), self._folder)
        if previous_folder:
            previous_folder.remove()


def _compute_and_materialize(
    compute: Callable[[], DataFrame], folder: ManagedFolder
) -> DataFrame:
    with staging_scope():
        return _materialize(compute(), folder.uri)


def _allocate_staging_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _get_work_root(spark), label)
    _pending_cleanup.get([]).append(folder)
    return folder


def _materialize(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_work_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not (root or is_local(spark)):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{(root or _get_process_temp_dir()).rstrip('/')}/starloom"


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="starloom-")
