"""A merge-on-read Parquet table with one row per key and support for batch upserts.

Parquet files are immutable, and rewriting a table for every batch has a cost proportional to the
table size. Instead, each merge writes its rows to a new part directory, and reads reduce the parts
by key. Parts covering the same number of merges are compacted into one, which keeps both the part
count and write amplification logarithmic.

A part is visible only once its commit marker exists, so an interrupted merge leaves the previous
version of the table readable. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starloom.operators.merge import MergeRule
from starloom.storage.files import Folder

_COMMITS = "_commits"
_SCHEMA = "_schema.json"
_PART_NAME = re.compile(r"merges-(\d+)-(\d+)")


class _Part(NamedTuple):
    """The directory that holds the merges numbered ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"merges-{self.first}-{self.last}"

    @property
    def merges(self) -> int:
        return self.last - self.first + 1


class KeyedTable:
    """A table at ``path`` whose ``rule`` defines how rows with the same key are merged.

    Every file is sorted by key, so a lookup skips most of it. In a ``clustered`` table the files
    are also range-partitioned by key, which costs a second shuffle per merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: MergeRule, clustered: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self.rule = rule
        self._clustered = clustered
        self._folder = Folder(spark, path)

    def create_if_absent(self, template_df: DataFrame) -> None:
        """Create an empty table, if absent, for the schema of ``template_df`` (batch or stream)."""
        if not self._folder.exists(_SCHEMA):
            self._folder.publish_text(
                _SCHEMA, self.rule.start(template_df).schema.json()
            )

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table, creating it if absent.

        Streaming callers pass an increasing ``batch_id``; already committed batches are skipped.
        """
        self.create_if_absent(df)
        parts = self._live_parts()
        last_batch_id = self._last_batch(parts)
        if batch_id is not None and batch_id <= last_batch_id:
            return
        merge_number = parts[-1].last + 1 if parts else 0
        new_part = _Part(merge_number, merge_number)
        parts_to_compact = []
        while parts and parts[-1].merges <= new_part.merges:
            parts_to_compact.append(parts.pop())
            new_part = _Part(parts_to_compact[-1].first, new_part.last)
        state = self._conformed(self.rule.start(df))
        if parts_to_compact:
            state = state.unionByName(self._scan(parts_to_compact))
        self._commit(
            new_part,
            self.rule.reduce(state),
            last_batch_id if batch_id is None else batch_id,
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the table into one part, optionally applying ``transform`` to the stored rows."""
        parts = self._live_parts()
        if parts:
            transformed = self._conformed(transform(self._state(parts)))
            self._commit(
                _Part(0, parts[-1].last + 1), transformed, self._last_batch(parts)
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self.rule.finish(self._state(self._live_parts()))

    def lookup(self, *key_values: object) -> DataFrame:
        """Return the rows whose leading key columns equal ``key_values``, sorted by key."""
        if not 0 < len(key_values) <= len(self.rule.key):
            raise ValueError(
                f"give values for a leading part of the key {list(self.rule.key)}"
            )
        df = self.read()
        for column, value in zip(self.rule.key, key_values):
            df = df.filter(col(column) == value)
        return df.orderBy(*self.rule.key)

    def superseded_folders(self) -> list[str]:
        """List the directories that the table no longer uses, for a retention job to delete."""
        superseded = set(self._committed_parts()).difference(self._live_parts())
        names = [part.name for part in sorted(superseded)]
        return [f"{self.path}/{name}" for name in names if self._folder.exists(name)]

    def _committed_parts(self) -> list[_Part]:
        markers = filter(None, map(_PART_NAME.fullmatch, self._folder.names(_COMMITS)))
        return [_Part(int(marker[1]), int(marker[2])) for marker in markers]

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        live_parts: list[_Part] = []
        for part in sorted(
            self._committed_parts(), key=lambda part: (part.first, -part.last)
        ):
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _last_batch(self, parts: Sequence[_Part]) -> int:
        """Return the last streaming batch ID, recorded in every commit marker, or -1 if none."""
        return (
            int(self._folder.read_text(f"{_COMMITS}/{parts[-1].name}")) if parts else -1
        )

    def _schema(self) -> StructType:
        if not self._folder.exists(_SCHEMA):
            raise FileNotFoundError(f"there is no keyed table at {self.path}")
        return StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA)))

    def _conformed(self, state: DataFrame) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(state.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(state.dtypes)}"
            )
        return state

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        paths = [f"{self.path}/{part.name}" for part in parts]
        return self.spark.read.schema(self._schema()).parquet(*paths)

    def _state(self, parts: Sequence[_Part]) -> DataFrame:
        stored_df = self._scan(parts)
        return self.rule.reduce(stored_df) if len(parts) > 1 else stored_df

    def _commit(self, part: _Part, state: DataFrame, last_batch_id: int) -> None:
        if self._clustered:
            state = state.repartitionByRange(*self.rule.key)
        sorted_df = state.sortWithinPartitions(*self.rule.key)
        sorted_df.write.parquet(f"{self.path}/{part.name}", "overwrite")
        self._folder.publish_text(f"{_COMMITS}/{part.name}", str(last_batch_id))
